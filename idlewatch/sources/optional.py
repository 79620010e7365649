"""Loader for optional inputs."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader


def load_if_present(reader: DataFrameReader, path: str) -> DataFrame | None:
    """Load a path, or return ``None`` if it does not exist. All other errors propagate."""
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
