"""Validate and load roster workbooks in bulk."""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from idlewatch.functions.text import has_text, normalize
from idlewatch.policy import MANAGER, USER
from idlewatch.session import release, stage
from idlewatch.sources import xlsx
from idlewatch.sources.headers import REQUIRED_COLUMNS

OK = "ok"
FILE_COLUMNS = ("file_path", "site", "kind")

# Serialize the parser with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


class Workbooks:
    """A table of xlsx files (``file_path``, ``site``, ``kind``, ``file_bytes``), parsed once.

    Files are not splittable, but the format limits a sheet to about a million rows, and files are
    parsed in parallel. An invalid file is reported in ``verdict`` and never fails the job. Callers
    that need only validation results can disable ``keep_rows`` to avoid staging the rows.
    """

    def __init__(self, files: DataFrame, keep_rows: bool = True) -> None:
        chunks = _parse_workbooks(files)
        self._chunks = stage(chunks if keep_rows else chunks.drop("rows"))

    def verdicts(self) -> DataFrame:
        """Return one row per file, with its ``verdict`` and any ``missing_columns``."""
        return _get_validation_results(self._chunks).drop("file_bytes")

    def refused(self) -> DataFrame:
        """Return the validation results of rejected files, with their ``file_bytes``."""
        return _get_validation_results(self._chunks).where(col("verdict") != OK)

    def rows(self) -> DataFrame:
        """Return the data rows of valid files as strings, each with its ``row_no`` in the sheet."""
        column_names = REQUIRED_COLUMNS[USER]
        cells = [_cell_value(name).alias(name) for name in column_names]
        return (
            self._chunks.where(col("verdict") == OK)
            .select(*FILE_COLUMNS, inline("rows"))
            .select("file_path", "row_no", "site", "kind", *cells)
            .dropna(how="all", subset=list(column_names))
        )

    def release(self) -> None:
        """Delete the staged rows. Call this only after all reads have finished."""
        release(self._chunks)


def _parse_workbooks(files: DataFrame) -> DataFrame:
    content = coalesce("file_bytes", lit(b"")).alias("file_bytes")
    input_df = _repartition_files(files.select(*FILE_COLUMNS, content))
    parse = partial(xlsx.unpack_workbooks, wanted=REQUIRED_COLUMNS[USER])
    return _with_validation_result(
        input_df.mapInArrow(parse, from_arrow_schema(xlsx.CHUNK_SCHEMA))
    )


def _get_validation_results(chunks: DataFrame) -> DataFrame:
    files = chunks.where("is_first_chunk")
    return files.select(*FILE_COLUMNS, "verdict", "missing_columns", "file_bytes")


def _repartition_files(files: DataFrame) -> DataFrame:
    """Repartition if cores outnumber input files, since parsing costs far more than reading."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files
        if len(files.inputFiles()) >= cores
        else files.repartition(cores, "file_path")
    )


def _required_columns() -> Column:
    user_cols, manager_cols = (
        lit(sorted(REQUIRED_COLUMNS[kind])) for kind in (USER, MANAGER)
    )
    return when(col("kind") == USER, user_cols).otherwise(manager_cols)


def _with_validation_result(chunks: DataFrame) -> DataFrame:
    header_names = F.filter("headers", has_text)
    missing_cols = array_except(_required_columns(), "headers")
    verdict = (
        when(isnull("headers"), "unreadable")
        .when(
            size(array_distinct(header_names)) < size(header_names), "duplicate_header"
        )
        .when(size(missing_cols) > 0, "missing_column")
        .otherwise(OK)
    )
    missing_cols_csv = when(
        col("verdict") == "missing_column", array_join(missing_cols, ",")
    )
    return (
        chunks.withColumn("headers", transform("headers", normalize))
        .withColumn("verdict", verdict)
        .withColumn("missing_columns", missing_cols_csv)
        .withColumn("is_first_chunk", isnotnull("file_bytes"))
        .withColumn("file_bytes", when(col("verdict") != OK, col("file_bytes")))
    )


def _cell_value(name: str) -> Column:
    """Return the named column's value, or null if the row's roster kind has no such column."""
    value = col("cells")[REQUIRED_COLUMNS[USER].index(name)]
    return (
        value if name in REQUIRED_COLUMNS[MANAGER] else when(col("kind") == USER, value)
    )
