"""Reader for CSV rosters whose header formatting and column order may vary between files."""

import csv
import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from idlewatch.sources.headers import (
    ID_COLUMNS,
    REQUIRED_COLUMNS,
    InputError,
    clean_headers,
)
from idlewatch.sources.lines import peek_first_line

# RFC 4180: quotes are doubled, and a quoted value may span lines.
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_PARALLEL_REQUESTS = 32


def read_roster_csv(
    spark: SparkSession, path: str, kind: str, id_type: str = "bigint"
) -> DataFrame:
    """Read CSV files into one roster, matching columns by normalized header name.

    Spark exposes no row index for CSV, so the files must have a ``src_pos`` column. IDs are cast
    to ``id_type``, other data columns remain strings, and empty strings become null. Values may
    span lines, so files are not splittable and parallelism is limited by the file count.
    """
    required = ["src_pos", *REQUIRED_COLUMNS[kind]]
    dfs = [
        _read_csv_group(spark, paths, header_line, required)
        for header_line, paths in _group_files_by_header(spark, path).items()
    ]
    roster = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    dtypes = {"src_pos": "bigint"} | {
        name: id_type for name in ID_COLUMNS if name in required
    }
    return roster.withColumns(
        {name: col(name).cast(dtype) for name, dtype in dtypes.items()}
    )


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group the input files by header line, without scanning their data."""
    input_files = sorted(map(unquote, spark.read.text(path).inputFiles()))
    if not input_files:
        raise InputError(f"missing columns: there is no file at {path}")
    files_by_header: dict[str, list[str]] = {}
    with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
        for file, header_line in zip(
            input_files, pool.map(partial(peek_first_line, spark), input_files)
        ):
            files_by_header.setdefault(header_line, []).append(_escape_glob(file))
    return files_by_header


def _escape_glob(path: str) -> str:
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def _read_csv_group(
    spark: SparkSession, paths: list[str], header_line: str, required: list[str]
) -> DataFrame:
    headers = next(csv.reader([header_line.removeprefix("\ufeff")]))
    column_names = clean_headers(headers, required)
    schema = StructType([StructField(name, StringType()) for name in column_names])
    # Set lineSep explicitly: auto-detection would also rewrite line endings inside quoted values.
    line_sep = "\r\n" if header_line.endswith("\r") else "\n"
    return spark.read.csv(
        paths, schema, lineSep=line_sep, mode="FAILFAST", **_CSV_OPTIONS
    )
