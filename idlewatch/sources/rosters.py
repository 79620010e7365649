"""Read user and manager rosters from Parquet, CSV or xlsx files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft

from idlewatch.operators.joins import lookup_join
from idlewatch.operators.ordering import number_rows
from idlewatch.sources.headers import (
    ID_COLUMNS,
    REQUIRED_COLUMNS,
    InputError,
    normalize_headers,
)
from idlewatch.sources.roster_csv import read_roster_csv
from idlewatch.sources.site_files import read_workbook_folder
from idlewatch.sources.workbooks import Workbooks

FORMATS = ("parquet", "csv", "xlsx")


def scan_roster(
    spark: SparkSession,
    path: str,
    kind: str,
    file_format: str = "parquet",
    text_ids: bool = False,
) -> DataFrame:
    """Read a roster with normalized headers, validated columns and row order in ``src_pos``.

    ``path`` is a file, directory or glob. CSV files must include ``src_pos``. Workbooks, and
    Parquet files without it, are ordered by file path and then row number. IDs are strings in
    workbooks, keep their stored type in Parquet, and are bigint in CSV unless ``text_ids`` is set.
    """
    if file_format == "parquet":
        return _read_parquet(spark, path, kind)
    if file_format == "csv":
        return read_roster_csv(spark, path, kind, "string" if text_ids else "bigint")
    if file_format == "xlsx":
        return _read_xlsx(spark, path, kind)
    raise InputError(
        f"roster format must be one of {', '.join(FORMATS)}, not {file_format!r}"
    )


def normalize_roster(df: DataFrame, kind: str) -> DataFrame:
    """Validate a roster's required columns and normalize its headers and ID types."""
    roster = normalize_headers(df, ["src_pos", *REQUIRED_COLUMNS[kind]])
    id_types = {name: dtype for name, dtype in roster.dtypes if name in ID_COLUMNS}
    if "string" not in id_types.values():
        return roster
    # User and manager IDs share a key space, so cast both to string if either is a string.
    return roster.withColumns({name: col(name).cast("string") for name in id_types})


def with_source_position(df: DataFrame, file_col: str, row_col: str) -> DataFrame:
    """Replace the file and row number columns with ``src_pos``, a sort key combining both.

    Only the files are ranked. Each gets a range of 2**36 positions, which avoids sorting the rows.
    """
    ranked_files = number_rows(df.select(file_col).distinct(), [file_col])
    offsets = ranked_files.select(
        file_col, shiftleft(col("ordinal") - 1, 36).alias("src_pos")
    )
    joined = lookup_join(df, offsets, [file_col])
    return joined.withColumn("src_pos", col("src_pos") + col(row_col)).drop(
        file_col, row_col
    )


def _read_parquet(spark: SparkSession, path: str, kind: str) -> DataFrame:
    df = spark.read.parquet(path)
    if "src_pos" not in normalize_headers(df, REQUIRED_COLUMNS[kind]).columns:
        lineage_columns = {
            "_file": col("_metadata.file_path"),
            "_row": col("_metadata.row_index"),
        }
        df = with_source_position(df.withColumns(lineage_columns), "_file", "_row")
    return normalize_roster(df, kind)


def _read_xlsx(spark: SparkSession, path: str, kind: str) -> DataFrame:
    workbooks = Workbooks(
        read_workbook_folder(spark, path).withColumn("kind", lit(kind))
    )
    rejected = workbooks.refused().first()
    if rejected:
        detail = f" ({rejected.missing_columns})" if rejected.missing_columns else ""
        raise InputError(f"{rejected.file_path}: {rejected.verdict}{detail}")
    if workbooks.verdicts().isEmpty():
        raise InputError(f"no workbook at {path}")
    df = with_source_position(workbooks.rows(), "file_path", "row_no")
    return df.select("src_pos", *REQUIRED_COLUMNS[kind])
