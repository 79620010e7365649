"""Read and write ledgers of notified addresses stored outside the state directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from idlewatch.sources.headers import InputError, normalize_headers
from idlewatch.sources.ledger_files import HEADER, has_value, unquote
from idlewatch.sources.lines import get_first_lines
from idlewatch.sources.optional import load_if_present
from idlewatch.sources.stored import empty_table


def scan_ledger(
    spark: SparkSession, path: str, kind: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a Parquet or CSV ledger as ``kind`` and ``correo``, without normalizing addresses.

    A missing path yields an empty ledger. Any other read failure is raised, because ignoring it
    would re-notify everyone.
    """
    if file_format == "parquet":
        entries = load_if_present(spark.read.format("parquet"), path)
    elif file_format == "csv":
        lines = load_if_present(spark.read.format("text"), path)
        entries = None if lines is None else _parse_csv_entries(lines)
    else:
        raise InputError(f"ledger format must be parquet or csv, not {file_format!r}")
    if entries is None:
        entries = empty_table(spark, "correo STRING")
    return normalize_headers(entries, ["correo"]).select(
        lit(kind).alias("kind"), col("correo").cast("string")
    )


def write_ledger_csv(entries: DataFrame, path: str) -> None:
    """Write a ledger's non-null addresses, unchanged, to a new directory of single-column CSVs."""
    entries.select("correo").dropna().write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _parse_csv_entries(lines: DataFrame) -> DataFrame:
    """Validate headers and parse one address per line, which keeps large files splittable."""
    non_empty_lines = lines.filter(has_value(col("value")))
    address = unquote(col("value"))
    headerless_file = get_first_lines(non_empty_lines).filter(address != HEADER).first()
    if headerless_file:
        raise InputError(f"{headerless_file.file_path}: missing_header")
    return non_empty_lines.filter(address != HEADER).select(address.alias("correo"))
