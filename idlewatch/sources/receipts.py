"""Reader for the receipts that record a mailer's delivery attempts."""

from pyspark.sql import DataFrame, SparkSession

from idlewatch.sources.headers import InputError, normalize_headers

# Receipt schema. In JSON, entity_id is read as a string to support numeric and string roster IDs.
_COLUMNS = {
    "receipt_id": "BIGINT",
    "run_date": "DATE",
    "kind": "STRING",
    "entity_id": "STRING",
    "recipient": "STRING",
    "ok": "BOOLEAN",
    "error_text": "STRING",
    "attempted_at": "TIMESTAMP_NTZ",
}


def scan_receipts(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read receipts from Parquet or JSON Lines, failing on malformed records."""
    if file_format == "parquet":
        return normalize_headers(spark.read.parquet(path), list(_COLUMNS))
    if file_format in ("json", "jsonl"):
        schema = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMNS.items())
        return spark.read.json(path, schema, mode="FAILFAST")
    raise InputError(f"receipt format must be parquet or json, not {file_format!r}")
