"""Streaming file sources for the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from idlewatch.sources.site_files import stream_workbook_folder
from idlewatch.sources.stored import glob_paths
from idlewatch.sources.tables import Tables

SCHEMAS = {
    "users_raw": "src_pos BIGINT, id_usuario BIGINT, nombre STRING, correo STRING, "
    "ultimo_login STRING, id_jefatura BIGINT",
    "receipts": "receipt_id BIGINT, run_date DATE, kind STRING, entity_id BIGINT, "
    "recipient STRING, ok BOOLEAN, error_text STRING, attempted_at TIMESTAMP_NTZ",
    "logins": "login_id BIGINT, id_usuario BIGINT, login_at TIMESTAMP_NTZ, "
    "received_at TIMESTAMP_NTZ, canal STRING",
    "workbook_files": "file_path STRING, site STRING, kind STRING, file_bytes BINARY",
}

# Input bytes per cluster core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 1 << 30


def read_feed(tables: Tables, name: str) -> DataFrame:
    """Stream a table's existing and new Parquet files with an explicit schema."""
    # A plain path would have to be a folder; a glob also matches a table that is a single file.
    return (
        _create_stream_reader(tables)
        .schema(SCHEMAS[name])
        .parquet(tables.path(f"{{{name}}}"))
    )


def has_workbook_table(tables: Tables) -> bool:
    """Return whether the site workbooks are stored in a table rather than as raw xlsx files."""
    return bool(glob_paths(tables.spark, tables.path("workbook_files")))


def read_workbook_feed(tables: Tables) -> DataFrame:
    """Stream the site workbooks from their table, falling back to the folder's xlsx files."""
    if has_workbook_table(tables):
        return read_feed(tables, "workbook_files")
    return stream_workbook_folder(_create_stream_reader(tables), tables.folder)


def _create_stream_reader(tables: Tables) -> DataStreamReader:
    batch_bytes = BATCH_BYTES_PER_CORE * tables.spark.sparkContext.defaultParallelism
    return tables.spark.readStream.option("maxBytesPerTrigger", batch_bytes)
