"""Read folders of site files into the schemas of the workbook and ledger file tables.

Each site has a subfolder with its two rosters and its two ledgers. A file is of kind ``manager``
if its name matches a pattern, and otherwise of kind ``user``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    regexp_replace,
    replace,
    split,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from idlewatch.policy import MANAGER, USER

MANAGER_FILE_PATTERN = "(?i)jefatura|responsable|manager"

_WORKBOOK_READ_OPTIONS = {
    "pathGlobFilter": "*.[xX][lL][sS][xX]",
    "recursiveFileLookup": True,
}
_LEDGER_READ_OPTIONS = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": True}
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def read_workbook_folder(
    spark: SparkSession, folder: str, manager_pattern: str = MANAGER_FILE_PATTERN
) -> DataFrame:
    """Read xlsx files recursively as ``file_path``, ``site``, ``kind`` and ``file_bytes``."""
    files = spark.read.load(folder, "binaryFile", **_WORKBOOK_READ_OPTIONS)
    return _as_site_files(_with_empty_files(files), manager_pattern)


def stream_workbook_folder(
    reader: DataStreamReader, folder: str, manager_pattern: str = MANAGER_FILE_PATTERN
) -> DataFrame:
    """Streaming version of ``read_workbook_folder``. Files must be complete when they appear.

    A zero-byte file triggers a batch but produces no row; use ``read_empty_workbooks`` for those.
    """
    files = reader.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, **_WORKBOOK_READ_OPTIONS
    )
    return _as_site_files(files, manager_pattern)


def read_empty_workbooks(
    spark: SparkSession, folder: str, manager_pattern: str = MANAGER_FILE_PATTERN
) -> DataFrame:
    """Return the ``read_workbook_folder`` rows for zero-byte files, without opening any file."""
    files = spark.read.load(folder, "binaryFile", **_WORKBOOK_READ_OPTIONS)
    return _as_site_files(_list_empty_files(files), manager_pattern)


def read_ledger_folder(
    spark: SparkSession, folder: str, manager_pattern: str = MANAGER_FILE_PATTERN
) -> DataFrame:
    """Read CSV files recursively as ``file_path``, ``site``, ``kind`` and ``file_text``."""
    files = spark.read.load(folder, "binaryFile", **_LEDGER_READ_OPTIONS)
    files = _as_site_files(_with_empty_files(files), manager_pattern)
    return files.withColumn("file_text", col("file_bytes").cast("string")).drop(
        "file_bytes"
    )


def _as_site_files(files: DataFrame, manager_pattern: str) -> DataFrame:
    path_parts = split("path", "/")
    is_manager = element_at(path_parts, -1).rlike(manager_pattern)
    return files.select(
        col("path").alias("file_path"),
        element_at(path_parts, -2).alias("site"),
        when(is_manager, MANAGER).otherwise(USER).alias("kind"),
        col("content").alias("file_bytes"),
    )


def _with_empty_files(files: DataFrame) -> DataFrame:
    return files.select("path", "content").unionByName(_list_empty_files(files))


def _list_empty_files(files: DataFrame) -> DataFrame:
    """Return a row for each zero-byte file.

    Spark lists these files but produces no rows for them, so they would otherwise skip validation.
    Its file listing is converted to a DataFrame without leaving the JVM.
    """
    spark = files.sparkSession
    jvm = files.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    listing = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    uri = replace(regexp_replace("value", "^([^/]*):///", "$1:/"), lit("+"), lit("%2B"))
    paths = DataFrame(listing.toDF(), spark).select(url_decode(uri).alias("path"))
    return paths.join(files.select("path"), "path", "left_anti").withColumn(
        "content", lit(b"")
    )
