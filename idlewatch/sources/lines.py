"""Helpers for reading the first line of text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by, monotonically_increasing_id, struct

from idlewatch.session import resolve_hadoop_path


def peek_first_line(spark: SparkSession, location: str) -> str:
    """Return a file's first non-blank line, or an empty string, without scanning the rest.

    This runs on the driver because a Spark scan cannot stop at the first line of each file.
    """
    hadoop = spark._jvm.org.apache.hadoop
    file_system, path = resolve_hadoop_path(spark, location)
    codec = hadoop.io.compress.CompressionCodecFactory(file_system.getConf()).getCodec(
        path
    )
    stream = file_system.open(path)
    line = hadoop.io.Text()
    try:
        reader = hadoop.util.LineReader(
            codec.createInputStream(stream) if codec else stream, b"\n"
        )
        while reader.readLine(line):
            if (text := line.toString()).strip():
                return text
        return ""
    finally:
        stream.close()


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return the first line (``value``) per ``file_path`` of an optionally filtered text scan."""
    position = struct("_metadata.file_block_start", monotonically_increasing_id())
    return (
        lines.select("value", "_metadata.file_path", position.alias("place"))
        .groupBy("file_path")
        .agg(min_by("value", "place").alias("value"))
    )
