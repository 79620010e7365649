"""Generate small calendar tables whose size is independent of data volume."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, explode, lit


def number_range(spark: SparkSession, start: int, end: int, column: str) -> DataFrame:
    """Return one row per integer from ``start`` to ``end``, inclusive."""
    return spark.range(start, end + 1, numPartitions=1).select(
        col("id").cast("int").alias(column)
    )


def date_range(spark: SparkSession, start: date, end: date, column: str) -> DataFrame:
    """Return one row per date from ``start`` to ``end``, inclusive."""
    offsets = number_range(spark, 0, (end - start).days, "offset")
    return offsets.select(date_add(lit(start), "offset").alias(column))


def date_list(spark: SparkSession, dates: Sequence[date], column: str) -> DataFrame:
    """Return one row for each of the given dates."""
    exploded_dates = explode(lit(list(dates)).cast("array<date>"))
    return spark.range(1, numPartitions=1).select(exploded_dates.alias(column))
