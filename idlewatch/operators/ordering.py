"""Order-dependent operations that avoid sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    named_struct,
    sort_array,
    spark_partition_id,
)

from idlewatch.operators.joins import lookup_join
from idlewatch.session import materialize

# Positions are unique, so this also caps the number of fragments one task sorts for one group.
POSITIONS_PER_BUCKET = 1 << 16


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Column | str = "src_pos"
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row. Null is treated as a regular key value.

    Spark applies the limit before and after the shuffle, so a hot key shuffles one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def number_rows(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``ordinal`` (the 1-based row number) and ``n_total``, per ``within`` group or globally.

    Rows are range-partitioned and sorted, which splits large groups into slices. Only the row
    counts of those slices go through a window, to compute each slice's starting offset.
    ``order_by`` must be unique per group. Without groups, the result stays globally sorted.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*within)
    n_preceding = F.sum("_size").over(group_window.orderBy("_slice")) - col("_size")
    offsets = (
        partitioned.groupBy(*within, "_slice")
        .agg(count("*").alias("_size"), F.min("_id").alias("_first_id"))
        .select(
            *within,
            "_slice",
            (n_preceding + 1 - col("_first_id")).alias("_shift"),
            F.sum("_size").over(group_window).alias("n_total"),
        )
    )
    if not within:
        # Safe to broadcast: one row per partition, regardless of input size.
        offsets = broadcast(offsets)
    return lookup_join(
        partitioned, offsets, [*within, "_slice"], nulls_match=True
    ).select(*df.columns, (col("_id") + col("_shift")).alias("ordinal"), "n_total")


def concat_in_order(fragment: Column | str, order_by: Column | str) -> Column:
    """Return an aggregate that concatenates a bounded group's fragments in ascending order."""
    entry = named_struct(lit("order"), order_by, lit("piece"), fragment)
    return array_join(sort_array(collect_list(entry))["piece"], "")


def ordered_concat(
    df: DataFrame, keys: Sequence[str], fragment: Column, position_col: str = "src_pos"
) -> DataFrame:
    """Concatenate each key's fragments by ascending position into ``text``, with ``n_pieces``.

    Each group is salted into position buckets, which are sorted and concatenated in parallel. The
    final aggregation only concatenates the per-bucket results. The result is a single value, which
    Spark limits to 2 GB; output that may exceed this must be paginated.
    """
    bucket = floor(col(position_col) / POSITIONS_PER_BUCKET).alias("_stretch")
    return (
        df.select(*keys, bucket, position_col, fragment.alias("text"))
        .groupBy(*keys, "_stretch")
        .agg(
            concat_in_order("text", position_col).alias("text"),
            count("*").alias("n_pieces"),
        )
        .groupBy(*keys)
        .agg(
            concat_in_order("text", "_stretch").alias("text"),
            F.sum("n_pieces").alias("n_pieces"),
        )
    )


def exact_median(
    df: DataFrame, value_col: str, within: Sequence[str], tie_break: str
) -> DataFrame:
    """Return one row per group with the exact ``median`` of its non-null values.

    The built-in aggregate holds all values of a group in the memory of one task; this ranks them
    across tasks. ``tie_break`` must be unique per group and spreads repeated values across tasks.
    """
    values = df.filter(isnotnull(value_col)).select(*within, value_col, tie_break)
    midpoint_distance = F.abs(2 * col("ordinal") - col("n_total") - 1)
    return (
        number_rows(values, [value_col, tie_break], within)
        .filter(midpoint_distance <= 1)
        .groupBy(*within)
        .agg(avg(value_col).alias("median"))
    )
