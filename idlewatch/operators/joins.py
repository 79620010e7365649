"""Skew-tolerant joins, for use wherever a single key may hold a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has few rows per key.

    No broadcast is forced: Spark broadcasts the lookup table if its size is under the session's
    threshold, and otherwise shuffles and splits the skewed partitions.

    Spark splits them only if both sides of the join come directly from a shuffle. A table that
    was just deduplicated on the join key is already partitioned by it, so a plain join would skip
    that shuffle and leave the hot key in one task. A null-safe comparison partitions by different
    expressions, so skew join optimization can still apply.

    Join keys are cast to string when only one side has them as strings.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    key_aliases = {key: f"_lookup_{key}" for key in on}
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    conditions = []
    for key, lookup_key in key_aliases.items():
        left, right = col(key), col(lookup_key)
        if not nulls_match:
            lookup_df = lookup_df.filter(right.isNotNull())
        if (left_types[key] == "string") != (right_types[key] == "string"):
            left = left.cast("string")
            right = right.cast("string")
        conditions.append(left.eqNullSafe(right))
    return df.join(lookup_df, conditions, how).drop(*key_aliases.values())


def flag_members(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the row's key exists in ``lookup_df``. Null keys never match."""
    lookup_keys = lookup_df.select(*on).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, lookup_keys, on).withColumn(flag_col, isnotnull(flag_col))
