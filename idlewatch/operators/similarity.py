"""Fuzzy matching of strings that differ by at most one insertion, deletion or substitution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

# Strings longer than the longest valid email address get a fixed number of keys instead of one
# per character, so that the cost per string stays linear in its length.
_LONG_TEXT_THRESHOLD = 320
_NUM_BLOCKS = 64
# Characters per span: enough to distinguish most strings, and few enough to shuffle key by key.
_SPAN_LENGTH = 8
# Suffix lengths are rounded down to a multiple of this, so one extra character rarely matters.
_END_STEP = 4
# Target mean number of keys per partition. A partition with over twice as many is skewed.
_KEYS_PER_PARTITION = 250_000


def fuzzy_join(
    left: DataFrame, right: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Join two deduplicated DataFrames on strings within edit distance 1, adding ``n_edits``.

    Rows must match exactly on the ``within`` columns. The first remaining column on each side is
    the string to compare. Any others are passed through and must be named differently on each side.

    Two matching strings become equal after deleting at most one character from each, so they are
    joined on hashes of those deletion variants. Only strings within two edits share such a key,
    no matter how many have the same prefix or domain.

    Both inputs are scanned eagerly to size the partitions, so materialize expensive inputs first.
    """
    left_col = left.drop(*within).columns[0]
    right_col = right.drop(*within).columns[0]
    left_tagged = left.withColumnRenamed(left_col, "_text").withColumn(
        "_is_left", lit(True)
    )
    right_tagged = right.withColumnRenamed(right_col, "_text").withColumn(
        "_is_left", lit(False)
    )
    partitioned_keys, unpartitioned_keys = _build_blocking_keys(
        left_tagged.unionByName(right_tagged, allowMissingColumns=True)
    )

    def join_sides(keys: DataFrame, on: Sequence[str], join_hint: str) -> DataFrame:
        left_keys = keys.filter("_is_left").withColumnRenamed("_text", left_col)
        right_keys = keys.filter("NOT _is_left").withColumnRenamed("_text", right_col)
        left_keys = left_keys.select(*left.columns, *on)
        right_keys = right_keys.select(*right.columns, *on)
        return left_keys.hint(join_hint).join(right_keys, [*within, *on]).drop(*on)

    # Identical strings match on every one of their keys, so skip computing their edit distance.
    n_edits = when(col(left_col) == col(right_col), 0)
    n_edits = n_edits.otherwise(levenshtein(left_col, right_col, 1))
    # Prevent a broadcast: Spark's size estimates ignore that each string has dozens of keys.
    # A shuffle hash join is safe for the partitioned keys, since none of their partitions is skewed.
    return (
        join_sides(partitioned_keys, ["_partition", "_key"], "shuffle_hash")
        .unionByName(join_sides(unpartitioned_keys, ["_key"], "merge"))
        .withColumn("n_edits", n_edits)
        .filter(col("n_edits") >= 0)
        .distinct()
    )


def _build_blocking_keys(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the blocking keys co-located with their matches by ``_partition``, and all the others.

    Each string is shuffled once per character span, and its keys are generated after the shuffle.
    Only long strings and spans in skewed partitions still need to be shuffled key by key.
    """
    length = F.length("_text")
    short_texts = df.filter(length <= _LONG_TEXT_THRESHOLD + 1)
    n_keys = short_texts.agg(F.sum(length + 1)).first()[0] or 0
    n_partitions = n_keys // _KEYS_PER_PARTITION + 2
    spans = _split_into_spans(short_texts, n_partitions, crowded=[])
    if skewed_partitions := _find_skewed_partitions(spans):
        spans = _split_into_spans(short_texts, n_partitions, skewed_partitions)
        skewed_partitions = _find_skewed_partitions(spans)
    is_skewed = col("_partition").isin(skewed_partitions)
    partitioned_spans = spans.filter(~is_skewed).repartitionById(
        n_partitions, "_partition"
    )
    skewed_spans = spans.filter(is_skewed).drop("_partition").distinct()
    long_text_keys = (
        df.filter(length > _LONG_TEXT_THRESHOLD)
        .withColumn("_length", explode(array(length, length - 1)))
        .withColumn("_block", explode(sequence(lit(0), lit(_NUM_BLOCKS - 1))))
        .select(*df.columns, _hash_excluding_block(col("_text")).alias("_key"))
    )
    return _with_deletion_keys(partitioned_spans), _with_deletion_keys(
        skewed_spans
    ).unionByName(long_text_keys)


def _split_into_spans(
    df: DataFrame, n_partitions: int, crowded: list[int]
) -> DataFrame:
    """Return one row per span ``text[_start:_end]`` and ``_partition`` to search for its edits.

    The partition is derived from the text outside the span, so edits inside it have no effect.
    Each string is split into a prefix and a remainder. The remainder is split further if it maps
    to a skewed partition (listed in ``crowded``), e.g. when many strings share a prefix.
    """
    start = col("_start")
    end = col("_end")
    width = col("_width")
    length = F.length("_text")

    def get_partition_id(prefix_length: Column, suffix_length: Column) -> Column:
        suffix = F.right("_text", suffix_length - suffix_length % _END_STEP)
        return pmod(F.hash(F.left("_text", prefix_length), suffix), lit(n_partitions))

    is_remainder_skewed = get_partition_id(lit(_SPAN_LENGTH), lit(0)).isin(crowded)
    # The suffix length is measured on the shorter string of a pair, which may be on either side.
    partition_ids = array(
        get_partition_id(start, length - end), get_partition_id(start, length - 1 - end)
    )
    return (
        df.withColumn(
            "_width",
            when(is_remainder_skewed, _SPAN_LENGTH).otherwise(_LONG_TEXT_THRESHOLD),
        )
        .withColumn("_end", explode(sequence(lit(_SPAN_LENGTH), length + width, width)))
        .withColumn("_start", greatest(end - width, lit(0)))
        .withColumn("_partition", explode(array_distinct(partition_ids)))
        .drop("_width")
    )


def _find_skewed_partitions(spans: DataFrame) -> list[int]:
    n_keys = least("_end", F.length("_text")) - col("_start") + 1
    key_counts = spans.groupBy("_partition").agg(F.sum(n_keys).alias("n_keys"))
    skewed_partitions = key_counts.filter(col("n_keys") > 2 * _KEYS_PER_PARTITION)
    return [partition_id for partition_id, _ in skewed_partitions.collect()]


def _with_deletion_keys(spans: DataFrame) -> DataFrame:
    """Generate a ``_key`` for the original string and each distinct deletion variant in the span."""
    text = col("_text")
    start = col("_start")
    position = col("_place")
    is_repeated_char = substring(text, position, 1) == substring(text, position - 1, 1)
    variant = when(
        position > start, overlay(text, lit(""), position, lit(1))
    ).otherwise(text)
    return (
        spans.withColumn(
            "_place", explode(sequence(start, least("_end", F.length(text))))
        )
        .filter((position <= start + 1) | ~is_repeated_char)
        .withColumn("_key", xxhash64(variant))
        .drop("_start", "_end", "_place")
    )


def _hash_excluding_block(text: Column) -> Column:
    """Hash a long string minus one block, using the block boundaries of a pair's shorter string."""
    length = col("_length").cast("bigint")
    block = col("_block")
    prefix_length = floor(length * block / _NUM_BLOCKS).cast("int")
    suffix_length = (length - floor(length * (block + 1) / _NUM_BLOCKS)).cast("int")
    return xxhash64(
        length, block, F.left(text, prefix_length), F.right(text, suffix_length)
    )
