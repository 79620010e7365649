"""A blocked Bloom filter stored as a DataFrame, so that it scales with its input.

All bits for a value fall in one 64-bit word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007), so building is a bitwise OR aggregation and probing is a single equi-join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    isnotnull,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from idlewatch.functions.bitmaps import single_bit_mask
from idlewatch.operators.joins import lookup_join

# Sixteen bits per value, six of them set, gives a false positive rate of about 0.4%.
_VALUES_PER_WORD = 4
_BITS_PER_VALUE = 6
_SPARE_WORDS = 128


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a filter of a column's non-null values as rows of ``word_no``, ``bits``, ``n_words``."""
    non_null = df.filter(isnotnull(column))
    n_words = non_null.count() // _VALUES_PER_WORD + _SPARE_WORDS
    return (
        non_null.groupBy(_word_index(column, n_words).alias("word_no"))
        .agg(bit_or(_bit_mask(column)).alias("bits"))
        .withColumn("n_words", lit(n_words).cast("bigint"))
    )


def probe_bloom_filter(
    df: DataFrame, column: str, bloom_filter: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true for every value in the filter and for rare false positives."""
    first_row = bloom_filter.select("n_words").first()
    if first_row is None:
        return df.withColumn(flag_column, lit(False))
    indexed = df.withColumn("word_no", _word_index(column, first_row.n_words))
    missing_bits = _bit_mask(column).bitwiseAND(bitwise_not(zeroifnull("bits")))
    probed = lookup_join(indexed, bloom_filter.select("word_no", "bits"), ["word_no"])
    return probed.select(*df.columns, (missing_bits == 0).alias(flag_column))


def _word_index(column: str, n_words: int) -> Column:
    return pmod(xxhash64(column), lit(n_words))


def _bit_mask(column: str) -> Column:
    value_hash = xxhash64(lit("bits"), column)
    bits = [
        single_bit_mask(shiftrightunsigned(value_hash, 6 * n))
        for n in range(_BITS_PER_VALUE)
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
