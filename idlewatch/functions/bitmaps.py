"""Bitmaps that store sets of small integers in 64-bit words."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    lit,
    pmod,
    shiftleft,
    when,
    zeroifnull,
)

WORD_BITS = 64


def single_bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``value`` modulo 64 set."""
    bit_index = pmod(value, WORD_BITS).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)


def count_distinct_below(value: Column, limit: int) -> Column:
    """Return an aggregate that counts a group's distinct integers from 0 to ``limit`` - 1.

    Unlike ``count_distinct``, it needs no extra shuffle and its aggregation buffer has a fixed size.
    Counts of the same column with different limits share that buffer.
    """
    counts = []
    for start in range(0, limit, WORD_BITS):
        word = bit_or(
            when(value.between(start, start + WORD_BITS - 1), single_bit_mask(value))
        )
        excess_bits = max(start + WORD_BITS - limit, 0)
        counts.append(zeroifnull(bit_count(shiftleft(word, excess_bits))))
    return sum(counts)
