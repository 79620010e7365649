"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    btrim,
    exp,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

_SAMPLING_RESOLUTION = 1 << 53
# Common second-level suffixes under country-code TLDs, such as "co.uk" or "gob.cl".
_COUNTRY_SUFFIX_PATTERN = r"\.(?:ac|co|com|edu|gob|gov|net|org)\.[a-z]{2}\z"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An expression referenced directly inside a lambda is re-evaluated for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, using the much faster ``lower`` when the text is all ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def index_array(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(lambda left, right: left + right, terms)


def softmax(scores: Column) -> Column:
    """Convert an array of log weights to probabilities."""

    def normalize(weights: Column) -> Column:
        weight_sum = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
        return let(
            weight_sum,
            lambda divisor: transform(weights, lambda weight: weight / divisor),
        )

    def exponentiate(logits: Column) -> Column:
        return let(
            array_max(logits), lambda x_max: transform(logits, lambda x: exp(x - x_max))
        )

    return let(let(scores, exponentiate), normalize)


def draw(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudorandom number in [0, 1)."""
    return pmod(xxhash64(*columns), lit(_SAMPLING_RESOLUTION)) / _SAMPLING_RESOLUTION


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL with or without a scheme, or null if it has no host."""
    host = regexp_extract(url, r"^\s*(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1)
    return nullif(lower(btrim(host, lit("."))), lit(""))


def extract_domain(host: Column) -> Column:
    """Return the registered domain of a host, or null if the host contains no dot."""
    last_three, last_two = (
        substring_index(host, ".", -n_labels) for n_labels in (3, 2)
    )
    return when(host.rlike(_COUNTRY_SUFFIX_PATTERN), last_three).when(
        host.contains("."), last_two
    )


def extract_first_path_segment(url: Column | str) -> Column:
    """Return the first directory segment of a URL path, or null if it has none."""
    segment = regexp_extract(url, r"^(?:[^/?#]*//)?+[^/?#]*/([^/?#]*)/", 1)
    return nullif(segment, lit(""))
