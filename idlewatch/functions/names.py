"""Normalization and fuzzy matching of personal names and email addresses."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrays_overlap,
    exists,
    greatest,
    least,
    levenshtein,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    sequence,
    size,
    split,
    startswith,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from idlewatch.functions.text import SPACE_CLASS, normalize

# Maps lowercase Latin letters with diacritics to their ASCII base letters.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def normalize_text(text: Column | str) -> Column:
    """Strip and lowercase text, and remove both precomposed and combining accents."""
    unaccented = translate(
        normalize(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, normalize(text)).otherwise(
        regexp_replace(unaccented, r"\p{M}", "")
    )


def whole_name(name: Column | str) -> Column:
    """Return the normalized full name, given names first, or null if it has fewer than two words.

    "Surnames, Given names" is reordered. Markup, notes, nicknames and any lines after the first
    are discarded.
    """
    first_line = substring_index(normalize_text(name), "\n", 1)
    name_only = regexp_extract(first_line, rf"\A[\p{{L}},.'\-{SPACE_CLASS}]*", 0)
    given_first = regexp_replace(name_only, r"\A([^,]*),([^,]*)", "$2 $1 ")
    words = trim(regexp_replace(replace(given_first, lit("'")), r"\P{L}+", " "))
    return regexp_substr(words, lit(r"\A\S++ .*"))


def name_variants(name: Column | str) -> Column:
    """Return the full name and variants without its last one or two words, keeping at least two."""
    words = split(name, " ")
    lengths = sequence(greatest(size(words) - 2, lit(2)), size(words))
    return transform(lengths, lambda length: array_join(F.slice(words, 1, length), " "))


def names_match(left: Column | str, right: Column | str) -> Column:
    """Check whether full names are within edit distance 1. Either may omit trailing words."""
    lhs, rhs = split(left, " "), split(right, " ")
    min_words = least(size(lhs), size(rhs))
    lhs, rhs = (array_join(F.slice(words, 1, min_words), " ") for words in (lhs, rhs))
    return (levenshtein(lhs, rhs, 1) >= 0) | (levenshtein(left, right, 1) >= 0)


def local_part(address: Column | str) -> Column:
    """Return the part of an email address before the first @."""
    return substring_index(address, "@", 1)


def is_personal_address(address: Column | str, name: Column | str) -> Column:
    """Check whether a normalized address matches a full name, unlike a team or family mailbox.

    The local part must fuzzy-match a name variant, or combine a prefix of the given name with a
    later word of the name, as in "soto.ana", "a.soto" and "asoto".
    """
    local = local_part(address)
    words = split(name, " ")
    letters = regexp_replace(local, r"\P{L}", "")
    tokens = split(local, r"\P{L}+")
    trailing_words = F.slice(words, 2, size(words))

    def matches_variant(variant: Column) -> Column:
        return levenshtein(letters, replace(variant, lit(" ")), 2) >= 0

    has_given_prefix = exists(
        tokens, lambda token: (token != "") & startswith(name, token)
    )
    has_initial = letters.startswith(substring(name, 1, 1))
    return (
        exists(name_variants(name), matches_variant)
        | (has_given_prefix & arrays_overlap(tokens, trailing_words))
        | (has_initial & array_contains(trailing_words, substr(letters, lit(2))))
    )
