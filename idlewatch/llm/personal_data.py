"""Finding and removing personal data and the terms that give it away, with built-in functions only.

Patterns find the protected entities. The corpus then shows which other terms reveal them: a term
discloses an entity to the extent that their pointwise mutual information approaches the entity's
own information content (Sánchez and Batet, "C-sanitized: A privacy model for document redaction and
sanitization", 2016). A term that discloses too much is generalised to its stem, or removed if the
stem discloses too much as well.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    forall,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log2,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from idlewatch.llm.columns import let
from idlewatch.llm.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_keyed_texts,
    rewrite_texts,
)
from idlewatch.operators.joins import lookup_join
from idlewatch.session import stage

TERM = "term"


class _PiiPattern(NamedTuple):
    """A kind of match: its pattern, and a far cheaper one that any text with a match also has."""

    name: str
    pattern: str
    hint: str


# Possessive repeats and the look-behinds keep matching linear in time and flat on the stack, also
# on runs of a million digits or letters. They do not change what matches.
_BASE_PII_PATTERNS = (
    _PiiPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    _PiiPattern(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", r"[0-9]\.[0-9]++\.[0-9]"
    ),
    _PiiPattern("card", r"[0-9](?:[ -]?[0-9])++", r"[0-9](?:[ -]?[0-9]){13}"),
    _PiiPattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]"),
)
BASE_KINDS = tuple(kind.name for kind in _BASE_PII_PATTERNS)
_LETTER = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = _PiiPattern(TERM, f"{_LETTER}+", "")
_STEM_LENGTH = 3


def find_personal_data(
    docs: DataFrame, max_disclosure: float = 0.8, protected_names: Sequence[str] = ()
) -> DataFrame:
    """One row per document that has personal data, with its ``spans`` by start and then kind.

    The entities are mail addresses, IPv4 addresses, card numbers that pass the Luhn check,
    international phone numbers and any ``protected_names``. A term becomes a span, in the documents
    that hold an entity, if it tells at least ``max_disclosure`` of that entity's information. The
    document at hand is not counted as evidence, so one meeting of a term and an entity proves
    nothing. All counts are over the whole corpus.

    A span has ``kind``, ``start`` and ``end`` in code points (end exclusive), the same in UTF-8
    bytes, and its ``replacement``. Matches of one kind are leftmost and do not overlap; those of
    different kinds may. Null and empty texts have no spans. Repeated rows give one result row and
    hold an entity once, though each adds to how common its terms are. An empty table gives an empty
    result.
    """
    kinds = [
        *_BASE_PII_PATTERNS,
        *([_build_name_pattern(protected_names)] if any(protected_names) else []),
    ]
    texts = select_keyed_texts(docs)
    suspects = stage(texts.filter(_matches_prefilter(kinds, col("text"))))
    entities = stage(
        _find_matches(suspects, kinds).filter(
            _is_valid_match(col("kind"), col("value"))
        )
    )
    revealing = stage(_find_revealing_terms(texts, suspects, entities, max_disclosure))

    masked = entities.withColumn("replacement", concat(lit("<"), "kind", lit(">")))
    order = array_position(
        lit([kind.name for kind in (*kinds, _TERM_PATTERN)]), col("kind")
    )
    earlier = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "order")
    reach = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    span = struct(
        "start", "order", "end", "kind", "byte_start", "byte_end", "replacement"
    )
    return (
        masked.unionByName(_find_term_spans(suspects, revealing))
        .withColumn("order", order)
        .withColumn("is_covered", col("end") <= coalesce(reach, lit(0)))
        .filter((col("kind") != TERM) | ~col("is_covered"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(span)).alias("spans"))
        .withColumn("spans", transform("spans", lambda span: span.dropFields("order")))
    )


def sanitise(docs: DataFrame, found: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with the ``found`` spans replaced in ``text``.

    Overlapping spans leave all their replacements and none of their text. ``n_chars``, if there is
    such a column, follows a changed text, so it does not tell how long the removed data was.
    """
    spans = col("spans")

    def rewrite(encoded: Column) -> Column:
        def piece(span: Column, reach: Column) -> Column:
            until = coalesce(span.byte_start, length(encoded))
            between = substring(encoded, reach + 1, until - reach).cast("string")
            return concat_ws("", between, span.replacement)

        return array_join(zip_with(spans, array_prepend("reaches", 0), piece), "")

    in_order = Window.partitionBy(*DOCUMENT_KEY).orderBy("place")
    ends = (
        found.select(*DOCUMENT_KEY, posexplode("spans").alias("place", "span"))
        .withColumn("reach", F.max("span.byte_end").over(in_order))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("place", "span", "reach"))).alias("all"))
        .select(
            *DOCUMENT_KEY,
            col("all.span").alias("spans"),
            col("all.reach").alias("reaches"),
        )
    )
    return rewrite_texts(docs, ends, lambda text: let(text.cast("binary"), rewrite))


def _build_name_pattern(names: Sequence[str]) -> _PiiPattern:
    longest_first = sorted(filter(None, names), key=len, reverse=True)
    pattern = f"(?iu:(?<!{_LETTER})(?:{'|'.join(map(re.escape, longest_first))})(?!{_LETTER}))"
    return _PiiPattern("name", pattern, pattern)


def _matches_prefilter(kinds: Sequence[_PiiPattern], text: Column) -> Column:
    """Whether a text has the hint of any kind. Most have neither a digit nor an at sign."""
    hinted = text.rlike("[0-9@]") & text.rlike(
        "|".join(kind.hint for kind in _BASE_PII_PATTERNS)
    )
    for kind in kinds[len(_BASE_PII_PATTERNS) :]:
        hinted |= text.rlike(kind.hint)
    return hinted


def _find_matches(texts: DataFrame, kinds: Sequence[_PiiPattern]) -> DataFrame:
    """One row per match, with its ``kind``, ``value`` and offsets.

    Splitting a text by a pattern gives the gaps between its matches, so a running sum over the
    lengths of gaps and matches gives the offsets in one pass.
    """
    text, value = col("text"), col("value")

    def matches_of(kind: _PiiPattern) -> Column:
        def describe(match: Column, gap: Column) -> Column:
            return struct(
                lit(kind.name).alias("kind"),
                match.alias("value"),
                (length(gap) + length(match)).alias("n_chars"),
                (octet_length(gap) + octet_length(match)).alias("n_bytes"),
            )

        found = regexp_extract_all(text, lit(kind.pattern), 0)
        described = zip_with(found, split(text, kind.pattern), describe)
        return when(text.rlike(kind.hint), described)

    matches = flatten(array_compact(array(*map(matches_of, kinds))))
    so_far = Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("place")
    end, byte_end = (
        F.sum(size).over(so_far).cast("int") for size in ("n_chars", "n_bytes")
    )
    return (
        texts.select(*DOCUMENT_KEY, posexplode(matches).alias("place", "match"))
        .select(*DOCUMENT_KEY, "place", "match.*")
        .filter(isnotnull(value))
        .repartition(*DOCUMENT_KEY)
        .distinct()
        .select(
            *DOCUMENT_KEY, "kind", value, end.alias("end"), byte_end.alias("byte_end")
        )
        .withColumn("start", col("end") - length(value))
        .withColumn("byte_start", col("byte_end") - octet_length(value))
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_match(kind: Column, value: Column) -> Column:
    n_digits = length(_extract_digits(value))
    is_address = forall(split(value, r"\."), lambda part: part.try_cast("int") <= 255)
    return (
        when(kind == "ip", is_address)
        .when(
            kind == "card",
            when(n_digits.between(14, 19), _passes_luhn(_extract_digits(value))),
        )
        .when(kind == "phone", n_digits.between(10, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def weigh(digit: Column, place: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(place % 2 == 1, doubled).otherwise(digit).cast("int")

    weighed = transform(regexp_extract_all(reverse(digits), lit("."), 0), weigh)
    return aggregate(weighed, lit(0), lambda so_far, digit: so_far + digit) % 10 == 0


def _stem(term: Column) -> Column:
    return concat(substring(term, 1, _STEM_LENGTH), lit("*"))


def _terms_and_stems(text: Column) -> Column:
    terms = array_distinct(
        regexp_extract_all(lower(text), lit(_TERM_PATTERN.pattern), 0)
    )
    return let(
        terms, lambda found: concat(found, array_distinct(transform(found, _stem)))
    )


def _shared_entity_documents(entities: DataFrame) -> DataFrame:
    """Which documents hold each ``entity`` that more than one does, and how many (``n_entity``).

    Entities that are in exactly the same documents have the same statistics, and are merged. So a
    directory page and its mirror pair their terms with one entity and not with thousands.
    """
    is_number = col("kind").isin("card", "phone")
    spelling = when(is_number, _extract_digits(col("value"))).otherwise(lower("value"))
    held = entities.select(
        *DOCUMENT_KEY, concat_ws(":", "kind", spelling).alias("spelling")
    ).distinct()
    shared = (
        held.groupBy("spelling")
        .agg(
            count("*").alias("n_entity"),
            bit_xor(xxhash64(*DOCUMENT_KEY)).alias("entity"),
        )
        .filter(col("n_entity") > 1)
    )
    return lookup_join(held, shared, ["spelling"], "inner").drop("spelling").distinct()


def _find_revealing_terms(
    texts: DataFrame, suspects: DataFrame, entities: DataFrame, max_disclosure: float
) -> DataFrame:
    """Per document, the terms and stems that disclose too much of an entity that it holds."""
    n_documents = texts.count()
    terms = explode(_terms_and_stems(col("text"))).alias(TERM)
    frequencies = texts.select(terms).groupBy(TERM).agg(count("*").alias("n_term"))
    holdings = stage(_shared_entity_documents(entities))

    def discloses(n_together: Column) -> Column:
        content = log2(n_documents / col("n_entity"))
        mutual = log2((n_together - 1) / col("n_term")) + content
        return (mutual > 0) & (mutual >= max_disclosure * content)

    held_terms = join_on_document_key(suspects, holdings, "left_semi").select(
        *DOCUMENT_KEY, terms
    )
    counted = lookup_join(
        held_terms, frequencies.filter(col("n_term") > 1), [TERM], "inner"
    )
    # A pair that would not disclose even if the two always came together need not be counted.
    pairs = stage(
        join_on_document_key(counted, holdings, "inner")
        .filter(discloses(least("n_entity", "n_term")))
        .distinct()
    )
    disclosing = (
        pairs.groupBy("entity", TERM, "n_entity", "n_term")
        .count()
        .filter(discloses(col("count")))
        .select("entity", TERM)
    )
    return (
        lookup_join(pairs, disclosing, ["entity", TERM], "left_semi")
        .select(*DOCUMENT_KEY, TERM)
        .distinct()
    )


def _find_term_spans(suspects: DataFrame, revealing: DataFrame) -> DataFrame:
    """Every occurrence of a revealing term, with its stem or nothing as its ``replacement``."""
    is_stem = col(TERM).endswith("*")
    stems = revealing.filter(is_stem).select(
        *DOCUMENT_KEY, col(TERM).alias("stem"), is_stem.alias("tells")
    )
    terms = revealing.filter(~is_stem).withColumn("stem", _stem(col(TERM)))
    stem_is_safe = isnull("tells") & (length(TERM) > _STEM_LENGTH)
    replacements = lookup_join(
        terms, stems, [*DOCUMENT_KEY, "stem"], nulls_match=True
    ).select(
        *DOCUMENT_KEY,
        TERM,
        when(stem_is_safe, col("stem")).otherwise("").alias("replacement"),
    )
    located = _find_matches(
        join_on_document_key(suspects, terms, "left_semi"), [_TERM_PATTERN]
    )
    located = located.withColumn(TERM, lower("value"))
    return lookup_join(
        located, replacements, [*DOCUMENT_KEY, TERM], "inner", nulls_match=True
    ).drop(TERM)
