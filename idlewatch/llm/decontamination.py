"""Finding benchmark passages in training documents by winnowing, with built-in functions only.

A window of t words holds t - k + 1 word k-grams, and its fingerprint is the least of their hashes
(Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting", 2003). Equal windows
have equal fingerprints, so no shared window is missed, while neighbouring windows mostly share
theirs, so only a fraction of the positions is looked up. Each fingerprint that the benchmark also
has is extended to the windows around it, and those are compared word for word.

Winnowing guarantees nothing below t words. Shorter items are therefore looked up at every position,
by the hash of their opening words, in the same scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    explode_outer,
    greatest,
    inline,
    isnotnull,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from idlewatch.llm.columns import ascii_lower, index_array, let
from idlewatch.llm.documents import DOCUMENT_KEY, select_keyed_texts
from idlewatch.operators.joins import lookup_join
from idlewatch.session import stage, store_with_metrics

# In lower-case text: any run of digits, ASCII letters and characters beyond ASCII.
_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
# Texts are handled in overlapping stretches of this many words, which bounds the size of a row.
_CHUNK_WORDS = 4096
_ROW_OVERHEAD_BYTES = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 5,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """One row per input row with ``n_words``, ``n_hit``, the ``hits`` and their ``item_ids``.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole of a shorter
    item. ``hits`` has the ``start`` and ``end`` (in words, end exclusive) of every occurrence of a
    window, and ``n_hit`` counts the words that they cover. ``item_ids`` are sorted as text.

    While the benchmark's windows measure at most ``max_broadcast_bytes`` they are broadcast, and
    the corpus is scanned without shuffling text. Beyond that the same joins shuffle.

    Null texts have no words, and items without words match nothing. An item without an id marks
    words but is not listed; items that share an id are listed once. Repeated rows each get the same
    result. An empty benchmark hits nothing, and an empty corpus gives an empty result.
    """
    gram_words = min(gram_words, window_words)
    words = col("words")
    windows, (n_bytes, shortest) = store_with_metrics(
        stage,
        _benchmark_windows(benchmark, window_words),
        F.sum(octet_length(array_join(words, " ")) + lit(_ROW_OVERHEAD_BYTES)),
        coalesce(F.min(size(words)), lit(window_words)),
    )
    least_hash = array_min(_ngram_hashes(words, gram_words))
    fingerprint = when(
        size(words) < window_words, _prefix_hash(words, lit(0), shortest)
    )
    known = windows.select(fingerprint.otherwise(least_hash), size(words)).distinct()
    known = known.toDF("fingerprint", "length")
    items = windows.select(array_join(words, " "), "item_id", lit(True))
    items = items.toDF("window", "item_id", "is_hit")
    if (n_bytes or 0) <= max_broadcast_bytes:
        known = broadcast(known)
        items = broadcast(items)

    fingerprints = _winnow(
        _split_into_chunks(docs, window_words), window_words, gram_words, shortest
    )
    found = (
        _extend_matches(
            lookup_join(fingerprints, known, ["fingerprint"]), items, window_words
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            count_if("stands_for_row").cast("int").alias("n_rows"),
            F.max("n_words").cast("bigint").alias("n_words"),
            sort_array(collect_set("hit")).alias("hits"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    each_row = found.withColumn("copy", explode(index_array(col("n_rows"))))
    n_hit = _count_covered_positions(col("hits")).alias("n_hit")
    return each_row.select(*DOCUMENT_KEY, "n_words", n_hit, "hits", "item_ids")


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(_WORD_PATTERN), 0)


def _ngram_hashes(words: Column, gram_words: Column | int) -> Column:
    def over(hashes: Column) -> Column:
        starts = index_array(size(hashes) - gram_words + 1)
        return transform(
            starts, lambda at: xxhash64(F.slice(hashes, at + 1, gram_words))
        )

    return let(transform(words, lambda word: xxhash64(word)), over)


def _prefix_hash(words: Column, at: Column, n_words: int) -> Column:
    return xxhash64(*[words[at + step] for step in range(n_words)])


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def windows_of(words: Column) -> Column:
        starts = index_array(greatest(size(words) - window_words + 1, lit(1)))
        return transform(starts, lambda at: F.slice(words, at + 1, window_words))

    windows = explode(let(_tokenize(col("text").cast("string")), windows_of)).alias(
        "words"
    )
    listed = benchmark.select(col("item_id").cast("string"), windows)
    return listed.filter(size("words") > 0).distinct()


def _split_into_chunks(docs: DataFrame, window_words: int) -> DataFrame:
    """The ``words`` from each ``offset`` on. Every row has a stretch, if only an empty one."""

    def cut(words: Column) -> Column:
        last = greatest(size(words) - 1, lit(0))
        return transform(
            sequence(lit(0), last, lit(_CHUNK_WORDS)),
            lambda offset: struct(
                size(words).alias("n_words"),
                offset.alias("offset"),
                F.slice(words, offset + 1, _CHUNK_WORDS + window_words - 1).alias(
                    "words"
                ),
            ),
        )

    return select_keyed_texts(docs).select(
        *DOCUMENT_KEY, inline(let(_tokenize(col("text")), cut))
    )


def _winnow(
    stretches: DataFrame, window_words: int, gram_words: int, shortest: int
) -> DataFrame:
    """Each ``fingerprint``, with the ``start`` of the first window that has it and the words there.

    One more row, that of the place before the first word, stands for each input row. So clean
    documents come out of the same scan.
    """
    n_grams = window_words - gram_words + 1
    at, words, grams, least = map(col, ("at", "words", "grams", "least"))
    n_places = greatest(F.least(size(words) - shortest + 1, lit(_CHUNK_WORDS)), lit(0))
    hashes = [grams[at + step] for step in range(n_grams)]
    has_window = at.between(0, size(words) - window_words)
    places = (
        stretches.withColumn("grams", _ngram_hashes(words, gram_words))
        .withColumn("at", explode(sequence(lit(-1), n_places - 1)))
        .withColumn(
            "least", when(has_window, F.least(*hashes) if n_grams > 1 else hashes[0])
        )
    )
    # The least hash moves on when one as low comes in, or when it has just left the window.
    has_moved = when(at == 0, True).otherwise(
        (hashes[-1] == least) | (grams[at - 1] < least)
    )
    winnowed = when(has_window, when(has_moved, least))
    stands_for_row = (at < 0) & (col("offset") == 0)
    if shortest < window_words:
        both = array(winnowed, when(at >= 0, _prefix_hash(words, at, shortest)))
        places = places.select("*", posexplode(both).alias("scheme", "fingerprint"))
        stands_for_row &= col("scheme") == 0
    else:
        places = places.withColumn("fingerprint", winnowed)
    return places.filter(isnotnull("fingerprint") | stands_for_row).select(
        *DOCUMENT_KEY,
        "n_words",
        "fingerprint",
        stands_for_row.alias("stands_for_row"),
        (col("offset") + at).alias("start"),
        when(at >= 0, F.slice(words, at + 1, n_grams + window_words - 1)).alias(
            "words"
        ),
    )


def _extend_matches(
    fingerprints: DataFrame, items: DataFrame, window_words: int
) -> DataFrame:
    """Compare the windows of each matched fingerprint, which has a ``length``, with the items."""
    start = col("start") + col("step")
    length = col("length")
    step = col("step")
    n_windows = F.least(size("words") - length + 1, when(length < window_words, 1))
    windows = (
        fingerprints.filter(length.isNotNull() | col("stands_for_row"))
        .withColumn("step", explode_outer(index_array(n_windows)))
        .withColumn("window", array_join(F.slice("words", step + 1, length), " "))
    )
    hit = when(
        col("is_hit"), struct(start.alias("start"), (start + length).alias("end"))
    )
    return (
        lookup_join(windows, items, ["window"])
        .filter(col("is_hit") | col("stands_for_row"))
        .select(*DOCUMENT_KEY, "n_words", "stands_for_row", hit.alias("hit"), "item_id")
    )


def _count_covered_positions(hits: Column) -> Column:
    """How many positions lie in at least one of the sorted spans."""

    def add(so_far: Column, hit: Column) -> Column:
        reach = greatest(hit.end, so_far.reach)
        n = so_far.n + reach - greatest(hit.start, so_far.reach)
        return struct(n.alias("n"), reach.alias("reach"))

    nothing = struct(lit(0).alias("n"), lit(0).alias("reach"))
    return aggregate(hits, nothing, add, lambda so_far: so_far.n.cast("bigint"))
