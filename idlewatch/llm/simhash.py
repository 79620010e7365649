"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from idlewatch.llm.documents import DOCUMENT_KEY, select_keyed_texts
from idlewatch.llm.hamming import link_fingerprints
from idlewatch.llm.tasks import map_column
from idlewatch.operators.graphs import connected_components
from idlewatch.operators.joins import lookup_join
from idlewatch.operators.ordering import keep_first
from idlewatch.session import stage


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one row per input row with its ``fingerprint``, ``component_id`` and ``is_first``.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and each connected
    component is a group. ``component_id`` is the group's smallest id, and ``is_first`` flags that
    document. Fingerprints are deduplicated first, so exact duplicates add no search cost.

    A text that is null or has no words gets fingerprint 0, which is matched like any other. Null
    ids sort last, and a group with only null ids has a null ``component_id``. Ties on the smallest
    id are broken by text hash. Duplicate rows each get the same result, and empty input returns an
    empty result.
    """
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    compute_fingerprint = partial(_compute_simhash, shingle_words=shingle_words)
    fingerprints = stage(
        map_column(texts, "text", compute_fingerprint, "fingerprint long")
    )
    sort_key = struct(isnull("doc_id").alias("has_no_id"), *DOCUMENT_KEY)
    unique_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        link_fingerprints(unique_fingerprints, max_distance)
    )
    members = lookup_join(
        unique_fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
    )
    members = members.withColumn("group", coalesce("group", "fingerprint"))
    canonical_docs = members.groupBy("group").agg(F.min("first").alias("first"))
    canonical_lookup = lookup_join(members.drop("first"), canonical_docs, ["group"])
    return lookup_join(fingerprints, canonical_lookup, ["fingerprint"]).select(
        *DOCUMENT_KEY,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("first") == sort_key).alias("is_first"),
    )


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one row for each group's first document, preserving all columns."""
    join_key = concat_ws("/", *DOCUMENT_KEY).alias("key")
    keyed_docs = select_keyed_texts(docs, struct("*").alias("document")).select(
        join_key, "document"
    )
    # Joining on one plain column leaves rows partitioned by it, so the text is shuffled only once.
    canonical_docs = keyed_docs.join(
        groups.filter("is_first").select(join_key).distinct(), "key"
    )
    tie_breaker = xxhash64(col("document").withField("text", lit("")).cast("string"))
    return keep_first(canonical_docs, ["key"], tie_breaker).select("document.*")


def _compute_simhash(text: bytes, shingle_words: int) -> tuple[int]:
    """Return the bits set in more than half of the XXH64 hashes (seed 42) of a text's shingles."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return (int(np.packbits(majority, bitorder="little").view("<i8")[0]),)
