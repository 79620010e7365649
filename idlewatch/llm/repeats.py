"""Find maximal repeats in a corpus using an enhanced suffix array sharded by content.

A single suffix array would be many times larger than the corpus. However, a repeat of at least one
window has the same anchor (minimiser) wherever it occurs, so the input is pruned and sharded first:

1. Windows whose anchor occurs only once in the corpus are unique, and are dropped.
2. Each remaining anchor is owned by the longest text containing it. All occurrences of a window
   thus share one owner, as do most windows of a copied passage.
3. Each owner receives the text slices containing its windows, extended as far as a repeat could
   reach. A task sorts their suffixes and traverses the LCP interval tree, comparing actual bytes.

An owner whose text exceeds the shard size is salted across several shards. These exchange the
digests of their distinct windows, bucketed by hash range, to find matches across shards.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from idlewatch.llm.columns import let
from idlewatch.llm.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_keyed_texts,
)
from idlewatch.llm.suffix_array import (
    NO_BYTE,
    find_anchors,
    ngram_hashes,
    repeat_candidate_mask,
    scan_families,
)
from idlewatch.llm.tasks import Batches, group_start_mask, map_column, rebatch_by_group
from idlewatch.operators.joins import lookup_join
from idlewatch.operators.ordering import keep_first
from idlewatch.session import release, stage

_SHARD_KEY = ("owner", "shard")
_FAMILY_SCHEMA = """
    family_id binary,
    occurrences array<struct<doc_id: long, text_hash: long, start: int, longest: int>>,
    repeats array<struct<length: int, first: int, n_occurrences: int>>
"""
_OCCURRENCES_PER_BATCH = 50_000
_DIGEST_DTYPE = np.dtype("V16")


def find_maximal_repeats(
    docs: DataFrame, min_length: int = 200, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Find repeated byte strings of at least ``min_length`` that cannot be extended either way.

    Returns one row per family: the repeats that share their first ``min_length`` bytes. Its
    ``occurrences`` (document key, byte ``start`` and ``longest`` repeat there) are in suffix order.
    Each entry in ``repeats`` has a ``length`` and refers to ``n_occurrences`` of them, starting at
    index ``first``. This stores all occurrences in linear space; see ``list_occurrences``.

    ``shard_bytes`` never affects which bytes are covered, but it affects grouping in two cases.
    Repeats with more text than fits in a shard span several rows with the same ``family_id``, and
    an occurrence with no match in its own shard is reported window by window. Texts are also split,
    with overlap, at every quarter of ``shard_bytes``, as is any repeat that crosses the boundary.

    Texts are compared as UTF-8 bytes. Repeats may overlap and occur within one document, but never
    span documents. Null and short texts have no repeats. Duplicate rows count as one document,
    while identical texts with different ids count as repeats. Empty input returns an empty result.
    """
    texts = _encode_texts(docs)
    ranges = _assign_range_owners(texts, min_length, part_size=shard_bytes // 4)
    slices = _plan_slices(ranges, min_length, shard_bytes)
    slice_text = substring("text", col("offset") + 1, col("end") - col("offset"))
    sharded = (
        join_on_document_key(texts, slices, "inner")
        .withColumn("text", slice_text)
        .repartition(*_SHARD_KEY)
    )
    sort_keys = [*_SHARD_KEY, *DOCUMENT_KEY, "end"]
    schema = StructType.fromDDL(f"{_FAMILY_SCHEMA}, meeting long")
    task_kwargs = {"window": min_length, "row_type": to_arrow_type(schema)}
    return (
        keep_first(sharded, sort_keys, "offset")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(partial(_scan_shards, **task_kwargs), schema)
        .repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(partial(_match_across_shards, **task_kwargs), schema)
        .drop("meeting")
    )


def list_occurrences(families: DataFrame) -> DataFrame:
    """Return one row per occurrence of each repeat, identified by ``family_id`` and ``repeat_no``.

    Nested repeats share occurrences, so the output can be far larger than the input; filter first.
    """

    def expand_repeat(repeat: Column) -> Column:
        occurrences = F.slice("occurrences", repeat.first + 1, repeat.n_occurrences)
        repeat_no = xxhash64(repeat.length, col("occurrences")[repeat.first])
        return struct(
            repeat_no.alias("repeat_no"),
            repeat.length.alias("length"),
            occurrences.alias("own"),
        )

    return (
        families.select("family_id", inline(transform("repeats", expand_repeat)))
        .select("family_id", "repeat_no", "length", inline("own"))
        .drop("longest")
    )


def remove_repeats(docs: DataFrame, families: DataFrame) -> DataFrame:
    """Return one row per input row with ``n_bytes``, the removed ``spans`` and the ``kept`` bytes.

    ``spans`` are the merged byte ranges (``start``, ``end`` exclusive) covered by any occurrence.
    ``kept`` is binary, since a span may end inside a character. Null text is treated as empty.
    """
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    merged_spans = (
        families.select(inline("occurrences"))
        .select(*DOCUMENT_KEY, "start", (col("start") + col("longest")).alias("end"))
        .withColumn("opens", span_start)
        .withColumn("start", F.max("opens").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
    spans, text = col("spans"), col("text")

    def remove_spans(encoded: Column) -> Column:
        segments = zip_with(
            array_prepend(spans.end, 0),
            array_append(spans.start, F.length(encoded)),
            lambda start, end: substring(encoded, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(segments, "").cast("binary")

    return join_on_document_key(_encode_texts(docs), merged_spans).select(
        *DOCUMENT_KEY,
        F.length(text).cast("bigint").alias("n_bytes"),
        coalesce(spans, array()).alias("spans"),
        when(isnull(spans), text).otherwise(let(text, remove_spans)).alias("kept"),
    )


def _encode_texts(docs: DataFrame) -> DataFrame:
    """Cast texts to binary. Detection and removal share this plan and join key to shuffle once."""
    return select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))


def _compute_text_anchors(text: bytes, window: int, part_size: int) -> tuple:
    parts = []
    for start in range(0, len(text) - window + 1, part_size):
        anchors, last_starts, is_repeated = find_anchors(
            text[start : start + part_size + window - 1], window
        )
        parts.append((anchors, (start + last_starts).astype(np.int32), is_repeated))
    if not parts:
        return len(text), [], [], []
    return len(text), *map(np.concatenate, zip(*parts))


def _assign_range_owners(texts: DataFrame, window: int, part_size: int) -> DataFrame:
    """Group windows with shared anchors into ranges (``first`` to ``last``) with one ``owner``.

    Contiguous ranges form a run, which bounds any repeat in it; ``run_last`` is its last window.
    ``owner_before`` is the owner of the previous range in the same run.
    """
    compute_anchors = partial(_compute_text_anchors, window=window, part_size=part_size)
    schema = "n_bytes long, anchor array<long>, last array<int>, again array<boolean>"
    # This surrogate key is stable once staged, and half the width of the document key.
    text_no = monotonically_increasing_id()
    text_anchors = stage(
        map_column(texts, "text", compute_anchors, schema).withColumn(
            "text_no", text_no
        )
    )
    owner_priority = shiftleft("n_bytes", 32) + shiftrightunsigned(
        xxhash64(*DOCUMENT_KEY), 32
    )
    owners = (
        text_anchors.select(
            owner_priority.alias("owner"), inline(arrays_zip("anchor", "again"))
        )
        .groupBy("anchor")
        .agg(
            F.max("owner").alias("owner"),
            F.sum(col("again").cast("int") + 1).alias("n"),
        )
        .where(col("n") > 1)
        .drop("n")
    )
    prev_last = F.slice(array_prepend("last", -1), 1, size("last")).alias("last_before")
    segments = text_anchors.select(
        "text_no", inline(arrays_zip("anchor", prev_last, "last"))
    )
    shared_segments = lookup_join(segments, owners, ["anchor"], "inner").select(
        "text_no", (col("last_before") + 1).alias("first"), "last", "owner"
    )

    doc_window = Window.partitionBy("text_no").orderBy("first")
    first = col("first")
    is_contiguous = (lag("last").over(doc_window) == first - 1) & (
        first % part_size != 0
    )
    prev_owner = col("owner_before")
    ranges = (
        shared_segments.withColumn(
            "owner_before", when(is_contiguous, lag("owner").over(doc_window))
        )
        .withColumn("run", F.max(when(isnull(prev_owner), first)).over(doc_window))
        .withColumn(
            "range",
            F.max(when(~prev_owner.eqNullSafe(col("owner")), first)).over(doc_window),
        )
        .groupBy("text_no", "run", "range", "owner")
        .agg(
            F.max("last").alias("last"), min_by(prev_owner, first).alias("owner_before")
        )
        .withColumn(
            "run_last", F.max("last").over(Window.partitionBy("text_no", "run"))
        )
        .join(text_anchors.select("text_no", *DOCUMENT_KEY), "text_no")
        .select(
            *DOCUMENT_KEY,
            col("range").alias("first"),
            "last",
            "run_last",
            "owner",
            "owner_before",
        )
    )
    ranges = stage(ranges)
    release(text_anchors)
    return ranges


def _plan_slices(ranges: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Plan one slice (``offset`` to ``end``) per run and owner, with its ``ranges`` and ``shard``.

    A range is ``cut_off`` if no repeat starting further left is guaranteed to be found in full: at
    the start of a run, or after a range whose owner is salted. Repeats restart at that boundary.
    """
    slice_key = [*DOCUMENT_KEY, "run_last", "owner"]
    salted_owners = stage(
        ranges.groupBy(*slice_key)
        .agg((col("run_last") + window - F.min("first")).alias("n_bytes"))
        .groupBy("owner")
        .agg(ceil(F.sum("n_bytes") / shard_bytes).alias("n_shards"))
        .where(col("n_shards") > 1)
    )
    annotated_ranges = lookup_join(
        ranges, salted_owners.toDF("owner_before", "n_shards_before"), ["owner_before"]
    )
    is_cut_off = (isnull("owner_before") | isnotnull("n_shards_before")).alias(
        "cut_off"
    )
    slices = annotated_ranges.groupBy(*slice_key).agg(
        greatest(F.min("first") - 1, lit(0)).alias("offset"),
        sort_array(collect_set(struct("first", "last", is_cut_off))).alias("ranges"),
    )
    with_shard_counts = lookup_join(slices, salted_owners, ["owner"]).fillna(
        {"n_shards": 1}
    )
    return with_shard_counts.select(
        *DOCUMENT_KEY,
        "owner",
        pmod(xxhash64(*slice_key), "n_shards").alias("shard"),
        "n_shards",
        "offset",
        (col("run_last") + window).alias("end"),
        "ranges",
    )


def _to_record_batches(rows: Iterator[tuple], row_type: pa.StructType) -> Batches:
    buffer, n_occurrences = [], 0
    for row in rows:
        buffer.append(row)
        n_occurrences += len(row[1])
        if n_occurrences >= _OCCURRENCES_PER_BATCH:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
            buffer, n_occurrences = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))


def _scan_shards(batches: Batches, window: int, row_type: pa.StructType) -> Batches:
    for batch, shards in rebatch_by_group(batches, _SHARD_KEY):
        rows = (
            row
            for shard in shards
            for row in _scan_shard(batch[shard].to_pylist(), window)
        )
        yield from _to_record_batches(rows, row_type)


def _scan_shard(slices: list[dict], window: int) -> Iterator[tuple]:
    """Yield a shard's families and, if its owner is salted, digest rows for its distinct windows.

    A digest row has null ``repeats`` and concatenated window digests in place of an id. It has one
    occurrence per digest, of length 0 unless the window is unique in the shard. Digest rows in one
    hash bucket share the ``meeting`` shuffle key. There are as many buckets as shards, so bucket
    size is bounded too.
    """
    owner, shard, n_shards = (slices[0][name] for name in (*_SHARD_KEY, "n_shards"))
    text = b"".join(text_slice["text"] for text_slice in slices)
    ends = np.cumsum([len(text_slice["text"]) for text_slice in slices])
    # Adding a slice's shift converts a shard offset to a document offset.
    shifts = [text_slice["end"] - end for text_slice, end in zip(slices, ends.tolist())]
    prev_bytes = np.frombuffer(b"\0" + text, np.uint8).astype(np.uint16)
    is_owned = np.zeros(len(text), bool)
    for text_slice, shift in zip(slices, shifts):
        for owned_range in text_slice["ranges"]:
            is_owned[owned_range["first"] - shift : owned_range["last"] - shift + 1] = (
                True
            )
            if owned_range["cut_off"]:
                prev_bytes[owned_range["first"] - shift] = NO_BYTE
    window_starts = np.flatnonzero(is_owned)
    hashes = ngram_hashes(text, window)[window_starts]

    def build_occurrences(starts: list[int], lengths: list[int]) -> list[tuple]:
        slice_indices = np.searchsorted(ends, starts, side="right").tolist()
        return [
            (slices[i]["doc_id"], slices[i]["text_hash"], start + shifts[i], length)
            for i, start, length in zip(slice_indices, starts, lengths)
        ]

    def hash_window(start: int) -> bytes:
        return xxh3_128_digest(text[start : start + window])

    starts = window_starts[repeat_candidate_mask(hashes, prev_bytes[window_starts])]
    if len(starts):
        stops = ends[np.searchsorted(ends, starts, side="right")]
        for family in scan_families(text, starts, stops, prev_bytes[starts], window):
            family_id = hash_window(family.starts[0])
            occurrences = build_occurrences(family.starts, family.longest)
            yield family_id, occurrences, family.repeats, xxh3_64_intdigest(
                family_id, shard
            ) >> 1
    if n_shards > 1:
        unique_hashes, first_indices, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        buckets = (unique_hashes >> 32) * n_shards >> 32
        is_chunk_start = group_start_mask(
            buckets, np.arange(len(buckets)) // _OCCURRENCES_PER_BATCH
        )
        for chunk in np.split(
            np.arange(len(buckets)), np.flatnonzero(is_chunk_start)[1:]
        ):
            starts, lengths = (
                window_starts[first_indices[chunk]].tolist(),
                (counts[chunk] == 1) * window,
            )
            shuffle_key = ~(xxh3_64_intdigest(buckets[chunk[0]].tobytes(), owner) >> 1)
            occurrences = build_occurrences(starts, lengths.tolist())
            yield b"".join(map(hash_window, starts)), occurrences, None, shuffle_key


def _match_across_shards(
    batches: Batches, window: int, row_type: pa.StructType
) -> Batches:
    """Pass families through, and add one for each window found in several shards of an owner."""
    for batch, groups in rebatch_by_group(batches, ["meeting"]):
        is_family = batch["repeats"].is_valid().to_numpy(zero_copy_only=False)
        yield batch.filter(is_family)
        for group in groups:
            if not is_family[group.start]:
                yield from _to_record_batches(
                    _find_shared_windows(batch[group], window), row_type
                )


def _find_shared_windows(digest_rows: pa.RecordBatch, window: int) -> Iterator[tuple]:
    digests = np.frombuffer(
        b"".join(digest_rows["family_id"].to_pylist()), _DIGEST_DTYPE
    )
    occurrences = digest_rows["occurrences"].flatten()
    _, digest_ids, counts = np.unique(digests, return_inverse=True, return_counts=True)
    match_indices = np.flatnonzero(
        (counts[digest_ids] > 1) & (occurrences.field("longest").to_numpy() > 0)
    )
    families = defaultdict(list)
    for digest, occurrence in zip(
        digests[match_indices].tolist(), occurrences.take(match_indices).to_pylist()
    ):
        families[digest].append(occurrence)
    for digest, members in families.items():
        yield digest, members, [(window, 0, len(members))], 0
