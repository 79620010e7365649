"""Sort-based deduplication of lines shared by many documents.

Line hashes are range-partitioned and sorted by hash, document and position. A frequent line can
span several partitions, which avoids skew. Each task streams its partition and classifies every
line using the first documents in its run of equal hashes. Only the first documents of a partition's
two boundary runs are deferred to a small second pass. The text itself is never sorted.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    dense_rank,
    desc,
    flatten,
    inline,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from idlewatch.llm.columns import ascii_lower, let
from idlewatch.llm.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_keyed_texts,
    rewrite_texts,
)
from idlewatch.llm.tasks import Batches, group_start_mask
from idlewatch.session import stage

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_HASH_COLUMNS = ("hash_high", "hash_low")
_STREAMED_LINE_SCHEMA = "doc_id long, text_hash long, position int, hash_high long, hash_low long, open boolean"


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return one row per document with ``n_lines``, ``n_dropped`` and the ``keep`` bitmap.

    Texts are split on newlines. A line's dedup key is the line with ASCII whitespace trimmed and
    A-Z lowercased; keys are compared by a 128-bit hash. If a key has at least ``min_length`` code
    points and occurs under at least ``min_documents`` ids, its lines are kept only under the largest
    of those ids. The bitmap is run-length encoded as the ``first`` line (0-based) and ``length`` of
    each run of kept lines.

    Null or empty text counts as one empty line. Rows sharing an id count as one document, duplicate
    rows produce one output row, and a null id sorts lowest. Empty input returns an empty result.
    """
    lines = split("text", "\n")
    hashed_docs = stage(
        select_keyed_texts(docs).select(
            *DOCUMENT_KEY,
            size(lines).alias("n_lines"),
            _hash_lines(lines, min_length).alias("lines"),
        )
    )
    sort_keys = [*_HASH_COLUMNS, desc("doc_id"), "position"]
    drop_candidates = (
        hashed_docs.select(*DOCUMENT_KEY, inline("lines"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(_scan_duplicate_runs, min_documents=min_documents),
            _STREAMED_LINE_SCHEMA,
        )
    )
    dropped = (
        _resolve_boundary_runs(stage(drop_candidates), min_documents)
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set("position")).alias("dropped"))
    )
    dropped_positions = coalesce("dropped", array())
    return join_on_document_key(
        hashed_docs.select(*DOCUMENT_KEY, "n_lines").distinct(), dropped
    ).select(
        *DOCUMENT_KEY,
        col("n_lines").cast("bigint").alias("n_lines"),
        size(dropped_positions).cast("bigint").alias("n_dropped"),
        _kept_line_runs(dropped_positions, col("n_lines")).alias("keep"),
    )


def filter_lines_by_bitmap(text: Column, bitmap: Column) -> Column:
    """Return the lines of ``text`` selected by ``bitmap``, joined by newlines."""

    def select_lines(lines: Column) -> Column:
        return flatten(
            transform(bitmap, lambda run: F.slice(lines, run.first + 1, run.length))
        )

    return array_join(let(split(text, "\n"), select_lines), "\n")


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove dropped lines from ``text``, preserving all rows and columns of ``docs``.

    ``n_chars``, if present, is recomputed for modified texts. Other rows are unchanged.
    """
    updates = bitmaps.filter(col("n_dropped") > 0).select(*DOCUMENT_KEY, "keep")
    return rewrite_texts(
        docs, updates, lambda text: filter_lines_by_bitmap(text, col("keep"))
    )


def _hash_lines(lines: Column, min_length: int) -> Column:
    def hash_line(key: Column, position: Column) -> Column:
        hash_cols = [xxhash64(lit(name), key).alias(name) for name in _HASH_COLUMNS]
        return when(
            length(key) >= min_length, struct(position.alias("position"), *hash_cols)
        )

    keys = transform(lines, lambda line: btrim(ascii_lower(line), lit(_WHITE_SPACE)))
    return array_compact(transform(keys, hash_line))


def _scan_duplicate_runs(batches: Batches, min_documents: int) -> Batches:
    """Yield a sorted partition's lines to drop and its unresolved (``open``) boundary lines.

    Only the first ``min_documents`` documents of a batch's last run carry over to the next batch.
    """
    carryover, first_hash = [], None
    for batch in filter(len, batches):
        lines = pa.concat_batches([*carryover, batch])
        high, low = (lines[name].to_numpy() for name in _HASH_COLUMNS)
        first_hash = first_hash or (high[0], low[0])
        ids = lines["doc_id"]
        has_id = ids.is_valid().to_numpy(zero_copy_only=False)

        is_run_start = group_start_mask(high, low)
        run_idx = np.cumsum(is_run_start) - 1
        doc_idx = np.cumsum(
            is_run_start | group_start_mask(ids.fill_null(0).to_numpy(), has_id)
        )
        doc_rank = doc_idx - doc_idx[is_run_start][run_idx]
        n_docs = (
            np.maximum.reduceat(doc_rank, np.flatnonzero(is_run_start))[run_idx] + 1
        )

        in_last_run = run_idx == run_idx[-1]
        in_first_run = (high == first_hash[0]) & (low == first_hash[1])
        unresolved = (in_first_run | in_last_run) & (doc_rank < min_documents)
        to_drop = ~unresolved & (doc_rank > 0) & (n_docs >= min_documents)
        carryover = [lines.filter(unresolved & in_last_run)]
        yield lines.append_column("open", pa.array(unresolved)).filter(
            to_drop | unresolved & ~in_last_run
        )
    for lines in carryover:
        yield lines.append_column("open", pa.array(np.ones(len(lines), bool)))


def _resolve_boundary_runs(lines: DataFrame, min_documents: int) -> DataFrame:
    """Resolve runs at partition boundaries and return all lines to drop.

    Each window contains at most ``min_documents`` ids from each range partition.
    """
    hash_window = Window.partitionBy(*_HASH_COLUMNS)
    boundary_duplicates = (
        lines.filter("open")
        .distinct()
        .withColumn("place", dense_rank().over(hash_window.orderBy(desc("doc_id"))))
        .withColumn("n_holders", F.max("place").over(hash_window))
        .filter((col("place") > 1) & (col("n_holders") >= min_documents))
    )
    return lines.filter(~col("open")).unionByName(
        boundary_duplicates.select(*lines.columns)
    )


def _kept_line_runs(dropped: Column, n_lines: Column) -> Column:
    def build_run(prev_drop: Column, next_drop: Column) -> Column:
        return struct(
            (prev_drop + 1).alias("first"), (next_drop - prev_drop - 1).alias("length")
        )

    runs = zip_with(
        array_prepend(dropped, -1), array_append(dropped, n_lines), build_run
    )
    return F.filter(runs, lambda run: run.length > 0)
