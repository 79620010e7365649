"""Approximate nearest neighbour search by inner product, using learned partitions.

Each vector is assigned to the partition that a small classifier ranks highest. Each query probes
its top-ranked partitions and scores their vectors exactly. The probe count is calibrated by
measuring the recall of sample queries against a brute-force search.
"""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    row_number,
    size,
)
from pyspark.sql.types import LongType, StructField, StructType

from idlewatch.llm.documents import deterministic_sample
from idlewatch.llm.routing import Router, partition_graph, train_router
from idlewatch.llm.tasks import Batches, probe_in_tiles
from idlewatch.operators.ordering import keep_first
from idlewatch.session import release, stage

_GRAPH_DEGREE = 10
_QUERIES_PER_CHUNK = 256
_SCORE_SCHEMA = "query_id long, vec_id long, bucket long, score double"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VectorIndex:
    """Indexed ``rows`` (``vec_id``, ``embedding``, ``bucket``) with the router and bucket sizes."""

    rows: DataFrame
    dimension: int
    router: Router
    sizes: np.ndarray


def build_index(
    vectors: DataFrame, sample_size: int = 8192, sample_per_partition: int = 128
) -> VectorIndex:
    """Learn partitions from at most ``sample_size`` vectors and index every valid row.

    One partition is created per ``sample_per_partition`` sampled vectors, so use a larger sample
    for a larger corpus. Spark builds the sample's k-NN graph; only the sample and the graph are
    collected to the driver.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros, has a null or
    non-finite component, or differs from the most common dimension. Rows are deduplicated by id,
    keeping the vector that sorts first. Empty input produces an empty index.
    """
    dimension_counts = (
        _filter_valid_vectors(vectors).groupBy(size("embedding").alias("size")).count()
    )
    most_common = dimension_counts.orderBy(desc("count"), "size").first()
    dimension = most_common["size"] if most_common else 1
    indexable = _filter_indexable_vectors(vectors, dimension)
    router = _fit_router(indexable, dimension, sample_size, sample_per_partition)

    def assign_buckets(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "bucket",
                pa.array(router.assign(_to_embedding_matrix(batch, dimension))),
            )

    rows = stage(
        _deduplicate_by_id(indexable).mapInArrow(
            assign_buckets, _add_bucket_field(indexable.schema)
        )
    )
    bucket_sizes = np.zeros(router.weights.shape[1], np.int64)
    for bucket, count in rows.groupBy("bucket").count().collect():
        bucket_sizes[bucket] = count
    return VectorIndex(rows, dimension, router, bucket_sizes)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.96,
    calibration_size: int = 500,
    tile_size: int = 8192,
) -> DataFrame:
    """Return the approximate top ``k`` per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has the same columns and validation rules as the indexed table. A query never
    matches its own id, and returns fewer than ``k`` rows only if the index is too small. The score
    is the double-precision inner product, summed in component order; ties go to the smaller id.

    The probe count is calibrated to reach ``target_recall`` on at most ``calibration_size``
    queries. Large partitions are searched in tiles of ``tile_size`` by ``tile_size`` rows.
    """
    dimension = index.dimension
    router = index.router
    bucket_sizes = index.sizes
    queries = stage(_deduplicate_by_id(_filter_indexable_vectors(queries, dimension)))
    n_probes = calibrate_probe_count(index, queries, k, target_recall, calibration_size)

    def route_queries(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, _QUERIES_PER_CHUNK):
                chunk = batch.slice(start, _QUERIES_PER_CHUNK)
                ranked = router.rank(_to_embedding_matrix(chunk, dimension))
                needs_candidates = (
                    np.cumsum(bucket_sizes[ranked], axis=1) - bucket_sizes[ranked] <= k
                )
                query_idx, rank_idx = np.nonzero(
                    (np.arange(len(bucket_sizes)) < n_probes) | needs_candidates
                )
                yield chunk.take(query_idx).append_column(
                    "bucket", pa.array(ranked[query_idx, rank_idx])
                )

    def rerank(batch: pa.RecordBatch, tiles: list[tuple[slice, slice]]) -> Batches:
        for entry_slice, probe_slice in tiles:
            yield from _find_nearest_entries(
                batch[probe_slice], batch[entry_slice], dimension, k
            )

    probes = queries.mapInArrow(route_queries, _add_bucket_field(queries.schema))
    rows = index.rows.withColumn("is_probe", lit(False)).unionByName(
        probes.withColumn("is_probe", lit(True))
    )
    return _top_k_per_query(
        probe_in_tiles(rows, "vec_id", tile_size, rerank, _SCORE_SCHEMA), k
    ).drop("bucket")


def calibrate_probe_count(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float,
    sample_size: int,
) -> int:
    """Return the minimum number of partitions to probe per query to reach ``target_recall``.

    Recall is measured on at most ``sample_size`` queries against a brute-force search of the index.
    """
    sample = _collect_as_arrow(
        deterministic_sample(
            _filter_indexable_vectors(queries, index.dimension), "vec_id", sample_size
        )
    )
    ground_truth = _brute_force_search(sample, index.rows, index.dimension, k)
    if not ground_truth.num_rows:
        return 1
    bucket_ranks = np.argsort(
        index.router.rank(_to_embedding_matrix(sample, index.dimension)), axis=1
    )
    query_idx = np.searchsorted(
        sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    recalls = (
        np.cumsum(
            np.bincount(bucket_ranks[query_idx, ground_truth["bucket"].to_numpy()])
        )
        / ground_truth.num_rows
    )
    n_probes = min(int(np.searchsorted(recalls, target_recall)) + 1, len(recalls))
    _log.info(
        "%d of %d partitions: recall %.3f",
        n_probes,
        len(index.sizes),
        recalls[n_probes - 1],
    )
    return n_probes


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    rows = vectors.select(col("vec_id").cast("bigint"), "embedding")
    return rows.filter(isnotnull("vec_id") & is_finite & is_nonzero)


def _filter_indexable_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    return _filter_valid_vectors(vectors).filter(size("embedding") == dimension)


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return keep_first(vectors, ["vec_id"], "embedding")


def _add_bucket_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField("bucket", LongType())])


def _fit_router(
    vectors: DataFrame, dimension: int, sample_size: int, sample_per_partition: int
) -> Router:
    # Deduplicate embeddings: copies would fill whole partitions that no classifier can separate.
    deduplicated = keep_first(
        deterministic_sample(vectors, "vec_id", sample_size), ["embedding"], "vec_id"
    )
    sample_df = stage(deduplicated.withColumn("bucket", lit(0).cast("bigint")))
    sample = _collect_as_arrow(sample_df)
    n_partitions = sample.num_rows // sample_per_partition
    router = Router(np.zeros((dimension + 1, 1)))
    if n_partitions > 1:
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        graph = _brute_force_search(
            sample, sample_df.repartition(parallelism), dimension, _GRAPH_DEGREE
        )
        endpoint_ids = [graph["query_id"].to_numpy(), graph["vec_id"].to_numpy()]
        edges = np.searchsorted(sample["vec_id"].to_numpy(), endpoint_ids)
        partitions = partition_graph(edges, sample.num_rows, n_partitions)
        router = train_router(
            _to_embedding_matrix(sample, dimension), edges, partitions, n_partitions
        )
    release(sample_df)
    return router


def _collect_as_arrow(sample: DataFrame) -> pa.Table:
    return sample.toArrow().sort_by("vec_id")


def _brute_force_search(
    queries: pa.Table, entries: DataFrame, dimension: int, k: int
) -> pa.Table:
    """Return the exact nearest neighbours. ``queries`` is sent to every task, so must be small."""
    search_batch = partial(_find_nearest_entries, queries, dimension=dimension, k=k)
    scored = entries.mapInArrow(
        lambda batches: (result for batch in batches for result in search_batch(batch)),
        _SCORE_SCHEMA,
    )
    return (
        _top_k_per_query(scored, k)
        .toArrow()
        .sort_by([("query_id", "ascending"), ("rank", "ascending")])
    )


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = scored.select("query_id", rank.alias("rank"), "vec_id", "score", "bucket")
    return ranked.filter(col("rank") <= k)


def _to_embedding_matrix(rows: pa.RecordBatch | pa.Table, dimension: int) -> np.ndarray:
    values = pc.list_flatten(rows["embedding"])
    return np.asarray(values, dtype=np.float64).reshape(-1, dimension)


def _find_nearest_entries(
    queries: pa.RecordBatch | pa.Table, entries: pa.RecordBatch, dimension: int, k: int
) -> Batches:
    """Yield the ``k`` highest-scoring entries for each query.

    Rounding error in a matrix product varies by row, so the product is only used to select
    candidates, with an error margin. Candidates are rescored in component order so that identical
    vectors get identical scores.
    """
    entry_ids = entries["vec_id"].to_numpy()
    buckets = entries["bucket"].to_numpy()
    components = np.ascontiguousarray(_to_embedding_matrix(entries, dimension).T)
    error_scale = (
        4 * dimension * np.finfo(float).eps * np.abs(components).max(initial=0)
    )
    for start in range(
        0, queries.num_rows if len(entry_ids) else 0, _QUERIES_PER_CHUNK
    ):
        chunk = queries.slice(start, _QUERIES_PER_CHUNK)
        query_ids = chunk["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(chunk, dimension)
        approx_scores = vectors @ components
        kth = max(len(entry_ids) - k - 1, 0)
        threshold = np.partition(approx_scores, kth, axis=1)[
            :, kth
        ] - error_scale * np.abs(vectors).sum(axis=1)
        query_idx, entry_idx = np.nonzero(
            ~(approx_scores < threshold[:, None]) & (query_ids[:, None] != entry_ids)
        )

        scores = np.zeros(len(entry_idx))
        for query_component, entry_component in zip(vectors.T, components):
            scores += query_component[query_idx] * entry_component[entry_idx]
        order = np.lexsort((entry_ids[entry_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        columns = [
            query_ids[query_idx[top_k]],
            entry_ids[entry_idx[top_k]],
            buckets[entry_idx[top_k]],
            scores[top_k],
        ]
        yield pa.record_batch(columns, ["query_id", "vec_id", "bucket", "score"])
