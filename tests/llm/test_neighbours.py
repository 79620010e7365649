"""Test balanced graph partitioning, and compare nearest-neighbour search with brute force."""

import numpy as np
import pytest

from idlewatch.llm.neighbours import build_index, calibrate_probe_count, search
from idlewatch.llm.routing import partition_graph
from tests.helpers import collect_tuples
from tests.llm.corpora import table

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def test_graph_partitions_are_balanced_and_preserve_communities():
    rng = np.random.default_rng(0)
    nodes = np.arange(800).repeat(8)
    edges = np.array([nodes, rng.integers(0, 200, len(nodes)) * 4 + nodes % 4])
    partition_ids = partition_graph(edges, 800, 4)
    assert (
        180 <= np.bincount(partition_ids).min()
        and np.bincount(partition_ids).max() <= 220
    )
    assert (partition_ids[edges[0]] == partition_ids[edges[1]]).mean() > 0.95


def test_clustered_vectors_need_few_probes_for_high_recall(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(16, 24))
    points = centroids[rng.integers(0, 16, 3000)] + rng.normal(0, 0.3, (3000, 24))
    points = (points * rng.uniform(0.8, 1.2, (3000, 1))).astype(np.float32)
    points[::3] = points[0]
    vectors = table(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    queries = vectors.filter("vec_id % 10 = 0")
    index = build_index(vectors, sample_size=1500, sample_per_partition=60)
    assert index.sizes.sum() == 3000 and len(index.sizes) >= 15
    assert calibrate_probe_count(index, queries, 10, 0.96, 100) <= 4

    neighbours = collect_tuples(
        search(index, queries, 10, calibration_size=100, tile_size=64)
    )
    points_f64 = points.astype(float)
    n_correct = 0
    for query_id in range(0, 3000, 10):
        scores = (points_f64 * points_f64[query_id]).cumsum(axis=1)[:, -1]
        expected_ids = [
            n for n in np.argsort(-scores, kind="stable")[:11] if n != query_id
        ][:10]
        _, ranks, ids, actual_scores = zip(*neighbours[query_id : query_id + 10])
        assert (
            ranks == tuple(range(1, 11))
            and list(actual_scores) == scores[list(ids)].tolist()
        )
        assert list(ids) == sorted(set(ids) - {query_id}, key=lambda n: (-scores[n], n))
        n_correct += len(set(ids) & set(expected_ids))
    assert n_correct / len(neighbours) >= 0.9


def test_ignores_invalid_vectors(spark):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (5, [2, 1]),
        (4, [2, -1]),
        (4, [3, 0]),
        (6, [-1, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
        [1, 1, 1],
    ]
    vectors = table(
        spark, [*rows, (None, [9, 9]), *enumerate(invalid_vectors, 10)], VECTOR_SCHEMA
    )
    neighbours_df = search(
        build_index(vectors), vectors.filter("vec_id not in (4, 5, 6)"), 20
    )
    assert collect_tuples(neighbours_df) == [
        (0, 1, 4, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 6, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0] * 5000)]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, rows):
    vectors = table(spark, rows, VECTOR_SCHEMA)
    assert search(build_index(vectors), vectors, 3).count() == 0
