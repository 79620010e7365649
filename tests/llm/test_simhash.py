"""Test SimHash fingerprints, pigeonhole-based Hamming search and near-duplicate grouping."""

import itertools
import random

import numpy as np
import pytest

from idlewatch.llm.hamming import (
    allocate_thresholds,
    group_correlated_bits,
    link_fingerprints,
)
from idlewatch.llm.simhash import group_near_duplicates, keep_one_per_group
from idlewatch.operators.graphs import connected_components
from tests.helpers import sort_rows, physical_plan, settings, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import prose, table


def test_thresholds_minimise_cost_under_sum_constraint():
    costs = np.random.default_rng(0).random((4, 5, 30)).cumsum(axis=1)
    valid_allocations = [
        t for t in itertools.product(range(-1, 4), repeat=4) if sum(t) == 3 - 4 + 1
    ]
    for query, thresholds in enumerate(allocate_thresholds(costs).T):
        total_costs = {
            t: costs[range(4), np.add(t, 1), query].sum() for t in valid_allocations
        }
        assert tuple(thresholds) == min(total_costs, key=total_costs.get)


def test_correlated_bits_share_a_block():
    rng = np.random.default_rng(0)
    bits = (
        np.tile(rng.random((2000, 4)) < 0.5, 16) ^ (rng.random((2000, 64)) < 0.2)
    ) * 1
    blocks = group_correlated_bits(bits.T @ bits, len(bits))
    assert sorted(map(sorted, blocks.tolist())) == [
        list(range(n, 64, 4)) for n in range(4)
    ]


@pytest.mark.parametrize(
    ("n_partitions", "max_distance"), [(4, 3), (2, 3), (4, 1), (4, 5)]
)
def test_clustered_fingerprints_match_brute_force(
    spark, monkeypatch, n_partitions, max_distance
):
    # Lower the probe cost so dense clusters get non-uniform thresholds even in a small table.
    monkeypatch.setattr("idlewatch.llm.hamming._PROBE_COST", 0.5)
    rng, fingerprints = random.Random(2), {0, -1, -(2**63), 2**63 - 1}
    for mutable_bits in [range(64)] * 40 + [range(20)] * 4:
        members = [rng.getrandbits(64)]
        for _ in range(10 if len(mutable_bits) == 64 else 150):
            flipped_bits = rng.sample(mutable_bits, rng.randint(1, 6))
            members.append(rng.choice(members) ^ sum(1 << bit for bit in flipped_bits))
        fingerprints |= {member - 2**63 for member in members}
    fingerprints_df = table(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    edges = link_fingerprints(fingerprints_df, max_distance, n_partitions, tile_size=32)
    expected = brute_force.hamming_groups(fingerprints, max_distance).items()
    assert collect_tuples(connected_components(edges)) == sorted(
        (fp, root) for fp, root in expected if fp != root
    )


def test_assigns_fingerprints_and_groups_to_edge_case_rows(spark):
    long_text = prose(0, 30_000)
    rows = [(7, None), (3, ""), (5, " \t\x0b"), (None, "One"), (9, "one")]
    rows += [(None, "É b"), (8, "é\xa0b")]
    rows += [
        (11, long_text),
        (11, long_text),
        (10, f"{long_text} more"),
        (12, "a b c d"),
    ]
    docs = table(spark, [*rows, rows[-1]])
    groups = group_near_duplicates(docs)
    expected_components = [3, 3, 3, 9, 9, None, 8, 10, 10, 10, 12, 12]
    actual = collect_tuples(groups, "doc_id", "fingerprint", "component_id")
    assert sort_rows(
        (n, fp % 2**64, component) for n, fp, component in actual
    ) == sort_rows(
        (n, brute_force.simhash(text), c)
        for (n, text), c in zip([*rows, rows[-1]], expected_components)
    )
    deduplicated_df = keep_one_per_group(docs, groups)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (3,),
        (8,),
        (9,),
        (10,),
        (12,),
    ]


def test_keep_one_per_group_shuffles_each_side_once(spark, small_data):
    docs = spark.read.parquet(f"{small_data}/documents.parquet")
    groups = spark.createDataFrame(
        [(1, 1, True)], "doc_id long, text_hash long, is_first boolean"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert physical_plan(keep_one_per_group(docs, groups)).count("Exchange") == 2


def test_empty_input(spark):
    assert group_near_duplicates(table(spark, [])).count() == 0
