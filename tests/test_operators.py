"""Test the generic operators against brute-force Python reference implementations."""

import itertools
import random
import statistics
from collections import defaultdict
from unittest import mock

import pytest
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    format_string,
    lit,
    nullif,
    pmod,
    when,
)

from idlewatch.operators.bloom import build_bloom_filter, probe_bloom_filter
from idlewatch.operators.graphs import link_by_key, sum_descendants, find_roots
from idlewatch.operators.joins import flag_members, lookup_join
from idlewatch.operators.ordering import (
    exact_median,
    keep_first,
    number_rows,
    ordered_concat,
)
from idlewatch.operators.similarity import fuzzy_join
from idlewatch.session import stage
from tests.helpers import sort_rows, settings, collect_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def groups():
    """Return sorted source positions by key, skewed toward one hot key."""
    rng, by_key = random.Random(3), defaultdict(list)
    for position in sorted(rng.sample(range(-(10**6), 10**6), 600)):
        by_key[rng.choice(["hot", "hot", "hot", None, str(rng.randrange(30))])].append(
            position
        )
    return by_key


@pytest.fixture(scope="module")
def grouped(spark, groups):
    rows = [
        (key, position) for key, positions in groups.items() for position in positions
    ]
    random.Random(4).shuffle(rows)
    return spark.createDataFrame(rows, "key STRING, src_pos BIGINT")


def test_null_safe_key_matching_is_opt_in(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "key INT")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key INT, value STRING"
    )
    assert collect_tuples(lookup_join(df, lookup_df, ["key"])) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]
    matched_df = lookup_join(df, lookup_df, ["key"], "inner", nulls_match=True)
    assert collect_tuples(matched_df) == [(None, "none"), (1, "one")]
    flagged_df = flag_members(df, lookup_df.union(lookup_df), ["key"], "found")
    assert collect_tuples(flagged_df) == [(None, False), (1, True), (2, False)]


def test_string_and_numeric_join_keys_are_compared_as_strings(spark):
    df = spark.createDataFrame([("7",), ("07",), ("J-7",)], "key STRING")
    lookup_df = spark.createDataFrame([(7,)], "key BIGINT")
    assert collect_tuples(lookup_join(df, lookup_df, ["key"], "left_semi")) == [("7",)]


def test_keep_first(grouped, groups):
    expected = [(key, positions[0]) for key, positions in groups.items()]
    assert collect_tuples(keep_first(grouped, ["key"])) == sort_rows(expected)


def test_rows_are_numbered_across_partitions(spark, grouped, groups):
    with settings(spark, NO_COALESCE_CONF):
        numbered_globally = [
            tuple(row[1:]) for row in number_rows(grouped, ["src_pos"]).collect()
        ]
        numbered_by_key = collect_tuples(number_rows(grouped, ["src_pos"], ["key"]))
    all_positions = sorted(itertools.chain(*groups.values()))
    assert numbered_globally == [
        (position, n, 600) for n, position in enumerate(all_positions, 1)
    ]
    assert numbered_by_key == sort_rows(
        (key, position, n, len(positions))
        for key, positions in groups.items()
        for n, position in enumerate(positions, 1)
    )


def test_ordered_concat_preserves_order_across_position_ranges(grouped, groups):
    result_df = ordered_concat(
        grouped, ["key"], concat(col("src_pos").cast("string"), lit(";"))
    )
    expected = [
        (key, "".join(f"{p};" for p in positions), len(positions))
        for key, positions in groups.items()
    ]
    assert collect_tuples(result_df) == sort_rows(expected)


def test_exact_median_with_ties_and_nulls(spark, grouped, groups):
    values_df = grouped.withColumn("value", nullif(pmod("src_pos", 7), lit(0)))
    with settings(spark, NO_COALESCE_CONF):
        medians = collect_tuples(exact_median(values_df, "value", ["key"], "src_pos"))
    non_null_values = {
        key: [p % 7 for p in positions if p % 7] for key, positions in groups.items()
    }
    assert medians == sort_rows(
        (key, statistics.median(v)) for key, v in non_null_values.items() if v
    )


def generate_parent_map(seed: int) -> dict[int, int | None]:
    """Generate a graph with a long chain, cycles of varying size and tail length, a hub and random branches."""
    rng = random.Random(seed)
    ids = iter(rng.sample(range(-500, 500), 400))
    parents = {}
    for cycle_len, tail_len in [(0, 0), (0, 70), (1, 2), (2, 0), (4, 33), (37, 5)]:
        chain = list(itertools.islice(ids, cycle_len + tail_len + (cycle_len == 0)))
        parents |= dict(
            zip(chain, [*chain[1:], chain[tail_len] if cycle_len else None])
        )
    hub = rng.choice(list(parents))
    for node in ids:
        parents[node] = rng.choice([hub, rng.choice(list(parents))])
    return parents


def walk(parents, node) -> list[int]:
    path = []
    while node is not None and node not in path:
        path.append(node)
        node = parents[node]
    return path


@pytest.mark.parametrize("parents", [generate_parent_map(1), {1: 2, 2: 1}, {1: None}])
def test_roots_and_descendant_sums_match_reference(spark, parents):
    rows = [(node, parent, node % 5) for node, parent in parents.items()]
    edges_df = spark.createDataFrame(rows, "node BIGINT, parent BIGINT, weight BIGINT")
    paths = {node: walk(parents, node) for node in parents}
    assert collect_tuples(find_roots(edges_df), "node", "end", "n_steps") == sort_rows(
        (
            (node, path[-1], len(path) - 1)
            if parents[path[-1]] is None
            else (node, None, None)
        )
        for node, path in paths.items()
    )
    assert collect_tuples(
        sum_descendants(edges_df, ["weight"]), "node", "weight"
    ) == sort_rows(
        (
            node,
            sum(descendant % 5 for descendant, path in paths.items() if node in path),
        )
        for node in parents
    )


def test_find_roots_converges_in_few_iterations_on_deep_chain(spark):
    depth, node = 4_000, col("id")
    chain_df = spark.range(depth).select(
        node.alias("node"), when(node > 0, node - 1).alias("parent")
    )
    with mock.patch("idlewatch.operators.graphs.stage", wraps=stage) as stage_spy:
        roots = collect_tuples(find_roots(chain_df), "node", "end", "n_steps")
    assert roots == [(n, 0, n) for n in range(depth)] and stage_spy.call_count <= 7


def test_link_by_key_finds_connected_components(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000), 200)
    members = [
        (node, f"chain{i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    members += [(node, "hub") for node in range(1000, 1300)]
    members += [
        (rng.randrange(1290, 1600), str(rng.randrange(300))) for _ in range(300)
    ]
    labels = {node: node for node, _ in members}
    for (a, key_a), (b, key_b) in itertools.combinations(members, 2):
        if key_a == key_b and labels[a] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    components_df = link_by_key(
        spark.createDataFrame(members, "node BIGINT, key STRING")
    )
    assert collect_tuples(components_df, "node", "group") == sort_rows(
        (n, g) for n, g in labels.items() if n != g
    )


def edit_distance_within_one(a: str, b: str) -> int | None:
    if a == b:
        return 0
    prefix_len = next(i for i in itertools.count() if a[i : i + 1] != b[i : i + 1])
    suffixes = [
        (a[prefix_len + i :], b[prefix_len + j :]) for i, j in ((1, 1), (0, 1), (1, 0))
    ]
    return 1 if any(x == y for x, y in suffixes) else None


def test_fuzzy_join_finds_all_matches_for_short_and_long_strings(spark):
    rng = random.Random(6)

    def apply_random_edit(text: str) -> str:
        pos = rng.choice([0, len(text), len(text) - 1, rng.randint(0, len(text))])
        return (
            text[:pos]
            + rng.choice(["", "a", "ñ", "🌵"])
            + text[pos + rng.randint(0, 1) :]
        )

    lengths = [0, 1, 2, 3, 5, 30, 319, 320, 321, 322, 5000] * 3
    base_texts = ["".join(rng.choices("ab🌵", k=length)) for length in lengths] + [
        "a" * 320
    ]
    left = {apply_random_edit(text) for text in base_texts * 3} | set(base_texts)
    right = {apply_random_edit(text) for text in base_texts * 6}
    matches_df = fuzzy_join(
        spark.createDataFrame(zip(left), "a STRING"),
        spark.createDataFrame(zip(right), "b STRING"),
    )
    expected = [
        (a, b, n)
        for a in left
        for b in right
        if (n := edit_distance_within_one(a, b)) is not None
    ]
    assert collect_tuples(matches_df) == sort_rows(expected)


@pytest.mark.parametrize("keys_per_partition", [400, 1_000_000])
def test_fuzzy_join_finds_edits_at_every_position_with_skewed_keys(
    spark, keys_per_partition
):
    rng = random.Random(7)
    left = {"".join(rng.choices("abcñ🌵", k=length)) for length in range(34)}
    right = {
        text[:pos] + inserted + text[pos + n_deleted :]
        for text in left
        for pos in range(len(text) + 1)
        for inserted, n_deleted in (("", 0), ("", 1), ("a", 0), ("ú", 1))
    }
    # Synthetic addresses that differ only within the prefix, or only after it.
    for side, template in itertools.product(
        (left, right), ("u{}@example.com", "department.{}@a.test")
    ):
        side.update(template.format(number) for number in rng.sample(range(1000), 150))
    with mock.patch(
        "idlewatch.operators.similarity._KEYS_PER_PARTITION", keys_per_partition
    ):
        matches_df = fuzzy_join(
            spark.createDataFrame(zip(left), "a STRING"),
            spark.createDataFrame(zip(right), "b STRING"),
        )
    expected = [
        (a, b, n)
        for a in left
        for b in right
        if (n := edit_distance_within_one(a, b)) is not None
    ]
    assert collect_tuples(matches_df) == sort_rows(expected)


def test_fuzzy_join_handles_null_empty_and_duplicate_inputs(spark):
    rows = [(1, None), (1, ""), (1, "a"), (1, "a"), (2, "ab"), (None, "a")]
    left_df = spark.createDataFrame(rows, "site INT, a STRING")
    right_df = spark.createDataFrame(rows, "site BIGINT, b STRING")
    assert collect_tuples(fuzzy_join(left_df, right_df, ["site"])) == [
        (1, "", "", 0),
        (1, "", "a", 1),
        (1, "a", "", 1),
        (1, "a", "a", 0),
        (2, "ab", "ab", 0),
    ]
    assert collect_tuples(fuzzy_join(left_df, right_df.limit(0), ["site"])) == []
    assert (
        collect_tuples(fuzzy_join(left_df.limit(0), right_df.limit(0), ["site"])) == []
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(60_000).select(
        "id", format_string("p%d@example.com", "id").alias("v")
    )
    bloom_filter = build_bloom_filter(values_df.filter("id < 20000"), "v")
    probed_df = probe_bloom_filter(values_df, "v", bloom_filter, "hit")
    hit_rates = dict(
        collect_tuples(
            probed_df.groupBy(col("id") < 20_000).agg(avg(col("hit").cast("int")))
        )
    )
    assert hit_rates[True] == 1 and hit_rates[False] < 0.006
