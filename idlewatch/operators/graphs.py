"""Graph traversal and connected components at any depth, in a logarithmic number of iterations.

No iteration stores more rows than the graph has nodes or edges, and high-degree nodes only go
through partial aggregations and skew-aware joins. Each iteration is staged in the shared directory
to truncate the lineage, and is deleted once the next one is stored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    try_add,
    try_sum,
    when,
    zeroifnull,
)

from idlewatch.operators.joins import lookup_join
from idlewatch.session import release, stage, store_with_metrics

# Each iteration follows the previous one's pointers this many more times, quadrupling the distance
# covered. Its joins all use the same lookup table, which Spark shuffles or broadcasts only once.
_JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the root of every ``node`` by pointer jumping along ``parent``.

    Every parent must itself be a node. Adds ``end`` (the root) and ``n_steps`` (the depth); both
    are null if the path leads into a cycle.
    """
    paths = edges.withColumns(
        {
            "end": coalesce("parent", "node"),
            "n_steps": isnotnull("parent").cast("bigint"),
            "_done": isnull("parent"),
        }
    )
    unresolved_metric = count_if(~col("_done"))
    paths, (n_unresolved,) = store_with_metrics(stage, paths, unresolved_metric)
    previous_n_unresolved = None
    # Every unresolved path to a root contains a node that resolves in the next iteration. So once
    # an iteration resolves nothing, all remaining paths lead into cycles.
    while n_unresolved and n_unresolved != previous_n_unresolved:
        previous_n_unresolved = n_unresolved
        paths, (n_unresolved,) = _materialize_iteration(
            paths, _jump_pointers(paths), unresolved_metric
        )
    return paths.select(
        *edges.columns,
        when(col("_done"), col("end")).alias("end"),
        when(col("_done"), col("n_steps")).cast("int").alias("n_steps"),
    )


def _materialize_iteration(
    previous: DataFrame, current: DataFrame, *metrics: Column
) -> tuple[DataFrame, list]:
    """Stage ``current`` and collect its metrics, then release ``previous``, which it depends on."""
    result = store_with_metrics(stage, current, *metrics)
    release(previous)
    return result


def _jump_pointers(paths: DataFrame) -> DataFrame:
    """Run one ``find_roots`` iteration, extending each path by the path starting at its end."""
    next_hops = paths.select(
        col("node").alias("end"), struct("end", "n_steps", "_done").alias("_onward")
    )
    jump_updates = {
        "end": col("_onward.end"),
        "n_steps": col("n_steps") + col("_onward.n_steps"),
        "_done": col("_onward._done"),
    }
    for _ in range(_JUMPS_PER_PASS):
        paths = (
            lookup_join(paths, next_hops, ["end"])
            .withColumns(jump_updates)
            .drop("_onward")
        )
    return paths


def sum_descendants(edges: DataFrame, weight_columns: Sequence[str]) -> DataFrame:
    """Replace each ``node``'s weights with their sums over the node and all its descendants.

    Every ``parent`` must itself be a node. In each iteration a node propagates its partial sums to
    a few increasingly distant ancestors, so the transitive closure is never materialized. Sums
    propagated around a cycle would count nodes repeatedly, so cycle members instead get the total
    of all nodes that lead into their cycle.
    """
    sum_columns = {name: f"_sum_{name}" for name in weight_columns}
    nodes = edges.withColumns(
        {
            "_ancestor": col("parent"),
            "_lowest": col("node"),
            "_reached": lit(True),
            "_changed": isnotnull("parent"),
            **{sum_column: col(name) for name, sum_column in sum_columns.items()},
        }
    )
    metrics = count("_ancestor"), count_if("_changed")
    nodes, (n_unresolved, n_changed) = store_with_metrics(stage, nodes, *metrics)
    while n_unresolved and n_changed:
        propagated = _propagate_sums(nodes, list(sum_columns.values()))
        nodes, (n_unresolved, n_changed) = _materialize_iteration(
            nodes, propagated, *metrics
        )

    # Every unresolved node points into a cycle, whose members hold its minimum id in _lowest.
    unresolved = nodes.filter(isnotnull("_ancestor"))
    cycle_ids = unresolved.select(
        col("node").alias("_ancestor"), col("_lowest").alias("_ring")
    )
    cycle_totals = (
        lookup_join(unresolved, cycle_ids, ["_ancestor"])
        .groupBy("_ring")
        .agg(
            struct(*[F.sum(name).alias(name) for name in weight_columns]).alias(
                "_ring_total"
            )
        )
    )
    in_cycle = isnotnull("_ancestor") & col("_reached")
    totals = {
        name: coalesce(f"_ring_total.{name}", sum_column)
        for name, sum_column in sum_columns.items()
    }
    with_cycle_id = nodes.withColumn("_ring", when(in_cycle, col("_lowest")))
    return (
        lookup_join(with_cycle_id, cycle_totals, ["_ring"])
        .withColumns(totals)
        .select(*edges.columns)
    )


def _propagate_sums(nodes: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    """Run one ``sum_descendants`` iteration, adding each node's sums to the ancestors it traverses.

    ``_lowest`` is the minimum id on the path to the ancestor, and ``_reached`` marks nodes that
    some node had as its ancestor. Once both converge, only cycle members are reached.
    """
    next_hops = nodes.select(
        col("node").alias("_ancestor"), struct("_ancestor", "_lowest").alias("_onward")
    )
    hop_columns = [f"_stop_{n}" for n in range(_JUMPS_PER_PASS)]
    jumped = nodes.withColumn("_lowest_before", col("_lowest"))
    for hop_column in hop_columns:
        jump_updates = {
            hop_column: col("_ancestor"),
            "_ancestor": col("_onward._ancestor"),
            "_lowest": least("_lowest", "_onward._lowest"),
        }
        jumped = (
            lookup_join(jumped, next_hops, ["_ancestor"])
            .withColumns(jump_updates)
            .drop("_onward")
        )

    # Only the sums of cycle members can overflow, and those are not used.
    incoming_sums = (
        jumped.select(explode(array(*hop_columns)).alias("node"), *sum_columns)
        .groupBy("node")
        .agg(
            struct(*[try_sum(name).alias(name) for name in sum_columns]).alias(
                "_received"
            )
        )
    )
    is_reached = isnotnull("_received")
    min_id_changed = col("_lowest") != col("_lowest_before")
    updates = {
        "_changed": (is_reached != col("_reached")) | min_id_changed,
        "_reached": is_reached,
        **{
            name: try_add(name, zeroifnull(f"_received.{name}")) for name in sum_columns
        },
    }
    return (
        lookup_join(jumped, incoming_sums, ["node"])
        .withColumns(updates)
        .select(*nodes.columns)
    )


def link_by_key(node_keys: DataFrame) -> DataFrame:
    """Group ``node`` values that share a ``key``, directly or transitively.

    Returns ``node`` and ``group`` (its component's minimum node), omitting the minimum nodes.
    Each key links its nodes to their minimum rather than pairwise.
    """
    key_bounds = node_keys.groupBy("key").agg(
        F.min("node").alias("group"), F.max("node").alias("_last")
    )
    shared_keys = key_bounds.filter(col("group") != col("_last"))
    edges = stage(
        lookup_join(node_keys, shared_keys, ["key"], "inner")
        .filter(col("node") != col("group"))
        .select("node", "group")
        .distinct()
    )
    return _contract_to_stars(edges)


def connected_components(edges: DataFrame) -> DataFrame:
    """Find connected components, given edges that each point from a ``node`` to a lower ``group``.

    Returns ``node`` and ``group`` (its component's minimum node), omitting the minimum nodes.
    """
    return _contract_to_stars(stage(edges.select("node", "group")))


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Alternate large-star and small-star steps until every component is a star.

    See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014.
    """
    while True:
        contracted = (
            _small_star(_large_star(edges))
            .groupBy("node", "group")
            .agg(bool_or("_moved").alias("_moved"))
        )
        edges, (n_changed,) = _materialize_iteration(
            edges, contracted, count_if("_moved")
        )
        if not n_changed:
            return edges.drop("_moved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect every edge to the minimum neighbour of its lower endpoint."""
    min_neighbours = edges.groupBy("node").agg(F.min("group").alias("_lowest"))
    return lookup_join(
        edges, min_neighbours.withColumnRenamed("node", "group"), ["group"]
    ).select(
        "node",
        coalesce("_lowest", "group").alias("group"),
        isnotnull("_lowest").alias("_moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to the node's minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("group").alias("_lowest"))
    is_min_edge = col("group") == col("_lowest")
    return lookup_join(edges, min_neighbours, ["node"]).select(
        when(is_min_edge, col("node")).otherwise(col("group")).alias("node"),
        col("_lowest").alias("group"),
        (col("_moved") | ~is_min_edge).alias("_moved"),
    )
