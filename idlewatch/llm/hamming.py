"""An exact Hamming-distance self-join of 64-bit fingerprints, by the general pigeonhole principle.

Split the bits into m partitions and assign them thresholds that sum to d - m + 1, where -1 skips a
partition. Two fingerprints within distance d are then within the threshold in some partition, for
any threshold allocation (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Each
fingerprint can therefore use its lowest-cost allocation and avoid hot buckets. Grouping correlated
bits makes skew independent across partitions, so a cheaper partition is usually available.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlewatch.llm.tasks import Batches, probe_in_tiles

# Exact candidate counts are precomputed per block of this many bits. Partitions span whole blocks.
_BLOCK_BITS = 16
_N_BLOCKS = 64 // _BLOCK_BITS
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 200.0
_FINGERPRINTS_PER_CHUNK = 2048


def link_fingerprints(
    df: DataFrame,
    max_distance: int,
    n_partitions: int | None = None,
    tile_size: int = 1024,
) -> DataFrame:
    """Return edges (``node``, smaller ``group``) connecting fingerprints within ``max_distance``.

    ``df`` must have distinct, non-null ``fingerprint`` values and is scanned several times. Each
    task emits only a spanning forest of its verified pairs, which preserves connected components.

    ``n_partitions`` (2 or 4) only affects performance. It defaults to the value with the lower
    estimated cost, which is 2 above a few hundred million fingerprints.
    """
    fingerprints = df.select("fingerprint")
    layout = _fit_block_layout(fingerprints, max_distance, n_partitions)
    schema = "bucket long, fingerprint long, is_probe boolean"
    probes = fingerprints.mapInArrow(layout.enter_and_probe, schema)
    verify = partial(_verify_candidates, max_distance=max_distance)
    return probe_in_tiles(
        probes, "fingerprint", tile_size, verify, "node long, group long"
    )


def group_correlated_bits(cooccurrence: np.ndarray, n_rows: int) -> np.ndarray:
    """Group bits into blocks using their pairwise ``cooccurrence`` counts.

    Each block is built greedily by adding the bit most correlated with its current members.
    """
    bit_means = np.diag(cooccurrence) / max(n_rows, 1)
    stddev = np.sqrt(bit_means * (1 - bit_means)) + 1e-9
    covariance = cooccurrence / max(n_rows, 1) - np.outer(bit_means, bit_means)
    abs_corr = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(abs_corr, 0)
    unused, blocks = list(range(64)), []
    while unused:
        block = [unused.pop(int(abs_corr[np.ix_(unused, unused)].sum(axis=1).argmax()))]
        while len(block) < _BLOCK_BITS:
            block.append(
                unused.pop(int(abs_corr[np.ix_(unused, block)].sum(axis=1).argmax()))
            )
        blocks.append(block)
    return np.array(blocks)


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds for each query by dynamic programming over the partitions.

    ``costs[p, t + 1, q]`` is the cost of threshold t in partition p for query q, with t in [-1, d].
    Returns ``thresholds[p, q]``, which sum to d - m + 1 for every query.
    """
    n_partitions, n_choices, n_queries = costs.shape
    min_cost, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_cost[budget::-1] + cost[: budget + 1] for budget in range(n_choices)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_cost = np.array([option.min(axis=0) for option in options])
    allocation = np.empty((n_partitions, n_queries), int)
    allocation[0] = n_choices - 1
    for partition in range(n_partitions - 1, 0, -1):
        allocation[partition] = choices[partition - 1][
            allocation[0], np.arange(n_queries)
        ]
        allocation[0] -= allocation[partition]
    return allocation - 1


@dataclass(frozen=True)
class _BlockLayout:
    """Bit-to-block assignments and fingerprint counts at each distance from each block value."""

    blocks: np.ndarray
    nearby: np.ndarray
    n_rows: int
    n_partitions: int

    def enter_and_probe(self, batches: Batches) -> Batches:
        """Yield each fingerprint's index entry per partition and a probe per bucket to search."""
        width = 64 // self.n_partitions
        for fingerprints in _iter_fingerprint_chunks(batches):
            values = _block_values(fingerprints, self.blocks)
            thresholds = allocate_thresholds(self._costs(values, width))
            for partition, partition_values in enumerate(
                np.split(values, self.n_partitions)
            ):
                keys = sum(
                    block << _BLOCK_BITS * i for i, block in enumerate(partition_values)
                )
                buckets = keys | partition << width
                yield _build_record_batch(buckets, fingerprints, is_probe=False)
                for distance in range(thresholds[partition].max() + 1):
                    active = thresholds[partition] >= distance
                    flips = _bit_flip_masks(width, distance)
                    probe_buckets = (buckets[active, None] ^ flips).ravel()
                    yield _build_record_batch(
                        probe_buckets,
                        fingerprints[active].repeat(len(flips)),
                        is_probe=True,
                    )

    def _costs(self, values: np.ndarray, width: int) -> np.ndarray:
        """Estimate verification plus probe cost, assuming a partition's blocks are independent."""
        n_distances = self.nearby.shape[1]
        n_probes = np.array(
            [math.comb(width, distance) for distance in range(n_distances)]
        )
        costs = np.zeros((self.n_partitions, n_distances + 1, values.shape[1]))
        for cost, (first, *rest) in zip(
            costs, np.split(np.arange(_N_BLOCKS), len(costs))
        ):
            counts = self.nearby[first][:, values[first]]
            for block in rest:
                probs = self.nearby[block][:, values[block]] / self.n_rows
                products = (counts[d::-1] * probs[: d + 1] for d in range(n_distances))
                counts = np.array([product.sum(axis=0) for product in products])
            cost[1:] = np.cumsum(counts + _PROBE_COST * n_probes[:, None], axis=0)
        return costs


def _fit_block_layout(
    fingerprints: DataFrame, max_distance: int, n_partitions: int | None
) -> _BlockLayout:
    """Fit the block layout in two full scans, collecting only fixed-size aggregates."""

    def count_bit_pairs(chunk: np.ndarray) -> np.ndarray:
        bits = _unpack_bits(chunk).astype(np.float32)
        return np.append(bits.T @ bits, len(chunk)).astype(np.int64)

    *cooccurrence, n_rows = _sum_chunk_counts(
        fingerprints, count_bit_pairs, 64 * 64 + 1
    )
    blocks = group_correlated_bits(np.reshape(cooccurrence, (64, 64)), n_rows)

    def count_block_values(chunk: np.ndarray) -> np.ndarray:
        bins = (
            _block_values(chunk, blocks)
            + (np.arange(_N_BLOCKS) << _BLOCK_BITS)[:, None]
        )
        return np.bincount(bins.ravel(), minlength=_N_BLOCKS << _BLOCK_BITS)

    histograms = _sum_chunk_counts(
        fingerprints, count_block_values, _N_BLOCKS << _BLOCK_BITS
    )
    distance_counts = np.zeros(
        (_N_BLOCKS, max_distance + 1, 1 << _BLOCK_BITS), np.float32
    )
    distance_counts[:, 0] = histograms.reshape(_N_BLOCKS, -1)
    for bit in range(_BLOCK_BITS):
        distance_counts[:, 1:] += distance_counts[
            :, :-1, np.arange(1 << _BLOCK_BITS) ^ 1 << bit
        ]
    best_n_partitions = min(
        (4, 2), key=lambda n: _estimate_uniform_cost(n, n_rows, max_distance)
    )
    return _BlockLayout(
        blocks, distance_counts, int(n_rows), n_partitions or best_n_partitions
    )


def _estimate_uniform_cost(n_partitions: int, n_rows: int, max_distance: int) -> float:
    """Estimate the cost per fingerprint, assuming uniform data and evenly allocated thresholds."""
    width = 64 // n_partitions
    n_probes = sum(math.comb(width, i // n_partitions) for i in range(max_distance + 1))
    return n_partitions * _PROBE_COST + n_probes * (_PROBE_COST + n_rows / 2**width)


def _sum_chunk_counts(
    fingerprints: DataFrame, count_fn: Callable, size: int
) -> np.ndarray:
    """Apply ``count_fn`` to each fingerprint chunk and sum the resulting length-``size`` arrays."""

    def aggregate_partition(batches: Batches) -> Batches:
        counts = sum(
            map(count_fn, _iter_fingerprint_chunks(batches)), np.zeros(size, np.int64)
        )
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": indices, "n": counts[indices]})

    partial_counts = fingerprints.mapInArrow(aggregate_partition, "cell long, n long")
    table = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[table["cell"].to_numpy()] = table["n"].to_numpy()
    return counts


def _iter_fingerprint_chunks(batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for start in range(0, len(fingerprints), _FINGERPRINTS_PER_CHUNK):
            yield fingerprints[start : start + _FINGERPRINTS_PER_CHUNK]


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints[:, None] >> np.arange(64) & 1


def _block_values(fingerprints: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    return (_unpack_bits(fingerprints)[:, blocks] @ (1 << np.arange(_BLOCK_BITS))).T


def _bit_flip_masks(width: int, distance: int) -> np.ndarray:
    bit_combinations = combinations(range(width), distance)
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int64
    )


def _build_record_batch(
    buckets: np.ndarray, fingerprints: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    flags = np.full(len(buckets), is_probe)
    return pa.record_batch(
        {"bucket": buckets, "fingerprint": fingerprints, "is_probe": flags}
    )


def _verify_candidates(
    batch: pa.RecordBatch, tiles: list[tuple[slice, slice]], max_distance: int
) -> Batches:
    """Yield a spanning forest of the candidate pairs within ``max_distance``.

    Every probe finds all its neighbours, so only pairs with probe > entry are needed.
    """
    fingerprints = batch["fingerprint"].to_numpy()
    pairs = []
    for entry_rows, probe_rows in tiles:
        entries = fingerprints[entry_rows]
        probes = fingerprints[probe_rows, None]
        distances = np.bitwise_count((probes ^ entries).view(np.uint64))
        probe_idx, entry_idx = np.nonzero(
            (distances <= max_distance) & (probes > entries)
        )
        if len(probe_idx):
            pairs.append([probes[probe_idx, 0], entries[entry_idx]])
    if pairs:
        yield pa.record_batch(
            _spanning_forest(np.concatenate(pairs, axis=1)), ["node", "group"]
        )


def _spanning_forest(pairs: np.ndarray) -> list[np.ndarray]:
    """Reduce a (2, n) edge array to one edge from each non-root node to its component's minimum."""
    nodes, edges = np.unique(pairs.ravel(), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_root = roots != np.arange(len(nodes))
    return [nodes[non_root], nodes[roots[non_root]]]
