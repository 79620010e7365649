"""Helpers for running NumPy code inside Spark tasks on bounded batches of data."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from idlewatch.llm.columns import index_array
from idlewatch.operators.joins import lookup_join

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_VALUES_PER_CHUNK = 512
_TILE_KEY = ("bucket", "entry_slice", "probe_slice")


def map_column(df: DataFrame, column: str, func: Callable, schema: str) -> DataFrame:
    """Replace a column with the fields of ``schema``, which ``func`` returns as a tuple per value.

    Spark's default Arrow batches of text are far larger than throughput requires, and both the JVM
    and Python hold several copies. If unset, the batch size is lowered for the rest of the session.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, "2m")
    result_schema = StructType.fromDDL(schema)
    result_type = to_arrow_type(result_schema)

    def map_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, _VALUES_PER_CHUNK):
                chunk = batch.slice(start, _VALUES_PER_CHUNK)
                results = pa.array(
                    [func(value.as_py()) for value in chunk[column]], result_type
                )
                passthrough = chunk.drop_columns(column)
                names = [*passthrough.schema.names, *result_schema.names]
                yield pa.record_batch([*passthrough.columns, *results.flatten()], names)

    return df.mapInArrow(
        map_batches, StructType([*df.drop(column).schema, *result_schema])
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch input sorted by non-null numeric keys so that no group spans batches.

    Yields each batch with the slices of its groups. The caller must ensure group sizes are bounded.
    """
    pending_group = []
    for batch in batches:
        batch = pa.concat_batches([*pending_group, batch])
        bounds = np.flatnonzero(
            group_start_mask(*(batch[key].to_numpy() for key in keys))
        ).tolist()
        if bounds:
            pending_group = [batch.slice(bounds[-1])]
        if len(bounds) > 1:
            yield batch.slice(0, bounds[-1]), list(map(slice, bounds, bounds[1:]))
    for batch in pending_group:
        yield batch, [slice(0, batch.num_rows)]


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def probe_in_tiles(
    df: DataFrame, id_column: str, tile_size: int, compare: Callable, schema: str
) -> DataFrame:
    """Compare each probe once with every entry in its ``bucket``; ``is_probe`` flags the probes.

    A bucket with more than ``tile_size`` entries or probes is salted into a grid of tiles, so a hot
    bucket spreads over the cluster and no task holds more than a few tiles. ``compare`` takes a
    batch and an (entry slice, probe slice) pair for each tile in it, and yields batches.
    """
    is_probe = col("is_probe")
    n_slices = {
        "n_entry_slices": ceil(count_if(~is_probe) / tile_size).cast("int"),
        "n_probe_slices": ceil(count_if(is_probe) / tile_size).cast("int"),
    }
    grid_sizes = df.groupBy("bucket").agg(
        *[count.alias(name) for name, count in n_slices.items()]
    )
    n_entry_slices, n_probe_slices = (greatest(name, lit(1)) for name in n_slices)
    salt = pmod(
        xxhash64(id_column), when(is_probe, n_probe_slices).otherwise(n_entry_slices)
    )
    tiles = (
        lookup_join(df, grid_sizes.where(greatest(*n_slices) > 1), ["bucket"])
        .withColumn(
            "other",
            explode(
                index_array(when(is_probe, n_entry_slices).otherwise(n_probe_slices))
            ),
        )
        .select(
            *df.columns,
            when(is_probe, col("other")).otherwise(salt).alias("entry_slice"),
            when(is_probe, salt).otherwise(col("other")).alias("probe_slice"),
        )
    )

    def compare_tiles(batches: Batches) -> Batches:
        for batch, groups in rebatch_by_group(batches, _TILE_KEY):
            is_entry = ~batch["is_probe"].to_numpy(zero_copy_only=False)
            starts = np.array([group.start for group in groups])
            probe_starts = (
                starts + np.add.reduceat(is_entry.astype(int), starts)
            ).tolist()
            slice_pairs = [
                (slice(group.start, probe_start), slice(probe_start, group.stop))
                for group, probe_start in zip(groups, probe_starts)
                if group.start < probe_start < group.stop
            ]
            if slice_pairs:
                yield from compare(batch, slice_pairs)

    sorted_tiles = tiles.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "is_probe"
    )
    return sorted_tiles.mapInArrow(compare_tiles, schema)
