"""Spark session defaults and helpers for checkpointing, staging and concurrent execution."""

import queue
import tempfile
import threading
import uuid
import weakref
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which hides data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with the account count, so keep it off-heap and checkpoint only changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A run generates more than the default of 100 classes, and later steps reuse many of them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# How long to wait for observed metrics after a write before recomputing them.
_REPORT_SECONDS = 10
# The directory that ``stage`` created for each DataFrame. Only these are ever deleted.
_staged_folders = weakref.WeakKeyDictionary()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``overrides`` applied on top of the library defaults."""
    config = {**SESSION_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName("idlewatch").config(map=config).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="idlewatch-"))
    return sc.getCheckpointDir()


def make_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, for output with no explicit destination."""
    return f"{get_shared_dir(spark).rstrip('/')}/idlewatch/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, which survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet staging table in the shared directory.

    This costs slightly more than a checkpoint, but enables column pruning and gives the optimizer
    the actual size instead of an estimate that grows with every join.
    """
    spark = rows.sparkSession
    staging_dir = make_output_path(spark, "staged")
    rows.write.parquet(staging_dir)
    staged_df = spark.read.schema(rows.schema).parquet(staging_dir)
    _staged_folders[staged_df] = staging_dir
    return staged_df


def release(*dfs: DataFrame) -> None:
    """Delete the staging files of DataFrames returned by ``stage``.

    Call this only once no plan will read them again. Any other DataFrame is ignored.
    """
    for df in dfs:
        if staging_dir := _staged_folders.pop(df, None):
            file_system, path = resolve_hadoop_path(df.sparkSession, staging_dir)
            file_system.delete(path, True)


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def store_with_metrics(
    write_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Write ``rows`` and collect ``aggregates`` as observed metrics to avoid a second pass."""
    names = [f"measure_{index}" for index in range(len(aggregates))]
    metrics = [aggregate.alias(name) for aggregate, name in zip(aggregates, names)]
    observation = Observation()
    metrics_queue = queue.SimpleQueue()
    stored_df = write_fn(rows.observe(observation, *metrics))
    threading.Thread(
        target=lambda: metrics_queue.put(observation.get), daemon=True
    ).start()
    try:
        values = metrics_queue.get(timeout=_REPORT_SECONDS)
    except queue.Empty:
        # Observed metrics arrive via Spark's listener bus, which drops events when overloaded.
        values = stored_df.agg(*metrics).first()
    return stored_df, [values[name] for name in names]


def run_concurrently(spark: SparkSession, steps: Iterable[Callable]) -> list:
    """Run independent steps concurrently, so that none waits on another's straggler tasks.

    Results are returned in input order. If a step fails, the others finish before it is re-raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
