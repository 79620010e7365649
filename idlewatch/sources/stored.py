"""Parquet tables with atomic writes, which stay consistent if a job is interrupted.

Nothing here overwrites, renames or deletes, so it behaves the same on a file system and on an
object store. A table may have only one writer at a time.
"""

import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from idlewatch.operators.ordering import keep_first
from idlewatch.session import resolve_hadoop_path

_SNAPSHOT = "whole"
_DELTA = "added"
_COMPACTED = "merged"
_PARTITION_COLUMN = "part"
# Number of same-generation writes that triggers compaction into one write of the next generation.
MERGE_AFTER = 8
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_log = logging.getLogger(__name__)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to a path that must not exist yet, and read it back."""
    df.write.options(**_SUCCESS_MARKER_OPTIONS).partitionBy(*partition_by).parquet(path)
    _log.info("wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    fields = StructType.fromDDL(schema).fields
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(*null_columns).limit(0)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob, on any Hadoop-compatible file system."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(path)
    jvm = spark._jvm
    if not matches:
        return []
    # Fetch the paths as a single string to avoid several Py4J calls per path.
    paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    listing = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(paths)
    return sorted(listing.mkString("\0").split("\0"))


def _exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


class Write(NamedTuple):
    """One write to a stored table, covering sequence numbers ``since`` through ``number``.

    ``generation`` is the compaction level: 0 for an append, one above its inputs for a compaction,
    and ``None`` for a replace.
    """

    number: int
    since: int
    generation: int | None
    label: str
    path: str

    @classmethod
    def of_folder(cls, path: str) -> "Write":
        """Parse a write's metadata from its folder name."""
        number, mode, label, _ = path.rpartition("/")[2].split(".")
        if mode == _SNAPSHOT:
            return cls(int(number), 0, None, label, path)
        generation, since = (0, number) if mode == _DELTA else mode.split("-")[1:]
        return cls(int(number), int(since), int(generation), label, path)


class StoredTable:
    """A table stored as numbered Parquet folders, one per write.

    A write is committed once Spark creates its ``_SUCCESS`` marker, so readers see all of it or
    none of it. The table consists of its last ``replace`` and every later ``append``. A write can
    have a label (without dots) that identifies its contents and is committed with the rows.

    If ``part`` (an integer column expression) is given, every write is partitioned by it, and
    reads can be restricted to specific partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        part: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._declared = schema
        self._part = part
        # If no schema is declared, cache the last write's schema to avoid inference on read.
        self._schema: str | StructType | None = schema

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.last_label() is not None

    def last_label(self) -> str | None:
        """Return the label of the last committed write, if any."""
        return next((write.label for write in self.live_writes()), None)

    def has_label(self, label: str) -> bool:
        """Return whether a committed write has this label, even if since replaced or compacted."""
        return self._labelled(label) is not None

    def live_writes(self) -> Iterator[Write]:
        """Yield the live writes, newest first, without checking the markers of superseded ones."""
        upper_bound = float("inf")
        for write in self._writes():
            if write.number < upper_bound and self._is_finished(write):
                upper_bound = write.since
                yield write

    def folders(self) -> list[str]:
        """Return the folders that make up the current table, newest first."""
        return [write.path for write in self.live_writes()]

    def read(
        self, parts: Collection[int] | None = None, newest: int | None = None
    ) -> DataFrame:
        """Read a snapshot, optionally only the partitions in ``parts`` or the ``newest`` writes.

        Later writes do not affect the result. A table that was never written reads as empty if its
        schema was declared, and raises ``FileNotFoundError`` otherwise.
        """
        return self._read(self.folders()[:newest], parts)

    def append(self, df: DataFrame, label: str = "rows") -> DataFrame:
        """Append rows to the table and return them as stored."""
        return self._write(df, _DELTA, label)

    def append_once(self, df: DataFrame, label: str) -> DataFrame:
        """Append rows unless this label is already committed, and return the label's rows."""
        existing_write = self._labelled(label)
        return (
            self._read([existing_write.path])
            if existing_write
            else self.append(df, label)
        )

    def replace(self, df: DataFrame, label: str = "rows") -> DataFrame:
        """Replace the table's contents and return them. ``df`` may derive from the table itself."""
        return self._write(df, _SNAPSHOT, label)

    def merge_appends(
        self, deduplicate: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact the latest writes once ``MERGE_AFTER`` of them share a generation.

        Both the number of live folders and the write amplification then grow logarithmically with
        the number of appends. ``deduplicate`` may drop superseded rows.
        """
        while len(live := list(self.live_writes())) >= MERGE_AFTER:
            inputs = list(
                takewhile(lambda write: write.generation == live[0].generation, live)
            )
            if len(inputs) < MERGE_AFTER:
                return
            mode = f"{_COMPACTED}-{inputs[0].generation + 1}-{inputs[-1].since}"
            self._write(
                deduplicate(self._read([write.path for write in inputs])),
                mode,
                _COMPACTED,
            )

    def next_number(self) -> int:
        """Return the sequence number of the next write."""
        return max((write.number for write in self._writes()), default=0) + 1

    def _write(self, df: DataFrame, mode: str, label: str) -> DataFrame:
        # The random suffix prevents a retry from reusing the folder of an interrupted attempt.
        folder = f"{self.path}/{self.next_number():010d}.{mode}.{label}.{uuid.uuid4().hex[:8]}"
        if self._part is None:
            writer = df.write
        else:
            writer = df.withColumn(_PARTITION_COLUMN, self._part).write.partitionBy(
                _PARTITION_COLUMN
            )
        writer.options(**_SUCCESS_MARKER_OPTIONS).parquet(folder)
        _log.info("wrote %s", folder)
        self._schema = self._declared or df.schema
        return self._read([folder])

    def _read(
        self, folders: Sequence[str], parts: Collection[int] | None = None
    ) -> DataFrame:
        if parts is not None:
            partition_glob = f"{_PARTITION_COLUMN}={{{','.join(map(str, parts))}}}"
            matches = (
                glob_paths(self.spark, f"{folder}/{partition_glob}")
                for folder in folders
            )
            folders = [path for paths in matches for path in paths]
        if folders:
            reader = (
                self.spark.read.schema(self._schema)
                if self._schema
                else self.spark.read
            )
            return reader.parquet(*folders, recursiveFileLookup=True)
        if self._declared is None:
            raise FileNotFoundError(f"no finished write under {self.path}")
        return empty_table(self.spark, self._declared)

    def _labelled(self, label: str) -> Write | None:
        attempts = (write for write in self._writes() if write.label == label)
        return next(filter(self._is_finished, attempts), None)

    def _writes(self) -> list[Write]:
        """List all writes, including uncommitted ones, newest first."""
        folders = glob_paths(self.spark, f"{self.path}/[0-9]*.*.*.*")
        return [Write.of_folder(folder) for folder in reversed(folders)]

    def _is_finished(self, write: Write) -> bool:
        return _exists(self.spark, f"{write.path}/_SUCCESS")


class KeyedTable:
    """A merge-on-read table with one current row per key. ``part`` must depend only on the key.

    An upsert writes only the changed rows, and a read returns the latest row per key. Recent
    upserts are compacted together, so no upsert rewrites the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        part: Column | None = None,
    ) -> None:
        self._stored = StoredTable(spark, path, f"{schema}, _version INT", part)
        self._keys = keys

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Return the latest row per key, optionally only from the partitions in ``parts``."""
        df = self._stored.read(parts)
        return (self._newest(df) if len(self._stored.folders()) > 1 else df).drop(
            "_version"
        )

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert rows and return them as stored. ``df`` must have at most one row per key.

        The operation is idempotent.
        """
        delta = self._stored.append(
            df.withColumn("_version", lit(self._stored.next_number()))
        )
        self._stored.merge_appends(self._newest)
        return delta.drop("_version")

    def _newest(self, df: DataFrame) -> DataFrame:
        return keep_first(df, self._keys, desc("_version"))
