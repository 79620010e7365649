"""Base class for streaming jobs, providing checkpointing and triggers.

The jobs use no watermarks. Late rows are always processed, so state is kept per account, message
or receipt and is never evicted. After a crash Spark replays the last micro-batch, so every job
applies its batches idempotently.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from idlewatch.session import make_output_path


class StreamJob(ABC):
    """A streaming job that updates tables under ``state_dir`` and resumes from its checkpoint."""

    name: str

    def __init__(self, spark: SparkSession, state_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            f"{state_dir or make_output_path(spark, 'state')}/streams/{self.name}"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream. If this aggregates, each batch holds the updated groups."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables.

        Spark disables adaptive query execution, including skew join handling, for the batches of
        a stateful stream. A batch is therefore materialized before it is joined.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger at an interval such as "1 minute"."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.apply)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process the backlog, rerun for files that arrived meanwhile, and return the result."""
        self.start(stream_df).awaitTermination()
        self.start(stream_df).awaitTermination()
        return self.result()
