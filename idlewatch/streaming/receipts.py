"""Streaming jobs that track delivery receipts while the mailer is still running."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    current_timestamp,
    isnull,
    try_divide,
)

from idlewatch.functions.dates import hour_start
from idlewatch.operators.messages import ENVELOPE_COLUMNS, MESSAGE_KEY
from idlewatch.operators.receipts import SENT
from idlewatch.plans.common import open_state
from idlewatch.policy import DEFAULT_POLICY, Policy
from idlewatch.runs import commit_receipts, plan_run
from idlewatch.session import materialize
from idlewatch.sources.state import RunState
from idlewatch.sources.stored import StoredTable
from idlewatch.sources.tables import Tables
from idlewatch.streaming.feeds import read_feed
from idlewatch.streaming.job import StreamJob

_HOURLY_COUNTS_SCHEMA = """hour_start TIMESTAMP_NTZ, kind STRING, n_attempts BIGINT, n_ok BIGINT, n_failed BIGINT,
    n_unknown BIGINT"""


class LedgerRecorder(StreamJob):
    """Commits a planned run's receipts per micro-batch, so a crash loses no ledger entries.

    Each batch writes only its changes. Failures are stored too, so the next run can retry them.
    """

    name = "ledger_recorder"

    def __init__(self, state: RunState, run_date: date) -> None:
        super().__init__(state.spark, state.folder)
        self.folder = f"{self.folder}/{run_date}"
        self._state, self._run_date = state, run_date

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_receipts(self._state, self._run_date, batch_df)

    def result(self) -> DataFrame:
        sent = self._state.outcomes(self._run_date).filter(col("outcome") == SENT)
        return sent.select(*MESSAGE_KEY, col("recipient").alias("correo"))


class DeliveryCounts(StreamJob):
    """Counts delivery attempts per hour and message kind, after deduplicating receipts."""

    name = "delivery_counts"
    _KEYS = ("hour_start", "kind")
    _COUNTS = ("n_attempts", "n_ok", "n_failed", "n_unknown")

    def __init__(self, spark: SparkSession, state_dir: str | None = None) -> None:
        super().__init__(spark, state_dir)
        self._hours = StoredTable(spark, f"{self.folder}/hours", _HOURLY_COUNTS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. It re-emits
        # a receipt when a later batch has a duplicate; comparing batch timestamps detects this.
        return (
            stream_df.withColumn("hour_start", hour_start(col("attempted_at")))
            .withColumn("batch_time", current_timestamp())
            .groupBy("receipt_id", *self._KEYS, "ok")
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ok = col("ok")
        count_exprs = count("*"), count_if(ok), count_if(~ok), count_if(ok.isNull())
        # Evaluate the batch even if it is already committed, so that Spark updates its state store.
        batch_counts = materialize(
            batch_df.filter("is_new").groupBy(*self._KEYS).agg(*count_exprs)
        )
        label = f"batch-{batch_id}"
        if not self._hours.has_label(label):
            sum_exprs = [F.sum(name).alias(name) for name in self._COUNTS]
            totals = (
                self._hours.read()
                .union(batch_counts)
                .groupBy(*self._KEYS)
                .agg(*sum_exprs)
            )
            self._hours.replace(totals, label)

    def result(self) -> DataFrame:
        failure_rate = try_divide("n_failed", col("n_ok") + col("n_failed"))
        return self._hours.read().withColumn("failure_rate", failure_rate)


def stream_receipts_to_ledger(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    state_dir: str | None = None,
) -> DataFrame:
    """Plan a run, and record each delivered message in its ledger as the receipt arrives."""
    tables = Tables(spark, data_dir)
    state = open_state(tables, state_dir)
    plan_run(tables.users(), tables.managers(), state, policy)
    return LedgerRecorder(state, policy.run_date).catch_up(
        read_feed(tables, "receipts")
    )


def retry_after_stream(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    state_dir: str | None = None,
    days_later: int = 7,
) -> DataFrame:
    """Commit a run using only its streamed receipts, then plan the next, which retries failures.

    Returns one row per message in either outbox, with its outcome in the first run, if any.
    """
    tables = Tables(spark, data_dir)
    users = tables.users()
    managers = tables.managers()
    state = open_state(tables, state_dir)
    plan_run(users, managers, state, policy)
    LedgerRecorder(state, policy.run_date).catch_up(read_feed(tables, "receipts"))

    next_policy = replace(policy, run_date=policy.run_date + timedelta(days=days_later))
    next_outbox = plan_run(users, managers, state, next_policy).select(
        *ENVELOPE_COLUMNS
    )
    return (
        state.outcomes(policy.run_date)
        .unionByName(next_outbox, allowMissingColumns=True)
        .groupBy(*ENVELOPE_COLUMNS)
        .agg(
            F.max("outcome").alias("first_outcome"),
            bool_or(isnull("outcome")).alias("in_second_run"),
        )
    )


def stream_delivery_counts(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Incrementally update the attempt counts and failure rate per hour and message kind."""
    return DeliveryCounts(spark, state_dir).catch_up(
        read_feed(Tables(spark, data_dir), "receipts")
    )
