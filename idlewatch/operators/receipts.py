"""Aggregate the mailer's delivery attempts into an outcome for each message.

A message is ``sent`` if any attempt succeeded, ``failed`` if none succeeded and at least one
failed, and ``pending`` otherwise. This is the maximum of ``ok``, so the result is unaffected by
receipt order, duplicates or batching.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    lit,
    regexp_substr,
    struct,
    when,
)

from idlewatch.operators.joins import lookup_join
from idlewatch.operators.messages import MESSAGE_KEY
from idlewatch.policy import USER

SENT = "sent"
FAILED = "failed"
PENDING = "pending"
# Failure classes for retry decisions. UNKNOWN means no reply code, e.g. after a lost connection.
PERMANENT = "permanent"
TEMPORARY = "temporary"
UNKNOWN = "unknown"


def message_outcome(best_ok: Column) -> Column:
    """Derive a message's outcome from the maximum ``ok`` among its receipts."""
    return when(best_ok, SENT).when(~best_ok, FAILED).otherwise(PENDING)


def latest_failure() -> Column:
    """Return an aggregate for the time, id and error text of the latest failed attempt, or null."""
    return F.max(when(~col("ok"), struct("attempted_at", "receipt_id", "error_text")))


def reply_code(error_text: Column | str) -> Column:
    """Extract the leading SMTP failure code (RFC 5321) from an error text, or null if absent."""
    return regexp_substr(error_text, lit(r"\A[45]\d\d(?!\d)")).cast("int")


def failure_class(code: Column) -> Column:
    """Classify a reply code as a permanent, temporary or unknown failure."""
    return when(code >= 500, PERMANENT).when(code >= 400, TEMPORARY).otherwise(UNKNOWN)


def filter_by_run(receipts: DataFrame, run_date: date) -> DataFrame:
    """Return the receipts for the given run date."""
    return receipts.filter(col("run_date") == run_date)


def summarize_messages(receipts: DataFrame) -> DataFrame:
    """Summarize the outcome and attempts of each message that has receipts, across all runs."""
    latest_attempt = F.max(struct("attempted_at", "receipt_id", "recipient"))
    return receipts.groupBy("run_date", *MESSAGE_KEY).agg(
        latest_attempt["recipient"].alias("recipient"),
        count_distinct("receipt_id").alias("n_attempts"),
        message_outcome(F.max("ok")).alias("outcome"),
        F.min(when(col("ok"), col("attempted_at"))).alias("sent_at"),
        latest_failure()["error_text"].alias("last_error"),
    )


def aggregate_run_receipts(receipts: DataFrame, run_date: date) -> DataFrame:
    """Aggregate a run's receipts to one row per message with ``best_ok`` and latest ``failure``."""
    by_message = filter_by_run(receipts, run_date).groupBy(*MESSAGE_KEY)
    return by_message.agg(
        F.max("ok").alias("best_ok"), latest_failure().alias("failure")
    )


def merge_answers(answers: DataFrame) -> DataFrame:
    """Merge delivery results stored at different times into one row per ``message_id``."""
    agg_exprs = [F.max(name).alias(name) for name in ("best_ok", "failure")]
    return answers.groupBy("message_id").agg(*agg_exprs)


def with_outcome(messages: DataFrame) -> DataFrame:
    """Replace ``best_ok`` and ``failure`` with ``outcome`` and, on failure, ``error_text``."""
    best_ok = col("best_ok")
    error_text = when(~best_ok, col("failure.error_text"))
    outcomes = messages.withColumns(
        {"outcome": message_outcome(best_ok), "error_text": error_text}
    )
    return outcomes.drop("best_ok", "failure")


def reconcile_receipts(
    messages: DataFrame, receipts: DataFrame, run_date: date
) -> DataFrame:
    """Join a run's messages to their receipts to add ``outcome`` and, on failure, ``error_text``."""
    delivery_results = aggregate_run_receipts(receipts, run_date)
    return with_outcome(
        lookup_join(messages, delivery_results, MESSAGE_KEY, nulls_match=True)
    )


def filter_notice_deliveries(receipts: DataFrame) -> DataFrame:
    """Return the successful notice deliveries, with ``entity_id`` renamed to ``id_usuario``."""
    is_delivered_notice = (col("kind") == USER) & col("ok") & isnotnull("entity_id")
    return receipts.filter(is_delivered_notice).withColumnRenamed(
        "entity_id", "id_usuario"
    )


def get_delivered_notices(receipts: DataFrame) -> DataFrame:
    """Return one row per run and notified account, with the earliest delivery time."""
    return (
        filter_notice_deliveries(receipts)
        .groupBy("run_date", "id_usuario")
        .agg(F.min("attempted_at").alias("sent_at"))
    )
