"""Delivery reports by message, host and address, derived from the mailer's receipts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    try_divide,
    when,
)

from idlewatch.functions.text import mail_host, normalize
from idlewatch.operators.joins import lookup_join
from idlewatch.operators.messages import (
    ENVELOPE_COLUMNS,
    MESSAGE_KEY,
    filter_due_messages,
)
from idlewatch.operators.receipts import (
    FAILED,
    PENDING,
    SENT,
    failure_class,
    latest_failure,
    filter_by_run,
    reply_code,
    summarize_messages,
)
from idlewatch.plans.common import get_planned_messages, save
from idlewatch.policy import DEFAULT_POLICY, Policy
from idlewatch.sources.tables import Tables


def message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the delivery attempts of all runs to one outcome per message."""
    return summarize_messages(Tables(spark, data_dir).receipts())


def stray_receipts(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine the run's receipts that have no planned message or a mismatched recipient."""
    tables = Tables(spark, data_dir)
    due_messages = filter_due_messages(get_planned_messages(tables, policy))
    planned_recipients = due_messages.select(
        *MESSAGE_KEY, col("recipient").alias("planned_recipient")
    )
    receipts = filter_by_run(tables.receipts(), policy.run_date)
    is_unplanned = isnull("planned_recipient")
    problem = when(is_unplanned, "no_message").otherwise("other_recipient")
    unmatched_receipts = (
        lookup_join(receipts, planned_recipients, MESSAGE_KEY, nulls_match=True)
        .filter(is_unplanned | ~equal_null("recipient", "planned_recipient"))
        .select(
            "receipt_id",
            *ENVELOPE_COLUMNS,
            "ok",
            problem.alias("problem"),
            "planned_recipient",
        )
        .distinct()
    )
    return save(unmatched_receipts, output_dir, "quarantine")


def delivery_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's messages by mail host and outcome, to show which hosts reject them."""
    outcome_counts = [
        count_if(col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in (SENT, FAILED, PENDING)
    ]
    return (
        message_outcomes(spark, data_dir)
        .groupBy("run_date", mail_host(normalize("recipient")).alias("mail_host"))
        .agg(
            count("*").alias("n_messages"),
            *outcome_counts,
            F.sum("n_attempts").alias("n_attempts"),
        )
        .withColumn(
            "failure_rate", try_divide("n_failed", col("n_sent") + col("n_failed"))
        )
    )


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's failed messages by reply code, and how many a later run delivered.

    Every failure is retried in every run; ``recovery_rate`` shows which codes succeed on retry.
    """
    # Attempts are aggregated first, so each window partition has one row per run.
    message_window = Window.partitionBy(*MESSAGE_KEY)
    run_date = col("run_date")
    outcome = col("outcome")
    retry_flags = {
        "retried": F.max(run_date).over(message_window) > run_date,
        "recovered": F.max(when(outcome == SENT, run_date)).over(message_window)
        > run_date,
    }
    return (
        message_outcomes(spark, data_dir)
        .withColumn("reply_code", reply_code("last_error"))
        .withColumns(retry_flags)
        .filter(outcome == FAILED)
        .groupBy(
            run_date,
            "reply_code",
            failure_class(col("reply_code")).alias("failure_class"),
        )
        .agg(
            count("*").alias("n_failed"),
            count_if("retried").alias("n_retried"),
            count_if("recovered").alias("n_recovered"),
        )
        .withColumn("recovery_rate", try_divide("n_recovered", "n_retried"))
    )


def chronic_failures(
    spark: SparkSession, data_dir: str, min_runs: int = 3
) -> DataFrame:
    """Find addresses that have failed in at least ``min_runs`` runs since their last success.

    Receipts are first aggregated to one row per address and run, which bounds the window size.
    """
    address_keys = ["kind", "recipient"]
    last_success = F.max(when(col("ok"), col("run_date"))).over(
        Window.partitionBy(*address_keys)
    )
    return (
        Tables(spark, data_dir)
        .receipts()
        .filter(isnotnull("recipient") & isnotnull("ok"))
        .groupBy(*address_keys, "run_date")
        .agg(latest_failure().alias("failure"), F.max("ok").alias("ok"))
        .withColumn("last_success", last_success)
        .filter(isnull("last_success") | (col("run_date") > col("last_success")))
        .groupBy(*address_keys)
        .agg(
            count("*").alias("n_failed_runs"),
            F.min("run_date").alias("first_failed"),
            F.max("run_date").alias("last_failed"),
            F.max("failure")["error_text"].alias("last_error"),
        )
        .filter(col("n_failed_runs") >= min_runs)
    )
