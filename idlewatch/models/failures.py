"""Predict message delivery failures."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from idlewatch.functions.mime import fits_header
from idlewatch.functions.text import is_well_formed, mail_host, normalize
from idlewatch.models.classifier import fit_and_store, score
from idlewatch.operators.joins import lookup_join
from idlewatch.operators.messages import ENVELOPE_COLUMNS
from idlewatch.operators.receipts import (
    FAILED,
    PENDING,
    PERMANENT,
    failure_class,
    reply_code,
    summarize_messages,
)
from idlewatch.policy import DEFAULT_POLICY, USER, Policy
from idlewatch.session import materialize, make_output_path
from idlewatch.sources.tables import Tables

# Outcome counts tracked in the delivery history. "bounced" means a permanent failure.
_COUNT_NAMES = ("failed", "sent", "bounced")


def predict_delivery_failure(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each message's failure ``risk`` from earlier runs, alongside its actual outcome.

    Features cover the address format and the outcomes for that address and its host in runs before
    the message's own. The same applies to training examples, which prevents label leakage.
    """
    receipts = (
        Tables(spark, data_dir).receipts().filter(col("run_date") <= policy.run_date)
    )
    messages = materialize(
        summarize_messages(receipts)
        .filter(col("outcome") != PENDING)
        .select(
            "run_date",
            *ENVELOPE_COLUMNS,
            (col("outcome") == FAILED).alias("failed"),
            (failure_class(reply_code("last_error")) == PERMANENT).alias("for_good"),
            coalesce(normalize("recipient"), lit("")).alias("address"),
        )
    )
    enriched = materialize(
        lookup_join(
            messages, _build_delivery_history(messages), ["address", "run_date"]
        )
    )
    model_path = model_dir or make_output_path(spark, "model")
    is_current = col("run_date") == policy.run_date
    fit_and_store(enriched.filter(~is_current), _build_features(), "failed", model_path)
    scored = score(enriched.filter(is_current), _build_features(), model_path, "risk")
    return scored.select(*ENVELOPE_COLUMNS, "failed", "risk")


def _build_delivery_history(messages: DataFrame) -> DataFrame:
    """Count prior outcomes for each address and its host, as of each run.

    Host counts use first attempts only; retries to undeliverable addresses would skew them.
    """
    failed = col("failed")
    run_counts = messages.groupBy("address", "run_date").agg(
        count_if(failed).alias("n_failed"),
        count_if(~failed).alias("n_sent"),
        count_if(failed & col("for_good")).alias("n_bounced"),
    )
    count_columns = [f"n_{outcome}" for outcome in _COUNT_NAMES]
    host = coalesce(mail_host("address"), lit(""))
    address_history = _with_prior_totals(run_counts, "address").withColumn("host", host)
    is_first_attempt = col("address_failed") + col("address_sent") == 0
    first_attempts = address_history.groupBy("host", "run_date").agg(
        *[
            F.sum(when(is_first_attempt, col(name))).alias(name)
            for name in count_columns
        ]
    )
    host_history = _with_prior_totals(first_attempts, "host").drop(*count_columns)
    return lookup_join(
        address_history.drop(*count_columns), host_history, ["host", "run_date"]
    )


def _with_prior_totals(run_counts: DataFrame, key: str) -> DataFrame:
    prior_runs = (
        Window.partitionBy(key)
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return run_counts.withColumns(
        {
            f"{key}_{outcome}": zeroifnull(F.sum(f"n_{outcome}").over(prior_runs))
            for outcome in _COUNT_NAMES
        }
    )


def _build_features() -> dict[str, Column]:
    return {
        "is_notice": col("kind") == USER,
        "is_well_formed": is_well_formed("address"),
        "is_plain_ascii": fits_header(col("address")),
        "log_address_failed": log1p("address_failed"),
        "log_address_sent": log1p("address_sent"),
        "has_bounced": col("address_bounced") > 0,
        # Additive smoothing gives an unseen host a prior failure rate of 20%.
        "host_log_odds": log((col("host_failed") + 1) / (col("host_sent") + 4)),
    }
