"""Predict which active accounts are about to become inactive."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, log, log1p, struct, when

from idlewatch.functions.bitmaps import count_distinct_below
from idlewatch.functions.dates import elapsed_days, local_time
from idlewatch.functions.status import is_idle
from idlewatch.models.classifier import fit_and_store, score
from idlewatch.operators.signins import filter_valid_logins
from idlewatch.policy import DEFAULT_POLICY, Policy
from idlewatch.session import materialize, make_output_path
from idlewatch.sources.tables import Tables

_RECENT_DAYS = 30


def predict_inactivity(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    model_dir: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict each active account's ``risk`` of having no logins for a full inactivity period.

    The model is trained on the period ending at ``cutoff``, using only logins received by then.
    The cutoff defaults to one period before the run date, so that ``went_idle`` holds the
    observed outcome.
    """
    cutoff = cutoff or policy.run_date - timedelta(days=policy.inactive_days)
    model_path = model_dir or make_output_path(spark, "model")
    profiles = materialize(
        _build_activity_profiles(
            Tables(spark, data_dir).logins(), cutoff, policy.inactive_days
        )
    )
    training_df, scoring_df = (
        profiles.select("id_usuario", f"{name}.*").filter(~is_idle(policy))
        for name in ("earlier", "current")
    )
    fit_and_store(training_df, _build_features(), "went_idle", model_path)
    scored = score(scoring_df, _build_features(), model_path, "risk")
    return scored.select("id_usuario", "dias_inactivo", "went_idle", "risk")


def _build_activity_profiles(
    logins: DataFrame, cutoff: date, period_days: int
) -> DataFrame:
    """Aggregate each account's activity as of the cutoff and one period earlier, in a single scan.

    Both profiles use a two-period lookback, so that training and scoring features are comparable.
    """
    period = timedelta(days=period_days)
    login_at = col("login_at")
    previous_cutoff = cutoff - period
    return (
        filter_valid_logins(logins)
        .filter(login_at > local_time(previous_cutoff - 2 * period))
        .filter(login_at < local_time(cutoff + period))
        .select(
            "id_usuario",
            _days_before(previous_cutoff, 2 * period).alias("before_earlier"),
            (
                (login_at >= local_time(previous_cutoff)) & _is_known_before(cutoff)
            ).alias("after_earlier"),
            _days_before(cutoff, 2 * period).alias("before_cutoff"),
            (login_at >= local_time(cutoff)).alias("after_cutoff"),
        )
        .groupBy("id_usuario")
        .agg(
            _aggregate_activity(
                col("before_earlier"), col("after_earlier"), period_days
            ).alias("earlier"),
            _aggregate_activity(
                col("before_cutoff"), col("after_cutoff"), period_days
            ).alias("current"),
        )
    )


def _is_known_before(as_of: date) -> Column:
    return (col("login_at") < local_time(as_of)) & (
        col("received_at") < local_time(as_of)
    )


def _days_before(as_of: date, lookback: timedelta) -> Column:
    """Return days from a login to ``as_of``; null if outside ``lookback`` or not yet known."""
    login_at = col("login_at")
    in_window = _is_known_before(as_of) & (login_at > local_time(as_of - lookback))
    return when(in_window, elapsed_days(login_at, as_of))


def _aggregate_activity(
    days_ago: Column, in_label_window: Column, period_days: int
) -> Column:
    """Aggregate an account's logins into a struct of activity metrics and a ``went_idle`` label."""
    return struct(
        F.min(days_ago).alias("dias_inactivo"),
        F.max(days_ago).alias("first_days_ago"),
        count_distinct_below(days_ago, 2 * period_days).alias("n_days"),
        count_distinct_below(days_ago, period_days).alias("n_period_days"),
        count_distinct_below(days_ago, _RECENT_DAYS).alias("n_recent_days"),
        (~bool_or(in_label_window)).alias("went_idle"),
    )


def _build_features() -> dict[str, Column]:
    idle_days = col("dias_inactivo")
    avg_login_gap = (col("first_days_ago") - idle_days + 7) / col("n_days")
    return {
        "log_silence": log1p(idle_days),
        "log_missed_visits": log1p(idle_days / avg_login_gap),
        "log_age": log1p("first_days_ago"),
        "log_days": log("n_days"),
        "log_period_days": log1p("n_period_days"),
        "log_recent_days": log1p("n_recent_days"),
    }
