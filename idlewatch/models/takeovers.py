"""Detect possible account takeovers from anomalous logins on long-idle accounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    hour,
    isnull,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    when,
)

from idlewatch.functions.dates import days_between, is_weekend
from idlewatch.operators.joins import flag_members, lookup_join
from idlewatch.operators.ordering import keep_first
from idlewatch.operators.receipts import get_delivered_notices
from idlewatch.operators.signins import (
    compute_activity_spans,
    join_logins_after_notices,
    filter_valid_logins,
    with_next_login,
)
from idlewatch.policy import DEFAULT_POLICY, Policy
from idlewatch.session import materialize, stage
from idlewatch.sources.tables import Tables

_LOGIN_FEATURES = ("channel", "hour", "weekend")
# Login hours at most this far apart count as the same time of day.
_HOUR_TOLERANCE = 2
# Smoothing prior: the number of baseline pseudo-logins added to each account's history.
_PRIOR_LOGINS = 2


def suspicious_returns(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute an anomaly score for every login that ends an idle period.

    For each feature (channel, hour and weekend), the surprise is the log-likelihood ratio of the
    login under the baseline of all returning accounts versus this account's history before the idle
    period. It is near 0 for accounts with little history. ``score`` is the sum of the three: above
    0 the login fits the baseline better than the owner, and from about 3 (20:1) it warrants
    review. Owners respond to a notice when they see it rather than at their usual hours, so only
    the channel counts within a notice's grace period.
    """
    tables = Tables(spark, data_dir)
    idle_periods = stage(_find_ended_idle_periods(tables.logins(), policy))
    logins = stage(_logins_until_return(tables.logins(), idle_periods))
    return_logins = stage(_returns(logins, idle_periods))
    return_stats = _with_baseline_shares(
        return_logins.join(
            _count_similar_prior_logins(logins, return_logins), "login_id"
        ),
        logins,
    )
    notices = get_delivered_notices(tables.receipts())
    post_notice_logins = join_logins_after_notices(
        return_logins, notices, policy.grace_days
    )
    feature_scores = {
        f"{feature}_surprise": _surprise(feature) for feature in _LOGIN_FEATURES
    }
    timing_score = col("hour_surprise") + col("weekend_surprise")
    score = col("channel_surprise") + when(col("after_notice"), 0.0).otherwise(
        timing_score
    )
    return (
        flag_members(return_stats, post_notice_logins, ["login_id"], "after_notice")
        .withColumns(feature_scores)
        .select(
            *(
                "login_id",
                "id_usuario",
                "login_at",
                "canal",
                "idle_days",
                "n_earlier_logins",
            ),
            *feature_scores,
            "after_notice",
            score.alias("score"),
        )
    )


def _find_ended_idle_periods(logins: DataFrame, policy: Policy) -> DataFrame:
    """Return the idle periods that have ended, with the end time as ``login_at``."""
    return (
        with_next_login(compute_activity_spans(logins, policy.inactive_days))
        .withColumnsRenamed({"last_at": "silent_since", "next_at": "login_at"})
        .withColumn("idle_days", days_between(col("silent_since"), col("login_at")))
        .filter(col("idle_days") >= policy.inactive_days)
        .select("id_usuario", "silent_since", "login_at", "idle_days")
    )


def _logins_until_return(logins: DataFrame, idle_periods: DataFrame) -> DataFrame:
    """Return deduplicated logins with their features, up to each account's latest return.

    Only returning accounts are included, so the result is a small subset of the log.
    """
    last_returns = idle_periods.groupBy("id_usuario").agg(
        F.max("login_at").alias("last_return")
    )
    features = {
        "channel": coalesce("canal", lit("")),
        "hour": hour("login_at"),
        "weekend": is_weekend(col("login_at")),
    }
    return (
        lookup_join(filter_valid_logins(logins), last_returns, ["id_usuario"], "inner")
        .filter(col("login_at") <= col("last_return"))
        .select("login_id", "id_usuario", "login_at", "canal")
        .distinct()
        .withColumns(features)
    )


def _returns(logins: DataFrame, idle_periods: DataFrame) -> DataFrame:
    """Return the login that ends each idle period, breaking ties by lowest ``login_id``."""
    keys = ["id_usuario", "login_at"]
    return keep_first(
        lookup_join(logins, idle_periods, keys, "inner"), keys, "login_id"
    )


def _count_similar_prior_logins(
    logins: DataFrame, return_logins: DataFrame
) -> DataFrame:
    """For each return login, count the account's prior logins that match it on each feature."""
    history = logins.select(
        "id_usuario", struct("login_at", *_LOGIN_FEATURES).alias("then")
    )
    hours_apart = F.abs(col("then.hour") - col("hour"))
    return (
        lookup_join(history, return_logins, ["id_usuario"], "inner")
        .filter(col("then.login_at") <= col("silent_since"))
        .groupBy("login_id")
        .agg(
            count("*").alias("n_earlier_logins"),
            count_if(col("then.channel") == col("channel")).alias("channel_alike"),
            count_if(least(hours_apart, 24 - hours_apart) <= _HOUR_TOLERANCE).alias(
                "hour_alike"
            ),
            count_if(col("then.weekend") == col("weekend")).alias("weekend_alike"),
        )
    )


def _with_baseline_shares(return_logins: DataFrame, logins: DataFrame) -> DataFrame:
    """Add, for each feature, the share of ``logins`` that match the return login."""
    counts = materialize(
        logins.groupBy(*_LOGIN_FEATURES).agg(count("*").alias("n_logins"))
    )
    total = counts.agg(F.sum("n_logins")).scalar()
    offsets = explode(sequence(lit(-_HOUR_TOLERANCE), lit(_HOUR_TOLERANCE)))
    nearby_hour_counts = counts.withColumn("offset", offsets).withColumn(
        "hour", pmod(col("hour") + col("offset"), 24)
    )
    for feature, source in (
        ("channel", counts),
        ("hour", nearby_hour_counts),
        ("weekend", counts),
    ):
        match_counts = source.groupBy(feature).agg(F.sum("n_logins").alias("n_alike"))
        shares = match_counts.select(
            feature, (col("n_alike") / total).alias(f"{feature}_share")
        )
        return_logins = lookup_join(return_logins, shares, [feature])
    return return_logins


def _surprise(feature: str) -> Column:
    baseline_share = col(f"{feature}_share")
    smoothed_count = col(f"{feature}_alike") + _PRIOR_LOGINS * baseline_share
    log_ratio = log(
        baseline_share * (col("n_earlier_logins") + _PRIOR_LOGINS) / smoothed_count
    )
    # A null channel carries no information about who logged in.
    return (
        when(isnull("canal"), 0.0).otherwise(log_ratio)
        if feature == "channel"
        else log_ratio
    )
