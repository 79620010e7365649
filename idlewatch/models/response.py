"""Model whether and when notified users log in again."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    log1p,
    product,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from idlewatch.functions.dates import days_between, local_time, add_days
from idlewatch.models.classifier import fit_and_store, score
from idlewatch.operators.calendars import number_range
from idlewatch.operators.exports import get_statuses_at_notice
from idlewatch.operators.joins import lookup_join
from idlewatch.operators.receipts import (
    TEMPORARY,
    get_delivered_notices,
    failure_class,
    latest_failure,
    filter_notice_deliveries,
    reply_code,
)
from idlewatch.operators.signins import with_first_return
from idlewatch.policy import DEFAULT_POLICY, USER, Policy
from idlewatch.session import materialize, make_output_path, stage
from idlewatch.sources.tables import Tables

_NOTICE = ["run_date", "id_usuario"]
_RECENT_DAYS = 30
_YEAR_DAYS = 365


def return_curve(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    last_day: int = 120,
) -> DataFrame:
    """Estimate the share of users still inactive on each day after their first notice.

    Uses the Kaplan-Meier estimator: users who have not returned by the end of the run date are
    right-censored.
    """
    tables = Tables(spark, data_dir)
    observation_end = local_time(policy.run_date + timedelta(days=1))
    first_notices = stage(
        filter_notice_deliveries(tables.receipts())
        .filter(col("attempted_at") < observation_end)
        .groupBy("id_usuario")
        .agg(F.min("attempted_at").alias("sent_at"))
    )
    logins = tables.logins().filter(col("login_at") < observation_end)
    duration = days_between(col("sent_at"), coalesce("returned_at", observation_end))
    duration_counts = (
        with_first_return(first_notices, logins, ["id_usuario"], last_day + 1)
        .groupBy(least(duration, lit(last_day + 1)).alias("day_no"))
        .agg(count("*").alias("n_ended"), count("returned_at").alias("n_returned"))
    )
    daily_survival = 1 - zeroifnull(try_divide("n_returned", "n_at_risk"))
    # Unpartitioned windows are safe here: there is one row per day, regardless of user count.
    return (
        number_range(spark, 0, last_day + 1, "day_no")
        .join(duration_counts, "day_no", "left")
        .fillna(0)
        .withColumn("n_at_risk", F.sum("n_ended").over(Window.orderBy(desc("day_no"))))
        .withColumn(
            "still_away", product(daily_survival).over(Window.orderBy("day_no"))
        )
        .filter(col("day_no") <= last_day)
        .select("day_no", "n_at_risk", "n_returned", "still_away")
    )


def notice_effect(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate, per run, how much a notice increases the return rate.

    Some users return without a notice. The control group is users whose notice was undelivered due
    to a temporary failure, which, unlike a hard bounce, says little about the recipient. ``lift``
    is the difference between the two groups' return rates within the grace period. Only runs whose
    grace period has ended are included.
    """
    tables = Tables(spark, data_dir)
    notice_keys = ["run_date", "id_usuario"]
    failure = latest_failure()
    delivered_at = F.min(when(col("ok"), col("attempted_at")))
    notices = stage(
        tables.receipts()
        .filter((col("kind") == USER) & isnotnull("entity_id"))
        .filter(col("run_date") < policy.run_date - timedelta(days=policy.grace_days))
        .groupBy("run_date", col("entity_id").alias("id_usuario"))
        .agg(
            F.max("ok").alias("told"),
            coalesce(delivered_at, failure["attempted_at"]).alias("sent_at"),
            reply_code(failure["error_text"]).alias("reply_code"),
        )
        .filter(col("told") | (failure_class(col("reply_code")) == TEMPORARY))
    )
    returned = isnotnull("returned_at").cast("int")
    metrics = []
    for group, is_member in (("told", col("told")), ("untold", ~col("told"))):
        metrics.append(count_if(is_member).alias(f"n_{group}"))
        metrics.append(avg(when(is_member, returned)).alias(f"{group}_rate"))

    def variance(group: str) -> Column:
        return try_divide(
            col(f"{group}_rate") * (1 - col(f"{group}_rate")), f"n_{group}"
        )

    return (
        with_first_return(notices, tables.logins(), notice_keys, policy.grace_days)
        .groupBy("run_date")
        .agg(*metrics)
        .withColumn("lift", col("told_rate") - col("untold_rate"))
        .withColumn("standard_error", sqrt(variance("told") + variance("untold")))
    )


def predict_notice_response(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    model_dir: str | None = None,
    notice_date: date | None = None,
) -> DataFrame:
    """Predict the ``chance`` that each user notified in one run logs in within the grace period.

    The model is trained on notices whose grace period ended before ``notice_date``. That date
    defaults to the month end before the run date, so that ``answered`` holds the observed outcome.
    """
    notice_date = notice_date or policy.run_date.replace(day=1) - timedelta(days=1)
    model_path = model_dir or make_output_path(spark, "model")
    notices = materialize(
        _build_notice_examples(Tables(spark, data_dir), notice_date, policy)
    )
    grace_period_ended = add_days(col("sent_at"), policy.grace_days) < local_time(
        notice_date
    )
    training_df = notices.filter((col("run_date") < notice_date) & grace_period_ended)
    fit_and_store(training_df, _build_features(policy), "answered", model_path)
    scoring_df = notices.filter(col("run_date") == notice_date)
    scored = score(scoring_df, _build_features(policy), model_path, "chance")
    return scored.select("id_usuario", "sent_at", "answered", "chance")


def _build_notice_examples(tables: Tables, cutoff: date, policy: Policy) -> DataFrame:
    """Return each notice with its point-in-time account features and the ``answered`` label."""
    notices = stage(
        get_delivered_notices(tables.receipts().filter(col("run_date") <= cutoff))
    )
    logins = tables.logins()
    exports = tables.history().filter(col("export_date") <= cutoff)
    return (
        with_first_return(notices, logins, _NOTICE, policy.grace_days)
        .withColumn("answered", isnotnull("returned_at"))
        .join(_summarise_prior_activity(notices, logins, cutoff), _NOTICE, "left")
        .join(get_statuses_at_notice(notices, exports, policy), _NOTICE, "left")
    )


def _summarise_prior_activity(
    notices: DataFrame, logins: DataFrame, cutoff: date
) -> DataFrame:
    """Compute days since last login and active days in the past year, as of each notice's run.

    Logins are aggregated by day before the join to notices. Otherwise every login of a high-volume
    account would fan out to each run that notified it.
    """
    prior_logins = logins.filter(col("login_at") < local_time(cutoff))
    active_days = (
        lookup_join(prior_logins, notices, ["id_usuario"], "left_semi")
        .groupBy("id_usuario", col("login_at").cast("date").alias("day"))
        .agg(F.min(greatest("login_at", "received_at")).cast("date").alias("known_on"))
    )
    days_ago = datediff("run_date", "day")
    return (
        active_days.join(notices, "id_usuario")
        .filter(col("known_on") < col("run_date"))
        .groupBy(*_NOTICE)
        .agg(
            F.min(days_ago).alias("days_silent"),
            count_if(days_ago < _YEAR_DAYS).alias("n_days"),
        )
    )


def _build_features(policy: Policy) -> dict[str, Column]:
    days_since_login = col("days_silent")
    roster_idle_days = when(isnotnull("ultimo_login"), col("dias_inactivo"))
    clamped_days = least(greatest(roster_idle_days, lit(0)), lit(policy.no_login_days))
    return {
        "never_seen": days_since_login.isNull(),
        "log_silence": log1p(coalesce(days_since_login, lit(_YEAR_DAYS))),
        "log_days": log1p("n_days"),
        "active_in_log": days_since_login < policy.inactive_days,
        "seen_recently": days_since_login < _RECENT_DAYS,
        "no_roster_login": roster_idle_days.isNull(),
        "log_roster_days": log1p(clamped_days),
        "not_deactivated": roster_idle_days < policy.deactivated_days,
    }
