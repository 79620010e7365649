"""Inactivity and notice response metrics derived from the login log."""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    equal_null,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from idlewatch.functions.dates import (
    days_between,
    hours_between,
    local_time,
    next_midnight,
)
from idlewatch.functions.status import count_column_name, classify_status
from idlewatch.operators.accounts import classify_accounts, with_status
from idlewatch.operators.calendars import date_range
from idlewatch.operators.exports import get_latest_accounts, get_statuses_at_notice
from idlewatch.operators.joins import lookup_join
from idlewatch.operators.ordering import exact_median
from idlewatch.operators.receipts import get_delivered_notices, filter_notice_deliveries
from idlewatch.operators.signins import (
    compute_activity_spans,
    last_logins,
    filter_valid_logins,
    with_first_return,
    with_next_login,
)
from idlewatch.plans.common import save
from idlewatch.policy import ACTIVE, DEACTIVATED, DEFAULT_POLICY, INACTIVE, Policy
from idlewatch.session import materialize, stage
from idlewatch.sources.tables import Tables

# 2**15 registers per sketch give a standard error of about 0.6%.
_SKETCH_BITS = 15
# Nested account sets: has logged in (seen), inactive or deactivated (idle), deactivated (gone).
_ACTIVITY_LEVELS = ("seen", "idle", "gone")


def refresh_last_login(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Update each account's last login and status from the login log, and write the result."""
    tables = Tables(spark, data_dir)
    accounts = classify_accounts(tables.users(), policy)
    latest_login = greatest("ultimo_login", "last_login_at")
    merged = accounts.join(last_logins(tables.logins()), "id_usuario", "left").select(
        "src_pos",
        "id_usuario",
        latest_login.alias("ultimo_login"),
        (~equal_null(latest_login, "ultimo_login")).alias("updated"),
        col("estado").alias("old_estado"),
    )
    return save(with_status(merged, policy), output_dir, "accounts")


def daily_status_counts(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    since: date | None = None,
) -> DataFrame:
    """Count accounts by status for each day from ``since`` (default: 1 January) to the run date.

    To avoid cross joining accounts with dates, each account emits a delta when it first appears,
    crosses an inactivity threshold or reactivates. The counts are running sums of those deltas.
    """
    since = since or policy.run_date.replace(month=1, day=1)
    spans = compute_activity_spans(
        Tables(spark, data_dir).logins(), policy.inactive_days
    )
    daily_deltas = (
        _compute_level_changes(spans, policy)
        .filter(col("day") <= policy.run_date)
        .groupBy(greatest("day", lit(since)).alias("as_of"))
        .agg(*[F.sum(level).alias(level) for level in _ACTIVITY_LEVELS])
    )
    # An unpartitioned window is safe here: it has one row per day, regardless of log size.
    running_window = Window.orderBy("as_of")
    n_seen, n_idle, n_deactivated = (
        F.sum(zeroifnull(level)).over(running_window) for level in _ACTIVITY_LEVELS
    )
    calendar = date_range(spark, since, policy.run_date, "as_of")
    return calendar.join(daily_deltas, "as_of", "left").select(
        "as_of",
        (n_seen - n_idle).alias(count_column_name(ACTIVE)),
        (n_idle - n_deactivated).alias(count_column_name(INACTIVE)),
        n_deactivated.alias(count_column_name(DEACTIVATED)),
    )


def approx_active_accounts(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    since: date | None = None,
    windows: Sequence[int] = (30, 90, 120),
) -> DataFrame:
    """Estimate, for each day, the distinct accounts that logged in during each trailing window.

    Logins are aggregated to one HyperLogLog sketch per day, so only sketches are shuffled. These
    are merged into blocks of days whose size divides every window, then into the windows.
    """
    since = since or policy.run_date.replace(month=1, day=1)
    block_days = math.gcd(*windows)
    day = col("as_of")
    daily_sketches = (
        filter_valid_logins(Tables(spark, data_dir).logins())
        .filter(col("login_at") > local_time(since - timedelta(days=max(windows))))
        .filter(col("login_at") <= local_time(policy.run_date))
        .groupBy(next_midnight(col("login_at")).alias("as_of"))
        .agg(hll_sketch_agg("id_usuario", _SKETCH_BITS).alias("sketch"))
    )
    block_sketches = (
        daily_sketches.withColumn(
            "as_of", explode(sequence(day, date_add(day, block_days - 1)))
        )
        .groupBy("as_of")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    window_sizes = explode(lit(sorted(set(windows))))
    block_offsets = explode(sequence(lit(0), col("window_days") - 1, lit(block_days)))
    estimates = (
        block_sketches.withColumn("window_days", window_sizes)
        .withColumn("shift", block_offsets)
        .withColumn("as_of", date_add(day, "shift"))
        .filter(day.between(since, policy.run_date))
        .groupBy("as_of", "window_days")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_accounts"))
    )
    grid = date_range(spark, since, policy.run_date, "as_of").withColumn(
        "window_days", window_sizes
    )
    return grid.join(estimates, ["as_of", "window_days"], "left").fillna(
        {"n_accounts": 0}
    )


def idle_spells(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find past and ongoing idle periods, with the time of the first notice delivered in each."""
    tables = Tables(spark, data_dir)
    run_timestamp = local_time(policy.run_date)
    spans = compute_activity_spans(
        tables.logins().filter(col("login_at") <= run_timestamp), policy.inactive_days
    )
    start = col("started_at")
    end = coalesce("ended_at", run_timestamp)
    idle_periods = stage(
        with_next_login(spans)
        .withColumnsRenamed({"last_at": "started_at", "next_at": "ended_at"})
        .select("id_usuario", "started_at", "ended_at")
        .withColumn("idle_days", days_between(start, end))
        .filter(col("idle_days") >= policy.inactive_days)
        .withColumn("estado", classify_status(col("idle_days"), policy))
    )
    first_notices = (
        lookup_join(
            filter_notice_deliveries(tables.receipts()),
            idle_periods,
            ["id_usuario"],
            "inner",
        )
        .filter((col("attempted_at") > start) & (col("attempted_at") < end))
        .groupBy("id_usuario", "started_at")
        .agg(F.min("attempted_at").alias("notified_at"))
    )
    return idle_periods.join(first_notices, ["id_usuario", "started_at"], "left")


def notice_response(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Measure per run and status how many notified users logged in within the grace period."""
    tables = Tables(spark, data_dir)
    notice_keys = ["run_date", "id_usuario"]
    group_keys = ["run_date", "estado"]
    notices = stage(get_delivered_notices(tables.receipts()))
    first_returns = with_first_return(
        notices, tables.logins(), notice_keys, policy.grace_days
    )
    response_hours = hours_between(col("sent_at"), col("returned_at")).alias("hours")
    enriched = first_returns.join(
        get_statuses_at_notice(notices, tables.history(), policy), notice_keys, "left"
    )
    responses = materialize(enriched.select(*group_keys, "id_usuario", response_hours))
    counts = (
        responses.groupBy(*group_keys)
        .agg(count("*").alias("n_notices"), count("hours").alias("n_answered"))
        .withColumn("answer_rate", col("n_answered") / col("n_notices"))
    )
    medians = exact_median(responses, "hours", group_keys, tie_break="id_usuario")
    medians = medians.withColumnRenamed("median", "median_hours")
    return lookup_join(counts, medians, group_keys, nulls_match=True)


def overdue_accounts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List accounts to close: deactivated and past their deadline, with no login since warned."""
    tables = Tables(spark, data_dir)
    deactivated = classify_accounts(tables.users(), policy).filter(
        col("dias_inactivo") >= policy.deactivated_days
    )
    latest_warning = F.max(struct("attempted_at", "receipt_id", "run_date"))
    warnings = (
        filter_notice_deliveries(tables.receipts())
        .filter(col("run_date") < policy.run_date - timedelta(days=policy.grace_days))
        .groupBy("id_usuario")
        .agg(
            latest_warning["attempted_at"].alias("warned_at"),
            date_add(latest_warning["run_date"], policy.grace_days).alias("deadline"),
        )
    )
    last_event_at = greatest("ultimo_login", "last_login_at", "warned_at")
    return (
        deactivated.join(warnings, "id_usuario")
        .join(last_logins(tables.logins()), "id_usuario", "left")
        .filter(last_event_at == col("warned_at"))
        .select("id_usuario", "id_jefatura", "dias_inactivo", "warned_at", "deadline")
        .withColumn("days_overdue", datediff(lit(policy.run_date), "deadline"))
    )


def unlisted_sign_ins(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List active accounts that are missing from the roster and so are not checked by any run.

    For accounts found in an earlier export, ``last_listed_on`` and ``id_jefatura`` give the date
    they were last listed and the manager to contact.
    """
    tables = Tables(spark, data_dir)
    # Older logins cannot make an account active, so the scan skips them.
    active_since = local_time(policy.run_date - timedelta(days=policy.inactive_days))
    active_accounts = last_logins(
        tables.logins().filter(col("login_at") > active_since)
    )
    historical_accounts = get_latest_accounts(tables.history(), ["id_jefatura"]).select(
        "id_usuario", col("last_seen").alias("last_listed_on"), "id_jefatura"
    )
    roster_ids = tables.users().select("id_usuario").distinct()
    return active_accounts.join(roster_ids, "id_usuario", "left_anti").join(
        historical_accounts, "id_usuario", "left"
    )


def _compute_level_changes(spans: DataFrame, policy: Policy) -> DataFrame:
    """Return a delta row for each date on which an account enters or leaves an activity level."""
    is_first = (
        row_number().over(Window.partitionBy("id_usuario").orderBy("period")) == 1
    )
    span_dates = with_next_login(spans).select(
        when(is_first, next_midnight(col("first_at"))).alias("new_on"),
        next_midnight(col("last_at")).alias("quiet_from"),
        next_midnight(col("next_at")).alias("back_on"),
    )

    def gap_exceeds(days: int) -> Column:
        return isnull("back_on") | (datediff("back_on", "quiet_from") > days)

    deltas = [_level_delta(col("new_on"), "seen", 1)]
    for level, days in (
        ("idle", policy.inactive_days),
        ("gone", policy.deactivated_days),
    ):
        deltas.append(
            _level_delta(
                when(gap_exceeds(days), date_add("quiet_from", days)), level, 1
            )
        )
        deltas.append(_level_delta(when(gap_exceeds(days), col("back_on")), level, -1))
    spans_with_changes = span_dates.filter(
        isnotnull("new_on") | gap_exceeds(policy.inactive_days)
    )
    return spans_with_changes.select(inline(array(*deltas)))


def _level_delta(day: Column, level: str, delta: int) -> Column:
    """Build a struct that adds ``delta`` on ``day`` to the account count at or beyond ``level``."""
    delta_columns = [
        lit(delta if name == level else 0).alias(name) for name in _ACTIVITY_LEVELS
    ]
    return struct(day.alias("day"), *delta_columns)
