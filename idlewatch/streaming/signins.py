"""Streaming jobs over the login feed: last logins, idle alerts and returns after a notice."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count_distinct,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    unix_date,
    when,
)

from idlewatch.functions.dates import period_number, add_days
from idlewatch.operators.accounts import with_status
from idlewatch.operators.receipts import filter_notice_deliveries
from idlewatch.operators.signins import join_logins_after_notices, filter_valid_logins
from idlewatch.policy import DEACTIVATED, DEFAULT_POLICY, INACTIVE, Policy
from idlewatch.session import materialize, store_with_metrics
from idlewatch.sources.stored import KeyedTable, StoredTable
from idlewatch.sources.tables import Tables
from idlewatch.streaming.feeds import read_feed
from idlewatch.streaming.job import StreamJob

_LAST_LOGINS_SCHEMA = "id_usuario BIGINT, ultimo_login TIMESTAMP_NTZ, canal STRING"
_IDLE_PERIODS_SCHEMA = """id_usuario BIGINT, period BIGINT, received_at TIMESTAMP_NTZ,
    alerts ARRAY<STRUCT<last_login TIMESTAMP_NTZ, estado STRING, alert_at TIMESTAMP_NTZ>>"""
_LOGIN_COLUMNS = ("id_usuario", "login_id", "login_at")
_LOGINS_SCHEMA = "id_usuario BIGINT, login_id BIGINT, login_at TIMESTAMP_NTZ"
_RETURNS_SCHEMA = """run_date DATE, id_usuario BIGINT, sent_at TIMESTAMP_NTZ, returned_at TIMESTAMP_NTZ,
    n_logins BIGINT"""


class LastLogins(StreamJob):
    """Track each account's latest login. Status is computed on read, so it is never stale."""

    name = "last_logins"

    def __init__(
        self, spark: SparkSession, policy: Policy, state_dir: str | None = None
    ) -> None:
        super().__init__(spark, state_dir)
        self._policy = policy
        self._accounts = KeyedTable(
            spark, f"{self.folder}/accounts", _LAST_LOGINS_SCHEMA, ["id_usuario"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        latest = F.max(struct("login_at", "login_id", "canal"))
        return (
            filter_valid_logins(stream_df)
            .groupBy("id_usuario")
            .agg(
                latest["login_at"].alias("ultimo_login"), latest["canal"].alias("canal")
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._accounts.upsert(batch_df)

    def result(self) -> DataFrame:
        return with_status(self._accounts.read(), self._policy)


class IdleAlerts(StreamJob):
    """Alert on inactivity gaps that reach a threshold by the stream clock (max ``received_at``).

    Time is bucketed into calendar periods as long as the lower threshold, so any such gap crosses
    a period boundary. The state therefore only needs, per account and period, the last login in
    the period and the first one after it. Alerts are stored with their due time as soon as a gap
    starts, rewritten if a login invalidates them, and filtered against the clock on read. As a
    result, a batch never reads stored alerts, and advancing the clock never writes any.
    """

    name = "idle_alerts"
    _SILENCE = ("id_usuario", "period")

    def __init__(
        self, spark: SparkSession, policy: Policy, state_dir: str | None = None
    ) -> None:
        super().__init__(spark, state_dir)
        self._period_days = policy.inactive_days
        self._thresholds = {
            INACTIVE: policy.inactive_days,
            DEACTIVATED: policy.deactivated_days,
        }
        self._alerts = KeyedTable(
            spark, f"{self.folder}/alerts", _IDLE_PERIODS_SCHEMA, self._SILENCE
        )
        self._clock = StoredTable(
            spark, f"{self.folder}/clock", "received_at TIMESTAMP_NTZ"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        login_at = col("login_at")
        periods_back = col("periods_back")
        # A login can only prevent an alert for a gap that began at most this many periods earlier.
        max_lookback = math.ceil(max(self._thresholds.values()) / self._period_days)
        period = period_number(login_at, self._period_days) - periods_back
        # Keep rows with a null account or login time, in separate groups: they advance the clock.
        return (
            stream_df.withColumn(
                "periods_back", explode(lit(list(range(max_lookback + 1))))
            )
            .groupBy("id_usuario", period.alias("period"))
            .agg(
                F.max(
                    when((periods_back == 0) & isnotnull("id_usuario"), login_at)
                ).alias("last_at"),
                F.min(when(periods_back > 0, login_at)).alias("next_at"),
                F.max(when(periods_back == 0, col("received_at"))).alias("received_at"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        gaps_df = batch_df.filter(isnotnull("received_at") | isnotnull("last_at"))
        changed_df = self._alerts.upsert(
            gaps_df.select(*self._SILENCE, "received_at", self._due())
        )
        arrival_times_df = self._clock.read().union(changed_df.select("received_at"))
        self._clock.replace(
            arrival_times_df.agg(F.max("received_at").alias("received_at"))
        )

    def result(self) -> DataFrame:
        alerts_df = self._alerts.read().select("id_usuario", inline("alerts"))
        return alerts_df.filter(col("alert_at") <= self._clock.read().scalar())

    def _due(self) -> Column:
        """Build the array of alerts for an inactivity gap, excluding any invalidated by a login."""
        last_at = col("last_at")
        next_at = col("next_at")
        alerts = []
        for status, days in self._thresholds.items():
            alert_at = add_days(last_at, days)
            alert = struct(
                last_at.alias("last_login"),
                lit(status).alias("estado"),
                alert_at.alias("alert_at"),
            )
            is_still_idle = last_at.isNotNull() & (
                next_at.isNull() | (alert_at < next_at)
            )
            alerts.append(when(is_still_idle, alert))
        return array_compact(array(*alerts)).alias("alerts")


class NoticeReturns(StreamJob):
    """Track notices that were followed by a login within the grace period.

    Either input may arrive late, and a late receipt can move a notice's ``sent_at`` earlier and
    invalidate a match. A stream-stream join cannot retract rows, and would keep all logins of a
    hot account in one state partition. Both inputs are therefore stored as tables: logins
    partitioned by calendar period, and notices (one row each) by run. A small calendar table maps
    each run to the periods in which it sent notices. A batch reads only the runs and periods it
    affects, regardless of the size of the history.
    """

    name = "notice_returns"
    _NOTICE = ("run_date", "id_usuario")

    def __init__(
        self, spark: SparkSession, policy: Policy, state_dir: str | None = None
    ) -> None:
        super().__init__(spark, state_dir)
        self._grace_days = policy.grace_days
        self._run, period = unix_date("run_date"), self._period("login_at")
        self._sign_ins = StoredTable(
            spark, f"{self.folder}/sign_ins", _LOGINS_SCHEMA, period
        )
        self._calendar = StoredTable(
            spark, f"{self.folder}/calendar", "run INT, period BIGINT"
        )
        self._returns = KeyedTable(
            spark, f"{self.folder}/returns", _RETURNS_SCHEMA, self._NOTICE, self._run
        )

    @classmethod
    def combine(cls, receipts_df: DataFrame, logins_df: DataFrame) -> DataFrame:
        """Union the receipt and login streams so that they share one checkpoint."""
        sent_at = col("attempted_at").alias("sent_at")
        deliveries_df = filter_notice_deliveries(receipts_df).select(
            *cls._NOTICE, sent_at
        )
        valid_logins_df = filter_valid_logins(logins_df).select(*_LOGIN_COLUMNS)
        return deliveries_df.unionByName(valid_logins_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_logins_df = filter_valid_logins(batch_df).select(*_LOGIN_COLUMNS)
        logins_df = self._sign_ins.append_once(valid_logins_df, f"batch-{batch_id}")
        deliveries_df = materialize(self._earliest(batch_df))
        run_periods_df = deliveries_df.select(self._run, self._period("sent_at"))
        calendar_df = self._calendar.replace(
            self._calendar.read().union(run_periods_df).distinct()
        )

        period = self._period("login_at")
        candidate_periods_df = logins_df.select(
            explode(array(period - 1, period)).alias("period")
        )
        candidate_runs_df = calendar_df.join(
            candidate_periods_df.distinct(), "period", "left_semi"
        ).select("run")
        runs = [
            run
            for (run,) in candidate_runs_df.union(deliveries_df.select(self._run))
            .distinct()
            .collect()
        ]
        if runs:
            self._match_again(self._returns.read(runs), deliveries_df, logins_df)
        self._sign_ins.merge_appends()

    def result(self) -> DataFrame:
        return self._returns.read().filter(isnotnull("returned_at"))

    def _period(self, timestamp_column: str) -> Column:
        """Return the period number. Logins only match notices from the same or previous period."""
        return period_number(col(timestamp_column), max(self._grace_days, 1))

    def _earliest(self, events_df: DataFrame) -> DataFrame:
        deliveries_df = events_df.filter(isnotnull("sent_at"))
        return deliveries_df.groupBy(*self._NOTICE).agg(
            F.min("sent_at").alias("sent_at")
        )

    def _match_again(
        self, existing_df: DataFrame, deliveries_df: DataFrame, logins_df: DataFrame
    ) -> None:
        """Recompute and upsert the returns for notices affected by new deliveries or logins."""
        join_keys = list(self._NOTICE)
        existing_df = existing_df.select(*join_keys, "sent_at")
        matched_df = join_logins_after_notices(
            logins_df, existing_df, self._grace_days
        ).select(*existing_df.columns)
        candidates_df = matched_df.union(
            existing_df.join(deliveries_df, join_keys, "left_semi")
        ).union(deliveries_df)
        affected_df, (periods,) = store_with_metrics(
            materialize,
            self._earliest(candidates_df),
            collect_set(self._period("sent_at")),
        )
        candidate_logins_df = self._sign_ins.read(
            {period + offset for period in periods for offset in (0, 1)}
        )
        returns_df = (
            join_logins_after_notices(
                candidate_logins_df, affected_df, self._grace_days
            )
            .groupBy(*join_keys)
            .agg(
                F.min("login_at").alias("returned_at"),
                count_distinct("login_id").alias("n_logins"),
            )
        )
        self._returns.upsert(affected_df.join(returns_df, join_keys, "left"))


def stream_last_login(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    state_dir: str | None = None,
) -> DataFrame:
    """Incrementally update each account's last login from the login feed instead of an export."""
    logins_df = read_feed(Tables(spark, data_dir), "logins")
    return LastLogins(spark, policy, state_dir).catch_up(logins_df)


def stream_idle_alerts(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    state_dir: str | None = None,
) -> DataFrame:
    """Alert when an account's inactivity reaches a threshold; late logins can retract the alert."""
    logins_df = read_feed(Tables(spark, data_dir), "logins")
    return IdleAlerts(spark, policy, state_dir).catch_up(logins_df)


def stream_notice_returns(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    state_dir: str | None = None,
) -> DataFrame:
    """Join the receipt and login feeds to find users who log in after a notice."""
    tables = Tables(spark, data_dir)
    stream_df = NoticeReturns.combine(
        read_feed(tables, "receipts"), read_feed(tables, "logins")
    )
    return NoticeReturns(spark, policy, state_dir).catch_up(stream_df)
