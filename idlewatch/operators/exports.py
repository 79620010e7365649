"""Track account history across successive roster exports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bitwise_not,
    col,
    count,
    get,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from idlewatch.operators.accounts import classify_accounts
from idlewatch.operators.joins import lookup_join
from idlewatch.policy import ABSENT, Policy

ACCOUNT_VALUE_COLUMNS = ("nombre", "correo", "ultimo_login", "id_jefatura", "area")


def get_export_dates(history: DataFrame) -> list[date]:
    """Collect the sorted export dates; there is at most one per calendar day."""
    return sorted(
        row.export_date for row in history.select("export_date").distinct().collect()
    )


def build_snapshots(history: DataFrame, policy: Policy) -> DataFrame:
    """Classify each export's accounts as of its export date, dropping rows with a null id."""
    rows_with_id = history.filter(isnotnull("id_usuario"))
    return classify_accounts(
        rows_with_id, policy, ["export_date"], as_of=col("export_date")
    )


def get_statuses_at_notice(
    notices: DataFrame, history: DataFrame, policy: Policy
) -> DataFrame:
    """Return each notified account's login, days idle and status from its run's export, if any.

    Few export rows match a notice, so a semi join filters them before any other processing.
    """
    notice_keys = ["id_usuario", "run_date"]
    exports = history.withColumnRenamed("export_date", "run_date")
    notified = lookup_join(
        exports, notices.select(*notice_keys), notice_keys, "left_semi"
    )
    accounts = classify_accounts(notified, policy, ["run_date"], as_of=col("run_date"))
    return accounts.select(*notice_keys, "ultimo_login", "dias_inactivo", "estado")


def get_latest_accounts(
    history: DataFrame, value_columns: Sequence[str] = ACCOUNT_VALUE_COLUMNS
) -> DataFrame:
    """Return each account's latest ``value_columns``, with ``first_seen`` and ``last_seen``."""
    records = history.filter(isnotnull("id_usuario")).withColumns(
        {"first_seen": col("export_date"), "last_seen": col("export_date")}
    )
    return _deduplicate_accounts(
        records, value_columns, struct("export_date", bitwise_not("src_pos"))
    )


def merge_accounts(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge two ``get_latest_accounts`` results. The merge is commutative and idempotent."""
    return _deduplicate_accounts(
        existing.unionByName(updates), ACCOUNT_VALUE_COLUMNS, col("last_seen")
    )


def extend_periods(
    open_periods: DataFrame, snapshots: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Extend open status periods (SCD Type 2) with snapshots from the later exports on ``dates``.

    Each snapshot is a period valid until the next export. Open periods are closed at the first
    new export, then merged with the following period if nothing changed.
    """
    new_periods = snapshots.select(
        "id_usuario",
        col("export_date").alias("valid_from"),
        _offset_export_date(dates, 1).alias("valid_to"),
        "estado",
        "id_jefatura",
        lit(1).alias("n_exports"),
    )
    return _merge_adjacent_periods(
        open_periods.withColumn("valid_to", lit(dates[0])).unionByName(new_periods)
    )


def count_transitions(snapshots: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Count status transitions between consecutive exports.

    Each snapshot emits its transition to the next export, plus a transition from ``ABSENT`` if the
    account was missing from the previous export. This avoids a self-join.
    """
    window = Window.partitionBy("id_usuario").orderBy("export_date")
    previous_date = _offset_export_date(dates, -1)
    export_date = col("export_date")
    next_date = _offset_export_date(dates, 1)
    in_next_export = lead(export_date).over(window) == next_date
    in_previous_export = lag(export_date).over(window).eqNullSafe(previous_date)
    next_status = when(in_next_export, lead("estado").over(window)).otherwise(ABSENT)
    transitions = array(
        _transition_struct(export_date, next_date, col("estado"), next_status),
        when(
            ~in_previous_export,
            _transition_struct(previous_date, export_date, lit(ABSENT), col("estado")),
        ),
    )
    return (
        snapshots.select(transitions.alias("moves"))
        .select(inline("moves"))
        .dropna(subset=["from_date", "to_date"])
        .groupBy("from_date", "to_date", "from_estado", "to_estado")
        .agg(count("*").alias("n_accounts"))
    )


def _deduplicate_accounts(
    df: DataFrame, value_columns: Sequence[str], order_by: Column
) -> DataFrame:
    return (
        df.groupBy("id_usuario")
        .agg(
            max_by(struct(*value_columns), order_by).alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select("id_usuario", "latest.*", "first_seen", "last_seen")
    )


def _offset_export_date(dates: Sequence[date], offset: int) -> Column:
    """Return the export date ``offset`` positions after the row's own, or null if out of range."""
    export_dates = lit(list(dates)).cast("array<date>")
    index = array_position(export_dates, col("export_date")).cast("int") - 1
    return get(export_dates, index + offset)


def _transition_struct(
    from_date: Column, to_date: Column, from_status: Column, to_status: Column
) -> Column:
    return struct(
        from_date.alias("from_date"),
        to_date.alias("to_date"),
        from_status.alias("from_estado"),
        to_status.alias("to_estado"),
    )


def _merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    """Merge adjacent periods with the same status and manager.

    An account has at most one period per export.
    """
    window = Window.partitionBy("id_usuario").orderBy("valid_from")
    continues_previous = (
        (lag("valid_to").over(window) == col("valid_from"))
        & (lag("estado").over(window) == col("estado"))
        & lag("id_jefatura").over(window).eqNullSafe(col("id_jefatura"))
    )
    return (
        periods.withColumn(
            "_start", when(continues_previous, None).otherwise(col("valid_from"))
        )
        .withColumn("_start", F.max("_start").over(window))
        .groupBy("id_usuario", "_start", "estado", "id_jefatura")
        .agg(
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("n_exports").cast("int").alias("n_exports"),
        )
        .withColumnRenamed("_start", "valid_from")
        .select(*periods.columns)
    )
