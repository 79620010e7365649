"""Account change tracking across roster exports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnotnull, isnull, lit, struct, when

from idlewatch.operators.accounts import (
    classify_accounts,
    normalize_addresses,
    parse_last_login,
)
from idlewatch.operators.calendars import date_list
from idlewatch.operators.exports import (
    count_transitions,
    get_export_dates,
    extend_periods,
    get_latest_accounts,
    merge_accounts,
    build_snapshots,
)
from idlewatch.policy import DEFAULT_POLICY, Policy
from idlewatch.session import make_output_path
from idlewatch.sources.stored import StoredTable
from idlewatch.sources.tables import Tables

_TRACKED_COLUMNS = ("correo", "id_jefatura", "estado")
_CLOSED, _OPEN = 0, 1


def roster_upsert(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    state_dir: str | None = None,
) -> DataFrame:
    """Upsert the exports into a stored table with the latest values of every account ever listed.

    Exports may arrive out of order, and those already merged are skipped. Rows without an ID are
    quarantined in a separate table.
    """
    history = Tables(spark, data_dir).history()
    state_path = state_dir or make_output_path(spark, "state")
    accounts = StoredTable(spark, f"{state_path}/accounts")
    merged_exports = StoredTable(
        spark, f"{state_path}/merged_exports", "export_date DATE"
    )
    new_dates = sorted(
        set(get_export_dates(history)) - set(get_export_dates(merged_exports.read()))
    )
    if new_dates or not accounts.exists():
        _quarantine_missing_ids(
            _filter_exports_by_date(history, new_dates),
            StoredTable(spark, f"{state_path}/rows_without_id"),
        )
        for batch_dates in _split_load_batches(new_dates):
            latest_accounts = get_latest_accounts(
                _filter_exports_by_date(history, batch_dates)
            )
            updated_accounts = parse_last_login(
                normalize_addresses(latest_accounts), policy
            ).select(*latest_accounts.columns)
            if accounts.exists():
                updated_accounts = merge_accounts(accounts.read(), updated_accounts)
            accounts.replace(
                updated_accounts,
                label=max([_get_merge_watermark(accounts), *batch_dates]).isoformat(),
            )
        # Record progress last: an interrupted job merges the exports again, which is idempotent.
        merged_exports.append(date_list(spark, new_dates, "export_date"))
    latest_export_date = lit(_get_merge_watermark(accounts).isoformat()).cast("date")
    return accounts.read().withColumn("listed", col("last_seen") == latest_export_date)


def account_status_history(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    state_dir: str | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 table of each account's status and manager.

    Only exports newer than the watermark are merged. To backfill an older one, use a new state
    directory. A merge reads and writes the open periods; closed periods are never rewritten.
    """
    history = Tables(spark, data_dir).history()
    table_path = f"{state_dir or make_output_path(spark, 'state')}/status_periods"
    partition_expr = when(isnull("valid_to"), _OPEN).otherwise(_CLOSED)
    types = dict(history.dtypes)
    schema = f"""id_usuario {types["id_usuario"]}, valid_from DATE, valid_to DATE, estado STRING,
        id_jefatura {types["id_jefatura"]}, n_exports INT"""
    periods = StoredTable(spark, table_path, schema, partition_expr)
    watermark = _get_merge_watermark(periods)
    if new_dates := [day for day in get_export_dates(history) if day > watermark]:
        for batch_dates in _split_load_batches(new_dates):
            snapshots = build_snapshots(
                _filter_exports_by_date(history, batch_dates), policy
            )
            updated_periods = extend_periods(
                periods.read([_OPEN], newest=1), snapshots, batch_dates
            )
            periods.append(updated_periods, label=batch_dates[-1].isoformat())
    return periods.read([_CLOSED]).union(periods.read([_OPEN], newest=1))


def roster_changes(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List accounts added, removed or changed (address, manager, status) since the last export."""
    tables = Tables(spark, data_dir)
    history = tables.history()
    last_export = _filter_exports_by_date(history, get_export_dates(history)[-1:])
    snapshots = {
        "old": build_snapshots(last_export, policy),
        "new": classify_accounts(
            tables.users().filter(isnotnull("id_usuario")), policy
        ),
    }
    old, new = (
        accounts.select("id_usuario", struct(*_TRACKED_COLUMNS).alias(side))
        for side, accounts in snapshots.items()
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    value_columns = [
        col(side)[name].alias(f"{side}_{name}")
        for name in _TRACKED_COLUMNS
        for side in snapshots
    ]
    return (
        old.join(new, "id_usuario", "full")
        .filter(~equal_null("old", "new"))
        .select("id_usuario", change_type.alias("change_type"), *value_columns)
    )


def status_transitions(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count status transitions, roster additions and removals between consecutive exports."""
    history = Tables(spark, data_dir).history()
    transitions = count_transitions(
        build_snapshots(history, policy), get_export_dates(history)
    )
    from_status_total = F.sum("n_accounts").over(
        Window.partitionBy("from_date", "from_estado")
    )
    return transitions.withColumn("from_share", col("n_accounts") / from_status_total)


def _quarantine_missing_ids(exports: DataFrame, table: StoredTable) -> None:
    null_id_rows = exports.filter(isnull("id_usuario"))
    if table.exists():
        null_id_rows = null_id_rows.join(
            table.read(), ["src_pos", "export_date"], "left_anti"
        )
    table.append(null_id_rows)


def _filter_exports_by_date(history: DataFrame, dates: Sequence[date]) -> DataFrame:
    return history.filter(col("export_date").isin(list(dates)))


def _split_load_batches(dates: list[date]) -> list[list[date]]:
    """Put the latest export in its own final batch, so older ones stay committed if it fails."""
    return [dates[:-1], dates[-1:]] if len(dates) > 1 else [dates]


def _get_merge_watermark(table: StoredTable) -> date:
    """Return the latest merged export date, which each merge records as its write label."""
    label = table.last_label()
    return date.fromisoformat(label) if label else date.min
