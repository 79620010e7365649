"""Compliance jobs that audit sent notices and purge personal data past its retention period."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from idlewatch.functions.dates import elapsed_days, local_time, next_midnight
from idlewatch.functions.text import has_text, normalize
from idlewatch.operators.exports import get_statuses_at_notice
from idlewatch.operators.joins import lookup_join
from idlewatch.operators.receipts import get_delivered_notices
from idlewatch.operators.signins import filter_valid_logins
from idlewatch.policy import DEFAULT_POLICY, KINDS, Policy
from idlewatch.session import (
    materialize,
    make_output_path,
    release,
    run_concurrently,
    stage,
)
from idlewatch.sources.stored import StoredTable
from idlewatch.sources.tables import Tables

# Tables rewritten by a purge: those with an account ID column, and the ledgers.
_ID_COLUMNS = {
    "roster_history": "id_usuario",
    "logins": "id_usuario",
    "receipts": "entity_id",
}
_LEDGER_TABLE_KINDS = {f"{kind}_ledger": kind for kind in KINDS}


def audit_sent_notices(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Validate each delivered notice against the roster and login log as of its run's midnight.

    ``finding`` indicates whether the account was missing from that roster, active in the roster,
    idle in the roster but active in the log, or correctly classified as idle.
    """
    tables = Tables(spark, data_dir)
    notice_keys = ["run_date", "id_usuario"]
    notices = materialize(get_delivered_notices(tables.receipts()).select(*notice_keys))
    current_roster = tables.users().withColumn("export_date", lit(policy.run_date))
    history = tables.history().filter(col("export_date") != policy.run_date)
    exports = history.unionByName(current_roster, allowMissingColumns=True)
    roster_inactivity = get_statuses_at_notice(notices, exports, policy).select(
        *notice_keys, "dias_inactivo"
    )

    roster_days = col("dias_inactivo")
    log_days = elapsed_days(col("last_login"), col("run_date"))
    finding = (
        when(roster_days.isNull(), "not_listed")
        .when(roster_days < policy.inactive_days, "active_in_roster")
        .when(log_days < policy.inactive_days, "active_in_log")
        .otherwise("warranted")
    )
    enriched = _with_last_login(notices, tables.logins()).join(
        roster_inactivity, notice_keys, "left"
    )
    return enriched.select(
        *notice_keys,
        roster_days.alias("roster_days"),
        "last_login",
        log_days.alias("log_days"),
        finding.alias("finding"),
    )


def purge_departed_accounts(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    state_dir: str | None = None,
    retention_days: int = 90,
) -> DataFrame:
    """Write copies of the roster history, logins, receipts and ledgers without departed accounts.

    An account has departed if it is in neither the users nor the managers table, and has no export
    rows or logins in the last ``retention_days``. Ledger entries are removed if only departed
    accounts used the address. Returns the number of rows removed per table and departed account.

    The copies (see ``get_purged_table``) are filtered before writing, so their files never contain
    a deleted row. Each is written once, and an interrupted purge resumes with the remaining tables.
    """
    tables = Tables(spark, data_dir)
    state_path = state_dir or make_output_path(spark, "state")
    cutoff = policy.run_date - timedelta(days=retention_days)
    inputs = {name: tables.read(name) for name in _ID_COLUMNS}
    departed = stage(_find_departed_accounts(tables, inputs, cutoff))
    orphaned_addresses = stage(_find_orphaned_addresses(tables, departed))

    purged = {
        name: lookup_join(
            inputs[name], departed.select(col("id").alias(key)), [key], "left_anti"
        )
        for name, key in _ID_COLUMNS.items()
    }
    addresses_to_purge = orphaned_addresses.select("address").distinct()
    for name, kind in _LEDGER_TABLE_KINDS.items():
        entries = tables.ledger(kind).withColumn("address", normalize("correo"))
        purged[name] = lookup_join(
            entries, addresses_to_purge, ["address"], "left_anti"
        ).select("correo")
    write_tasks = [
        partial(
            get_purged_table(spark, state_path, cutoff, name).append_once, df, "purged"
        )
        for name, df in purged.items()
    ]
    run_concurrently(spark, write_tasks)

    entries = tables.ledgers().groupBy(normalize("correo").alias("address")).count()
    purged_entry_counts = (
        lookup_join(orphaned_addresses, entries, ["address"], "inner")
        .groupBy("id")
        .agg(F.sum("count").alias("n"))
    )
    report = materialize(
        departed.join(purged_entry_counts, "id", "left").select(
            col("id").alias("id_usuario"),
            "last_seen",
            col("roster_history").alias("n_roster_rows"),
            col("logins").alias("n_logins"),
            col("receipts").alias("n_receipts"),
            zeroifnull("n").alias("n_ledger_entries"),
        )
    )
    release(departed, orphaned_addresses)
    return report


def get_purged_table(
    spark: SparkSession, state_dir: str, cutoff: date, name: str
) -> StoredTable:
    """Return the purged copy of an input table for the given cutoff date."""
    return StoredTable(spark, f"{state_dir}/purged/{cutoff}/{name}")


def _with_last_login(notices: DataFrame, logins: DataFrame) -> DataFrame:
    """Add ``last_login`` with an as-of join, pre-aggregating logins by day to limit skew."""
    logins_by_day = filter_valid_logins(logins).groupBy(
        "id_usuario", next_midnight(col("login_at")).alias("run_date")
    )
    events = notices.unionByName(
        logins_by_day.agg(F.max("login_at").alias("at")), allowMissingColumns=True
    )
    running_window = Window.partitionBy("id_usuario").orderBy("run_date")
    return events.withColumn("last_login", F.max("at").over(running_window)).filter(
        isnull("at")
    )


def _find_departed_accounts(
    tables: Tables, inputs: Mapping[str, DataFrame], cutoff: date
) -> DataFrame:
    """Find each departed ``id``, its ``last_seen`` and per-table row counts in one aggregation."""

    def select_id_references(
        df: DataFrame, id_column: str, table_name: str, *extra_columns: str
    ) -> DataFrame:
        return df.select(
            col(id_column).alias("id"), lit(table_name).alias("table"), *extra_columns
        )

    id_references = [
        select_id_references(
            inputs["roster_history"], "id_usuario", "roster_history", "export_date"
        ),
        select_id_references(inputs["logins"], "id_usuario", "logins", "login_at"),
        select_id_references(inputs["receipts"], "entity_id", "receipts"),
        select_id_references(tables.users(), "id_usuario", "sheet"),
        select_id_references(tables.users(), "id_jefatura", "sheet"),
        select_id_references(tables.managers(), "id_jefatura", "sheet"),
    ]
    is_in_use = (col("table") == "sheet") | (col("login_at") > local_time(cutoff))
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), id_references)
        .filter(isnotnull("id"))
        .groupBy("id")
        .agg(
            F.max("export_date").alias("last_seen"),
            count_if(is_in_use).alias("signs_of_life"),
            *[count_if(col("table") == name).alias(name) for name in inputs],
        )
        .filter((col("last_seen") <= cutoff) & (col("signs_of_life") == 0))
    )


def _find_orphaned_addresses(tables: Tables, departed: DataFrame) -> DataFrame:
    """Return ``id`` and normalized ``address`` pairs for addresses only departed accounts used."""
    address = normalize("correo").alias("address")
    historical_addresses = (
        tables.history().select(col("id_usuario").alias("id"), address).distinct()
    )
    flagged = lookup_join(
        historical_addresses, departed.select("id", "last_seen"), ["id"]
    ).filter(has_text("address"))
    retained_addresses = flagged.filter(isnull("last_seen")).select("address")
    for current_table in (tables.users(), tables.managers()):
        retained_addresses = retained_addresses.union(current_table.select(address))
    departed_addresses = flagged.filter(isnotnull("last_seen")).select("id", "address")
    return lookup_join(
        departed_addresses, retained_addresses.distinct(), ["address"], "left_anti"
    )
