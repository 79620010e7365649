"""Auditing, repair and compaction of the ledgers of notified addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
    zeroifnull,
)

from idlewatch.functions.status import is_idle
from idlewatch.functions.text import has_text, normalize
from idlewatch.operators.accounts import (
    classify_accounts,
    deduplicate_managers,
    find_candidates,
    normalize_addresses,
)
from idlewatch.operators.bloom import build_bloom_filter, probe_bloom_filter
from idlewatch.operators.joins import lookup_join
from idlewatch.operators.ordering import keep_first
from idlewatch.operators.routing import filter_unnotified
from idlewatch.operators.similarity import fuzzy_join
from idlewatch.plans.common import count_changes, open_state, save
from idlewatch.policy import DEFAULT_POLICY, KINDS, MANAGER, USER, Policy
from idlewatch.session import materialize
from idlewatch.sources.tables import Tables


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify ledger entries as matching an owner, needing normalization, orphaned or blank."""
    tables = Tables(spark, data_dir)
    accounts = normalize_addresses(keep_first(tables.users(), ["id_usuario"]))
    managers = deduplicate_managers(tables.managers())
    owner_counts = (
        accounts.select(lit(USER).alias("kind"), col("correo").alias("address"))
        .union(managers.select(lit(MANAGER), "correo_jefatura"))
        .filter(has_text("address"))
        .groupBy("kind", "address")
        .agg(count("*").alias("n_owners"))
    )
    entry_counts = (
        tables.ledgers()
        .groupBy("kind", "correo")
        .agg(count("*").alias("n_entries"))
        .withColumn("address", normalize("correo"))
    )
    finding = (
        when(~has_text("address"), "blank")
        .when(isnull("n_owners"), "orphan")
        .when(col("correo") == col("address"), "effective")
        .otherwise("needs_cleaning")
    )
    return lookup_join(entry_counts, owner_counts, ["kind", "address"]).select(
        "kind",
        "correo",
        "n_entries",
        finding.alias("finding"),
        zeroifnull("n_owners").alias("n_owners"),
    )


def ledger_near_misses(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Fuzzy match addresses due a notice to ledger entries within an edit distance of one."""
    tables = Tables(spark, data_dir)
    ledger = tables.ledger(USER)
    due_addresses = materialize(
        filter_unnotified(_get_candidate_addresses(tables, policy), ledger).toDF(
            "recipient"
        )
    )
    entries = materialize(
        ledger.filter(isnotnull("correo"))
        .select(
            col("correo").alias("ledger_entry"), normalize("correo").alias("cleaned")
        )
        # Null out the raw value when it is already normalized, to avoid shuffling the text twice.
        .select("cleaned", nullif("ledger_entry", "cleaned").alias("spelling"))
        .distinct()
    )
    raw_entry = coalesce("spelling", "cleaned").alias("ledger_entry")
    return fuzzy_join(due_addresses, entries).select("recipient", raw_entry, "n_edits")


def approx_ledger_screen(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a Bloom filter of the user ledger, and probe it with the idle accounts' addresses.

    The filter stores no addresses and takes about three bytes per entry. It has no false negatives:
    a false result means the address was never recorded.
    """
    tables = Tables(spark, data_dir)
    filter_words = build_bloom_filter(
        tables.ledger(USER), "correo"
    ).sortWithinPartitions("word_no")
    bloom_filter = save(filter_words, output_dir, "ledger_summary")
    return probe_bloom_filter(
        _get_candidate_addresses(tables, policy),
        "correo",
        bloom_filter,
        "maybe_notified",
    )


def repair_ledgers(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    state_dir: str | None = None,
) -> DataFrame:
    """Backfill and return the addresses that earlier runs delivered to but never recorded."""
    tables = Tables(spark, data_dir)
    state = open_state(tables, state_dir)
    delivered_addresses = (
        tables.receipts()
        .filter(col("ok") & (col("run_date") < policy.run_date))
        .filter(col("kind").isin(*KINDS) & has_text("recipient"))
        .groupBy("kind", col("recipient").alias("correo"))
        .agg(
            F.min("attempted_at").alias("first_sent_at"),
            count_distinct("run_date").alias("n_runs"),
        )
    )
    recorded_addresses = state.ledgers().select("kind", "correo").distinct()
    return state.record(
        delivered_addresses.join(recorded_addresses, ["kind", "correo"], "left_anti")
    )


def compact_ledgers(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Normalize and deduplicate both stored ledgers, returning merge statistics per address."""
    state = open_state(Tables(spark, data_dir), state_dir)
    compacted = materialize(
        state.ledgers()
        .groupBy("kind", col("correo").alias("spelling"))
        .count()
        .withColumn("correo", normalize("spelling"))
        .filter(has_text("correo"))
        .groupBy("kind", "correo")
        .agg(
            F.sum("count").alias("n_entries"),
            count("*").alias("n_spellings"),
            bool_and(col("spelling") != col("correo")).alias("newly_effective"),
        )
    )
    for kind in KINDS:
        state.ledger(kind).replace(
            compacted.filter(col("kind") == kind).select("correo")
        )
    return compacted


def release_reactivated(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    state_dir: str | None = None,
) -> DataFrame:
    """Remove addresses whose accounts are all active again from the stored user ledger.

    Their owners can then be notified again if they become idle. Returns entry counts per address.
    """
    tables = Tables(spark, data_dir)
    ledger = open_state(tables, state_dir, import_kinds=[USER]).ledger(USER)
    active_addresses = (
        classify_accounts(tables.users(), policy)
        .filter(has_text("correo"))
        .groupBy("correo")
        .agg(bool_or(is_idle(policy)).alias("any_idle"))
        .filter(~col("any_idle"))
    )
    previous_entries = ledger.read()
    ledger.replace(
        lookup_join(previous_entries, active_addresses, ["correo"], "left_anti")
    )
    return count_changes(previous_entries, ledger.read(), ["correo"])


def _get_candidate_addresses(tables: Tables, policy: Policy) -> DataFrame:
    addresses = find_candidates(tables.users(), policy).select("correo")
    return addresses.filter(has_text("correo")).distinct()
