"""Batch jobs that identify idle accounts, their managers and users not yet notified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, min_by, struct

from idlewatch.functions.status import login_state
from idlewatch.operators.accounts import (
    attach_manager,
    classify_accounts,
    deduplicate_managers,
    find_candidates,
    normalize_addresses,
    parse_last_login,
)
from idlewatch.operators.routing import filter_unnotified
from idlewatch.plans.common import save
from idlewatch.policy import DEFAULT_POLICY, USER, Policy
from idlewatch.sources.tables import Tables


def clean_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to each account's first row, with a normalized address and source row count."""
    deduplicated = (
        Tables(spark, data_dir)
        .users()
        .groupBy("id_usuario")
        .agg(min_by(struct("*"), "src_pos").alias("row"), count("*").alias("n_rows"))
    )
    return normalize_addresses(deduplicated.select("row.*", "n_rows"))


def parse_logins(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Parse each roster row's last login, distinguishing missing from unparseable values."""
    return parse_last_login(Tables(spark, data_dir).users(), policy).select(
        "src_pos",
        col("ultimo_login").alias("login_at"),
        login_state("login_text", "ultimo_login").alias("login_state"),
    )


def account_status(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each account's days of inactivity and status as of the run date."""
    return classify_accounts(Tables(spark, data_dir).users(), policy).select(
        "src_pos",
        "id_usuario",
        "correo",
        "id_jefatura",
        "area",
        "ultimo_login",
        "dias_inactivo",
        "estado",
    )


def manager_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the manager sheet to one name and one normalized address per manager."""
    return deduplicate_managers(Tables(spark, data_dir).managers())


def idle_candidates(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the table of inactive and deactivated accounts with their managers."""
    tables = Tables(spark, data_dir)
    candidates = find_candidates(tables.users(), policy)
    with_managers = attach_manager(candidates, deduplicate_managers(tables.managers()))
    return save(with_managers, output_dir, "candidates")


def unnotified_users(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the idle accounts whose address is not in the user ledger, with their managers."""
    tables = Tables(spark, data_dir)
    unnotified = filter_unnotified(
        find_candidates(tables.users(), policy), tables.ledger(USER)
    )
    return attach_manager(unnotified, deduplicate_managers(tables.managers()))
