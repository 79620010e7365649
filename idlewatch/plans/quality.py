"""Data quality checks for roster issues that cause misdirected or missed notifications."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    split,
    struct,
    trim,
    try_divide,
    when,
)

from idlewatch.functions.dates import parse_month_first
from idlewatch.functions.status import days_idle, is_idle, login_state, classify_status
from idlewatch.functions.text import has_text, is_well_formed
from idlewatch.operators.accounts import classify_accounts, classify_rows
from idlewatch.operators.joins import flag_members, lookup_join
from idlewatch.operators.routing import DUE
from idlewatch.plans.common import get_routed_candidates, save
from idlewatch.policy import ACTIVE, DEFAULT_POLICY, USER, Policy
from idlewatch.sources.tables import Tables


def quarantine_roster_rows(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine roster rows that would be dropped, misclassified or unroutable.

    Returns one row per failed check of each quarantined row.
    """
    tables = Tables(spark, data_dir)
    users = tables.users()
    classified_rows = classify_rows(users.withColumn("original", struct("*")), policy)
    state = login_state("login_text", "ultimo_login")
    row_violations = _failed_check_names(
        missing_id=isnull("id_usuario"),
        missing_address=~has_text("correo"),
        malformed_address=has_text("correo") & ~is_well_formed("correo"),
        missing_login=state == "missing",
        unreadable_login=state == "unreadable",
        future_login=col("ultimo_login").cast("date") > policy.run_date,
        missing_manager=isnull("id_jefatura"),
    )
    all_violations = trim(concat_ws(" ", "own_problems", "key_problems"))
    invalid_rows = (
        classified_rows.select(
            "src_pos", "original", row_violations.alias("own_problems")
        )
        .join(_find_key_violations(users, tables.managers()), "src_pos", "left")
        .filter(all_violations != "")
        .select("original.*", split(all_violations, " ").alias("problems"))
    )
    quarantine = save(invalid_rows, output_dir, "quarantine")
    return quarantine.select(
        "src_pos", explode("problems").alias("problem"), "id_usuario"
    )


def export_quality_report(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report per export how many accounts are idle only due to a missing or unparseable login."""
    first_record = min_by(struct("correo", "ultimo_login"), "src_pos")
    accounts = (
        Tables(spark, data_dir)
        .history()
        .groupBy("export_date", "id_usuario")
        .agg(first_record.alias("first"), count("*").alias("n_rows"))
        .select("export_date", "n_rows", "first.*")
    )
    n_unknown_login = col("n_missing_login") + col("n_unreadable_login")
    return (
        classify_rows(accounts, policy, as_of=col("export_date"))
        .withColumn("state", login_state("login_text", "ultimo_login"))
        .groupBy("export_date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_accounts"),
            count_if(~has_text("correo")).alias("n_no_address"),
            count_if(col("state") == "missing").alias("n_missing_login"),
            count_if(col("state") == "unreadable").alias("n_unreadable_login"),
            count_if(is_idle(policy)).alias("n_candidates"),
        )
        .withColumn("blind_share", try_divide(n_unknown_login, "n_candidates"))
    )


def duplicate_account_conflicts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize conflicts between rows with the same account id.

    ``wrongly_idle`` flags accounts that are idle by their first row but active by their latest
    login.
    """
    users = Tables(spark, data_dir).users()
    duplicate_ids = (
        users.groupBy("id_usuario").agg(count("*").alias("n_rows")).filter("n_rows > 1")
    )
    duplicate_rows = classify_rows(
        lookup_join(users, duplicate_ids, ["id_usuario"], "inner"), policy
    )
    wrongly_idle = (col("estado_latest") == ACTIVE) & (col("estado_first") != ACTIVE)
    return (
        duplicate_rows.groupBy("id_usuario", "n_rows")
        .agg(
            count_distinct(nullif("correo", lit(""))).alias("n_addresses"),
            count_distinct("id_jefatura").alias("n_managers"),
            classify_status(min_by("dias_inactivo", "src_pos"), policy).alias(
                "estado_first"
            ),
            classify_status(days_idle(F.max("ultimo_login"), policy), policy).alias(
                "estado_latest"
            ),
        )
        .withColumn("wrongly_idle", wrongly_idle)
    )


def shared_addresses(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find mailboxes shared by multiple accounts, which get one notice per idle account or none."""
    tables = Tables(spark, data_dir)
    mailboxes = (
        classify_accounts(tables.users(), policy)
        .filter(has_text("correo"))
        .groupBy("correo")
        .agg(
            count("*").alias("n_accounts"),
            count_if(is_idle(policy)).alias("n_candidates"),
            count_distinct("id_jefatura").alias("n_managers"),
        )
        .filter(col("n_accounts") > 1)
    )
    n_notices = when(col("in_ledger"), 0).otherwise(col("n_candidates"))
    # Both sides are aggregated by address, so the join does not reshuffle the mailboxes.
    notified = (
        tables.ledger(USER)
        .select("correo")
        .distinct()
        .withColumn("in_ledger", lit(True))
    )
    flagged = mailboxes.join(notified, "correo", "left").fillna({"in_ledger": False})
    return flagged.withColumn("n_notices", n_notices)


def ambiguous_login_dates(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List accounts whose status would change if their login date were parsed month-first."""
    swapped_login = col("swapped_login")
    return (
        classify_accounts(Tables(spark, data_dir).users(), policy)
        .withColumn("swapped_login", parse_month_first(col("login_text")))
        .withColumn(
            "swapped_estado", classify_status(days_idle(swapped_login, policy), policy)
        )
        .filter(swapped_login.cast("date") <= policy.run_date)
        .filter(col("swapped_estado") != col("estado"))
        .select(
            "src_pos",
            "id_usuario",
            "login_text",
            "estado",
            swapped_login,
            "swapped_estado",
        )
    )


def unreported_candidates(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List idle accounts with neither a user notice nor a manager digest due, and the reasons."""
    digest_block = when(isnull("id_jefatura"), "no_manager").otherwise(
        coalesce("digest_route", lit("unknown_manager"))
    )
    return (
        get_routed_candidates(Tables(spark, data_dir), policy)
        .filter((col("notice_route") != DUE) & (digest_block != DUE))
        .select(
            "src_pos",
            "id_usuario",
            "id_jefatura",
            "dias_inactivo",
            "estado",
            col("notice_route").alias("notice_block"),
            digest_block.alias("digest_block"),
        )
    )


def _find_key_violations(users: DataFrame, managers: DataFrame) -> DataFrame:
    """Find rows with a duplicate user id or an unknown manager id. Only the ids are shuffled."""
    duplicate_ids = (
        users.groupBy("id_usuario")
        .agg(F.min("src_pos").alias("first_pos"), count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )
    joined = lookup_join(users, duplicate_ids, ["id_usuario"], nulls_match=True)
    violations = _failed_check_names(
        repeated_id=col("src_pos") > col("first_pos"),
        unknown_manager=isnotnull("id_jefatura") & ~col("manager_known"),
    )
    return (
        flag_members(joined, managers, ["id_jefatura"], "manager_known")
        .filter(violations != "")
        .select("src_pos", violations.alias("key_problems"))
    )


def _failed_check_names(**checks: Column) -> Column:
    """Return the names of the failed checks as a space-separated string.

    Unlike an array, a string keeps the expression in codegen.
    """
    return concat_ws(
        " ", *[when(condition, name) for name, condition in checks.items()]
    )
