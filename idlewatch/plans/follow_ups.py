"""Follow-up notifications for recipients whose messages are suppressed by the ledgers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add

from idlewatch.functions.dates import next_midnight
from idlewatch.operators.accounts import deduplicate_managers, find_candidates
from idlewatch.operators.digests import aggregate_team_pages
from idlewatch.operators.exports import get_statuses_at_notice
from idlewatch.operators.joins import lookup_join
from idlewatch.operators.routing import SKIPPED, route_digests, route_notices
from idlewatch.policy import (
    DEACTIVATED,
    DEFAULT_PAGE_SIZE,
    DEFAULT_POLICY,
    MANAGER,
    USER,
    Policy,
)
from idlewatch.session import materialize
from idlewatch.sources.tables import Tables


def final_warnings(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List accounts deactivated since their last notice, for which new notices are suppressed.

    The previously notified status comes from the export of that notice's run, or is inferred from
    the current last login if unavailable. ``deactivated_on`` is null if that login cannot be parsed.
    """
    tables = Tables(spark, data_dir)
    last_notified = _get_last_notified_runs(
        tables.receipts(), USER, "id_usuario", policy
    )
    notices = last_notified.withColumnRenamed("last_told_on", "run_date")
    statuses_at_notice = get_statuses_at_notice(notices, tables.history(), policy)
    is_newly_deactivated = coalesce(
        col("told_status") != DEACTIVATED, col("last_told_on") < col("deactivated_on")
    )
    deactivated = (
        find_candidates(tables.users(), policy)
        .filter(col("estado") == DEACTIVATED)
        .withColumn("deactivated_on", _idle_threshold_date(policy.deactivated_days))
        .join(last_notified, "id_usuario")
        .join(
            statuses_at_notice.select("id_usuario", col("estado").alias("told_status")),
            "id_usuario",
            "left",
        )
        .filter(is_newly_deactivated)
    )
    routed = route_notices(deactivated, tables.ledger(USER))
    return routed.filter(col("notice_route") == SKIPPED).select(
        "src_pos",
        "id_usuario",
        col("correo").alias("recipient"),
        "dias_inactivo",
        "last_told_on",
        "deactivated_on",
    )


def follow_up_digests(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Build digest pages of unreported idle accounts for previously notified managers.

    An account is unreported if it was active, absent or under another manager in the export of the
    manager's last delivered digest. If that export was not retained, there is no record of what
    was reported, so all of the manager's idle accounts are included.
    """
    tables = Tables(spark, data_dir)
    notified_managers = (
        route_digests(deduplicate_managers(tables.managers()), tables.ledger(MANAGER))
        .filter(col("digest_route") == SKIPPED)
        .join(
            _get_last_notified_runs(tables.receipts(), MANAGER, "id_jefatura", policy),
            "id_jefatura",
        )
        .select(
            "id_jefatura", col("correo_jefatura").alias("recipient"), "last_told_on"
        )
    )
    candidates = find_candidates(tables.users(), policy)
    team_members = materialize(
        lookup_join(candidates, notified_managers, ["id_jefatura"], "inner")
    )
    exports = tables.history().withColumnRenamed("export_date", "last_told_on")
    join_keys = ["last_told_on", "id_usuario"]
    member_history = lookup_join(
        exports,
        team_members.select(*join_keys),
        join_keys,
        "left_semi",
        nulls_match=True,
    )
    reported = find_candidates(
        member_history, policy, ["last_told_on"], as_of=col("last_told_on")
    )
    unreported = lookup_join(
        team_members,
        reported,
        [*join_keys, "id_jefatura"],
        "left_anti",
        nulls_match=True,
    )
    return aggregate_team_pages(
        unreported,
        policy.page_size or DEFAULT_PAGE_SIZE,
        keys=notified_managers.columns,
    )


def _idle_threshold_date(days_idle: int) -> Column:
    """Return the first run date ``days_idle`` full days after the last login, or null if none."""
    return date_add(next_midnight(col("ultimo_login")), days_idle)


def _get_last_notified_runs(
    receipts: DataFrame, kind: str, id_column: str, policy: Policy
) -> DataFrame:
    """Return, for each ID, the latest prior run that delivered a message of the given kind."""
    is_prior_delivery = (
        (col("kind") == kind) & col("ok") & (col("run_date") < policy.run_date)
    )
    return (
        receipts.filter(is_prior_delivery)
        .groupBy(col("entity_id").alias(id_column))
        .agg(F.max("run_date").alias("last_told_on"))
    )
