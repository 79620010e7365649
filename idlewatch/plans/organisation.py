"""Queries over the management hierarchy, which may be arbitrarily deep and contain cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    try_divide,
    when,
)

from idlewatch.functions.status import is_idle
from idlewatch.functions.text import has_text
from idlewatch.operators.accounts import (
    attach_manager,
    classify_accounts,
    deduplicate_managers,
)
from idlewatch.operators.digests import filter_team_members
from idlewatch.operators.graphs import sum_descendants, find_roots
from idlewatch.operators.joins import lookup_join
from idlewatch.operators.ordering import keep_first
from idlewatch.policy import DEFAULT_POLICY, Policy
from idlewatch.session import materialize
from idlewatch.sources.tables import Tables


def management_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each manager's reporting chain, and flag chains that end in a cycle."""
    tables = Tables(spark, data_dir)
    accounts = keep_first(tables.users(), ["id_usuario"])
    return find_roots(_build_manager_hierarchy(tables.managers(), accounts)).select(
        col("node").alias("id_jefatura"),
        col("parent").alias("boss_id"),
        col("end").alias("top_id"),
        "n_steps",
        isnull("end").alias("loops"),
    )


def escalate_digests(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Route each digest to the nearest manager up the chain who has an address and is not idle."""
    tables = Tables(spark, data_dir)
    accounts = _accounts(tables.users(), policy)
    manager_accounts = accounts.select(
        col("id_jefatura").alias("boss_id"),
        col("id_usuario").alias("id_jefatura"),
        "is_idle",
    )
    # Every parent manager has a team row, since the account that references them is a member.
    teams = lookup_join(
        _count_team_accounts(accounts), manager_accounts, ["id_jefatura"]
    )
    is_reachable = has_text("correo_jefatura") & ~coalesce("is_idle", lit(False))
    escalation_paths = find_roots(
        attach_manager(teams, deduplicate_managers(tables.managers())).select(
            col("id_jefatura").alias("node"),
            when(~is_reachable, col("boss_id")).alias("parent"),
            when(is_reachable, col("correo_jefatura")).alias("address"),
            "n_candidates",
        )
    )
    addresses = escalation_paths.select(
        col("node").alias("end"), col("address").alias("recipient")
    )
    has_recipient = isnotnull("recipient")
    return lookup_join(
        escalation_paths.filter(col("n_candidates") > 0), addresses, ["end"]
    ).select(
        col("node").alias("id_jefatura"),
        col("n_candidates").alias("n_usuarios"),
        when(has_recipient, col("end")).alias("target_id"),
        "recipient",
        when(has_recipient, col("n_steps")).alias("n_steps"),
    )


def org_idle_rollup(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Roll up total and idle account counts over each manager's direct and indirect reports."""
    tables = Tables(spark, data_dir)
    accounts = _accounts(tables.users(), policy)
    teams = _count_team_accounts(accounts).withColumnRenamed("id_jefatura", "node")
    direct_counts = (
        lookup_join(
            _build_manager_hierarchy(tables.managers(), accounts), teams, ["node"]
        )
        .fillna({"n_accounts": 0, "n_candidates": 0})
        .withColumn("n_direct", col("n_accounts"))
    )
    return sum_descendants(direct_counts, ["n_accounts", "n_candidates"]).select(
        col("node").alias("id_jefatura"),
        "n_direct",
        "n_accounts",
        "n_candidates",
        try_divide("n_candidates", "n_accounts").alias("idle_share"),
    )


def _accounts(users: DataFrame, policy: Policy) -> DataFrame:
    """Materialize each account's manager id and idle flag for team counts and manager lookups."""
    columns = "id_usuario", "id_jefatura", is_idle(policy).alias("is_idle")
    return materialize(classify_accounts(users, policy).select(*columns))


def _build_manager_hierarchy(managers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each manager as ``node``, with the manager of their own account as ``parent``.

    ``parent`` is null for self-references and for missing or unknown managers.
    """
    nodes = managers.select(col("id_jefatura").alias("node")).dropna().distinct()
    reporting_lines = accounts.select("id_usuario", "id_jefatura").toDF("node", "named")
    parents = nodes.select(col("node").alias("named"), col("node").alias("parent"))
    hierarchy = lookup_join(
        nodes.join(reporting_lines, "node", "left"), parents, ["named"]
    )
    return hierarchy.select("node", nullif("parent", "node").alias("parent"))


def _count_team_accounts(accounts: DataFrame) -> DataFrame:
    return (
        filter_team_members(accounts)
        .groupBy("id_jefatura")
        .agg(count("*").alias("n_accounts"), count_if("is_idle").alias("n_candidates"))
    )
