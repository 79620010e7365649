"""Summary reports on the current roster, for managers and policy owners."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    count_if,
    date_add,
    desc,
    grouping_id,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from idlewatch.functions.status import is_idle, classify_status
from idlewatch.operators.accounts import (
    attach_manager,
    classify_accounts,
    deduplicate_managers,
)
from idlewatch.operators.digests import filter_team_members
from idlewatch.operators.joins import lookup_join
from idlewatch.operators.routing import DUE, route_digests, route_notices
from idlewatch.policy import DEFAULT_POLICY, INACTIVE, MANAGER, USER, Policy
from idlewatch.session import materialize
from idlewatch.sources.tables import Tables


def status_summary(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count accounts by department and status, with subtotals for each and a grand total.

    Pre-aggregating before the cube avoids replicating account rows for each grouping set.
    """
    known_days = when(isnotnull("ultimo_login"), col("dias_inactivo"))
    grain = lit(["area_estado", "area", "estado", "total"])[grouping_id().cast("int")]
    return (
        classify_accounts(Tables(spark, data_dir).users(), policy)
        .groupBy("area", "estado")
        .agg(
            count("*").alias("n_accounts"),
            count(known_days).alias("n_known"),
            F.sum(known_days).alias("total_days"),
            F.max(known_days).alias("max_days"),
        )
        .cube("area", "estado")
        .agg(
            grain.alias("grain"),
            F.sum("n_accounts").alias("n_accounts"),
            F.sum(col("n_accounts") - col("n_known")).alias("n_no_login"),
            try_divide(F.sum("total_days"), F.sum("n_known")).alias("avg_days"),
            F.max("max_days").alias("max_days"),
        )
        .select(
            "grain",
            "area",
            "estado",
            "n_accounts",
            "n_no_login",
            "avg_days",
            "max_days",
        )
    )


def manager_idle_ranking(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rank managers by idle account count, and include each one's longest-idle account.

    Ranks are computed from a histogram of the counts to avoid sorting all managers in a single
    partition. For n accounts there are at most about sqrt(2n) distinct counts.
    """
    tables = Tables(spark, data_dir)
    is_idle_with_login = is_idle(policy) & isnotnull("ultimo_login")
    sort_key = struct(
        "dias_inactivo", bitwise_not("src_pos").alias("earliest"), "id_usuario"
    )
    teams = materialize(
        filter_team_members(classify_accounts(tables.users(), policy))
        .groupBy("id_jefatura")
        .agg(
            count("*").alias("n_accounts"),
            count_if(is_idle(policy)).alias("n_candidates"),
            F.max(when(is_idle_with_login, sort_key)).alias("longest"),
        )
    )
    n_ranked_higher = F.sum("count").over(Window.orderBy(desc("n_candidates"))) - col(
        "count"
    )
    ranks = (
        teams.groupBy("n_candidates")
        .count()
        .withColumn("idle_rank", n_ranked_higher + 1)
    )
    ranked_teams = lookup_join(teams, ranks, ["n_candidates"])
    return attach_manager(ranked_teams, deduplicate_managers(tables.managers())).select(
        "id_jefatura",
        "nombre_jefatura",
        "n_accounts",
        "n_candidates",
        (col("n_candidates") / col("n_accounts")).alias("idle_share"),
        "idle_rank",
        col("longest.id_usuario").alias("longest_idle_id"),
        col("longest.dias_inactivo").alias("longest_idle_days"),
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    thresholds: Sequence[int] = (30, 60, 90, 120, 180, 365),
) -> DataFrame:
    """Count candidates, notices and digests for each inactivity threshold in a single pass."""
    tables = Tables(spark, data_dir)
    idle_days = col("dias_inactivo")
    accounts = classify_accounts(tables.users(), policy).filter(
        idle_days >= min(thresholds)
    )
    count_exprs, total_exprs = [], []
    for threshold in sorted(set(thresholds)):
        candidates_col = f"candidates_{threshold}"
        notices_col = f"notices_{threshold}"
        meets_threshold = idle_days >= threshold
        count_exprs.append(count_if(meets_threshold).alias(candidates_col))
        count_exprs.append(
            count_if(meets_threshold & (col("notice_route") == DUE)).alias(notices_col)
        )
        total_exprs.append(
            struct(
                lit(threshold).alias("threshold_days"),
                zeroifnull(F.sum(candidates_col)).alias("n_candidates"),
                zeroifnull(F.sum(notices_col)).alias("n_notices"),
                count_if(meets_threshold & (col("digest_route") == DUE)).alias(
                    "n_digests"
                ),
            )
        )
    teams = (
        route_notices(accounts, tables.ledger(USER))
        .groupBy("id_jefatura")
        .agg(*count_exprs, F.max(idle_days).alias("dias_inactivo"))
    )
    managers = route_digests(
        deduplicate_managers(tables.managers()), tables.ledger(MANAGER)
    )
    sweep = attach_manager(teams, managers).agg(array(*total_exprs).alias("totals"))
    return sweep.select(inline("totals"))


def upcoming_status_changes(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    days_ahead: int = 14,
) -> DataFrame:
    """List accounts that will change status within ``days_ahead`` days without a login, and when."""
    tables = Tables(spark, data_dir)
    idle_days = col("dias_inactivo")
    threshold = when(is_idle(policy), policy.deactivated_days).otherwise(
        policy.inactive_days
    )
    transitions = (
        classify_accounts(tables.users(), policy)
        .filter(
            (threshold - idle_days).between(1, days_ahead) & isnotnull("ultimo_login")
        )
        .withColumn("next_estado", classify_status(threshold, policy))
    )
    gets_notice = (col("next_estado") == INACTIVE) & (col("notice_route") == DUE)
    return route_notices(transitions, tables.ledger(USER)).select(
        "src_pos",
        "id_usuario",
        "correo",
        "estado",
        "next_estado",
        date_add(lit(policy.run_date), threshold - idle_days).alias("change_date"),
        gets_notice.alias("gets_notice"),
    )


def approx_idle_quantiles(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the p50, p90 and p99 of idle days per department, within 0.1% rank error."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "dias_inactivo", list(probabilities.values()), accuracy=1_000
    )
    return (
        classify_accounts(Tables(spark, data_dir).users(), policy)
        .filter(isnotnull("ultimo_login"))
        .groupBy("area")
        .agg(
            count("*").alias("n_accounts"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    per_group: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Draw a weighted sample of idle accounts for manual review, stratified by department and status.

    Selecting the lowest hashes makes the sample independent of the storage layout, and lets each
    task shuffle only its local top-k rows per group.
    """
    group_columns = ["area", "estado"]
    candidates = materialize(
        classify_accounts(Tables(spark, data_dir).users(), policy)
        .filter(is_idle(policy))
        .select("src_pos", "id_usuario", *group_columns, "dias_inactivo")
    )
    sample_window = Window.partitionBy(*group_columns).orderBy(
        xxhash64(lit(seed), "src_pos"), "src_pos"
    )
    sample = (
        candidates.withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= per_group)
        .drop("draw")
    )
    group_sizes = candidates.groupBy(*group_columns).agg(count("*").alias("group_size"))
    weight = col("group_size") / least("group_size", lit(per_group))
    return lookup_join(sample, group_sizes, group_columns, nulls_match=True).withColumn(
        "weight", weight
    )
