"""Forecast account statuses with a Markov chain."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    sequence,
)

from idlewatch.operators.accounts import classify_accounts
from idlewatch.operators.exports import (
    count_transitions,
    get_export_dates,
    build_snapshots,
)
from idlewatch.policy import ABSENT, DEFAULT_POLICY, STATUSES, Policy
from idlewatch.sources.tables import Tables

_STATES = [*STATUSES, ABSENT]


def status_forecast(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    n_steps: int = 6,
) -> DataFrame:
    """Forecast account counts by status over ``n_steps`` exports, using past transition rates.

    Assumes that accounts leaving the roster do not return and that no new accounts are added.
    """
    tables = Tables(spark, data_dir)
    transition_matrix = _estimate_transition_matrix(tables.history(), policy)

    def apply_transition(counts: Column, _: Column) -> Column:
        return array(
            *[
                sum(counts[i] * row[j] for i, row in enumerate(transition_matrix))
                for j in range(len(_STATES))
            ]
        )

    accounts = classify_accounts(tables.users().filter(isnotnull("id_usuario")), policy)
    initial_counts = [
        count_if(col("estado") == state).cast("double") for state in _STATES
    ]
    expected_counts = aggregate(
        array_repeat(lit(0), col("step_no")), "today", apply_transition
    )
    return (
        accounts.agg(array(*initial_counts).alias("today"))
        .withColumn("step_no", explode(sequence(lit(0), lit(n_steps))))
        .select(
            "step_no", map_from_arrays(lit(_STATES), expected_counts).alias("expected")
        )
        .select("step_no", explode("expected").alias("estado", "expected_accounts"))
    )


def _estimate_transition_matrix(
    history: DataFrame, policy: Policy
) -> list[list[float]]:
    """Estimate the 4 x 4 transition matrix. States with no observed exits are absorbing."""
    transitions = (
        count_transitions(build_snapshots(history, policy), get_export_dates(history))
        .filter(col("from_estado") != ABSENT)
        .groupBy("from_estado", "to_estado")
        .sum("n_accounts")
    )
    transition_counts = {
        (source, target): n for source, target, n in transitions.collect()
    }
    transition_matrix = []
    for source in _STATES:
        counts = [transition_counts.get((source, target), 0) for target in _STATES]
        if not any(counts):
            counts = [int(target == source) for target in _STATES]
        transition_matrix.append([n / sum(counts) for n in counts])
    return transition_matrix
