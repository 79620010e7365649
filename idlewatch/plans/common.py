"""Setup and output helpers shared by multiple jobs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from idlewatch.operators.accounts import deduplicate_managers, find_candidates
from idlewatch.operators.messages import build_envelopes
from idlewatch.operators.routing import route_candidates, route_messages
from idlewatch.policy import KINDS, Policy
from idlewatch.session import make_output_path, run_concurrently
from idlewatch.sources.state import RunState
from idlewatch.sources.stored import write_table
from idlewatch.sources.tables import Tables


def save(
    df: DataFrame, output_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table under ``output_dir`` (default: the shared directory) and read it back."""
    path = (
        f"{output_dir}/{name}"
        if output_dir
        else make_output_path(df.sparkSession, name)
    )
    return write_table(df, path, partition_by)


def open_state(
    tables: Tables, state_dir: str | None, import_kinds: Sequence[str] = KINDS
) -> RunState:
    """Open ``state_dir`` (default: a new directory) and import ledgers not already imported."""
    state = RunState(tables.spark, state_dir or make_output_path(tables.spark, "state"))

    def import_ledger(kind: str) -> None:
        state.import_ledger(kind, tables.ledger(kind))

    run_concurrently(
        tables.spark, [partial(import_ledger, kind) for kind in import_kinds]
    )
    return state


def get_routed_candidates(tables: Tables, policy: Policy) -> DataFrame:
    """Return the notification candidates with their managers and routes."""
    candidates = find_candidates(tables.users(), policy)
    return route_candidates(
        candidates, deduplicate_managers(tables.managers()), tables.ledgers()
    )


def get_planned_messages(tables: Tables, policy: Policy) -> DataFrame:
    """Return every message considered by a run on the input tables, with its route."""
    candidates = find_candidates(tables.users(), policy)
    messages = build_envelopes(candidates, deduplicate_managers(tables.managers()))
    return route_messages(messages, tables.ledgers())


def count_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count rows per key in two versions of a table, as ``n_before`` and ``n_after``."""
    is_old = col("is_old")
    return (
        before.select(*keys, lit(True).alias("is_old"))
        .unionByName(after.select(*keys, lit(False).alias("is_old")))
        .groupBy(*keys)
        .agg(count_if(is_old).alias("n_before"), count_if(~is_old).alias("n_after"))
    )
