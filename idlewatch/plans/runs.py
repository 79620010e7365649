"""End-to-end runs over a data directory: plan, commit, rerun, resume and backfill."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when, zeroifnull

from idlewatch.functions.dates import local_time
from idlewatch.functions.text import has_text
from idlewatch.operators.accounts import deduplicate_managers, find_candidates
from idlewatch.operators.joins import flag_members, lookup_join
from idlewatch.operators.messages import (
    ENVELOPE_COLUMNS,
    MESSAGE_KEY,
    build_envelopes,
    page_columns,
)
from idlewatch.operators.receipts import reconcile_receipts
from idlewatch.operators.routing import DUE
from idlewatch.plans.common import count_changes, open_state, get_planned_messages, save
from idlewatch.policy import (
    DEFAULT_PAGE_SIZE,
    DEFAULT_POLICY,
    KINDS,
    MANAGER,
    USER,
    Policy,
)
from idlewatch.runs import commit_receipts, plan_run
from idlewatch.session import run_concurrently
from idlewatch.sources.state import RunState
from idlewatch.sources.tables import Tables


def notification_run(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    state_dir: str | None = None,
) -> DataFrame:
    """Plan a run: write the outbox of notices to idle users and digests to their managers."""
    outbox = _plan_run_from_tables(Tables(spark, data_dir), policy, state_dir)
    email_columns = ["sender", "recipient", "subject", "body_html", "asset_cid"]
    return outbox.select(
        "message_id", *MESSAGE_KEY, *email_columns, *page_columns(policy)
    )


def paged_notification_run(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    state_dir: str | None = None,
) -> DataFrame:
    """Plan a run with paginated digests to support teams of any size."""
    paged_policy = replace(policy, page_size=policy.page_size or DEFAULT_PAGE_SIZE)
    outbox = _plan_run_from_tables(Tables(spark, data_dir), paged_policy, state_dir)
    return outbox.select(*ENVELOPE_COLUMNS, "page_no", "n_pages", "body_html")


def user_notice_run(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    state_dir: str | None = None,
) -> DataFrame:
    """Plan and commit a run for users only, and return each notice with its outcome."""
    return _plan_and_commit_step(
        USER, Tables(spark, data_dir), policy, state_dir
    ).select(
        "src_pos",
        col("entity_id").alias("id_usuario"),
        "recipient",
        "body_html",
        "outcome",
    )


def manager_digest_run(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    state_dir: str | None = None,
) -> DataFrame:
    """Plan and commit a run for managers only, and return each digest with its outcome."""
    digests = _plan_and_commit_step(MANAGER, Tables(spark, data_dir), policy, state_dir)
    output_columns = [
        "recipient",
        "n_usuarios",
        "body_html",
        "outcome",
        *page_columns(policy),
    ]
    return digests.select(col("entity_id").alias("id_jefatura"), *output_columns)


def notices_then_digests(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    state_dir: str | None = None,
    steps: Sequence[str] = KINDS,
) -> DataFrame:
    """Plan and commit notices and then digests, as separate steps sharing a state directory.

    Returns each message with its ``step_no``, its outcome, and the number of ledger entries for
    its address after both steps. The final state does not depend on the order of ``steps``.
    """
    tables = Tables(spark, data_dir)
    state = open_state(tables, state_dir)
    messages = [
        _plan_and_commit_step(kind, tables, policy, state.folder).withColumn(
            "step_no", lit(step_no)
        )
        for step_no, kind in enumerate(steps, 1)
    ]
    entry_counts = (
        state.ledgers().groupBy("kind", col("correo").alias("recipient")).count()
    )
    n_entries = zeroifnull("count").alias("n_entries")
    return lookup_join(
        reduce(DataFrame.unionByName, messages), entry_counts, ["kind", "recipient"]
    ).select(
        "step_no",
        *ENVELOPE_COLUMNS,
        "subject",
        "body_html",
        "outcome",
        n_entries,
        *page_columns(policy),
    )


def outcome_report(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the outcome of every candidate message: sent, failed, pending, skipped or unroutable."""
    tables = Tables(spark, data_dir)
    messages = get_planned_messages(tables, policy)
    is_queued = col("route") == DUE
    report = reconcile_receipts(messages, tables.receipts(), policy.run_date).select(
        *ENVELOPE_COLUMNS,
        when(is_queued, col("outcome")).otherwise(col("route")).alias("outcome"),
        when(is_queued, col("error_text")).alias("error_text"),
    )
    return save(report, output_dir, "outcomes")


def commit_run(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    state_dir: str | None = None,
) -> DataFrame:
    """Record successful sends in the ledgers, and count each address's entries before and after.

    The commit runs twice to simulate a scheduler retry; it is idempotent, so the second is a no-op.
    """
    tables = Tables(spark, data_dir)
    state = open_state(tables, state_dir)
    receipts = tables.receipts()
    ledgers_before = state.ledgers()
    plan_run(tables.users(), tables.managers(), state, policy)
    commit_receipts(state, policy.run_date, receipts)
    commit_receipts(state, policy.run_date, receipts)
    return count_changes(ledgers_before, state.ledgers(), ["kind", "correo"])


def incremental_rerun(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    state_dir: str | None = None,
    days_later: int = 7,
) -> DataFrame:
    """Commit one run and plan the next, which retries failures and adds newly idle accounts."""
    tables = Tables(spark, data_dir)
    users = tables.users()
    managers = tables.managers()
    state = open_state(tables, state_dir)
    first_outbox = plan_run(users, managers, state, policy)
    commit_receipts(state, policy.run_date, tables.receipts())

    next_policy = replace(policy, run_date=policy.run_date + timedelta(days=days_later))
    next_outbox = plan_run(users, managers, state, next_policy)
    attempted_keys = first_outbox.select(*MESSAGE_KEY, lit(True).alias("tried"))
    return lookup_join(
        next_outbox, attempted_keys, MESSAGE_KEY, nulls_match=True
    ).select(*ENVELOPE_COLUMNS, isnotnull("tried").alias("is_retry"), "n_usuarios")


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    state_dir: str | None = None,
    stopped_at: time = time(14),
) -> DataFrame:
    """Resume a run interrupted during delivery, and report when each message was recorded.

    The restart repeats the plan and commit steps. Planning reuses the completed outbox even though
    the ledgers have new entries, and the commit appends only entries not yet recorded.
    """
    tables = Tables(spark, data_dir)
    users = tables.users()
    managers = tables.managers()
    receipts = tables.receipts()
    state = open_state(tables, state_dir)
    stop_ts = local_time(datetime.combine(policy.run_date, stopped_at))
    plan_run(users, managers, state, policy)
    commit_receipts(
        state, policy.run_date, receipts.filter(col("attempted_at") < stop_ts)
    )
    ledgers_at_stop = state.ledgers()

    resumed_state = RunState(spark, state.folder)
    plan_run(users, managers, resumed_state, policy)
    commit_receipts(resumed_state, policy.run_date, receipts)
    ledger_entries = count_changes(
        ledgers_at_stop, resumed_state.ledgers(), ["message_id"]
    ).select(
        "message_id",
        when(col("n_before") > 0, "before_stop")
        .otherwise("after_restart")
        .alias("recorded"),
        col("n_after").alias("n_entries"),
    )
    return (
        resumed_state.messages(policy.run_date)
        .join(ledger_entries, "message_id", "left")
        .fillna({"recorded": "never", "n_entries": 0})
        .select(*ENVELOPE_COLUMNS, "recorded", "n_entries")
    )


def first_run(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    state_dir: str | None = None,
) -> DataFrame:
    """Plan and commit a run with no existing ledgers or banner, and flag the recorded recipients."""
    tables = Tables(spark, data_dir)
    state = open_state(tables, state_dir, import_kinds=())
    outbox = plan_run(tables.users(), tables.managers(), state, policy)
    commit_receipts(state, policy.run_date, tables.receipts())
    notified = state.ledgers().withColumnRenamed("correo", "recipient")
    messages = outbox.select(*ENVELOPE_COLUMNS, "asset_cid")
    return flag_members(messages, notified, ["kind", "recipient"], "in_ledger")


def replay_runs(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill messages and ledgers as if the job had run on every archived export.

    Assumes every send succeeds, so an address is notified only in the first run in which it is
    eligible. This allows planning all runs at once instead of updating the ledgers iteratively.
    """
    tables = Tables(spark, data_dir)
    exports = tables.history().withColumnRenamed("export_date", "run_date")
    candidates = find_candidates(
        exports, policy, by=["run_date"], as_of=col("run_date")
    )
    envelopes = build_envelopes(
        candidates, deduplicate_managers(tables.managers()), by=["run_date"]
    )
    routable = envelopes.filter(has_text("recipient"))
    first_runs = routable.groupBy("kind", "recipient").agg(
        F.min("run_date").alias("run_date")
    )
    sent = lookup_join(
        routable, first_runs, ["kind", "recipient", "run_date"], "left_semi"
    )

    messages = sent.select("run_date", *ENVELOPE_COLUMNS, "n_usuarios")
    saved_messages = save(messages, output_dir, "messages", partition_by=["run_date"])
    ledger_entries = saved_messages.select("kind", col("recipient").alias("correo"))
    save(ledger_entries, output_dir, "ledgers", partition_by=["kind"])
    return saved_messages.select(*messages.columns)


def _plan_run_from_tables(
    tables: Tables, policy: Policy, state_dir: str | None
) -> DataFrame:
    loaders = (
        tables.users,
        tables.managers,
        tables.ledgers,
        tables.templates,
        tables.banner,
    )
    users, managers, ledgers, templates, banner = run_concurrently(
        tables.spark, loaders
    )
    state = open_state(tables, state_dir, import_kinds=())
    return plan_run(
        users,
        managers,
        state,
        policy,
        templates=templates,
        banner=banner,
        outside_ledgers=ledgers,
    )


def _plan_and_commit_step(
    kind: str, tables: Tables, policy: Policy, state_dir: str | None
) -> DataFrame:
    state = open_state(tables, state_dir, import_kinds=[kind])
    templates = tables.templates([kind])
    outbox = plan_run(
        tables.users(),
        tables.managers(),
        state,
        policy,
        templates=templates,
        kinds=[kind],
    )
    outcomes = commit_receipts(state, policy.run_date, tables.receipts())
    return outbox.join(outcomes.select("message_id", "outcome"), "message_id")
