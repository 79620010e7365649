"""Run lifecycle: plan the outbox, build the emails, and commit delivery receipts.

The library does not send email. The outbox and receipts are persisted as tables, so each step can
be safely retried after an interruption at any point.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, isnotnull, lit

from idlewatch.functions.status import login_state
from idlewatch.operators.accounts import (
    deduplicate_managers,
    find_candidates,
    parse_last_login,
)
from idlewatch.operators.joins import lookup_join
from idlewatch.operators.messages import (
    ENVELOPE_COLUMNS,
    MESSAGE_KEY,
    build_envelopes,
    build_routed_envelopes,
    with_single_page,
    filter_due_messages,
    pack_messages,
    render_messages,
    with_headers,
)
from idlewatch.operators.receipts import aggregate_run_receipts, merge_answers
from idlewatch.operators.routing import DUE, route_candidates, route_messages
from idlewatch.policy import KINDS, MANAGER, USER, Policy
from idlewatch.session import materialize, store_with_metrics
from idlewatch.sources.headers import InputError
from idlewatch.sources.rosters import normalize_roster
from idlewatch.sources.state import DELIVERY_RESULT_SCHEMA, RunState

# Formats of planned messages. Paginated digests use "pages" followed by the page size.
_ENVELOPES, _WHOLE = "envelopes", "whole"

_log = logging.getLogger(__name__)


def plan_run(
    users: DataFrame,
    managers: DataFrame,
    state: RunState,
    policy: Policy,
    *,
    templates: Mapping[str, str] | None = None,
    banner: DataFrame | None = None,
    outside_ledgers: DataFrame | None = None,
    kinds: Sequence[str] = KINDS,
    escape: bool = False,
) -> DataFrame:
    """Write the outbox for ``policy.run_date`` and return its messages for ``kinds``.

    Planning is idempotent per kind: already planned messages are returned unchanged, even if the
    ledgers have grown since. Planning one kind does not affect the other or modify the ledgers.

    Args:
        users: The raw user roster.
        managers: The raw manager roster.
        state: The state store. Its ledgers and pending messages suppress repeat notifications.
        policy: Run date, thresholds, grace period, sender and page size.
        templates: HTML templates by kind. If omitted, the outbox has recipients but no bodies.
        banner: A single row with the inline banner image, persisted with the run.
        outside_ledgers: External ``kind`` and ``correo`` entries to suppress; not copied to state.
        kinds: The recipient kinds to notify.
        escape: Whether to HTML-escape roster text.

    Raises:
        InputError: If bodies are requested for a kind planned without them or with other paging.
    """
    if templates is not None and not set(kinds) <= set(templates):
        raise InputError(f"expected one template for each of: {', '.join(kinds)}")
    planned_formats = state.planned_forms(policy.run_date)
    to_plan = {}
    for kind in kinds:
        body_format = (
            _ENVELOPES if templates is None else _get_body_format(kind, policy)
        )
        if kind not in planned_formats:
            to_plan[kind] = body_format
        elif body_format in (_ENVELOPES, planned_formats[kind]):
            _log.warning(
                "the %s messages of %s are planned already", kind, policy.run_date
            )
        else:
            conflict = f"the {kind} messages of {policy.run_date} are planned as {planned_formats[kind]}"
            raise InputError(
                f"{conflict}, not as {body_format}; use another run date or state folder"
            )

    if to_plan:
        users = normalize_roster(users, USER)
        managers = normalize_roster(managers, MANAGER)
        _validate_logins(users, policy)
        _log.info("planning %s with %s", to_plan, policy)
        candidates = find_candidates(users, policy).drop("ultimo_login")
        managers = deduplicate_managers(managers)
        suppressed = _get_suppressed_addresses(state, policy, outside_ledgers)
        if templates is None:
            routes = materialize(
                route_messages(build_envelopes(candidates, managers), suppressed)
            )
            null_body = lit(None).cast("string")
            messages = with_single_page(
                filter_due_messages(routes).withColumn("body_html", null_body)
            )
        else:
            routed = materialize(route_candidates(candidates, managers, suppressed))
            routes = build_routed_envelopes(routed)
            messages = render_messages(
                routed, templates, policy, kinds=[*to_plan], escape=escape
            )

        # Keep the entity_id type consistent across kinds that are planned separately.
        entity_id = col("entity_id").cast(routes.schema["entity_id"].dataType)
        is_unplanned = col("kind").isin(*to_plan)
        queued = messages.filter(is_unplanned).withColumn("entity_id", entity_id)
        queued = with_headers(queued, policy, has_banner=banner is not None)
        withheld = routes.filter(is_unplanned & (col("route") != DUE))
        state.store_plan(policy.run_date, to_plan, queued, withheld, banner)
    return state.outbox(policy.run_date).read().filter(col("kind").isin(*kinds))


def pack_run(state: RunState, run_date: date) -> DataFrame:
    """Write a planned run's messages as complete emails, including its stored banner, if any."""
    outbox = state.outbox(run_date).read()
    banner_table = state.banner(run_date)
    if _ENVELOPES in state.planned_forms(run_date).values():
        raise InputError(f"the run of {run_date} was planned without templates")
    emails = pack_messages(
        outbox, banner_table.read() if banner_table.exists() else None
    )
    return state.mails(run_date).replace(
        emails.select(
            "message_id", *ENVELOPE_COLUMNS, "page_no", "n_pages", "packed", "eml"
        )
    )


def commit_receipts(state: RunState, run_date: date, receipts: DataFrame) -> DataFrame:
    """Commit delivery receipts for a planned run and return the run's outcomes.

    Each delivered message adds exactly one ledger entry, even if receipts are replayed or split
    across batches. Receipts are compared with the run's stored delivery results and only changes
    are written. The ledgers are never read, so they may be rewritten between commits.

    Changes are written to a write-ahead journal, then the ledgers, and finally the delivery
    results. If a commit is interrupted, its messages stay pending, which keeps their addresses
    suppressed, and the next commit replays the journal first.
    """
    journal = state.journal(run_date)
    results_table = state.answers(run_date)
    if (label := journal.last_label()) and not results_table.has_label(label):
        uncommitted = journal.read()
        _record_new_results(
            state,
            run_date,
            uncommitted,
            uncommitted.agg(*_receipt_count_aggregates()).first(),
            label,
        )

    incoming = aggregate_run_receipts(receipts, run_date).filter(isnotnull("best_ok"))
    existing = merge_answers(results_table.read()).toDF(
        "message_id", "known_ok", "known_failure"
    )
    is_newly_delivered = col("best_ok") & ~col("known_ok").eqNullSafe(True)
    is_failure_unchanged = greatest("failure", "known_failure").eqNullSafe(
        col("known_failure")
    )
    changes = (
        lookup_join(
            state.messages(run_date), incoming, MESSAGE_KEY, "inner", nulls_match=True
        )
        .join(existing, "message_id", "left")
        .filter(is_newly_delivered | ~is_failure_unchanged)
        .withColumn("is_delivered", is_newly_delivered)
        .select("message_id", "best_ok", "failure", "kind", "recipient", "is_delivered")
    )
    label = f"commit-{run_date}-{journal.next_number()}"
    changes, counts = store_with_metrics(
        partial(journal.replace, label=label), changes, *_receipt_count_aggregates()
    )
    _record_new_results(state, run_date, changes, counts, label)
    return state.outcomes(run_date)


def report_run(state: RunState, run_date: date) -> DataFrame:
    """Return a run's queued and withheld messages with their ``outcome`` as of the last commit.

    Queued messages are sent, failed or pending. Withheld ones are skipped, held or unroutable.
    """
    queued = state.outcomes(run_date).select(*ENVELOPE_COLUMNS, "outcome")
    return queued.union(state.withheld(run_date).select(*ENVELOPE_COLUMNS, "route"))


def _get_body_format(kind: str, policy: Policy) -> str:
    return (
        f"pages{policy.page_size}" if kind == MANAGER and policy.page_size else _WHOLE
    )


def _receipt_count_aggregates() -> list[Column]:
    delivered_counts = [
        count_if(col("is_delivered") & (col("kind") == kind)) for kind in KINDS
    ]
    return [count("*"), *delivered_counts]


def _record_new_results(
    state: RunState,
    run_date: date,
    changes: DataFrame,
    counts: Sequence[int],
    label: str,
) -> None:
    n_changes, *delivered_counts = counts
    if n_changes:
        entries = changes.filter("is_delivered").withColumnRenamed(
            "recipient", "correo"
        )
        state.extend_ledgers(entries, dict(zip(KINDS, delivered_counts)), label)
        results_table = state.answers(run_date)
        results_table.append(changes.select("message_id", "best_ok", "failure"), label)
        results_table.merge_appends(merge_answers)


def _validate_logins(users: DataFrame, policy: Policy) -> None:
    if policy.max_unreadable_share is None:
        return
    is_unparseable = login_state("login_text", "ultimo_login") == "unreadable"
    counts = parse_last_login(users, policy).agg(count_if(is_unparseable), count("*"))
    n_unparseable, n_rows = counts.first()
    if n_unparseable > policy.max_unreadable_share * n_rows:
        raise InputError(
            f"{n_unparseable} of {n_rows} sheet rows have an unreadable login"
        )


def _get_suppressed_addresses(
    state: RunState, policy: Policy, outside_ledgers: DataFrame | None
) -> DataFrame:
    """Return ledger entries plus the recipients of pending messages within the hold period."""
    ledgers = (
        [state.ledgers()]
        if outside_ledgers is None
        else [state.ledgers(), outside_ledgers]
    )
    address_dfs = [
        ledger.select("kind", "correo", lit(False).alias("awaited"))
        for ledger in ledgers
    ]

    runs_in_hold_period = [
        run_date
        for run_date in state.planned_runs()
        if policy.hold_days is None
        or (policy.run_date - run_date).days <= policy.hold_days
    ]
    if runs_in_hold_period:
        outbox_paths = [
            path for day in runs_in_hold_period for path in state.outbox(day).folders()
        ]
        reader = state.spark.read.schema(
            "message_id STRING, kind STRING, recipient STRING"
        )
        pending = reader.parquet(*outbox_paths)
        if result_paths := [
            path for day in runs_in_hold_period for path in state.answers(day).folders()
        ]:
            results = state.spark.read.schema(DELIVERY_RESULT_SCHEMA).parquet(
                *result_paths
            )
            pending = pending.join(results, "message_id", "left_anti")
        address_dfs.append(
            pending.select(
                "kind", col("recipient").alias("correo"), lit(True).alias("awaited")
            )
        )
    return reduce(DataFrame.unionByName, address_dfs)
