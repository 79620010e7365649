"""Test run planning and commits on the small roster against hand-computed results."""

import email
import random
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, regexp_count

from idlewatch.plans import messages, runs
from idlewatch.plans.accounts import account_status
from idlewatch.plans.common import open_state
from idlewatch.plans.ledgers import compact_ledgers
from idlewatch.plans.runs import notification_run
from idlewatch.policy import DEFAULT_POLICY, Policy
from idlewatch.runs import commit_receipts, pack_run, plan_run
from idlewatch.sources.headers import InputError
from idlewatch.sources.state import RunState
from idlewatch.sources.tables import Tables
from tests.builders import (
    OFFICE_TABLES,
    RUN_DATE,
    TEMPLATES,
    build_arrow_table,
    receipt,
    write_tables,
)
from tests.helpers import SimulatedCrash, crash_before_write, collect_tuples

DUE_MESSAGES = [("manager", n) for n in (10, 30, 40, 50)] + [
    ("user", n) for n in (0, 2, 4, 6, 7, 9, 10, 12, 13)
]
NEXT_DAY = replace(DEFAULT_POLICY, run_date=date(2025, 7, 1))
# These two users reach 90 days of inactivity on the next day.
NEWLY_IDLE = [("user", 1), ("user", 5)]


@pytest.fixture
def tables(spark, office):
    return Tables(spark, office)


@pytest.fixture
def state(tables, tmp_path):
    return open_state(tables, str(tmp_path / "state"))


def plan(tables, state, policy=DEFAULT_POLICY, **options):
    return plan_run(tables.users(), tables.managers(), state, policy, **options)


def commit(state, *rows):
    receipts_df = state.spark.createDataFrame(build_arrow_table("receipts", rows))
    return commit_receipts(state, RUN_DATE, receipts_df)


def build_receipts_with_failures(*failed):
    return [
        receipt(n, *message, ok=message not in failed)
        for n, message in enumerate(DUE_MESSAGES)
    ]


def collect_new_ledger_entries(state):
    return collect_tuples(
        state.ledgers().filter("message_id IS NOT NULL"), "kind", "correo"
    )


def test_inactive_days_and_status_use_first_row_per_user(spark, office):
    rows = collect_tuples(
        account_status(spark, office), "id_usuario", "dias_inactivo", "estado"
    )
    assert rows[:10] == [
        (None, 1, "Activo"),
        (0, 180, "Desactivado"),
        (1, 89, "Activo"),
        (2, 90, "Inactivo"),
        (3, 119, "Inactivo"),
        (4, 120, "Desactivado"),
        (5, 89, "Activo"),
        (6, 999, "Desactivado"),
        (7, 999, "Desactivado"),
        (8, -1, "Activo"),
    ]


def test_outbox_and_withheld_messages(tables, state):
    banner_df = state.spark.createDataFrame(
        build_arrow_table("mail_assets", [("banner.png", b"\x89PNG")])
    )
    outbox_df = plan(tables, state, templates=TEMPLATES, banner=banner_df)
    bodies = {(row.kind, row.entity_id): row.body_html for row in outbox_df.collect()}
    assert sorted(bodies) == DUE_MESSAGES
    assert (
        bodies["user", 2] == "p{width:100%} U02|90|Inactivo|14/07/2025|M10|bannerimage"
    )
    assert (
        bodies["user", 7] == "p{width:100%} U07|999|Desactivado|14/07/2025||bannerimage"
    )
    assert bodies["manager", 30].startswith("Jefatura 30|1|")
    assert bodies["manager", 10] == (
        "M10|3|<tr><td>2</td><td>U02</td><td>90</td><td>Inactivo</td></tr>"
        "<tr><td>3</td><td>U03</td><td>119</td><td>Inactivo</td></tr>"
        "<tr><td>0</td><td>Ñu <b>&</td><td>180</td><td>Desactivado</td></tr>"
    )
    assert collect_tuples(state.withheld(RUN_DATE), "kind", "entity_id", "route") == [
        ("manager", 20, "skipped"),
        ("manager", 99, "unroutable"),
        ("user", 3, "skipped"),
        ("user", 11, "unroutable"),
    ]
    assert collect_tuples(state.banner(RUN_DATE).read()) == collect_tuples(banner_df)
    assert collect_new_ledger_entries(state) == []


def test_policy_sets_thresholds_deadline_and_sender(spark, office):
    policy = Policy(date(2025, 7, 1), 181, 500, grace_days=3, sender="otro@example.com")
    notices_df = notification_run(spark, office, policy).filter(
        "kind = 'user' AND entity_id <= 6"
    )
    assert collect_tuples(notices_df, "sender", "body_html", "asset_cid") == [
        (
            "otro@example.com",
            "p{width:100%} U06|999|Desactivado|04/07/2025|M20|bannerimage",
            None,
        ),
        (
            "otro@example.com",
            "p{width:100%} Ñu <b>&|181|Inactivo|04/07/2025|M10|bannerimage",
            None,
        ),
    ]


def test_next_run_contains_only_failures_and_newly_idle_accounts(tables, state):
    first_outbox_df = plan(tables, state)
    failed = [("manager", 30), ("user", 6)]
    commit(state, *build_receipts_with_failures(*failed))
    entries = collect_new_ledger_entries(state)
    assert len(entries) == 11
    assert entries.count(("user", "shared@example.com")) == 2
    assert entries.count(("manager", "m40@example.com")) == 2

    second_outbox_df = plan(tables, state, NEXT_DAY)
    assert collect_tuples(second_outbox_df, "kind", "entity_id") == sorted(
        failed + NEWLY_IDLE
    )
    assert first_outbox_df.join(second_outbox_df, "message_id").isEmpty()


def test_addresses_with_pending_messages_are_put_on_hold(tables, state):
    plan(tables, state)
    assert (
        collect_tuples(plan(tables, state, NEXT_DAY), "kind", "entity_id") == NEWLY_IDLE
    )
    held_df = state.withheld(NEXT_DAY.run_date).filter("route = 'held'")
    assert collect_tuples(held_df, "kind", "entity_id") == DUE_MESSAGES


@pytest.mark.parametrize(("hold_days", "retried"), [(1, []), (0, DUE_MESSAGES)])
def test_pending_messages_are_retried_after_hold_expires(
    tables, state, hold_days, retried
):
    plan(tables, state)
    second_outbox_df = plan(tables, state, replace(NEXT_DAY, hold_days=hold_days))
    assert collect_tuples(second_outbox_df, "kind", "entity_id") == sorted(
        retried + NEWLY_IDLE
    )


def test_receipts_can_be_committed_in_arbitrary_batches(tables, state):
    plan(tables, state)
    commit(
        state, receipt(1, "user", 2, True), receipt(2, "user", 4, False, 12, "later")
    )
    commit(
        state, receipt(3, "user", 2, False), receipt(4, "user", 4, False, 11, "earlier")
    )
    outcomes_df = commit(
        state, receipt(1, "user", 2, True), receipt(5, "user", 3, True)
    )
    resolved_df = outcomes_df.filter("outcome <> 'pending'")
    assert collect_tuples(resolved_df, "entity_id", "outcome", "error_text") == [
        (2, "sent", None),
        (4, "failed", "later"),
    ]
    assert collect_new_ledger_entries(state) == [("user", "u02@example.com")]


def test_ledger_is_created_lazily_on_first_entry(spark, tables, tmp_path):
    state = RunState(spark, str(tmp_path / "new" / "state"))
    assert plan(tables, state).count() == 15
    commit(state, receipt(1, "user", 2, False))
    assert not Path(state.folder, "ledgers").exists()
    commit(state, receipt(2, "user", 2, True))
    assert [path.name for path in Path(state.folder, "ledgers").iterdir()] == ["user"]


def test_completed_outbox_is_reused_on_rerun(spark, tables, state):
    original_rows = collect_tuples(plan(tables, state, templates=TEMPLATES))
    commit(state, *build_receipts_with_failures())
    assert (
        collect_tuples(plan(tables, RunState(spark, state.folder), templates=TEMPLATES))
        == original_rows
    )


def test_outbox_without_success_marker_is_ignored(tables, state):
    plan(tables, state, kinds=["manager"])
    (marker,) = Path(state.folder).glob("runs/*/outbox/*/_SUCCESS")
    marker.unlink()
    with pytest.raises(FileNotFoundError):
        commit(state, *build_receipts_with_failures())
    assert collect_tuples(plan(tables, state), "kind", "entity_id") == DUE_MESSAGES


@pytest.mark.parametrize("table", ["journal", "ledgers/manager", "outcomes"])
def test_interrupted_commit_can_be_retried(tables, state, table):
    plan(tables, state)
    with crash_before_write(table), pytest.raises(SimulatedCrash):
        commit(state, *build_receipts_with_failures())
    assert (
        collect_tuples(plan(tables, state, NEXT_DAY), "kind", "entity_id") == NEWLY_IDLE
    )
    commit(state, *build_receipts_with_failures())
    assert len(collect_new_ledger_entries(state)) == len(DUE_MESSAGES)


def test_repeated_commit_does_not_undo_ledger_overwrite(tables, state):
    plan(tables, state, kinds=["user"])
    commit(state, *build_receipts_with_failures())
    state.ledger("user").replace(state.ledger("user").read().limit(0))
    commit(state, *build_receipts_with_failures())
    assert collect_new_ledger_entries(state) == []


def test_paginated_digest_is_committed_as_one_message(tables, state):
    outbox_df = plan(
        tables, state, replace(DEFAULT_POLICY, page_size=2), templates=TEMPLATES
    )
    pages_df = outbox_df.filter("kind = 'manager' AND entity_id = 10")
    assert collect_tuples(
        pages_df, "page_no", "n_pages", regexp_count("body_html", lit("<tr>"))
    ) == [
        (1, 2, 2),
        (2, 2, 1),
    ]
    commit(state, receipt(1, "manager", 10, True))
    assert collect_new_ledger_entries(state) == [("manager", "m10@example.com")]


@pytest.mark.parametrize(
    "job",
    [
        notification_run,
        runs.manager_digest_run,
        messages.escaped_messages,
        messages.mime_messages,
    ],
)
def test_large_team_digest_is_paginated_only_when_page_size_is_set(
    spark, tmp_path, job
):
    team = [(n * 50, n, None, None, None, 10) for n in range(5000)]
    data_dir = write_tables(tmp_path, **OFFICE_TABLES | {"users_raw": team})
    (digest,) = job(spark, data_dir).collect()
    if job is messages.mime_messages:
        *_, html_part = email.message_from_string(digest.eml).walk()
        body = html_part.get_payload(decode=True).decode()
    else:
        body = digest.body_html
    row_template = "<tr><td>{}</td><td></td><td>999</td><td>Desactivado</td></tr>"
    assert body == "M10|5000|" + "".join(map(row_template.format, range(5000)))
    pages_df = job(spark, data_dir, replace(DEFAULT_POLICY, page_size=3000))
    assert collect_tuples(pages_df, "page_no", "n_pages") == [(1, 2), (2, 2)]


def test_large_banner_round_trips_through_storage_and_mime_encoding(spark, tmp_path):
    image = random.Random(0).randbytes(5 << 20)
    tables = {
        "users_raw": [(1, 1, "Ana", "a@example.com")],
        "mail_assets": [("banner.png", image)],
    }
    data_dir = write_tables(tmp_path, **OFFICE_TABLES | tables)
    state = RunState(spark, f"{tmp_path}/state")
    outbox_df = notification_run(spark, data_dir, state_dir=state.folder)
    assert collect_tuples(outbox_df, "asset_cid") == [("bannerimage",)]
    for emails_df in (
        pack_run(state, RUN_DATE),
        messages.mime_messages(spark, data_dir),
    ):
        *_, image_part = email.message_from_string(emails_df.first().eml).walk()
        assert image_part.get_payload(decode=True) == image


@pytest.mark.parametrize("order", [1, -1])
def test_separate_notice_and_digest_runs_match_combined_run(spark, tmp_path, order):
    receipts = build_receipts_with_failures(("manager", 30), ("user", 6))
    data_dir = write_tables(tmp_path, **OFFICE_TABLES, receipts=receipts)
    split_state, combined_state = (
        RunState(spark, f"{tmp_path}/{name}") for name in ("apart", "together")
    )
    steps = [
        ("user", runs.user_notice_run, "id_usuario"),
        ("manager", runs.manager_digest_run, "id_jefatura"),
    ]
    for kind, job, key in [*steps[::order], steps[0]]:
        outcomes = collect_tuples(
            job(spark, data_dir, state_dir=split_state.folder), key, "outcome"
        )
        assert outcomes == [
            (n, "failed" if n in (6, 30) else "sent")
            for k, n in DUE_MESSAGES
            if k == kind
        ]
    changes_df = runs.commit_run(spark, data_dir, state_dir=combined_state.folder)
    assert collect_tuples(split_state.ledgers()) == collect_tuples(
        combined_state.ledgers()
    )
    assert collect_tuples(split_state.withheld(RUN_DATE)) == collect_tuples(
        combined_state.withheld(RUN_DATE)
    )
    assert {("user", None, 1, 1), ("manager", "m40@example.com", 0, 2)} < set(
        collect_tuples(changes_df)
    )


def test_step_order_affects_only_step_numbers(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **OFFICE_TABLES,
        receipts=build_receipts_with_failures(("manager", 50), ("user", 6)),
    )
    outcomes_df = runs.notices_then_digests(spark, data_dir, steps=["manager", "user"])
    subset_df = outcomes_df.filter("entity_id IN (6, 12, 50)")
    actual = collect_tuples(subset_df, "step_no", "entity_id", "outcome", "n_entries")
    assert actual == [(1, 50, "failed", 1), (2, 6, "failed", 0), (2, 12, "sent", 2)]


def test_stored_plan_with_incompatible_format_is_rejected(tables, state):
    plan(tables, state, kinds=["user"])
    plan(tables, state, templates=TEMPLATES, kinds=["manager"])
    with pytest.raises(
        InputError, match="user messages of 2025-06-30 are planned as envelopes"
    ):
        plan(tables, state, templates=TEMPLATES)
    paginated_policy = replace(DEFAULT_POLICY, page_size=2)
    with pytest.raises(InputError, match="planned as whole, not as pages2"):
        plan(tables, state, paginated_policy, templates=TEMPLATES, kinds=["manager"])
    assert collect_tuples(plan(tables, state), "kind", "entity_id") == DUE_MESSAGES


def test_commit_retry_after_compaction_adds_no_duplicates(tables, state):
    plan(tables, state)
    with crash_before_write("outcomes"), pytest.raises(SimulatedCrash):
        commit(state, *build_receipts_with_failures())
    compact_ledgers(state.spark, tables.folder, state.folder)
    compacted = collect_tuples(state.ledgers())
    assert collect_tuples(
        commit(state, *build_receipts_with_failures()).select("outcome").distinct()
    ) == [("sent",)]
    assert collect_tuples(state.ledgers()) == compacted


def test_resumed_run_reports_when_each_message_was_recorded(spark, tmp_path):
    attempts = [
        (2, True, 13),
        (2, True, 15),
        (4, False, 9),
        (4, True, 14),
        (6, False, 9),
    ]
    receipts = [receipt(n, "user", *attempt) for n, attempt in enumerate(attempts)]
    resumed_df = runs.resume_stopped_run(
        spark, write_tables(tmp_path, **OFFICE_TABLES, receipts=receipts)
    )
    assert collect_tuples(resumed_df, "kind", "entity_id") == DUE_MESSAGES
    actual = collect_tuples(
        resumed_df.filter("entity_id IN (2, 4, 6)"),
        "entity_id",
        "recorded",
        "n_entries",
    )
    assert actual == [(2, "before_stop", 1), (4, "after_restart", 1), (6, "never", 0)]


def test_supports_string_ids_and_date_typed_logins(spark, tables, state):
    users_df = spark.createDataFrame(
        [(1, "A-1", "Ana", "a@example.com", date(2025, 4, 1), 10)],
        "`SRC_POS` LONG, ` Id_Usuario` STRING, nombre STRING, correo STRING, "
        "ultimo_login DATE, id_jefatura INT",
    )
    outbox_df = plan_run(
        users_df, tables.managers(), state, DEFAULT_POLICY, templates=TEMPLATES
    )
    assert collect_tuples(outbox_df, "kind", "entity_id") == [
        ("manager", "10"),
        ("user", "A-1"),
    ]
    commit(state, (1, RUN_DATE, "manager", 10, None, True, None, datetime(2025, 6, 30)))
    assert collect_new_ledger_entries(state) == [("manager", "m10@example.com")]


def test_invalid_input_is_rejected_before_any_write(spark, tables, tmp_path):
    state = RunState(spark, str(tmp_path / "state"))
    users_df = tables.users()
    managers_df = tables.managers()
    with pytest.raises(InputError, match="missing columns: nombre"):
        plan_run(users_df.drop("nombre"), managers_df, state, DEFAULT_POLICY)
    with pytest.raises(InputError, match="colliding columns: correo"):
        plan_run(
            users_df, managers_df.withColumn("Correo ", lit("")), state, DEFAULT_POLICY
        )
    missing_template_dir = write_tables(
        tmp_path / "data", **OFFICE_TABLES | {"mail_templates": [("user", "")]}
    )
    with pytest.raises(InputError, match="template"):
        notification_run(spark, missing_template_dir, state_dir=state.folder)
    assert not Path(state.folder).exists()


def test_missing_ledger_reads_as_empty_and_corrupt_ledger_raises(spark, tmp_path):
    data_dir = write_tables(tmp_path, **OFFICE_TABLES)
    for name in ("user_ledger", "manager_ledger", "mail_assets"):
        (tmp_path / f"{name}.parquet").unlink()
    assert notification_run(spark, data_dir).count() == 15
    (tmp_path / "user_ledger.parquet").write_text("damaged on purpose")
    with pytest.raises(Exception, match="user_ledger.parquet"):
        notification_run(spark, data_dir)
