"""Test runs and reports on the small synthetic office dataset against hand-computed results."""

from datetime import date, datetime

import pytest

from idlewatch.models import forecast
from idlewatch.plans import (
    accounts,
    activity,
    delivery,
    messages,
    organisation,
    quality,
    reports,
    runs,
    sites,
)
from tests.builders import BOM, OFFICE_TABLES, RUN_DATE, receipt, write_tables
from tests.helpers import collect_tuples

APRIL = date(2025, 4, 30)
MAY = date(2025, 5, 31)
NOON = datetime(2025, 6, 30, 12)
RECEIPTS = [
    receipt(1, "user", 2, False, 11, "busy"),
    receipt(2, "user", 2, True),
    receipt(3, "user", 4, False, 11, "full"),
    receipt(4, "user", 4, False, 10, "busy"),
    receipt(5, "user", 12, True),
    receipt(6, "user", 13, False),
    receipt(7, "user", 6, None),
    receipt(8, "manager", 10, False),
    receipt(9, "manager", 40, False),
    receipt(10, "user", 3, True),
    receipt(11, "user", 7, True, run_date=MAY),
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the office dataset, with optional table overrides."""
    defaults = OFFICE_TABLES | {"receipts": RECEIPTS}
    return lambda job, **overrides: job(
        spark, write_tables(tmp_path, **(defaults | overrides))
    )


def build_duplicated_receipts(*attempts) -> list[tuple]:
    """Build two identical user notice receipts for each (entity_id, recipient, ok) tuple."""
    return [
        (n, RUN_DATE, "user", *attempt, None, NOON)
        for n, attempt in enumerate(attempts)
    ] * 2


def test_roster_deduplication_keeps_first_row_and_groups_null_ids(run):
    duplicates_df = run(accounts.clean_roster).filter("n_rows > 1")
    assert collect_tuples(
        duplicates_df, "id_usuario", "src_pos", "correo", "n_rows"
    ) == [
        (None, 17, "n1@example.com", 2),
        (1, 1, "u01@example.com", 2),
        (2, 2, "u02@example.com", 2),
    ]


def test_duplicate_manager_rows_do_not_fill_missing_values(run):
    managers = [
        (2, 7, "Later", "m@example.com"),
        (1, 7, None, "\xa0"),
        (3, None, "Nobody"),
    ]
    assert collect_tuples(run(accounts.manager_dimension, managers_raw=managers)) == [
        (7, None, "")
    ]


def test_idle_candidates_start_at_90_full_days_with_manager_optional(run):
    candidates_df = run(accounts.idle_candidates).filter("id_usuario between 1 and 10")
    assert collect_tuples(
        candidates_df, "id_usuario", "dias_inactivo", "estado", "nombre_jefatura"
    ) == [
        (2, 90, "Inactivo", "M10"),
        (3, 119, "Inactivo", "M10"),
        (4, 120, "Desactivado", "M20"),
        (6, 999, "Desactivado", "M20"),
        (7, 999, "Desactivado", None),
        (9, 180, "Desactivado", None),
        (10, 180, "Desactivado", None),
    ]


def test_outcome_precedence_is_skipped_then_sent_then_failed(run):
    report = collect_tuples(
        run(runs.outcome_report), "outcome", "kind", "entity_id", "error_text"
    )
    assert [n for outcome, _, n, _ in report if outcome == "pending"] == [
        30,
        50,
        0,
        6,
        7,
        9,
        10,
    ]
    assert [row for row in report if row[0] != "pending"] == [
        ("failed", "manager", 10, None),
        ("failed", "manager", 40, None),
        ("failed", "user", 4, "full"),
        ("failed", "user", 13, None),
        ("sent", "user", 2, None),
        ("sent", "user", 12, None),
        ("skipped", "manager", 20, None),
        ("skipped", "user", 3, None),
        ("unroutable", "manager", 99, None),
        ("unroutable", "user", 11, None),
    ]


def test_failure_is_not_retried_when_shared_address_is_notified_or_pending(run):
    assert collect_tuples(
        run(runs.incremental_rerun), "kind", "entity_id", "is_retry", "n_usuarios"
    ) == [
        ("manager", 10, True, 5),
        ("user", 1, False, None),
        ("user", 4, True, None),
        ("user", 5, False, None),
    ]


def test_first_run_skips_no_recipients_and_updates_ledger(run):
    rows = collect_tuples(run(runs.first_run), "entity_id", "in_ledger", "asset_cid")
    assert len(rows) == 15 and {cid for *_, cid in rows} == {None}
    assert [n for n, in_ledger, _ in rows if in_ledger] == [2, 3, 12, 13]


def test_digest_pages_are_nonempty_and_only_last_is_partial(run):
    users = [(-n, n, "U", None, None, 10 if n <= 50 else 20) for n in range(101)]
    pages = collect_tuples(run(messages.paged_digests, users_raw=users))
    expected = [(10, 1, 2, 51, 50), (10, 2, 2, 51, 1), (20, 1, 1, 50, 50)]
    assert [page[:5] for page in pages] == expected
    assert (
        pages[1][5] == "<tr><td>0</td><td>U</td><td>999</td><td>Desactivado</td></tr>"
    )


def test_ledger_import_preserves_line_numbers_and_raw_values(run):
    contents = [
        f'{BOM}\r\n"correo"\r\n \t\n A@x \n"b""c"\n""\n A@x ',
        "d@x\n",
        "correo",
        "",
    ]
    files = [(f"{n}.csv", f"site{n}", "user", text) for n, text in enumerate(contents)]
    entries = collect_tuples(
        run(sites.import_ledger_files, ledger_files=files), "line_no", "correo"
    )
    assert entries == [(4, " A@x "), (5, 'b"c'), (7, " A@x ")]


def test_quality_is_evaluated_as_of_export_date(run):
    may_rows = [
        (1, "a@x", "01/03/2025"),
        (2, " ", None),
        (2, "b@x", "30/05/2025"),
        (3, None, "nunca"),
    ]
    history = [(pos, MAY, n, "U", *rest) for pos, (n, *rest) in enumerate(may_rows)]
    history += [(9, APRIL, 1, "U", "a@x", "01/03/2025")]
    assert collect_tuples(
        run(quality.export_quality_report, roster_history=history)
    ) == [
        (APRIL, 1, 1, 0, 0, 0, 0, None),
        (MAY, 4, 3, 2, 1, 1, 3, pytest.approx(2 / 3)),
    ]


def test_dropped_duplicate_with_recent_login_is_flagged_as_conflict(run):
    assert collect_tuples(run(quality.duplicate_account_conflicts)) == [
        (1, 2, 2, 1, "Activo", "Activo", False),
        (2, 2, 2, 2, "Inactivo", "Activo", True),
    ]


def test_account_is_unreported_only_if_notice_and_digest_are_blocked(run):
    unreported_df = run(
        quality.unreported_candidates,
        user_ledger=[(f"u{n:02}@example.com",) for n in (3, 4, 9, 10)],
        manager_ledger=[("m20@example.com",), ("m40@example.com",)],
    )
    assert collect_tuples(
        unreported_df, "id_usuario", "notice_block", "digest_block"
    ) == [
        (4, "skipped", "skipped"),
        (9, "skipped", "no_manager"),
        (10, "skipped", "unknown_manager"),
        (11, "unroutable", "skipped"),
    ]


def test_flags_receipts_with_missing_message_or_recipient_mismatch(run):
    recipients = {
        2: "u02@example.com",
        3: "u03@example.com",
        4: "U04@example.com",
        6: None,
    }
    receipts = build_duplicated_receipts(
        *[(n, recipient, True) for n, recipient in recipients.items()]
    )
    unmatched_df = run(delivery.stray_receipts, receipts=receipts)
    assert collect_tuples(
        unmatched_df, "entity_id", "problem", "planned_recipient"
    ) == [
        (3, "no_message", None),
        (4, "other_recipient", "u04@example.com"),
        (6, "other_recipient", "u06@example.com"),
    ]


def test_host_failure_rate_excludes_pending_messages(run):
    attempts = [
        (1, "a@x", False),
        (1, "a@x", True),
        (2, "b@y@X ", False),
        (3, "c@x", None),
    ]
    host_stats_df = run(
        delivery.delivery_by_host,
        receipts=build_duplicated_receipts(*attempts, (4, "nobody", None)),
    )
    assert collect_tuples(host_stats_df) == [
        (RUN_DATE, None, 1, 0, 0, 1, 1, None),
        (RUN_DATE, "x", 3, 1, 1, 1, 4, 0.5),
    ]


def test_mean_days_idle_excludes_unknown_logins(run):
    summary_df = run(reports.status_summary).filter("grain != 'area_estado'")
    totals = (None, None, 15, 2, pytest.approx(1587 / 13), 180)
    assert collect_tuples(summary_df) == [
        ("area", *totals),
        ("estado", None, "Activo", 4, 0, 44.5, 89),
        ("estado", None, "Desactivado", 9, 2, pytest.approx(1200 / 7), 180),
        ("estado", None, "Inactivo", 2, 0, 104.5, 119),
        ("total", *totals),
    ]


def test_managers_with_tied_idle_counts_share_rank(run):
    assert collect_tuples(
        run(reports.manager_idle_ranking).drop("nombre_jefatura", "idle_share")
    ) == [
        (10, 7, 3, 1, 0, 180),
        (20, 2, 2, 2, 4, 120),
        (30, 1, 1, 4, None, None),
        (40, 2, 2, 2, 11, 180),
        (50, 1, 1, 4, 13, 180),
        (99, 1, 1, 4, 10, 180),
    ]


def test_thresholds_are_inclusive(run):
    assert collect_tuples(run(reports.threshold_sweep)) == [
        (30, 13, 11, 4),
        (60, 13, 11, 4),
        (90, 11, 9, 4),
        (120, 9, 8, 4),
        (180, 8, 7, 4),
        (365, 2, 2, 1),
    ]


def test_refresh_only_advances_last_login_for_existing_accounts(run):
    june = datetime(2025, 6, 20)
    january = datetime(2025, 1, 1)
    events = [
        (2, june),
        (3, january),
        (6, january),
        (7, None),
        (None, NOON),
        (77, june),
    ]
    refreshed_df = run(
        activity.refresh_last_login,
        logins=[(n, *e, NOON) for n, e in enumerate(events)],
    )
    assert refreshed_df.count() == 15
    assert collect_tuples(
        refreshed_df.filter("updated"), "id_usuario", "old_estado", "dias_inactivo"
    ) == [
        (2, "Inactivo", 10),
        (6, "Desactivado", 180),
    ]


def test_daily_status_counts_use_inclusive_midnight_cutoff(run):
    logins = [(n, n, datetime(2025, 1, 1, 0, 0, n), NOON) for n in (0, 1)]
    daily_counts = collect_tuples(run(activity.daily_status_counts, logins=logins))
    assert [row[1:] for row in daily_counts] == [
        (1, 0, 0),
        *[(2, 0, 0)] * 89,
        (1, 1, 0),
        *[(0, 2, 0)] * 29,
        (0, 1, 1),
        *[(0, 0, 2)] * 60,
    ]


def test_management_chain_reaching_cycle_has_no_root(run):
    manager_by_user = {10: 10, 20: 10, 30: 40, 40: 30, 50: 40, 60: 99}
    users = [
        (n, n, "M", None, None, manager_id) for n, manager_id in manager_by_user.items()
    ]
    assert collect_tuples(run(organisation.management_chain, users_raw=users)) == [
        (10, None, 10, 0, False),
        (20, 10, 10, 1, False),
        *[(n, manager_by_user[n], None, None, True) for n in (30, 40, 50)],
        (60, None, 60, 0, False),
    ]


def test_forecast_applies_observed_status_transitions(run):
    # Both accounts are active in April; account 2 becomes inactive in May.
    logins = {1: "20/04/2025", 2: "20/02/2025"}
    snapshot_rows = [
        (day, n, "U", None, login)
        for day in (APRIL, MAY)
        for n, login in logins.items()
    ]
    history = [(pos, *row) for pos, row in enumerate(snapshot_rows)]
    second_step_df = run(forecast.status_forecast, roster_history=history).filter(
        "step_no = 2"
    )
    expected = {"Activo": 0.75, "Inactivo": 4.25, "Desactivado": 9, "Ausente": 0}
    assert dict(
        collect_tuples(second_step_df, "estado", "expected_accounts")
    ) == pytest.approx(expected)
