"""Tests for persisted job output and reruns against existing state."""

import email
import email.policy
from datetime import date

import pyarrow.parquet as pq
import pytest

from idlewatch.plans import history, ledgers, messages, quality, runs
from idlewatch.sources.state import RunState
from idlewatch.sources.stored import StoredTable
from idlewatch.sources.tables import Tables
from idlewatch.statements import get_job_sql
from tests.builders import generate_dirty_tables, write_tables
from tests.helpers import (
    SimulatedCrash,
    assert_matches_sql,
    sort_rows,
    settings,
    crash_before_write,
    collect_tuples,
)


def write_roster_exports(folder, *dates) -> str:
    rows = [
        row
        for row in generate_dirty_tables(seed=1)["roster_history"]
        if row[1] in dates
    ]
    return write_tables(folder, roster_history=rows)


EXPORT_DATES = sorted(
    {row[1] for row in generate_dirty_tables(seed=1)["roster_history"]}
)


def test_roster_upsert_handles_late_and_duplicate_exports(spark, untidy_data, tmp_path):
    state_dir = str(tmp_path / "state")
    for n, index in enumerate([2, 4, 0, 4, 3, 1]):
        folder = write_roster_exports(tmp_path / str(n), EXPORT_DATES[index])
        accounts = history.roster_upsert(spark, folder, state_dir=state_dir)
    assert_matches_sql(accounts, untidy_data, get_job_sql(history.roster_upsert))
    null_id_rows = Tables(spark, untidy_data).history().filter("id_usuario IS NULL")
    quarantined_rows = StoredTable(spark, f"{state_dir}/rows_without_id").read()
    assert collect_tuples(quarantined_rows, *null_id_rows.columns) == collect_tuples(
        null_id_rows
    )


@pytest.mark.parametrize("table", ["accounts", "merged_exports"])
def test_interrupted_upsert_preserves_accounts_and_can_be_retried(
    spark, untidy_data, tmp_path, table
):
    state_dir = str(tmp_path / "state")
    accounts = StoredTable(spark, f"{state_dir}/accounts")
    first_run = history.roster_upsert(
        spark, write_roster_exports(tmp_path, EXPORT_DATES[0]), state_dir=state_dir
    )
    with crash_before_write(table), pytest.raises(SimulatedCrash):
        history.roster_upsert(spark, untidy_data, state_dir=state_dir)
    assert first_run.join(accounts.read(), "id_usuario", "left_anti").isEmpty()
    history.roster_upsert(spark, untidy_data, state_dir=state_dir)
    with crash_before_write("accounts"):
        rerun = history.roster_upsert(spark, untidy_data, state_dir=state_dir)
    assert_matches_sql(rerun, untidy_data, get_job_sql(history.roster_upsert))


def test_export_with_only_null_ids_still_counts_as_latest(spark, tmp_path):
    rows = [(1, date(2025, 1, 31), 7), (2, date(2025, 2, 28), None)]
    folder = write_tables(tmp_path, roster_history=rows)
    assert collect_tuples(history.roster_upsert(spark, folder), "listed") == [(False,)]
    periods = history.account_status_history(spark, folder)
    assert collect_tuples(periods, "valid_to") == [(date(2025, 2, 28),)]


def test_status_history_updates_incrementally(spark, untidy_data, tmp_path):
    for n, index in enumerate([0, 1, 1, 2, 3, 4, 4]):
        folder = write_roster_exports(tmp_path / str(n), EXPORT_DATES[index])
        periods = history.account_status_history(
            spark, folder, state_dir=f"{tmp_path}/state"
        )
    assert_matches_sql(
        periods, untidy_data, get_job_sql(history.account_status_history)
    )


def test_ledger_repair_preserves_existing_entries_and_is_idempotent(
    spark, untidy_data, tmp_path
):
    missing_entries = ledgers.repair_ledgers(
        spark, untidy_data, state_dir=str(tmp_path)
    )
    existing_entries = Tables(spark, untidy_data).ledgers()
    expected = sort_rows(
        collect_tuples(existing_entries)
        + collect_tuples(missing_entries, "kind", "correo")
    )
    assert ledgers.repair_ledgers(spark, untidy_data, state_dir=str(tmp_path)).isEmpty()
    assert (
        collect_tuples(RunState(spark, str(tmp_path)).ledgers(), "kind", "correo")
        == expected
    )


def test_interrupted_compaction_leaves_each_ledger_intact(spark, untidy_data, tmp_path):
    state = RunState(spark, str(tmp_path))
    with crash_before_write("ledgers/manager", after=1), pytest.raises(SimulatedCrash):
        ledgers.compact_ledgers(spark, untidy_data, state.folder)
    original_ledger = Tables(spark, untidy_data).ledger("manager")
    assert collect_tuples(state.ledger("manager").read(), "correo") == collect_tuples(
        original_ledger, "correo"
    )
    ledgers.compact_ledgers(spark, untidy_data, state.folder)
    compacted = ledgers.compact_ledgers(spark, untidy_data)
    assert collect_tuples(state.ledgers(), "kind", "correo") == collect_tuples(
        compacted, "kind", "correo"
    )


def test_release_reactivated_is_idempotent(spark, sample_data, tmp_path):
    first_run = ledgers.release_reactivated(spark, sample_data, state_dir=str(tmp_path))
    rerun = ledgers.release_reactivated(spark, sample_data, state_dir=str(tmp_path))
    assert (
        collect_tuples(rerun)
        == collect_tuples(first_run.filter("n_after > 0"))
        != collect_tuples(first_run)
    )


def test_replay_writes_messages_partitioned_by_run_date_and_both_ledgers(
    spark, untidy_data, tmp_path
):
    sent = runs.replay_runs(spark, untidy_data, output_dir=str(tmp_path))
    assert (tmp_path / "messages" / f"run_date={EXPORT_DATES[0]}").is_dir()
    for kind in ("user", "manager"):
        ledger = spark.read.parquet(str(tmp_path / "ledgers" / f"kind={kind}"))
        assert collect_tuples(ledger) == collect_tuples(
            sent.filter(sent.kind == kind), "recipient"
        )


def test_quarantined_rows_are_unchanged(spark, untidy_data, tmp_path):
    problems = quality.quarantine_roster_rows(
        spark, untidy_data, output_dir=str(tmp_path)
    )
    flagged = Tables(spark, untidy_data).users().join(problems, "src_pos", "left_semi")
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("problems")
    ) == collect_tuples(flagged)


def test_fetches_report_by_manager_id(spark, office, tmp_path):
    messages.manager_report_attachments(spark, office, output_dir=str(tmp_path))
    assert messages.fetch_report(spark, str(tmp_path), 30) == (
        "id_usuario,nombre,correo,dias_inactivo,estado\n7,U07,u07@example.com,999,Desactivado\n"
    )
    assert messages.fetch_report(spark, str(tmp_path), 60) is None


def test_dispatch_files_are_in_sending_order(spark, sample_data, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        n_messages = messages.dispatch_order(
            spark, sample_data, output_dir=str(tmp_path)
        ).count()
    files = sorted((tmp_path / "dispatch").glob("*.parquet"))
    sequence_numbers = [
        seq for file in files for seq in pq.read_table(file)["seq"].to_pylist()
    ]
    assert len(files) > 1 and sequence_numbers == list(range(1, n_messages + 1))


@pytest.mark.parametrize("folder", ["untidy_data", "office"])
def test_mime_messages_match_planned_messages(spark, request, folder):
    folder = request.getfixturevalue(folder)
    planned = {
        (m.kind, m.entity_id): m for m in runs.notification_run(spark, folder).collect()
    }
    for row in messages.mime_messages(spark, folder).collect():
        message = planned.pop((row.kind, row.entity_id))
        assert row.packed == all(
            "!" <= character <= "~" for character in message.recipient
        )
        assert row.has_banner == (row.packed and message.asset_cid is not None)
        if not row.packed:
            assert row.eml is None
            continue
        parsed_email = email.message_from_string(row.eml, policy=email.policy.default)
        assert dict(parsed_email.raw_items())["To"] == message.recipient
        assert (parsed_email["From"], parsed_email["Subject"]) == (
            message.sender,
            message.subject,
        )
        contents = [
            part.get_content()
            for part in parsed_email.walk()
            if not part.is_multipart()
        ]
        assert contents == [message.body_html] + [bytes(range(256))] * row.has_banner
    assert not planned
