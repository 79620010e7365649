"""Tests that streaming jobs produce the same tables regardless of arrival order or crashes."""

import random
import re
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from idlewatch.plans.ledgers import compact_ledgers
from idlewatch.policy import DEFAULT_POLICY
from idlewatch.runs import commit_receipts
from idlewatch.sources.state import RunState
from idlewatch.sources.stored import StoredTable
from idlewatch.sources.tables import Tables
from idlewatch.streaming import receipts, rosters, signins
from idlewatch.streaming.feeds import read_feed
from tests.builders import (
    OFFICE_TABLES,
    RUN_DATE,
    build_arrow_table,
    build_office_workbooks,
    receipt,
    generate_dirty_tables,
    write_tables,
)
from tests.helpers import (
    assert_job_matches_sql,
    settings,
    crash_before_write,
    collect_tuples,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


def append_table_file(folder: Path, table_name: str, rows) -> None:
    """Append a Parquet file to a table, first replacing a single-file table with an empty directory."""
    table_path = folder / f"{table_name}.parquet"
    if table_path.is_file():
        table_path.unlink()
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(table_name, rows),
        table_path / f"{len(list(table_path.iterdir()))}.parquet",
    )


@pytest.mark.parametrize(
    ("job", "feeds", "last_write"),
    [
        (rosters.stream_roster_notices, ["users_raw"], "notices"),
        (receipts.stream_receipts_to_ledger, ["receipts"], "ledgers/manager"),
        (receipts.stream_delivery_counts, ["receipts"], "hours"),
        (signins.stream_last_login, ["logins"], "accounts"),
        (signins.stream_idle_alerts, ["logins"], "alerts"),
        (signins.stream_notice_returns, ["receipts", "logins"], "returns"),
    ],
)
def test_stream_matches_sql_with_out_of_order_input_and_crashes(
    spark, tmp_path, job, feeds, last_write
):
    tables = generate_dirty_tables(seed=2)
    folder = tmp_path / "data"
    state_dir = tmp_path / "state"
    # Each batch also includes notice and digest receipts for a distinct team, so both ledgers grow.
    team_ids = range(600_000, 600_003)
    tables["users_raw"] += [
        (n, n, "Ana", f"u{n}@example.com", None, n) for n in team_ids
    ]
    tables["managers_raw"] += [(n, n, "Bea", f"m{n}@example.com") for n in team_ids]
    write_tables(folder, **tables)

    def append_batch(batch_index):
        for name in feeds:
            rows = random.Random(0).sample(tables[name], len(tables[name]))
            team_id = team_ids[batch_index]
            team_receipts = [
                receipt(team_id, "user", team_id, True),
                receipt(-team_id, "manager", team_id, True),
            ]
            append_table_file(
                folder,
                name,
                rows[batch_index::3] + (team_receipts if name == "receipts" else []),
            )

    append_batch(0)
    assert_job_matches_sql(spark, job, folder, state_dir=str(state_dir))

    # Crash the second batch before its last write, then delete its commit to simulate a crash after it.
    append_batch(1)
    with crash_before_write(last_write), pytest.raises(StreamingQueryException):
        job(spark, str(folder), state_dir=str(state_dir))
    job(spark, str(folder), state_dir=str(state_dir))
    commit_files = list(state_dir.glob("**/progress/commits/*1*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()

    append_batch(2)
    assert assert_job_matches_sql(spark, job, folder, state_dir=str(state_dir)) > 0


def test_each_workbook_is_ingested_exactly_once(spark, tmp_path):
    users, managers = build_office_workbooks()
    folder = str(tmp_path)
    state_dir = str(tmp_path / "state")
    append_table_file(
        tmp_path,
        "workbook_files",
        [("a/u", "a", "user", users), ("b/u", "b", "user", b"")],
    )
    with crash_before_write("counts"), pytest.raises(StreamingQueryException):
        rosters.stream_workbook_inbox(spark, folder, state_dir=state_dir)
    append_table_file(tmp_path, "workbook_files", [("a/m", "a", "manager", managers)])
    assert collect_tuples(
        rosters.stream_workbook_inbox(spark, folder, state_dir=state_dir)
    ) == [
        ("a/u", "a", "ok", 18, 4, 2, 9),
        ("b/u", "b", "unreadable", None, None, None, None),
    ]
    inbox = rosters.WorkbookInbox(spark, DEFAULT_POLICY, state_dir)
    assert collect_tuples(inbox.rosters.read().groupBy("file_path").count()) == [
        ("a/m", 8),
        ("a/u", 18),
    ]
    assert collect_tuples(inbox.quarantine.read(), "file_path", "file_bytes") == [
        ("b/u", b"")
    ]


def test_ingests_workbook_files_from_site_folders(spark, tmp_path):
    users, _ = build_office_workbooks()
    for site in ("north", "south"):
        (tmp_path / "inbox" / site).mkdir(parents=True)
        (tmp_path / "inbox" / site / "cuentas.xlsx").write_bytes(users)
        counts = rosters.stream_workbook_inbox(
            spark, f"{tmp_path}/inbox", state_dir=str(tmp_path)
        )
    assert collect_tuples(counts, "site", "n_rows") == [("north", 18), ("south", 18)]


def test_empty_site_file_is_quarantined_exactly_once(spark, tmp_path):
    def ingest_workbook(site, content):
        (tmp_path / "inbox" / site).mkdir(parents=True)
        (tmp_path / "inbox" / site / "cuentas.xlsx").write_bytes(content)
        return rosters.stream_workbook_inbox(
            spark, f"{tmp_path}/inbox", state_dir=str(tmp_path)
        )

    assert collect_tuples(ingest_workbook("east", b""), "site", "verdict") == [
        ("east", "unreadable")
    ]
    with crash_before_write("quarantine", after=1), pytest.raises(
        StreamingQueryException
    ):
        ingest_workbook("north", b"")
    verdicts = collect_tuples(
        ingest_workbook("south", build_office_workbooks()[0]), "site", "verdict"
    )
    assert verdicts == [
        ("east", "unreadable"),
        ("north", "unreadable"),
        ("south", "ok"),
    ]
    quarantine = rosters.WorkbookInbox(spark, DEFAULT_POLICY, str(tmp_path)).quarantine
    assert collect_tuples(quarantine.read(), "site", "file_bytes") == [
        ("east", b""),
        ("north", b""),
    ]


def test_streamed_receipts_are_fully_committed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("idlewatch.streaming.feeds.BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr("idlewatch.sources.stored.MERGE_AFTER", 2)
    folder = write_tables(tmp_path, **OFFICE_TABLES)
    state = RunState(spark, f"{tmp_path}/state")
    for sent_id, failed_id in [(0, 6), (2, 4), (4, 2), (12, 13)]:
        attempts = [
            receipt(sent_id, "user", sent_id, True),
            receipt(-failed_id, "user", failed_id, False),
        ]
        append_table_file(tmp_path, "receipts", attempts)
    both_runs = receipts.retry_after_stream(spark, folder, state_dir=state.folder)
    second_run = collect_tuples(
        both_runs.filter("in_second_run"), "entity_id", "first_outcome"
    )
    assert second_run == [(1, None), (5, None), (6, "failed")]
    ledger = state.ledger("user")
    assert ledger.read().count() == 3 + 4 and len(ledger.folders()) == 2

    compact_ledgers(spark, folder, state.folder)
    compacted = collect_tuples(state.ledgers())
    commit_receipts(state, RUN_DATE, Tables(spark, folder).receipts())
    assert collect_tuples(state.ledgers()) == compacted


@pytest.mark.parametrize(
    ("job", "n_parts"),
    [(signins.stream_notice_returns, 2), (signins.stream_idle_alerts, 0)],
)
def test_small_late_batch_reads_only_affected_partitions(
    spark, tmp_path, monkeypatch, job, n_parts
):
    monkeypatch.setattr("idlewatch.streaming.feeds.BATCH_BYTES_PER_CORE", 1)
    folder = write_tables(tmp_path)
    state_dir = f"{tmp_path}/state"
    for year in range(2020, 2025):
        login_times = [
            datetime(year, 1, 1) + timedelta(days=day) for day in range(0, 240, 5)
        ]
        append_table_file(
            tmp_path, "logins", [(ts.toordinal(), 7, ts, ts) for ts in login_times]
        )
        append_table_file(
            tmp_path,
            "receipts",
            [receipt(year, "user", 7, True, run_date=date(year, 8, 20))],
        )
    initial_rows = collect_tuples(job(spark, folder, state_dir=state_dir))
    existing_files = {f"file://{path}" for path in Path(state_dir).rglob("*.parquet")}

    scanned_files = set()
    original_read = StoredTable._read

    def read_and_track_files(table, *args):
        df = original_read(table, *args)
        if not table.path.endswith(("calendar", "clock")):
            scanned_files.update(df.inputFiles())
        return df

    append_table_file(
        tmp_path, "logins", [(1, 7, datetime(2021, 8, 30), datetime(2024, 9, 1))]
    )
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "_read", read_and_track_files)
        for job_class in (signins.NoticeReturns, signins.IdleAlerts):
            patch.setattr(job_class, "result", lambda _: None)
        job(spark, folder, state_dir=state_dir)
    partitions = {
        re.search(r"part=\d+|$", path)[0] for path in scanned_files & existing_files
    }
    assert len(partitions) == n_parts and "" not in partitions
    assert_job_matches_sql(spark, job, folder, state_dir=state_dir)
    assert collect_tuples(job(spark, folder, state_dir=state_dir)) != initial_rows


def test_backlog_is_processed_in_micro_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("idlewatch.streaming.feeds.BATCH_BYTES_PER_CORE", 1)
    folder = tmp_path / "data"
    state_dir = tmp_path / "state"
    write_tables(folder)
    for batch_index in range(3):
        append_table_file(
            folder,
            "receipts",
            generate_dirty_tables(seed=2)["receipts"][batch_index::3],
        )
    assert_job_matches_sql(
        spark, receipts.stream_delivery_counts, folder, state_dir=str(state_dir)
    )
    assert len(list(state_dir.glob("**/progress/commits/[0-9]"))) == 3


def test_idle_time_triggers_alerts_and_late_login_retracts_them(spark, tmp_path):
    def day(offset):
        return datetime(2025, 1, 1) + timedelta(days=offset)

    def get_alerts_after(login):
        append_table_file(tmp_path, "logins", [login])
        alerts = signins.stream_idle_alerts(
            spark, str(tmp_path), state_dir=f"{tmp_path}/state"
        )
        return collect_tuples(alerts, "alert_at", "estado")

    assert get_alerts_after((1, 7, day(0), day(89))) == []
    assert get_alerts_after((2, None, None, day(90))) == [(day(90), "Inactivo")]
    expected_alerts = [(day(90), "Inactivo"), (day(120), "Desactivado")]
    assert get_alerts_after((3, 8, None, day(125))) == expected_alerts
    assert get_alerts_after((4, 7, day(90), day(100))) == []


def test_late_receipt_can_retract_notice_return(spark, tmp_path):
    def get_returns_after(receipt_id, day):
        sent_at = datetime(2025, 3, day)
        row = (receipt_id, date(2025, 3, 1), "user", 7, None, True, None, sent_at)
        append_table_file(tmp_path, "receipts", [row])
        returns = signins.stream_notice_returns(
            spark, str(tmp_path), state_dir=f"{tmp_path}/state"
        )
        return collect_tuples(returns, "returned_at")

    append_table_file(
        tmp_path, "logins", [(1, 7, datetime(2025, 3, 20), datetime(2025, 3, 20))]
    )
    assert get_returns_after(1, day=6) == [(datetime(2025, 3, 20),)]
    assert get_returns_after(2, day=5) == []


def test_long_running_query_processes_new_input(spark, tmp_path):
    (tmp_path / "logins.parquet").mkdir()
    job = signins.LastLogins(spark, DEFAULT_POLICY, f"{tmp_path}/state")
    query = job.start(
        read_feed(Tables(spark, str(tmp_path)), "logins"), every="200 milliseconds"
    )
    try:
        assert collect_tuples(job.result()) == []
        for month, status in ((1, "Desactivado"), (6, "Activo")):
            login = (month, 7, datetime(2025, month, 1), datetime(2025, month, 1))
            df = spark.createDataFrame(build_arrow_table("logins", [login]))
            df.write.mode("append").parquet(f"{tmp_path}/logins.parquet")
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_tuples(job.result(), "estado") == [(status,)]
    finally:
        query.stop()
