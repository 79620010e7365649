"""End-to-end CLI tests, from workbooks and CSV ledgers to emails and ledger export."""

import email
import email.policy
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from idlewatch.catalog import all_jobs
from idlewatch.cli import main
from idlewatch.sources.ledgers import scan_ledger
from tests.builders import build_office_workbooks
from tests.helpers import collect_tuples


@pytest.fixture
def run(spark, capsys):
    def run_cli(command_line: str) -> list[str]:
        main(command_line.split())
        return capsys.readouterr().out.splitlines()

    return run_cli


@pytest.fixture
def rosters(tmp_path) -> str:
    for name, content in zip(("users", "managers"), build_office_workbooks()):
        (tmp_path / f"{name}.xlsx").write_bytes(content)
    return f"--users {tmp_path}/users.xlsx --managers {tmp_path}/managers.xlsx"


def test_end_to_end_workflow(spark, run, rosters, tmp_path):
    state_args = f"--state-dir {tmp_path}/state"
    (tmp_path / "told.csv").write_text("correo\n\nu03@example.com\n")
    (tmp_path / "logo.png").write_bytes(b"\x89PNG")
    for _ in range(2):
        import_output = run(f"import-ledger user {tmp_path}/told.csv {state_args}")
        assert import_output == ["1 entries in the user ledger"]

    run_args = f"{state_args} --run-date 2025-06-30"
    assert run(f"plan {rosters} {run_args} --banner {tmp_path}/logo.png --page-size 2")[
        :-1
    ] == [
        "manager pending: 5",
        "manager unroutable: 1",
        "user pending: 9",
        "user skipped: 1",
        "user unroutable: 1",
    ]

    summary, location = run(f"pack {run_args}")
    assert summary == "15 packed, 0 with an unsafe address"
    messages = pq.read_table(location.removeprefix("mails: file:")).to_pylist()
    (last_page,) = [message for message in messages if message["page_no"] == 2]
    parsed = email.message_from_string(last_page["eml"], policy=email.policy.default)
    body, image = [
        part.get_content() for part in parsed.walk() if not part.is_multipart()
    ]
    assert parsed["To"] == "m10@example.com" and image == b"\x89PNG"
    assert "<td>Ñu &lt;b&gt;&amp;</td>" in body and "U02" not in body

    attempt = {
        "run_date": "2025-06-30",
        "kind": "user",
        "attempted_at": "2025-06-30T10:00:00",
    }
    receipts = [
        attempt | {"receipt_id": n, "entity_id": n, "ok": n == 2} for n in (2, 4)
    ]
    (tmp_path / "receipts.jsonl").write_text("\n".join(map(json.dumps, receipts)))
    counts = run(f"commit {run_args} --receipts {tmp_path}/receipts.jsonl")
    assert {"user sent: 1", "user failed: 1", "user pending: 7"} < set(counts)
    assert run(f"status {state_args}") == ["run of 2025-06-30", *counts]

    run(f"export-ledger user {tmp_path}/exported {state_args}")
    exported_df = scan_ledger(spark, f"{tmp_path}/exported", "user", "csv")
    assert collect_tuples(exported_df, "correo") == [
        ("u02@example.com",),
        ("u03@example.com",),
    ]


def test_jobs_command_lists_all_jobs_with_descriptions(run):
    lines = run("jobs")
    assert [line.partition(": ")[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_readme_documents_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"| `{name}` |" not in readme] == []


def test_job_command_applies_policy_options(run, office, tmp_path):
    policy_args = "--run-date 2025-06-30 --inactive-days 181 --deactivated-days 200"
    output = run(
        f"job unnotified_users --data-dir {office} {policy_args} --result {tmp_path}/result"
    )
    assert output == [f"2 rows in {tmp_path}/result"]


@pytest.mark.parametrize(
    ("command_line", "message"),
    [
        ("job no_such_job --data-dir {folder}", "there is no job"),
        (
            "job account_status --data-dir {folder} --model-dir x",
            "takes no --model-dir",
        ),
        ("plan {rosters} --state-dir {folder} --inactive-days 200", "thresholds"),
        (
            "plan {rosters} --state-dir {folder} --max-unreadable-share 0.05",
            "1 of 18 sheet rows",
        ),
        (
            "plan --users {folder}/a.xlsx --managers {folder}/b.xlsx --state-dir {folder}",
            "a.xlsx",
        ),
        ("pack --state-dir {folder} --run-date 2025-06-30", "no finished write"),
        (
            "import-ledger user {folder}/absent.csv --state-dir {folder}",
            "no ledger entries",
        ),
    ],
)
def test_invalid_input_exits_with_error(
    run, rosters, capsys, tmp_path, command_line, message
):
    with pytest.raises(SystemExit) as exc_info:
        run(command_line.format(rosters=rosters, folder=tmp_path / "state"))
    assert exc_info.value.code == 2 and message in capsys.readouterr().err
    assert not (tmp_path / "state").exists()
