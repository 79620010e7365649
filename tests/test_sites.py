"""Test workbook ingestion, ledger files and per-site runs."""

import csv
import io
from collections import Counter

import pyarrow.parquet as pq
import pytest

from idlewatch.plans import sites
from idlewatch.sources import xlsx
from idlewatch.streaming.rosters import stream_workbook_inbox
from tests import plain_python
from tests.builders import (
    BOM,
    MANAGER_HEADERS,
    TEMPLATES,
    USER_HEADERS,
    RawCell,
    build_arrow_table,
    build_office_workbooks,
    workbook,
    write_tables,
)
from tests.helpers import sort_rows, collect_tuples


def read_rows(data_dir, table_name) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


@pytest.fixture(scope="module")
def sample_workbooks(sample_data):
    """Return (path, site, kind, verdict, missing columns, rows) for each sample workbook."""
    files = sorted(read_rows(sample_data, "workbook_files"))
    return [
        (*file[:3], *plain_python.read_workbook(file[3], file[2])) for file in files
    ]


@pytest.fixture(scope="module")
def sample_ledgers(sample_data):
    return {
        (site, kind): text
        for _, site, kind, text in read_rows(sample_data, "ledger_files")
    }


@pytest.fixture(scope="module")
def sample_messages(sample_data, sample_workbooks, sample_ledgers):
    templates = dict(read_rows(sample_data, "mail_templates"))
    kinds = ("user", "manager")
    rosters = {(wb[1], wb[2]): wb[5] for wb in sample_workbooks if wb[3] == "ok"}
    messages = []
    for site in {site for site, _ in rosters}:
        sheets = [rosters.get((site, kind)) for kind in kinds]
        ledgers = {
            k: plain_python.read_ledger(sample_ledgers.get((site, k), ""))
            for k in kinds
        }
        if None not in [*sheets, *ledgers.values()]:
            due_messages = plain_python.build_site_messages(*sheets, ledgers, templates)
            messages += [(site, *message) for message in due_messages]
    return messages


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        (" Ana\n<&>🌵", " Ana\n<&>🌵"),
        ("a_x000D_b_x005F_x000D_", "a\rb_x000D_"),
        ("", None),
        (7.0, "7"),
        (7.5, "7.5"),
        (RawCell("><v>1.2E+20</v>"), "120000000000000000000"),
        (RawCell("><v>9007199254740993</v>"), "9007199254740993"),
        (RawCell("><v>NaN</v>"), "NaN"),
        (RawCell('s="1"><v>45748</v>'), "2025-04-01 00:00:00"),
        (RawCell('s="2"><v>45748.999999</v>'), "2025-04-02 00:00:00"),
        (RawCell('s="1"><v>1</v>'), "1900-01-01 00:00:00"),
        (RawCell('s="1"><v>61</v>'), "1900-03-01 00:00:00"),
        (RawCell('s="1"><v>1E+30</v>'), "1E+30"),
        (RawCell('s="3"><v>45748.0</v>'), "45748"),
        (RawCell('s="1">'), None),
        (RawCell('t="e"><v>#N/A</v>'), None),
        (RawCell('t="b"><v>1</v>'), "1"),
        (RawCell('t="str"><f>A1</f><v>007</v>'), "007"),
        (RawCell('t="inlineStr"><is><r><t>A</t></r><r><t>na</t></r></is>'), "Ana"),
        (RawCell('t="s"><v>0</v>'), "山田"),
    ],
)
@pytest.mark.parametrize("streamed", [False, True])
def test_cells_are_parsed_as_strings(cell, text, streamed, monkeypatch):
    if streamed:
        monkeypatch.setattr(xlsx, "_LARGE_PART_BYTES", 0)
    phonetic_string_xml = "<si><t>山田</t><rPh><t>ヤマダ</t></rPh></si>"
    assert xlsx.read_first_sheet(workbook([cell], shared_xml=phonetic_string_xml)) == {
        1: {1: text}
    }


def test_parses_1904_date_system_and_cells_without_coordinates():
    content = workbook(
        sheet_xml='<row/><row><c/><c s="1"><v>1.5</v></c></row>', from_1904=True
    )
    assert xlsx.read_first_sheet(content) == {
        1: {},
        2: {1: None, 2: "1904-01-02 12:00:00"},
    }


def test_invalid_workbooks_are_classified_and_quarantined(spark, tmp_path):
    # The unreadable files are intentionally corrupt.
    cases = {
        b"": ("unreadable", None),
        b"id_usuario;nombre": ("unreadable", None),
        workbook(USER_HEADERS)[:-30]: ("unreadable", None),
        workbook(USER_HEADERS, [RawCell("><v>")]): ("unreadable", None),
        workbook(USER_HEADERS, [RawCell('t="s"><v>99</v>')]): ("unreadable", None),
        workbook(["nombre", "\xa0NOMBRE"]): ("duplicate_header", None),
        workbook(MANAGER_HEADERS): ("missing_column", "id_usuario,ultimo_login"),
        workbook(None, USER_HEADERS): (
            "missing_column",
            ",".join(sorted(USER_HEADERS)),
        ),
        workbook([" ", None, " ", *map(str.upper, USER_HEADERS)]): ("ok", None),
    }
    files = [(str(n), "site", "user", content) for n, content in enumerate(cases)]
    data_dir = write_tables(tmp_path, workbook_files=files)
    validation_df = sites.validate_workbooks(
        spark, data_dir, output_dir=f"{data_dir}/out"
    )
    assert [row[3:] for row in collect_tuples(validation_df)] == list(cases.values())
    quarantine_df = spark.read.parquet(f"{data_dir}/out/quarantine")
    assert collect_tuples(quarantine_df, "file_path", "file_bytes") == [
        (f[0], f[3]) for f in files[:-1]
    ]


def test_multi_chunk_sheet_is_fully_ingested(spark, tmp_path):
    n_rows = 2 * xlsx.CHUNK_ROWS + 1
    rows = [("only a note",), None, *[(None, 99, n) for n in range(n_rows)]]
    content = workbook(["nota", "id_usuario", *MANAGER_HEADERS], *rows)
    data_dir = write_tables(
        tmp_path, workbook_files=[("a", "site", "manager", content)]
    )
    actual = collect_tuples(
        sites.ingest_workbooks(spark, data_dir), "row_no", "id_usuario", "id_jefatura"
    )
    assert actual == [(n + 4, None, str(n)) for n in range(n_rows)]
    assert sites.validate_workbooks(spark, data_dir).count() == 1


def test_unpack_workbooks_prunes_unrequested_columns():
    cells = '<c r="B2"><v>7</v></c><c r="C2"><v>8</v></c><c r="XFD2"><v>1</v></c>'
    content = workbook(
        (None, " ID_Jefatura", "nota"), sheet_xml=f'<row r="2">{cells}</row>'
    )
    batches = build_arrow_table(
        "workbook_files", [("a", "site", "manager", content)]
    ).to_batches()
    (chunk,) = next(
        xlsx.unpack_workbooks(iter(batches), ["nombre", "id_jefatura"])
    ).to_pylist()
    assert chunk["headers"] == [" ID_Jefatura", "nota"]
    assert chunk["rows"] == [{"row_no": 2, "cells": [None, "7"]}]


def test_zip_bomb_is_marked_unreadable_without_failing_job(spark, tmp_path):
    # Synthetic file with a compression ratio of about 1000:1.
    zip_bomb = workbook(USER_HEADERS, sheet_xml=" " * (80 << 20))
    files = [
        ("bomb", "a", "user", zip_bomb),
        ("fine", "b", "user", workbook(USER_HEADERS)),
    ]
    validation_df = sites.validate_workbooks(
        spark, write_tables(tmp_path, workbook_files=files)
    )
    assert collect_tuples(validation_df, "file_path", "verdict") == [
        ("bomb", "unreadable"),
        ("fine", "ok"),
    ]


def test_site_supports_multiple_files_per_kind_and_multiline_addresses(spark, tmp_path):
    first_workbook = workbook(
        USER_HEADERS, (1, "A", "a"), (2, "B", "b"), (3, "C", 'c_x000D_\n"c"')
    )
    second_workbook = workbook(USER_HEADERS, (3, "C", "later"), (4, "D", "d\nd"))
    workbooks = [
        ("u2", "s", "user", second_workbook),
        ("u1", "s", "user", first_workbook),
    ]
    workbooks.append(("m", "s", "manager", workbook(MANAGER_HEADERS)))
    old_text = 'correo\n"d\nd"\n'
    other_ledger = ("l2", "s", "user", "correo\nb")
    ledgers = [other_ledger, ("l1", "s", "user", old_text)]
    data_dir = write_tables(tmp_path, workbook_files=workbooks, ledger_files=ledgers)
    new_text = f'{old_text}a\n"c\r\n""c"""\n'
    assert collect_tuples(sites.append_ledger_files(spark, data_dir)) == [
        ("s", "user", False, 1, 2, new_text)
    ]
    write_tables(
        tmp_path,
        workbook_files=workbooks,
        ledger_files=[other_ledger, ("l1", "s", "user", new_text)],
    )
    assert collect_tuples(sites.append_ledger_files(spark, data_dir)) == []


def test_site_run_reads_raw_files_from_site_directories(spark, tmp_path):
    users, managers = build_office_workbooks()
    workbooks = {"cuentas.xlsx": users, "responsables.xlsx": managers}
    files_by_site = {
        "fresh": workbooks,
        "told": workbooks
        | {"avisados.csv": b"correo\n\nu02@example.com", "responsables.csv": b""},
        "headless": workbooks | {"avisados.csv": b"u02@example.com\n"},
        "lonely": {"cuentas.xlsx": users},
        "hollow": workbooks | {"cuentas.xlsx": b""},
    }
    data_dir = write_tables(tmp_path / "data", mail_templates=TEMPLATES.items())
    for table in ("workbook_files", "ledger_files"):
        (tmp_path / "data" / f"{table}.parquet").unlink()
    for site, files in files_by_site.items():
        (tmp_path / "data" / site).mkdir()
        for name, content in files.items():
            (tmp_path / "data" / site / name).write_bytes(content)

    outbox_df = sites.site_notification_run(
        spark, data_dir, output_dir=str(tmp_path / "out")
    )
    assert collect_tuples(outbox_df.groupBy("site").count()) == [
        ("fresh", 15),
        ("told", 14),
    ]
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "out" / "sites_left_out"))
    ) == [
        ("headless", "user ledger: missing_header"),
        ("hollow", "user workbook: unreadable"),
        ("lonely", "manager workbook: absent"),
    ]


def test_ledger_append_writes_single_header_and_terminates_lines(spark, tmp_path):
    users = workbook(
        USER_HEADERS, (1, "A", 'a,"b"@example.com'), (2, "B", 'a,"b"@example.com')
    )
    appended = '"a,""b""@example.com"\n' * 2
    cases = {
        None: (0, "correo\n" + appended),
        "": (0, "correo\n" + appended),
        f"{BOM}\r\n \t": (0, f"{BOM}\r\n \t\ncorreo\n" + appended),
        "correo": (0, "correo\n" + appended),
        'correo\r\n\r\nx\r\n""\r\nx': (2, 'correo\r\n\r\nx\r\n""\r\nx\n' + appended),
        "correo\nx\r": (1, "correo\nx\r\r\n" + appended),
    }
    workbooks, ledgers = [], []
    for site, text in zip("abcdef", cases):
        workbooks.append((f"{site}/u", site, "user", users))
        workbooks.append((f"{site}/m", site, "manager", workbook(MANAGER_HEADERS)))
        ledgers += [(f"{site}/l", site, "user", text)] * (text is not None)
    data_dir = write_tables(tmp_path, workbook_files=workbooks, ledger_files=ledgers)
    assert collect_tuples(sites.append_ledger_files(spark, data_dir)) == [
        (site, "user", old_text is None, n_old, 2, new_text)
        for site, (old_text, (n_old, new_text)) in zip("abcdef", cases.items())
    ]


def test_sample_validation_results(spark, sample_data, sample_workbooks):
    expected = [wb[:5] for wb in sample_workbooks]
    assert collect_tuples(sites.validate_workbooks(spark, sample_data)) == expected


def test_sample_ingested_rows(spark, sample_data, sample_workbooks):
    assert collect_tuples(sites.ingest_workbooks(spark, sample_data)) == sort_rows(
        (path, row_no, site, kind, *map(row.get, USER_HEADERS))
        for path, site, kind, _, _, rows in sample_workbooks
        for row_no, row in rows.items()
    )


def test_sample_combined_roster(spark, sample_data, sample_workbooks):
    user_workbooks = [wb for wb in sample_workbooks if wb[2] == "user"]
    rows = [(wb[0], *row) for wb in user_workbooks for row in sorted(wb[5].items())]
    user_file_pairs = {(row["id_usuario"], path) for path, _, row in rows}
    n_files = Counter(user_id for user_id, _ in user_file_pairs)
    expected = {}
    for position, (path, row_no, row) in enumerate(rows, 1):
        user_id, address = row["id_usuario"], plain_python.normalize_address(
            row["correo"]
        )
        status = plain_python.days_and_status(row["ultimo_login"])
        account = (position, user_id, path, row_no, n_files[user_id], address, *status)
        expected.setdefault(user_id, account)
    assert collect_tuples(sites.combine_site_rosters(spark, sample_data)) == list(
        expected.values()
    )


def test_sample_inbox_counts(spark, sample_data, sample_workbooks):
    expected = []
    for path, site, kind, verdict, _, rows in sample_workbooks:
        if kind == "user":
            accounts = plain_python.keep_first_per_key(rows, "id_usuario").values()
            status_counts = Counter(
                plain_python.days_and_status(a["ultimo_login"])[1] for a in accounts
            )
            counts = (
                len(rows),
                status_counts["Activo"],
                status_counts["Inactivo"],
                status_counts["Desactivado"],
            )
            expected.append(
                (path, site, verdict, *(counts if verdict == "ok" else [None] * 4))
            )
    assert collect_tuples(stream_workbook_inbox(spark, sample_data)) == expected


def test_sample_outbox(spark, sample_data, sample_messages):
    outbox_df = sites.site_notification_run(spark, sample_data)
    assert collect_tuples(outbox_df.drop("subject")) == sort_rows(sample_messages) != []
    assert collect_tuples(outbox_df.select("kind", "subject").distinct()) == [
        ("manager", "Resumen de Cuentas Inactivas"),
        ("user", "Notificación de Inactividad"),
    ]


def test_sample_ledger_files(spark, sample_data, sample_messages, sample_ledgers):
    appended = []
    for file in sites.append_ledger_files(spark, sample_data).collect():
        old_text = sample_ledgers.get((file.site, file.kind), "")
        assert file.is_new == ((file.site, file.kind) not in sample_ledgers)
        old_entries = plain_python.read_ledger(old_text)
        assert file.n_old == len(old_entries) and file.file_text.startswith(old_text)
        assert plain_python.read_ledger(file.file_text)[: file.n_old] == old_entries
        records = list(
            csv.reader(io.StringIO(file.file_text[len(old_text) :], newline=""))
        )
        appended += [
            (file.site, file.kind, *record) for record in records[-file.n_added :]
        ]
    assert sorted(appended) == sorted((m[0], m[1], m[3]) for m in sample_messages)
