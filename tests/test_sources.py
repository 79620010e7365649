"""Tests for file-based sources: rosters, ledgers, templates and stored tables."""

import csv
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, spark_partition_id

from idlewatch.operators.accounts import classify_accounts
from idlewatch.policy import DEFAULT_POLICY
from idlewatch.sources import mail
from idlewatch.sources.headers import InputError
from idlewatch.sources.ledgers import scan_ledger, write_ledger_csv
from idlewatch.sources.roster_csv import read_roster_csv
from idlewatch.sources.rosters import scan_roster
from idlewatch.sources.site_files import read_ledger_folder
from idlewatch.sources.stored import KeyedTable, StoredTable, write_table
from tests.builders import BOM, MANAGER_HEADERS, workbook
from tests.helpers import settings, collect_tuples

HEADERS = ["src_pos", "id_jefatura", "nombre", "correo"]


def write_csv(
    path: Path, rows, line_end="\n", encoding="utf-8", quoting=csv.QUOTE_MINIMAL
) -> None:
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end, quoting=quoting).writerows(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_round_trips_arbitrary_text(spark, tmp_path, line_end, quoting):
    rng = random.Random(1)
    tokens = [
        ",",
        '"',
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "ñ",
        "🌵",
        "src_pos",
        "\0",
    ]

    def random_text():
        return "".join(rng.choices(tokens, k=rng.randrange(6))) or None

    rows = [
        (n, rng.choice([7, None]), random_text(), random_text()) for n in range(2000)
    ]
    rows.append((2000, 1, "x" * 100_000, "null"))
    reversed_columns = [row[::-1] for row in [HEADERS, *rows]]
    write_csv(tmp_path / "a.csv", reversed_columns, line_end, quoting=quoting)
    assert (
        collect_tuples(scan_roster(spark, str(tmp_path), "manager", "csv"), *HEADERS)
        == rows
    )


def test_reads_csv_files_with_different_layouts(spark, tmp_path):
    write_csv(
        tmp_path / "a [1] 100%.csv", [HEADERS, (1, "J-1", "Ana", "a@example.com")]
    )
    other_rows = [(" CORREO\xa0", "Cargo", "", "Nombre", "ID_Jefatura", "SRC_POS")]
    other_rows.append(("b@example.com", "jefa", "", "Bea", "J-2", 2))
    write_csv(tmp_path / "b.csv", other_rows, "\r\n", "utf-8-sig")
    roster = read_roster_csv(spark, str(tmp_path), "manager", id_type="string")
    assert collect_tuples(roster, *HEADERS, "cargo") == [
        (1, "J-1", "Ana", "a@example.com", None),
        (2, "J-2", "Bea", "b@example.com", "jefa"),
    ]


@pytest.mark.parametrize(
    ("headers", "message"),
    [
        ([*HEADERS, " Correo"], "colliding columns: correo"),
        ([*HEADERS, "correo"], "colliding columns: correo"),
        (HEADERS[:3], "missing columns: correo"),
        (HEADERS[1:], "missing columns: src_pos"),
    ],
)
def test_rejects_roster_if_any_csv_has_invalid_headers(
    spark, tmp_path, headers, message
):
    write_csv(tmp_path / "a.csv", [HEADERS, (1, 1, "Ana", "a@example.com")])
    write_csv(tmp_path / "b.csv", [headers])
    with pytest.raises(InputError, match=message):
        scan_roster(spark, str(tmp_path), "manager", "csv")


def test_parquet_without_src_pos_uses_file_and_row_order(spark, tmp_path):
    for name, ids, month in (("b", [1, 3], 6), ("a", [2, 1, 1], 1)):
        columns = {
            " ID_Usuario ": ids,
            "Nombre": [f"{name}{n}" for n in range(len(ids))],
        }
        columns |= {"CORREO": ["x"] * len(ids), "id_jefatura": ids, "Notas.": ids}
        columns["ultimo_login"] = [datetime(2025, month, 1)] * len(ids)
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    accounts = classify_accounts(
        scan_roster(spark, str(tmp_path), "user"), DEFAULT_POLICY
    )
    assert collect_tuples(accounts, "nombre", "dias_inactivo") == [
        ("a0", 180),
        ("a1", 180),
        ("b1", 29),
    ]


def test_combines_workbooks_into_one_roster(spark, tmp_path):
    (tmp_path / "b.xlsx").write_bytes(workbook(MANAGER_HEADERS, (3, "Cruz", None)))
    (tmp_path / "a.xlsx").write_bytes(
        workbook(MANAGER_HEADERS, (2, "Bea", "b"), (1, "Ana", "a"))
    )
    roster = scan_roster(spark, str(tmp_path), "manager", "xlsx")
    assert [row[1] for row in collect_tuples(roster)] == ["2", "1", "3"]
    (tmp_path / "c.xlsx").write_bytes(workbook(["nombre"]))
    with pytest.raises(
        InputError, match=r"c.xlsx: missing_column \(correo,id_jefatura\)"
    ):
        scan_roster(spark, str(tmp_path), "manager", "xlsx")


@pytest.mark.parametrize(
    ("text", "addresses"),
    [
        (None, []),
        ("", []),
        ("correo\n", []),
        (
            f'{BOM}correo\r\n\r\n A@example.com\r\n"b,""c"""',
            [" A@example.com", 'b,"c"'],
        ),
    ],
)
def test_reads_csv_ledgers(spark, tmp_path, text, addresses):
    path = tmp_path / "ledger.csv"
    if text is not None:
        path.write_bytes(text.encode())
    assert collect_tuples(scan_ledger(spark, str(path), "user", "csv")) == [
        ("user", a) for a in addresses
    ]


def test_exported_ledger_reads_back_in_multiple_partitions(spark, tmp_path):
    addresses = [f"p{n % 900}@example.com" for n in range(2000)] + [
        " A@b ",
        'a,"b"',
        "a\\b",
        "ñ",
    ]
    entries = spark.createDataFrame(zip([*addresses, None, ""]), "correo STRING")
    write_ledger_csv(entries.coalesce(1), f"{tmp_path}/ledger")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        ledger = scan_ledger(spark, f"{tmp_path}/ledger", "user", "csv")
        assert ledger.select(spark_partition_id()).distinct().count() > 4
        assert collect_tuples(ledger, "correo") == sorted(zip(addresses))


def test_rejects_ledger_without_email_column(spark, tmp_path):
    (tmp_path / "ledger.csv").write_text("a@example.com\n")
    pq.write_table(pa.table({"mail": ["a@example.com"]}), tmp_path / "ledger.parquet")
    for file_format in ("csv", "parquet"):
        with pytest.raises(InputError):
            scan_ledger(
                spark, str(tmp_path / f"ledger.{file_format}"), "user", file_format
            )


def test_banner_reader_handles_missing_and_large_files(spark, tmp_path):
    path = tmp_path / "logo.png"
    content = b"\x89PNG" + bytes(5 << 20)
    assert mail.read_banner_file(spark, str(path)) is None
    path.write_bytes(content)
    assert collect_tuples(mail.read_banner_file(spark, str(path))) == [
        ("banner.png", content)
    ]


def test_csv_data_is_fully_scanned_only_once(spark, tmp_path):
    def get_bytes_read() -> int:
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(fs_stats.getBytesRead() for fs_stats in statistics)

    for name in "ab":
        write_csv(
            tmp_path / f"{name}.csv", [HEADERS, *[(1, 1, "x" * 400, "a")] * 20_000]
        )
    total_size = sum(path.stat().st_size for path in tmp_path.iterdir())
    bytes_before = get_bytes_read()
    assert read_roster_csv(spark, str(tmp_path), "manager").count() == 40_000
    assert total_size <= get_bytes_read() - bytes_before < 1.25 * total_size


def test_lists_empty_site_files_with_special_characters_in_paths(spark, tmp_path):
    (tmp_path / "Ñu 100%").mkdir()
    for name, content in {"a+b c.csv": b"", "d+e%20f.csv": b"correo"}.items():
        (tmp_path / "Ñu 100%" / name).write_bytes(content)
    files = collect_tuples(
        read_ledger_folder(spark, str(tmp_path)), "site", "file_text"
    )
    assert files == [("Ñu 100%", ""), ("Ñu 100%", "correo")]


def test_stored_table_reads_latest_replace_and_subsequent_appends(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "a table"), "id BIGINT")
    assert collect_tuples(table.read()) == []
    table.append(spark.range(0, 1))
    snapshot = table.read()
    table.replace(snapshot.withColumn("id", col("id") + 1))
    assert collect_tuples(table.append_once(spark.range(2, 3), "batch-1")) == [(2,)]
    assert collect_tuples(table.append_once(spark.range(3, 4), "batch-1")) == [(2,)]
    assert collect_tuples(StoredTable(spark, table.path).read()) == [(1,), (2,)]
    assert collect_tuples(snapshot) == [(0,)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="midway"):
        table.replace(
            spark.range(100).filter(assert_true(col("id") < 99, "midway").isNull())
        )
    assert collect_tuples(table.read()) == [(0,), (1,)]
    table.replace(spark.range(1))
    assert collect_tuples(table.read()) == [(0,)]


def test_merge_appends_compacts_and_preserves_rows_labels_and_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("idlewatch.sources.stored.MERGE_AFTER", 2)
    table = StoredTable(spark, str(tmp_path), "id BIGINT", part=col("id") % 3 - 1)
    for n in range(1, 8):
        table.append_once(spark.range(n, n + 1), f"batch-{n}")
        table.merge_appends()
        assert len(table.folders()) == n.bit_count()
    assert collect_tuples(table.append_once(spark.range(99), "batch-2")) == [(2,)]
    assert collect_tuples(table.read()) == [(n,) for n in range(1, 8)]
    assert (
        collect_tuples(table.read([-1, 5])) == [(3,), (6,)]
        and collect_tuples(table.read([])) == []
    )


def test_keyed_table_keeps_latest_row_per_key_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("idlewatch.sources.stored.MERGE_AFTER", 2)
    schema, expected = "key INT, version INT", {}
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    for version, keys in enumerate([[1, None], [2, None], [1], [3]]):
        changes = dict.fromkeys(keys, version)
        table.upsert(spark.createDataFrame(changes.items(), schema))
        expected |= changes
        assert dict(
            collect_tuples(table.read())
        ) == expected and table.read().count() == len(expected)


def test_write_table_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").exists()
