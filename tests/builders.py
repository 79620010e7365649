"""Builders for test input tables and workbooks. All names and email addresses are synthetic."""

import io
import random
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_TEXT = pa.string()
_DATE = pa.date32()
_TIME = pa.timestamp("us")
_ACCOUNT_FIELDS = dict(
    id_usuario=_ID,
    nombre=_TEXT,
    correo=_TEXT,
    ultimo_login=_TEXT,
    id_jefatura=_ID,
    area=_TEXT,
)
_FILE_FIELDS = dict(file_path=_TEXT, site=_TEXT, kind=_TEXT)
SCHEMAS = {
    "users_raw": dict(src_pos=_ID, **_ACCOUNT_FIELDS, observaciones=_TEXT),
    "managers_raw": dict(
        src_pos=_ID, id_jefatura=_ID, nombre=_TEXT, correo=_TEXT, cargo=_TEXT
    ),
    "user_ledger": dict(correo=_TEXT),
    "manager_ledger": dict(correo=_TEXT),
    "roster_history": dict(src_pos=_ID, export_date=_DATE, **_ACCOUNT_FIELDS),
    "receipts": dict(
        receipt_id=_ID,
        run_date=_DATE,
        kind=_TEXT,
        entity_id=_ID,
        recipient=_TEXT,
        ok=pa.bool_(),
        error_text=_TEXT,
        attempted_at=_TIME,
    ),
    "logins": dict(
        login_id=_ID, id_usuario=_ID, login_at=_TIME, received_at=_TIME, canal=_TEXT
    ),
    "workbook_files": dict(**_FILE_FIELDS, file_bytes=pa.binary()),
    "ledger_files": dict(**_FILE_FIELDS, file_text=_TEXT),
    "mail_templates": dict(kind=_TEXT, template_html=_TEXT),
    "mail_assets": dict(file_name=_TEXT, file_bytes=pa.binary()),
}

BOM = "\N{BYTE ORDER MARK}"
RUN_DATE = date(2025, 6, 30)
TEMPLATES = {
    "user": "p{width:100%} {{NOMBRE_USUARIO}}|{{ DIAS_INACTIVO }}|{{ESTADO}}|{{FECHA_LIMITE}}"
    "|{{NOMBRE_JEFATURA}}|{{BANNER_CID}}{{UNKNOWN}}",
    "manager": "{{NOMBRE_JEFATURA}}|{{N_ENVIADOS}}|{{FILAS_TABLA}}",
}

# A small roster with a row for each rule. Columns: src_pos, ID, name, email, last login, manager ID.
USERS = [
    (1, 1, "U01", "u01@example.com", "02/04/2025 00:00:00", 10),
    (2, 2, "U02", " U02@Example.COM\t", "01/04/2025 00:00:00", 10),
    (3, 3, "U03", "u03@example.com", "03/03/2025 00:00:00", 10),
    (4, 4, "U04", "u04@example.com", "02/03/2025 00:00:00", 20),
    (5, 5, "U05", "u05@example.com", "01/04/2025 10:30:00", 10),
    (6, 6, "U06", "u06@example.com", None, 20),
    (7, 7, "U07", "u07@example.com", "31/02/2025 00:00:00", 30),
    (8, 8, "U08", "u08@example.com", "30/06/2025 08:00:00", 10),
    (9, 2, "U02 bis", "u02b@example.com", "29/06/2025 00:00:00", 20),
    (10, 9, "U09", "u09@example.com", "01/01/2025 00:00:00", None),
    (11, 10, "U10", "u10@example.com", "01/01/2025 00:00:00", 99),
    (12, 11, "U11", None, "01/01/2025 00:00:00", 40),
    (13, 12, "U12", "shared@example.com", "01/01/2025 00:00:00", 40),
    (14, 13, "U13", "shared@example.com", "01/01/2025 00:00:00", 50),
    (15, 0, "Ñu <b>&", "u00@example.com", "01/01/2025 00:00:00", 10),
    (16, 1, "U01 bis", "u01b@example.com", "01/01/2025 00:00:00", 10),
    (17, None, "N1", "n1@example.com", "29/06/2025 00:00:00", 10),
    (18, None, "N2", "n2@example.com", "01/01/2025 00:00:00", 10),
]
MANAGERS = [
    (1, 10, "M10", " M10@Example.com "),
    (2, 10, "M10 bis", "m10b@example.com"),
    (3, 20, "M20", "m20@example.com"),
    (4, None, "M00", "m00@example.com"),
    (5, 30, None, "m30@example.com"),
    (6, 40, "M40", "m40@example.com"),
    (7, 50, "M50", "m40@example.com"),
    (8, 60, "M60", "m60@example.com"),
]
OFFICE_TABLES = {
    "users_raw": USERS[::-1],
    "managers_raw": MANAGERS[::-1],
    "user_ledger": [("u03@example.com",), ("U04@EXAMPLE.COM",), (None,)],
    "manager_ledger": [("m20@example.com",)],
    "mail_templates": list(TEMPLATES.items()),
}


def build_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table with the named input schema. Omitted trailing columns are null."""
    records = [dict(zip(SCHEMAS[name], row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))


def write_tables(folder: Path, **tables) -> str:
    """Write every input table to ``folder`` as Parquet. Tables not provided are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_sharded_tables(folder: Path, n_files: int, **tables) -> str:
    """Like ``write_tables``, but shuffle each table and split it round-robin into ``n_files``."""
    for name in SCHEMAS:
        rows = list(tables.get(name, []))
        random.Random(0).shuffle(rows)
        (folder / f"{name}.parquet").mkdir(parents=True)
        for n in range(n_files):
            shard = build_arrow_table(name, rows[n::n_files])
            pq.write_table(shard, folder / f"{name}.parquet" / f"{n}.parquet")
    return str(folder)


def receipt(
    receipt_id, kind, entity_id, ok, hour=10, error=None, run_date=RUN_DATE
) -> tuple:
    attempted_at = datetime(run_date.year, run_date.month, run_date.day, hour)
    return receipt_id, run_date, kind, entity_id, None, ok, error, attempted_at


def generate_dirty_tables(seed: int, n_accounts: int = 150) -> dict[str, list[tuple]]:
    """Generate random tables with nulls, duplicates, ties, boundary timestamps and skewed keys.

    Each hot key appears in about a third of the rows.
    """
    rng = random.Random(seed)
    midnight = datetime(2025, 6, 30)
    run_dates = [
        date(2025, 1, 31),
        date(2025, 2, 28),
        date(2025, 3, 7),
        date(2025, 4, 6),
    ]
    run_dates += [date(2025, 5, 31), date(2025, 6, 15), date(2025, 6, 16), RUN_DATE]

    def sample_skewed(hot_key, values):
        return rng.choices([hot_key, None, rng.choice(values)], [1 / 3, 0.06, 0.6])[0]

    def make_account_id():
        return sample_skewed(7, range(-3, n_accounts))

    def make_email():
        number = rng.randrange(n_accounts)
        malformed = [
            "",
            " \t",
            "sin correo",
            "a@@example.com",
            "@example.com",
            'a,"b"@example.com',
        ]
        near_duplicates = [
            f"ñ{number}@example.com",
            f"p{number}@example.con",
            f"p{number}🌵@example.com",
        ]
        valid = [f"p{number}@example.com"] * 12 + [f"\xa0P{number}@Example.COM\n"] * 3
        return sample_skewed(
            "todos@example.com", valid + near_duplicates + [rng.choice(malformed)] * 2
        )

    def make_name():
        edge_cases = [
            "",
            " ",
            "{{ESTADO}}",
            "<b>&amp;'\"",
            "Paz, Ana\r\n$1 \\n 100%",
            "🌵" * 300,
        ]
        return rng.choice([None, *edge_cases, *[f"Persona {rng.randrange(1000)}"] * 8])

    def make_boundary_time(days_back):
        jitter = rng.choice([0, 0, 1, -1, 3_600_000_000, rng.randrange(86_400_000_000)])
        return midnight - timedelta(days=days_back) + timedelta(microseconds=jitter)

    def make_login_text():
        t = make_boundary_time(
            rng.choice([-1, 0, 76, 83, 85, 90, 106, 120, *rng.sample(range(330), 9)])
        )
        formatted = [
            f"{t:%d/%m/%Y %H:%M:%S.%f}",
            f"{t.day}/{t.month}/{t:%y}",
            f"{t:%d.%m.%Y}",
        ]
        formatted += [
            t.isoformat(),
            f" {t:%d-%m-%Y} {t.hour}:{t:%M}\xa0",
            f"{t:%m/%d/%Y}",
        ]
        malformed = [
            "",
            " ",
            "nunca",
            "31/02/2025",
            "1/1/0000",
            "1/4/2025 24:00",
            "1/4-2025",
            None,
        ]
        return rng.choice(
            [*formatted, rng.choice([*malformed, "1/1/0001", "31/12/9999 23:59:59"])]
        )

    def make_account():
        area = sample_skewed("Ventas", ["", "ventas", "Terreno"])
        return (
            make_account_id(),
            make_name(),
            make_email(),
            make_login_text(),
            sample_skewed(3, range(-3, 45)),
            area,
        )

    def with_src_pos(rows):
        positions = rng.sample(range(-200_000, 400_000), len(rows))
        return [(position, *row) for position, row in zip(positions, rows)]

    def with_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    def make_receipt(receipt_id):
        run = rng.choice([*run_dates, RUN_DATE, RUN_DATE, date(2025, 7, 7)])
        attempted_at = datetime(run.year, run.month, run.day) + timedelta(
            hours=rng.choice([0, 0, 9, 14, 24])
        )
        kind = rng.choice(["user", "user", "user", "manager", "other"])
        ok = rng.choice([True, False, False, None])
        return (
            receipt_id,
            run,
            kind,
            make_account_id(),
            make_email(),
            ok,
            sample_skewed("550", ["", "4\n21"]),
            attempted_at,
        )

    def make_login(login_id):
        login_at = make_boundary_time(
            rng.choice([0, 16, 30, 90, 120, 210, 240, *rng.sample(range(360), 7)])
        )
        received_at = min(
            login_at + timedelta(days=rng.choice([0, 0, 0, 20, -1])), midnight
        )
        login_at = None if rng.random() < 0.04 else login_at
        return (
            login_id,
            make_account_id(),
            login_at,
            received_at,
            sample_skewed("web", ["vpn", "api"]),
        )

    def make_ledger_file(number):
        lines = rng.choices(["", " \t"], k=rng.choice([0, 0, 2]))
        lines += rng.choice(
            [["correo"], ["correo"], ['"correo"'], ["Correo"], ["correo "], []]
        )
        values = [
            "",
            " ",
            '""',
            '" "',
            '"',
            '"a""b"',
            'a"b',
            "correo",
            "A@b ",
            "a\rb",
            "\xa0",
        ]
        lines += rng.choices(values, k=rng.randrange(5))
        text = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
        text = rng.choice(["", BOM]) + text[: rng.choice([None, -1])]
        return f"{number}.csv", f"site{number}", "user", text

    base_accounts = [make_account() for _ in range(n_accounts * 2)]
    history = [
        (export_date, *(row if rng.random() < 0.8 else make_account()))
        for export_date in run_dates[:5]
        for row in base_accounts
        if rng.random() < 0.85
    ]
    managers = [
        (sample_skewed(3, range(-3, 40)), make_name(), make_email()) for _ in range(120)
    ]
    tables = {
        "users_raw": with_src_pos(
            base_accounts + [make_account() for _ in range(n_accounts)]
        ),
        "managers_raw": with_src_pos(managers),
        "user_ledger": [
            (email,)
            for _ in range(80)
            if (email := make_email()) != "todos@example.com"
        ],
        "manager_ledger": [
            (email,)
            for _ in range(80)
            if (email := make_email()) != "todos@example.com"
        ],
        "roster_history": with_src_pos(history),
        "receipts": with_duplicates([make_receipt(n) for n in range(n_accounts * 12)]),
        "logins": with_duplicates([make_login(n) for n in range(n_accounts * 8)]),
        "ledger_files": [make_ledger_file(n) for n in range(300)],
        "mail_templates": list(TEMPLATES.items()),
        "mail_assets": [("banner.png", bytes(range(256)))] * (seed % 2),
    }
    # Accounts notified on 31 May: one idle for exactly 120 days by then, the other just under.
    for n, login in enumerate(["31/01/2025", "31/01/2025 0:00:01"], 500_000):
        tables["users_raw"].append((n, n, "Avisada", f"p{n}@example.com", login, 3))
        tables["user_ledger"].append((f"p{n}@example.com",))
        tables["receipts"].append(
            receipt(n, "user", n, True, run_date=date(2025, 5, 31))
        )
    return tables


_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="[$-340A]dd/mm/yyyy\\ hh:mm"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
    '<xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


class RawCell(str):
    """The attributes and content of a cell as raw XML, such as ``t="e"><v>#N/A</v>``."""


def workbook(
    *rows, from_1904: bool = False, shared_xml: str = "", sheet_xml: str = ""
) -> bytes:
    """Build an xlsx file with the given rows in its first tab, which is stored as ``sheet2.xml``.

    ``None`` omits a cell or a row. Styles 1 and 2 are date formats; style 3 is not.
    """
    shared_strings = []

    def render_cell(value) -> str:
        if isinstance(value, RawCell):
            return value
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        shared_strings.append(f'<si><t xml:space="preserve">{escape(value)}</t></si>')
        return f't="s"><v>{shared_xml.count("<si>") + len(shared_strings) - 1}</v>'

    for row_no, row in enumerate(rows, 1):
        if row is not None:
            cells = [
                (chr(ord("A") + i), value)
                for i, value in enumerate(row)
                if value is not None
            ]
            xml = "".join(
                f'<c r="{column}{row_no}" {render_cell(v)}</c>' for column, v in cells
            )
            sheet_xml += f'<row r="{row_no}">{xml}</row>'

    def render_relationships(*targets) -> str:
        items = (
            f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets, 1)
        )
        return f"<Relationships>{''.join(items)}</Relationships>"

    def render_sheet(data: str) -> str:
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{data}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{int(from_1904)}"/>'
        '<sheets><sheet name="B" sheetId="2" r:id="rId2"/>'
        '<sheet name="A" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/worksheets/sheet1.xml": render_sheet(
            '<row r="1"><c r="A1"><v>1</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": render_sheet(sheet_xml),
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{_STYLES_XML}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_xml}{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for path, xml in parts.items():
            package.writestr(path, xml)
    return buffer.getvalue()


USER_HEADERS = ("id_usuario", "nombre", "correo", "ultimo_login", "id_jefatura")
MANAGER_HEADERS = ("id_jefatura", "nombre", "correo")


def build_office_workbooks() -> tuple[bytes, bytes]:
    """Build the user and manager workbooks for the small test roster."""
    return (
        workbook(USER_HEADERS, *[row[1:] for row in USERS]),
        workbook(MANAGER_HEADERS, *[row[1:] for row in MANAGERS]),
    )
