"""Naive pure-Python reference implementations of the site jobs, one file and row at a time."""

import io
import re
import zipfile
from datetime import datetime, timedelta
from xml.dom import minidom

from tests.builders import BOM, MANAGER_HEADERS, USER_HEADERS

_DATE_FORMATS = ["%d/%m/%Y", "%d-%m-%Y", "%d.%m.%Y", "%Y-%m-%d", "%d/%m/%y"]
_TIME_FORMATS = ["%H:%M", "%H:%M:%S", "%H:%M:%S.%f"]
_LOGIN_FORMATS = [
    *_DATE_FORMATS,
    *[
        f"{date_fmt} {time_fmt}"
        for date_fmt in _DATE_FORMATS
        for time_fmt in _TIME_FORMATS
    ],
    *[f"%Y-%m-%dT{time_fmt}" for time_fmt in _TIME_FORMATS],
]


def days_and_status(last_login: str | None) -> tuple[int, str]:
    days = 999
    for fmt in _LOGIN_FORMATS:
        try:
            parsed = datetime.strptime((last_login or "").strip(), fmt)
        except ValueError:
            continue
        if "%y" in fmt:
            parsed = parsed.replace(year=2000 + parsed.year % 100)
        days = (datetime(2025, 6, 30) - parsed).days
        break
    return days, (
        "Desactivado" if days >= 120 else "Inactivo" if days >= 90 else "Activo"
    )


def normalize_address(address: str | None) -> str | None:
    return address and address.strip().lower()


def read_workbook(content: bytes, kind: str) -> tuple[str, str | None, dict[int, dict]]:
    """Return a sample workbook's validation status, missing columns and rows by row number."""
    try:
        sheet = _read_first_sheet(zipfile.ZipFile(io.BytesIO(content)))
    except zipfile.BadZipFile:
        return "unreadable", None, {}
    headers = {
        column: normalize_address(text)
        for column, text in sheet.pop(1, {}).items()
        if normalize_address(text)
    }
    required = USER_HEADERS if kind == "user" else MANAGER_HEADERS
    if len(set(headers.values())) < len(headers):
        return "duplicate_header", None, {}
    if missing := set(required) - set(headers.values()):
        return "missing_column", ",".join(sorted(missing)), {}
    rows = {
        row_no: {
            name: cells.get(column)
            for column, name in headers.items()
            if name in required
        }
        for row_no, cells in sheet.items()
    }
    return (
        "ok",
        None,
        {row_no: row for row_no, row in rows.items() if any(row.values())},
    )


def _read_first_sheet(archive: zipfile.ZipFile) -> dict[int, dict[str, str | None]]:
    def find_elements(part, tag):
        exists = f"xl/{part}" in archive.namelist()
        document = minidom.parseString(
            archive.read(f"xl/{part}") if exists else "<absent/>"
        )
        return document.getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            child.data for t in node.getElementsByTagName(tag) for child in t.childNodes
        )

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    format_ids = [
        xf.getAttribute("numFmtId")
        for xf in find_elements("styles.xml", "cellXfs")[0].childNodes
    ]
    uses_1904_epoch = (
        find_elements("workbook.xml", "workbookPr")[0].getAttribute("date1904") == "1"
    )
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    sheet = {}
    for cell in find_elements(
        targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "c"
    ):
        cell_type = cell.getAttribute("t")
        value = get_text(cell, "v") or get_text(cell, "t")
        if cell_type == "s":
            value = shared_strings[int(value)]
        elif value and not cell_type:
            if format_ids[int(cell.getAttribute("s") or 0)] in ("14", "22", "164"):
                value = str(epoch + timedelta(seconds=round(float(value) * 86_400)))
            elif float(value).is_integer():
                value = str(int(float(value)))
        column, row_no = re.fullmatch(r"(\D+)(\d+)", cell.getAttribute("r")).groups()
        sheet.setdefault(int(row_no), {})[column] = (
            None if cell_type == "e" else value or None
        )
    return sheet


def read_ledger(text: str) -> list[str] | None:
    """Return the email addresses in a ledger file, or ``None`` if its header is invalid."""
    lines = [
        line for line in re.split("\r?\n", text.removeprefix(BOM)) if line.strip(" \t")
    ]
    values = [
        v[1:-1].replace('""', '"') if re.fullmatch('".*"', v, re.S) else v
        for v in lines
    ]
    return None if values and values[0] != "correo" else [v for v in values[1:] if v]


def keep_first_per_key(rows: dict[int, dict], key: str) -> dict:
    first_by_key = {}
    for _, row in sorted(rows.items()):
        first_by_key.setdefault(row[key], row)
    return first_by_key


def build_site_messages(users, managers, ledgers: dict, templates: dict) -> list[tuple]:
    """Return one site's messages as ``(kind, entity_id, recipient, body)`` tuples."""

    def add_message(kind, entity_id, recipient, **context):
        context = {"BANNER_CID": "bannerimage"} | {
            k: v for k, v in context.items() if v is not None
        }
        body = re.sub(
            r"\{\{ *(\w+) *\}\}", lambda m: str(context.get(m[1], "")), templates[kind]
        )
        if recipient and recipient not in ledgers[kind]:
            messages.append((kind, entity_id, recipient, body))

    messages, rows_by_manager = [], {}
    managers = keep_first_per_key(managers, "id_jefatura") | {None: {}}
    for user_id, user in keep_first_per_key(users, "id_usuario").items():
        days, status = days_and_status(user["ultimo_login"])
        if status != "Activo":
            cells = (user_id or "", user["nombre"] or "", days, status)
            row = "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"
            rows_by_manager.setdefault(user["id_jefatura"], []).append(row)
            add_message(
                "user",
                user_id,
                normalize_address(user["correo"]),
                NOMBRE_USUARIO=user["nombre"],
                DIAS_INACTIVO=days,
                ESTADO=status,
                FECHA_LIMITE="14/07/2025",
                NOMBRE_JEFATURA=managers.get(user["id_jefatura"], {}).get("nombre"),
            )
    for manager_id, rows in rows_by_manager.items():
        manager = managers.get(manager_id, {})
        add_message(
            "manager",
            manager_id,
            normalize_address(manager.get("correo")),
            NOMBRE_JEFATURA=manager.get("nombre") or f"Jefatura {manager_id}",
            N_ENVIADOS=len(rows),
            FILAS_TABLA="".join(rows),
        )
    return messages
