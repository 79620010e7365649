"""Parse the first sheet of an xlsx file (ECMA-376) into string cells, on the executors.

Tasks emit only the requested columns. Validation and cell interpretation happen in Spark.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

# Long sheets are emitted in chunks to bound the size of a single Spark row. Only a file's first
# chunk includes its bytes.
CHUNK_ROWS = 5_000
_CELLS_TYPE = pa.list_(pa.string())
CHUNK_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "site": pa.string(),
        "kind": pa.string(),
        "file_bytes": pa.binary(),
        "headers": _CELLS_TYPE,
        "rows": pa.list_(pa.struct({"row_no": pa.int32(), "cells": _CELLS_TYPE})),
    }
)

# The maximum sheet dimensions, and the ids of the built-in date and time formats.
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Workbook parts above this size are streamed, which is slower but uses little memory.
_LARGE_PART_BYTES = 4 << 20
# Sheets typically compress 10-50x. A large part with a far higher ratio is treated as a zip bomb.
_MAX_COMPRESSION_RATIO = 200
# Matches the literals in a format code, and its colour, locale and condition specifiers.
_FORMAT_LITERAL = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


def unpack_workbooks(
    batches: Iterator[pa.RecordBatch], wanted: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Parse files into chunks of rows. An unreadable file yields one chunk with null headers."""
    for batch in batches:
        chunks, n_rows = [], 0
        for file in batch.to_pylist():
            try:
                headers, rows = _extract_columns(
                    read_first_sheet(file["file_bytes"]), wanted
                )
            except MemoryError:
                raise
            except Exception:
                # A corrupt file can raise almost any zip, decompression or XML error.
                headers, rows = None, []
            for start in range(0, len(rows) or 1, CHUNK_ROWS):
                chunk_rows = rows[start : start + CHUNK_ROWS]
                chunks.append(dict(file, headers=headers, rows=chunk_rows))
                file["file_bytes"] = None
                n_rows += len(chunk_rows)
                if n_rows >= CHUNK_ROWS:
                    yield pa.RecordBatch.from_pylist(chunks, CHUNK_SCHEMA)
                    chunks, n_rows = [], 0
        yield pa.RecordBatch.from_pylist(chunks, CHUNK_SCHEMA)


def read_first_sheet(content: bytes) -> dict[int, dict[int, str | None]]:
    """Return the first sheet's cells as strings by row and column. Raises on a corrupt file."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        for part in package.infolist():
            if part.file_size > max(
                _MAX_COMPRESSION_RATIO * part.compress_size, 16 * _LARGE_PART_BYTES
            ):
                raise ValueError(f"{part.filename} is a zip bomb")
        book_path = _read_relationships(package, "")["officeDocument"]
        book = ElementTree.fromstring(package.read(book_path))
        ns = book.tag.removesuffix("workbook")
        parts = _read_relationships(package, book_path)
        first_sheet = book.find(f"{ns}sheets/{ns}sheet")
        sheet_path = parts[
            next(value for key, value in first_sheet.items() if key.endswith("}id"))
        ]
        from_1904 = any(
            p.get("date1904") in ("1", "true") for p in book.iter(f"{ns}workbookPr")
        )
        date_styles = (
            _find_date_styles(package.read(parts["styles"]), ns)
            if "styles" in parts
            else set()
        )
        items = _iter_elements(package, parts.get("sharedStrings"), f"{ns}si")
        shared_strings = [_parse_string(item, ns) for item in items]

        def parse_cell(cell: Element) -> str | None:
            cell_type = cell.get("t", "n")
            value = cell.findtext(f"{ns}v")
            if cell_type == "inlineStr":
                return "".join(
                    _parse_string(item, ns) for item in cell.findall(f"{ns}is")
                )
            if cell_type == "e" or not value:
                return None
            if cell_type == "n":
                return _parse_numeric_cell(
                    value, int(cell.get("s", 0)) in date_styles, from_1904
                )
            return shared_strings[int(value)] if cell_type == "s" else value

        sheet, row_no = {}, 0
        for row in _iter_elements(package, sheet_path, f"{ns}row"):
            row_no = int(row.get("r", row_no + 1))
            cells, column = {}, 0
            for cell in row.findall(f"{ns}c"):
                column = _parse_column_number(cell.get("r", "")) or column + 1
                cells[column] = parse_cell(cell) or None
            if not 0 < row_no <= _MAX_ROWS or max(cells, default=0) > _MAX_COLUMNS:
                raise ValueError("cell outside the sheet")
            sheet[row_no] = cells
        return sheet


def _extract_columns(
    sheet: dict[int, dict], wanted: Sequence[str]
) -> tuple[list[str], list[tuple]]:
    """Return all headers, and each data row's number and ``wanted`` cells. Empties ``sheet``."""
    headers = {column: name for column, name in sheet.pop(1, {}).items() if name}
    column_by_name = {name.strip().lower(): column for column, name in headers.items()}
    columns = [column_by_name.get(name) for name in wanted]
    rows = [
        (row_no, list(map(sheet.pop(row_no).get, columns))) for row_no in list(sheet)
    ]
    return list(headers.values()), rows


def _read_relationships(package: zipfile.ZipFile, source: str) -> dict[str, str]:
    """Return a part's relationship target paths, keyed by both relationship id and type."""
    folder, name = posixpath.split(source)
    rels = ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    parts = {}
    for rel in rels:
        target = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip(
            "/"
        )
        parts[rel.get("Id")] = parts[posixpath.basename(rel.get("Type"))] = target
    return parts


def _iter_elements(
    package: zipfile.ZipFile, path: str | None, tag: str
) -> Iterator[Element]:
    """Yield a part's elements that match ``tag``. Each is valid until the iterator advances."""
    if path is None:
        return
    if package.getinfo(path).file_size <= _LARGE_PART_BYTES:
        yield from ElementTree.fromstring(package.read(path)).iter(tag)
        return
    with package.open(path) as part:
        for _, element in ElementTree.iterparse(part):
            if element.tag == tag:
                yield element
                element.clear()


def _find_date_styles(styles_xml: bytes, ns: str) -> set[int]:
    styles = ElementTree.fromstring(styles_xml)
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_fmt in styles.findall(f"{ns}numFmts/{ns}numFmt"):
        code = _FORMAT_LITERAL.sub("", custom_fmt.get("formatCode", ""))
        is_date[int(custom_fmt.get("numFmtId"))] = bool(
            re.search("[dmyhs]", code, re.IGNORECASE)
        )
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.findall(f"{ns}cellXfs/{ns}xf")
    ]
    return {
        index for index, format_id in enumerate(format_ids) if is_date.get(format_id)
    }


def _parse_string(item: Element, ns: str) -> str:
    text = item.findtext(f"{ns}t", "")
    for run in item.findall(f"{ns}r"):
        text += run.findtext(f"{ns}t", "")
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_numeric_cell(value: str, is_date: bool, from_1904: bool) -> str:
    try:
        number = Decimal(value)
        if not is_date:
            return (
                str(int(number))
                if number.adjusted() < 309 and number == int(number)
                else value
            )
        # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
        epoch = (
            datetime(1904, 1, 1)
            if from_1904
            else datetime(1899, 12, 30 + (0 < number < 60))
        )
        seconds = int((number * 86_400).to_integral_value(ROUND_HALF_UP))
        return (epoch + timedelta(seconds=seconds)).isoformat(" ")
    except (ArithmeticError, ValueError):
        return value


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
