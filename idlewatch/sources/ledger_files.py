"""Parse and append to single-column CSV ledgers, stored as one ``file_text`` per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    when,
)

HEADER = "correo"

_LINE_END = r"\r?\n"
# An optional byte order mark and any number of blank lines before the header.
_PREAMBLE = rf"\A\ufeff?+(?:[ \t]*+(?:{_LINE_END}|\z))*+"
_HEADER_LINE = rf'(?:{HEADER}|"{HEADER}")(?:{_LINE_END}|\z)'
# Either a correctly quoted field, which may contain line breaks, or the rest of the line.
_RECORD = rf'("(?:[^"]++|"")*+"|[^\n]*?)(?:{_LINE_END}|\z)'


def has_header(text: Column) -> Column:
    """Return whether the first non-blank line is the header."""
    return text.rlike(_PREAMBLE + _HEADER_LINE)


def is_missing_header(text: Column) -> Column:
    """Flag files with content but no header. Treating them as empty would re-notify everyone."""
    return ~text.rlike(rf"{_PREAMBLE}(?:{_HEADER_LINE}|\z)")


def find_rejected_ledger_files(files: DataFrame) -> DataFrame:
    """Return the invalid ledger files, with the rejection reason in ``verdict``."""
    rejected = files.filter(is_missing_header(col("file_text")))
    return rejected.select(
        "file_path", "site", "kind", lit("missing_header").alias("verdict")
    )


def parse_ledger_entries(files: DataFrame) -> DataFrame:
    """Return one row per address in the valid files, unnormalized and with its ``line_no``."""
    text, line = col("file_text"), col("line")
    header_index = regexp_count(regexp_extract(text, _PREAMBLE, 0), lit("\n"))
    return (
        files.filter(has_header(text))
        .withColumn("header_index", header_index)
        .select("*", posexplode(split(text, _LINE_END)).alias("index", "line"))
        .filter((col("index") > col("header_index")) & has_value(line))
        .select(
            "file_path",
            (col("index") + 1).alias("line_no"),
            "site",
            "kind",
            unquote(line).alias("correo"),
        )
    )


def parse_ledger_records(files: DataFrame) -> DataFrame:
    """Parse like ``parse_ledger_entries``, but treat a quoted multiline record as one address.

    This matches the output of ``append_csv_records``, so a site's ledger round-trips correctly.
    """
    valid_files = files.filter(has_header(col("file_text")))
    records = valid_files.select(
        "site", "kind", explode(_extract_records(col("file_text"))).alias("text")
    )
    return records.select("site", "kind", unquote(col("text")).alias("correo"))


def count_entries(text: Column) -> Column:
    """Count the non-empty records in a valid ledger file."""
    return size(_extract_records(text)).cast("bigint")


def append_csv_records(text: Column, records: Column) -> Column:
    """Append CSV ``records`` to the unchanged ``text``, adding a header if there is none."""
    # After a trailing CR, a bare LF would form a CRLF and change how the last line is parsed.
    line_sep = when(text.endswith("\r"), "\r\n").when(
        (text != "") & ~text.endswith("\n"), "\n"
    )
    header = when(~has_header(text), f"{HEADER}\n")
    return concat_ws("", text, line_sep, header, records)


def has_value(line: Column) -> Column:
    """Return whether a line is neither blank nor an empty quoted field."""
    return ~line.rlike(r'\A(?:[ \t]*+|"")\z')


def unquote(line: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes; return unquoted lines unchanged."""
    is_quoted = line.startswith('"') & line.endswith('"') & (line != '"')
    inner = substring(line, 2, length(line) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(line)


def _extract_records(text: Column) -> Column:
    body = regexp_replace(text, rf"{_PREAMBLE}(?:{_HEADER_LINE})?", "")
    return F.filter(regexp_extract_all(body, lit(_RECORD)), has_value)
