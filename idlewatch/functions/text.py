"""String cleaning, validation and escaping."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    lit,
    lower,
    regexp_like,
    replace,
    substring_index,
    when,
)

# Unicode whitespace plus the separators U+001C to U+001F, in code point order.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set for use in a regex character class, where listing each character is much slower.
SPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"

# HTML special characters. The ampersand must be replaced first.
HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&#34;", "'": "&#39;"}


def strip(text: Column | str) -> Column:
    """Strip surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize(text: Column | str) -> Column:
    """Strip and lowercase text for comparing addresses and headers."""
    return lower(strip(text))


def has_text(text: Column | str) -> Column:
    """Check whether a value is neither null nor empty. Never returns null."""
    return coalesce(text, lit("")) != ""


def is_well_formed(address: Column | str) -> Column:
    """Check whether an address has exactly one @, text on both sides and no whitespace."""
    part = f"[^@{SPACE_CLASS}]++"
    return regexp_like(address, lit(rf"\A{part}@{part}\z"))


def mail_host(address: Column | str) -> Column:
    """Return the domain after the last @ of an email address, or null if there is no @."""
    return when(contains(address, lit("@")), substring_index(address, "@", -1))


def escape_html(text: Column | str) -> Column:
    """Escape text for use in HTML elements and attribute values."""
    for character, entity in HTML_ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def csv_field(value: Column) -> Column:
    """Format a value as a CSV field, quoting only when needed. Null becomes an empty field."""
    text = coalesce(value.cast("string"), lit(""))
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def to_csv_line(*columns: str) -> Column:
    """Format the named columns as a CSV record terminated by a line feed."""
    fields = [csv_field(col(name)) for name in columns]
    return concat(concat_ws(",", *fields), lit("\n"))
