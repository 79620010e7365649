"""Parsing and arithmetic for local timestamps.

All functions use ``TIMESTAMP_NTZ``, so neither the session time zone nor a daylight saving
transition can move an account across a threshold.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    datediff,
    expr,
    extract,
    floor,
    hour,
    lit,
    make_dt_interval,
    regexp_replace,
    timestamp_add,
    try_to_timestamp,
    unix_date,
    unix_micros,
    weekday,
)

from idlewatch.functions.text import SPACE_CLASS

# Supported login date formats: d/M/yyyy, d-M-yyyy, d.M.yyyy, yyyy-M-d and d/M/yy, each with
# an optional time of day and surrounding whitespace.
_START = rf"\A[{SPACE_CLASS}]*+"
_END = rf"[{SPACE_CLASS}]*+\z"
_YEAR = r"(?!0000)\d{4}"
_TIME = r"\d\d?:\d\d(?::\d\d(?:\.\d{1,6})?)?"
_YEAR_LAST = rf"{_START}(\d\d?)([/.-])(\d\d?)\2({_YEAR})( {_TIME})?{_END}"
_YEAR_FIRST = rf"{_START}({_YEAR}-\d\d?-\d\d?(?:[ T]{_TIME})?){_END}"
_SHORT_YEAR = rf"{_START}(\d\d?)(/)(\d\d?)/(\d\d)( {_TIME})?{_END}"

# Regex replacements that convert each format to an ISO string.
_DAY_FIRST = {_YEAR_LAST: "$4-$3-$1$5", _YEAR_FIRST: "$1", _SHORT_YEAR: "20$4-$3-$1$5"}
_MONTH_FIRST = {_YEAR_LAST: "$4-$1-$3$5", _SHORT_YEAR: "20$4-$1-$3$5"}


def parse_day_first(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a day-first or year-first timestamp. Return null for other formats or invalid dates.

    ``extra_formats`` are Spark datetime patterns, tried in order as fallbacks.
    """
    fallbacks = [_parse_pattern(text, pattern) for pattern in extra_formats]
    return coalesce(_parse_date_formats(text, _DAY_FIRST), *fallbacks)


def parse_month_first(text: Column) -> Column:
    """Parse a month-first timestamp. Return null for year-first input."""
    return _parse_date_formats(text, _MONTH_FIRST)


def _parse_date_formats(text: Column, replacements: dict[str, str]) -> Column:
    # Other formats fall through to ".*", which leaves the groups empty so the cast returns null.
    # This validates and reformats the string in a single pass.
    candidates = [
        regexp_replace(text, rf"(?s){pattern}|\A.*", replacement).try_cast(
            "timestamp_ntz"
        )
        for pattern, replacement in replacements.items()
    ]
    return coalesce(*candidates)


def _parse_pattern(text: Column, pattern: str) -> Column:
    # The explicit UTC offset makes the result independent of the session time zone.
    instant = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), local_time(date(1970, 1, 1))
    )


def local_time(moment: date | datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. A date is interpreted as 00:00 on that day."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def add_days(timestamp: Column, days: Column | int) -> Column:
    """Add a number of 24-hour days to a timestamp."""
    return timestamp + make_dt_interval(lit(days))


def next_midnight(timestamp: Column) -> Column:
    """Return the first date whose 00:00 is at or after ``timestamp``."""
    return date_add((timestamp - expr("INTERVAL 1 MICROSECOND")).cast("date"), 1)


def elapsed_days(timestamp: Column, as_of: Column | date) -> Column:
    """Return floored days from ``timestamp`` to 00:00 on ``as_of``; later that day gives -1."""
    return datediff(lit(as_of), next_midnight(timestamp))


def days_between(start: Column, end: Column) -> Column:
    """Return the number of whole 24-hour days from ``start`` to a later ``end``."""
    return extract(lit("DAY"), end - start)


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return (end - start).cast("decimal(20, 6)").cast("double") / 3600


def hour_start(timestamp: Column) -> Column:
    """Truncate to the hour, avoiding ``date_trunc`` because it uses the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def period_number(timestamp: Column, days: int) -> Column:
    """Return the index of the ``days``-day period containing ``timestamp``, from the Unix epoch."""
    return floor(unix_date(timestamp.cast("date")) / days)


def is_weekend(timestamp: Column) -> Column:
    """Check whether a timestamp or date falls on a Saturday or Sunday."""
    return weekday(timestamp) >= 5
