"""Test column functions against hand-computed values and the Python standard library."""

import csv
import email
import email.policy
import io
import sys
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, regexp_replace

from idlewatch.functions import bitmaps, dates, html, mime, names, text
from idlewatch.functions.status import days_idle, classify_status
from idlewatch.policy import DEFAULT_POLICY, Policy

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)
texts = st.lists(
    st.text(alphabet=' \t\r\n\xa0\x1f,"\\aÑΣİẞ@<&🌵', max_size=8), min_size=40
)


def apply(spark, column_fn, values, dtype="string") -> list:
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {dtype}"
    ).coalesce(1)
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_cases(spark, column_fn, cases: dict, dtype="string") -> None:
    assert dict(zip(cases, apply(spark, column_fn, cases, dtype))) == cases


def test_whitespace_constant_matches_python_isspace():
    assert text.WHITE_SPACE == "".join(
        c for c in map(chr, range(sys.maxunicode)) if c.isspace()
    )


def test_whitespace_regex_matches_whitespace_constant(spark):
    all_chars = "".join(
        chr(code) for code in range(0x11000) if not 0xD800 <= code < 0xE000
    )
    non_whitespace = f"[^{text.SPACE_CLASS}]"
    assert_cases(
        spark,
        lambda value: regexp_replace(value, non_whitespace, ""),
        {all_chars: text.WHITE_SPACE},
    )


@few_examples
@given(values=texts)
def test_normalize_strips_and_lowercases(spark, values):
    expected = [value.strip().lower() for value in values]
    assert apply(spark, text.normalize, [*values, None]) == [*expected, None]


@few_examples
@given(values=texts)
def test_csv_fields_round_trip(spark, values):
    record = ",".join(apply(spark, text.csv_field, values))
    assert list(csv.reader(io.StringIO(record, newline=""))) == [values]


def test_email_validation_and_host_extraction(spark):
    malformed = ["a@", "@b", "a@b@c", "ab", "a b@c", "a@b\n", "a\xa0b@c"]
    assert_cases(
        spark, text.is_well_formed, {"ñ@b": True} | dict.fromkeys(malformed, False)
    )
    assert_cases(
        spark, text.mail_host, {"a@b@c": "c", "a@": "", "ab": None, None: None}
    )


def test_html_is_escaped_once(spark):
    cases = {
        "<a href='x'>\"&amp;": "&lt;a href=&#39;x&#39;&gt;&#34;&amp;amp;",
        None: None,
    }
    assert_cases(spark, text.escape_html, cases)


def test_parse_day_first_accepts_supported_formats(spark):
    cases = {
        "2/4/2025": datetime(2025, 4, 2),
        "02-04-2025 8:05": datetime(2025, 4, 2, 8, 5),
        "02.04.2025 23:59:59": datetime(2025, 4, 2, 23, 59, 59),
        "2/4/99 1:02:03.5": datetime(2099, 4, 2, 1, 2, 3, 500_000),
        "2025-4-2T01:02:03.000004": datetime(2025, 4, 2, 1, 2, 3, 4),
        "\t29/02/2024\xa0\n": datetime(2024, 2, 29),
        "10/10/1582": datetime(1582, 10, 10),
        # This time falls in a DST gap in the session time zone.
        "08/09/2024 0:30": datetime(2024, 9, 8, 0, 30),
    }
    assert_cases(spark, dates.parse_day_first, cases)


def test_parse_day_first_returns_null_for_invalid_input(spark):
    out_of_range = [
        "29/02/2025",
        "04/25/2025",
        "0/1/2025",
        "1/1/0000",
        "0000-1-1",
        "1/1/25 24:00",
    ]
    bad_times = [
        "1/1/25 1:60",
        "1/1/25 23:59:60",
        "1/1/25 1:5",
        "1/1/25 1:02:03.1234567",
    ]
    bad_formats = [
        "1-1-25",
        "1/1-2025",
        "2025/1/1",
        "1/1/2025T1:00",
        "1/1/2025  1:00",
        "45712",
    ]
    other_invalid = ["2025-05-04T10:00:00Z", "١/١/٢٠٢٥", "today", "2025", "", None]
    assert_cases(
        spark,
        dates.parse_day_first,
        dict.fromkeys(out_of_range + bad_times + bad_formats + other_invalid),
    )


def test_builtin_formats_take_precedence_over_extra_formats(spark):
    cases = {
        "04/25/2025": datetime(2025, 4, 25),
        "04/05/2025": datetime(2025, 5, 4),
        "20240908 0030": datetime(2024, 9, 8, 0, 30),
        "04/25/2025 and more": None,
        "nunca": None,
    }
    assert_cases(
        spark, lambda c: dates.parse_day_first(c, ["M/d/yyyy", "yyyyMMdd HHmm"]), cases
    )


def test_parse_month_first(spark):
    cases = {
        "04/25/25 1:00": datetime(2025, 4, 25, 1),
        "25/04/2025": None,
        "2025-04-05": None,
    }
    assert_cases(spark, dates.parse_month_first, cases)


@few_examples
@given(
    times=st.lists(
        st.datetimes(datetime(1990, 1, 1), datetime(2040, 1, 1)), min_size=40
    )
)
def test_elapsed_days_are_floored(spark, times):
    midnight = datetime(2025, 6, 30)
    epsilon = timedelta(microseconds=1)
    times = [
        *times,
        midnight,
        midnight - epsilon,
        midnight + epsilon,
        datetime(2024, 9, 8),
    ]
    actual = apply(
        spark,
        lambda c: dates.elapsed_days(c.cast("timestamp_ntz"), midnight.date()),
        [time.isoformat() for time in times],
    )
    assert actual == [(midnight - time).days for time in times]


def test_time_arithmetic_ignores_daylight_saving(spark):
    start, in_dst_gap = map(
        dates.local_time, (date(2024, 9, 7), datetime(2024, 9, 8, 0, 30))
    )
    result_df = spark.range(1).select(
        dates.hours_between(start, in_dst_gap),
        dates.days_between(start, in_dst_gap),
        dates.add_days(start, 1),
        dates.hour_start(in_dst_gap),
    )
    assert tuple(result_df.first()) == (
        24.5,
        1,
        datetime(2024, 9, 8),
        datetime(2024, 9, 8),
    )


def test_counts_distinct_values_below_each_limit(spark):
    numbers = [None, -1, 0, 0, 29, 30, 63, 64, 127, 128, 179, 180, 191]
    limits = [1, 30, 64, 65, 180]
    count_exprs = [bitmaps.count_distinct_below(col("n"), limit) for limit in limits]
    counts = spark.createDataFrame(zip(numbers), "n INT").agg(*count_exprs).first()
    assert list(counts) == [len(set(numbers) & set(range(limit))) for limit in limits]


def test_thresholds_are_inclusive(spark):
    cases = {
        -1: "Activo",
        89: "Activo",
        90: "Inactivo",
        119: "Inactivo",
        120: "Desactivado",
    }
    assert_cases(
        spark, lambda days: classify_status(days, DEFAULT_POLICY), cases, "int"
    )
    assert_cases(
        spark,
        lambda login: days_idle(login, DEFAULT_POLICY),
        {None: 999},
        "timestamp_ntz",
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"inactive_days": 0},
        {"inactive_days": 121},
        {"grace_days": -1},
        {"sender": "a@b\nBcc: c@d"},
    ],
)
def test_policy_rejects_invalid_values(wrong):
    with pytest.raises(ValueError):
        Policy(**wrong)


def test_render_does_not_expand_placeholders_in_values(spark):
    template = "{a:100%} {{A}}{{  A }}{{B}}{{C}}{{A-}}{{{A}}}"
    cases = {
        "{{B}}$1": "{a:100%} {{B}}$1{{B}}$17{{A-}}{{{B}}$1}",
        None: "{a:100%} 7{{A-}}{}",
    }
    assert_cases(
        spark, lambda value: html.render(template, {"A": value, "B": lit(7)}), cases
    )


def test_manager_display_name_falls_back_to_id(spark):
    cases = {"Ana": "Ana", " ": " ", "": "Jefatura 7", None: "Jefatura 7"}
    assert_cases(spark, lambda name: html.manager_display_name(name, lit(7)), cases)


def test_normalizes_name_variants(spark):
    variants = ["Ana Núñez", "Ana Núñez, (externa)", "Ana Núñez\nturno B", "NUÑEZ,Ana"]
    variants += [
        "Ana Nu\N{COMBINING ACUTE ACCENT}ñez<td>",
        'Ana Núñez "la jefa"',
        "ana.nunez",
    ]
    long_names = dict.fromkeys(
        [" ANA  SOL NUNEZ Soto", "Núñez Soto, Ana Sol"], "ana sol nunez soto"
    )
    too_short = dict.fromkeys(["Ana", "", "<b>Ana Núñez", None])
    assert_cases(
        spark,
        names.whole_name,
        dict.fromkeys(variants, "ana nunez") | long_names | too_short,
    )


@pytest.mark.parametrize("banner", [None, ("banner.png", bytes(range(256)))])
def test_mime_messages_round_trip(spark, banner):
    bodies = ["", "--=_related--\r\n.\nÑ🌵 " * 40]
    headers = lit("from@example.com"), lit("to@example.com"), lit("Notificación")
    assets_df = (
        spark.createDataFrame([banner], ["file_name", "file_bytes"]) if banner else None
    )
    banner_part = mime.build_banner_part(assets_df)
    raw_messages = apply(
        spark, lambda body: mime.build_mime_message(*headers, body, banner_part), bodies
    )
    for body, eml in zip(bodies, raw_messages):
        assert eml.isascii() and max(map(len, eml.split("\r\n"))) <= 78
        message = email.message_from_string(eml, policy=email.policy.default)
        assert (message["From"], message["To"]) == (
            "from@example.com",
            "to@example.com",
        )
        assert message["Subject"] == "Notificación"
        parts = list(message.walk())
        assert not any(part.defects for part in parts)
        types = ["multipart/related", "multipart/alternative", "text/html"]
        assert [part.get_content_type() for part in parts] == types + [
            "image/png"
        ] * bool(banner)
        assert parts[2].get_content() == body
        if banner:
            image = parts[3]
            assert (image.get_filename(), image.get_content()) == banner
            assert image["Content-ID"] == "<bannerimage>" and not image.is_attachment()


def test_header_validation_accepts_only_visible_ascii(spark):
    unsafe = ["a@b\nBcc: c@d", "a@b\n", "a b@c", "ñ@b", "a\x7f@b", ""]
    assert_cases(
        spark, mime.fits_header, {"a+1@b.example": True} | dict.fromkeys(unsafe, False)
    )
