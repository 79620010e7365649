"""Test PII patterns and identifying terms. All addresses, numbers and names are synthetic."""

import random

from idlewatch.llm.personal_data import find_personal_data, sanitise
from tests.helpers import sort_rows, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import table

CARD = "4111 1111-1111 1111"


def collect_spans(spans_df, with_terms=False) -> dict:
    return {
        row.doc_id: [
            (s.kind, s.start, s.end)
            for s in row.spans
            if with_terms or s.kind != "term"
        ]
        for row in spans_df.collect()
    }


def test_random_near_misses_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *"ab1290@._+- ()\né😀",
        "x@y.z",
        "10.0.0.255",
        "256",
        "007",
        CARD,
        "+1 (555) 010-9999",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 25)))) for n in range(3000)
    ]
    rows += [(-1, "a@b.c_d@e.f"), (-2, "999.1.1.1.1"), (-3, "+3 0569 309 025 904")]
    expected = {
        doc_id: spans
        for doc_id, text in rows
        if (spans := brute_force.base_spans(text))
    }
    assert collect_spans(find_personal_data(table(spark, rows))) == expected
    assert [kind for kind, *_ in expected[-3]] == ["phone", "card"]


def test_identifying_terms_are_generalised_or_removed(spark):
    rows = [
        (n, f"the harbour report number {'abcdefghij'[n % 10]}") for n in range(200)
    ]
    rows += [
        (201, "the Harpsichord report by ana@example.org on zyxmosis"),
        (202, "é zyxmosis, the harpsichord and ANA@example.org"),
        (203, "the lonely report by bo@example.org"),
    ]
    docs = table(spark, rows)
    result = sanitise(docs, find_personal_data(docs))
    assert result.dtypes == docs.dtypes
    assert collect_tuples(result, "doc_id", "text") == [
        *rows[:200],
        (201, "the har* report by <email> on "),
        (202, "é , the har* and <email>"),
        (203, "the lonely report by <email>"),
    ]


def test_terms_common_in_corpus_are_not_flagged(spark):
    rows = [(n, "the zyxmosis report" if n < 60 else "the report") for n in range(200)]
    rows += [(n, "ana@example.org zyxmosis") for n in (201, 202)]
    spans = collect_spans(find_personal_data(table(spark, rows)), with_terms=True)
    assert spans == {201: [("email", 0, 15)], 202: [("email", 0, 15)]}


def test_handles_protected_names_overlaps_nulls_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "1.2.3.4"),
        (3, "x 1.2.3.4@a.b!"),
        (3, "x 1.2.3.4@a.b!"),
    ]
    docs = table(spark, [*rows, (3, "ÍRIS SOTO, not Íris Sotomayor")])
    result = sanitise(docs, find_personal_data(docs, protected_names=["Íris Soto"]))
    assert collect_tuples(result, "doc_id", "text") == sort_rows(
        [
            *rows[:2],
            (None, "<ip>"),
            *[(3, "x <email><ip>!")] * 2,
            (3, "<name>, not Íris Sotomayor"),
        ]
    )


def test_updates_n_chars_only_for_sanitised_rows(spark):
    rows = [(1, "é ana@example.org", 17), (2, "nothing here", 99), (3, None, None)]
    docs = table(spark, rows, "doc_id long, text string, n_chars long")
    result = sanitise(docs, find_personal_data(docs))
    assert collect_tuples(result, "doc_id", "text", "n_chars") == [
        (1, "é <email>", 9),
        *rows[1:],
    ]


def test_long_character_runs_do_not_overflow_or_hide_later_matches(spark):
    runs = ["7" * 500_000, "a" * 500_000, "1 " * 250_000, "1." * 250_000 + "999"]
    rows = [(n, f"{run}; a@b.c") for n, run in enumerate(runs)] + [
        (9, "a@b" + ".c" * 100_000)
    ]
    spans = collect_spans(find_personal_data(table(spark, rows)))
    assert [spans[n][-1] for n in range(4)] == [
        ("email", len(r) + 2, len(r) + 7) for r in runs
    ]
    assert len(spans[3]) == 62_501 and spans[9] == [("email", 0, 200_003)]


def test_empty_input(spark):
    assert find_personal_data(table(spark, [])).count() == 0
