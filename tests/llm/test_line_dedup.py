"""Test that duplicate lines are kept in only one document, regardless of range partitioning."""

import random

import pytest

from idlewatch.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from tests.helpers import sort_rows, settings, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import prose, table

COPYRIGHT_NOTICE = "All rights are reserved here."


def cleaned(spark, rows, **options):
    docs = table(spark, rows)
    return collect_tuples(
        apply_keep_bitmaps(docs, build_keep_bitmaps(docs, **options)), "doc_id", "text"
    )


@pytest.mark.parametrize(("n_ranges", "batch_size"), [(1, 7), (37, 2)])
def test_dedup_across_partitions_and_batches_matches_brute_force(
    spark, n_ranges, batch_size
):
    rng = random.Random(n_ranges)
    lines = (
        [COPYRIGHT_NOTICE] * 60 + [prose(n, 8) for n in range(150)] + ["short", ""] * 10
    )
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 9)))) for n in range(-5, 100)
    ]
    spark_conf = {
        "spark.sql.shuffle.partitions": str(n_ranges),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size),
    }
    with settings(spark, spark_conf):
        result = cleaned(spark, rows)
    assert result == [
        (n, "\n".join(kept_lines))
        for n, kept_lines in brute_force.deduplicate_lines(rows)
    ]


def test_keys_normalize_only_ascii_case_and_whitespace_and_count_code_points(spark):
    rows = [
        (1, f"\t{COPYRIGHT_NOTICE.upper()}\r\n{'é' * 19}\n{'😀' * 20}\n{'É' * 20}"),
        (
            2,
            f"{COPYRIGHT_NOTICE}\x0b\n{'é' * 19}\n{'😀' * 20}\n{'é' * 20}\n\xa0{COPYRIGHT_NOTICE}",
        ),
        (
            3,
            f"{COPYRIGHT_NOTICE}\n{'é' * 19}\n{'😀' * 20}\n{'é' * 20}\n{COPYRIGHT_NOTICE}\n",
        ),
    ]
    assert cleaned(spark, rows) == [
        (1, f"{'é' * 19}\n{'É' * 20}"),
        (2, f"{'é' * 19}\n{'é' * 20}\n\xa0{COPYRIGHT_NOTICE}"),
        rows[2],
    ]


def test_handles_nulls_and_duplicate_rows(spark):
    duplicate_text = prose(0, 9)
    rows = [
        (1, None),
        (2, ""),
        (None, COPYRIGHT_NOTICE),
        (3, COPYRIGHT_NOTICE),
        (4, f"a\n{COPYRIGHT_NOTICE}"),
        (4, COPYRIGHT_NOTICE),
    ]
    rows += [(5, duplicate_text), (5, duplicate_text), (6, duplicate_text)]
    assert cleaned(spark, rows) == sort_rows(
        [*rows[:2], (None, ""), (3, ""), *rows[4:]]
    )


def test_keep_bitmap_is_run_length_encoded(spark):
    long_text = "\n".join(["mine"] * 30_000 + [COPYRIGHT_NOTICE] * 20_000 + ["mine"])
    rows = [(1, long_text, 0), (2, COPYRIGHT_NOTICE, 0), (3, COPYRIGHT_NOTICE, 0)]
    docs = table(spark, rows, "doc_id long, text string, n_chars long")
    bitmaps = build_keep_bitmaps(docs)
    assert collect_tuples(bitmaps, "doc_id", "n_lines", "n_dropped", "keep") == [
        (1, 50_001, 20_000, [(0, 30_000), (50_000, 1)]),
        (2, 1, 1, []),
        (3, 1, 0, [(0, 1)]),
    ]
    result = apply_keep_bitmaps(docs, bitmaps)
    assert result.dtypes == docs.dtypes
    assert collect_tuples(result, "doc_id", "n_chars")[0] == (1, 30_001 * 5 - 1)


def test_empty_input(spark):
    assert build_keep_bitmaps(table(spark, [])).count() == 0
