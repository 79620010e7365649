"""Test the LLM jobs on sample tables against SQL, brute-force references and held-out labels."""

import html
import re
from collections import Counter, defaultdict
from hashlib import sha256
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col

from idlewatch.llm import jobs
from idlewatch.llm.quality import fit_quality_classifier, score_quality
from tests.helpers import assert_job_matches_sql, only_scalable_plans, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import stored


@pytest.fixture(autouse=True)
def no_cross_joins_or_row_by_row_python():
    with only_scalable_plans():
        yield


@pytest.fixture
def no_python():
    forbidden_operators = re.compile("Cartesian|NestedLoop|Python|Arrow|Pandas")
    with mock.patch("tests.helpers._UNSCALABLE", forbidden_operators):
        yield


@pytest.fixture(scope="module")
def documents(sample_data):
    return sorted(stored(sample_data, "documents", "doc_id", "text"))


def test_repeated_lines(spark, sample_data):
    assert assert_job_matches_sql(spark, jobs.repeated_lines, sample_data) > 0


def test_benchmark_overlap(spark, sample_data, no_python):
    assert assert_job_matches_sql(spark, jobs.benchmark_overlap, sample_data) > 0


def test_personal_data_spans(spark, sample_data, documents, no_python):
    rows = sorted(jobs.personal_data_spans(spark, sample_data).collect())
    for row, (doc_id, text) in zip(rows, documents, strict=True):
        base_spans = [":".join(map(str, span)) for span in brute_force.base_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in base_spans)
            for kind in jobs.BASE_KINDS
        ]
        assert row[:6] == (
            doc_id,
            *counts,
            sha256(",".join(base_spans).encode()).hexdigest(),
        )
        assert re.findall(r"(?:email|ip|card|phone):\d+:\d+", row.spans) == base_spans
        assert base_spans or not row.spans
    assert any(row.n_term for row in rows)


def test_page_texts(spark, sample_data):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n".join(" ".join(words) for words in block_words if words)

    pages = sorted(stored(sample_data, "pages", "page_id", "url", "html"))
    expected = [
        (n, url, extract_article(page), len(extract_article(page)))
        for n, url, page in pages
    ]
    assert collect_tuples(jobs.page_texts(spark, sample_data)) == expected


def test_near_duplicate_groups(spark, sample_data, documents):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in documents}
    groups = brute_force.hamming_groups(fingerprints.values(), 3)
    first_ids = {}
    expected = [
        (n, f"{fp:016x}", first_ids.setdefault(groups[fp], n))
        for n, fp in fingerprints.items()
    ]
    assert collect_tuples(jobs.near_duplicate_groups(spark, sample_data)) == expected


def test_repeated_passages(spark, sample_data, documents):
    texts = [text.encode() for _, text in documents]
    expected = []
    for (doc_id, _), text, spans in zip(
        documents, texts, brute_force.find_duplicate_spans(texts, 200)
    ):
        deduplicated = brute_force.remove_spans(text, spans)
        counts = len(text), len(text) - len(deduplicated), len(spans)
        expected.append((doc_id, *counts, sha256(deduplicated).hexdigest()))
    assert collect_tuples(jobs.repeated_passages(spark, sample_data)) == expected


def test_nearest_neighbours_meets_recall_target(spark, large_data):
    ids, embeddings = map(
        np.array, zip(*stored(large_data, "embeddings", "vec_id", "embedding"))
    )
    neighbours_df = jobs.nearest_neighbours(spark, large_data)
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    expected = {
        (query_id, neighbour_id)
        for query_id, query in zip(ids[ids % 20 == 0], embeddings[ids % 20 == 0])
        for neighbour_id in ids[ids != query_id][
            np.argsort(-embeddings[ids != query_id] @ query)[:20]
        ]
    }
    pairs = collect_tuples(neighbours_df, "query_id", "vec_id")
    assert len(pairs) == len(expected) and len(
        expected.intersection(pairs)
    ) >= 0.9 * len(expected)


def test_quality_on_held_out_labels(spark, large_data):
    docs = jobs.read_table(spark, large_data, "documents")
    labels = jobs.read_table(spark, large_data, "labels").select(
        "doc_id",
        (col("quality") == 0).alias("junk"),
        (col("toxic") == 1).alias("toxic"),
    )
    models = fit_quality_classifier(docs, labels.where("doc_id % 3 > 0"))
    scored_df = score_quality(docs, models, col("source"))
    held_out = scored_df.join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    assert (
        np.mean([row.keep for row in held_out if not row.junk and not row.toxic]) > 0.99
    )
    assert np.mean([row.keep for row in held_out if row.junk]) < 0.05
    assert np.mean([row.keep for row in held_out if row.toxic]) < 0.1


def test_document_quality_reports_every_document(spark, sample_data):
    actual = collect_tuples(
        jobs.document_quality(spark, sample_data), "doc_id", "host", "path", "keep"
    )
    expected_keys = sorted(stored(sample_data, "documents", "doc_id", "source", "lang"))
    assert [row[:3] for row in actual] == expected_keys
    assert 0.6 < np.mean([keep for *_, keep in actual]) < 0.9


def test_corpus_languages_accuracy_with_half_of_labels_held_out(spark, large_data):
    predictions = {
        row[:2]: row.language
        for row in jobs.corpus_languages(spark, large_data).collect()
    }
    docs = stored(large_data, "documents", "doc_id", "lang")
    pages = stored(large_data, "pages", "page_id", "url")
    assert len(predictions) == len(docs) + len(pages)
    assert np.mean([predictions[doc_id, None] == lang for doc_id, lang in docs]) > 0.98
    assert (
        np.mean(
            [predictions[None, page_id] == url.split("/")[3] for page_id, url in pages]
        )
        > 0.98
    )


def test_mixing_rates_flatten_language_distribution(spark, sample_data, no_python):
    languages = dict(stored(sample_data, "documents", "doc_id", "lang"))
    before, after = Counter(), defaultdict(float)
    for row in jobs.mixing_rates(spark, sample_data).collect():
        before[languages[row.doc_id]] += row.n_tokens
        after[languages[row.doc_id]] += row.n_tokens * row.rate
    scale = before.total() / sum(tokens**0.5 for tokens in before.values())
    assert after == pytest.approx(
        {lang: n**0.5 * scale for lang, n in before.items()}, rel=0.03
    )
