"""Test site priors and the quality and language operators that use them. Hosts are synthetic."""

import pytest
from pyspark.sql.functions import col

from idlewatch.llm.columns import extract_host, extract_first_path_segment
from idlewatch.llm.language import fit_language_model, identify_languages
from idlewatch.llm.priors import with_site_priors
from idlewatch.llm.quality import fit_quality_classifier, score_quality
from tests.helpers import collect_tuples
from tests.llm.corpora import SYLLABLES, prose, table

WEB_SCHEMA = "doc_id long, text string, url string, declared string"


def junk(seed) -> str:
    """Generate deliberately corrupted, low-quality text."""
    return prose(seed).upper().replace(" ", "!!! ")


@pytest.fixture(scope="module")
def quality_models(spark):
    docs = table(spark, [(n, junk(n) if n % 4 == 0 else prose(n)) for n in range(200)])
    labels = [(n, n % 4 == 0) for n in range(200)] + [
        (0, True),
        (None, True),
        (300, None),
    ]
    return fit_quality_classifier(
        docs, spark.createDataFrame(labels, "doc_id long, junk boolean")
    )


@pytest.fixture(scope="module")
def language_model(spark):
    """Fit a model on three languages that all contain the word "taxi"."""
    languages = [*SYLLABLES] * 30
    rows = [
        (n, f"{prose(n, lang=lang)} taxi", lang) for n, lang in enumerate(languages)
    ]
    rows += [(100, "x", None), (101, None, "en")]
    docs = table(spark, rows, "doc_id long, text string, lang string")
    return fit_language_model(docs, docs, sample_size=60)


def test_extracts_host_and_first_path_segment(spark):
    cases = [
        ("HTTPS://me@Blog.Example.org:8080/news/1?a=/b/", "blog.example.org", "news"),
        ("example.org/a/b/c", "example.org", "a"),
        ("http://example.org/page", "example.org", None),
        ("src1", "src1", None),
    ]
    urls = table(spark, [(None,), ("",), *cases], "url string")
    actual = collect_tuples(
        urls.select("url", extract_host(urls.url), extract_first_path_segment(urls.url))
    )
    assert actual == [(None, None, None), ("", None, None), *cases]


def test_priors_are_leave_one_out_and_shrink_small_sites_more(spark):
    def make_site_rows(host, path, n_rows, positive_rate):
        return [
            (host, path, [float(k < positive_rate * n_rows)]) for k in range(n_rows)
        ]

    rows = [
        row
        for h in range(20)
        for p in "ab"
        for row in make_site_rows(f"h{h}", p, 20, 0.1 + h % 2 * 0.3)
    ]
    rows += (
        make_site_rows("large", "a", 200, 1)
        + make_site_rows("small", "a", 3, 1)
        + make_site_rows("single", "a", 1, 1)
    )
    rows += make_site_rows(None, None, 50, 1)
    sites = spark.createDataFrame(rows, "host string, path string, x array<double>")
    smoothed_df = with_site_priors(sites, "x", 1, ["host", "path"])
    priors = dict(collect_tuples(smoothed_df, "host", col("prior")[0]))
    global_mean = sum(x for *_, (x,) in rows) / len(rows)
    assert (
        priors["single"]
        == pytest.approx(priors[None])
        == pytest.approx(global_mean, abs=0.001)
    )
    assert global_mean + 0.05 < priors["small"] < 0.95 < priors["large"] < 1


def test_path_prior_shifts_posterior_without_overriding_strong_text_evidence(
    spark, quality_models
):
    rows = [
        (
            1000 * h + n,
            make_typical(n) if n % 8 else make_outlier(n),
            f"h{h}.example/{path}/1",
        )
        for h in range(1, 5)
        for path, make_typical, make_outlier in (
            ("spam", junk, prose),
            ("news", prose, junk),
        )
        for n in range(24)
    ]
    rows += [(1, prose("x"), "h1.example/spam/2"), (2, prose("x"), "h1.example/news/2")]
    rows += [(3, junk("x"), "h1.example/news/3")]
    scored_df = score_quality(table(spark, rows, WEB_SCHEMA), quality_models, "url")
    in_spam, in_news, corrupt = sorted(scored_df.filter("doc_id < 9").collect())
    assert in_spam.text_junk == in_news.text_junk
    assert in_spam.prior_junk > 0.75 > 0.25 > in_news.prior_junk
    assert in_spam.p_junk > in_spam.text_junk > in_news.p_junk
    assert (in_spam.keep, in_news.keep, corrupt.keep) == (True, True, False)


def test_score_quality_handles_edge_case_rows(spark, quality_models):
    rows = [
        (None, prose(1)),
        (1, None, "a/b/"),
        (2, " ?", ""),
        *[(3, prose(2), "::")] * 2,
    ]
    docs = table(spark, [*rows, (4, f"{junk(1)} " * 3000)], WEB_SCHEMA)
    keep_flags = collect_tuples(
        score_quality(docs, quality_models, "url"), "doc_id", "keep"
    )
    assert keep_flags == [
        (None, True),
        (1, False),
        (2, False),
        (3, True),
        (3, True),
        (4, False),
    ]
    assert (
        score_quality(table(spark, [], WEB_SCHEMA), quality_models, "url").count() == 0
    )


def test_without_labels_quality_passes_and_language_is_undetermined(spark):
    docs = table(spark, [(1, prose(1))], WEB_SCHEMA)
    models = fit_quality_classifier(
        docs, spark.createDataFrame([], "doc_id long, junk boolean")
    )
    assert collect_tuples(score_quality(docs, models, "url"), "keep") == [(True,)]
    model = fit_language_model(
        docs, spark.createDataFrame([], "doc_id long, lang string")
    )
    assert collect_tuples(identify_languages(docs, model), "language", "keep") == [
        ("und", False)
    ]


def test_context_signals_determine_language_only_for_ambiguous_text(
    spark, language_model
):
    domain_by_lang = {"en": "example.com", "de": "example.de", "es": "example.es"}
    rows = [
        (100 + n, prose(n, lang=lang), f"http://site{n % 6}{domain}/", lang.upper())
        for lang, domain in domain_by_lang.items()
        for n in range(60)
    ]
    rows += [
        (200 + n, prose(n, lang="es"), "http://hola.site0example.com/")
        for n in range(20)
    ]
    rows += [
        (1, "taxi", "http://new.de/"),
        (2, "taxi", "http://hola.site0example.com/"),
        (3, "taxi", "http://site1example.com/"),
        (4, "taxi", None, "de-AT"),
        (5, prose("x"), "http://site0example.de/", "de"),
    ]
    predictions = identify_languages(
        table(spark, rows, WEB_SCHEMA), language_model, "url", "declared"
    )
    languages = collect_tuples(predictions.filter("doc_id < 9"), "doc_id", "language")
    assert languages == [(1, "de"), (2, "es"), (3, "en"), (4, "de"), (5, "en")]


def test_identify_languages_handles_edge_case_rows(spark, language_model):
    rows = [(None, prose(1)), (1, None), (2, "12 + 3"), (3, "Это совсем другой язык")]
    rows += [
        *[(4, prose(4, lang="es"))] * 2,
        (5, f"{prose(5, 999)} {prose(5, 200_000, 'de')}"),
    ]
    predictions = identify_languages(
        table(spark, rows), language_model, accepted=["de", "en"]
    )
    assert collect_tuples(predictions, "doc_id", "language", "keep") == [
        (None, "en", True),
        *[(n, "und", False) for n in (1, 2, 3)],
        *[(4, "es", False)] * 2,
        (5, "de", True),
    ]
    assert identify_languages(table(spark, []), language_model).count() == 0
