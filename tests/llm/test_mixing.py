"""Test that fitted sampling rates meet their targets, including with soft domain memberships."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from idlewatch.llm.mixing import (
    MixTargets,
    fit_domain_classifier,
    fit_mix,
    predict_domains,
    resample,
)
from tests.helpers import collect_tuples
from tests.llm.corpora import prose, table

DOC_SCHEMA = "doc_id long, text string, source string, domain string"
MEMBERSHIP_SCHEMA = (
    "doc_id long, text_hash long, source string, "
    "n_rows long, n_tokens long, posteriors array<double>"
)


def fit_test_mixture(spark, posteriors, targets, sources=("web",)):
    """Return the fitted mix, expected token count per document and sorted sampling-rate rows."""
    rows = [
        (n, 0, sources[n % len(sources)], 1, 50 + n % 7, p)
        for n, p in enumerate(posteriors)
    ]
    domains = "abc"[: len(posteriors[0])]
    mix = fit_mix(spark.createDataFrame(rows, MEMBERSHIP_SCHEMA), domains, targets)
    rate_rows = sorted(mix.rates.collect())
    return mix, np.array([row.rate * row.n_tokens for row in rate_rows]), rate_rows


def test_soft_memberships_meet_targets_within_rate_bounds(spark):
    posteriors = np.random.default_rng(0).dirichlet([2, 1, 0.7], 2000)
    targets = MixTargets(domains={"a": 30, "b": 33, "c": 37}, size=0.6, max_rate=2.5)
    mix, tokens, rate_rows = fit_test_mixture(spark, posteriors.tolist(), targets)
    target_tokens = (
        0.6 * sum(row.n_tokens for row in rate_rows) * np.array([0.3, 0.33, 0.37])
    )
    assert tokens @ posteriors == pytest.approx(target_tokens, rel=2e-3)
    assert list(mix.expected.values()) == pytest.approx(tokens @ posteriors, rel=1e-5)
    assert (
        min(row.rate for row in rate_rows) == 0
        and 2.49 < max(row.rate for row in rate_rows) <= 2.5
    )
    assert all(abs(row.n_copies - row.rate) < 1 for row in rate_rows)
    sampled_tokens = sum(row.n_copies * row.n_tokens for row in rate_rows)
    assert sampled_tokens == pytest.approx(tokens.sum(), rel=0.05)


def test_skewed_sources_match_target_weights(spark):
    sources = ["hot"] * 6 + ["books", "news", None]
    targets = MixTargets(sources={"hot": 2, "books": 1, "news": 1})
    _, tokens, rate_rows = fit_test_mixture(
        spark, [[0.9, 0.1], [0.2, 0.8]] * 450, targets, sources
    )
    shares = {
        s: tokens[[row.source == s for row in rate_rows]].sum() / tokens.sum()
        for s in sources
    }
    assert shares == pytest.approx(
        {"hot": 0.5, "books": 0.25, "news": 0.25, None: 0}, abs=0.005
    )


def test_infeasible_target_returns_closest_mix(spark):
    mix, _, rate_rows = fit_test_mixture(
        spark, [[0.6, 0.4], [0.3, 0.7]] * 20, MixTargets(domains={"a": 1})
    )
    assert {row.rate for row in rate_rows[1::2]} == {0}
    assert (
        mix.expected["b"] / mix.expected["a"] == pytest.approx(0.4 / 0.6)
        and not mix.wanted["b"]
    )


def test_rejects_invalid_targets(spark):
    with pytest.raises(ValueError, match="negative"):
        MixTargets(sources={"web": -1})
    with pytest.raises(ValueError, match="poetry"):
        fit_test_mixture(spark, [[1.0]], MixTargets(domains={"poetry": 1}))


def test_classifies_and_resamples_edge_case_rows(spark):
    languages = ["en"] * 30 + ["de"] * 10
    train_rows = [
        (n, prose(n, lang=lang), "a", lang) for n, lang in enumerate(languages)
    ]
    train_df = table(
        spark, [*train_rows, (50, None, None, "en"), (51, "x", None, None)], DOC_SCHEMA
    )
    classifier = fit_domain_classifier(train_df, train_df)
    rows = [
        (None, prose(1, 90_000)),
        (1, None),
        (2, " ", "b"),
        *[(3, prose(3, 20_000, "de"))] * 2,
    ]
    docs = table(spark, rows, DOC_SCHEMA)
    rates = fit_mix(predict_domains(docs, classifier), classifier.domains).rates
    prior = pytest.approx([10 / 41, 31 / 41], abs=1e-4)
    assert collect_tuples(
        rates, "doc_id", "n_rows", "n_tokens", "posteriors", F.round("rate", 2)
    ) == [
        (None, 1, 90_000, [0, 1], 0.87),
        (1, 1, 0, prior, 0),
        (2, 1, 0, prior, 0),
        (3, 2, 20_000, [1, 0], 1.3),
    ]
    resampled_df = resample(docs, rates)
    assert resampled_df.columns == [*docs.columns, "copy_no"]
    assert resampled_df.count() == sum(
        row.n_rows * row.n_copies for row in rates.collect()
    )


def test_empty_input(spark):
    docs = table(spark, [], DOC_SCHEMA)
    classifier = fit_domain_classifier(docs, docs)
    assert classifier.domains == ("unlabelled",)
    assert (
        fit_mix(predict_domains(docs, classifier), classifier.domains).rates.count()
        == 0
    )
