"""Score document quality using hierarchical empirical Bayes.

A logistic classifier computes a likelihood ratio for each defect type from the text. The prior is
estimated from other documents with the same host and path, and shrunk towards the corpus mean when
there are few of them. Strong text evidence dominates, while ambiguous texts rely on the site prior.
"""

import math
import operator
import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    transform,
    when,
)

from idlewatch.llm.columns import extract_host, extract_first_path_segment
from idlewatch.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    sample_labelled_texts,
)
from idlewatch.llm.priors import with_site_priors
from idlewatch.llm.tasks import map_column
from idlewatch.session import release, stage, store_with_metrics

_PROSE_PUNCTUATION = ".,;:'\"()-?"
_CHARACTER_CLASSES = [
    list(characters.encode())
    for characters in (
        string.ascii_uppercase,
        string.digits,
        _PROSE_PUNCTUATION,
        "".join(char for char in string.punctuation if char not in _PROSE_PUNCTUATION),
        string.whitespace,
    )
]
_CHARACTER_CLASS_MASKS = np.array(
    [np.isin(np.arange(256), codes) for codes in _CHARACTER_CLASSES], float
)
_N_STYLE_FEATURES = len(_CHARACTER_CLASSES) + 3
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Prefix stems let rare word forms share features with common ones.
_STEM_BYTES = (4, 6)
# Minimum G statistic for selecting a term; about one term in 100,000 reaches it by chance.
_MIN_G_STATISTIC = 20.0
_RIDGE_PENALTY = 0.3
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class DefectModel:
    """Logistic regression model for one defect, using style and term-presence features."""

    intercept: float
    style_weights: np.ndarray
    term_weights: Mapping[bytes, float]
    base_log_odds: float

    def log_odds(self, style: list[float], terms: set[bytes]) -> float:
        """Return the log odds of the defect for a text drawn from the training distribution."""
        matched_terms = sorted(terms.intersection(self.term_weights))
        term_score = sum(map(self.term_weights.get, matched_terms))
        return self.intercept + float(self.style_weights @ style) + term_score


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, sample_size: int = 10_000, n_terms: int = 256
) -> dict[str, DefectModel]:
    """Fit one model per boolean column of ``labels`` other than ``doc_id``; true marks a defect.

    At most ``sample_size`` labelled documents are read in full. Spark selects the ``n_terms`` most
    predictive terms per defect, and only the reduced feature table is collected. Null labels are
    ignored. If there are no labels, the model predicts a probability of 0.1 for every text.
    """
    defects = [name for name in labels.columns if name != "doc_id"]
    label_arrays = labels.select(
        "doc_id", array(*[labels[name] for name in defects]).alias("marks")
    )
    sample = sample_labelled_texts(docs, label_arrays, sample_size)
    flags = [col("marks")[k] for k in range(len(defects))]
    examples, class_counts = store_with_metrics(
        stage,
        map_column(
            sample.select("doc_id", "marks", col("text").cast("binary")),
            "text",
            _extract_features,
            "style array<double>, terms array<binary>",
        ),
        *[count_if(condition) for flag in flags for condition in (flag, ~flag)],
    )
    models = {}
    for k, name in enumerate(defects):
        labelled = examples.withColumn("label", flags[k]).filter(isnotnull("label"))
        models[name] = _fit_defect_model(
            labelled, class_counts[2 * k], class_counts[2 * k + 1], n_terms
        )
    release(examples)
    return models


def score_quality(
    docs: DataFrame,
    models: Mapping[str, DefectModel],
    url: Column | str,
    min_quality: float = 0.5,
    path: Column | None = None,
) -> DataFrame:
    """Return one row per input row, with posterior defect probabilities and a ``keep`` flag.

    For each defect, ``text_<name>`` is the probability from the text alone, ``prior_<name>`` is the
    prior from the ``host`` and ``path`` (first segment) of ``url``, and ``p_<name>`` combines both.
    ``quality`` is the probability of no defect, and ``keep`` is true if it is at least
    ``min_quality``. If the URLs are bare hosts, pass a column as ``path`` to subdivide each host.

    Text that is null or has no words contributes no evidence and gets quality 0. A null URL falls
    back to the corpus-wide prior. Duplicate rows are all counted and get the same result. Empty
    input produces an empty result.
    """

    def score_text(text: bytes) -> tuple[bool, list[float]]:
        style, terms = _extract_features(text)
        log_odds = [
            m.log_odds(style, terms) if terms else m.base_log_odds
            for m in models.values()
        ]
        return bool(terms), log_odds

    path = extract_first_path_segment(url) if path is None else path.cast("string")
    texts = select_keyed_texts(
        docs, extract_host(url).alias("host"), path.alias("path")
    )
    texts = texts.withColumn("text", col("text").cast("binary"))
    text_scores = stage(
        map_column(
            texts, "text", score_text, "has_words boolean, log_odds array<double>"
        )
    )
    text_scores = text_scores.withColumn("chances", transform("log_odds", _logistic))
    with_priors = with_site_priors(
        text_scores, "chances", len(models), ["host", "path"]
    )

    columns = []
    quality = col("has_words").cast("double")
    for k, (name, model) in enumerate(models.items()):
        prior = col("prior")[k]
        prior_log_odds = log(prior) - log(greatest(1 - prior, lit(1e-300)))
        posterior = _logistic(col("log_odds")[k] - model.base_log_odds + prior_log_odds)
        probs = {"text": col("chances")[k], "prior": prior, "p": posterior}
        columns += [
            F.round(value, 6).alias(f"{kind}_{name}") for kind, value in probs.items()
        ]
        quality *= 1 - posterior
    scored = with_priors.select(
        *DOCUMENT_KEY, "host", "path", *columns, F.round(quality, 6).alias("quality")
    )
    return scored.withColumn("keep", col("quality") >= min_quality)


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _extract_features(text: bytes) -> tuple[list[float], set[bytes]]:
    """Return a text's style features and its set of words and stems."""
    tokens = text.split()
    n_tokens = len(tokens) + 1
    char_class_counts = _CHARACTER_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    words = set(text.translate(_PUNCTUATION_TO_SPACES).lower().split())
    style = [
        *np.sqrt(char_class_counts / (len(text) + 1)).tolist(),
        math.sqrt(sum(map(operator.eq, tokens, tokens[1:])) / n_tokens),
        math.log(len(words) + 2) / math.log(n_tokens + 1),
        math.log(n_tokens),
    ]
    return style, words.union(
        *({word[:size] for word in words} for size in _STEM_BYTES)
    )


def _fit_defect_model(
    examples: DataFrame, n_positive: int, n_negative: int, n_terms: int
) -> DefectModel:
    base_log_odds = math.log((n_positive + 0.1) / (n_negative + 0.9))
    if not n_positive or not n_negative:
        return DefectModel(
            base_log_odds, np.zeros(_N_STYLE_FEATURES), {}, base_log_odds
        )
    terms = _select_predictive_terms(examples, n_positive, n_negative, n_terms)
    matched_terms = array_intersect(
        "terms", array(*map(lit, terms)).cast("array<binary>")
    )
    rows = sorted(
        examples.select(
            "doc_id", "label", "style", matched_terms.alias("terms")
        ).collect()
    )

    style = np.array([row.style for row in rows])
    mean = style.mean(axis=0)
    scale = style.std(axis=0) + 1e-3
    term_to_index = {term: index for index, term in enumerate(terms)}
    has_term = np.zeros((len(rows), len(terms)))
    for index, row in enumerate(rows):
        has_term[index, [term_to_index[bytes(term)] for term in row.terms]] = 1
    features = np.column_stack([np.ones(len(rows)), (style - mean) / scale, has_term])
    weights = _fit_logistic(features, np.array([row.label for row in rows], float))

    style_weights = weights[1 : 1 + _N_STYLE_FEATURES] / scale
    term_weights = dict(zip(terms, weights[1 + _N_STYLE_FEATURES :].tolist()))
    intercept = float(weights[0] - style_weights @ mean)
    return DefectModel(intercept, style_weights, term_weights, base_log_odds)


def _select_predictive_terms(
    examples: DataFrame, n_positive: int, n_negative: int, n_terms: int
) -> list[bytes]:
    """Return the top terms positively associated with the defect, ranked by G statistic."""
    base_rate = n_positive / (n_positive + n_negative)
    hits, n = col("hits"), col("n")

    def g_contribution(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    ranked = (
        examples.select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(count_if("label").alias("hits"), count("*").alias("n"))
        .withColumn(
            "evidence",
            g_contribution(hits, n * base_rate)
            + g_contribution(n - hits, n * (1 - base_rate)),
        )
        .filter((hits > n * base_rate) & (col("evidence") >= _MIN_G_STATISTIC))
        .orderBy(desc("evidence"), "term")
    )
    return [bytes(row.term) for row in ranked.limit(n_terms).collect()]


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits).sum()
            - labels @ logits
            + _RIDGE_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probs - labels) + _RIDGE_PENALTY * weights
        weighted = features * np.sqrt(probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted.T @ weighted + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        if gradient @ step < 1e-4:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights
