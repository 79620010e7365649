"""Language identification that combines text features with source metadata.

A language's posterior is the product of three factors: the likelihood of the text's byte trigrams,
the likelihood of the language tag declared in the markup, and a prior smoothed hierarchically from
the corpus through the top-level domain (TLD) and domain to the host. Only the first is fitted on
labels. The other two are estimated from all rows, so the reliability of a tag, TLD or host is
learned from the corpus itself.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrays_zip,
    col,
    element_at,
    inline,
    isnotnull,
    lit,
    log,
    lower,
    regexp_extract,
    substring_index,
    when,
    zip_with,
)

from idlewatch.llm.columns import extract_domain, extract_host, softmax
from idlewatch.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    sample_labelled_texts,
)
from idlewatch.llm.priors import with_site_priors
from idlewatch.llm.tasks import map_column
from idlewatch.session import stage

UNDETERMINED = "und"

_BUCKET_BITS = 17
_N_BUCKETS = 1 << _BUCKET_BITS
_NON_LETTERS = (string.punctuation + string.digits).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
# Smoothing weight: the assumed fraction of out-of-language trigrams (names, quotations, noise).
_FOREIGN_SHARE = 0.02
# Each byte appears in three trigrams, so scores are scaled down to avoid triple counting.
_TRIGRAM_OVERLAP = 3
# Prior accuracy of a declared language tag, and the weight of that prior as a pseudo-count of rows.
_TAG_ACCURACY, _TAG_STRENGTH = 0.8, 10.0


@dataclass(frozen=True)
class LanguageModel:
    """Log likelihoods of hashed trigrams, one row per language.

    The last language is ``und``, which has a uniform trigram distribution. It scores highest for
    text that matches no other language.
    """

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray

    def weigh(self, text: bytes) -> tuple[bool, list[float]]:
        """Return whether the text contains letters and its log likelihood under each language."""
        buckets, counts = _count_trigrams(text)
        scores = self.log_likelihoods.take(buckets, axis=1) @ counts / _TRIGRAM_OVERLAP
        return len(buckets) > 0, scores.tolist()


def fit_language_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 5_000
) -> LanguageModel:
    """Fit a trigram model on up to ``sample_size`` full documents with a ``lang`` in ``labels``.

    Null and empty labels are ignored. If there are no labels, the model contains only ``und``.
    """
    valid_labels = labels.select("doc_id", "lang").filter(
        ~col("lang").isin("", UNDETERMINED)
    )
    sample = sample_labelled_texts(docs, valid_labels, sample_size).select(
        "lang", col("text").cast("binary")
    )
    counts = (
        map_column(sample, "text", _count_trigrams, "bucket array<long>, n array<long>")
        .select("lang", inline(arrays_zip("bucket", "n")))
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages, language_idx = np.unique(counts["lang"].to_numpy(), return_inverse=True)
    count_matrix = np.zeros((len(languages) + 1, _N_BUCKETS))
    count_matrix[language_idx, counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    count_matrix[-1] = 1
    probs = count_matrix / count_matrix.sum(axis=1, keepdims=True)
    smoothed = (1 - _FOREIGN_SHARE) * probs + _FOREIGN_SHARE / _N_BUCKETS
    return LanguageModel(
        (*languages, UNDETERMINED), np.log(smoothed).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    url: Column | str | None = None,
    declared_lang: Column | str | None = None,
    accepted: Sequence[str] | None = None,
    min_confidence: float = 0.65,
) -> DataFrame:
    """Return ``language``, ``confidence``, ``text_language`` and ``keep`` for each input row.

    ``url`` is a URL or bare host, and ``declared_lang`` a tag such as ``pt-BR``. ``text_language``
    is the prediction from the text alone. ``keep`` is true if the language is in ``accepted``
    (by default all trained languages) and its posterior is at least ``min_confidence``.

    Text that is null or has no letters is ``und`` with confidence 0. Null URLs and null or unknown
    tags contribute no evidence. Ties are broken by language sort order. Duplicate rows are counted
    separately and get the same result. Empty input returns an empty result.
    """
    languages = model.languages
    null_col = lit(None).cast("string")
    tag = lower(
        regexp_extract(
            null_col if declared_lang is None else declared_lang, "[A-Za-z]+", 0
        )
    )
    texts = select_keyed_texts(
        docs,
        extract_host(null_col if url is None else url).alias("host"),
        when(tag.isin(*languages[:-1]), tag).alias("tag"),
    ).withColumn("text", col("text").cast("binary"))
    scored_docs = map_column(
        texts, "text", model.weigh, "has_letters boolean, fit array<double>"
    )
    host = col("host")
    scored_docs = stage(scored_docs).withColumns(
        {
            "by_text": softmax(col("fit")),
            "suffix": when(host.contains("."), substring_index(host, ".", -1)),
            "domain": extract_domain(host),
        }
    )
    tag_likelihoods = _tag_likelihoods(scored_docs, languages)
    df = with_site_priors(
        scored_docs, "by_text", len(languages), ["suffix", "domain", "host"]
    )

    log_context = zip_with("prior", tag_likelihoods, lambda a, b: log(a) + log(b))
    df = df.withColumn(
        "posterior", softmax(zip_with("fit", log_context, lambda a, b: a + b))
    )

    def predict_language(scores_col: str) -> Column:
        best_idx = array_position(scores_col, array_max(scores_col)).cast("int")
        best_language = element_at(lit(list(languages)), best_idx)
        return when(col("has_letters"), best_language).otherwise(UNDETERMINED)

    confidence = when(col("has_letters"), F.round(array_max("posterior"), 6)).otherwise(
        0.0
    )
    is_accepted = col("language").isin(
        *(languages[:-1] if accepted is None else accepted)
    )
    return df.select(
        *DOCUMENT_KEY,
        predict_language("posterior").alias("language"),
        confidence.alias("confidence"),
        predict_language("fit").alias("text_language"),
    ).withColumn("keep", is_accepted & (col("confidence") >= min_confidence))


def _count_trigrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets and counts of the byte trigrams in the normalised text."""
    lowercased = text.decode(errors="ignore").lower().encode()
    words = lowercased.translate(_NON_LETTERS_TO_SPACES).split()
    codes = np.frombuffer(b" %b " % b" ".join(words), np.uint8).astype(np.uint32)
    trigrams = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    # Fibonacci hashing: the multiplier is 2^32 divided by the golden ratio.
    buckets, counts = np.unique(
        trigrams * 0x9E3779B9 >> 32 - _BUCKET_BITS, return_counts=True
    )
    return buckets.astype(np.int64), counts


def _tag_likelihoods(scored_docs: DataFrame, languages: Sequence[str]) -> Column:
    """Estimate the likelihood of each row's ``tag`` under each language from corpus counts."""
    tags, n = languages[:-1], len(languages)
    error_prior = np.full((len(tags), n), (1 - _TAG_ACCURACY) / max(len(tags), 1))
    counts = _TAG_STRENGTH * (error_prior + _TAG_ACCURACY * np.eye(len(tags), n))
    grouped = scored_docs.filter(isnotnull("tag") & col("has_letters")).groupBy("tag")
    for tag, *sums in grouped.agg(
        *[F.sum(col("by_text")[k]) for k in range(n)]
    ).collect():
        counts[tags.index(tag)] += sums
    likelihoods = lit([1.0] * n)
    for tag, row in zip(tags, counts / counts.sum(axis=0)):
        likelihoods = when(col("tag") == tag, lit(row.tolist())).otherwise(likelihoods)
    return likelihoods
