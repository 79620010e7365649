"""Jobs that run each operator with production settings on a full table in a data directory.

Each job returns a report with one row per input row. Text and span outputs are summarised as
counts and SHA-256 digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    element_at,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from idlewatch.llm.decontamination import find_contamination
from idlewatch.llm.documents import join_on_document_key, select_keyed_texts
from idlewatch.llm.language import LanguageModel, fit_language_model, identify_languages
from idlewatch.llm.line_dedup import filter_lines_by_bitmap, build_keep_bitmaps
from idlewatch.llm.main_text import extract_main_text
from idlewatch.llm.mixing import (
    DomainClassifier,
    fit_domain_classifier,
    fit_mix,
    predict_domains,
)
from idlewatch.llm.neighbours import build_index, search
from idlewatch.llm.personal_data import BASE_KINDS, TERM, find_personal_data
from idlewatch.llm.quality import fit_quality_classifier, score_quality
from idlewatch.llm.repeats import find_maximal_repeats, remove_repeats
from idlewatch.llm.simhash import group_near_duplicates

_QUERY_ID_MODULUS = 20
_N_NEIGHBOURS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Fit a language identification model on ``documents``, using ``lang`` as the label."""
    docs = read_table(spark, data_dir, "documents")
    return fit_language_model(docs, docs)


def domain_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Fit a classifier on documents labelled high quality, using their language as the domain."""
    docs = read_table(spark, data_dir, "documents")
    high_quality_ids = (
        read_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )
    domains = docs.select("doc_id", col("lang").alias("domain"))
    return fit_domain_classifier(
        docs, domains.join(high_quality_ids, "doc_id", "left_semi")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in 3+ documents and report counts and a text digest per document."""
    docs = read_table(spark, data_dir, "documents")
    deduped_text = filter_lines_by_bitmap(col("text"), col("keep"))
    return join_on_document_key(
        select_keyed_texts(docs), build_keep_bitmaps(docs)
    ).select(
        "doc_id", "n_lines", "n_dropped", sha2(deduped_text, 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's junk and toxicity probabilities and whether to keep it.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id",
        (col("quality") == 0).alias("junk"),
        (col("toxic") == 1).alias("toxic"),
    )
    models = fit_quality_classifier(docs, labels)
    return score_quality(docs, models, col("source"), path=col("lang")).drop(
        "text_hash"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans and PII-revealing terms as ``kind:start:end``."""
    docs = read_table(spark, data_dir, "documents")
    spans = coalesce("spans", array())

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array, lambda s: concat_ws(":", s.kind, s.start, s.end)
        )
        return array_join(formatted, ",")

    return join_on_document_key(
        select_keyed_texts(docs), find_personal_data(docs)
    ).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        count_spans(TERM),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words covered by benchmark 10-grams and the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 200+ bytes and report counts and a text digest per document."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeats(docs, find_maximal_repeats(docs)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted domain and a sampling rate to balance sources and domains."""
    classifier = domain_classifier(spark, data_dir)
    memberships = predict_domains(read_table(spark, data_dir, "documents"), classifier)
    max_posterior = array_max("posteriors")
    domain_idx = array_position("posteriors", max_posterior).cast("int")
    return fit_mix(memberships, classifier.domains).rates.select(
        "doc_id",
        "source",
        element_at(lit(list(classifier.domains)), domain_idx).alias("domain"),
        max_posterior.alias("membership"),
        "n_tokens",
        "rate",
        "n_copies",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the top 20 inner-product neighbours of embeddings whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % _QUERY_ID_MODULUS == 0)
    return search(build_index(vectors), queries, _N_NEIGHBOURS)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page (by ``page_id``) and document (by ``doc_id``).

    Pages are classified from their main text, URL and declared language, and documents from their
    text and source. A document's ``lang`` is only a training label, not a prediction feature.
    """
    model = language_model(spark, data_dir)
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    pages = pages.withColumnRenamed("page_id", "doc_id")
    page_langs = identify_languages(pages, model, col("url"), col("declared_language"))
    doc_langs = identify_languages(
        read_table(spark, data_dir, "documents"), model, col("source")
    )
    return doc_langs.unionByName(
        page_langs.withColumnRenamed("doc_id", "page_id"), allowMissingColumns=True
    ).select("doc_id", "page_id", "language", "confidence", "text_language", "keep")
