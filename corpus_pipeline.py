"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a session, the previous stage's output, and the data directory, from which it
reads labels or the benchmark. Extra columns pass through regardless of name, a null id or source
is treated as a regular value, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from idlewatch.llm.decontamination import find_contamination
from idlewatch.llm.documents import exclude_documents
from idlewatch.llm.jobs import domain_classifier, language_model, read_table
from idlewatch.llm.language import identify_languages
from idlewatch.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from idlewatch.llm.mixing import fit_mix, predict_domains, resample
from idlewatch.llm.simhash import group_near_duplicates, keep_one_per_group
from idlewatch.session import release, stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no recognized language, including null texts and texts without letters."""
    languages = identify_languages(
        docs, language_model(spark, sf_dir), url=col("source")
    )
    return exclude_documents(docs, languages.filter(~col("keep")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents. All rows are kept, even if their text becomes empty."""
    return apply_keep_bitmaps(docs, build_keep_bitmaps(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates and duplicate rows, keeping one row with the lowest id per group."""
    return keep_one_per_group(
        docs, group_near_duplicates(docs, shingle_words=3, max_distance=3)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item. Texts without words are kept."""
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, contamination.filter(col("n_hit") > 0))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to balance the domain mix. Adds ``copy_no``; drops texts without words."""
    classifier = domain_classifier(spark, sf_dir)
    return resample(
        docs, fit_mix(predict_domains(docs, classifier), classifier.domains).rates
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        staged_docs = stage(transform(spark, docs, sf_dir))
        release(docs)
        docs = staged_docs
    return docs
