"""Document keys and helpers for joining operator results back to documents.

A document is identified by its ``doc_id`` and text, with null text treated as empty. Results carry
this composite key as ``doc_id`` and ``text_hash``, so rows with the same id but different texts
remain distinct. A null id is treated as a regular value. Operators read only the columns they
name; other columns pass through unchanged and have no effect, regardless of their names.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from idlewatch.llm.columns import draw, let
from idlewatch.operators.joins import lookup_join
from idlewatch.operators.ordering import keep_first
from idlewatch.session import stage

DOCUMENT_KEY = ("doc_id", "text_hash")


def select_keyed_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the document key, ``text`` (null becomes empty) and any ``extra_columns``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
        *extra_columns,
    )


def join_on_document_key(
    left: DataFrame, right: DataFrame, how: str = "left"
) -> DataFrame:
    """Join two DataFrames on the document key using null-safe equality."""
    return lookup_join(left, right, DOCUMENT_KEY, how, nulls_match=True)


def join_results(
    docs: DataFrame, results: DataFrame, how: str = "inner", also_on: Sequence[str] = ()
) -> DataFrame:
    """Join results to ``docs``, nesting each row in a ``document`` struct to avoid name clashes."""
    nested = select_keyed_texts(docs, *also_on, struct("*").alias("document")).drop(
        "text"
    )
    return lookup_join(
        nested, results, [*DOCUMENT_KEY, *also_on], how, nulls_match=True
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on the document key, preserving all columns.

    The keys are materialized first so Spark knows their size and avoids shuffling text if it is small.
    """
    return join_results(
        docs, stage(rejected.select(*DOCUMENT_KEY)), "left_anti"
    ).select("document.*")


def rewrite_texts(
    docs: DataFrame, edits: DataFrame, rewrite: Callable[[Column], Column]
) -> DataFrame:
    """Update the text of each document in ``edits``, preserving all rows and columns of ``docs``.

    ``rewrite`` receives the original text and may reference columns of ``edits``. ``n_chars``, if
    present, is recomputed for updated texts. Other rows are unchanged.
    """

    def with_text(text: Column) -> Column:
        document = col("document").withField("text", text)
        if dtype := dict(docs.dtypes).get("n_chars"):
            document = document.withField("n_chars", length(text).cast(dtype))
        return document

    rewritten = let(rewrite(col("document.text")), with_text)
    row = when(col("is_edited"), rewritten).otherwise(col("document"))
    joined = join_results(docs, edits.withColumn("is_edited", lit(True)), "left")
    return joined.select(row.alias("row")).select("row.*")


def deterministic_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows with distinct non-null keys, regardless of order or partitioning."""
    df = df.filter(isnotnull(key))
    # Downsample first so the final sort sees a small multiple of the sample in total, not per task.
    candidates = df.filter(draw(key) < (2 * size + 100) / max(df.count(), 1))
    return (
        keep_first(candidates, [key], xxhash64("*")).orderBy(draw(key), key).limit(size)
    )


def sample_labelled_texts(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows of ``labels`` and join each to its ``text`` on ``doc_id``."""
    sampled = broadcast(deterministic_sample(labels, "doc_id", size))
    return keep_first(
        select_keyed_texts(docs).join(sampled, "doc_id"), ["doc_id"], "text_hash"
    )
