"""Test the corpus pipeline, where each stage consumes the previous stage's output."""

import pytest

import corpus_pipeline
from idlewatch.session import stage
from tests.helpers import only_scalable_plans, collect_tuples
from tests.llm import brute_force
from tests.llm.corpora import stored, table

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_its_injected_bad_data(spark, small_data):
    benchmark = stored(small_data, "benchmark", "item_id", "text")
    texts = {
        " ".join(text.split()) for (text,) in stored(small_data, "documents", "text")
    }
    uncontaminated = [
        t
        for t in sorted(texts)
        if not brute_force.contamination([(0, t)], benchmark)[0][2]
    ]
    a, b, c, d, e, f, *_ = [text for text in uncontaminated if len(text) > 1500][::9]
    footer = "\nThe end of the page and of the text"
    rows = [
        (1, None),
        (2, ""),
        (3, "Это совсем другой язык и другое письмо"),
        (None, f * 100),
    ]
    rows += [(4, a + footer), (5, b + footer), (6, c + footer, "en", "web")]
    rows += [(7, a), (8, d), (8, d), (9, f"{e} {benchmark[0][1]}")]
    docs, outputs = table(spark, rows, DOC_SCHEMA), {}
    input_dtypes = docs.dtypes
    with only_scalable_plans():
        for name, apply in corpus_pipeline.STAGES:
            docs = stage(apply(spark, docs, small_data))
            assert docs.dtypes == input_dtypes + [("copy_no", "int")] * (
                name == "source_mixing"
            )
            outputs[name] = collect_tuples(docs, "doc_id", "text")
    assert outputs["language_id"] == [row[:2] for row in rows[3:]]
    assert outputs["line_dedup"] == [
        rows[3],
        (4, a),
        (5, b),
        (6, c + footer),
        *rows[7:],
    ]
    assert [doc_id for doc_id, _ in outputs["simhash_near_dedup"]] == [
        None,
        4,
        5,
        6,
        8,
        9,
    ]
    assert outputs["decontamination"] == outputs["simhash_near_dedup"][:-1]
    assert set() < set(outputs["source_mixing"]) <= set(outputs["decontamination"])


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_empty_input(spark, small_data, name, apply):
    assert apply(spark, table(spark, [], DOC_SCHEMA), small_data).count() == 0


def test_pipeline_removes_near_duplicates_and_benchmark_contamination(
    spark, small_data
):
    corpus_df = corpus_pipeline.run(spark, small_data)
    docs = collect_tuples(corpus_df.filter("copy_no = 0"), "doc_id", "text")
    benchmark = stored(small_data, "benchmark", "item_id", "text")
    groups = brute_force.hamming_groups(
        [brute_force.simhash(text) for _, text in docs], 3
    )
    assert corpus_df.count() > len(docs) == len(set(groups.values())) > 100
    assert not any(
        n_hit for _, _, n_hit, _ in brute_force.contamination(docs, benchmark)
    )
