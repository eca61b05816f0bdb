"""Test each stage of the corpus pipeline. The e-mail address is made up for the test."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from fareledger.llm.corpus import read_table
from fareledger.llm.queries import standard_mix
from fareledger.llm.tokens import load_tokenizer
from fareledger.sources.scratch import staged
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_first,
    random_text,
    with_edge_case_rows,
)
from tests.support import values

COPY = 5001
NEAR_COPY = 5002
JUNK = 5003
PRIVATE = 5004


@pytest.fixture(scope="module")
def stages(spark, medium_data):
    """Return the input and each stage's output for the sample corpus plus synthetic and edge-case rows."""
    sample_df, labels_df = (
        read_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    high_quality_df = sample_df.join(labels_df.where("quality = 1"), "doc_id").where(
        "n_chars > 3000"
    )
    (first_id, text), (_, other_text) = values(high_quality_df, "doc_id", "text")[:2]
    pii_text = " ".join(other_text.split(" ")[::2]) + " someone@example.org"
    synthetic_rows = [
        (COPY, text),
        (NEAR_COPY, f"{text} end"),
        (JUNK, other_text.replace(" ", "### ")),
    ]
    synthetic_rows += [
        (PRIVATE, pii_text),
        (first_id, text),
        (None, text),
        *enumerate(EDGE_CASE_TEXTS, start=6000),
    ]
    docs = sample_df.unionByName(
        spark.createDataFrame(synthetic_rows, "doc_id long, text string"),
        allowMissingColumns=True,
    )
    results = {
        "input": docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
    }
    for name, stage in corpus_pipeline.STAGES:
        results[name] = staged(stage(spark, [*results.values()][-1], medium_data))
    return results


def ids(docs):
    return Counter(doc_id for (doc_id,) in values(docs, "doc_id"))


def test_all_stages_except_last_preserve_columns(stages):
    for docs in [*stages.values()][:-1]:
        assert docs.dtypes == stages["input"].dtypes
        assert set(docs.select(CONFLICTING_COLUMNS).distinct().first()) == {"extra"}


def test_quality_stage_drops_junk_and_keeps_high_quality_documents(
    spark, medium_data, stages
):
    high_quality_ids = ids(
        read_table(spark, medium_data, "labels").where("quality = 1")
    )
    accepted_ids = ids(stages["quality"])
    assert (
        JUNK not in accepted_ids
        and len(high_quality_ids - accepted_ids) <= len(high_quality_ids) / 100
    )


def test_dedup_stage_removes_exact_and_near_duplicates(stages):
    before = ids(stages["quality"])
    after = ids(stages["near_dedup"])
    assert {COPY, NEAR_COPY, None} <= set(before) - set(after) and max(
        after.values()
    ) == 1


def test_pii_stage_only_changes_personal_data(stages):
    before, after = (
        dict(values(stages[name], "doc_id", "text")) for name in ("near_dedup", "pii")
    )
    assert before.keys() == after.keys() and after[PRIVATE].endswith(" [EMAIL]")
    assert all(
        (after[doc_id] != text) == ("[" in after[doc_id])
        for doc_id, text in before.items()
        if text
    )
    assert stages["pii"].where("n_chars != length(text)").isEmpty()


def test_mix_stage_resamples_documents_and_all_are_tokenized(stages):
    sampled_ids = ids(stages["mix"])
    assert (
        set(sampled_ids) < set(ids(stages["pii"]))
        and 1 < max(sampled_ids.values()) <= 3
    )
    tokenizer = load_tokenizer()
    assert values(stages["tokenize"], "doc_id", "n_tokens") == sort_nulls_first(
        (doc_id, len(tokenizer.encode(text, add_special_tokens=False)))
        for doc_id, text in values(stages["mix"], "doc_id", "text")
    )


def test_tokenize_stage_preserves_mix_order(stages):
    schedule = values(standard_mix(stages["pii"]).schedule, "served", "key.doc_id")
    expected_order = list(enumerate(doc_id for _, doc_id in schedule))
    assert values(stages["tokenize"], "position", "doc_id") == expected_order


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_very_long_text(
    spark, small_data, name, stage
):
    sample_rows = values(read_table(spark, small_data, "documents"), "doc_id", "text")
    rows = with_edge_case_rows([*sample_rows, (7000, random_text(1, 200_000))])
    docs = documents(spark, rows).withColumn("position", lit("extra"))
    input_ids = ids(docs)
    output_ids = ids(stage(spark, docs, small_data))
    if name in ("pii", "tokenize"):
        assert output_ids == input_ids
    else:
        assert output_ids and output_ids <= (
            input_ids + input_ids + input_ids if name == "mix" else input_ids
        )


def test_empty_corpus_produces_empty_output(spark, small_data, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, small_data, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
