"""Test the quality classifier on held-out labels and its components against reference implementations."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from fareledger.llm.corpus import read_table
from fareledger.llm.network import fit_mlp
from fareledger.llm.quality import TrainingConfig, fit_quality_model
from fareledger.llm.queries import is_held_out, quality_scores
from fareledger.llm.word_vectors import pool_word_vectors, fit_word_vectors
from tests.llm.corpora import documents, random_text, with_edge_case_rows
from tests.llm.plain_quality import reference_score, reference_vectors
from tests.support import values

SMALL = TrainingConfig(word_slots=4096, dimensions=16)

# Documents with odd-numbered IDs are deliberately corrupted.
ROWS = [
    (n, random_text(n, 60, 300).replace(" ", "$$$ " if n % 2 else " "))
    for n in range(80)
]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_classifies_held_out_documents_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = quality_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    quality, score, predicted = np.array(
        values(scored_df.where("held_out"), "quality", "score", "predicted")
    ).T
    assert (
        np.mean(predicted[quality == 1]) > 0.98
        and np.mean(predicted[quality == 0]) < 0.1
    )
    assert np.mean((score - quality) ** 2) < 0.02


def test_held_out_labels_and_other_columns_do_not_affect_scores(
    spark, small_data, tmp_path
):
    docs, labels_df = (
        read_table(spark, small_data, name) for name in ("documents", "labels")
    )
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs.select("doc_id", "text").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert values(quality_scores(spark, str(tmp_path))) == values(
        quality_scores(spark, small_data)
    )


def test_words_with_same_context_get_same_vector(spark):
    rows = enumerate(["feed cat now", "feed dog now", "drive car home"])
    embeddings = fit_word_vectors(documents(spark, rows), slots=4096, dimensions=64)
    cat, dog, car, unseen = (
        pool_word_vectors(word, embeddings)[:64]
        for word in (b"cat", b"dog", b"car", b"emu")
    )
    assert cat @ dog == pytest.approx(1) and cat @ car < 0.3 and not unseen.any()


def test_vectors_and_scores_match_reference_implementation(spark):
    mixed_rows = [
        (100 + n, f"{ROWS[0][1][: 20 * n]} {ROWS[1][1][20 * n :]}") for n in range(20)
    ]
    rows = with_edge_case_rows([*ROWS, *mixed_rows, (200, "so so, so so, it goes")])
    docs = documents(spark, rows)
    model = fit_quality_model(
        docs, create_labels_df(spark, [(n, 1 - n % 2) for n in range(80)]), SMALL
    )
    expected_vectors = reference_vectors(
        [text for _, text in rows], SMALL.word_slots, SMALL.dimensions
    )
    np.testing.assert_allclose(model.vectors.value, expected_vectors, atol=1e-5)
    for text, score in values(docs, "text", model.score()):
        assert score == pytest.approx(
            reference_score(text, expected_vectors, model.network), abs=1e-4
        )


def test_temperature_scaling_calibrates_overconfident_network():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(5000, 20))
    labels = (rng.random(5000) < np.where(features[:, 0] > 0, 0.85, 0.15)).astype(int)
    network = fit_mlp(features[:400], labels[:400], hidden_units=32, seed=0)
    uncalibrated = 1 / (1 + np.exp(-network.logits(features[400:])))
    calibrated = network.probabilities(features[400:])
    brier_scores = [
        np.mean((probabilities - labels[400:]) ** 2)
        for probabilities in (calibrated, uncalibrated)
    ]
    assert network.temperature > 2 and brier_scores[0] < 0.9 * brier_scores[1]


def test_scoring_and_filtering_handle_edge_case_rows_and_labels(crowded):
    docs = documents(
        crowded, with_edge_case_rows([*ROWS, (100, random_text(0, 300_000, 300))])
    )
    valid_labels = [(n, 1 - n % 2) for n in range(60)]
    edge_case_labels = [
        valid_labels[4],
        (2, 0),
        (None, 1),
        (61, None),
        (63, 7),
        (999, 0),
    ]
    labels_df = create_labels_df(crowded, valid_labels + edge_case_labels)
    model = fit_quality_model(
        docs, labels_df, TrainingConfig(40, word_slots=4096, dimensions=16)
    )
    assert all(0 <= score <= 1 for (score,) in values(docs, model.score()))
    accepted_df = model.accepted(docs)
    assert accepted_df.columns == docs.columns
    unlabelled_ids = values(accepted_df.where("doc_id between 60 and 79"), "doc_id")
    assert unlabelled_ids == [(n,) for n in range(60, 80, 2)]


@pytest.mark.parametrize("labels, share", [([], 1 / 2), ([(0, 1), (2, 1)], 3 / 4)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, share):
    docs = documents(spark, ROWS)
    model = fit_quality_model(docs, create_labels_df(spark, labels), SMALL)
    assert values(docs.select(model.score()).distinct(), "*") == [
        (pytest.approx(share),)
    ]


def test_empty_table_has_no_scores(spark):
    docs = documents(spark, [])
    assert (
        fit_quality_model(docs, create_labels_df(spark, [(1, 1)]), SMALL)
        .accepted(docs)
        .collect()
        == []
    )
