"""Document quality classifier: a small MLP over pooled random-indexing word vectors.

Word vectors are accumulated over all documents. Only the network is trained on a bounded sample of
the labelled documents. A document's score depends only on its text.

Null text is scored as an empty string. Texts of any length are pooled in full. Duplicate rows get
the same score. Labels that are null, not 0 or 1, conflicting or without a matching document are
ignored; if either class has fewer than two examples, every text scores the smoothed prior of class
1. Empty input gives an empty result, and other columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from fareledger.functions.columns import alias_columns
from fareledger.llm.corpus import doc_id, text_or_empty
from fareledger.llm.hashing import iter_utf8_bytes
from fareledger.llm.network import MLPClassifier, fit_mlp
from fareledger.llm.word_vectors import pool_word_vectors, fit_word_vectors

MIN_SCORE = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters. ``max_examples`` caps the labelled rows used to train the network."""

    max_examples: int = 20_000
    word_slots: int = 65_536
    dimensions: int = 64
    hidden_units: int = 32
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A broadcast, fixed-size word vector table and the classifier trained on its pooled vectors."""

    vectors: Broadcast
    network: MLPClassifier

    def score(self) -> Column:
        """Return the predicted probability of label 1 for each row's ``text``."""
        vectors, network = self.vectors, self.network

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            feature_rows = (
                pool_word_vectors(text, vectors.value)[None]
                for text in iter_utf8_bytes(texts)
            )
            return pa.array(
                [network.probabilities(row)[0] for row in feature_rows], pa.float64()
            )

        return quality_score(text_or_empty())

    def accepted(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return the rows that score at least ``min_score``, keeping all columns."""
        return docs.where(self.score() >= min_score)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model from ``labels``, which holds ``(doc_id, quality)`` for a subset of ``docs``."""
    vector_table = fit_word_vectors(docs, config.word_slots, config.dimensions)
    vectors = docs.sparkSession.sparkContext.broadcast(vector_table)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [
                pool_word_vectors(text, vectors.value).tobytes()
                for text in iter_utf8_bytes(batch["text"])
            ]
            yield batch.set_column(2, "features", pa.array(features, pa.binary()))

    examples = _sample_training_examples(docs, labels, config).mapInArrow(
        extract_features, "lot long, label int, features binary"
    )
    sample = examples.orderBy("lot").limit(config.max_examples).toArrow()
    features = np.frombuffer(b"".join(iter_utf8_bytes(sample["features"])), np.float32)
    features = features.reshape(-1, len(pool_word_vectors(b"", vector_table))).astype(
        float
    )
    network = fit_mlp(
        features, np.array(sample["label"]), config.hidden_units, config.seed
    )
    return QualityModel(vectors, network)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample labelled documents by id hash and return ``(lot, label, text)``; ``lot`` is a sort key."""
    quality = col("quality").cast("double")
    valid_labels = labels.where(quality.isin(0, 1) & doc_id().isNotNull())
    mean_labels = valid_labels.groupBy(doc_id().alias("doc_id")).agg(
        avg(quality).alias("label")
    )
    texts = docs.select(*alias_columns(doc_id=doc_id(), text=text_or_empty()))
    matched_labels = mean_labels.where(col("label").isin(0, 1)).join(
        texts, "doc_id", "left_semi"
    )
    shuffled_labels = matched_labels.orderBy(xxhash64(lit(config.seed), "doc_id"))
    return texts.join(
        broadcast(shuffled_labels.limit(config.max_examples)), "doc_id"
    ).select(
        *alias_columns(
            lot=xxhash64("doc_id", "text"), label=col("label").cast("int"), text="text"
        )
    )
