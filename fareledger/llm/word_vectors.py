"""Word vectors by random indexing (Sahlgren, "An Introduction to Random Indexing", 2005).

Each word has a sparse random index vector derived from its hash. Its word vector is the sum of its
neighbours' index vectors over the whole corpus. Punctuation runs count as words and case is
preserved, because both help distinguish junk from prose. Words are hashed into a fixed number of
slots (the hashing trick), so no word is dropped and the table size is independent of the corpus.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareledger.llm.corpus import text_or_empty
from fareledger.llm.hashing import (
    WHITESPACE_BYTES,
    mark_run_starts,
    hash_tokens,
    iter_utf8_bytes,
)

_BYTE_CLASSES = np.ones(256, np.uint8)
_BYTE_CLASSES[list(string.punctuation.encode())] = 2
_BYTE_CLASSES[WHITESPACE_BYTES] = 0

# Non-zero values of an index vector. The upper bytes of the word's hash determine their positions.
_INDEX_VECTOR_SIGNS = np.array([1, -1, 1, -1], np.int32)


def fit_word_vectors(docs: DataFrame, slots: int, dimensions: int) -> np.ndarray:
    """Fit an embedding table with one unit vector per slot. Unused slots are all zeros."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((slots, dimensions), np.int32)
        for batch in batches:
            for text in iter_utf8_bytes(batch[0]):
                _accumulate_context(sums, hash_tokens(text, _BYTE_CLASSES))
        used_slots = np.flatnonzero(sums.any(axis=1)).astype(np.int32)
        yield pa.record_batch([used_slots, *sums[used_slots].T], ["slot", *axis_cols])

    axis_cols = [f"axis_{i}" for i in range(dimensions)]
    schema = ", ".join(f"{name} int" for name in ("slot", *axis_cols))
    partial_sums = docs.select(text_or_empty()).mapInArrow(aggregate_partition, schema)
    totals = (
        partial_sums.groupBy("slot")
        .agg(*[F.sum(name).cast("float") for name in axis_cols])
        .toArrow()
    )

    embeddings = np.zeros((slots, dimensions), np.float32)
    if totals.num_rows:
        vectors = _l2_normalize(np.column_stack(totals.columns[1:]))
        # Mean-center the vectors, since frequent neighbours bias them all in the same direction.
        embeddings[totals["slot"].to_numpy()] = vectors
        is_used = embeddings.any(axis=1)
        embeddings[is_used] = _l2_normalize(
            embeddings[is_used] - embeddings[is_used].mean(axis=0)
        )
    return embeddings


def pool_word_vectors(text: bytes, embeddings: np.ndarray) -> np.ndarray:
    """Return a text's mean-pooled word vector, followed by its norm and repetition features.

    The repetition features are the fraction of positions where the same slot recurs one word
    later, the same for two words later, and the fraction of bigrams that repeat an earlier one.
    A text with no words returns all zeros.
    """
    slots = _hash_to_slots(hash_tokens(text, _BYTE_CLASSES), embeddings)
    unique_slots, counts = np.unique(slots, return_counts=True)
    vector_sum = counts.astype(np.float32) @ embeddings[unique_slots]
    repeat_counts = [np.count_nonzero(slots[lag:] == slots[:-lag]) for lag in (1, 2)]
    bigrams = np.sort(slots[:-1] * len(embeddings) + slots[1:])
    extra_features = [
        np.linalg.norm(vector_sum),
        *repeat_counts,
        np.count_nonzero(~mark_run_starts(bigrams)),
    ]
    return np.concatenate([vector_sum, extra_features], dtype=np.float32) / max(
        len(slots), 1
    )


def _hash_to_slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (hashes.astype(np.uint32) % len(table)).astype(np.intp)


def _accumulate_context(sums: np.ndarray, hashes: np.ndarray) -> None:
    dimensions = sums.shape[1]
    row_offsets = _hash_to_slots(hashes, sums) * dimensions
    for i, sign in enumerate(_INDEX_VECTOR_SIGNS):
        axes = (hashes >> (32 + 8 * i)).astype(np.uint8).astype(np.intp) % dimensions
        np.add.at(sums.reshape(-1), row_offsets[1:] + axes[:-1], sign)
        np.add.at(sums.reshape(-1), row_offsets[:-1] + axes[1:], sign)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
