"""Word-by-word reference implementation of the quality classifier's vectors, pooling and scores."""

import math
import re
import string
from collections import defaultdict
from itertools import pairwise

import numpy as np

from fareledger.llm.hashing import mix64

_PUNCTUATION = re.escape(string.punctuation).encode()


def hash_words(text):
    words = re.findall(
        rb"[%s]+|[^%s\s]+" % (_PUNCTUATION, _PUNCTUATION), (text or "").encode()
    )
    position_encoded = (
        [position << 8 | byte for position, byte in enumerate(word)] for word in words
    )
    return [
        sum(mix64(np.array(word, np.uint64)).tolist()) % 2**64
        for word in position_encoded
    ]


def reference_vectors(texts, num_buckets, dimensions):
    sums = defaultdict(lambda: np.zeros(dimensions))
    for bigram in (bigram for text in texts for bigram in pairwise(hash_words(text))):
        for word_hash, context_hash in (bigram, bigram[::-1]):
            for byte, sign in zip(
                context_hash.to_bytes(8, "little")[4:], (1, -1, 1, -1)
            ):
                sums[word_hash % 2**32 % num_buckets][byte % dimensions] += sign
    unit_vectors = {
        bucket: total / math.hypot(*total)
        for bucket, total in sums.items()
        if total.any()
    }
    centroid = sum(unit_vectors.values()) / len(unit_vectors)
    embeddings = np.zeros((num_buckets, dimensions))
    for bucket, vector in unit_vectors.items():
        embeddings[bucket] = (vector - centroid) / math.dist(vector, centroid)
    return embeddings


def reference_score(text, embeddings, network):
    buckets = [word_hash % 2**32 % len(embeddings) for word_hash in hash_words(text)]
    pooled = embeddings[buckets].sum(axis=0)
    bigrams = list(pairwise(buckets))
    repeat_counts = [
        sum(a == b for a, b in zip(buckets, buckets[lag:])) for lag in (1, 2)
    ]
    raw_features = [
        *pooled,
        math.hypot(*pooled),
        *repeat_counts,
        len(bigrams) - len(set(bigrams)),
    ]
    inputs = [
        max(-8, min(8, (value / max(len(buckets), 1) - centre) / scale))
        for value, centre, scale in zip(
            raw_features, network.centre, network.scale, strict=True
        )
    ]
    hidden_weights, hidden_biases, output_weights, (logit,) = network.weights
    for weights, bias, output_weight in zip(
        hidden_weights.T, hidden_biases, output_weights
    ):
        logit += output_weight * max(
            0, bias + sum(a * b for a, b in zip(inputs, weights))
        )
    return 1 / (1 + math.exp(-logit / network.temperature))
