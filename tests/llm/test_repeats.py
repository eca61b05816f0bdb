"""Test suffix-array deduplication against a brute-force lookup of every byte window."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import inline, size

from fareledger.llm.corpus import read_table
from fareledger.llm.queries import repeated_passages
from fareledger.llm.repeats import PassageDedupConfig, remove_repeated_passages
from fareledger.llm.suffix_buckets import find_duplicate_windows, to_string_buffer
from tests.llm.corpora import (
    documents,
    sort_nulls_first,
    random_text,
    with_edge_case_rows,
)
from tests.support import values


def brute_force_repeats(rows, window_size):
    """Return the expected ``(doc_id, n_bytes, span count, kept)`` for each row."""
    first_seen, results = {}, []
    for doc_id, text in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if (
                first_seen.setdefault(data[start : start + window_size], doc_id)
                != doc_id
            ):
                removed_mask[start : start + window_size] = True
        span_count = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        results.append(
            (
                doc_id,
                len(data),
                span_count,
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return sort_nulls_first(results)


def make_overlapping_texts():
    """Build rows with variable-length substrings of one source, periodic texts, duplicates and a very long text."""
    rng = random.Random(2)
    source = random_text(1, 300).replace("e", "é")
    long_text = random_text(2, 130_000)

    def sample_snippet():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(90)] + random_text(
            rng.random(), rng.randrange(4)
        )

    texts = ["".join(sample_snippet() for _ in range(5)) for _ in range(150)]
    texts += ["".join(rng.choices("ab", [30, 1], k=200)) for _ in range(20)]
    texts += [
        "z" * 49,
        "z" * 50,
        "z" * 51,
        "xy" * 5000,
        "yx" * 26,
        *[random_text(3, 40)] * 60,
    ]
    texts += [long_text, long_text[262_100:262_200], long_text[-300_000:]]
    rng.shuffle(texts)
    return with_edge_case_rows(list(enumerate(texts, start=-5)))


@pytest.mark.parametrize(
    "session, settings",
    [
        ("spark", PassageDedupConfig()),
        ("crowded", PassageDedupConfig(group_bytes=16_000, fan_out=8)),
        ("spark", PassageDedupConfig(min_bytes=21, anchor_bytes=8)),
    ],
    ids=["default", "crowded anchors and three shuffles", "short passages"],
)
def test_removed_bytes_match_brute_force(request, session, settings):
    rows = make_overlapping_texts()
    deduplicated_df = remove_repeated_passages(
        documents(request.getfixturevalue(session), rows), settings
    )
    actual = values(deduplicated_df, "doc_id", "n_bytes", size("spans"), "kept")
    assert actual == brute_force_repeats(rows, settings.min_bytes)


def test_sample_corpus_dedup_matches_brute_force(spark, medium_data):
    rows = values(read_table(spark, medium_data, "documents"), "doc_id", "text")
    assert values(repeated_passages(spark, medium_data)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            span_count,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, span_count, kept_bytes in brute_force_repeats(rows, 50)
    ]


def test_ignores_matches_across_document_boundaries_and_within_one_document(spark):
    a = random_text("a", 30)[:40]
    b = random_text("b", 30)[:40]
    rows = [(1, a), (2, b), (3, a + b + a + b), (4, f"<{a}{b}>")]
    spans_df = remove_repeated_passages(documents(spark, rows, 1)).select(
        "doc_id", inline("spans")
    )
    assert values(spans_df) == [(4, 1, 81)]


@given(st.lists(st.text("ab", max_size=70), min_size=1, max_size=8), st.integers(8, 40))
def test_refined_buckets_group_exactly_the_identical_windows(texts, window_size):
    string_buffer = to_string_buffer(
        pa.array([text.encode() for text in texts * 2], pa.binary())
    )
    expected = defaultdict(set)
    actual = defaultdict(set)
    for text_offset, text in zip(string_buffer.starts, texts * 2):
        for start in range(len(text) - window_size + 1):
            expected[text[start : start + window_size]].add(text_offset + start)
    for position, bucket in zip(*find_duplicate_windows(string_buffer, window_size)):
        actual[bucket].add(position)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, expected.values())
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_corpus_without_full_windows_is_unchanged(spark, rows):
    actual = values(remove_repeated_passages(documents(spark, rows)), "kept")
    assert actual == [((text or "").encode(),) for _, text in rows]
