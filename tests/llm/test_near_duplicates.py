"""Test MinHash duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from fareledger.llm import near_duplicates
from fareledger.llm.corpus import read_table
from fareledger.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from fareledger.llm.queries import near_duplicate_groups
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from tests.support import values


def brute_force_near_duplicates(rows, width):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width, 0) + 1) if words else []
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if (
            min_size
            and 5 * min_size >= 4 * max_size
            and 9 * len(shingles[a] & shingles[b]) >= 4 * (min_size + max_size)
        ):
            min_id, max_id = sorted((components[a], components[b]))
            components = {
                doc_id: min_id if group == max_id else group
                for doc_id, group in components.items()
            }
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            doc_id == components[doc_id],
        )
        for doc_id in shingles
    )


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_near_duplicate_texts():
    """Build rows with near-threshold variants, a chain of edits, exact duplicates and a shared passage."""
    base_text = random_text(1, 120)
    passage = random_text(2, 80)
    long_text = random_text(3, 150_000)
    chain = [random_text(4, 200)]
    for step in range(15):
        chain.append(apply_random_edits(chain[-1], 3, step))
    texts = (
        [apply_random_edits(base_text, seed % 9, seed) for seed in range(90)]
        + chain
        + [base_text.upper()] * 30
    )
    texts += [
        f"{passage} {random_text(seed, 5 + seed % 30)}" for seed in range(100, 180)
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 500, 1),
        long_text[:200_000],
        "x",
        "X",
        "x y",
        "É",
        "é",
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("session, width", [("spark", 2), ("crowded", 5)])
def test_groups_match_brute_force(request, session, width):
    rows = make_near_duplicate_texts()
    docs = documents(request.getfixturevalue(session), rows)
    assert values(
        find_duplicate_groups(docs, MinHashConfig(shingle_words=width))
    ) == brute_force_near_duplicates(rows, width)


def test_sample_corpus_groups_match_brute_force(spark, medium_data):
    rows = (
        read_table(spark, medium_data, "documents").select("doc_id", "text").collect()
    )
    assert values(
        near_duplicate_groups(spark, medium_data)
    ) == brute_force_near_duplicates(rows, 2)


def test_links_similar_documents_when_bucket_representative_matches_neither(spark):
    single_bucket_config = MinHashConfig(shingle_words=1, bands=1, band_rows=1)
    words = list(set(random_text(5, 60).split()))
    words.sort(key=lambda word: near_duplicates._hash_shingles(word.encode(), 1))
    rows = [(1, words[0]), (2, " ".join(words[:40])), (3, " ".join(words[:50]))]
    groups_df = find_duplicate_groups(
        documents(spark, [*rows, (4, " ".join(words[:31]))]), single_bucket_config
    )
    assert values(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 4),
    ]


@pytest.mark.parametrize("size", [12, 120, 12_000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    probes = near_duplicates._build_probe_table(384)
    rng = np.random.default_rng(size)
    match_rates = []
    for _ in range(100):
        shingles = rng.integers(0, 2**64, size, np.uint64)
        shingle_sets = np.sort(shingles[size // 4 :]), np.sort(shingles[: -size // 4])
        signature_a, signature_b = (
            near_duplicates._compute_signature(hashes, probes)
            for hashes in shingle_sets
        )
        match_rates.append(np.mean(signature_a == signature_b))
    assert np.mean(match_rates) == pytest.approx(0.5, abs=0.02)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c = (random_text(seed, 50) for seed in "abc")
    rows = [(2, a), (2, a), (2, b), (1, b), (None, a), (None, c), (3, ""), (4, None)]
    docs = documents(spark, rows)
    assert values(find_duplicate_groups(docs), "doc_id", "component_id", "kept") == [
        (None, None, True),
        (None, 2, False),
        (1, 1, True),
        (2, 1, False),
        (2, 2, True),
        (2, 2, True),
        (3, 3, True),
        (4, 4, True),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, c),
        (1, b),
        (2, a),
        (3, ""),
        (4, None),
    ]


def test_empty_table_has_no_groups(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
