"""Test Merkle tree fingerprints: root equality, similarity and changed-span detection."""

import hashlib
import re

import pytest
import xxhash
from pyspark.sql.functions import col

from fareledger.llm.fingerprints import (
    find_changed_spans,
    compute_fingerprints,
    with_comparisons,
)
from tests.llm.corpora import (
    documents,
    sort_nulls_first,
    random_text,
    with_edge_case_rows,
)
from tests.support import values

LINES = [f"{random_text(n, 6)}. {random_text(-n, 4)}!\n" for n in range(1, 200)]
CHINESE_SENTENCES = [
    "".join(chr(0x4E00 + (n * 31 + k * k) % 997) for k in range(9)) for n in range(300)
]
UNPUNCTUATED_TEXTS = [random_text(0, 2000), "。".join(CHINESE_SENTENCES)]


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def split_into_chunks(segments, modulus, terminators=()):
    chunks = [[]]
    for segment in segments:
        chunks[-1].append(segment)
        is_boundary = (
            int.from_bytes(xxhash.xxh64_digest(segment.encode(), 42), signed=True)
            % modulus
            == 0
        )
        if is_boundary or segment.endswith(terminators):
            chunks.append([])
    return filter(None, chunks)


def reference_merkle_root(text):
    def split_leaves(paragraph):
        for sentence in re.findall(r"[^.!?]*[.!?]+\s*|[^.!?]+", paragraph, re.ASCII):
            words = re.findall(r"[\x21-\u0dff]+\s*|.", sentence, re.ASCII | re.DOTALL)
            yield from (
                map("".join, split_into_chunks(words, 12))
                if len(sentence) > 256
                else [sentence]
            )

    def hash_node(level, children):
        return sha256_hex(":".join([level, *children]))

    def hash_paragraph(line):
        return hash_node(
            "paragraph", [hash_node("sentence", [leaf]) for leaf in split_leaves(line)]
        )

    sections = split_into_chunks(
        re.findall(r"[^\n]*\n[\r\n]*|[^\n]+", text or ""), 8, ("\n\n", "\n\r\n")
    )
    return hash_node(
        "document",
        [hash_node("section", map(hash_paragraph, lines)) for lines in sections],
    )


def test_roots_match_reference_implementation(spark):
    rows = with_edge_case_rows(
        list(enumerate(["".join(LINES), *UNPUNCTUATED_TEXTS, "a.\n\nb? c\r\n\r\nd"]))
    )
    actual = values(
        compute_fingerprints(documents(spark, rows)), "doc_id", "fingerprint"
    )
    assert actual == sort_nulls_first(
        (doc_id, reference_merkle_root(text)) for doc_id, text in rows
    )


def test_single_character_insertion_keeps_high_similarity_and_is_located(spark):
    texts = ["".join(LINES), *UNPUNCTUATED_TEXTS]
    rows = [(n, text, f"{text[:2000]}x{text[2000:]}") for n, text in enumerate(texts)]
    rows += [(3, "a. b", "a. b"), (4, "a. ", "a. b"), (5, None, "a")]
    compared_df = with_comparisons(documents(spark, rows), "source")
    actual = values(compared_df, "doc_id", "near_source", "source_differs_from")
    assert all(
        0.9 < similarity < 1 and 1700 < offset <= 2000
        for _, similarity, offset in actual[:3]
    )
    assert [offset for *_, offset in actual[3:]] == [None, 3, 0]


def test_tree_matches_manually_computed_hashes(spark):
    tree = (
        compute_fingerprints(documents(spark, [(1, "One. Two\n\nThree")])).first().tree
    )
    first_hash = sha256_hex(
        f"paragraph:{sha256_hex('sentence:One. ')}:" + sha256_hex("sentence:Two\n\n")
    )
    second_hash = sha256_hex(f"paragraph:{sha256_hex('sentence:Three')}")
    assert tree.hash == sha256_hex(
        f"document:{sha256_hex(f'section:{first_hash}')}:{sha256_hex(f'section:{second_hash}')}"
    )
    assert [section.chars for section in tree.parts] == [10, 5]


def test_roots_are_equal_if_and_only_if_texts_are_equal(spark):
    long_text = "".join(LINES) * 100
    texts = [
        "a. b",
        "a.  b",
        "a.\nb",
        "b a.",
        "a. b",
        "a. b\n",
        long_text,
        long_text[:-1] + "?",
        "x" * 10**6,
    ]
    rows = with_edge_case_rows(list(enumerate(texts)))
    actual = (
        with_comparisons(documents(spark, rows)).select("text", "fingerprint").collect()
    )
    pairs = {(text or "", root) for text, root in actual}
    assert len(actual) == len(rows)
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({root for _, root in pairs})
    )
    lengths = values(compute_fingerprints(documents(spark, rows)), "tree.chars")
    assert lengths == sorted((len(text or ""),) for _, text in rows)


def test_similarity_is_fraction_of_shared_leaves(spark):
    rows = [
        (1, "a. b. c. ", "a. b. d. "),
        (2, "a. ", "b. "),
        (3, None, ""),
        (4, "a", None),
    ]
    compared_df = with_comparisons(documents(spark, rows), "source")
    assert values(compared_df, "doc_id", "near_source") == [
        (1, 0.5),
        (2, 0),
        (3, 1),
        (4, 0),
    ]
    assert compared_df.first().key == "extra"


def test_inserting_paragraph_preserves_other_section_hashes(spark):
    texts = ["".join(LINES), "".join([*LINES[:3], "something new\n", *LINES[3:]])]
    fingerprints_df = compute_fingerprints(documents(spark, list(enumerate(texts))))
    old_hashes, new_hashes = (
        set(row[0]) for row in fingerprints_df.select(col("tree.parts.hash")).collect()
    )
    assert len(old_hashes) > 10 and len(old_hashes ^ new_hashes) <= 3


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_find_changed_spans_locates_edits(request, session):
    spark = request.getfixturevalue(session)
    old_text = "".join(LINES)
    new_text = "".join([*LINES[:50], "ñew 😀. ", *LINES[50:], "the end"])
    before_df = compute_fingerprints(
        documents(spark, [(1, old_text), (2, old_text), (4, "gone")])
    )
    after_df = compute_fingerprints(
        documents(
            spark, [(1, new_text), (1, new_text), (2, old_text), (3, "a. b"), (4, None)]
        )
    )
    spans = values(find_changed_spans(before_df, after_df), "doc_id", "start", "end")
    assert [new_text[start:end] for doc_id, start, end in spans if doc_id == 1] == [
        "ñew 😀. ",
        "the end",
    ]
    assert [span for span in spans if span[0] != 1] == [(3, 0, 3), (3, 3, 4)]


def test_empty_input_returns_no_fingerprints(spark):
    empty_df = compute_fingerprints(documents(spark, []))
    assert empty_df.count() == find_changed_spans(empty_df, empty_df).count() == 0
