"""Test that byte-level BPE token IDs match tiktoken and decode back to the original bytes."""

import os
import random
import struct
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from fareledger.llm.byte_tokens import (
    WORD_PATTERN,
    decode,
    encode,
    encode_and_decode,
    load_ranks,
)
from fareledger.llm.merge_replay import apply_bpe_merges
from fareledger.llm.queries import byte_token_digests
from tests.llm.corpora import (
    documents,
    sort_nulls_first,
    random_text,
    with_edge_case_rows,
)
from tests.support import assert_dataframe_rows, values

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
SPACES = [
    *" \t\n\v\f\r\x1c\x85\xa0",
    *map(chr, (0x1680, 0x2003, 0x200B, 0x2028, 0x202F, 0x3000)),
]

# A letter and a digit that are only assigned in the latest Unicode versions.
NEWLY_ASSIGNED_CHARS = "\u088f\U00011de0"


def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=30),
    st.lists(st.text("abc", max_size=30), max_size=8),
)
def test_merges_match_tiktoken_even_when_token_ranks_before_its_parts(tokens, words):
    ranks = {
        token: n for n, token in enumerate([*SINGLE_BYTES, *map(str.encode, tokens)])
    }
    expected = [library(ranks).encode_ordinary(word) for word in words]
    assert apply_bpe_merges([word.encode() for word in words], ranks) == expected


@pytest.mark.parametrize(
    ("file", "broadcast_bytes"),
    [("byte_bpe_50k", 2**20), ("byte_bpe_50k", 0), ("byte_bpe_multi_50k", 3000)],
)
def test_token_ids_match_tiktoken_regardless_of_broadcast_size(
    spark, file, broadcast_bytes
):
    ranks = load_ranks(str(Path(os.environ["TOKENIZER_DIR"], f"{file}.tiktoken")))
    rng = random.Random(3)
    fragments = [
        *SPACES,
        *"    ''sStdm1½.!é€あ漢😀",
        "'ll",
        "'re",
        "the",
        *NEWLY_ASSIGNED_CHARS,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(600)]
    texts += [
        "<|endoftext|> it's",
        "a" * 30_001,
        " " * 5000 + "x",
        random_text(1, 900_000),
    ]
    rows = with_edge_case_rows(list(enumerate(texts)))

    result_df = decode(encode(documents(spark, rows), ranks, broadcast_bytes), ranks)
    tiktoken_encode = library(ranks).encode_ordinary
    expected = [
        (n, tiktoken_encode(text or ""), (text or "").encode()) for n, text in rows
    ]
    assert values(result_df) == sort_nulls_first(expected)


def test_trailing_whitespace_is_tokenized_independently_of_next_document(spark):
    tokens = [
        *SINGLE_BYTES,
        b"  ",
        b"\n\n",
        b"\n ",
        b" \n",
        b" a",
        b"\na",
        b"a.",
        b"'s",
        b"a'",
    ]
    ranks = {token: n for n, token in enumerate(tokens)}
    rows = list(enumerate(map("".join, product(" \na.'s", repeat=4))))
    tiktoken_encode = library(ranks).encode_ordinary
    assert values(encode(documents(spark, rows), ranks)) == [
        (n, tiktoken_encode(t)) for n, t in rows
    ]


def test_decode_skips_invalid_ids_and_allows_partial_characters(spark):
    ranks = load_ranks()
    rows = [
        (1, [ranks[b"a"], None, -1, 99_999, ranks[b"\xc3"]], "old"),
        (2, None, "old"),
    ]
    ids_df = spark.createDataFrame(rows, "doc_id long, ids array<int>, decoded string")
    assert values(decode(ids_df, ranks), "doc_id", "decoded") == [
        (1, b"a\xc3"),
        (2, b""),
    ]


def test_handles_empty_input_and_null_text(spark):
    ranks = load_ranks()
    assert encode_and_decode(documents(spark, []), ranks).count() == 0
    assert values(encode_and_decode(documents(spark, [(1, None)]), ranks)) == [
        (1, b"", b"")
    ]


def test_load_ranks_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "few").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="256 bytes"):
        load_ranks(str(tmp_path / "few"))


def test_digests_match_tiktoken_on_sample_corpus(spark, medium_data):
    tiktoken_encode = library(load_ranks()).encode_ordinary
    expected = []
    for row in pq.read_table(f"{medium_data}/documents.parquet").to_pylist():
        ids = tiktoken_encode(row["text"] or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (row["text"] or "").encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *[sha256(payload).hexdigest() for payload in payloads],
            )
        )
    assert_dataframe_rows(byte_token_digests(spark, medium_data), expected)
