"""Test that encoding by distinct word matches running the tokenizer on full texts."""

import hashlib
import os
import random
import struct

import pytest

from fareledger.llm.corpus import read_table
from fareledger.llm.queries import token_digests
from fareledger.llm.tokens import decode, encode, load_tokenizer
from tests.llm.corpora import (
    documents,
    sort_nulls_first,
    random_text,
    with_edge_case_rows,
)
from tests.support import values

TEXT_FRAGMENTS = [
    *"aZéß İΣ̸́'’.,!?<=|>7²中😀\t\n\x0b\x1c\x85  \x00",
    "'s",
    "'LL",
    " the ",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.mark.parametrize(
    "session, limit", [("spark", 10**7), ("crowded", 20_000), ("spark", 0)]
)
def test_encode_and_decode_match_tokenizer(request, tokenizer, session, limit):
    rng = random.Random(1)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=n % 80)) for n in range(1, 600)]
    rows = with_edge_case_rows(
        list(enumerate([*texts, random_text(1, 250_000), "ab" * 3000]))
    )
    encoded_df = encode(
        documents(request.getfixturevalue(session), rows), tokenizer, limit
    )
    expected = []
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded_text = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (doc_id, struct.pack(f"<{len(token_ids)}I", *token_ids), decoded_text)
        )
    assert values(
        decode(encoded_df, tokenizer), "doc_id", "packed", "text"
    ) == sort_nulls_first(expected)


def test_sample_corpus_digests_match_tokenizer(spark, medium_data, tokenizer):
    expected = []
    for doc_id, text in values(
        read_table(spark, medium_data, "documents"), "doc_id", "text"
    ):
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        outputs = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            tokenizer.decode(token_ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(output).hexdigest() for output in outputs),
            )
        )
    assert values(token_digests(spark, medium_data)) == expected


def test_decode_skips_unknown_ids_and_preserves_other_columns(spark, tokenizer):
    rows = [
        ([320, None, 10**6, 49407], "h", 1, "old"),
        (None, None, 2, None),
        ([], "h", 3, "old"),
    ]
    encoded_df = spark.createDataFrame(
        rows, "ids array<int>, head string, id int, text string"
    )
    assert values(decode(encoded_df, tokenizer), "id", "head", "text") == [
        (1, "h", "a</w> <|endoftext|>"),
        (2, None, ""),
        (3, "h", ""),
    ]


def test_rejects_tokenizer_that_preserves_whitespace():
    with pytest.raises(ValueError, match="word by word"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_empty_table_has_no_tokens(spark, tokenizer):
    assert decode(encode(documents(spark, []), tokenizer), tokenizer).collect() == []
