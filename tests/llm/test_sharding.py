"""Test extendible-hash sharding against a reference that recursively splits one bucket at a time."""

from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, lit, xxhash64

from fareledger.llm.queries import shard_documents
from fareledger.llm.sharding import with_shards, write_shards
from tests.llm.corpora import (
    documents,
    sort_nulls_first,
    random_text,
    with_edge_case_rows,
)
from tests.support import values

SHARD_SIZE_LIMIT = 2000
ROWS = [(n, random_text(n, n % 97)) for n in range(400)] + [
    (n, random_text(0, 40)) for n in range(400, 600)
]


def split_oversized_shards(entries, prefix=""):
    shard_bytes = sum(n_bytes for _, n_bytes, _ in entries)
    if (
        shard_bytes <= SHARD_SIZE_LIMIT
        or len({hash_bits for *_, hash_bits in entries}) == 1
    ):
        return [
            (doc_id, n_bytes, f"h{prefix}", len(prefix), shard_bytes)
            for doc_id, n_bytes, _ in entries
        ]
    return [
        row
        for child_prefix in (prefix + "0", prefix + "1")
        for row in split_oversized_shards(
            [entry for entry in entries if entry[2].startswith(child_prefix)],
            child_prefix,
        )
    ]


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_splits_only_oversized_buckets(request, session):
    rows = with_edge_case_rows([*ROWS, (700, "é" * 10**6), *[(701, "twin " * 100)] * 9])
    docs = documents(request.getfixturevalue(session), rows)
    hashed_df = docs.select(
        "doc_id", "text", xxhash64("doc_id", coalesce("text", lit("")))
    )
    entries = [
        (doc_id, len((text or "").encode()), f"{hash_value % 2**64:064b}")
        for doc_id, text, hash_value in hashed_df.collect()
    ]
    sharded_df = with_shards(docs, SHARD_SIZE_LIMIT)
    actual = values(
        sharded_df, "doc_id", "n_bytes", "shard", "shard_depth", "shard_bytes"
    )
    assert actual == sort_nulls_first(split_oversized_shards(entries))
    assert {
        doc_id for doc_id, *_, shard_bytes in actual if shard_bytes > SHARD_SIZE_LIMIT
    } == {700, 701}


def test_documents_only_move_when_their_shard_splits(spark):
    before = dict(
        values(
            with_shards(documents(spark, ROWS[:550]), SHARD_SIZE_LIMIT),
            "doc_id",
            "shard",
        )
    )
    after = dict(
        values(with_shards(documents(spark, ROWS), SHARD_SIZE_LIMIT), "doc_id", "shard")
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        sum(after[doc_id] == shard for doc_id, shard in before.items())
        > len(before) / 2
    )


def test_writes_one_file_per_shard_and_preserves_rows(spark, tmp_path):
    written_df = write_shards(documents(spark, ROWS), f"{tmp_path}/shards", 20_000)
    assert values(written_df, "doc_id", "text", "bucket") == [
        (*row, "extra") for row in ROWS
    ]
    files_per_shard = Counter(
        path.parent.name for path in tmp_path.glob("shards/*/*.parquet")
    )
    assert len(files_per_shard) > 4 and files_per_shard == {
        f"shard={name}": 1 for (name,) in values(written_df, "shard")
    }


def test_write_parallelism_scales_with_shard_count(spark, tmp_path):
    write_shards(documents(spark, ROWS), f"{tmp_path}/shards", 4000)
    files_per_task = Counter(
        path.name.split("-")[1] for path in tmp_path.glob("shards/*/*.parquet")
    )
    assert len(files_per_task) > 20 and max(files_per_task.values()) <= 5


def test_sharding_sample_corpus_preserves_all_documents(spark, small_data):
    assert values(shard_documents(spark, small_data), "doc_id") == [
        (n,) for n in range(200)
    ]


def test_empty_table_has_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), f"{tmp_path}/shards").collect() == []
