"""Test that the manifest matches an in-memory reference for any stored levels and detects changes."""

import pytest
from pyspark.sql.functions import col, length, lit, when

from fareledger.llm.manifest import DEFAULT_FIELDS, build_manifest, open_manifest
from fareledger.llm.merkle_forest import TreeShape
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, sort_nulls_first, random_text
from tests.llm.plain_manifest import (
    digest,
    compute_root_from_proof,
    leaf,
    build_merkle_proofs,
)
from tests.support import values


def table(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["tree", "digest", "position", "proof", "root", "id"], lit("extra")
    )
    metadata_columns = {
        "lang": when(col("doc_id") % 3 > 0, "en"),
        "n_chars": length("text").cast("long"),
    }
    return documents(spark, rows).withColumns(metadata_columns | conflicting_columns)


def collect_manifest_rows(docs):
    return docs.select(*DEFAULT_FIELDS).toArrow().to_pylist()


@pytest.mark.parametrize(
    ("session", "shape"),
    [("spark", TreeShape()), ("crowded", TreeShape(3, 2)), ("spark", TreeShape(4, 1))],
)
def test_roots_and_proofs_match_in_memory_trees(request, session, shape):
    sizes = {
        "hot": 600,
        "full": 256,
        "over": 257,
        "run": 16,
        "17": 17,
        "one": 1,
        "": 2,
        None: 3,
    }
    sizes |= {name: 1 for name in ["😀", "\uffff", *map(str, range(10))]}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (n * 7919 % 10007 - 50, random_text(n, 3), source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (20000 + n, text, "hot")
        for n, text in enumerate([*EDGE_CASE_TEXTS, random_text(1, 300_000)])
    ]
    rows += [
        rows[0],
        (rows[1][0], "reused id", "hot"),
        (None, "no id", "hot"),
        (None, None, None),
    ]
    docs = table(request.getfixturevalue(session), rows)

    expected = [
        (row["doc_id"], row["source"], leaf(row), subroot, root, proof, root, True)
        for row, subroot, root, proof in build_merkle_proofs(
            collect_manifest_rows(docs), shape.fan_out
        )
    ]
    assert values(build_manifest(docs, shape=shape).verify(docs)) == sort_nulls_first(
        expected
    )


def test_stores_every_nth_level_and_detects_changes_after_reopening(spark, tmp_path):
    rows = [(n, f"Text {n}", "web") for n in range(70)]
    original_manifest = build_manifest(
        table(spark, rows), str(tmp_path / "m"), shape=TreeShape(2, 3)
    )
    stored_levels = {path.name for path in (tmp_path / "m" / "rows").iterdir()}
    assert stored_levels == {"level-0", "level-3", "level-6", "level-9"}

    manifest = open_manifest(spark, str(tmp_path / "m"))
    assert manifest.root == original_manifest.root
    changed_df = table(
        spark, [(0, "text 0", "web"), (1, "Text 1", "moved"), *rows[3:], (99, "", "")]
    )
    failed_df = manifest.verify(changed_df).where("not verified")
    leaf_hashes = {
        row["doc_id"]: leaf(row) for row in collect_manifest_rows(changed_df)
    }
    proofs = dict(values(manifest.proofs(), "doc_id", "proof"))
    assert values(failed_df, "doc_id", "folded_root") == [
        (0, compute_root_from_proof(leaf_hashes[0], proofs[0])),
        (1, compute_root_from_proof(leaf_hashes[1], proofs[1])),
        (2, None),
    ]
    assert values(manifest.unlisted(changed_df), "doc_id") == [(0,), (1,), (99,)]


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_table(spark):
    manifest = build_manifest(table(spark, [(3, "é", None)]))
    assert manifest.root == digest("1:3", "-", "-", "1:1", "2:é")
    assert values(manifest.proofs(), "leaf", "subroot", "proof") == [
        (manifest.root, manifest.root, [])
    ]

    empty_df = table(spark, [])
    empty_manifest = build_manifest(empty_df)
    assert (empty_manifest.root, empty_manifest.verify(empty_df).count()) == (None, 0)


def test_rejects_subtree_too_large_for_one_row():
    with pytest.raises(ValueError, match="subtree"):
        TreeShape(16, 4)
