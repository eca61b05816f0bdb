"""Test the permutation index against exact inner-product search."""

import math
import pickle

import numpy as np
import pyarrow as pa
import pytest

from fareledger.llm.corpus import read_table
from fareledger.llm.neighbours import IndexConfig, build_index
from fareledger.llm.queries import nearest_neighbours
from tests.support import values


def vectors(spark, rows):
    ids, embeddings = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(embeddings, pa.list_(pa.float64())),
    }
    extra_columns = {
        name: pa.array(ids, pa.int64()) for name in ("id", "vector", "shard", "score")
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def validate_and_compute_recall(results_df, matrix, query_ids):
    """Validate scores and ranking, then return recall@20. IDs are row indices into ``matrix``."""
    results = np.array(values(results_df)).reshape(len(query_ids), 20, 4)
    hits = 0
    for query_id, neighbours in zip(query_ids, results):
        scores, ids = (matrix * matrix[query_id]).sum(axis=1), neighbours[:, 2].astype(
            int
        )
        scores[query_id] = -math.inf
        assert (neighbours[:, 0] == query_id).all() and list(neighbours[:, 1]) == list(
            range(1, 21)
        )
        assert neighbours[:, 3] == pytest.approx(scores[ids], rel=1e-12)
        assert list(ids) == sorted(ids, key=lambda vec_id: (-scores[vec_id], vec_id))
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:20]))
    return hits / (20 * len(query_ids))


def test_recall_on_sample_vectors(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = values(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    matrix = np.array([embedding for _, embedding in rows])
    assert (
        validate_and_compute_recall(
            nearest_neighbours(spark, data_dir), matrix, range(0, len(rows), 20)
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    "shape", ["lengths", "clusters", "copies", "near copies", "offset"]
)
def test_recall_across_multiple_shards_and_blocks(crowded, shape):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(12_000, 32))
    if shape == "lengths":
        matrix *= rng.lognormal(0, 0.6, (len(matrix), 1))
    elif shape == "clusters":
        matrix += 3 * rng.normal(size=(5, 32))[rng.integers(5, size=len(matrix))]
    elif shape == "copies":
        matrix[::3] = matrix[0]
    elif shape == "near copies":
        matrix[::3] = matrix[0] + matrix[::3] / 100
    else:
        matrix += 2
    vectors_df = vectors(crowded, list(enumerate(matrix)))
    index = build_index(vectors_df, IndexConfig(block_queries=25))
    queries_df = vectors_df.where("vec_id % 200 = 0")
    recall = validate_and_compute_recall(
        index.search(queries_df), matrix, range(0, len(matrix), 200)
    )
    assert recall >= 0.9 and index.recall(queries_df) == pytest.approx(recall)


def test_query_on_clustered_data_scans_few_rows_and_shards(spark):
    rng = np.random.default_rng(3)
    centres = 2 * rng.normal(size=(120, 32))
    matrix = rng.normal(size=(12_000, 32)) + centres[rng.integers(120, size=12_000)]
    vectors_df = vectors(spark, list(enumerate(matrix)))
    index = build_index(vectors_df, IndexConfig(shard_rows=300, fitting_queries=50))
    queries_df = vectors_df.where("vec_id % 20 = 0")
    assert (
        validate_and_compute_recall(
            index.search(queries_df), matrix, range(0, len(matrix), 20)
        )
        >= 0.9
    )
    mean_candidates, mean_shards = np.mean(
        values(index.reach(queries_df), "candidates", "shards"), axis=0
    )
    assert (
        index.shard_count == 40
        and mean_shards < 6
        and mean_candidates < len(matrix) / 50
    )


def test_skewed_posting_list_is_split_across_shards_and_all_rows_are_indexed(spark):
    matrix = np.random.default_rng(4).normal(size=(3000, 8))
    matrix[::3] = matrix[0]
    index = build_index(
        vectors(spark, list(enumerate(matrix))), IndexConfig(shard_rows=200)
    )
    ids_by_shard = [
        np.frombuffer(row.ids, np.int64) for row in index.shards.select("ids").collect()
    ]
    assert index.file_sizes.max() >= 1000 and max(map(len, ids_by_shard)) < 260
    assert sorted(np.concatenate(ids_by_shard)) == list(range(len(matrix)))


def test_query_probes_more_posting_lists_until_it_has_enough_candidates(spark):
    vectors_df = vectors(
        spark, list(enumerate(np.random.default_rng(5).normal(size=(300, 16))))
    )
    results_df = build_index(vectors_df).search(
        vectors_df.where("vec_id = 7"), probes=1
    )
    assert values(results_df, "query_id", "rank") == [
        (7, rank) for rank in range(1, 21)
    ]


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [(0, [1, 0]), (3, [2, 5]), (2, [2]), (2, [2]), (1, [-1, 1]), (1, [9])]
    vectors_df = vectors(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [7.0, 7.0])]
    )
    results_df = build_index(vectors_df).search(
        vectors_df.where("vec_id = 0 or vec_id >= 10")
    )
    assert values(results_df) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


def test_executors_can_unpickle_pivots_without_this_package(spark):
    assert b"fareledger" not in pickle.dumps(
        build_index(vectors(spark, [(0, [1.0])])).pivots.value
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_query_without_candidates_returns_no_rows(spark, rows):
    index = build_index(vectors(spark, rows))
    assert index.search(vectors(spark, [(0, [1.0, 2.0])])).collect() == []
    assert index.search(vectors(spark, [])).collect() == []


def test_near_duplicate_vectors_produce_one_pivot(spark):
    matrix = np.random.default_rng(2).normal(size=(600, 32))
    matrix[::3] = matrix[0] + matrix[::3] / 100
    pivots = build_index(vectors(spark, list(enumerate(matrix)))).pivots.value
    is_near_duplicate = np.linalg.norm(pivots - matrix[0], axis=1) < 1
    assert (len(pivots), is_near_duplicate.sum()) == (401, 1)
