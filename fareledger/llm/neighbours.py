"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is represented by a permutation, the ordered list of its nearest pivots (Amato and
Savino, "Approximate Similarity Search in Metric Spaces using Inverted Files", 2008), and is stored
with it in the inverted file of its nearest pivot. A query probes only the files of its own nearest
pivots. Their members are ranked by Spearman's footrule distance, and the top candidates are
reranked by exact inner product.

The inverted files are concatenated, with those of neighbouring pivots adjacent, and partitioned
into equal-sized shards. Small files therefore share a task, while a skewed file is spread across
many. Queries to a hot shard are split into blocks.

The number of files a query must probe depends on the data: a few for clustered vectors, and over
half for random noise. It is therefore tuned on a sample of the queries.

Vectors that are null, all zero or contain a null or non-finite component are dropped, as are rows
with a null id. Shorter vectors are zero-padded. Duplicate ids keep the lexicographically smallest
vector. Ties are broken by the lower id. Empty input returns an empty result, and other columns are
ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from fareledger.functions.columns import alias_columns
from fareledger.operators.scale.joins import broadcast_if_few_rows
from fareledger.sources.scratch import checkpoint_rows, staged

Batches = Iterator[pa.RecordBatch]

_VECTOR_SCHEMA = "id long, vector array<double>"
_ROUTE_SCHEMA = (
    f"{_VECTOR_SCHEMA}, pivots binary, probes int, candidates long, shards array<int>"
)
_SHARD_SCHEMA = (
    "shard int, ids binary, copy_of binary, vectors binary, files binary, orders binary"
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double, place int"
_NO_LIMIT = 2**31 - 1
_LATE_FRACTION = 0.1

# Vectors sampled per pivot, and the maximum cosine similarity between any two pivots.
_DRAWN_PER_PIVOT, _MAX_PIVOT_COSINE = 2, 0.98

# The pivot count scales with the square root of the row count, up to these count and size limits.
_PIVOTS_PER_ROOT = 4
_MAX_PIVOTS = 16_384
_MAX_PIVOT_BYTES = 64 * 1024 * 1024

# Queries and members per batch of footrule distances, sized to fit in the CPU cache.
_STEP_QUERIES, _STEP_MEMBERS = 512, 16


@dataclass(frozen=True)
class IndexConfig:
    """Index layout and tuning parameters.

    ``pivots`` pivots are selected from a sample twice that size; large tables get more, up to
    16,384. Exact search is run on at most ``fitting_queries`` queries to estimate how many files
    must be probed to cover the fraction ``coverage`` of the true neighbours.
    """

    pivots: int = 1024
    pivots_per_vector: int = 128
    shard_rows: int = 8192
    block_queries: int = 4096
    fitting_queries: int = 128
    coverage: float = 0.98
    seed: int = 0


@dataclass(frozen=True)
class PermutationIndex:
    """The result of ``build_index``: the pivots, inverted file sizes and one row per shard."""

    pivots: Broadcast
    file_sizes: np.ndarray
    shards: DataFrame
    layout: IndexConfig

    @property
    def shard_count(self) -> int:
        """The number of shards the inverted files are partitioned into."""
        return math.ceil(self.file_sizes.sum() / self.layout.shard_rows)

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        rerank_size: int | None = None,
        probes: int | None = None,
    ) -> DataFrame:
        """Return the top k ``(query_id, rank, vec_id, score)`` for each ``(vec_id, embedding)``.

        A query's own id is excluded from its results. Each query reads ``probes`` files (tuned by
        default), or more if they contain too few vectors. Each shard initially reranks its top
        ``rerank_size`` distinct vectors, by default the larger of 20 * k and 5% of its rows.
        """
        rerank_size = rerank_size or max(20 * k, self.layout.shard_rows // 20)
        return self._nearest(
            self._fitted_routes(queries, k, probes), k, rerank_size
        ).drop("place")

    def reach(
        self, queries: DataFrame, k: int = 20, probes: int | None = None
    ) -> DataFrame:
        """Return ``(query_id, probes, candidates, shards)``: counts of files, rows and shards read."""
        return self._fitted_routes(queries, k, probes).select(
            *alias_columns(query_id="id"),
            "probes",
            "candidates",
            size("shards").alias("shards"),
        )

    def recall(
        self,
        queries: DataFrame,
        k: int = 20,
        rerank_size: int | None = None,
        probes: int | None = None,
    ) -> float:
        """Return the recall@k of ``search``, or 1 if there are no true neighbours."""
        approximate = self.search(queries, k, rerank_size, probes).select(
            "query_id", "vec_id", "rank"
        )
        exact = self._exact(_filter_valid_vectors(queries), k).select(
            "query_id", "vec_id"
        )
        joined = exact.join(approximate, ["query_id", "vec_id"], "left")
        hits, total = joined.agg(F.count("rank"), F.count("*")).first()
        return hits / total if total else 1.0

    def _exact(self, queries: DataFrame, k: int) -> DataFrame:
        return self._nearest(self._routes(queries, k, _NO_LIMIT), k, _NO_LIMIT)

    def _fitted_routes(
        self, queries: DataFrame, k: int, probes: int | None
    ) -> DataFrame:
        queries = staged(_filter_valid_vectors(queries))
        config = self.layout
        if probes is None:
            sample = queries.orderBy(xxhash64("id"), "id").limit(config.fitting_queries)
            (cutoff_rank,) = (
                self._exact(sample, k).agg(percentile("place", config.coverage)).first()
            )
            probes = math.ceil(cutoff_rank or 0) + 1
        return self._routes(queries, k, probes)

    def _routes(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return each query with its nearest ``pivots`` and the ``shards`` storing their files."""
        broadcast_pivots = self.pivots
        file_sizes = self.file_sizes
        config = self.layout

        def route_batches(batches: Batches) -> Batches:
            pivots = _Pivots(broadcast_pivots.value, config.pivots_per_vector)
            for batch in batches:
                yield _route_queries(
                    batch, pivots, file_sizes, config.shard_rows, probes, k + 1
                )

        return staged(queries.mapInArrow(route_batches, _ROUTE_SCHEMA))

    def _nearest(self, routes: DataFrame, k: int, rerank_size: int) -> DataFrame:
        """Return the top k per query; ``place`` is the file's rank in the query's pivot order."""
        broadcast_pivots = self.pivots
        config = self.layout

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            pivots = _Pivots(broadcast_pivots.value, config.pivots_per_vector)
            return _search_shard(shard, query_block, pivots, k, rerank_size)

        shard_queries = routes.withColumn("shard", explode("shards")).drop(
            "shards", "candidates"
        )
        num_blocks = ceil(F.count("*") / config.block_queries).alias("blocks")
        block_counts = broadcast_if_few_rows(
            shard_queries.groupBy("shard").agg(num_blocks), self.shard_count
        )
        block_id = pmod(xxhash64("id"), "blocks")
        all_block_ids = explode(sequence(lit(0), col("blocks") - 1))
        shard_queries = (
            shard_queries.join(block_counts, "shard")
            .withColumn("block", block_id)
            .drop("blocks")
        )
        shard_replicas = (
            self.shards.join(block_counts, "shard")
            .withColumn("block", all_block_ids)
            .drop("blocks")
        )
        cogrouped = shard_replicas.groupBy("shard", "block").cogroup(
            shard_queries.groupBy("shard", "block")
        )
        shard_results = cogrouped.applyInArrow(search_shard, _RESULT_SCHEMA)
        score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = shard_results.withColumn(
            "rank", row_number().over(score_window)
        ).where(col("rank") <= k)
        return ranked.select("query_id", "rank", "vec_id", "score", "place")


def build_index(
    vectors: DataFrame, config: IndexConfig = IndexConfig()
) -> PermutationIndex:
    """Build an index over the valid ``(vec_id, embedding)`` rows."""
    spark = vectors.sparkSession
    vectors = staged(_filter_valid_vectors(vectors))
    pivot_vectors = _select_pivots(vectors, config)
    broadcast_pivots = spark.sparkContext.broadcast(pivot_vectors)

    def assign_files(batches: Batches) -> Batches:
        pivots = _Pivots(broadcast_pivots.value, config.pivots_per_vector)
        for batch in batches:
            centred = _to_matrix(batch["vector"], pivots.width) - pivots.centre
            file_ids = [pivots.distances(vector).argmin() for vector in centred]
            yield batch.append_column("file", pa.array(file_ids, pa.int32()))

    def pack_shard(rows: pa.Table) -> pa.Table:
        return _pack_shard(
            rows, _Pivots(broadcast_pivots.value, config.pivots_per_vector)
        )

    postings = staged(vectors.mapInArrow(assign_files, f"{_VECTOR_SCHEMA}, file int"))
    file_counts = postings.groupBy("file").count().toArrow()
    file_sizes = np.zeros(len(pivot_vectors), np.int64)
    file_sizes[file_counts["file"].to_numpy()] = file_counts["count"].to_numpy()
    file_offsets = pa.table(
        {
            "file": np.arange(len(file_sizes)),
            "end": file_sizes.cumsum(),
            "size": file_sizes,
        }
    )
    with_offsets = postings.join(broadcast(spark.createDataFrame(file_offsets)), "file")
    position = col("end") - 1 - pmod(xxhash64("id"), "size")
    shard_id = floor(position / config.shard_rows).cast("int").alias("shard")
    by_shard = with_offsets.select("id", "vector", "file", shard_id).groupBy("shard")
    return PermutationIndex(
        broadcast_pivots,
        file_sizes,
        checkpoint_rows(by_shard.applyInArrow(pack_shard, _SHARD_SCHEMA)),
        config,
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    valid_df = df.where(is_finite & exists(vector, lambda x: x != 0))
    valid_df = valid_df.select(
        *alias_columns(id=col("vec_id").cast("long"), vector=vector)
    ).dropna()
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _select_pivots(vectors: DataFrame, config: IndexConfig) -> np.ndarray:
    num_rows, dim = vectors.agg(
        F.count("*"), coalesce(F.max(size("vector")), lit(1))
    ).first()
    scaled_count = min(
        _PIVOTS_PER_ROOT * math.isqrt(num_rows),
        _MAX_PIVOTS,
        _MAX_PIVOT_BYTES // (8 * dim),
    )
    num_pivots = max(config.pivots, scaled_count)
    sample_size = _DRAWN_PER_PIVOT * num_pivots
    sample_modulus = max(num_rows // (2 * sample_size), 1)
    candidates = vectors.where(
        xxhash64(lit(config.seed), "id") % sample_modulus == 0
    ).select("vector")
    sample = (
        candidates.distinct().orderBy(xxhash64("vector")).limit(sample_size).toArrow()
    )
    return _order_by_greedy_tour(
        _drop_near_duplicate_vectors(_to_matrix(sample["vector"], dim))[:num_pivots]
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack the vectors into a matrix, zero-padding or truncating them to ``dim`` columns.

    Truncation is safe because the extra components would only be multiplied by zero padding.
    """
    values = pc.list_flatten(
        pc.list_slice(vectors, 0, dim, return_fixed_size_list=True)
    )
    return np.array(values.fill_null(0.0)).reshape(-1, dim)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.hypot.reduce(vectors, axis=1, initial=0), np.finfo(float).tiny)


def _compute_centroid(sample: np.ndarray) -> np.ndarray:
    return sample.sum(axis=0) / max(len(sample), 1)


def _directions(sample: np.ndarray) -> np.ndarray:
    centred = sample - _compute_centroid(sample)
    return centred / _lengths(centred)[:, None]


def _argsort_smallest(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` smallest values in order, without a full sort."""
    indices = np.argpartition(values, min(count, len(values)) - 1)[:count]
    return indices[np.argsort(values[indices])]


def _drop_near_duplicate_vectors(sample: np.ndarray) -> np.ndarray:
    """Drop vectors whose cosine similarity to any earlier one, after centring, is too high.

    Near-identical pivots would fill the permutations of nearby vectors without adding information.
    """
    directions = _directions(sample)
    max_similarities = [
        (directions[:row] @ direction).max(initial=0)
        for row, direction in enumerate(directions)
    ]
    return sample[np.array(max_similarities) <= _MAX_PIVOT_COSINE]


def _order_by_greedy_tour(sample: np.ndarray) -> np.ndarray:
    """Order vectors by a greedy nearest-neighbour tour, so a query's files span few shards."""
    directions = _directions(sample)
    tour = np.zeros(len(sample), int)
    for step in range(1, len(sample)):
        similarities = directions @ directions[tour[step - 1]]
        similarities[tour[:step]] = -math.inf
        tour[step] = similarities.argmax()
    return sample[tour]


class _Pivots:
    """Pivot vectors, mean-centred and normalized to unit length.

    Translating all candidates by the same offset does not change any query's ranking. Indexed
    vectors are therefore centred, which best separates their directions, while queries are not.
    """

    def __init__(self, pivot_vectors: np.ndarray, depth: int) -> None:
        self.count, self.width = pivot_vectors.shape
        self.depth = min(depth, self.count)
        self.centre = _compute_centroid(pivot_vectors)
        self._directions = _directions(pivot_vectors)

    def distances(self, vector: np.ndarray) -> np.ndarray:
        """Return the negated inner product with each pivot direction; lower means nearer."""
        return -(self._directions @ vector)


def _route_queries(
    queries: pa.RecordBatch,
    pivots: _Pivots,
    file_sizes: np.ndarray,
    shard_rows: int,
    probes: int,
    min_candidates: int,
) -> pa.RecordBatch:
    file_ends = file_sizes.cumsum()
    shard_ranges = [
        range(start // shard_rows, (end - 1) // shard_rows + 1)
        for start, end in zip(file_ends - file_sizes, file_ends)
    ]
    routes = []
    for query in _to_matrix(queries["vector"], pivots.width):
        pivot_order = pivots.distances(query).argsort().astype(np.int32)
        probed_files = pivot_order[
            : max(
                probes,
                file_sizes[pivot_order].cumsum().searchsorted(min_candidates) + 1,
            )
        ]
        shard_ids = set().union(
            *(
                shard_ranges[file_id]
                for file_id in probed_files[file_sizes[probed_files] > 0].tolist()
            )
        )
        nearest_pivots = pivot_order[: max(len(probed_files), pivots.depth)]
        routes.append(
            (
                nearest_pivots.tobytes(),
                len(probed_files),
                file_sizes[probed_files].sum(),
                sorted(shard_ids),
            )
        )
    field_names = ["pivots", "probes", "candidates", "shards"]
    field_types = [pa.binary(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
    columns = pa.array(routes, pa.struct(list(zip(field_names, field_types)))).flatten()
    return pa.record_batch(
        [*queries.columns, *columns], [*queries.column_names, *field_names]
    )


def _pack_shard(rows: pa.Table, pivots: _Pivots) -> pa.Table:
    """Serialize a shard to one row: its distinct vectors, sorted by file, and their permutations."""
    postings = np.column_stack(
        [rows["file"].to_numpy(), _to_matrix(rows["vector"], pivots.width)]
    )
    unique_postings, inverse_indices = np.unique(postings, axis=0, return_inverse=True)
    vectors = unique_postings[:, 1:]
    permutations = [
        _argsort_smallest(pivots.distances(vector), pivots.depth)
        for vector in vectors - pivots.centre
    ]
    arrays = {
        "ids": rows["id"].to_numpy(),
        "copy_of": inverse_indices.astype(np.int32),
        "vectors": vectors,
        "files": unique_postings[:, 0].astype(np.int32),
        "orders": np.array(permutations, np.min_scalar_type(pivots.count)),
    }
    packed = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table({"shard": rows["shard"][:1], **packed})


def _search_shard(
    shard: pa.Table, query_block: pa.Table, pivots: _Pivots, k: int, rerank_size: int
) -> pa.Table:
    results = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
            np.empty(0, np.int32),
        )
    ]
    for packed in shard.to_pylist():
        inverted_files = _InvertedFiles(packed, pivots)
        for query_batch in query_block.to_batches(_STEP_QUERIES):
            results += inverted_files.answers(query_batch, k, rerank_size)
    return pa.table(
        [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score", "place"]
    )


class _InvertedFiles:
    """The inverted files of one shard, deserialized for search."""

    def __init__(self, shard: dict[str, bytes], pivots: _Pivots) -> None:
        self._pivots = pivots
        self._vectors = np.frombuffer(shard["vectors"]).reshape(-1, pivots.width)
        self._lengths = _lengths(self._vectors - pivots.centre)
        self._files = np.frombuffer(shard["files"], np.int32)
        permutations = np.frombuffer(shard["orders"], np.min_scalar_type(pivots.count))
        self._orders = permutations.reshape(-1, pivots.depth)

        ids = np.frombuffer(shard["ids"], np.int64)
        inverse_indices = np.frombuffer(shard["copy_of"], np.int32)
        self._ids = np.split(
            ids[np.lexsort((ids, inverse_indices))],
            np.bincount(inverse_indices).cumsum(),
        )

        # Maximum footrule distance (no shared pivots) and its expected value for random permutations.
        self._furthest = pivots.depth * (pivots.depth + 1)
        self._unrelated = self._furthest * (
            1 - (2 * pivots.depth + 1) / (3 * pivots.count)
        )

    def answers(
        self, query_batch: pa.RecordBatch, k: int, rerank_size: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each query's top k as arrays of query id, vector ids, scores and file ranks."""
        pivot_ranks = np.full(
            (len(query_batch), self._pivots.count), self._pivots.count, np.int32
        )
        for query_ranks, packed_order in zip(
            pivot_ranks, query_batch["pivots"].to_pylist()
        ):
            pivot_order = np.frombuffer(packed_order, np.int32)
            query_ranks[pivot_order] = np.arange(len(pivot_order))
        distances = self._footrules(pivot_ranks, np.array(query_batch["probes"]))
        queries = _to_matrix(query_batch["vector"], self._pivots.width)
        for row, query_id in enumerate(np.array(query_batch["id"])):
            members = self._best(queries[row], distances[row], k + 1, rerank_size)
            ids_per_member = [self._ids[member][: k + 1] for member in members]
            members = np.repeat(members, np.array([*map(len, ids_per_member)], int))
            ids = np.concatenate([np.empty(0, np.int64), *ids_per_member])
            scores = (self._vectors[members] * queries[row]).sum(axis=1)
            top_indices = np.lexsort((ids, -scores))
            top_indices = top_indices[ids[top_indices] != query_id][:k]
            file_ids = self._files[members[top_indices]]
            yield np.full(len(top_indices), query_id), ids[top_indices], scores[
                top_indices
            ], pivot_ranks[row, file_ids]

    def _footrules(self, pivot_ranks: np.ndarray, probes: np.ndarray) -> np.ndarray:
        """Return the footrule distance from each query to each member, or NaN if not probed.

        A pivot missing from a permutation is ranked just past its end. Each shared pivot therefore
        reduces the distance by twice the smaller of its two weights, where a weight is the pivot's
        offset from the end of a permutation.
        """
        depth = self._pivots.depth
        sum_dtype = np.min_scalar_type(self._furthest)
        rank_weights = np.arange(depth, 0, -1).astype(np.min_scalar_type(depth))
        weights = np.maximum(depth - pivot_ranks, 0).astype(rank_weights.dtype)
        distances = np.full((len(pivot_ranks), len(self._files)), np.nan, np.float32)
        file_ids, starts = np.unique(self._files, return_index=True)
        for file_id, start, end in zip(
            file_ids, starts, [*starts[1:], len(self._files)]
        ):
            query_indices = np.flatnonzero(pivot_ranks[:, file_id] < probes)
            query_weights = np.ascontiguousarray(weights[query_indices].T)
            member_weights = np.repeat(
                rank_weights[:, None], len(query_indices), axis=1
            )
            for batch_start in range(start, end, _STEP_MEMBERS):
                members = slice(batch_start, min(batch_start + _STEP_MEMBERS, end))
                overlap = query_weights.take(self._orders[members], axis=0)
                np.minimum(overlap, member_weights, out=overlap)
                distances[query_indices, members] = (
                    self._furthest - 2 * overlap.sum(axis=1, dtype=sum_dtype).T
                )
        return distances

    def _best(
        self, query: np.ndarray, distances: np.ndarray, k: int, rerank_size: int
    ) -> np.ndarray:
        """Return the indices of the top k members after reranking, including ties.

        A permutation captures only a vector's direction, so its footrule distance relative to the
        random baseline is scaled by the vector's norm. It also cannot distinguish the members of a
        tight cluster, so the rerank size is doubled while more than 10% of the top results come
        from the second half of the shortlist.
        """
        candidates = np.flatnonzero(~np.isnan(distances))
        if len(candidates) <= k:
            return candidates
        scaled_distances = (distances[candidates] - self._unrelated) * self._lengths[
            candidates
        ]
        shortlist_size = max(rerank_size, k)
        while True:
            shortlist = candidates[_argsort_smallest(scaled_distances, shortlist_size)]
            scores = np.einsum("ij,j->i", self._vectors.take(shortlist, axis=0), query)
            top_indices = np.flatnonzero(scores >= np.sort(scores)[-k])
            if (
                shortlist_size >= len(scaled_distances)
                or np.mean(top_indices >= shortlist_size // 2) <= _LATE_FRACTION
            ):
                return shortlist[top_indices]
            shortlist_size *= 2
