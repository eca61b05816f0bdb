"""Near-duplicate document detection with one-permutation MinHash, LSH banding and star edges.

1. Each text is converted to a set of hashed word shingles. One-permutation hashing keeps the
   minimum hash per bin, and empty bins are filled by optimal densification (Shrivastava, "Optimal
   Densification for Fast and Accurate Minwise Hashing", 2017).
2. Identical sets are collapsed into one node, so exact duplicates add no work downstream.
3. Nodes with the same band hash share a bucket. Each is paired only with the bucket's hub, so a
   bucket of n nodes yields n - 1 candidate pairs. Every pair is verified on its full shingle sets.
4. Two non-hub nodes (spokes) can be similar without being connected through the hub. Spokes of
   buckets where this is possible go through an exact prefix filter, so using star edges loses no
   match that banding found.

Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
size yields a single shingle. Null or blank texts never match. Texts are never truncated. Rows are
matched on text only, so ids need not be unique; null ids sort last. Empty input returns an empty
result, and other columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    least,
    monotonically_increasing_id,
    row_number,
    struct,
)

from fareledger.functions.columns import alias_columns, make_struct
from fareledger.llm.corpus import nest_row, row_key, text_or_empty
from fareledger.llm.hashing import (
    WHITESPACE_BYTES,
    mix64,
    mark_run_starts,
    hash_tokens,
    iter_utf8_bytes,
)
from fareledger.operators.scale.graphs import connected_components
from fareledger.operators.scale.joins import broadcast_if_small, join_many_to_one
from fareledger.sources.scratch import staged

_IS_WORD_BYTE = np.isin(np.arange(256), WHITESPACE_BYTES, invert=True)


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH parameters. Texts match if their Jaccard similarity is at least ``min_percent``.

    A pair with similarity s shares no bucket with probability (1 - s ** band_rows) ** bands. With
    the defaults, this false negative rate is 1 in 6,700 at 0.8 and 1 in 4 million at 0.85.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 48
    band_rows: int = 8

    def reached_by(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets sharing ``overlap`` shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def find_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    ``component_id`` is the lowest id in the row's connected component, and ``kept`` flags the rows
    with that id.
    """
    return _with_representatives(docs, config).select(
        "key.doc_id",
        *alias_columns(
            n_shingles="size",
            component_id="leader.doc_id",
            kept=col("key.doc_id").eqNullSafe(col("leader.doc_id")),
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row per duplicate group, the one with the lowest id, with all columns."""
    representative_keys = (
        _with_representatives(docs, config)
        .where(col("key") == col("leader"))
        .select("key")
    )
    rows = nest_row(docs, key=row_key()).join(representative_keys, "key", "left_semi")
    return rows.dropDuplicates(["key"]).select("row.*")


def _with_representatives(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return ``(key, size, leader)`` for every row; ``leader`` is the lowest key in its group."""
    texts = docs.select(*alias_columns(key=row_key(), text=text_or_empty()))
    sketches = texts.select("key", _compute_sketch(col("text"), config).alias("sketch"))
    # Materialize the generated node ids so they stay stable across task retries.
    sketches = staged(
        sketches.select("key", "sketch.*", monotonically_increasing_id().alias("node"))
    )
    by_digest = sketches.where(col("size") > 0).groupBy("digest", "size")
    nodes = by_digest.agg(*alias_columns(node=F.min("node"), buckets=first("buckets")))
    members = staged(_find_colliding_buckets(nodes))
    collision_counts = members.groupBy("node").agg(F.sum("members").alias("company"))
    candidates = staged(
        sketches.select("node", "size", "key").join(collision_counts, "node")
    )
    texts = texts.join(broadcast_if_small(candidates), "key").select(
        "node", "size", "text"
    )
    texts = staged(texts.dropDuplicates(["node"]))
    components = _find_components(
        staged(_build_star_edges(members, candidates)), texts, config
    )

    sort_key = make_struct(unnamed=col("key.doc_id").isNull(), key="key")
    distinct_sets = by_digest.agg(
        *alias_columns(node=F.min("node"), rank=F.min(sort_key))
    )
    distinct_sets = staged(_with_group(distinct_sets, components))
    representatives = distinct_sets.groupBy("group").agg(
        F.min("rank")["key"].alias("leader")
    )
    digest_lookup = join_many_to_one(distinct_sets, representatives, "group").select(
        "digest", "leader"
    )
    rows = join_many_to_one(sketches, digest_lookup, "digest", "left")
    return rows.select("key", "size", coalesce("leader", "key").alias("leader"))


def _hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles."""
    word_hashes = hash_tokens(text.lower(), _IS_WORD_BYTE)
    shingles = mix64(word_hashes)
    for offset in range(1, min(shingle_size, len(word_hashes))):
        shingles = mix64(shingles[:-1] + word_hashes[offset:])
    shingles.sort()
    return shingles[mark_run_starts(shingles)]


def _build_probe_table(num_bins: int) -> np.ndarray:
    """Build the probe table used for densification.

    Entry ``[j, i]`` is ``attempt * num_bins + j``, where bin i probes bin j on that attempt. Each
    bin probes itself first, then the others in its own pseudorandom order, the same for all texts.
    """
    random_keys = mix64(np.arange(num_bins * num_bins, dtype=np.uint64)).reshape(
        num_bins, num_bins
    )
    np.fill_diagonal(random_keys, 0)
    attempts = random_keys.argsort(axis=0).argsort(axis=0)
    return (attempts * num_bins + np.arange(num_bins)[:, None]).astype(np.int32)


def _compute_signature(shingles: np.ndarray, probe_table: np.ndarray) -> np.ndarray:
    """Return, for each bin, the minimum hash of the first non-empty bin in its probe order."""
    num_bins = len(probe_table)
    bin_ids = ((shingles >> 32) * num_bins >> 32).astype(np.intp)
    is_bin_min = mark_run_starts(bin_ids)
    min_hashes = np.zeros(num_bins, np.uint64)
    min_hashes[bin_ids[is_bin_min]] = shingles[is_bin_min]
    return min_hashes[probe_table[bin_ids[is_bin_min]].min(axis=0) % num_bins]


def _compute_sketch(text: Column, config: MinHashConfig) -> Column:
    """Return a struct of the shingle set's size, its digest and its LSH bucket in each band."""

    @arrow_udf("size long, digest binary, buckets array<long>")
    def sketch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        probe_table = _build_probe_table(config.bands * config.band_rows)
        salts = mix64(np.arange(len(probe_table), dtype=np.uint64))
        fields = {
            "size": pa.int64(),
            "digest": pa.binary(),
            "buckets": pa.list_(pa.int64()),
        }

        def sketch_text(text: bytes) -> tuple:
            shingles = _hash_shingles(text, config.shingle_words)
            if not len(shingles):
                return 0, None, None
            bands = mix64(_compute_signature(shingles, probe_table) + salts).reshape(
                config.bands, -1
            )
            return (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                bands.sum(1).view(np.int64),
            )

        for texts in batches:
            yield pa.array(
                [sketch_text(text) for text in iter_utf8_bytes(texts)],
                pa.struct(fields),
            )

    return sketch_udf(text)


def _compute_shingle_set(text: Column, config: MinHashConfig) -> Column:
    @arrow_udf("array<long>")
    def shingle_set_udf(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            _hash_shingles(text, config.shingle_words).view(np.int64)
            for text in iter_utf8_bytes(texts)
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    return shingle_set_udf(text)


def _find_colliding_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, members)`` for each node of each bucket with multiple nodes."""
    members = nodes.select(explode("buckets").alias("bucket"), "node")
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("members"))
    return join_many_to_one(members, bucket_sizes.where("members > 1"), "bucket")


def _build_star_edges(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``(bucket, node, size, hub)`` for every bucket member except the hub.

    The hub is the member with the highest ``company``, the total size of its colliding buckets.
    Among variants of one text, it is the closest to the original and so the most likely to match
    the others.
    """
    members = members.join(broadcast_if_small(candidates.drop("key")), "node")
    hubs = members.groupBy("bucket").agg(
        F.max(struct("company", "node", "size")).alias("hub")
    )
    star_edges = join_many_to_one(members, hubs, "bucket").where(
        col("node") != col("hub.node")
    )
    return star_edges.select("bucket", "node", "size", "hub")


def _find_components(
    star_edges: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    sizes = col("size"), col("hub.size")
    candidate_edges = star_edges.where(config.reached_by(least(*sizes), *sizes))
    verified_edges = _verify_pairs(
        candidate_edges.select("node", col("hub.node").alias("other")), texts, config
    )
    components = staged(connected_components(verified_edges))

    unresolved_nodes = staged(_find_unresolved_nodes(star_edges, components))
    if unresolved_nodes.isEmpty():
        return components
    pairs = _find_prefix_filter_pairs(
        texts.join(broadcast_if_small(unresolved_nodes), "node"), config
    )
    missed_edges = staged(_verify_pairs(pairs, texts, config))
    return (
        components
        if missed_edges.isEmpty()
        else staged(connected_components(components.union(missed_edges)))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return the ``(node, other)`` pairs whose exact Jaccard similarity meets the threshold."""

    @arrow_udf("long")
    def overlap_udf(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        def count_overlap(*pair: bytes) -> int:
            shingle_sets = (_hash_shingles(text, config.shingle_words) for text in pair)
            return len(np.intersect1d(*shingle_sets, assume_unique=True))

        return pa.array(
            map(
                count_overlap, iter_utf8_bytes(left_texts), iter_utf8_bytes(right_texts)
            ),
            pa.int64(),
        )

    other_texts = texts.select(
        *alias_columns(other="node", other_size="size", other_text="text")
    )
    text_pairs = pairs.distinct().join(texts, "node").join(other_texts, "other")
    overlap = overlap_udf("text", "other_text")
    return text_pairs.where(
        config.reached_by(overlap, col("size"), col("other_size"))
    ).select("node", "other")


def _with_group(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("group", coalesce("group", "node"))


def _find_unresolved_nodes(star_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(node, group)`` for spokes that share a bucket with a spoke of another group."""
    members = _with_group(star_edges, components)
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(_has_multiple_groups().alias("divided"))
        .where("divided")
    )
    return (
        join_many_to_one(members, mixed_buckets, "bucket")
        .select("node", "group")
        .distinct()
    )


def _has_multiple_groups() -> Column:
    return F.min("group") != F.max("group")


def _find_prefix_filter_pairs(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return candidate ``(node, other)`` pairs covering every match between different groups.

    With shingles sorted by ascending document frequency, the overlap of two sets is bounded by the
    shorter suffix starting at their first common shingle (Xiao et al., "Efficient Similarity Joins
    for Near Duplicate Detection", 2008). Only each text's rarest shingles are therefore needed as
    join keys, and boilerplate shared by many texts generates no pairs.
    """
    shingle = explode(_compute_shingle_set(col("text"), config)).alias("shingle")
    postings = texts.select("node", "group", "size", shingle)
    shingle_stats = postings.groupBy("shingle").agg(
        *alias_columns(holders=count("*"), divided=_has_multiple_groups())
    )
    cross_group_postings = join_many_to_one(
        postings, shingle_stats.where("divided"), "shingle"
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    suffix_length = row_number().over(frequency_window).cast("long").alias("left")
    ranked = cross_group_postings.select(
        "shingle", "node", "group", "size", suffix_length
    )
    prefixes = staged(
        ranked.where(config.reached_by(col("left"), col("left"), col("size")))
    )

    # Every cross-group pair has a node outside its shingle's largest group, so drop that group
    # from one side of the join to avoid joining it with itself.
    group_sizes = prefixes.groupBy("shingle", "group").count()
    largest_groups = group_sizes.groupBy("shingle").agg(
        F.max(struct("count", "group")).alias("largest")
    )
    minority_prefixes = join_many_to_one(prefixes, largest_groups, "shingle").where(
        "group != largest.group"
    )
    other_prefixes = prefixes.select(
        "shingle", struct("node", "group", "size", "left").alias("other")
    )
    can_meet_threshold = config.reached_by(
        least("left", "other.left"), col("size"), col("other.size")
    )
    pairs = join_many_to_one(
        staged(minority_prefixes), other_prefixes, "shingle"
    ).where("group != other.group")
    return pairs.where(can_meet_threshold).select(
        "node", col("other.node").alias("other")
    )
