"""Suffix-array deduplication: remove passages that also occur in a document with a lower id.

Corpus suffixes are sorted to the depth of the minimum passage length using bucket-pointer
refinement. Matches are exact because bytes are compared; hashes are only used for routing.

1. Each suffix is assigned to a group by the anchor of its window (its leading bytes). Adjacent
   windows usually share an anchor and are shuffled together as one fragment, in compressed blocks.
   A shuffle therefore moves about 2x the text size rather than 50x. With very many groups, the
   shuffle runs in several rounds so that blocks stay large enough to compress well.
2. Identical fragments are deduplicated before each shuffle, so few copies of even the most common
   passage reach its group. Windows with a skewed anchor are routed individually.
3. Each group refines its buckets. A window is a duplicate if its bucket contains a lower id.
4. Duplicate windows are merged into spans, which are removed from their texts.

Null text is treated as empty. Texts of any length are scanned in full. Rows with the same id are
never deduplicated against each other, and null ids sort last. Empty input gives an empty result,
and other columns are ignored.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    crc32,
    desc,
    lag,
    lead,
    length,
    lit,
    sort_array,
    when,
    xxhash64,
)

from fareledger.functions.columns import alias_columns
from fareledger.llm.corpus import doc_id, text_or_empty
from fareledger.llm.hashing import mix64, mark_run_starts, iter_utf8_bytes
from fareledger.llm.suffix_buckets import (
    GRAM_BYTES,
    find_anchored_runs,
    find_duplicate_windows,
    to_string_buffer,
)
from fareledger.operators.scale.joins import broadcast_if_small
from fareledger.sources.scratch import staged

# A text is keyed by its id, plus its hash only if that id has multiple distinct texts.
_TEXT_KEY_COLUMNS = ["rank", "variant"]

_BATCH_BYTES = 256 * 1024
_BLOCK_SET_BYTES = 16 * 1024 * 1024
_BLOCK_SCHEMA = "group long, block binary"

# Skew threshold as a fraction of a group, and the expected sample count for an anchor at that threshold.
_CROWDED_SHARE = 1 / 16
_SAMPLED_WHEN_CROWDED = 200


@dataclass(frozen=True)
class PassageDedupConfig:
    """Deduplication settings. Only ``min_bytes``, the minimum passage length, affects the result.

    Longer anchors are less prone to skew, which suits a very large corpus, but yield more fragments.
    A task sorts ``group_bytes`` at a time and partitions fragments into at most ``fan_out`` blocks.
    """

    min_bytes: int = 50
    anchor_bytes: int = 12
    group_bytes: int = 16 * 1024 * 1024
    fan_out: int = 512

    def __post_init__(self) -> None:
        if not GRAM_BYTES <= self.anchor_bytes <= self.min_bytes:
            raise ValueError(
                f"anchor_bytes must lie between {GRAM_BYTES} and min_bytes"
            )

    @property
    def windows_per_fragment(self) -> float:
        """The expected number of consecutive windows that share an anchor."""
        return (self.min_bytes - self.anchor_bytes + 2) / 2

    @property
    def fragments_per_group(self) -> float:
        """The number of average-sized fragments that fit in a group."""
        return self.group_bytes / (self.windows_per_fragment + self.min_bytes - 1)


def remove_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove duplicate passages and return ``(doc_id, n_bytes, spans, kept)`` for every row.

    ``spans`` lists the maximal removed ranges as ``(start, end)`` UTF-8 byte offsets, with an
    exclusive end. ``kept`` is the remaining text, as binary because a range may end mid-character.
    """
    texts, total_bytes = _build_keyed_texts(docs)
    spans = staged(_merge_ranges(_find_repeated_ranges(texts, total_bytes, config)))
    joined = texts.join(broadcast_if_small(spans), _TEXT_KEY_COLUMNS, "left")
    joined = joined.withColumn("spans", coalesce("spans", array()))

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        def remove_from_text(text: bytes, starts: list[int], ends: list[int]) -> bytes:
            return b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))

        return pa.array(
            map(
                remove_from_text,
                iter_utf8_bytes(texts),
                starts.to_pylist(),
                ends.to_pylist(),
            ),
            pa.binary(),
        )

    deduped_text = remove_spans("data", "spans.start", "spans.end")
    return joined.select(
        "doc_id",
        *alias_columns(
            n_bytes=length("data").cast("long"), spans="spans", kept=deduped_text
        ),
    )


def _build_keyed_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return ``(doc_id, rank, variant, data)`` for every row, and the total text size in bytes."""
    rank = coalesce(doc_id(), lit(2**63 - 1))
    texts = docs.select(
        *alias_columns(doc_id=doc_id(), rank=rank, data=text_or_empty().cast("binary"))
    )
    has_variants = F.min(xxhash64("data")) != F.max(xxhash64("data"))
    id_stats = staged(
        texts.groupBy("rank").agg(
            *alias_columns(varies=has_variants, bytes=F.sum(length("data")))
        )
    )
    total_bytes, any_variants = id_stats.agg(F.sum("bytes"), F.max("varies")).first()
    variant = lit(0).cast("long")
    if any_variants:
        ids_with_variants = broadcast_if_small(staged(id_stats.where("varies")))
        texts = texts.join(ids_with_variants, "rank", "left")
        variant = when(col("varies"), xxhash64("data")).otherwise(variant)
    return (
        texts.select("doc_id", "rank", variant.alias("variant"), "data"),
        total_bytes or 0,
    )


def _find_repeated_ranges(
    texts: DataFrame, total_bytes: int, config: PassageDedupConfig
) -> DataFrame:
    """Return ``(rank, variant, start, size)`` ranges, possibly overlapping, covering all duplicates."""
    spark = texts.sparkSession
    texts = texts.select(*_TEXT_KEY_COLUMNS, "data")
    min_groups = math.ceil(
        total_bytes / config.windows_per_fragment / config.fragments_per_group
    )
    num_shuffles = math.ceil(math.log(max(min_groups, 2), config.fan_out))
    target_groups = max(min_groups, int(spark.conf.get("spark.sql.shuffle.partitions")))
    fan_out = min(math.ceil(target_groups ** (1 / num_shuffles)), config.fan_out)
    skewed_anchors = spark.sparkContext.broadcast(
        _find_skewed_anchors(texts, fan_out**num_shuffles, config)
    )

    def partition_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fragment_batches = (
            _route_fragments(chunks, skewed_anchors.value, config)
            for chunks in _chunk_texts(batches, config)
        )
        for fragments in _coalesce_batches(fragment_batches, _BLOCK_SET_BYTES):
            yield _compress_blocks(
                _null_duplicate_fragments(fragments), fan_out, config
            )
            pa.default_memory_pool().release_unused()

    def make_repartitioner(num_groups: int) -> Callable[[pa.Table], pa.Table]:
        return lambda blocks: pa.table(
            _compress_blocks(_decompress_blocks(blocks), num_groups, config)
        )

    def find_repeats(blocks: pa.Table) -> pa.Table:
        ranges = pa.Table.from_batches(
            list(_find_group_repeats(_decompress_blocks(blocks), config))
        )
        pa.default_memory_pool().release_unused()
        return ranges

    # Sort the input so that a retried task produces identical blocks.
    blocks = texts.sortWithinPartitions(*_TEXT_KEY_COLUMNS).mapInArrow(
        partition_fragments, _BLOCK_SCHEMA
    )
    for shuffle_round in range(1, num_shuffles):
        salted_blocks = blocks.withColumn(
            "lane", crc32("block") % fan_out ** (num_shuffles - shuffle_round)
        )
        repartition_blocks = make_repartitioner(fan_out ** (shuffle_round + 1))
        blocks = salted_blocks.groupBy("group", "lane").applyInArrow(
            repartition_blocks, _BLOCK_SCHEMA
        )
    range_schema = "rank long, variant long, start int, size int"
    return blocks.groupBy("group").applyInArrow(find_repeats, range_schema)


def _find_skewed_anchors(
    texts: DataFrame, num_groups: int, config: PassageDedupConfig
) -> np.ndarray:
    """Return the sorted routing hashes of anchors with many distinct fragments in a sample.

    Each fills at least a fixed fraction of a group, so the group count bounds the result size.
    """
    skew_threshold = config.fragments_per_group * _CROWDED_SHARE
    fraction = min(1.0, _SAMPLED_WHEN_CROWDED / skew_threshold)

    def iter_routed_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in _chunk_texts(batches, config):
            fragments = _extract_fragments(
                chunks, config.min_bytes, config.anchor_bytes
            )
            yield pa.record_batch(
                {"route": _routes(fragments, config), "data": fragments["data"]}
            )

    sample = texts.sample(fraction, seed=0).mapInArrow(
        iter_routed_fragments, "route long, data binary"
    )
    counts = (
        sample.select("route", xxhash64("data")).distinct().groupBy("route").count()
    )
    skewed_anchors = counts.where(col("count") > skew_threshold * fraction).orderBy(
        desc("count")
    )
    return np.array(
        skewed_anchors.limit(math.ceil(num_groups / _CROWDED_SHARE))
        .toArrow()["route"]
        .sort()
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge adjacent and overlapping ranges into ``spans``, returning one row per text."""
    text_window = Window.partitionBy(*_TEXT_KEY_COLUMNS).orderBy("start")
    running_max_end = F.max(col("start") + col("size")).over(text_window)
    ranges_with_end = ranges.withColumn("end", running_max_end)
    is_span_start = coalesce(col("start") > lag("end").over(text_window), lit(True))
    is_span_end = coalesce(col("end") < lead("start").over(text_window), lit(True))
    boundaries = ranges_with_end.select(
        *_TEXT_KEY_COLUMNS,
        *alias_columns(
            start=when(is_span_start, col("start")), end=when(is_span_end, col("end"))
        ),
    ).dropna("all", subset=["start", "end"])
    agg_exprs = [
        sort_array(collect_list(name)).alias(name) for name in ("start", "end")
    ]
    boundaries_by_text = boundaries.groupBy(*_TEXT_KEY_COLUMNS).agg(*agg_exprs)
    return boundaries_by_text.select(
        *_TEXT_KEY_COLUMNS, arrays_zip("start", "end").alias("spans")
    )


def _chunk_texts(
    batches: Iterable[pa.RecordBatch], config: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield text chunks in batches of bounded size. Chunks overlap so that no window is lost."""
    fields = {
        "rank": pa.int64(),
        "variant": pa.int64(),
        "start": pa.int32(),
        "data": pa.binary(),
    }
    overlap = config.min_bytes - 1
    buffer = []
    buffered_bytes = 0
    for batch in batches:
        for *text_key, text in zip(
            *batch.select(_TEXT_KEY_COLUMNS).to_pydict().values(),
            iter_utf8_bytes(batch["data"]),
        ):
            for start in range(0, len(text) - overlap, _BATCH_BYTES):
                buffer.append(
                    (*text_key, start, text[start : start + _BATCH_BYTES + overlap])
                )
                buffered_bytes += len(buffer[-1][-1])
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(buffer, pa.struct(fields))
                    )
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(fields)))


def _to_text_ranges(
    batch: pa.RecordBatch,
    row_starts: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
) -> dict[str, pa.Array]:
    """Convert offsets in the batch's concatenated bytes to ranges in the source texts."""
    row_indices = np.searchsorted(row_starts, offsets, side="right") - 1
    starts = batch["start"].to_numpy()[row_indices] + offsets - row_starts[row_indices]
    key_columns = {name: batch[name].take(row_indices) for name in _TEXT_KEY_COLUMNS}
    return {
        **key_columns,
        "start": pa.array(starts, pa.int32()),
        "size": pa.array(sizes, pa.int32()),
    }


def _extract_fragments(
    chunks: pa.RecordBatch, window_bytes: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Extract fragments with their anchor offsets. ``whole`` flags anchors that span a full window."""
    strings = to_string_buffer(chunks["data"])
    offsets, window_counts, anchor_offsets = find_anchored_runs(
        strings, window_bytes, anchor_bytes
    )
    sizes = window_counts + window_bytes - 1
    return pa.record_batch(
        {
            **_to_text_ranges(chunks, strings.starts, offsets, sizes),
            "anchor": (anchor_offsets - offsets).astype(np.int32),
            "whole": np.full(len(offsets), anchor_bytes == window_bytes),
            "data": strings.cut(offsets, sizes),
        }
    )


def _routes(fragments: pa.RecordBatch, config: PassageDedupConfig) -> np.ndarray:
    """Hash each fragment's anchor for routing. Known duplicates can go to any group, so hash their id."""
    routes = mix64(fragments["rank"].to_numpy().view(np.uint64))
    strings = to_string_buffer(fragments["data"])
    has_data = np.array(fragments["data"].is_valid())
    anchor_offsets = strings.starts + fragments["anchor"].to_numpy()
    is_full_window = np.array(fragments["whole"])
    for mask, width in (
        (~is_full_window, config.anchor_bytes),
        (is_full_window, config.min_bytes),
    ):
        routes[mask & has_data] = strings.hashes(anchor_offsets[mask & has_data], width)
    return routes.view(np.int64)


def _route_fragments(
    chunks: pa.RecordBatch, skewed_anchors: np.ndarray, config: PassageDedupConfig
) -> pa.RecordBatch:
    """Extract fragments, splitting those with a skewed anchor into windows that are their own anchor."""
    fragments = _extract_fragments(chunks, config.min_bytes, config.anchor_bytes)
    routes = _routes(fragments, config)
    is_skewed = skewed_anchors.searchsorted(
        routes, "left"
    ) < skewed_anchors.searchsorted(routes, "right")
    if not is_skewed.any():
        return fragments
    windows = _extract_fragments(
        fragments.filter(is_skewed), config.min_bytes, config.min_bytes
    )
    return pa.concat_batches([fragments.filter(~is_skewed), windows])


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def _min_rank_by_class(class_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    min_ranks = np.full(class_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, class_ids, ranks)
    return min_ranks[class_ids]


def _null_duplicate_fragments(fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Null the data of fragments that also occur under a lower id, marking them as full duplicates."""
    ranks = fragments["rank"].to_numpy()
    content_ids = fragments["data"].dictionary_encode("encode").indices.to_numpy()
    data = pc.if_else(
        ranks > _min_rank_by_class(content_ids, ranks), None, fragments["data"]
    )
    return fragments.drop_columns("data").append_column("data", data)


def _compress_blocks(
    fragments: pa.RecordBatch, num_groups: int, config: PassageDedupConfig
) -> pa.RecordBatch:
    """Partition fragments by routing hash and serialize one compressed block per group."""
    group_ids = _routes(fragments, config) % num_groups
    order = group_ids.argsort(kind="stable")
    fragments = fragments.take(order)
    group_ids = group_ids[order]
    group_starts = np.flatnonzero(mark_run_starts(group_ids))
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5), use_threads=False)
    blocks = []
    for start, stop in zip(group_starts, [*group_starts[1:], len(group_ids)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, fragments.schema, options=options) as writer:
            writer.write_batch(fragments[start:stop])
        blocks.append(sink.getvalue().to_pybytes())
    return pa.record_batch({"group": group_ids[group_starts], "block": blocks})


def _decompress_blocks(blocks: pa.Table) -> pa.RecordBatch:
    """Decompress blocks and null duplicate fragments. The result is independent of block order."""
    batches = (
        pa.ipc.open_stream(x).read_next_batch()
        for x in sorted(iter_utf8_bytes(blocks["block"]))
    )
    return _null_duplicate_fragments(pa.concat_batches(list(batches)))


def _find_group_repeats(
    fragments: pa.RecordBatch, config: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield a group's duplicate ranges: known duplicate fragments, then those found by refinement."""
    is_duplicate = fragments["data"].is_null()
    yield fragments.select([*_TEXT_KEY_COLUMNS, "start", "size"]).filter(is_duplicate)

    for candidates in _iter_candidate_fragments(
        fragments.filter(pc.invert(is_duplicate)), config
    ):
        strings = to_string_buffer(candidates["data"])
        offsets, buckets = find_duplicate_windows(strings, config.min_bytes)
        ranks = np.repeat(candidates["rank"].to_numpy(), strings.sizes)[offsets]
        offsets = np.sort(offsets[ranks > _min_rank_by_class(buckets, ranks)])
        run_starts = np.flatnonzero(mark_run_starts(offsets - np.arange(len(offsets))))
        sizes = np.diff(run_starts, append=len(offsets)) + config.min_bytes - 1
        yield pa.record_batch(
            _to_text_ranges(candidates, strings.starts, offsets[run_starts], sizes)
        )


def _iter_candidate_fragments(
    fragments: pa.RecordBatch, config: PassageDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the fragments that may share a window, in small batches partitioned by anchor.

    At least half of a window's non-anchor bytes lie on one side of the anchor. Two fragments that
    share a window must therefore match on the anchor plus that many bytes to its left or right.
    """
    if not len(fragments):
        return
    strings = to_string_buffer(fragments["data"])
    anchor_offsets = fragments["anchor"].to_numpy()
    margin = math.ceil((config.min_bytes - config.anchor_bytes) / 2)
    width = config.anchor_bytes + margin
    is_candidate = np.zeros(len(fragments), bool)
    for start in (anchor_offsets - margin, anchor_offsets):
        in_bounds = np.flatnonzero((start >= 0) & (start + width <= strings.sizes))
        context_hashes = strings.hashes((strings.starts + start)[in_bounds], width)
        _, class_ids, counts = np.unique(
            context_hashes, return_inverse=True, return_counts=True
        )
        is_candidate[in_bounds[counts[class_ids] > 1]] = True

    candidate_indices = np.flatnonzero(is_candidate)
    num_batches = int(strings.sizes[candidate_indices].sum()) // _BATCH_BYTES + 1
    batch_ids = (
        mix64(_routes(fragments, config)[candidate_indices].view(np.uint64))
        % num_batches
    )
    for batch_id in np.unique(batch_ids):
        yield fragments.take(candidate_indices[batch_ids == batch_id])
