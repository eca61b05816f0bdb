"""Shard documents by extendible hashing, using only DataFrame operations.

A bucket holds the documents whose hashes start with its prefix. Starting from a single bucket, only
buckets over the byte limit are split on the next bit. As a corpus grows, shards that still fit
therefore keep their names and their documents.

The directory maps hash prefixes to shards. It is multi-level because a flat table would double in
size for every extra bit that a single skewed bucket needs. Each level is just deep enough for the
largest unresolved bucket, and the next level covers only the buckets that are still oversized.
Uniformly distributed data needs one level.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    lit,
    lpad,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from fareledger.functions.columns import alias_columns
from fareledger.llm.corpus import nest_row, doc_id, text_or_empty
from fareledger.operators.scale.joins import broadcast_if_small, join_many_to_one
from fareledger.sources.scratch import staged

MAX_SHARD_BYTES = 16 * 1024 * 1024

_HASH_BITS = 63
_MAX_BITS_PER_LEVEL = 24


def with_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add or replace ``n_bytes``, ``shard``, ``shard_depth`` and ``shard_bytes``.

    Sizes are UTF-8 bytes of text, or 0 for null text. A shard's name is ``h`` followed by its prefix
    bits. Id and text are hashed together, so duplicate texts and rows with null ids are spread across
    shards. Only an unsplittable shard may exceed the limit: one that holds a single oversized
    document, or only rows with the same id and text. Empty input produces no shards.
    """
    return _assign_shards(docs, max_bytes)[0]


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write the ``with_shards`` output to a new path, one Parquet file per shard, and read it back.

    The partition count equals the shard count, so each task writes only a few shards at any scale.
    """
    sharded, levels = _assign_shards(docs, max_bytes)
    num_shards = sum(slots.agg(count_distinct("bucket")).first()[0] for slots in levels)
    repartitioned = sharded.repartition(max(num_shards, 1), "shard")
    repartitioned.write.partitionBy("shard").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _assign_shards(
    docs: DataFrame, max_bytes: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the rows with their shard columns, and the slots of each directory level."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    rows = nest_row(
        docs,
        hash=shiftrightunsigned(xxhash64(doc_id(), text_or_empty()), 64 - _HASH_BITS),
        bytes=octet_length(text_or_empty()).cast("long"),
        bucket=lit(None),
    )
    levels = dict(_build_directory(staged(rows.select("hash", "bytes")), max_bytes))
    for depth, slots in levels.items():
        bucket_lookup = broadcast_if_small(
            slots.select("slot", col("bucket").alias("found"))
        )
        rows = rows.join(
            bucket_lookup, _hash_prefix("hash", lit(depth)) == col("slot"), "left"
        )
        rows = rows.withColumn("bucket", coalesce("bucket", "found")).drop(
            "slot", "found"
        )

    shard_columns = {
        "n_bytes": col("bytes"),
        "shard": concat(
            lit("h"), lpad(F.bin("bucket.prefix"), col("bucket.depth"), "0")
        ),
        "shard_depth": col("bucket.depth"),
        "shard_bytes": col("bucket.bytes"),
    }
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in shard_columns
    ]
    return rows.select(*passthrough_columns, *alias_columns(**shard_columns)), list(
        levels.values()
    )


def _build_directory(
    entries: DataFrame, max_bytes: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each level's depth and slots. A slot with a null ``bucket`` is split at the next level."""
    depth = 0
    largest_bytes = entries.agg(F.sum("bytes")).first()[0] or 0
    while largest_bytes is not None:
        split_bits = math.ceil(math.log2(max(largest_bytes / max_bytes, 1)))
        next_depth = min(depth + min(split_bits + 1, _MAX_BITS_PER_LEVEL), _HASH_BITS)
        slots = staged(_build_slots(entries, depth, next_depth, max_bytes))
        yield next_depth, slots

        oversized = slots.where(col("bucket").isNull())
        depth = next_depth
        largest_bytes = oversized.agg(F.max("bytes")).first()[0]
        join_condition = _hash_prefix("hash", lit(depth)) == col("slot")
        entries = entries.join(
            broadcast_if_small(oversized.select("slot")), join_condition, "left_semi"
        )


def _build_slots(
    entries: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Map each occupied prefix of ``max_depth`` bits to its leaf bucket.

    The leaf is the shortest prefix that fits, so one aggregation determines all splits in a level.
    """
    slots = entries.groupBy(_hash_prefix("hash", lit(max_depth)).alias("slot")).agg(
        *alias_columns(bytes=F.sum("bytes"), low=F.min("hash"), high=F.max("hash"))
    )
    slot_prefixes = slots.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    slot_prefixes = slot_prefixes.withColumn(
        "prefix", _hash_prefix("low", col("depth"))
    )
    buckets = slot_prefixes.groupBy("depth", "prefix").agg(
        *alias_columns(bytes=F.sum("bytes"), inseparable=F.min("low") == F.max("high"))
    )
    leaf_candidates = buckets.where(
        (col("bytes") <= max_bytes) | col("inseparable")
    ).select("depth", "prefix", struct("depth", "prefix", "bytes").alias("bucket"))
    slot_buckets = join_many_to_one(
        slot_prefixes, leaf_candidates, ["depth", "prefix"], "left"
    )
    return slot_buckets.groupBy("slot", "bytes").agg(F.min("bucket").alias("bucket"))


def _hash_prefix(hash_column: str, depth: Column) -> Column:
    return call_function("shiftright", col(hash_column), _HASH_BITS - depth)
