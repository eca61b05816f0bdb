"""Join helpers that broadcast based on measured size and allow skewed partitions to be split."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, greatest

from fareledger.sources.sizes import is_auto_broadcast, source_bytes

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_KEYS = 2_000_000

# Minimum table size, and minimum table-to-keys size ratio, for prefiltering to be worthwhile.
MIN_PREFILTERED_BYTES = 8 * 1024 * 1024
MIN_PREFILTERED_RATIO = 16

# Up to this input size, aggregating in a single task is faster than setting up a shuffle.
MAX_UNSHUFFLED_BYTES = 2 * 1024 * 1024


def all_of(conditions: Sequence[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def is_small(lookup: DataFrame) -> bool:
    """Return whether a table's source files are small enough to broadcast it."""
    return source_bytes(lookup) <= MAX_BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Broadcast a lookup table if its source files are small; otherwise leave it to be shuffled."""
    return broadcast(lookup) if is_small(lookup) else lookup


def broadcast_if_few_rows(df: DataFrame, count: int | None = None) -> DataFrame:
    """Broadcast a subset of a large table if its row count is low; otherwise hint a sort-merge join."""
    count = df.count() if count is None else count
    return broadcast(df) if count <= MAX_BROADCAST_ROWS else df.hint("merge")


def prevent_broadcast_if_large(df: DataFrame) -> DataFrame:
    """Prevent Spark from auto-broadcasting a narrow projection of a large table.

    Spark estimates the size from the columns' share of the compressed files, so millions of keys
    can be estimated at a few megabytes and then exhaust driver and executor memory.
    """
    return df if df.isStreaming or is_small(df) else df.hint("merge")


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce to one partition if the source files are tiny, so aggregation needs no shuffle."""
    if df.isStreaming or source_bytes(df) > MAX_UNSHUFFLED_BYTES:
        return df
    return df.coalesce(1) if is_auto_broadcast(df) else df


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Use a broadcast semi-join to drop rows early that a later join on ``keys`` would drop.

    With a short queue and years of bookings, this filters the large tables during the scan, so
    almost nothing is shuffled. Returns ``df`` unchanged if ``keys`` is too large or ``df`` is too
    small to benefit.
    """
    key_bytes = source_bytes(keys)
    should_prefilter = (
        source_bytes(df)
        >= max(MIN_PREFILTERED_BYTES, MIN_PREFILTERED_RATIO * key_bytes)
        and key_bytes <= MAX_BROADCAST_BYTES
        and keys.count() <= MAX_BROADCAST_KEYS
    )
    return (
        df.join(broadcast(keys), keys.columns, "left_semi") if should_prefilter else df
    )


def join_many_to_one(
    many: DataFrame, one: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution can split a hot key across tasks.

    Spark splits a skewed partition only if both sides read directly from a shuffle. A side that was
    just grouped or joined on the same key reuses its partitioning, leaving the hot key in one task.
    Joining on a copy of the key that is opaque to the optimizer forces a separate shuffle.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_copies = {f"_{key}_copy": greatest(key, key) for key in keys}
    join_condition = all_of(
        [col(key) == col(copy_name) for key, copy_name in zip(keys, key_copies)]
    )
    return many.join(one.withColumns(key_copies).drop(*keys), join_condition, how).drop(
        *key_copies
    )
