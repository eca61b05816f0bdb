"""Detect overlapping intervals per owner without enumerating pairs.

When sorted by start, the intervals that begin within a given interval occupy a contiguous range of
ranks right after it. Overlap counts are derived from running totals. To find the minimum
overlapping id, each range is decomposed into a few aligned blocks of 2^k ranks, as in a segment
tree, and minimums are aggregated per block. This produces O(n log n) rows even when all n intervals
of an owner overlap each other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    flatten,
    inline,
    length,
    lit,
    sequence,
    transform,
    when,
)

from fareledger.functions.columns import alias_columns, make_struct
from fareledger.functions.lists import array_of_non_nulls
from fareledger.operators.scale.joins import join_many_to_one
from fareledger.operators.scale.ordering import with_running_totals
from fareledger.sources.scratch import checkpoint_rows


def overlaps(intervals: DataFrame) -> DataFrame:
    """Return ``(owner, id, overlap_count, first_other_id)`` for each interval that overlaps another.

    ``intervals`` has ``owner``, a unique ``id``, and ``start`` before ``end``. Intervals that only
    share an endpoint do not overlap.
    """
    overlapping = checkpoint_rows(_rank_intervals(intervals).where("overlap_count > 0"))
    blocks = overlapping.select(
        "owner", "id", "overlap_count", inline(_interval_blocks())
    )
    block_key = ["owner", "level", "block"]
    min_ids = blocks.groupBy(*block_key).agg(
        F.min(when(col("covers"), col("id"))).alias("lowest_covering"),
        F.min(when(~col("covers"), col("id"))).alias("lowest_inside"),
    )
    other_id = when(col("covers"), col("lowest_inside")).otherwise(
        col("lowest_covering")
    )
    return (
        join_many_to_one(
            blocks, min_ids.where("lowest_covering is not null"), block_key
        )
        .groupBy("owner", "id", "overlap_count")
        .agg(F.min(other_id).alias("first_other_id"))
    )


def _rank_intervals(intervals: DataFrame) -> DataFrame:
    """Compute each interval's rank by start (``place``), last rank covered and overlap count."""
    endpoints = array(
        make_struct(at="start", opens=lit(1)), make_struct(at="end", opens=lit(0))
    )
    events = with_running_totals(
        intervals.select("owner", "id", inline(endpoints)),
        ["owner"],
        ["at", "opens", "id"],
        opened=col("opens"),
        closed=1 - col("opens"),
    )
    ranked = events.groupBy("owner", "id").agg(
        *alias_columns(
            place=F.min("opened"), reach=F.max("opened"), over_before=F.min("closed")
        )
    )
    return ranked.withColumn("overlap_count", col("reach") - col("over_before") - 1)


def _interval_blocks() -> Column:
    """Return the blocks that contain an interval's start and those that cover the range after it."""

    def blocks_at_level(level: Column) -> Column:
        start_block = call_function("shiftright", col("place"), level)
        left = start_block + 1
        right = call_function("shiftright", col("reach") + 1, level)

        def make_block(index: Column, covers: bool) -> Column:
            return make_struct(level=level, block=index, covers=lit(covers))

        # Emit a block in the range only if its sibling is outside; otherwise their parent covers both.
        return array_of_non_nulls(
            make_block(start_block, covers=False),
            when((left < right) & (left % 2 == 1), make_block(left, covers=True)),
            when((left < right) & (right % 2 == 1), make_block(right - 1, covers=True)),
        )

    return flatten(
        transform(sequence(lit(0), length(F.bin("reach")) - 1), blocks_at_level)
    )
