"""Skew-tolerant ranks, running totals and lag values within groups.

A plain window assigns each group to one task, and one office or client can hold a third of all
rows. The input is therefore sampled first to detect skew. Without skew, a plain window does the
work in one shuffle. Otherwise the rows are range-partitioned by (group, order) and the window runs
within each partition. A group that spans several partitions gets the aggregates of the earlier
ones from a small table of subtotals.

The input is read more than once, so checkpoint it first if it is expensive. A caller that writes
it can compute :func:`group_size_upper_bound` in the same pass, and supply the result as
``group_size_bound`` to skip sampling.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    get,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from fareledger.functions.columns import alias_columns
from fareledger.operators.scale.joins import all_of, broadcast_if_few_rows
from fareledger.sources.scratch import checkpoint_rows

SLICE, POSITION = "_slice", "_position"
MAX_GROUP_SETTING = "spark.fareledger.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 20_000

# Expected sample count for a group at the limit; enough to reliably detect one twice as large.
_SAMPLE_ROWS_AT_LIMIT = 100

# Groups tracked by the sketch. Its count error is below 4 * row count / _SKETCH_MAX_GROUPS.
_SKETCH_MAX_GROUPS = 1000


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task should process."""
    return int(spark.conf.get(MAX_GROUP_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def find_large_groups(
    df: DataFrame, keys: Sequence[str], max_rows: float = math.inf
) -> DataFrame:
    """Sample for groups that need several tasks; return their keys and task count (``pieces``)."""
    limit = min(max_group_rows(df.sparkSession), max_rows)
    fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / limit)
    groups = df.select(*keys).sample(fraction, seed=0).groupBy(*keys)
    return groups.agg(ceil(count("*") / (limit * fraction)).alias("pieces")).where(
        "pieces > 1"
    )


def has_large_group(
    df: DataFrame, keys: Sequence[str], max_rows: float = math.inf
) -> bool:
    """Check whether any group is too large for one task. Affects the plan, never the result."""
    return not find_large_groups(df, keys, max_rows).isEmpty()


def group_size_upper_bound(*keys: str) -> Column:
    """Return an aggregate for an upper bound on group size, using a fixed-size sketch."""
    top_k = call_function(
        "approx_top_k", xxhash64(*keys), lit(1), lit(_SKETCH_MAX_GROUPS)
    )
    return (
        coalesce(get(top_k, 0)["count"], lit(0)) + 4 * count("*") / _SKETCH_MAX_GROUPS
    )


def tighten_group_size_bound(
    df: DataFrame, keys: Sequence[str], group_size_bound: float | None
) -> float:
    """Return a bound that exceeds the per-task limit only if sampling finds a large group.

    The error margin of :func:`group_size_upper_bound` grows with the table. Beyond a few million
    rows the margin alone exceeds the limit, however small the groups are.
    """
    limit = max_group_rows(df.sparkSession)
    if group_size_bound is not None and group_size_bound <= limit:
        return group_size_bound
    return math.inf if has_large_group(df, keys) else limit


def _needs_range_partitioning(
    df: DataFrame, keys: Sequence[str], group_size_bound: float | None
) -> bool:
    if group_size_bound is None:
        return has_large_group(df, keys)
    return group_size_bound > max_group_rows(df.sparkSession)


def range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort by group and order, adding partition ids and consecutive positions.

    Range bounds come from a sample, so the result is checkpointed: every reader and every retried
    task must see the same partition boundaries.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    position_columns = {
        SLICE: spark_partition_id(),
        POSITION: monotonically_increasing_id(),
    }
    return checkpoint_rows(partitioned.withColumns(position_columns))


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sample_source: DataFrame | None = None,
    group_size_bound: float | None = None,
    /,
    **measures: Column,
) -> DataFrame:
    """Add each measure's cumulative sum within its group, including the current row.

    Measures must not be null, and ``order_by`` must be unique within a group. Null keys form a
    group of their own, and nulls sort first. ``sample_source`` is a cheaper table with the same
    groups, to be sampled instead of ``df``.
    """
    is_skewed = _needs_range_partitioning(sample_source or df, keys, group_size_bound)
    df, window = _bounded_window(df, keys, order_by, F.sum, measures, is_skewed)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {
        name: F.sum(measure).over(running_window)
        + coalesce(col(f"_carried.{name}"), lit(0))
        for name, measure in measures.items()
    }
    return df.withColumns(totals).drop(SLICE, POSITION, "_carried")


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    group_size_bound: float | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, without gaps."""
    if _needs_range_partitioning(df, keys, group_size_bound):
        return with_range_partitioned_rank(df, keys, order_by, output_col)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, rank.cast("long"))


def with_range_partitioned_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number rows like :func:`with_rank`, for groups that are known to be skewed.

    Partitions are already sorted, so a rank is the row's position plus one offset per partition
    and group. With few groups, as in invoice numbering, the rows are shuffled only once.
    """
    partitioned = range_partition_and_sort(df, keys, order_by).withColumn(
        "_piece", struct(SLICE, *keys)
    )
    stats = partitioned.groupBy("_piece").agg(
        *alias_columns(size=count("*"), last=F.max(POSITION))
    )
    group_window = Window.partitionBy(*[f"_piece.{key}" for key in keys]).orderBy(
        f"_piece.{SLICE}"
    )
    offset = (F.sum("size").over(group_window) - col("last")).alias("_offset")
    offsets = broadcast_if_few_rows(checkpoint_rows(stats.select("_piece", offset)))
    rank = col(POSITION) + col("_offset")
    return partitioned.join(offsets, "_piece").select(
        *df.columns, rank.alias(output_col)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the preceding value in the row's group, in ascending order; null for the first row."""
    is_skewed = has_large_group(df, keys)
    df, window = _bounded_window(
        df, keys, [value_col], F.max, {output_col: col(value_col)}, is_skewed
    )
    previous = coalesce(lag(value_col).over(window), f"_carried.{output_col}")
    return df.withColumn(output_col, previous).drop(SLICE, POSITION, "_carried")


def _bounded_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    measures: dict[str, Column],
    is_skewed: bool,
) -> tuple[DataFrame, WindowSpec]:
    """Return ``df`` with carry-over aggregates, and a window whose partitions each fit in a task.

    ``_carried`` holds the measures aggregated over the group's earlier range partitions, or nulls.
    """
    if not is_skewed:
        null_struct = struct(*[lit(None).alias(name) for name in measures])
        return df.withColumn("_carried", null_struct), Window.partitionBy(
            *keys
        ).orderBy(*order_by)

    partitioned = range_partition_and_sort(df, keys, order_by)
    subgroup_keys = [SLICE, *keys]
    subtotals = partitioned.groupBy(*subgroup_keys).agg(
        *[agg_func(m).alias(name) for name, m in measures.items()]
    )
    group_window = Window.partitionBy(*keys).orderBy(SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_aggs = [
        agg_func(col(name)).over(preceding_window).alias(name) for name in measures
    ]
    carry_over = subtotals.select(
        struct(*subgroup_keys).alias("_piece"),
        struct(*preceding_aggs).alias("_carried"),
        lag(SLICE).over(group_window).isNotNull().alias("_continues"),
    ).where("_continues")
    join_condition = all_of(
        [col(name).eqNullSafe(col(f"_piece.{name}")) for name in subgroup_keys]
    )
    # Safe to broadcast: only a partition's first group can start in an earlier partition, so there
    # is at most one row per partition.
    joined = partitioned.join(broadcast(carry_over), join_condition, "left").drop(
        "_piece", "_continues"
    )
    return joined, Window.partitionBy(*subgroup_keys).orderBy(*order_by)
