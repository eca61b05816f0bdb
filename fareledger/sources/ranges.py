"""Write tables partitioned by id range, and prune reads to the ranges a job needs.

Ids increase over time, so the rows due today fall in a few narrow ranges: the latest, plus one for
each older pending row. A partitioned table has one ``first_id=<n>/last_id=<m>`` directory per
range. The directory names fully describe their bounds, so each writer can choose its own range
widths. Scattered ids only make pruning less effective; results stay correct.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    raise_error,
    sequence,
    shiftleft,
    shiftright,
)

from fareledger.functions.columns import alias_columns
from fareledger.sources.scratch import staged
from fareledger.sources.sizes import source_bytes

FIRST, LAST = "first_id", "last_id"
RANGE_BITS_SETTING = "spark.fareledger.idRangeBits"
DEFAULT_RANGE_BITS = 16

# Minimum size at which row group skipping is worthwhile for an unpartitioned table.
MIN_SKIPPING_BYTES = 64 * 1024 * 1024

# Limits on ranges collected to the driver and pushed down to a scan. Above them, ranges are widened.
_MAX_RANGES = 50_000
_MAX_CONDITIONS = 128

# Number of partition directories allowed regardless of a table's row count.
_BASE_FOLDER_LIMIT = 64

Span = tuple[int, int]


@dataclass(frozen=True)
class IdBounds:
    """Minimum id, maximum id and row count of a dataset. Both bounds are 0 if it is empty."""

    lowest: int
    highest: int
    rows: int

    @staticmethod
    def measure(key: str) -> Column:
        """Return a ``[min, max, count]`` aggregate of ``key`` to observe during a write."""
        bounds = [coalesce(agg_func(key), lit(0)) for agg_func in (F.min, F.max)]
        return array(*bounds, count(key))

    def is_dense(self, bits: int) -> bool:
        """Return whether one partition per ``2**bits`` ids stays within the partition limits."""
        range_count = (self.highest >> bits) - (self.lowest >> bits) + 1
        return range_count <= min(_max_folders(self.rows), _MAX_RANGES)


@dataclass(frozen=True)
class IdRanges:
    """A dataset's row count and its minimum and maximum id in each range of ``2**bits`` ids."""

    bits: int
    spans: Sequence[Span]
    rows: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "IdRanges":
        """Compute the id ranges of the ``key`` column, ignoring nulls."""
        ids = df.select(col(key).cast("long").alias("id")).dropna()
        for bits in range(_min_range_bits(df), 64, 8):
            by_range = ids.groupBy(shiftright("id", bits))
            stats = by_range.agg(F.min("id"), F.max("id"), count("id"))
            stats = stats.orderBy(stats[1]).limit(_MAX_RANGES + 1).collect()
            if len(stats) <= _MAX_RANGES:
                break
        return cls(
            bits,
            [(low, high) for _, low, high, _ in stats],
            sum(row[3] for row in stats),
        )

    @classmethod
    def between(cls, df: DataFrame, min_id: Column, max_id: Column) -> "IdRanges":
        """Compute the ranges covering each row's id interval, using two endpoints per range."""
        bits = _min_range_bits(df)
        range_index = explode(
            sequence(shiftright(min_id, bits), shiftright(max_id, bits))
        )
        intervals = df.select(
            min_id.alias("low"), max_id.alias("high"), range_index.alias("range")
        )
        range_start = shiftleft(col("range").cast("long"), bits)
        endpoints = array(
            greatest("low", range_start), least("high", range_start + (2**bits - 1))
        )
        return cls.of(intervals.select(explode(endpoints).alias("id")), "id")

    def overlaps(self, span: Span) -> bool:
        """Return whether any of the ids may fall within ``span``."""
        index = bisect_left(self.spans, span[0], key=lambda candidate: candidate[1])
        return index < len(self.spans) and self.spans[index][0] <= span[1]

    def reach(self, min_col: str, max_col: str) -> Column:
        """Build a pushdown predicate like :meth:`overlaps` for the span between two columns."""
        spans = self.spans
        indices_by_gap = sorted(
            range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
        )
        split_points = sorted({0, *indices_by_gap[: _MAX_CONDITIONS - 1], len(spans)})
        conditions = [
            f"{max_col} >= {spans[start][0]}L and {min_col} <= {spans[stop - 1][1]}L"
            for start, stop in pairwise(split_points)
        ]
        return expr(" or ".join(conditions) or "false")

    def folder(self, span: Span) -> str:
        """Return the partition directory of the range that contains ``span``."""
        range_start = span[0] >> self.bits << self.bits
        return f"{FIRST}={range_start}/{LAST}={range_start + 2**self.bits - 1}"

    def widened_for_filing(self) -> "IdRanges":
        """Widen the ranges to fit the partition limit, so sparse ids do not create many small files."""
        if len(self.spans) <= _max_folders(self.rows):
            return self
        bits = self.bits + 1
        groups = [
            list(group)
            for _, group in groupby(self.spans, lambda span: span[0] >> bits)
        ]
        spans = [(group[0][0], group[-1][1]) for group in groups]
        return IdRanges(bits, spans, self.rows).widened_for_filing()


def write_range_partitioned(
    df: DataFrame, key: str, path: str, source_bounds: IdBounds | None = None
) -> IdRanges:
    """Write ``df`` to a new directory, range-partitioned by the non-null ``key`` column.

    ``df`` is evaluated twice unless ``source_bounds``, the id bounds of its source data, is given.
    If those ids are dense, the ranges are observed during the write and need no extra Spark job.
    """
    bits = _min_range_bits(df)
    if not (source_bounds and source_bounds.is_dense(bits)):
        df = staged(df) if source_bounds else df
        ranges = IdRanges.of(df, key).widened_for_filing()
        _write_sorted(_repartition_by_id_range(df, key, ranges.bits), key, path)
        return ranges

    observation = Observation()
    metrics = alias_columns(firsts=collect_set(FIRST), ids=IdBounds.measure(key))
    _write_sorted(
        _repartition_by_id_range(df, key, bits).observe(observation, *metrics),
        key,
        path,
    )
    bounds = IdBounds(*observation.get["ids"])
    range_starts = sorted(observation.get["firsts"])
    spans = [
        (max(start, bounds.lowest), min(start + 2**bits - 1, bounds.highest))
        for start in range_starts
    ]
    return IdRanges(bits, spans, bounds.rows)


def should_prune(table: DataFrame) -> bool:
    """Return whether pruning the table by id range is worth the cost of computing the ranges."""
    return FIRST in table.columns or source_bytes(table) >= MIN_SKIPPING_BYTES


def filter_by_ranges(table: DataFrame, key: str, ranges: IdRanges) -> DataFrame:
    """Filter to the id ranges, using row group skipping and, if possible, partition pruning."""
    if FIRST in table.columns:
        table = table.where(ranges.reach(FIRST, LAST))
    return table.where(ranges.reach(key, key))


def _repartition_by_id_range(df: DataFrame, key: str, bits: int) -> DataFrame:
    range_start = shiftleft(shiftright(col(key).cast("long"), bits), bits)
    range_start = coalesce(
        range_start, raise_error(f"a row without {key} cannot be filed")
    )
    ranged_df = df.withColumn(FIRST, range_start).withColumn(
        LAST, col(FIRST) + (2**bits - 1)
    )
    return ranged_df.hint("rebalance", FIRST)


def _write_sorted(df: DataFrame, key: str, path: str) -> None:
    df.sortWithinPartitions(FIRST, LAST, key).write.partitionBy(FIRST, LAST).parquet(
        path
    )


def _max_folders(row_count: int) -> int:
    return _BASE_FOLDER_LIMIT + 4 * row_count // 2**DEFAULT_RANGE_BITS


def _min_range_bits(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(RANGE_BITS_SETTING, str(DEFAULT_RANGE_BITS)))
