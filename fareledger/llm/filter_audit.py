"""Measure what each filter in a cleaning pipeline removes under every possible filter order.

The corpus is scanned once. Each document gets a bitmask of the filters it fails, and all metrics
are derived from the bitmask counts per source. A filter order is a path through the lattice of
filter subsets, and the rows a step removes depend only on its edge: the filters already applied and
the current filter. Counting the paths into and out of each subset gives the number of orders that
use each edge. This yields Shapley values without enumerating permutations, and the same edges
provide the per-step metrics for any order.

Null text is treated as empty, and texts are never truncated. A null source maps to the part ''. All
rows are counted, including repeated ones. A row is a duplicate only if the same text appears with a
smaller id, so rows tied for the smallest id and rows with a null id are never duplicates. A
document has a label if any of its label rows sets it to 1. Empty input produces empty output, and
other columns are ignored.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    regexp_count,
    sequence,
    sha2,
    size,
    split,
    unhex,
    when,
)

from fareledger.functions.columns import is_true, alias_columns
from fareledger.llm.corpus import doc_id, text_or_empty
from fareledger.operators.scale.joins import join_many_to_one
from fareledger.sources.scratch import staged

# Size limits for the broadcast edge and step tables.
MAX_FILTERS = 10
MAX_LATTICE_EDGES = 500_000

# Maps each metric name to the label column whose removed documents it counts.
LOSS_METRICS = {"good_lost": "quality", "toxic_lost": "toxic"}


@dataclass(frozen=True)
class FilterLattice:
    """Lattice of filter subsets, encoded as bitmasks in which filter ``i`` is bit ``i``."""

    filters: Sequence[str]

    def __post_init__(self) -> None:
        if not 0 < len(set(self.filters)) == len(self.filters) <= MAX_FILTERS:
            raise ValueError(
                f"give from 1 to {MAX_FILTERS} filters with different names"
            )

    def bit(self, name: str) -> int:
        """Return the bitmask containing only the named filter."""
        return 1 << self.filters.index(name)

    def edges(self) -> list[dict]:
        """Return each ``(applied, filter)`` edge with the number of ``orders`` that use it."""
        n_subsets = 1 << len(self.filters)
        transitions = [
            (applied, name, applied | self.bit(name))
            for applied in range(n_subsets)
            for name in self.filters
            if not applied & self.bit(name)
        ]
        paths_in = [1] + [0] * (n_subsets - 1)
        paths_out = [0] * (n_subsets - 1) + [1]
        for applied, _, successor in transitions:
            paths_in[successor] += paths_in[applied]
        for applied, _, successor in reversed(transitions):
            paths_out[applied] += paths_out[successor]
        return [
            {
                "applied": applied,
                "filter": name,
                "orders": paths_in[applied] * paths_out[successor],
            }
            | {"bit": self.bit(name)}
            for applied, name, successor in transitions
        ]

    def steps(self, orders: Iterable[Sequence[str]], separator: str) -> list[dict]:
        """Return the lattice edge for each ``step`` of each filter order."""
        steps = []
        for order in orders:
            if (
                len(set(order)) < len(order)
                or len(steps) + len(order) > MAX_LATTICE_EDGES
            ):
                raise ValueError(
                    f"give orders without repeats, of at most {MAX_LATTICE_EDGES} steps"
                )
            applied_masks = accumulate(map(self.bit, order), operator.or_, initial=0)
            steps += [
                {
                    "filter_order": separator.join(order),
                    "step": step,
                    "applied": mask,
                    "filter": name,
                }
                for step, (mask, name) in enumerate(zip(applied_masks, order), start=1)
            ]
        return steps


@dataclass(frozen=True)
class FilterAudit:
    """Document counts per ``part`` and lattice edge.

    The metrics are ``kept`` (remaining after the step), ``removed`` (dropped by the step),
    ``redundant`` (failing its filter but already removed), ``unique_fails`` (failing only its
    filter), and the number of removed documents per label.
    """

    lattice: FilterLattice
    edges: DataFrame
    counts: Sequence[str]

    def shapley_values(self) -> DataFrame:
        """Return the rows removed per ``part`` and ``filter``, averaged over all filter orders."""
        mean_removed = F.sum(col("orders") * col("removed")) / F.sum("orders")
        return self.edges.groupBy("part", "filter").agg(
            mean_removed.alias("shapley_value")
        )

    def steps(
        self, orders: Iterable[Sequence[str]] | None = None, separator: str = ""
    ) -> DataFrame:
        """Return counts per ``part``, ``filter_order`` and ``step``, for all orders by default.

        ``shapley`` is the number of rows the step's filter removes, summed over all orders.
        """
        step_rows = self.lattice.steps(
            orders or permutations(self.lattice.filters), separator
        )
        steps = self.edges.sparkSession.createDataFrame(pa.Table.from_pylist(step_rows))
        filter_window = Window.partitionBy("part", "filter")
        shapley = F.sum(col("orders") * col("removed")).over(filter_window)
        return (
            self.edges.withColumn("shapley", shapley)
            .join(broadcast(steps), ["applied", "filter"])
            .select(
                "part", "filter_order", col("step").cast("int"), *self.counts, "shapley"
            )
        )


def audit_filters(
    docs: DataFrame,
    fail_conditions: Mapping[str, Column],
    dedup_filter: str | None = None,
    labels: DataFrame | None = None,
    loss_metrics: Mapping[str, str] = LOSS_METRICS,
) -> FilterAudit:
    """Audit filters defined by their failure conditions; a null condition counts as a pass.

    ``dedup_filter`` names an extra filter that rejects exact duplicates across the whole table,
    whether or not the original is kept. ``labels`` must contain ``doc_id`` and the label columns
    referenced by ``loss_metrics``.
    """
    lattice = FilterLattice(
        [*fail_conditions, *([dedup_filter] if dedup_filter else [])]
    )
    fail_bits = [
        when(cond, lattice.bit(name)).otherwise(0)
        for name, cond in fail_conditions.items()
    ]
    df = docs.select(
        *alias_columns(
            doc_id=doc_id(),
            part=text_or_empty("source"),
            failed=reduce(operator.add, fail_bits, lit(0)),
            digest=unhex(sha2(text_or_empty(), 256)),
        )
    )
    if dedup_filter:
        df = _flag_duplicates(staged(df), lattice.bit(dedup_filter))
    loss_metrics = {} if labels is None else loss_metrics
    if loss_metrics:
        label_flags = [
            bool_or(col(label) == 1).alias(loss) for loss, label in loss_metrics.items()
        ]
        doc_labels = labels.groupBy(doc_id().alias("doc_id")).agg(*label_flags)
        df = join_many_to_one(df, doc_labels, "doc_id", "left")
    aggs = alias_columns(
        documents=count("*"), **{loss: count_if(is_true(loss)) for loss in loss_metrics}
    )
    return _aggregate_over_lattice(
        df.groupBy("part", "failed").agg(*aggs), lattice, list(loss_metrics)
    )


def text_filters(
    min_words: int = 200, min_distinct_percent: int = 50, max_capitals_percent: int = 2
) -> dict[str, Column]:
    """Return failure conditions for four common text quality filters.

    Words are split on ASCII whitespace and are case-sensitive.
    """
    text = text_or_empty()
    words = array_remove(split(text, r"[\x20\x09-\x0D]"), "")
    n_words, n_distinct = (
        size(arr).cast("long") for arr in (words, array_distinct(words))
    )
    n_uppercase = regexp_count(text, lit("[A-Z]")).cast("long")
    return {
        "short": n_words < min_words,
        "repetitive": 100 * n_distinct < min_distinct_percent * n_words,
        "shouting": 100 * n_uppercase
        > max_capitals_percent * length(text).cast("long"),
        "symbols": text.rlike("[#$%&*|]"),
    }


def _flag_duplicates(df: DataFrame, bit: int) -> DataFrame:
    id_ranges = df.groupBy("digest").agg(
        *alias_columns(first=F.min("doc_id"), last=F.max("doc_id"))
    )
    duplicate_groups = id_ranges.where("first < last").drop("last")
    duplicate_bit = when(col("doc_id") > col("first"), bit).otherwise(0)
    joined = join_many_to_one(df, duplicate_groups, "digest", "left")
    return joined.withColumn("failed", col("failed") + duplicate_bit)


def _aggregate_over_lattice(
    mask_counts: DataFrame, lattice: FilterLattice, loss_cols: Sequence[str]
) -> FilterAudit:
    """Aggregate counts (at most one row per part and failure bitmask) over every lattice edge."""

    def sum_if(condition: Column, measure: str = "documents") -> Column:
        return F.sum(when(condition, col(measure)).otherwise(0))

    failed, bit = col("failed"), col("bit")
    passes_prior = failed.bitwiseAND(col("applied")) == 0
    fails_current = failed.bitwiseAND(bit) != 0
    metrics = {
        "kept": sum_if(passes_prior & ~fails_current),
        "removed": sum_if(passes_prior & fails_current),
        "redundant": sum_if(~passes_prior & fails_current),
        "unique_fails": sum_if(failed == bit),
        **{loss: sum_if(passes_prior & fails_current, loss) for loss in loss_cols},
    }
    edges = mask_counts.sparkSession.createDataFrame(
        pa.Table.from_pylist(lattice.edges())
    )
    subsets = explode(sequence(lit(0), lit(2 ** len(lattice.filters) - 1)))
    joined = mask_counts.withColumn("applied", subsets).join(
        broadcast(edges), "applied"
    )
    edge_counts = joined.groupBy("part", *edges.columns).agg(*alias_columns(**metrics))
    return FilterAudit(lattice, edge_counts, list(metrics))
