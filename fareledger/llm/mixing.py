"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source queues its documents in random order, once per epoch. A document's virtual finish time
is the source's cumulative word count divided by its weight. Sorting all queues by finish time
interleaves the sources proportionally, and the mix is cut off at the word budget. When a source
exhausts its epochs, its share is redistributed to the other sources by weight.

Both running totals use range partitioning, so a large source is distributed across many tasks.
Texts are not shuffled until ``MixResult.documents`` is called.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from fareledger.functions.columns import alias_columns
from fareledger.llm.corpus import nest_row, row_key, text_or_empty
from fareledger.operators.scale.joins import broadcast_if_small
from fareledger.operators.scale.ordering import with_rank, with_running_totals
from fareledger.sources.scratch import staged

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key of an input row: its source, its id and text, and its index among duplicates.
_ENTRY_COLUMNS = ["queue", "key", "twin"]


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``. ``schedule`` has one row per sampled copy of an input row."""

    docs: DataFrame
    entries: DataFrame
    queues: DataFrame
    schedule: DataFrame

    def allotments(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, copies, source)`` per input row."""
        copy_counts = self.schedule.groupBy(*_ENTRY_COLUMNS).agg(
            count("*").alias("copies")
        )
        entry_counts = self.entries.join(copy_counts, _ENTRY_COLUMNS, "left").fillna(
            {"copies": 0}
        )
        return entry_counts.join(broadcast_if_small(self.queues), "queue").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (col("copies") * col("size")).alias("taken"),
            "copies",
            "queue.source",
        )

    def documents(self, position_col: str | None = None) -> DataFrame:
        """Return the input rows in mix order, repeated once for each time they are sampled.

        If given, ``position_col`` is added or replaced with the row's word offset in the mix. Rows
        with the same id, text and source are represented by an arbitrary one of them.
        """
        deduplicated = nest_row(
            self.docs, queue=_queue_key(), key=row_key()
        ).dropDuplicates(["queue", "key"])
        sampled = self.schedule.join(deduplicated, ["queue", "key"]).orderBy("served")
        if position_col:
            word_offset = col("served") - col("size")
            sampled = sampled.withColumn(
                "row", col("row").withField(position_col, word_offset)
            )
        return sampled.select("row.*")


def with_stored_position(docs: DataFrame, position_col: str = "position") -> DataFrame:
    """Add or replace a column with each row's zero-based index in the table's write order.

    Spark does not guarantee file read order, so this is needed to serve a stored mix in its
    scheduled order. Input that is not read directly from Parquet files is staged first.
    """
    try:
        file_metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return with_stored_position(staged(docs), position_col)
    rows = nest_row(
        docs, file=file_metadata["file_path"], place=file_metadata["row_index"]
    )
    file_counts = staged(rows.groupBy("file").count())
    file_counts = with_running_totals(file_counts, [], ["file"], end=col("count"))
    position = col("end") - col("count") + col("place")
    joined = rows.join(broadcast_if_small(file_counts), "file")
    return joined.select(
        col("row").withField(position_col, position).alias("row")
    ).select("row.*")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigned round-robin in code point order with nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    sources = staged(sources.withColumn("unnamed", col("source").isNull()))
    ranked = with_rank(sources, [], ["unnamed", "source"], "rank")
    weight_index = ((col("rank") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source", get(lit(list(weight_cycle)), weight_index).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    epochs: int = 3,
    seed: int = 0,
) -> MixResult:
    """Mix whole documents up to ``budget`` words, which defaults to the corpus word count.

    ``weights`` holds ``(source, weight)``; sources without a positive weight are excluded. No row
    is sampled more than ``epochs`` times. Ordering and tie-breaking use seeded row hashes, so the
    result is deterministic regardless of input partitioning.

    Null is treated as a separate source. Null and empty texts have size 0 and are never sampled.
    Texts are never truncated. Duplicate rows and rows with a null id are queued individually. Empty
    input yields an empty mix, and extra columns do not affect sampling.
    """
    if epochs < 1:
        raise ValueError("epochs must be positive")
    entries = staged(_build_entries(docs))
    if budget is None:
        budget = entries.agg(F.sum("size")).first()[0] or 0
    queues = staged(
        _with_targets(staged(_build_queues(entries, weights)), budget, epochs)
    )
    return MixResult(
        docs, entries, queues, _build_schedule(entries, queues, budget, epochs, seed)
    )


def _queue_key() -> Column:
    """Wrap the source in a struct to make the join key null-safe."""
    return struct(col("source").cast("string").alias("source"))


def _build_entries(docs: DataFrame) -> DataFrame:
    word_count = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long")
    doc_sizes = docs.select(
        *alias_columns(queue=_queue_key(), key=row_key(), size=word_count)
    )
    duplicate_index = explode(sequence(lit(1), "count"))
    return (
        doc_sizes.groupBy(*doc_sizes.columns)
        .count()
        .select(*doc_sizes.columns, duplicate_index.alias("twin"))
    )


def _build_queues(entries: DataFrame, weights: DataFrame) -> DataFrame:
    source_sizes = entries.groupBy("queue").agg(F.sum("size").alias("source_size"))
    positive_weights = weights.where(col("weight") > 0).groupBy(
        _queue_key().alias("queue")
    )
    return source_sizes.join(
        positive_weights.agg(F.max("weight").cast("double").alias("weight")),
        "queue",
        "left",
    )


def _with_targets(queues: DataFrame, budget: int, epochs: int) -> DataFrame:
    """Add each source's target word count, assuming documents could be split at any point.

    Sources are exhausted in order of capacity divided by weight. For each source, assuming that
    exactly the preceding ones are exhausted gives a candidate virtual time at which the budget is
    reached. The actual end time is the maximum of these candidates.
    """
    capacity = col("source_size") * epochs
    weight = col("weight")
    weighted = queues.where(weight.isNotNull()).withColumn("dry_at", capacity / weight)
    total_weight = weighted.agg(F.sum(weight)).first()[0] or 0.0
    cumulative = with_running_totals(
        weighted, [], ["dry_at", "queue"], spent=capacity, gone=weight
    )
    candidate_end_time = try_divide(
        budget - col("spent") + capacity, total_weight - col("gone") + weight
    )
    end_time = cumulative.agg(F.max(candidate_end_time)).first()[0] or 0.0
    return queues.withColumn(
        "target", least(capacity, coalesce(weight * end_time, lit(0.0)))
    )


def _build_schedule(
    entries: DataFrame, queues: DataFrame, budget: int, epochs: int, seed: int
) -> DataFrame:
    weights = broadcast_if_small(
        queues.select("queue", "weight").dropna(subset="weight")
    )
    candidates = entries.where(col("size") > 0).join(weights, "queue")
    candidates = candidates.withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
    candidates = candidates.withColumn(
        "lot", xxhash64(lit(seed), "epoch", "key", "twin")
    )
    order_by = ["epoch", "lot", "key", "twin"]
    queued = with_running_totals(candidates, ["queue"], order_by, sent=col("size"))
    finish_time = (col("sent") / col("weight")).alias("finish")
    finish_times_df = staged(queued.select(*_ENTRY_COLUMNS, "size", finish_time))
    interleaved = with_running_totals(
        finish_times_df, [], ["finish", "queue"], served=col("size")
    )
    return interleaved.where(col("served") <= budget)
