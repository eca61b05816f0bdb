"""Billing queue operations: select pending entries and dequeue bookings after a run."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, row_number, struct

from fareledger.config import BillingConfig
from fareledger.operators.scale.joins import coalesce_if_tiny, join_many_to_one
from fareledger.operators.scale.ordering import with_rank

NO_IMPLANT = "0"
_ENTRY_KEY = ["booking_id", "branch", "implant", "file_name"]


def filter_by_offices(queue: DataFrame, config: BillingConfig) -> DataFrame:
    """Filter the queue to the configured offices. Configure implant '0' to match null implants."""
    if config.branches:
        queue = queue.where(col("branch").isin(*config.branches))
    if config.implants:
        queue = queue.where(coalesce("implant", lit(NO_IMPLANT)).isin(*config.implants))
    return queue


def get_queued_booking_ids(queue: DataFrame, config: BillingConfig) -> DataFrame:
    """Return the distinct booking ids queued for the configured offices."""
    return coalesce_if_tiny(
        filter_by_offices(queue, config).select("booking_id")
    ).distinct()


def deduplicate_entries(queue: DataFrame) -> DataFrame:
    """Deduplicate queue entries, keeping the earliest ``queued_at`` for each."""
    grouped = queue.fillna({"implant": NO_IMPLANT}).groupBy(*_ENTRY_KEY)
    return grouped.agg(F.min("queued_at").alias("queued_at"))


def get_oldest_entries(
    entries: DataFrame, pending: DataFrame, kind: str, limit: int | None
) -> DataFrame:
    """Return the oldest ``limit`` entries (all if None) of ``pending`` bookings, ranked as ``place``."""
    order_by = ["queued_at", *_ENTRY_KEY]
    eligible = join_many_to_one(
        entries, pending.select("booking_id").distinct(), "booking_id", "left_semi"
    )
    eligible = eligible.withColumn("kind", lit(kind))
    if limit is None:
        return with_rank(eligible, ["kind"], order_by, "place")
    # The limit is applied before the window, so its single partition stays small.
    oldest = eligible.orderBy(*order_by).limit(limit)
    return oldest.withColumn("place", row_number().over(Window.orderBy(*order_by)))


def get_latest_files(queue: DataFrame) -> DataFrame:
    """Return the most recent interface file for each queued booking."""
    latest_file = F.max(struct("queued_at", "file_name")).file_name
    return (
        coalesce_if_tiny(queue)
        .groupBy("booking_id")
        .agg(latest_file.alias("file_name"))
    )


def get_bookings_to_dequeue(outcomes: DataFrame, unbilled: DataFrame) -> DataFrame:
    """Return the ids of the bookings to remove from the queue after a run.

    ``outcomes`` has a ``booking_id`` and an ``error`` flag per attempt. A failed booking is
    dequeued and must be fixed and requeued. A billed booking is dequeued once it has no
    ``unbilled`` items.
    """
    attempts = outcomes.select("booking_id", "error", lit(False).alias("unfinished"))
    remaining = unbilled.select("booking_id", lit(True).alias("unfinished"))
    has_error = bool_or("error")
    should_dequeue = has_error | (has_error.isNotNull() & ~bool_or("unfinished"))
    grouped = attempts.unionByName(remaining, allowMissingColumns=True).groupBy(
        "booking_id"
    )
    return (
        grouped.agg(should_dequeue.alias("leaves")).where("leaves").select("booking_id")
    )


def get_arrivals(queue: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return ``(booking_id, queued_at)`` for these bookings' queue rows. A requeue is a separate row."""
    arrivals = queue.select("booking_id", "queued_at")
    return join_many_to_one(arrivals, bookings, "booking_id", "left_semi")


def remove_entries(queue: DataFrame, to_remove: DataFrame) -> DataFrame:
    """Anti-join the queue with ``to_remove``, using all of its columns as the join key."""
    to_remove = coalesce_if_tiny(to_remove).distinct()
    return join_many_to_one(queue, to_remove, to_remove.columns, "left_anti")
