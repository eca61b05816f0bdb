"""Track the state of bookings that arrive incrementally and determine which items are billable.

A *part* is a booking's queue entry, its header, a marker that it has a flight, or one of its items.
All parts share one schema: the ``PART_KEY`` columns, a ``detail`` struct with only the fields that
billing needs, and the ``status`` of an item's last billing attempt. Parts are stored as rows rather
than per-booking arrays, so a booking of any size can be distributed across tasks.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from fareledger.config import BillingConfig
from fareledger.functions.columns import alias_columns
from fareledger.operators import items
from fareledger.operators.attributes import item_total
from fareledger.operators.queue import filter_by_offices
from fareledger.operators.scale.joins import join_many_to_one
from fareledger.sources.tables import Tables

QUEUED = "queue"
HEADER = "booking"
FLIGHT = "flight"
PART_KEY = ["booking_id", *items.ITEM_KEY]

_HEADER_FIELDS = "locator gds client client_tax_id agent seller branch implant".split()


def union_as_parts(tables: Tables, config: BillingConfig) -> DataFrame:
    """Union the five source tables (batch or streaming) as parts, excluding used and void items."""

    def to_booking_parts(df: DataFrame, kind: str, *fields: str) -> DataFrame:
        return df.select(
            "booking_id", *alias_columns(kind=lit(kind), item_id="booking_id"), *fields
        )

    part_dfs = [
        to_booking_parts(
            filter_by_offices(tables.billing_queue, config),
            QUEUED,
            "queued_at",
            "file_name",
        ),
        to_booking_parts(tables.bookings, HEADER, *_HEADER_FIELDS),
        to_booking_parts(tables.flight_segments, FLIGHT),
        items.filter_unbilled(items.all_items(tables)).select(
            *PART_KEY, item_total().alias("total")
        ),
    ]
    parts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), part_dfs
    )
    return parts.select(
        *PART_KEY, struct(*parts.drop(*PART_KEY).columns).alias("detail")
    )


def merge_parts(incoming: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Return all parts of the bookings in ``incoming``, deduplicated and with a ``changed`` flag.

    An incoming part overwrites the ``existing`` one, except for queue entries, where the latest
    is kept.
    """
    deduplicated = incoming.groupBy(PART_KEY).agg(F.max("detail").alias("arrived"))
    if existing is None:
        status = lit(None).cast("string")
        changed = lit(True)
        return deduplicated.select(
            *PART_KEY, *alias_columns(detail="arrived", status=status, changed=changed)
        )
    booking_ids = incoming.select("booking_id").distinct()
    joined = join_many_to_one(existing, booking_ids, "booking_id", "left_semi").join(
        deduplicated, PART_KEY, "full"
    )
    latest_queue_entry = when(_is_kind(QUEUED), greatest("arrived", "detail"))
    detail = coalesce(latest_queue_entry, "arrived", "detail")
    changed = ~detail.eqNullSafe(col("detail"))
    return joined.select(
        *PART_KEY, *alias_columns(detail=detail, status="status", changed=changed)
    )


def get_latest_queue_entries(parts: DataFrame) -> DataFrame:
    """Return the latest queue entry for each queued booking."""
    return parts.where(_is_kind(QUEUED)).select(
        "booking_id", "detail.queued_at", "detail.file_name"
    )


def get_billable_items(
    parts: DataFrame, tables: Tables, config: BillingConfig
) -> DataFrame:
    """Return the items ready to bill from :func:`merge_parts` output, with their booking's header.

    A rejected item is retried when its booking gets a corrected header or a later queue entry.
    """
    aggregations = alias_columns(
        header=F.max(when(_is_kind(HEADER), col("detail"))),
        queued=bool_or(_is_kind(QUEUED)),
        segment_count=count_if(_is_kind(FLIGHT)),
        renewed=bool_or(col("changed") & _is_kind(HEADER, QUEUED)),
    )
    bookings = (
        parts.where(_is_kind(QUEUED, HEADER, FLIGHT))
        .groupBy("booking_id")
        .agg(*aggregations)
    )
    ready_bookings = bookings.where("queued and header is not null").select(
        "booking_id",
        "segment_count",
        "renewed",
        *[f"header.{name}" for name in _HEADER_FIELDS],
    )
    unissued = parts.where(_is_kind(items.AIR, items.SERVICE)).where(
        "not status <=> 'issued'"
    )
    candidates = unissued.select(
        *PART_KEY, "detail.total", isnull("status").alias("untried")
    )
    return items.billable(candidates, ready_bookings, tables, config).where(
        "untried or renewed"
    )


def get_parts_to_upsert(parts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the parts that changed and the items that received a ``status`` in ``outcomes``."""
    attempts = outcomes.select(*PART_KEY, col("status").alias("outcome"))
    updates = parts.join(attempts, PART_KEY, "left").where(
        "changed or outcome is not null"
    )
    return updates.select(
        *PART_KEY, "detail", coalesce("outcome", "status").alias("status")
    )


def get_idle_bookings(parts: DataFrame) -> DataFrame:
    """Return queued bookings with no billing attempts; ``known`` flags those that have a header."""
    is_idle = bool_or(_is_kind(QUEUED)) & (count("status") == 0)
    bookings = parts.groupBy("booking_id").agg(
        *alias_columns(idle=is_idle, known=bool_or(_is_kind(HEADER)))
    )
    return bookings.where("idle").drop("idle")


def _is_kind(*kinds: str) -> Column:
    return col("kind").isin(*kinds)
