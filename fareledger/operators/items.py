"""Select the booking items (tickets and services) that are ready to bill."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, when

from fareledger.config import BillingConfig
from fareledger.functions.columns import make_struct
from fareledger.functions.lists import array_of_non_nulls
from fareledger.functions.text import normalize_code
from fareledger.operators.accounts import opted_out, with_matched_account
from fareledger.operators.codes import with_master_fields
from fareledger.operators.queue import filter_by_offices, get_queued_booking_ids
from fareledger.operators.scale.hot_keys import find_hot_keys, skew_left_join
from fareledger.operators.scale.joins import (
    join_many_to_one,
    prefilter_by_keys,
    prevent_broadcast_if_large,
)
from fareledger.operators.trips import with_trip
from fareledger.sources.sizes import is_auto_broadcast
from fareledger.sources.tables import Tables

AIR = "air"
SERVICE = "service"

# Ticket ids and service ids overlap, so items need a composite key.
ITEM_KEY = ["kind", "item_id"]


def is_air() -> Column:
    """Return whether the item is a ticket."""
    return col("kind") == AIR


def ticket_items(tickets: DataFrame) -> DataFrame:
    """Add the item key columns to tickets."""
    return tickets.withColumns({"kind": lit(AIR), "item_id": col("ticket_id")})


def service_items(services: DataFrame) -> DataFrame:
    """Add the item key columns to services."""
    return services.withColumns({"kind": lit(SERVICE), "item_id": col("service_id")})


def all_items(tables: Tables) -> DataFrame:
    """Union tickets and services, filling missing columns with nulls."""
    services = service_items(tables.booked_services)
    return ticket_items(tables.tickets).unionByName(services, allowMissingColumns=True)


def with_item_keys(df: DataFrame) -> DataFrame:
    """Explode supplied charges or payments into one row per referenced item, with its item key."""
    keys = [
        when(col(id_col).isNotNull(), make_struct(kind=lit(kind), item_id=id_col))
        for kind, id_col in ((AIR, "ticket_id"), (SERVICE, "service_id"))
    ]
    return df.select("*", inline(array_of_non_nulls(*keys)))


def filter_unbilled(items: DataFrame) -> DataFrame:
    """Keep items that are neither billed nor voided. Rows with a null flag are dropped."""
    return items.where("used = false and voided = false")


def prefix_booking_columns(bookings: DataFrame) -> DataFrame:
    """Prefix columns that collide with item columns with ``booking_``, and add ``client_code``."""
    renames = {name: f"booking_{name}" for name in ("route", "scope", "tour_code")}
    return bookings.withColumnsRenamed(renames).withColumn(
        "client_code", normalize_code("client")
    )


def with_booking(
    items: DataFrame, bookings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join items to their booking.

    Enrich the bookings before calling this, so that items, the largest table, are shuffled only
    once. Items of a very large booking are spread across all tasks to avoid skew.
    """
    join_key = col("booking_id")
    hot_keys = find_hot_keys(items, join_key, bookings)
    if not hot_keys:
        if not items.isStreaming and not is_auto_broadcast(bookings):
            items = prevent_broadcast_if_large(items)
        return join_many_to_one(items, bookings, "booking_id", how)
    bookings = bookings.withColumnRenamed("booking_id", "_booked")
    joined_df = skew_left_join(items, join_key, bookings, "_booked", hot_keys)
    joined_df = joined_df if how == "left" else joined_df.where("_booked is not null")
    return (
        joined_df.select(items.columns)
        if how == "left_semi"
        else joined_df.drop("_booked")
    )


def prune_tables_to_queue(tables: Tables, config: BillingConfig) -> Tables:
    """Restrict reads of large tables to the id ranges of the queued bookings."""
    return tables.for_bookings(filter_by_offices(tables.billing_queue, config))


def load_queued_tables(
    spark: SparkSession, data_dir: str, config: BillingConfig
) -> Tables:
    """Load the tables in ``data_dir`` and apply :func:`prune_tables_to_queue`."""
    return prune_tables_to_queue(Tables(spark, data_dir), config)


def queued_bookings(tables: Tables, config: BillingConfig) -> DataFrame:
    """Return the existing bookings that are queued for the configured offices."""
    queued_ids = prevent_broadcast_if_large(
        get_queued_booking_ids(tables.billing_queue, config)
    )
    return prefix_booking_columns(tables.bookings).join(
        queued_ids, "booking_id", "left_semi"
    )


def prefilter_queued(df: DataFrame, tables: Tables, config: BillingConfig) -> DataFrame:
    """Prefilter rows to queued bookings. Other rows may remain unless the queue is small."""
    return prefilter_by_keys(df, get_queued_booking_ids(tables.billing_queue, config))


def with_queued_trip(
    bookings: DataFrame,
    tables: Tables,
    config: BillingConfig,
    master: DataFrame | None = None,
) -> DataFrame:
    """Add trip columns to queued bookings."""
    return with_trip(
        bookings, prefilter_queued(tables.flight_segments, tables, config), master
    )


def ticket_bookings(tables: Tables, config: BillingConfig) -> DataFrame:
    """Return queued bookings whose tickets are billable, with their trip and account."""
    bookings = with_queued_trip(queued_bookings(tables, config), tables, config)
    return _join_eligible_accounts(bookings, tables, config).where(
        _is_ticket_billable()
    )


def pending_tickets(tables: Tables, config: BillingConfig) -> DataFrame:
    """Return the tickets ready to bill, with their booking, trip and account."""
    tickets = prefilter_queued(
        filter_unbilled(ticket_items(tables.tickets)), tables, config
    )
    return with_booking(tickets, ticket_bookings(tables, config))


def pending_items(
    tables: Tables, config: BillingConfig, master: DataFrame | None = None
) -> DataFrame:
    """Return the tickets and services ready to bill, with their booking, trip and account.

    If ``master`` is given, the trip also includes its VAT exemption flag.
    """
    bookings = with_queued_trip(queued_bookings(tables, config), tables, config, master)
    candidates = prefilter_queued(filter_unbilled(all_items(tables)), tables, config)
    return billable(candidates, bookings, tables, config)


def billable(
    candidates: DataFrame, bookings: DataFrame, tables: Tables, config: BillingConfig
) -> DataFrame:
    """Keep the items whose booking allows billing. ``bookings`` requires ``segment_count``."""
    bookings = _with_gds_enabled(
        _join_eligible_accounts(bookings, tables, config), tables
    )
    is_service_billable = col("system_enabled") & lit(not config.quote_mode)
    is_billable = when(is_air(), _is_ticket_billable()).otherwise(is_service_billable)
    return with_booking(candidates, bookings).where(is_billable)


def pending_services(tables: Tables, config: BillingConfig) -> DataFrame:
    """Return the services ready to bill or quote, with their booking."""
    services = prefilter_queued(filter_unbilled(tables.booked_services), tables, config)
    return with_booking(services, _service_bookings(tables, config))


def _service_bookings(tables: Tables, config: BillingConfig) -> DataFrame:
    """Return queued bookings whose GDS is enabled for service billing."""
    bookings = _with_gds_enabled(queued_bookings(tables, config), tables).where(
        "system_enabled"
    )
    return (
        _join_eligible_accounts(bookings, tables, config)
        if config.enrolled_only
        else bookings
    )


def _join_eligible_accounts(
    bookings: DataFrame, tables: Tables, config: BillingConfig
) -> DataFrame:
    """Join bookings to their account, keeping only enrolled clients if ``enrolled_only`` is set."""
    matched_df = with_matched_account(bookings, tables.client_accounts)
    return matched_df.where("enrolled") if config.enrolled_only else matched_df


def _is_ticket_billable() -> Column:
    return (col("segment_count") > 0) & ~opted_out()


def _with_gds_enabled(bookings: DataFrame, tables: Tables) -> DataFrame:
    gds_code = col("gds").cast("string")
    return with_master_fields(
        bookings, gds_code, tables.master_data, "GDS", system_enabled="enabled"
    )
