"""Pending items: billing eligibility, exclusion reasons and grouping into invoices."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, inline, lit, when

from fareledger.config import DEFAULT_CONFIG, BillingConfig, InvoiceGrouping
from fareledger.functions.columns import is_true, alias_columns, make_struct
from fareledger.functions.lists import array_of_non_nulls
from fareledger.functions.money import add
from fareledger.functions.text import is_blank, or_empty, default_if_blank
from fareledger.operators import attributes, items, queue
from fareledger.operators.accounts import (
    contact_details,
    opted_out,
    with_matched_account,
)
from fareledger.operators.codes import with_master_fields
from fareledger.operators.invoices import invoices_of, with_invoice_keys
from fareledger.operators.items import ITEM_KEY
from fareledger.operators.scale.joins import broadcast_if_few_rows
from fareledger.operators.trips import with_trip
from fareledger.sources.scratch import checkpoint_rows
from fareledger.sources.store import Store
from fareledger.sources.tables import Tables

CENTRAL_OFFICES = replace(
    DEFAULT_CONFIG,
    branches=("OFP", "B01", "B02"),
    implants=(queue.NO_IMPLANT, "I01", "I02", "I12"),
)
ENROLLED_ONLY = replace(DEFAULT_CONFIG, enrolled_only=True)
PER_TICKET = replace(DEFAULT_CONFIG, grouping=InvoiceGrouping.TICKET)


def pending_items(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the tickets and services the next cycle would bill, classified and with clean amounts.

    ``config.branches`` and ``config.implants`` filter the queue by office.
    """
    pending = items.pending_items(
        items.load_queued_tables(spark, data_dir, config), config
    )
    return attributes.classify_items(pending, config).select(
        *ITEM_KEY,
        "booking_id",
        "locator",
        "account",
        contact_details()["client_name"].alias("client_name"),
        "scope",
        "concept",
        "currency",
        "fare",
        "vat",
        *alias_columns(**attributes.separate_surcharges()),
    )


def pending_quote_items(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the unbilled car rentals and hotel stays of queued bookings as quote items."""
    tables = items.load_queued_tables(spark, data_dir, config)
    master = tables.master_data
    services = items.pending_services(tables, config)
    services = with_master_fields(
        services, "stay.hotel", master, "HOTEL", hotel_provider="provider"
    )
    quote_items = services.select(
        "service_id",
        "locator",
        "fare",
        default_if_blank("client_tax_id", "client").alias("tax_id"),
        inline(array_of_non_nulls(_rental_description(), _stay_description())),
    )
    return with_master_fields(
        quote_items, "provider", master, "PROVIDER", provider_name="name"
    ).select(
        "kind",
        "service_id",
        "locator",
        "begins_at",
        "ends_at",
        "city",
        "nights",
        "rooms",
        "tax_id",
        "provider",
        or_empty("provider_name").alias("provider_name"),
        "fare",
        "description",
    )


def _rental_description() -> Column:
    car = col("car")
    rental = make_struct(
        kind=lit("car"),
        begins_at=car.pickup,
        ends_at=car.dropoff,
        city=car.city,
        nights=lit(None).cast("int"),
        rooms=lit(None).cast("int"),
        provider=default_if_blank("provider", lit("")),
        description=_format_description(
            "Car rental", pickup=car.pickup, dropoff=car.dropoff
        ),
    )
    return when(car.isNotNull(), rental)


def _stay_description() -> Column:
    stay = col("stay")
    lodging = make_struct(
        kind=lit("hotel"),
        begins_at=stay.check_in,
        ends_at=stay.check_out,
        city=stay.city,
        nights=stay.nights,
        rooms=stay.rooms,
        provider=default_if_blank("provider", or_empty("hotel_provider")),
        description=_format_description(
            "Hotel", nights=stay.nights, rooms=stay.rooms, arrival=stay.check_in
        ),
    )
    return when(stay.isNotNull(), lodging)


def _format_description(title: str, **fields: Column) -> Column:
    parts = [
        concat(lit(f"{name} "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(", ", lit(title), *parts)


def ticket_eligibility(
    spark: SparkSession, data_dir: str, config: BillingConfig = ENROLLED_ONLY
) -> DataFrame:
    """Return the first reason each ticket is excluded from billing, or 'billable'."""
    tables = Tables(spark, data_dir)
    queued_ids = queue.get_queued_booking_ids(tables.billing_queue, config).withColumn(
        "queued", lit(True)
    )
    bookings = items.prefix_booking_columns(tables.bookings).join(
        queued_ids, "booking_id", "left"
    )
    bookings = with_trip(bookings, tables.flight_segments)
    bookings = with_matched_account(bookings, tables.client_accounts)
    reason = (
        when(col("locator").isNull(), "no_booking")
        .when(~col("used").eqNullSafe(False), "used")
        .when(~col("voided").eqNullSafe(False), "void")
        .when(~is_true("queued"), "not_queued")
        .when(lit(config.enrolled_only) & ~is_true("enrolled"), "not_enrolled")
        .when(opted_out(), "opted_out")
        .when(col("segment_count") == 0, "no_segment")
        .otherwise("billable")
    )
    tickets = items.with_booking(tables.tickets, bookings, "left")
    return tickets.select("ticket_id", "account", reason.alias("reason"))


def queue_batch(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = CENTRAL_OFFICES,
    air_limit: int | None = 50,
    service_limit: int | None = 100,
) -> DataFrame:
    """Return the configured offices' oldest queue entries that have unbilled tickets or services."""
    tables = Tables(spark, data_dir)
    entries = queue.deduplicate_entries(
        queue.filter_by_offices(tables.billing_queue, config)
    )
    tickets = items.filter_unbilled(tables.tickets)
    services = items.filter_unbilled(tables.booked_services)
    batch = queue.get_oldest_entries(
        entries, tickets, items.AIR, air_limit
    ).unionByName(
        queue.get_oldest_entries(entries, services, items.SERVICE, service_limit)
    )
    return batch.select("kind", col("place").cast("int"), *entries.columns)


def invoice_per_ticket(
    spark: SparkSession, data_dir: str, config: BillingConfig = PER_TICKET
) -> DataFrame:
    """Return each pending item's invoice key when every ticket is invoiced separately."""
    pending = items.pending_items(
        items.load_queued_tables(spark, data_dir, config), config
    )
    pending = checkpoint_rows(
        pending.select(*ITEM_KEY, "booking_id", "locator", "client_code")
    )
    return with_invoice_keys(pending, config).select(
        *ITEM_KEY, "booking_id", "invoice_key"
    )


def invoice_totals(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Preview the invoices that the next cycle would attempt, with their totals before fees."""
    pending = items.pending_items(
        items.load_queued_tables(spark, data_dir, config), config
    )
    return invoices_of(with_invoice_keys(pending, config), config).select(
        "invoice_key",
        "booking_id",
        "item_count",
        "total",
        "currency",
        "mixed_currencies",
    )


def booking_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write invalid items to the ``quarantine`` table, and return their failed checks.

    Valid items are written to ``clean_tickets`` and ``clean_services`` with their original schemas.
    """
    tables = Tables(spark, data_dir)
    all_items = items.all_items(tables)
    # Find orphans using only the ids, to avoid shuffling the wide rows.
    orphan_ids = all_items.select("booking_id").distinct()
    orphan_ids = checkpoint_rows(
        orphan_ids.join(tables.bookings, "booking_id", "left_anti")
    )
    orphans = broadcast_if_few_rows(orphan_ids.withColumn("orphan", lit(True)))
    checked = all_items.join(orphans, "booking_id", "left")
    checked = with_master_fields(
        checked, "currency", tables.master_data, "CURRENCY", known="code"
    )
    failure_conditions = {
        "booking": col("orphan"),
        "currency": col("known").isNull(),
        "fare": ~is_true(col("fare") >= 0),
        "flags": col("used").isNull() | col("voided").isNull(),
        "number": items.is_air() & is_blank("ticket_number"),
        "split": col("fare") != add("fare_cash", "fare_credit"),
    }
    failed_checks = concat_ws(
        ",",
        *[when(failure_conditions[name], name) for name in sorted(failure_conditions)],
    )
    checked = checked.select(*all_items.columns, failed_checks.alias("faults"))

    store = Store(spark, out_dir)
    valid_items = checked.where("faults = ''")
    store.commit(
        clean_tickets=valid_items.where(items.is_air()).select(tables.tickets.columns),
        clean_services=valid_items.where(~items.is_air()).select(
            tables.booked_services.columns
        ),
        quarantine=checked.where("faults != ''"),
    )
    return store.snapshot("quarantine").select(*ITEM_KEY, "booking_id", "faults")
