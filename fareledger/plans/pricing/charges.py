"""Jobs that compute charge schedules and item-level charges and taxes."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fareledger.config import DEFAULT_CONFIG, BillingConfig
from fareledger.functions.lists import inline_once
from fareledger.functions.text import or_empty
from fareledger.operators import charges, items
from fareledger.operators.accounts import with_account
from fareledger.operators.attributes import ticket_concept
from fareledger.operators.codes import with_master_fields
from fareledger.operators.items import ITEM_KEY
from fareledger.operators.offices import with_office_terms
from fareledger.operators.schedule import is_levy, with_client_schedule
from fareledger.sources.tables import Tables

TAX_BY_UNIT = replace(DEFAULT_CONFIG, tax_by_unit=True)


def charge_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charges, taxes and discounts for each client and booked service concept."""
    tables = Tables(spark, data_dir)
    return _schedule_entries(
        tables, items.prefix_booking_columns(tables.bookings), DEFAULT_CONFIG
    )


def unit_tax_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax and withholding rates for each booked concept, client and unit."""
    tables = Tables(spark, data_dir)
    bookings = items.prefix_booking_columns(tables.bookings)
    bookings = with_office_terms(bookings, tables.offices, TAX_BY_UNIT)
    bookings = bookings.withColumn("unit", or_empty("unit"))
    levies = _schedule_entries(tables, bookings, TAX_BY_UNIT, "unit").where(
        is_levy(col("kind"))
    )
    return levies.select(
        "concept", "client", "unit", "code", "kind", "origin", "rate"
    ).distinct()


def _schedule_entries(
    tables: Tables, bookings: DataFrame, config: BillingConfig, *extra_keys: str
) -> DataFrame:
    services = items.with_booking(tables.booked_services, bookings)
    booked_concepts = services.select(
        "concept", col("client_code").alias("client"), *extra_keys
    )
    matched = with_account(booked_concepts.distinct(), tables.client_accounts).where(
        "account is not null"
    )
    schedules = with_client_schedule(matched, tables.master_data, config)
    return schedules.select(*booked_concepts.columns, inline_once("schedule"))


def default_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each item's amounts to charge rows, split between cash and credit."""
    defaults = charges.build_default_charges(
        items.all_items(Tables(spark, data_dir)), ITEM_KEY
    )
    return defaults.select(*ITEM_KEY, "code", "amount", "cash", "credit")


def item_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's supplied charges, falling back to its amounts and its concept's schedule."""
    tables = Tables(spark, data_dir)
    all_items = items.all_items(tables)
    fallback_items = charges.exclude_items_with_supplied(
        all_items, tables.booking_charges
    )
    fallback_items = items.with_booking(
        fallback_items, items.prefix_booking_columns(tables.bookings), "left"
    )
    concept = when(items.is_air(), ticket_concept("booking_scope")).otherwise(
        col("concept")
    )
    scheduled = with_master_fields(
        fallback_items, concept, tables.master_data, "CONCEPT", schedule="schedule"
    )
    supplied = charges.get_supplied_charges(all_items, tables.booking_charges, ITEM_KEY)
    combined = supplied.unionByName(
        charges.build_default_charges(scheduled, ITEM_KEY), allowMissingColumns=True
    )
    return combined.select(*ITEM_KEY, "origin", "code", "charge_kind", "amount")


def derive_taxes(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the supplied charges, deriving any zero-amount tax from its parent charge."""
    supplied = charges.with_charge_kind(Tables(spark, data_dir).booking_charges)
    keyed_charges = supplied.withColumn("item", charges.referenced_item_key())
    derived = charges.with_derived_taxes(keyed_charges, "item", config.decimals)
    return derived.select("charge_id", "derived", "amount", "cash", "credit")
