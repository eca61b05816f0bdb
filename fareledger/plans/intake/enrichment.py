"""Enrich bookings and items with master data: clients, staff, offices, cards and documents."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from fareledger.config import DEFAULT_CONFIG, BillingConfig
from fareledger.functions.cards import mask_card_number, ticket_payment_method
from fareledger.functions.columns import alias_columns
from fareledger.operators import attributes, items, offices
from fareledger.operators.accounts import contact_details, with_matched_account
from fareledger.operators.tender import with_authorization
from fareledger.sources.tables import Tables

ALL_STAFF_RULES = replace(
    DEFAULT_CONFIG, credit_foreign_desks=True, use_client_seller=True
)
SCOPE_BY_TICKET = replace(
    DEFAULT_CONFIG,
    use_ticket_scope=True,
    ancillary_airlines=("A0", "F0", "L0"),
    international_service_type="ABROAD",
)


def client_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each booking to an account by code or tax id, and fill its contact fields from it."""
    tables = Tables(spark, data_dir)
    return with_matched_account(tables.bookings, tables.client_accounts).select(
        "booking_id",
        "account",
        "matched_by",
        *alias_columns(**contact_details(), has_profile=col("profile").isNotNull()),
    )


def agent_attribution(
    spark: SparkSession, data_dir: str, config: BillingConfig = ALL_STAFF_RULES
) -> DataFrame:
    """Return the agent and seller credited for each booking, and the rule that chose the agent."""
    tables = Tables(spark, data_dir)
    bookings = with_matched_account(tables.bookings, tables.client_accounts)
    credited = offices.with_credited_staff(bookings, tables.offices, config)
    return credited.select("booking_id", "agent", "basis", "seller")


def header_dimensions(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the office, unit, sale type and fee cost centre of each queued locator's first booking."""
    tables = items.load_queued_tables(spark, data_dir, config)
    header = struct(
        "booking_id", "branch", "implant", "agent", "department", "cost_center"
    )
    by_locator = items.queued_bookings(tables, config).groupBy("locator")
    headers = by_locator.agg(F.min(header).alias("first")).select("locator", "first.*")
    headers = offices.with_default_branch(headers, config)
    headers = offices.with_office_terms(headers, tables.offices, config)
    return offices.with_sale_type(headers, tables.master_data).select(
        "locator",
        "booking_id",
        "branch",
        *alias_columns(
            implant="own_implant", branch_known=col("own_branch").isNotNull()
        ),
        "unit",
        "sale_type",
        "fee_cost_center",
    )


def air_items(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each pending ticket's description, supplied admin fee and accounting tags."""
    return items.pending_tickets(
        items.load_queued_tables(spark, data_dir, config), config
    ).select(
        "ticket_id",
        *alias_columns(
            description=attributes.ticket_description(),
            **attributes.supplied_admin_fee(),
            **attributes.ticket_attributes(config),
        ),
    )


def item_classification(
    spark: SparkSession, data_dir: str, config: BillingConfig = SCOPE_BY_TICKET
) -> DataFrame:
    """Classify each item by travel scope, billing concept, and payment method or service type."""
    tables = Tables(spark, data_dir)
    booked_items = items.with_booking(
        items.all_items(tables), items.prefix_booking_columns(tables.bookings)
    )
    method = when(items.is_air(), ticket_payment_method()).alias("method")
    return attributes.classify_items(booked_items, config).select(
        *items.ITEM_KEY, "scope", "concept", method, "service_type"
    )


def card_authorization(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each ticket's card details after the authorization response, with numbers masked."""
    tables = Tables(spark, data_dir)
    tickets = items.ticket_items(tables.tickets)
    tickets = items.with_booking(tickets, items.prefix_booking_columns(tables.bookings))
    fee_number = col("fee_card.card_number")
    skip_masking = col("fee_card.card_type") == lit(config.unmasked_card_type)
    return with_authorization(tickets, tables.master_data, config).select(
        "ticket_id",
        *alias_columns(
            card_number=mask_card_number("card1.card_number"),
            auth_code="card1.auth_code",
            voucher="card1.voucher",
            instalments=coalesce("card1.instalments", lit(0)),
            fee_method="fee_method",
            fee_card_type="fee_card.card_type",
            fee_card_number=when(skip_masking, fee_number).otherwise(
                mask_card_number(fee_number)
            ),
            fee_auth_code="fee_card.auth_code",
        ),
    )


def ticket_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's airline, document type, distributor and issuing branch."""
    tables = Tables(spark, data_dir)
    tickets = items.with_booking(
        tables.tickets, items.prefix_booking_columns(tables.bookings), "left"
    )
    return attributes.with_ticket_document(
        tickets, tables.master_data, tables.offices
    ).select(
        "ticket_id",
        col("airline_code").alias("airline"),
        "doc_type",
        "distributor",
        col("issuing_office").alias("issuing_branch"),
    )
