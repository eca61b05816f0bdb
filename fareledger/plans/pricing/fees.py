"""Jobs that compute admin fees and generate all fees for pending tickets."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareledger.config import DEFAULT_CONFIG, BillingConfig
from fareledger.functions.cards import cash_portion, credit_portion, mask_card
from fareledger.functions.columns import alias_columns
from fareledger.functions.money import add
from fareledger.operators import fees, items
from fareledger.operators.accounts import with_account
from fareledger.operators.attributes import cost_center, with_ticket_concept
from fareledger.operators.fee_charges import build_fee_charges
from fareledger.operators.tender import charged_card, with_admin_fee_tender
from fareledger.operators.trips import with_trip
from fareledger.sources.scratch import staged
from fareledger.sources.store import Store
from fareledger.sources.tables import Tables

ADMIN_FEE_FOR_ALL = replace(DEFAULT_CONFIG, admin_fee_for_all=True)


def admin_fees(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = ADMIN_FEE_FOR_ALL,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute the admin fee and its VAT for every unbilled ticket and write ``admin_fee_lines``."""
    tables = Tables(spark, data_dir)
    bookings = with_trip(
        items.prefix_booking_columns(tables.bookings), tables.flight_segments
    )
    bookings = with_account(bookings, tables.client_accounts, "client_code")
    tickets = items.with_booking(items.filter_unbilled(tables.tickets), bookings)
    lines = fees.with_admin_fee(with_ticket_concept(tickets, config), config).select(
        "ticket_id",
        "ticket_number",
        "scope",
        "tariff",
        "vat_code",
        "vat_rate",
        *alias_columns(
            concept="fee_concept",
            amount="fee",
            vat="fee_vat",
            total=add("fee", "fee_vat"),
            cost_center=cost_center(),
            commission_base="fee",
        ),
    )
    store = Store(spark, out_dir)
    store.append_once(["ticket_id"], admin_fee_lines=lines)
    return store.read("admin_fee_lines").select(
        "ticket_id", "tariff", "concept", "amount", "vat_rate", "vat", "total"
    )


def admin_fee_tender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment method, masked card and cash/credit split of each supplied admin fee."""
    tables = Tables(spark, data_dir)
    tickets = with_admin_fee_tender(
        tables.tickets.where("admin_fee > 0"), tables.master_data
    )
    return tickets.withColumn("pay_card", mask_card("pay_card")).select(
        "ticket_id",
        col("tender").alias("method"),
        "pay_card.*",
        *alias_columns(
            cash=cash_portion("admin_fee", "on_credit"),
            credit=credit_portion("admin_fee", "on_credit"),
            paid_by="pay_method",
        ),
    )


def generate_fees(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Generate the fees for queued, unbilled tickets and write them to ``generated_fees``.

    The table holds supplied, admin and rule fees, each linked to its ticket. Only supplied and
    admin fees are returned.
    """
    ticket_fees = _queued_ticket_fees(
        Tables(spark, data_dir), config, "booking_id", "currency"
    )
    ticket_fees = ticket_fees.withColumn(
        "pay_card", mask_card("pay_card")
    ).withColumnsRenamed(
        {
            "item_id": "ticket_id",
            "fee_concept": "concept",
            "fee_text": "description",
            "fee": "amount",
            "fee_vat": "vat",
        }
    )
    store = Store(spark, out_dir)
    store.append_once(
        ["ticket_id", "origin", "fee_no"], generated_fees=ticket_fees.drop("kind")
    )
    non_rule_fees = store.read("generated_fees").where(col("origin") != fees.RULE)
    return non_rule_fees.select(
        "ticket_id",
        col("fee_no").cast("int"),
        "origin",
        "concept",
        "amount",
        "on_credit",
    )


def fee_payments(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the payment for each generated fee: by its ticket's card, a lodge card or cash."""
    ticket_fees = _queued_ticket_fees(Tables(spark, data_dir), config)
    return ticket_fees.withColumn("card", mask_card(charged_card())).select(
        col("item_id").alias("ticket_id"),
        "origin",
        "fee_no",
        col("pay_method").alias("method"),
        "card.card_type",
        "card.card_number",
        col("fee").alias("amount"),
    )


def fee_charges(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each generated fee's charge rows: its amount, one VAT row and its client's schedule.

    Discounts and withholdings keep their listed amounts and are neither negated nor capped.
    """
    tables = Tables(spark, data_dir)
    ticket_fees = _queued_ticket_fees(tables, config, "account", "scope")
    ticket_fees = ticket_fees.withColumnsRenamed(
        {"item_id": "ticket_id", "fee_concept": "concept"}
    )
    fee_columns = ["ticket_id", "origin", "concept", "fee"]
    return build_fee_charges(
        staged(ticket_fees.select(*fee_columns, "account", "scope")),
        tables,
        config,
        fee_columns,
    )


def _queued_ticket_fees(
    tables: Tables, config: BillingConfig, *extra_columns: str
) -> DataFrame:
    tables = items.prune_tables_to_queue(tables, config)
    bookings = items.queued_bookings(tables, config)
    bookings = items.with_queued_trip(bookings, tables, config, tables.master_data)
    bookings = with_account(bookings, tables.client_accounts, "client_code")
    tickets = items.prefilter_queued(items.ticket_items(tables.tickets), tables, config)
    tickets = items.with_booking(items.filter_unbilled(tickets), bookings)
    tickets = staged(with_ticket_concept(tickets, config).select(fees.FEE_INPUTS))
    return fees.all_fees(tickets, tables, config, extra_columns)
