"""Jobs that compute rule-based fees, both as individual stages and end to end."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from fareledger.config import DEFAULT_CONFIG, BillingConfig
from fareledger.functions.cards import cash_portion, credit_portion, mask_card_number
from fareledger.functions.columns import alias_columns, null_if_zero
from fareledger.functions.money import money, round_money
from fareledger.operators import fees, items, rules
from fareledger.operators.accounts import with_account
from fareledger.operators.attributes import with_ticket_concept
from fareledger.operators.offices import with_office_terms
from fareledger.operators.tender import with_rule_fee_tender
from fareledger.operators.trips import with_trip
from fareledger.sources.scratch import staged
from fareledger.sources.tables import Tables

LAST_ACCOUNTING_DAY = replace(DEFAULT_CONFIG, rate_day=date(2025, 6, 29))


def ticket_rule_match(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Match each ticket to every general or client rule line whose conditions it meets."""
    tables = Tables(spark, data_dir)
    bookings = items.prefix_booking_columns(tables.bookings)
    bookings = with_trip(bookings, tables.flight_segments, tables.master_data)
    tickets = rules.with_ticket_traits(
        _get_booking_tickets(tables, bookings, config), tables.master_data
    )
    matches = rules.rule_matches(tickets, rules.active_rules(tables.fee_rules))
    return matches.select("ticket_id", "line_id", "rule_id", "fee_concept")


def service_rule_fees(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute service rule fees in the rule's currency, grouping and counting duplicates."""
    tables = Tables(spark, data_dir)
    services = items.service_items(tables.booked_services)
    services = items.with_booking(
        services, items.prefix_booking_columns(tables.bookings)
    )
    services = services.withColumn("scope", col("booking_scope"))
    rule_lines = rules.with_client_prices(
        rules.active_rules(tables.fee_rules), tables.client_accounts
    )
    priced = rules.with_rule_price(rules.rule_matches(services, rule_lines), config)
    amount = round_money(col("price"), config.decimals).alias("amount")
    grouped_fees = priced.groupBy("service_id", "fee_concept", "fee_currency", amount)
    return grouped_fees.agg(count("*").alias("line_count"))


def rule_fee_currency(
    spark: SparkSession, data_dir: str, config: BillingConfig = LAST_ACCOUNTING_DAY
) -> DataFrame:
    """Convert each fixed fee in a client's rules to the currency of that client's tickets.

    If a booking has no exchange rate, the fee is returned in local currency.
    """
    tables = Tables(spark, data_dir)
    tickets = _get_booking_tickets(
        tables, items.prefix_booking_columns(tables.bookings), config
    )
    tickets = tickets.withColumn("fx_rate", coalesce(null_if_zero("fx_rate"), money(1)))
    fixed_rules = rules.active_rules(tables.fee_rules.where("amount > 0")).withColumns(
        {"pricing": lit(rules.FIXED), "price": col("rule_amount")}
    )
    fixed_rules = rules.with_day_rates(fixed_rules, tables.master_data, config)
    converted = rules.with_converted_fee(
        rules.client_rule_matches(tickets, fixed_rules), config
    )
    return converted.select("ticket_id", "line_id", "rate", "fee")


def rule_fee_tender(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Resolve the payment method for each ticket's rule fees, given agency and client lodge cards."""
    tables = Tables(spark, data_dir)
    bookings = items.prefix_booking_columns(tables.bookings)
    bookings = with_account(bookings, tables.client_accounts, "client_code")
    tickets = items.with_booking(tables.tickets, bookings)
    return with_rule_fee_tender(
        tickets, tables.master_data, tables.offices, config
    ).select(
        "ticket_id",
        "own_method",
        when(col("on_credit"), "credit").otherwise("cash").alias("side"),
        "pay_method",
        "pay_card.card_type",
        mask_card_number("pay_card.card_number").alias("card_number"),
    )


def ticket_rule_fees(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each ticket's rule fees in its currency, with payment details and cost center.

    Duplicate fees on a ticket are merged, keeping the lowest ``line_id``. ``amount`` is null if
    the exchange rate needed for conversion is missing.
    """
    tables = Tables(spark, data_dir)
    bookings = items.prefix_booking_columns(tables.bookings)
    bookings = with_trip(bookings, tables.flight_segments, tables.master_data)
    bookings = with_account(bookings, tables.client_accounts, "client_code")
    tickets = _get_booking_tickets(
        tables, with_office_terms(bookings, tables.offices, config), config
    )
    tickets = staged(tickets.select(*fees.FEE_INPUTS, "fee_cost_center"))
    return fees.rule_fees(
        tickets, tables, config, ["currency", "fee_cost_center"]
    ).select(
        col("item_id").alias("ticket_id"),
        "line_id",
        "line_count",
        "fee_concept",
        "currency",
        "basis",
        "percent",
        *alias_columns(
            amount="fee",
            cash=cash_portion("fee", "on_credit"),
            credit=credit_portion("fee", "on_credit"),
            pay_method="pay_method",
            card_type="pay_card.card_type",
            card_number=mask_card_number("pay_card.card_number"),
            cost_center="fee_cost_center",
        ),
    )


def _get_booking_tickets(
    tables: Tables, bookings: DataFrame, config: BillingConfig
) -> DataFrame:
    tickets = items.with_booking(items.ticket_items(tables.tickets), bookings)
    return with_ticket_concept(tickets, config)
