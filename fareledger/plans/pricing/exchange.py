"""Conversion of fares to local currency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareledger.config import DEFAULT_CONFIG, BillingConfig
from fareledger.functions.money import round_money, multiply_money
from fareledger.operators.currency import with_rate
from fareledger.operators.items import prefix_booking_columns, with_booking
from fareledger.sources.tables import Tables


def fx_conversion(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Convert each ticket's fare to local currency at the latest rate as of its booking date."""
    tables = Tables(spark, data_dir)
    tickets = with_booking(
        tables.tickets, prefix_booking_columns(tables.bookings), "left"
    )
    booking_date = col("booked_at").cast("date")
    local_fare = round_money(multiply_money("fare", "rate"), config.decimals).alias(
        "local_fare"
    )
    tickets_with_rate = with_rate(
        tickets, "currency", booking_date, tables.master_data, config
    )
    return tickets_with_rate.select(
        "ticket_id", "currency", "rate_date", "rate", local_fare
    )
