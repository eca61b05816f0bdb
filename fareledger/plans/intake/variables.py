"""User-defined variables of bookings and items."""

from pyspark.sql import DataFrame, SparkSession

from fareledger.config import DEFAULT_CONFIG, BillingConfig
from fareledger.operators.items import (
    ITEM_KEY,
    all_items,
    queued_bookings,
    load_queued_tables,
)
from fareledger.operators.variables import record_variables, supplied_variables
from fareledger.sources.tables import Tables


def booking_variables(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the variables of queued bookings, parsed from raw records or computed by formula."""
    tables = load_queued_tables(spark, data_dir, config)
    return record_variables(queued_bookings(tables, config), tables.master_data)


def item_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the defined, non-blank variables supplied with tickets and services."""
    tables = Tables(spark, data_dir)
    return supplied_variables(all_items(tables), tables.master_data, ITEM_KEY)
