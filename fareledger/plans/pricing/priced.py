"""Jobs that build a run's three flat tables at list price: lines, charges and payments.

The tables cover every pending item, including items on invoices that would fail validation. Their
join keys are ``invoice_key`` and ``line_no``.
"""

from pyspark.sql import DataFrame, SparkSession

from fareledger.config import BillingConfig
from fareledger.operators.items import load_queued_tables
from fareledger.operators.list_pricing import ListPricing
from fareledger.plans.pricing.fees import ADMIN_FEE_FOR_ALL


def priced_lines(
    spark: SparkSession, data_dir: str, config: BillingConfig = ADMIN_FEE_FOR_ALL
) -> DataFrame:
    """Return every pending item and its supplied, admin and rule fees, numbered per invoice.

    A fee inherits its item's ``kind`` and ``item_id`` and references its line in ``parent_line``.
    """
    return ListPricing.of(load_queued_tables(spark, data_dir, config), config).lines()


def priced_charges(
    spark: SparkSession, data_dir: str, config: BillingConfig = ADMIN_FEE_FOR_ALL
) -> DataFrame:
    """Return each priced line's signed charges, split into cash and credit, with taxes derived.

    Scheduled discounts and withholdings are capped at the line's total charges.
    """
    return ListPricing.of(load_queued_tables(spark, data_dir, config), config).charges()


def priced_payments(
    spark: SparkSession, data_dir: str, config: BillingConfig = ADMIN_FEE_FOR_ALL
) -> DataFrame:
    """Return each priced line's card, lodge card or cash payments, rebalanced to its charges."""
    tables = load_queued_tables(spark, data_dir, config)
    return ListPricing.of(tables, config, authorized=True).payments()
