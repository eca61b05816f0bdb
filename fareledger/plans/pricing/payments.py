"""Jobs that compute item payments and reconcile them with charges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, lit, when

from fareledger.functions.columns import alias_columns
from fareledger.functions.money import money, total
from fareledger.operators import charges, payments
from fareledger.operators.items import AIR, ITEM_KEY, SERVICE, all_items, with_item_keys
from fareledger.operators.scale.ordering import with_rank
from fareledger.sources.tables import Tables


def item_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's payments.

    Uses the supplied payments, falling back to the item's two payment slots and then to a cash
    payment for the fare.
    """
    tables = Tables(spark, data_dir)
    items = all_items(tables)
    valid_payments = payments.with_known_method(
        tables.booking_payments, tables.master_data
    )
    detail_columns = ["method", "card.instalments", "amount"]

    order_by = ["seq", "payment_id"]
    keyed_payments = with_item_keys(
        valid_payments.select("ticket_id", "service_id", *order_by, *detail_columns)
    )
    supplied = with_rank(keyed_payments, ITEM_KEY, order_by, "pay_no")
    supplied = supplied.join(items, ITEM_KEY, "left_semi").withColumns(
        {"pay_no": col("pay_no").cast("int"), "origin": lit("supplied")}
    )
    defaults = payments.own_payments(
        charges.exclude_items_with_supplied(items, valid_payments), ITEM_KEY
    )
    defaults = defaults.select(
        *ITEM_KEY, col("seq").alias("pay_no"), "origin", *detail_columns
    )
    return defaults.unionByName(supplied.select(defaults.columns))


def payment_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each item's first supplied payment so that its payments cover its charges."""
    tables = Tables(spark, data_dir)
    item_key = charges.referenced_item_key()
    signed_charges = charges.negate_reductions(
        charges.with_charge_kind(tables.booking_charges)
    ).withColumn("item", item_key)
    rebalanced = payments.rebalanced(
        tables.booking_payments.withColumn("item", item_key), signed_charges, "item"
    )
    return rebalanced.select("payment_id", "adjustment", "amount")


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose supplied payments and charges differ, with the type of mismatch."""
    tables = Tables(spark, data_dir)
    key_columns = alias_columns(
        kind=when(col("ticket_id").isNotNull(), AIR).otherwise(SERVICE),
        item_id=coalesce("ticket_id", "service_id"),
    )
    signed_charges = charges.negate_reductions(
        charges.with_charge_kind(tables.booking_charges)
    )
    entries = signed_charges.select(
        *key_columns, "amount", lit(True).alias("is_charge")
    ).unionByName(
        tables.booking_payments.select(
            *key_columns, "amount", lit(False).alias("is_charge")
        )
    )
    is_charge = col("is_charge")
    item_totals = (
        entries.where("item_id is not null")
        .groupBy(*ITEM_KEY)
        .agg(
            *alias_columns(
                charged=money(total(when(is_charge, col("amount")))),
                paid=money(total(when(~is_charge, col("amount")))),
                no_charges=~bool_or(is_charge),
                no_payments=bool_and(is_charge),
            )
        )
    )
    difference = money(col("paid") - col("charged"))
    state = (
        when(col("no_charges"), "no_charges")
        .when(col("no_payments"), "no_payments")
        .when(difference < 0, "underpaid")
        .otherwise("overpaid")
    )
    return item_totals.where(difference != 0).select(
        *ITEM_KEY, "charged", "paid", *alias_columns(difference=difference, state=state)
    )
