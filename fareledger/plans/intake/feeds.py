"""Booking system feeds for the queued bookings, cleaned for invoicing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_format, lit

from fareledger.config import DEFAULT_CONFIG, BillingConfig
from fareledger.functions.cards import mask_card_number
from fareledger.functions.columns import alias_columns
from fareledger.functions.money import or_zero
from fareledger.functions.text import or_empty
from fareledger.operators.charges import negate_reductions, with_charge_kind
from fareledger.operators.codes import with_master_fields
from fareledger.operators.fees import booking_fees
from fareledger.operators.items import queued_bookings, load_queued_tables, with_booking
from fareledger.operators.payments import with_known_method
from fareledger.operators.queue import get_queued_booking_ids

_PARENT_COLUMNS = ["booking_id", "ticket_id", "service_id", "seq"]


def segment_feed(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the flight segments of queued bookings, with null strings as '' and amounts as 0."""
    tables = load_queued_tables(spark, data_dir, config)
    queued_ids = get_queued_booking_ids(tables.billing_queue, config)
    segments = with_booking(tables.flight_segments, queued_ids, "left_semi")
    string_cols = (
        "cabin departure_time arrival_time terminal carrier fare_basis flight".split()
    )
    return segments.fillna("", string_cols).withColumns(
        {
            "departs_on": or_empty(
                date_format(col("departs_on").cast("date"), "yyyy/MM/dd")
            ),
            "amount": or_zero("amount"),
            "co2": or_zero("co2"),
        }
    )


def fee_feed(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the supplied fees of queued bookings, stripping airline prefixes from ticket numbers."""
    fees = booking_fees(
        queued_bookings(load_queued_tables(spark, data_dir, config), config)
    )
    return fees.withColumn("description", or_empty("description"))


def charge_feed(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the supplied charges of queued bookings, with discounts and withholdings negated."""
    tables = load_queued_tables(spark, data_dir, config)
    charges = with_booking(
        tables.booking_charges, queued_bookings(tables, config), "left_semi"
    )
    return negate_reductions(with_charge_kind(charges)).select(
        "charge_id",
        *_PARENT_COLUMNS,
        "code",
        *alias_columns(
            kind="charge_kind",
            parent_code=or_empty("parent_code"),
            rate=or_zero("rate"),
        ),
        "cash",
        "credit",
        "amount",
    )


def payment_feed(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the supplied payments of queued bookings that use a known method, masking card numbers."""
    tables = load_queued_tables(spark, data_dir, config)
    payments = with_known_method(tables.booking_payments, tables.master_data)
    payments = with_booking(payments, queued_bookings(tables, config), "left_semi")
    payments = with_master_fields(
        payments, "card.card_type", tables.master_data, "CARD", known="code"
    )
    return payments.select(
        "payment_id",
        *_PARENT_COLUMNS,
        "method",
        "method_name",
        *alias_columns(
            card_known=col("known").isNotNull(),
            card_type=or_empty("card.card_type"),
            card_number=or_empty(mask_card_number("card.card_number")),
            expiry=or_empty("card.expiry"),
            auth_code=or_empty("card.auth_code"),
            voucher=or_empty("card.voucher"),
            instalments=coalesce("card.instalments", lit(0)),
            bank=or_empty("bank"),
            reference=or_empty("reference"),
        ),
        "amount",
    )
