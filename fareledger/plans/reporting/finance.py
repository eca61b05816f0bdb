"""Reports for the accounts department."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping,
    lit,
    transform,
    trunc,
    when,
)

from fareledger.config import DEFAULT_CONFIG, BillingConfig
from fareledger.functions.columns import alias_columns
from fareledger.functions.lists import select_struct_fields
from fareledger.functions.money import (
    WIDE_MONEY_TYPE,
    add,
    sum_amounts,
    money,
    or_zero,
    percent_of,
    round_money,
    total,
)
from fareledger.operators import drafts
from fareledger.operators.attributes import with_airline
from fareledger.operators.items import (
    prefix_booking_columns,
    filter_unbilled,
    with_booking,
)
from fareledger.operators.offices import branch_or_head_office
from fareledger.operators.scale.ordering import with_running_totals
from fareledger.sources.tables import Tables

# Inclusive upper bound of each backlog bucket, in days queued.
AGE_BUCKETS = {"week": 7, "month": 30, "quarter": 90}


def queue_backlog_aging(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate unbilled ticket value by branch, currency and time in the billing queue."""
    tables = Tables(spark, data_dir)
    first_queued = tables.billing_queue.groupBy("booking_id").agg(
        F.min("queued_at").alias("since")
    )
    age_days = datediff(lit(config.run_day), col("since").cast("date"))
    bucket = when(age_days.isNull(), "not_queued")
    for name, max_days in AGE_BUCKETS.items():
        bucket = bucket.when(age_days <= max_days, name)
    bookings = tables.bookings.join(first_queued, "booking_id", "left").select(
        "booking_id",
        *alias_columns(
            branch=branch_or_head_office(config), bucket=bucket.otherwise("older")
        ),
    )
    unbilled = filter_unbilled(tables.tickets).groupBy("booking_id", "currency")
    unbilled = unbilled.agg(*alias_columns(tickets=count("*"), fare=total("fare")))
    return (
        unbilled.join(bookings, "booking_id")
        .groupBy("branch", "currency", "bucket")
        .agg(
            *alias_columns(
                booking_count=count("*"),
                ticket_count=F.sum("tickets"),
                fare=total("fare"),
            )
        )
    )


def airline_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, payments, commission and cash to remit by airline, month and currency."""
    tables = Tables(spark, data_dir)
    dated_bookings = prefix_booking_columns(tables.bookings).where(
        "booked_at is not null"
    )
    tickets = with_booking(tables.tickets.where("voided = false"), dated_bookings)
    tickets = with_airline(tickets, tables.master_data, code="code")
    airline = coalesce("code", lit("UNKNOWN"))
    return (
        tickets.groupBy(
            *alias_columns(airline=airline, month=_truncate_to_month("booked_at")),
            "currency",
        )
        .agg(
            *alias_columns(
                ticket_count=count("*"),
                sales=total(add("fare", "vat", "other")),
                cash=total(add("fare_cash", "vat_cash", "other_cash")),
                credit=total(add("fare_credit", "vat_credit", "other_credit")),
                commission=total("commission"),
            )
        )
        .withColumn("to_remit", (col("cash") - col("commission")).cast(WIDE_MONEY_TYPE))
    )


def client_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each client's drafts chronologically per currency and add the running balance."""
    keys = ["client", "currency"]
    requests = Tables(spark, data_dir).invoice_requests.where("client is not null")
    entries = requests.select(
        *keys,
        *drafts.DRAFT_ORDER,
        *alias_columns(
            billed=drafts.draft_total(), received=money(sum_amounts("receipts.amount"))
        ),
    )
    running_balances = with_running_totals(
        entries,
        keys,
        drafts.DRAFT_ORDER,
        entry_no=lit(1),
        open_after=col("billed") - col("received"),
    )
    return running_balances.select(
        "request_id",
        *keys,
        "entry_no",
        "billed",
        "received",
        col("open_after").cast(WIDE_MONEY_TYPE),
    )


def office_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up billing by currency, branch and implant, with branch and currency subtotals."""
    lines = select_struct_fields("line_items", "kind", "amount")

    def sum_sales(kind: str) -> Column:
        return sum_amounts(F.filter(lines, lambda line: line.kind == kind).amount)

    sales = {
        "ticket_sales": sum_sales(drafts.TICKET_LINE),
        "admin_fees": sum_sales(drafts.ADMIN_FEE_LINE),
        "service_sales": sum_sales(drafts.SERVICE_LINE),
        "vat": sum_amounts("line_items.vat"),
    }
    group_keys = ["currency", "branch", "implant"]
    requests = Tables(spark, data_dir).invoice_requests.fillna(
        "", ["currency", "implant"]
    )
    per_client = requests.groupBy(*group_keys, "client").agg(
        *alias_columns(
            requests=count("*"),
            **{name: total(amount) for name, amount in sales.items()},
        )
    )
    level = (
        when(grouping("branch") == 1, "currency")
        .when(grouping("implant") == 1, "branch")
        .otherwise("implant")
    )
    counts = {
        "request_count": F.sum("requests"),
        "client_count": count_distinct("client"),
    }
    return (
        per_client.groupingSets(
            [group_keys, group_keys[:2], group_keys[:1]], *group_keys
        )
        .agg(
            *alias_columns(
                level=level, **counts, **{name: total(name) for name in sales}
            )
        )
        .select("level", *group_keys, *counts, *sales)
    )


def vat_return(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate the taxable base, VAT charged and VAT due by month, branch, currency and rate."""
    group_keys = ["month", "branch", "currency"]
    requests = Tables(spark, data_dir).invoice_requests.withColumns(
        {
            "month": _truncate_to_month("requested_at"),
            "rates": transform("line_items.vat_rate", or_zero),
        }
    )
    lines = drafts.explode_draft_lines(
        requests, [*group_keys, "rates"], "vat_rate", "amount", "vat"
    )
    lines = lines.withColumn("vat_rate", or_zero("vat_rate"))
    # Count a draft only on its first line for each rate, which avoids a shuffle by draft.
    is_first_for_rate = array_position("rates", col("vat_rate")) == col("line_no")
    return (
        lines.groupBy(*group_keys, "vat_rate")
        .agg(
            *alias_columns(
                request_count=count_if(is_first_for_rate),
                line_count=count("*"),
                tax_base=total("amount"),
                vat_charged=total("vat"),
                vat_due=total(
                    round_money(percent_of("amount", "vat_rate"), config.decimals)
                ),
            )
        )
        .withColumn(
            "shortfall", (col("vat_due") - col("vat_charged")).cast(WIDE_MONEY_TYPE)
        )
    )


def _truncate_to_month(timestamp_col: str) -> Column:
    return trunc(col(timestamp_col).cast("date"), "month")
