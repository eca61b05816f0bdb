"""Audits for double billing and invoice numbering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    trim,
    upper,
    when,
)

from fareledger.config import DEFAULT_CONFIG, BillingConfig
from fareledger.functions.columns import (
    is_true,
    alias_columns,
    null_if_zero,
    make_struct,
)
from fareledger.functions.money import WIDE_MONEY_TYPE, or_zero, total
from fareledger.functions.text import clean_name, is_blank
from fareledger.operators.drafts import (
    SUPPLIED_NUMBER_KEY,
    TICKET_LINE,
    has_supplied_number,
    explode_draft_lines,
)
from fareledger.operators.items import prefix_booking_columns, with_booking
from fareledger.operators.numbering import HIGHEST_NUMBER
from fareledger.operators.offices import days_to_expiry, with_numbering_office
from fareledger.operators.quotes import with_replaced
from fareledger.operators.scale.intervals import overlaps
from fareledger.operators.scale.joins import all_of
from fareledger.operators.scale.ordering import with_previous
from fareledger.sources.scratch import checkpoint_rows
from fareledger.sources.tables import Tables

USAGE_LOOKBACK_DAYS = 90


def duplicate_ticket_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ticket numbers, the record to keep and the fare at risk of double billing.

    An already billed record is preferred; otherwise the earliest one is kept.
    """
    tickets = Tables(spark, data_dir).tickets.where("voided = false")
    is_unbilled = is_true(~col("used"))
    candidates = tickets.where(~is_blank("ticket_number")).select(
        "booking_id",
        trim("ticket_number").alias("ticket_number"),
        make_struct(
            not_billed=~is_true("used"),
            ticket_id="ticket_id",
            open=is_unbilled.cast("long"),
            open_fare=or_zero(when(is_unbilled, col("fare"))),
        ).alias("copy"),
    )
    preferred = F.min("copy")
    return (
        candidates.groupBy("ticket_number")
        .agg(
            *alias_columns(
                copies=count("*"),
                booking_count=count_distinct("booking_id"),
                keep_ticket_id=preferred.ticket_id,
                at_risk=F.sum("copy.open") - preferred.open,
                fare_at_risk=(total("copy.open_fare") - preferred.open_fare).cast(
                    WIDE_MONEY_TYPE
                ),
            )
        )
        .where("copies > 1")
    )


def ticket_billing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile tickets with invoice lines by ticket number and classify each mismatch.

    Invoices replaced by a re-bill are excluded. The two sides are unioned and aggregated rather
    than joined, so a heavily duplicated ticket number is partially aggregated before the shuffle.
    """
    tables = Tables(spark, data_dir)
    is_used = is_true("used")
    is_valid = ~is_true("voided")
    tickets = tables.tickets.select(
        "ticket_number", *alias_columns(used=is_used, valid=is_valid)
    )
    active_requests = with_replaced(tables.invoice_requests).where("not replaced")
    lines = explode_draft_lines(
        active_requests, ["request_id"], "kind", "ticket_number", "amount"
    )
    combined = tickets.unionByName(
        lines.where(col("kind") == TICKET_LINE), allowMissingColumns=True
    )
    by_ticket_number = combined.where(~is_blank("ticket_number")).groupBy(
        trim("ticket_number").alias("ticket_number")
    )
    ticket_count = count("used")
    line_count = count("request_id")
    state = (
        when(ticket_count == 0, "no_ticket")
        .when((line_count > 0) & ~bool_or("valid"), "void_invoiced")
        .when(line_count > 1, "invoiced_twice")
        .when((line_count == 1) & ~bool_or("used"), "still_open")
        .when((line_count == 0) & bool_or(col("used") & col("valid")), "not_invoiced")
    )
    return by_ticket_number.agg(
        *alias_columns(
            state=state,
            ticket_count=ticket_count,
            line_count=line_count,
            first_request_id=F.min("request_id"),
            invoiced=total("amount"),
        )
    ).where("state is not null")


def number_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each manually numbered invoice series."""
    prenumbered = Tables(spark, data_dir).invoice_requests.where(has_supplied_number())
    numbers = checkpoint_rows(prenumbered.select(SUPPLIED_NUMBER_KEY).distinct())
    number = col("doc_number")
    previous = col("previous")
    return (
        with_previous(numbers, ["source", "series"], "doc_number", "previous")
        .where(number > previous + 1)
        .select(
            "source",
            "series",
            *alias_columns(
                gap_from=previous + 1, gap_to=number - 1, missing=number - previous - 1
            ),
        )
    )


def number_range_outlook(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Project whether each office's remaining invoice numbers last until its resolution expires.

    The usage rate is based on the drafts the office had to number in the ``USAGE_LOOKBACK_DAYS``
    days before the run.
    """
    tables = Tables(spark, data_dir)
    drafts = with_numbering_office(
        tables.invoice_requests.where(~has_supplied_number()), tables.offices
    )
    age_days = datediff(lit(config.run_day), col("requested_at").cast("date"))
    usage = drafts.groupBy("office").agg(
        *alias_columns(
            drafts=count("*"),
            recent_drafts=count_if(age_days.between(1, USAGE_LOOKBACK_DAYS)),
        )
    )
    max_number = least(lit(HIGHEST_NUMBER), "resolution.range_to")
    numbers_left = greatest(max_number - col("last_number") - col("drafts"), lit(0))
    days_to_exhaustion = call_function(
        "div", numbers_left * USAGE_LOOKBACK_DAYS, null_if_zero("recent_drafts")
    )
    outlook = (
        when(numbers_left == 0, "used_up")
        .when(days_to_expiry(config) < 0, "expired")
        .when(days_to_exhaustion < days_to_expiry(config), "runs_out_early")
        .otherwise("sufficient")
    )
    offices = tables.offices.join(usage, "office", "left").fillna(
        0, ["drafts", "recent_drafts"]
    )
    return offices.select(
        "office",
        "drafts",
        "recent_drafts",
        *alias_columns(
            numbers_left=numbers_left,
            days_of_numbers=days_to_exhaustion,
            days_to_expiry=days_to_expiry(config),
            outlook=outlook,
        ),
    )


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each traveller's overlapping hotel stays, with the overlap count and first match's id."""
    tables = Tables(spark, data_dir)
    stays = tables.booked_services.where(
        "voided = false and stay.check_in < stay.check_out"
    )
    traveller_key = {
        field: upper(clean_name(field))
        for field in ("client", "last_name", "first_name")
    }
    intervals = (
        with_booking(stays, prefix_booking_columns(tables.bookings))
        .where(all_of([name != "" for name in traveller_key.values()]))
        .select(
            *alias_columns(
                owner=make_struct(**traveller_key),
                id="service_id",
                start="stay.check_in",
                end="stay.check_out",
            )
        )
    )
    return overlaps(checkpoint_rows(intervals)).select(
        col("id").alias("service_id"), "owner.client", "overlap_count", "first_other_id"
    )
