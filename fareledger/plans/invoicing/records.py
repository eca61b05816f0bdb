"""Jobs that build invoice records: headers, lines and flight segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    posexplode_outer,
    when,
)

from fareledger.config import DEFAULT_CONFIG, BillingConfig
from fareledger.functions.columns import alias_columns
from fareledger.functions.money import add
from fareledger.functions.text import zero_pad
from fareledger.operators import attributes, drafts, items, trips
from fareledger.operators.accounts import with_account
from fareledger.operators.codes import with_master_fields
from fareledger.operators.fees import with_supplied_fees
from fareledger.operators.lines import with_line_numbers
from fareledger.sources.ranges import IdBounds
from fareledger.sources.scratch import checkpoint_rows, stage_with_metrics
from fareledger.sources.store import Store
from fareledger.sources.tables import Tables

_TICKET_RECEIPT = 1


def invoice_headers(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Write ``invoice_headers`` for drafts with lines: client snapshot, totals, due date, type."""
    tables = Tables(spark, data_dir)
    requests = tables.invoice_requests.where(drafts.has_lines())
    last_concepts = [drafts.last_concept(kind) for kind in drafts.LINE_KINDS]
    requests = drafts.with_invoice_type(
        requests, last_concepts, tables.master_data, config
    )
    requests = requests.withColumns(
        {"net": drafts.line_sum("amount"), "vat": drafts.line_sum("vat")}
    )
    headers = with_account(requests, tables.client_accounts).select(
        "request_id",
        "branch",
        "client",
        *alias_columns(
            client_name="account_name", address="account_address", city="account_city"
        ),
        "currency",
        "fx_rate",
        col("requested_at").cast("date").alias("due_on"),
        "net",
        "vat",
        add("net", "vat").alias("total"),
        "invoice_type",
    )
    store = Store(spark, out_dir)
    store.append_once(["request_id"], invoice_headers=headers)
    return store.read("invoice_headers")


def ticket_lines(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Write ``ticket_lines`` for pending tickets, with route, travel dates and commission base.

    Stored lines also include the ticket's ``prepurchase_id``, if any; the result omits it.
    """
    tables = items.load_queued_tables(spark, data_dir, config)
    booking_tickets = items.prefilter_queued(tables.tickets, tables, config)
    tables_with_counts = tables.replace(
        bookings=trips.with_ticket_count(tables.bookings, booking_tickets)
    )
    lines = items.pending_tickets(tables_with_counts, config).select(
        "ticket_id",
        "locator",
        "ticket_number",
        *alias_columns(
            issued_at="booked_at",
            route=trips.billed_route(),
            destination="first_destination",
        ),
        "starts_on",
        "ends_on",
        "commission",
        *alias_columns(**attributes.ticket_line_terms()),
        "prepurchase_id",
    )
    store = Store(spark, out_dir)
    store.append_once(["ticket_id"], ticket_lines=lines)
    return store.read("ticket_lines").drop("prepurchase_id")


def service_lines(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Write ``service_lines`` for pending services. Missing stay dates default to the run date.

    Non-null providers and passengers also go to ``service_providers`` and ``service_passengers``.
    """
    tables = items.load_queued_tables(spark, data_dir, config)
    services = items.pending_services(tables, config)
    provider_columns = ["provider", "provider_name", "provider_type"]
    lines = checkpoint_rows(
        attributes.with_provider(services, tables.master_data).select(
            "service_id",
            "locator",
            *provider_columns,
            *alias_columns(provider_amount="fare", passenger=attributes.passenger()),
            *alias_columns(**attributes.stay_period(config)),
        )
    )
    provider_lines = lines.where("provider is not null")
    store = Store(spark, out_dir)
    store.append_once(
        ["service_id"],
        service_lines=lines,
        service_providers=provider_lines.select(
            "service_id", *provider_columns, "provider_amount"
        ),
        service_passengers=lines.where("passenger is not null").select(
            "service_id", "passenger"
        ),
    )
    return store.read("service_lines")


def ticket_segments(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Write ``ticket_segments``: one row per pending ticket and flight segment of its booking.

    The table is upserted because a flight added later can renumber the others. It is clustered by
    ticket id, so a run compares its flights only with stored rows in nearby id ranges.
    """
    tables = items.load_queued_tables(spark, data_dir, config)
    tickets = items.pending_tickets(tables, config).select("ticket_id", "booking_id")
    tickets, metrics = stage_with_metrics(tickets, ids=IdBounds.measure("ticket_id"))
    segments = items.prefilter_queued(tables.flight_segments, tables, config)
    flights = trips.join_ticket_segments(tickets, segments)
    key_columns = ["ticket_id", "segment_id"]
    store = Store(spark, out_dir)
    is_renumbered = col("leg_no") != col("stored.leg_no")
    changes = store.changes_to("ticket_segments", flights, key_columns, is_renumbered)
    with store.batch() as batch:
        batch.file_by("ticket_id", IdBounds(*metrics["ids"]), ticket_segments=changes)
    return store.current("ticket_segments", key_columns)


def line_order(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Number the lines of each locator's invoice: tickets first, then their supplied fees."""
    tables = items.load_queued_tables(spark, data_dir, config)
    tickets = items.pending_tickets(tables, config)
    tickets = checkpoint_rows(
        tickets.select("locator", "ticket_id", "booking_id", "ticket_number")
    )
    fees = with_supplied_fees(tickets, tables.bookings, tables.master_data)
    line_key = ["locator", "ticket_id", "fee_no"]
    lines = (
        tickets.withColumn("fee_no", lit(0))
        .select(line_key)
        .union(fees.select(line_key))
    )
    lines = checkpoint_rows(lines.withColumn("generated", col("fee_no") > 0))
    numbered = with_line_numbers(lines, "locator", ["ticket_id"], ["fee_no"])
    return numbered.select("locator", "line_no", "ticket_id", "fee_no", "parent_line")


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each draft's label and user-facing message, with one row per cash receipt."""
    tables = Tables(spark, data_dir)
    dash = lit("-")
    number_label = concat(
        "source", dash, "series", zero_pad("doc_number"), dash, "request_id"
    )
    label = coalesce(number_label, "doc_ref")
    first_receipt = concat(lit("with cash receipt "), get("receipts.receipt", 0))
    message = concat_ws(" ", lit("Invoice"), label, first_receipt)
    receipts = tables.invoice_requests.withColumns(
        {"label": label, "message": message}
    ).select(
        "request_id",
        "label",
        "message",
        posexplode_outer("receipts").alias("place", "entry"),
    )
    receipts = with_master_fields(
        receipts, "entry.method", tables.master_data, "METHOD", method_name="name"
    )
    receipt_kind = when(col("entry.kind") == _TICKET_RECEIPT, "tickets").otherwise(
        "other"
    )
    return receipts.select(
        "request_id",
        coalesce(col("place") + 1, lit(0)).alias("receipt_no"),
        "label",
        "entry.receipt",
        "method_name",
        when(col("place").isNotNull(), receipt_kind).alias("receipt_kind"),
        "entry.amount",
        "message",
    )
