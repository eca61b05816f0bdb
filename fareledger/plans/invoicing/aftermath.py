"""Post-invoicing jobs: requests to downstream systems, links, status updates and the billing log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, struct, when

from fareledger.config import DEFAULT_CONFIG, BillingConfig
from fareledger.functions.columns import is_true, alias_columns
from fareledger.operators import checks, drafts, quotes
from fareledger.operators.accounts import with_account
from fareledger.operators.invoices import log_rows
from fareledger.operators.items import all_items, filter_unbilled
from fareledger.operators.queue import get_bookings_to_dequeue, remove_entries
from fareledger.operators.scale.joins import join_many_to_one
from fareledger.sources.scratch import checkpoint_rows
from fareledger.sources.store import Store
from fareledger.sources.tables import Tables

INVOICE_ENTITY, DELIVERY_NOTE_ENTITY = 24, 25


def document_outbox(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Append each invoice's e-invoice, contingency, print and posting request to the ``outbox``."""
    tables = Tables(spark, data_dir)
    invoices = tables.invoice_requests.where(drafts.has_lines())
    invoices = invoices.withColumn("total", drafts.draft_total())
    invoices = with_account(invoices, tables.client_accounts)
    invoices = invoices.withColumn("needs_attachment", drafts.needs_attachment())
    requests = drafts.with_follow_up_actions(
        invoices, tables.offices, tables.master_data, config
    ).select("request_id", "action", "needs_attachment")
    store = Store(spark, out_dir)
    store.append_once(["request_id", "action"], outbox=requests)
    return store.read("outbox")


def invoice_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``invoice_links`` to re-billed invoices and to quotes, flagging dangling references."""
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    store.commit(invoice_links=quotes.resolved_links(tables.invoice_requests, tables))
    return store.snapshot("invoice_links")


def quote_status_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mark quotes referenced by drafts as settled or partly billed in the ``quotes`` table."""
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    merged = checkpoint_rows(quotes.quote_states(tables.invoice_requests, tables))
    with store.batch() as batch:
        quotes.write_quote_changes(batch, merged, store)
    return merged


def contract_alert_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mark contract alerts as processed once their invoice or delivery note exists.

    Upserts ``alerts``, and upserts ``airline_notes`` with the latest draft referencing each note.
    A stored alert never reverts to unprocessed, and a note never reverts to an older draft.
    """
    tables = Tables(spark, data_dir)
    requests = tables.invoice_requests
    is_delivery_note = col("invoice_type") == drafts.DELIVERY_NOTE
    entity = (
        when(is_delivery_note, DELIVERY_NOTE_ENTITY)
        .otherwise(INVOICE_ENTITY)
        .alias("entity")
    )
    documents = requests.groupBy(entity, "doc_ref").agg(
        F.min("request_id").alias("request_id")
    )
    exploded = tables.client_accounts.select(
        "client", posexplode("alerts").alias("place", "alert")
    )
    alerts = exploded.select("client", (col("place") + 1).alias("alert_no"), "alert.*")
    matched = col("request_id").isNotNull()
    merged = checkpoint_rows(
        join_many_to_one(alerts, documents, ["entity", "doc_ref"], "left").select(
            "client",
            "alert_no",
            "entity",
            "doc_ref",
            "request_id",
            *alias_columns(
                processed=matched | col("processed"),
                changed=matched & ~is_true("processed"),
            ),
        )
    )

    note_version = struct(
        *drafts.DRAFT_ORDER, "doc_ref", (~is_true("skip_posting")).alias("posted")
    )
    notes = requests.where("trim(airline_note) != ''").groupBy("airline_note")
    notes = notes.agg(F.max(note_version).alias("latest")).select(
        "airline_note", "latest.*"
    )
    newly_processed = col("processed") & ~is_true("stored.processed")
    is_newer = struct(*drafts.DRAFT_ORDER) > struct(
        "stored.requested_at", "stored.request_id"
    )
    store = Store(spark, out_dir)
    alert_key = ["client", "alert_no"]
    store.tidy(alerts=alert_key, airline_notes=["airline_note"])
    store.commit(
        alerts=store.changes_to(
            "alerts", merged.drop("changed"), alert_key, newly_processed
        ),
        airline_notes=store.changes_to(
            "airline_notes", notes, ["airline_note"], is_newer
        ),
    )
    return merged


def billing_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one log row per draft: branch, time, booking, interface file, agent, message, error flag."""
    return _build_log(Tables(spark, data_dir))


def log_and_dequeue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each draft's outcome to the ``log``, then write and return the remaining ``queue``."""
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    outcomes = _draft_outcomes(tables).withColumn("error", ~checks.is_issued())
    to_dequeue = get_bookings_to_dequeue(outcomes, filter_unbilled(all_items(tables)))
    store.commit(
        log=store.not_yet_in("log", _build_log(tables), ["request_id"]),
        queue=remove_entries(tables.billing_queue, to_dequeue),
    )
    return store.snapshot("queue")


def _draft_outcomes(tables: Tables) -> DataFrame:
    rules = [checks.seller_check(), checks.empty_draft_check()]
    return checks.with_status(tables.invoice_requests, rules)


def _build_log(tables: Tables) -> DataFrame:
    return log_rows(
        _draft_outcomes(tables), tables.billing_queue, "request_id", col("requested_at")
    )
