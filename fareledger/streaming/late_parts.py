"""Streaming billing for bookings whose queue row, header, items and flights arrive out of order.

All five tables are streamed and never re-read: the columns needed for billing are kept as state in
the store's ``parts`` table, range-partitioned by booking id. Each micro-batch reads the partitions
of the bookings it has new rows for, bills those that are now complete, and commits the parts
atomically with the invoices. A restart therefore loses no pending rows, nothing is billed twice,
and a booking can stay pending indefinitely at no processing cost.

Accounts, offices and master data are reloaded for each micro-batch. Changes to them apply to a
pending booking when its next part or queue row arrives.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fareledger.config import DEFAULT_CONFIG, BillingConfig
from fareledger.functions.columns import timestamp_ntz_literal, alias_columns
from fareledger.functions.money import money, total
from fareledger.operators import checks, numbering, parts
from fareledger.operators.invoices import log_rows
from fareledger.operators.items import ITEM_KEY
from fareledger.operators.offices import with_default_branch, with_numbering_office
from fareledger.operators.parts import PART_KEY
from fareledger.operators.scale.joins import join_many_to_one
from fareledger.sources.ranges import IdRanges
from fareledger.sources.scratch import staged
from fareledger.sources.store import Store
from fareledger.sources.tables import BOOKING_TABLES, Tables
from fareledger.streaming.replay import POLL_SECONDS, Replay

_STREAMED_TABLES = ("billing_queue", *BOOKING_TABLES)
_INVOICE_KEY = ["booking_id", "kind"]
_HEADER_COLUMNS = ["locator", "account", "agent", "seller", "branch", "implant"]


def start_late_parts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    poll_seconds: int = POLL_SECONDS,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Run the :func:`late_parts_stream` job continuously until the returned query is stopped."""
    replay = Replay(spark, data_dir, out_dir, poll_seconds)
    return replay.start(
        _build_billing_writer(spark, data_dir, replay, config, clock), "late_parts"
    )


def late_parts_stream(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Bill each item once its booking is complete, and return item outcomes and pending bookings.

    A booking's tickets that become billable in the same micro-batch share an invoice, as do its
    services. Writes ``invoices``, ``invoice_items``, ``log`` and ``counters`` to the store. A
    queued booking with nothing billable is returned as 'waiting', or as 'no_booking' while its
    header is missing.
    """
    replay = Replay(spark, data_dir, out_dir)
    store = replay.store
    replay.run(
        _build_billing_writer(spark, data_dir, replay, config, lambda: config.run_at),
        "late_parts",
    )
    if not store.has_table("parts"):
        tables = Tables(spark, data_dir)
        bill_parts(
            parts.union_as_parts(tables, config).limit(0), tables, store, 0, config
        )
    billed_df = store.current("invoice_items", ITEM_KEY).select(
        *ITEM_KEY, "booking_id", "total", "status", "office", "invoice_number"
    )
    status = when(col("known"), "waiting").otherwise("no_booking")
    pending_df = parts.get_idle_bookings(store.read("parts")).select(
        "booking_id",
        *alias_columns(
            kind=lit(parts.HEADER), item_id="booking_id", total=money(0), status=status
        ),
    )
    return billed_df.unionByName(pending_df, allowMissingColumns=True)


def bill_parts(
    new_parts_df: DataFrame,
    tables: Tables,
    store: Store,
    cycle: int,
    config: BillingConfig,
) -> None:
    """Merge new parts with stored ones and bill completed bookings in one idempotent commit."""
    batch_name = f"parts {cycle}"
    if store.has_batch(batch_name):
        return
    stored_parts_df = None
    if store.has_table("parts"):
        stored_parts_df = store.current(
            "parts", PART_KEY, IdRanges.of(new_parts_df, "booking_id")
        )
    merged_df = staged(parts.merge_parts(new_parts_df, stored_parts_df))
    billable_df = staged(
        parts.get_billable_items(merged_df, tables, config).select(
            *PART_KEY, "total", *_HEADER_COLUMNS
        )
    )

    offices_df = numbering.with_stored_counters(tables.offices, store)
    invoices_df = staged(
        _build_invoices(billable_df, offices_df, config).withColumn("cycle", lit(cycle))
    )
    outcomes_df = invoices_df.select(
        *_INVOICE_KEY, "cycle", "status", "office", *numbering.INVOICE_NUMBER
    )
    run_at = timestamp_ntz_literal(config.run_at)
    with store.batch(batch_name) as batch:
        batch.write(
            invoices=invoices_df.drop("counted"),
            invoice_items=join_many_to_one(
                billable_df.drop(*_HEADER_COLUMNS), outcomes_df, _INVOICE_KEY
            ),
            log=log_rows(
                invoices_df, parts.get_latest_queue_entries(merged_df), "cycle", run_at
            ),
            counters=numbering.advanced_counters(offices_df, invoices_df),
        )
        batch.file_by(
            "booking_id",
            parts=parts.get_parts_to_upsert(merged_df, batch.read("invoice_items")),
        )


def _build_invoices(
    billable_df: DataFrame, offices_df: DataFrame, config: BillingConfig
) -> DataFrame:
    """Aggregate items into one invoice per booking and kind, then validate and number them."""
    aggregates = alias_columns(item_count=count("*"), total=money(total("total")))
    drafts_df = with_default_branch(
        billable_df.groupBy(*_INVOICE_KEY, *_HEADER_COLUMNS).agg(*aggregates), config
    )
    rules = [checks.office_check(), checks.seller_check()]
    validated_df = checks.with_status(
        with_numbering_office(drafts_df, offices_df), rules
    )
    validated_df = staged(validated_df.drop("branch_known", "stray_implant"))
    numbered_df = numbering.with_invoice_numbers(
        validated_df, offices_df, _INVOICE_KEY, checks.is_issued()
    )
    return numbering.with_counted_number(numbered_df)


def _build_billing_writer(
    spark: SparkSession,
    data_dir: str,
    replay: Replay,
    config: BillingConfig,
    clock: Callable[[], datetime],
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        replay.redeliver()
        batch_config = replace(config, run_at=clock())
        bill_parts(
            batch_df, Tables(spark, data_dir), replay.store, batch_id + 1, batch_config
        )

    streams = Tables(
        spark, data_dir, **dict(zip(_STREAMED_TABLES, replay.tables(*_STREAMED_TABLES)))
    )
    return parts.union_as_parts(streams, config).writeStream.foreachBatch(process_batch)
