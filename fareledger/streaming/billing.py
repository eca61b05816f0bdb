"""Streaming invoicing job that bills bookings exactly once as they arrive in the queue.

A queue row with nothing to bill yet is deferred. The job also streams the booking tables, and a new
row in any of them triggers a retry of that booking's deferred queue rows.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fareledger.config import DEFAULT_CONFIG, BillingConfig
from fareledger.operators.queue import filter_by_offices
from fareledger.operators.retries import with_woken
from fareledger.plans.invoicing.cycle_steps import Cycle
from fareledger.plans.invoicing.increments import bill_arrivals
from fareledger.sources.scratch import staged
from fareledger.sources.tables import BOOKING_TABLES, Tables
from fareledger.streaming.replay import POLL_SECONDS, Replay

_TICKET_TABLES = ("bookings", "tickets", "flight_segments")


def start_billing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    poll_seconds: int = POLL_SECONDS,
    clock: Callable[[], datetime] = datetime.now,
    priced: bool = False,
) -> StreamingQuery:
    """Start a query that polls the input directories and bills new bookings until it is stopped.

    Restarting with the same ``out_dir`` resumes without double billing or gaps in invoice numbers.
    Each micro-batch takes its run time from ``clock``. By default it appends one invoice per
    booking to ``ledger``; if ``priced``, it runs a full billing cycle with services, fees and
    charges.
    """
    replay = Replay(spark, data_dir, out_dir, poll_seconds)
    return replay.start(
        _build_billing_writer(spark, data_dir, replay, config, clock, priced), "billing"
    )


def billing_stream(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Bill all currently available queue rows and return the latest outcome for each booking."""
    replay = Replay(spark, data_dir, out_dir)
    store = replay.store
    replay.run(
        _build_billing_writer(spark, data_dir, replay, config, lambda: config.run_at),
        "billing",
    )
    if not store.has_table("ledger"):
        tables = Tables(spark, data_dir)
        bill_arrivals(tables.billing_queue.limit(0), tables, store, 0, config)
    outcome = struct(
        "locator", "ticket_count", "total", "status", "office", "invoice_number"
    )
    by_booking = store.read("ledger").groupBy("booking_id")
    return by_booking.agg(max_by(outcome, "cycle").alias("latest")).select(
        "booking_id", "latest.*"
    )


def _build_billing_writer(
    spark: SparkSession,
    data_dir: str,
    replay: Replay,
    config: BillingConfig,
    clock: Callable[[], datetime],
    priced: bool = False,
) -> DataStreamWriter:
    """Build a writer that bills new queue rows and retries deferred bookings that have new data."""
    store = replay.store
    stream_df = replay.table("billing_queue").withColumn("is_queue_row", lit(True))
    # A non-resumable run sees all booking data from its first micro-batch, so it needs no retries.
    if replay.resumable:
        for part_df in replay.tables(
            *BOOKING_TABLES if priced else _TICKET_TABLES, in_batches=False
        ):
            stream_df = stream_df.unionByName(
                part_df.select("booking_id"), allowMissingColumns=True
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        replay.redeliver()
        # Reopen the tables so that each micro-batch sees the current master data.
        tables = Tables(spark, data_dir)
        batch_config = replace(config, run_at=clock())
        queue_df = staged(
            with_woken(
                filter_by_offices(batch_df.where("is_queue_row"), batch_config),
                batch_df,
                store,
            )
        )
        if queue_df.isEmpty():
            return
        if priced:
            tables = tables.replace(billing_queue=queue_df)
            Cycle(
                tables, store, batch_config, f"streamed cycle {batch_id + 1}"
            ).bill_priced(park=True)
        else:
            bill_arrivals(
                queue_df, tables, store, batch_id + 1, batch_config, park=True
            )

    return stream_df.writeStream.foreachBatch(process_batch)
