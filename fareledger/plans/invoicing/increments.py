"""Incremental billing: one invoice per booking, building on the state stored by earlier cycles."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from fareledger.config import DEFAULT_CONFIG, BillingConfig
from fareledger.functions.columns import timestamp_ntz_literal, alias_columns
from fareledger.functions.money import WIDE_MONEY_TYPE, add, money, or_zero, total
from fareledger.operators import checks, items, numbering
from fareledger.operators.accounts import credit_room
from fareledger.operators.attributes import item_total
from fareledger.operators.checks import is_issued
from fareledger.operators.invoices import log_rows
from fareledger.operators.limits import with_limits_applied, without_contracts
from fareledger.operators.offices import with_default_branch, with_numbering_office
from fareledger.operators.retries import write_parking
from fareledger.operators.scale.joins import join_many_to_one
from fareledger.sources.ranges import IdRanges
from fareledger.sources.scratch import checkpoint_rows
from fareledger.sources.store import Store
from fareledger.sources.tables import Tables

CUTOFF_TIMES = (datetime(2025, 1, 1), datetime(2025, 4, 1))

_INVOICE_COLUMNS = """booking_id locator account branch office agent ticket_count total credit violations
    status""".split()


def incremental_billing(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
    cutoff_times: Sequence[datetime] = CUTOFF_TIMES,
) -> DataFrame:
    """Bill the queue in successive cycles, split at ``cutoff_times``, and return every attempt.

    Invoiced bookings are skipped; rejected ones are retried if they are queued in a later cycle.
    Counters and credit balances carry over. Cycles already committed to ``out_dir`` are not rerun.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir)
    for cycle, (start, end) in enumerate(
        pairwise([None, *cutoff_times, None]), start=1
    ):
        queue_entries = tables.billing_queue
        if start:
            queue_entries = queue_entries.where(
                col("queued_at") >= timestamp_ntz_literal(start)
            )
        if end:
            queue_entries = queue_entries.where(
                col("queued_at") < timestamp_ntz_literal(end)
            )
        bill_arrivals(queue_entries, tables, store, cycle, config, check_credit=True)
    return store.read("ledger").select(
        "cycle", "booking_id", "credit", "status", "office", "invoice_number"
    )


def bill_arrivals(
    queue_entries: DataFrame,
    tables: Tables,
    store: Store,
    cycle: int,
    config: BillingConfig,
    check_credit: bool = False,
    park: bool = False,
) -> None:
    """Bill the tickets of each queued booking that has no invoice yet, in a single store batch.

    The batch appends every attempt to ``ledger`` and ``log``, and updates ``counters`` and, with
    ``check_credit``, the clients' ``balances``. With ``park``, queue entries that have nothing to
    bill yet are written to ``parked``. Rerunning a committed cycle is a no-op.

    Invoiced bookings are added to the ``billed`` index. Reads of that index and of the large input
    tables are pruned to the id ranges of ``queue_entries``, so cost does not grow with history.
    """
    batch_name = f"increment {cycle}"
    if store.has_batch(batch_name):
        return
    store.tidy(balances=["account"])
    offices = numbering.with_stored_counters(tables.offices, store)

    tables, billed_ids = _prune_to_arrivals(queue_entries, tables, store, config)
    drafts = _build_booking_invoices(tables, config)
    drafts = (
        _apply_credit_limits(drafts, store) if check_credit else drafts.drop("profile")
    )
    numbered = numbering.with_invoice_numbers(
        checkpoint_rows(drafts), offices, ["booking_id"], is_issued()
    )
    attempts = checkpoint_rows(
        numbering.with_counted_number(numbered).withColumn("cycle", lit(cycle))
    )

    issued = attempts.where(is_issued())
    with store.batch(batch_name) as batch:
        batch.write(
            ledger=attempts.drop("counted", "balance"),
            log=log_rows(
                attempts, queue_entries, "cycle", timestamp_ntz_literal(config.run_at)
            ),
            counters=numbering.advanced_counters(offices, attempts),
        )
        batch.file_by("booking_id", billed=issued.select("booking_id"))
        if check_credit:
            closing_balance = (
                (F.max("balance") + total("credit"))
                .cast(WIDE_MONEY_TYPE)
                .alias("balance")
            )
            batch.write(
                balances=issued.dropna(subset="account")
                .groupBy("account")
                .agg(closing_balance)
            )
        if park:
            write_parking(
                batch, queue_entries, attempts.select("booking_id").union(billed_ids)
            )


def _prune_to_arrivals(
    queue_entries: DataFrame, tables: Tables, store: Store, config: BillingConfig
) -> tuple[Tables, DataFrame]:
    """Return the tables pruned to ``queue_entries`` and the booking ids excluded as already billed."""
    tables = items.prune_tables_to_queue(
        tables.replace(billing_queue=queue_entries), config
    )
    if not store.has_table("ledger"):
        return tables, queue_entries.select("booking_id").limit(0)
    if not store.has_table("billed"):
        issued = store.read("ledger").where(is_issued())
        with store.batch() as batch:
            batch.file_by("booking_id", billed=issued.select("booking_id"))
    id_ranges = IdRanges.of(queue_entries, "booking_id")
    tables = tables.for_bookings(id_ranges)
    billed_ids = store.lookup("billed", id_ranges)
    return (
        tables.replace(
            bookings=tables.bookings.join(billed_ids, "booking_id", "left_anti")
        ),
        billed_ids,
    )


def _build_booking_invoices(tables: Tables, config: BillingConfig) -> DataFrame:
    """Build and validate one invoice per queued booking from its pending tickets."""
    aggregates = alias_columns(
        ticket_count=count("*"),
        total=money(total(item_total())),
        credit=money(total(add("fare_credit", "vat_credit", "other_credit"))),
    )
    tickets = items.prefilter_queued(
        items.filter_unbilled(tables.tickets), tables, config
    )
    bookings = tables.bookings.join(
        tickets.groupBy("booking_id").agg(*aggregates), "booking_id"
    )
    bookings = items.ticket_bookings(tables.replace(bookings=bookings), config)
    bookings = with_default_branch(bookings, config)
    bookings = with_numbering_office(bookings, tables.offices)
    rules = [checks.office_check(), checks.seller_check()]
    return checks.with_status(bookings, rules).select(*_INVOICE_COLUMNS, "profile")


def _apply_credit_limits(drafts: DataFrame, store: Store) -> DataFrame:
    """Apply credit limits using each account's stored ``balance``, falling back to its profile's."""
    balance = or_zero("profile.balance")
    if store.has_table("balances"):
        drafts = join_many_to_one(
            drafts, store.current("balances", ["account"]), "account", "left"
        )
        balance = coalesce("balance", balance)
    drawdowns = drafts.select(
        *_INVOICE_COLUMNS,
        *alias_columns(balance=balance, credit_room=credit_room(balance)),
    )
    evaluated = with_limits_applied(
        without_contracts(checkpoint_rows(drawdowns)), ["booking_id"], "total"
    )
    return evaluated.select(*_INVOICE_COLUMNS, "balance")
