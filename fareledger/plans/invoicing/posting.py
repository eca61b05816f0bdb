"""Posting invoices to the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareledger.config import DEFAULT_CONFIG, BillingConfig
from fareledger.operators.drafts import draft_total, is_postable
from fareledger.operators.journal import build_journal_entries, posting_rate
from fareledger.sources.store import Store
from fareledger.sources.tables import Tables

_ENTRY_HEADER_COLUMNS = ["branch", "currency", "posted_on"]


def ledger_posting(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
) -> DataFrame:
    """Post each invoice as one balanced journal entry, in both invoice and local currency.

    A single batch appends the new entries to ``journal``, which is returned, and writes
    foreign-currency invoices with no exchange rate to ``unposted``. Later runs retry those and
    never post an invoice twice.
    """
    store = Store(spark, out_dir)
    invoices = Tables(spark, data_dir).invoice_requests.withColumns(
        {"total": draft_total(), "posted_on": col("requested_at").cast("date")}
    )
    pending = store.not_yet_in("journal", invoices.where(is_postable()), ["request_id"])
    has_rate = posting_rate(config).isNotNull()
    store.commit(
        journal=build_journal_entries(
            pending.where(has_rate), ["request_id", *_ENTRY_HEADER_COLUMNS], config
        ),
        unposted=pending.where(~has_rate).select(
            "request_id", *_ENTRY_HEADER_COLUMNS, "fx_rate", "total"
        ),
    )
    return store.read("journal").select(
        "request_id",
        "account",
        "concept",
        *_ENTRY_HEADER_COLUMNS,
        "amount",
        "local_amount"
    )
