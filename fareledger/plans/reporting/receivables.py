"""Accounts receivable aging report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, datediff, least, lit, struct, when

from fareledger.config import DEFAULT_CONFIG, BillingConfig
from fareledger.functions.columns import alias_columns
from fareledger.functions.money import WIDE_MONEY_TYPE, sum_amounts, or_zero, total
from fareledger.operators.drafts import DRAFT_ORDER
from fareledger.operators.quotes import with_replaced
from fareledger.operators.scale.joins import join_many_to_one
from fareledger.operators.scale.ordering import with_running_totals
from fareledger.sources.scratch import staged
from fareledger.sources.tables import Tables

# Label and inclusive upper bound, in days, of every age bucket except the oldest.
AGE_BUCKETS = {"0-30": 30, "31-60": 60, "61-90": 90}


def receivables_aging(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Age the invoices left open after applying credit notes and overpayments, oldest first.

    Balances are tracked per client and currency. An invoice replaced by a re-bill is no longer
    owed, so its receipts count as an overpayment.
    """
    drafts = with_replaced(Tables(spark, data_dir).invoice_requests).dropna(
        subset="client"
    )
    billed = sum_amounts("line_items.amount") + sum_amounts("line_items.vat")
    net_due = or_zero(when(~col("replaced"), billed)) - sum_amounts("receipts.amount")
    balance_columns = alias_columns(
        debtor=struct("client", "currency"), balance=net_due.cast(WIDE_MONEY_TYPE)
    )
    balances = staged(drafts.select(*DRAFT_ORDER, *balance_columns))

    balance = col("balance")
    credits = (
        balances.where(balance < 0)
        .groupBy("debtor")
        .agg(total(-balance).alias("credit"))
    )
    debts = with_running_totals(
        balances.where(balance > 0), ["debtor"], DRAFT_ORDER, owed=balance
    )
    unpaid = least(balance, col("owed").cast(WIDE_MONEY_TYPE) - or_zero("credit")).cast(
        WIDE_MONEY_TYPE
    )
    age_days = datediff(lit(config.run_day), col("requested_at").cast("date"))
    bucket_cases = [
        when(age_days <= max_days, name) for name, max_days in AGE_BUCKETS.items()
    ]
    bucket = coalesce(*bucket_cases, lit("older"))
    open_invoices = join_many_to_one(debts, credits, "debtor", "left").where(unpaid > 0)
    applied = (balance - unpaid).cast(WIDE_MONEY_TYPE)
    aging_columns = alias_columns(
        applied=applied, open_amount=unpaid, age_days=age_days, bucket=bucket
    )
    return open_invoices.select("request_id", "debtor.*", "balance", *aging_columns)
