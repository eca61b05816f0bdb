"""Build journal entries for invoices. Debits are positive, and each entry balances to zero.

Invoice lines are nested in the invoice row, so entries are built per row without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    concat,
    lit,
    transform,
    when,
)

from fareledger.config import BillingConfig
from fareledger.functions.columns import make_struct
from fareledger.functions.lists import inline_once, select_struct_fields
from fareledger.functions.money import (
    WIDE_MONEY_TYPE,
    sum_amounts,
    money,
    multiply_money,
)
from fareledger.functions.text import or_empty
from fareledger.operators.drafts import draft_total, line_sum

SALES = "sales"
VAT = "vat"
RECEIVABLE = "receivable"
CASH = "cash"
ROUNDING = "rounding"


def posting_rate(config: BillingConfig) -> Column:
    """Return the exchange rate from invoice currency to local currency, or null if none is valid."""
    valid_rate = when(col("fx_rate") > 0, col("fx_rate"))
    return when(col("currency") == config.local_currency, money(1)).otherwise(
        valid_rate
    )


def build_journal_entries(
    invoices: DataFrame, keep_cols: Sequence[str], config: BillingConfig
) -> DataFrame:
    """Return one non-zero posting per invoice, ledger ``account`` and ``concept``.

    Invoices must have an exchange rate. Each ``amount`` is converted to ``local_amount``
    independently, and the resulting difference is posted to the rounding account.
    """

    def with_local_amount(posting: Column) -> Column:
        local_amount = F.round(
            multiply_money(posting.amount, posting_rate(config)), config.decimals
        )
        return posting.withField("local_amount", local_amount.cast(WIDE_MONEY_TYPE))

    credit = line_sum("credit")
    invoice_postings = array(
        _make_posting(VAT, -line_sum("vat")),
        _make_posting(RECEIVABLE, credit),
        _make_posting(CASH, draft_total() - credit),
    )
    df = invoices.withColumn(
        "_postings",
        transform(concat(_sales_postings(), invoice_postings), with_local_amount),
    )
    difference = -sum_amounts("_postings.local_amount")
    rounding_posting = _make_posting(ROUNDING, lit(0)).withField(
        "local_amount", difference
    )
    postings_df = df.select(
        *keep_cols, inline_once(array_append("_postings", rounding_posting))
    )
    return postings_df.where("amount != 0 or local_amount != 0")


def _sales_postings() -> Column:
    lines = select_struct_fields("line_items", "concept", "amount")

    def make_sales_posting(concept: Column) -> Column:
        amounts = F.filter(lines, lambda line: or_empty(line.concept) == concept).amount
        return _make_posting(SALES, -sum_amounts(amounts), concept)

    return transform(
        array_distinct(transform("line_items.concept", or_empty)), make_sales_posting
    )


def _make_posting(account: str, amount: Column, concept: Column | str = "") -> Column:
    return make_struct(
        account=lit(account), concept=lit(concept), amount=amount.cast(WIDE_MONEY_TYPE)
    )
