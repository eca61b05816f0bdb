"""Compute lines, charges and payments for all pending items at list price, before validation.

The admin fee applies to every ticket, each line has one VAT entry plus its client's scheduled
charges, and all zero-amount taxes are derived. Client terms apply only when the booking matches
the client by code.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    exists,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from fareledger.config import BillingConfig, InvoiceGrouping
from fareledger.functions.cards import cash_portion, credit_portion, mask_card_number
from fareledger.functions.columns import (
    ColumnOrName,
    is_true,
    alias_columns,
    make_struct,
)
from fareledger.functions.lists import (
    inline_once,
    find_first,
    evaluate_once,
    array_of_non_nulls,
)
from fareledger.functions.money import (
    WIDE_MONEY_TYPE,
    MONEY_TYPE,
    PERCENT_TYPE,
    sum_amounts,
    money,
    or_zero,
    percent_of,
    round_money,
)
from fareledger.functions.text import null_if_blank, or_empty
from fareledger.operators import attributes, charges, payments
from fareledger.operators.charges import AIRPORT_TAX, FUEL, OTHER
from fareledger.operators.fee_charges import with_schedule_entries
from fareledger.operators.fees import ADMIN, FEE_INPUTS, RULE, SUPPLIED, all_fees
from fareledger.operators.invoices import with_invoice_keys
from fareledger.operators.items import (
    ITEM_KEY,
    all_items,
    is_air,
    prefilter_queued,
    pending_items,
    filter_unbilled,
    with_booking,
    with_item_keys,
)
from fareledger.operators.scale.ordering import (
    max_group_rows,
    tighten_group_size_bound,
    with_rank,
)
from fareledger.operators.schedule import CHARGE, DISCOUNT, FARE, TAX, WITHHOLDING
from fareledger.operators.tender import charged_card, with_authorization
from fareledger.sources.scratch import staged
from fareledger.sources.tables import Tables

ITEM = "item"
LINE_KEY = ["invoice_key", "line_no"]

_ITEM_ONLY_COLUMNS = [
    "locator",
    "line_concept",
    "airport_tax",
    "fuel",
    "pay1",
    "pay2",
    "card2",
]
_AMOUNT_FIELDS = ("amount", "cash", "credit")
_ENTRY_FIELDS = ["code", "kind", "parent_code", "rate", *_AMOUNT_FIELDS]


@dataclass(frozen=True)
class ListPricing:
    """Numbered invoice lines for ``items`` and ``fees``, used to derive charges and payments."""

    items: DataFrame
    fees: DataFrame
    tables: Tables
    config: BillingConfig

    @classmethod
    def of(
        cls, tables: Tables, config: BillingConfig, authorized: bool = False
    ) -> "ListPricing":
        """Price the pending items. If ``authorized``, apply card authorizations to tickets."""
        items = staged(
            _number_items(_pending_items(tables, config, authorized), tables, config)
        )
        fees = _number_fees(staged(_build_fees(items, tables, config)), items)
        line_columns = {
            "origin": lit(ITEM),
            "concept": col("line_concept"),
            "amount": col("fare"),
        }
        return cls(items.withColumns(line_columns), fees, tables, config)

    def lines(self) -> DataFrame:
        """Return item and fee lines. Percentage fees populate ``base_used`` and ``rate_used``."""
        df = self.items.unionByName(self.fees, allowMissingColumns=True)
        return df.fillna({"fee_no": 0}).select(
            *LINE_KEY,
            "parent_line",
            *ITEM_KEY,
            "origin",
            "fee_no",
            "concept",
            "amount",
            *alias_columns(
                base_used=money(or_zero("basis")),
                rate_used=or_zero("percent").cast(PERCENT_TYPE),
            ),
            "on_credit",
        )

    def charges(self) -> DataFrame:
        """Return each line's signed charges: supplied if present, otherwise base plus scheduled."""
        booking_charges = self.tables.booking_charges
        decimals = self.config.decimals
        supplied = charges.get_supplied_charges(
            _with_line_key(self.items), booking_charges, ["line"]
        )
        supplied = charges.with_derived_taxes(supplied, "line", decimals)
        supplied = supplied.withColumnRenamed("charge_kind", "kind").select(
            "line.*", *_ENTRY_FIELDS
        )

        common_cols = [*LINE_KEY, "origin", "concept", "account", "scope"]
        item_lines = charges.exclude_items_with_supplied(
            self.items, booking_charges
        ).select(*common_cols, *_item_amounts())
        lines = item_lines.unionByName(self.fees.select(*common_cols, *_fee_amounts()))
        lines = with_schedule_entries(lines, self.tables, self.config)
        line_entries = evaluate_once(
            _line_entries(), lambda entries: _derive_taxes(entries, decimals)
        )
        df = supplied.unionByName(lines.select(*LINE_KEY, inline_once(line_entries)))
        return df.withColumns(
            {
                "parent_code": or_empty("parent_code"),
                "rate": or_zero("rate").cast(PERCENT_TYPE),
            }
        )

    def payments(self) -> DataFrame:
        """Return each line's payments with masked card numbers.

        The first payment is adjusted so that the payments sum to the line's charges.
        """
        items = _with_line_key(self.items)
        booking_payments = payments.with_known_method(
            self.tables.booking_payments, self.tables.master_data
        )
        supplied = payments.supplied_payments(items, booking_payments, ["line"])
        max_group_size = tighten_group_size_bound(
            with_item_keys(booking_payments), ITEM_KEY, None
        )
        supplied = with_rank(
            supplied, ["line"], ["seq", "payment_id"], "pay_no", max_group_size
        )
        item_payments = payments.own_payments(
            charges.exclude_items_with_supplied(items, booking_payments), ["line"]
        )
        card = when(col("origin") == RULE, col("pay_card")).otherwise(charged_card())
        fee_payments = _with_line_key(self.fees).select(
            "line", "amount", *alias_columns(seq=lit(1), method="pay_method", card=card)
        )
        df = item_payments.unionByName(
            fee_payments, allowMissingColumns=True
        ).withColumn("pay_no", col("seq"))
        df = df.unionByName(supplied, allowMissingColumns=True)
        return payments.rebalanced(df, _with_line_key(self.charges()), "line").select(
            "line.*",
            col("pay_no").cast("int"),
            "method",
            *alias_columns(
                card_type=null_if_blank("card.card_type"),
                card_number=mask_card_number(null_if_blank("card.card_number")),
                auth_code=null_if_blank("card.auth_code"),
            ),
            "adjustment",
            "amount",
        )


def _with_line_key(df: DataFrame) -> DataFrame:
    return df.withColumn("line", struct(*LINE_KEY))


def _pending_items(
    tables: Tables, config: BillingConfig, authorized: bool
) -> DataFrame:
    """Return pending items as input to fee rules. Services keep their original concept and type."""
    df = pending_items(tables, config, tables.master_data)
    if authorized:
        df = df.withColumn("_as_sent", col("fee_method"))
        df = with_authorization(df, tables.master_data, config)
        df = df.withColumn("fee_method", col("_as_sent"))
    df = df.withColumn("_own", struct("concept", "service_type"))
    df = attributes.classify_items(df, config)
    matched_by_code = col("matched_by") == "code"
    overrides = {
        "line_concept": col("concept"),
        "concept": when(is_air(), col("concept")).otherwise(col("_own.concept")),
        "service_type": col("_own.service_type"),
        "scope": when(is_air(), col("scope")).otherwise(col("booking_scope")),
        **{
            name: when(matched_by_code, col(name))
            for name in ("account", "stored_card")
        },
    }
    return df.withColumns(overrides).select(*FEE_INPUTS, *_ITEM_ONLY_COLUMNS)


def _number_items(
    pending: DataFrame, tables: Tables, config: BillingConfig
) -> DataFrame:
    """Assign an invoice key and line number to each item.

    Items are expensive to compute, so they are staged first, but only if they must be read twice.
    """
    max_group_size = None
    if config.grouping == InvoiceGrouping.LOCATOR:
        booking_ids = prefilter_queued(
            filter_unbilled(all_items(tables)).select("booking_id"), tables, config
        )
        locators = with_booking(
            booking_ids, tables.bookings.select("booking_id", "locator")
        )
        max_group_size = tighten_group_size_bound(locators, ["locator"], None)
    if max_group_size is None or max_group_size > max_group_rows(pending.sparkSession):
        pending, max_group_size = staged(pending), None
    keyed = with_invoice_keys(pending, config)
    ranked = with_rank(keyed, ["invoice_key"], ITEM_KEY, "line_no", max_group_size)
    return ranked.withColumn("line_no", col("line_no").cast("int"))


def _build_fees(items: DataFrame, tables: Tables, config: BillingConfig) -> DataFrame:
    """Build each item's fees. Fees on services stay in local currency and ignore the item's card."""
    parents = items.withColumns(
        {
            "parent_line": col("line_no"),
            "fx_rate": when(is_air(), col("fx_rate")).otherwise(money(1)),
            "card1": when(is_air(), col("card1")),
        }
    )
    fees = all_fees(
        parents, tables, config, ["invoice_key", "parent_line", "account", "scope"]
    )
    fee_no = when(col("origin") == SUPPLIED, col("fee_no")).otherwise(0).cast("int")
    renames = {"fee_concept": "concept", "fee": "amount"}
    return (
        fees.withColumn("fee_no", fee_no).withColumnsRenamed(renames).drop("fee_text")
    )


def _number_fees(fees: DataFrame, items: DataFrame) -> DataFrame:
    """Number fees after an invoice's items: supplied and admin fees per item, then all rule fees."""
    origin = col("origin")
    df = fees.withColumns({"_by_rule": origin == RULE, "_admin": origin == ADMIN})
    order_by = [
        "_by_rule",
        *ITEM_KEY,
        "_admin",
        "fee_no",
        "concept",
        "amount",
        "parent_line",
    ]
    # Add a null placeholder row per item; these sort first and reserve the items' line numbers.
    df = df.unionByName(items.select("invoice_key"), allowMissingColumns=True)
    ranked = with_rank(df, ["invoice_key"], order_by, "line_no").where(
        origin.isNotNull()
    )
    return ranked.select(*fees.columns, col("line_no").cast("int"))


def _item_amounts() -> list[Column]:
    """Build an item's ``own`` charges and ``own_vat``, dropping negative amounts except the fare."""
    surcharges = attributes.separate_surcharges()
    amounts = {
        AIRPORT_TAX: when(is_air(), surcharges["airport_tax"]),
        FUEL: when(is_air(), surcharges["fuel"]),
        OTHER: when(is_air(), surcharges["other"]).otherwise(col("other")),
    }
    base_entries = [_base_entry(FARE, "fare", "fare_cash", "fare_credit")]
    for code, amount in amounts.items():
        cash = charges.prorate_cash_by_fare(amount)
        base_entries.append(
            when(amount >= 0, _base_entry(code, amount, cash, amount - cash))
        )
    vat = when(col("vat") >= 0, array("vat", "vat_cash", "vat_credit"))
    return alias_columns(own=array_of_non_nulls(*base_entries), own_vat=vat)


def _fee_amounts() -> list[Column]:
    zeros = [money(0)] * len(_AMOUNT_FIELDS)
    portions = cash_portion("amount", "on_credit"), credit_portion(
        "amount", "on_credit"
    )
    base_entries = array(
        _base_entry(FARE, "amount", *portions), _base_entry(OTHER, *zeros)
    )
    return alias_columns(own=base_entries, own_vat=array(*zeros))


def _line_entries() -> Column:
    """Concatenate a line's base charges, VAT and scheduled entries. Scheduled entries are all cash."""
    is_item = col("origin") == ITEM
    extra_entries = F.filter(
        "scheduled", lambda x: ~(is_item & x.code.isin(AIRPORT_TAX, FUEL))
    )
    fields = ("seq", "code", "amount", "rate", "kind", "parent_code")
    sortable = transform(
        extra_entries,
        lambda entry: make_struct(**{name: entry[name] for name in fields}),
    )
    vat = _make_entry(
        col("open_vat"), [col("own_vat")[i] for i in range(len(_AMOUNT_FIELDS))]
    )

    def to_cash_entries(scheduled: Column) -> Column:
        amounts = _signed_amounts(scheduled)
        return zip_with(
            scheduled,
            amounts,
            lambda x, amount: _make_entry(x, [amount, amount, money(0)]),
        )

    vat_entries = array_of_non_nulls(when(col("own_vat").isNotNull(), vat))
    cash_entries = when(
        size("scheduled") > 0, evaluate_once(sort_array(sortable), to_cash_entries)
    )
    return concat("own", vat_entries, coalesce(cash_entries, array()))


def _signed_amounts(scheduled: Column) -> Column:
    """Return the scheduled amounts with discounts and withholdings negated.

    Deductions apply in order, each capped at the remaining balance of the line's charges.
    """
    charge_amounts = F.filter(scheduled, lambda entry: entry.kind == CHARGE).amount

    def apply_entry(acc: Column, entry: Column) -> Column:
        is_deduction = (
            is_true(entry.kind.isin(DISCOUNT, WITHHOLDING)) & entry.amount.isNotNull()
        )
        deduction = when(
            is_deduction, least(entry.amount, greatest(acc.left, money(0)))
        )
        return make_struct(
            left=(acc.left - or_zero(deduction)).cast(WIDE_MONEY_TYPE),
            amounts=array_append(
                acc.amounts, money(coalesce(-deduction, entry.amount))
            ),
        )

    total_charges = sum_amounts(concat("own.amount", charge_amounts))
    initial = make_struct(
        left=total_charges.cast(WIDE_MONEY_TYPE),
        amounts=array().cast(f"array<{MONEY_TYPE}>"),
    )
    has_deductions = exists(
        scheduled, lambda entry: entry.kind.isin(DISCOUNT, WITHHOLDING)
    )
    return when(
        has_deductions, aggregate(scheduled, initial, apply_entry).amounts
    ).otherwise(scheduled.amount)


def _derive_taxes(entries: Column, decimals: int) -> Column:
    """Derive each zero-amount tax from the first non-zero charge matching its ``parent_code``.

    The rate is applied separately to the amount, cash and credit fields.
    """

    def derive_tax(tax: Column) -> Column:
        def apply_rate(parent: Column) -> Column:
            amounts = [
                round_money(percent_of(parent[field], tax.rate), decimals)
                for field in _AMOUNT_FIELDS
            ]
            return when(parent.isNull(), tax).otherwise(_make_entry(tax, amounts))

        parent = find_first(
            entries,
            lambda x: (x.kind == CHARGE)
            & (x.code == tax.parent_code)
            & (x.amount != 0),
        )
        needs_amount = (tax.kind == TAX) & (or_zero(tax.amount) == 0) & (tax.rate != 0)
        return when(needs_amount, evaluate_once(parent, apply_rate)).otherwise(tax)

    return transform(entries, derive_tax)


def _base_entry(code: str, *amounts: ColumnOrName) -> Column:
    null_parent = lit(None).cast("string")
    zero_rate = lit(0).cast(PERCENT_TYPE)
    terms = make_struct(
        code=lit(code), kind=lit(CHARGE), parent_code=null_parent, rate=zero_rate
    )
    return _make_entry(terms, amounts)


def _make_entry(terms: Column, amounts: Sequence[ColumnOrName]) -> Column:
    values = [
        *[terms[name] for name in _ENTRY_FIELDS[: -len(_AMOUNT_FIELDS)]],
        *map(money, amounts),
    ]
    return make_struct(**dict(zip(_ENTRY_FIELDS, values)))
