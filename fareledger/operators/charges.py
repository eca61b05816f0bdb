"""Build the charge rows (fare, surcharges, discounts and taxes) that make up a line's price."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from fareledger.functions.columns import ColumnOrName, col, is_true, make_struct
from fareledger.functions.lists import entries, find_first
from fareledger.functions.money import (
    PERCENT_TYPE,
    sum_amounts,
    money,
    or_zero,
    percent_of,
    divide_money,
    round_money,
    multiply_money,
)
from fareledger.operators.attributes import separate_surcharges
from fareledger.operators.items import ITEM_KEY, is_air, with_item_keys
from fareledger.operators.scale.joins import (
    coalesce_if_tiny,
    join_many_to_one,
    prefilter_by_keys,
    prevent_broadcast_if_large,
)
from fareledger.operators.schedule import CHARGE, DISCOUNT, FARE, TAX, WITHHOLDING

AIRPORT_TAX = "TUA"
FUEL = "CMB"
OTHER = "OTR"
VAT = "IVA"
CHARGE_COLUMNS = [
    "origin",
    "seq",
    "code",
    "charge_kind",
    "parent_code",
    "rate",
    "amount",
    "cash",
    "credit",
]

# Maps the numeric codes used by booking systems to charge kinds.
_CHARGE_KIND_BY_NUMBER = {"1": CHARGE, "2": DISCOUNT, "3": TAX, "4": WITHHOLDING}

# Charge codes for an item's amount columns, in ``seq`` order.
_SURCHARGE_CODES = (AIRPORT_TAX, FUEL, OTHER)
_DEFAULT_CHARGE_CODES = (FARE, *_SURCHARGE_CODES, VAT)
_AMOUNT_COLUMNS = ("amount", "cash", "credit")
_REDUCTION_KINDS = (DISCOUNT, WITHHOLDING)


def with_charge_kind(supplied: DataFrame) -> DataFrame:
    """Replace the numeric ``kind`` code with ``charge_kind``; unknown codes map to null."""
    charge_kind = coalesce(
        *[
            when(F.col("kind") == number, kind)
            for number, kind in _CHARGE_KIND_BY_NUMBER.items()
        ]
    )
    return supplied.withColumn("charge_kind", charge_kind).drop("kind")


def negate_reductions(charges: DataFrame, condition: Column | None = None) -> DataFrame:
    """Negate discounts and withholdings so that a line's charges sum to its price."""
    should_negate = F.col("charge_kind").isin(*_REDUCTION_KINDS)
    if condition is not None:
        should_negate &= condition
    return charges.withColumns(
        {
            name: when(should_negate, -F.col(name)).otherwise(F.col(name))
            for name in _AMOUNT_COLUMNS
        }
    )


def referenced_item_key() -> Column:
    """Return a supplied row's composite key ``(ticket_id, service_id)``; null if both are null."""
    has_item = coalesce("ticket_id", "service_id").isNotNull()
    return when(has_item, struct("ticket_id", "service_id"))


def build_default_charges(items: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Unpivot item amounts into charge rows, followed by any ``schedule`` entries.

    The fare always produces a row; other item amounts do so only if non-negative. Fare and VAT keep
    their cash/credit split, surcharges are prorated by the fare, and scheduled entries are cash.
    Each tax also gets its ``parent`` charge, which is read from the same row to avoid a join.
    """
    surcharges = separate_surcharges()
    amounts = {
        FARE: F.col("fare"),
        AIRPORT_TAX: when(is_air(), surcharges["airport_tax"]),
        FUEL: when(is_air(), surcharges["fuel"]),
        OTHER: when(is_air(), surcharges["other"]).otherwise(F.col("other")),
        VAT: F.col("vat"),
    }
    defaults = {"vat_code": lit(VAT), "vat_rate": lit(None).cast(PERCENT_TYPE)}
    missing_cols = {
        name: value for name, value in defaults.items() if name not in items.columns
    }
    items = items.withColumns({"_own": make_struct(**amounts), **missing_cols})

    charge_entries = array(
        *[_build_default_entry(code) for code in _DEFAULT_CHARGE_CODES]
    )
    if "schedule" in items.columns:
        items = items.withColumn("_scheduled", _build_scheduled_entries())
        charge_entries = concat(charge_entries, "_scheduled")
    payment_cols = ["fare", "fare_cash", "fare_credit", "vat_cash", "vat_credit"]
    charges = items.select(*keep_cols, *payment_cols, inline(charge_entries))

    code = F.col("code")
    is_default = F.col("origin") == "default"
    charges = charges.where((code == FARE) | ~is_default | (F.col("amount") >= 0))
    charges = _with_payment_split(
        charges, code, is_default & (F.col("charge_kind") == TAX)
    )
    return charges.select(*keep_cols, *CHARGE_COLUMNS, "parent")


def exclude_default_codes(schedule: ColumnOrName) -> Column:
    """Filter out schedule entries whose codes are covered by the line's default charges."""
    return F.filter(
        entries(schedule), lambda entry: ~entry.code.isin(*_DEFAULT_CHARGE_CODES)
    )


def with_capped_reductions(lines: DataFrame) -> DataFrame:
    """Cap the discounts and withholdings in each ``schedule`` so that no line total goes negative.

    Reductions are applied in order, up to the sum of the line's fare and scheduled charges.
    """

    def sum_by_kind(kinds: Sequence[str], schedule: Column) -> Column:
        return sum_amounts(
            F.filter(schedule, lambda entry: entry.kind.isin(*kinds)).amount
        )

    def cap_entry(entry: Column, index: Column) -> Column:
        prior_reductions = sum_by_kind(_REDUCTION_KINDS, F.slice("schedule", 1, index))
        remaining = (
            or_zero("fare")
            + sum_by_kind([CHARGE], F.col("schedule"))
            - prior_reductions
        )
        remaining = greatest(remaining, money(0))
        exceeds_cap = entry.kind.isin(*_REDUCTION_KINDS) & (entry.amount > remaining)
        return when(exceeds_cap, entry.withField("amount", money(remaining))).otherwise(
            entry
        )

    return lines.withColumn("schedule", transform("schedule", cap_entry))


def _build_default_entry(code: str) -> Column:
    is_vat = code == VAT
    return make_struct(
        origin=lit("default"),
        seq=lit(_DEFAULT_CHARGE_CODES.index(code) + 1),
        code=F.col("vat_code") if is_vat else lit(code),
        charge_kind=lit(TAX if is_vat else CHARGE),
        parent_code=lit(FARE if is_vat else None),
        rate=F.col("vat_rate") if is_vat else lit(None),
        amount=f"_own.{code}",
        base=F.col("fare") if is_vat else lit(None),
    )


def _build_scheduled_entries() -> Column:
    def get_tax_base(code: Column) -> Column:
        item_amount = coalesce(
            *[when(code == c, F.col(f"_own.{c}")) for c in _DEFAULT_CHARGE_CODES[:-1]]
        )
        scheduled_charge = find_first(
            "schedule",
            lambda e: (e.code == code) & (e.kind == CHARGE) & (e.amount != 0),
        )
        return when(code.isin(*_DEFAULT_CHARGE_CODES), item_amount).otherwise(
            scheduled_charge.amount
        )

    return transform(
        F.filter(
            exclude_default_codes("schedule"),
            lambda entry: entry.code != F.col("vat_code"),
        ),
        lambda entry: make_struct(
            origin=lit("schedule"),
            seq=entry.seq,
            code=entry.code,
            charge_kind=entry.kind,
            parent_code=entry.parent_code,
            rate=entry.rate,
            amount=entry.amount,
            base=when(entry.kind == TAX, get_tax_base(entry.parent_code)),
        ),
    )


def _with_payment_split(
    charges: DataFrame, code: Column, is_default_vat: Column
) -> DataFrame:
    """Add ``cash`` and ``credit`` to each charge, and the ``parent`` charge's split to each tax."""
    amount = F.col("amount")
    base = F.col("base")
    parent_code = F.col("parent_code")
    surcharge = when(code.isin(*_SURCHARGE_CODES), amount).when(
        parent_code.isin(*_SURCHARGE_CODES), base
    )

    def split_amount(charge_code: Column, total: Column) -> Column:
        cash = when(
            charge_code.isin(*_SURCHARGE_CODES), F.col("_surcharge_cash")
        ).otherwise(total)
        fare_split = make_struct(amount=total, cash="fare_cash", credit="fare_credit")
        computed_split = make_struct(
            amount=total, cash=cash, credit=money(total - cash)
        )
        return when(charge_code == FARE, fare_split).otherwise(computed_split)

    vat_split = make_struct(amount=amount, cash="vat_cash", credit="vat_credit")
    charge_split = when(is_default_vat, vat_split).otherwise(split_amount(code, amount))
    parent_split = when(base != 0, split_amount(parent_code, base))
    return (
        charges.withColumn("_surcharge", surcharge)
        .withColumn("_surcharge_cash", prorate_cash_by_fare(F.col("_surcharge")))
        .withColumns(
            {
                "cash": charge_split.cash,
                "credit": charge_split.credit,
                "parent": parent_split,
            }
        )
    )


def prorate_cash_by_fare(amount: Column) -> Column:
    """Return the cash portion of an amount, prorated by the fare's cash share.

    Without a positive fare, the amount is all cash if any VAT was paid in cash, otherwise credit.
    """
    fare = F.col("fare")
    fare_cash = or_zero("fare_cash")
    # Most fares are all cash or all credit, so skip the expensive decimal division for those.
    prorated = (
        when(fare_cash == fare, amount)
        .when(fare_cash == 0, money(0))
        .otherwise(divide_money(multiply_money(amount, fare_cash), fare, 4))
    )
    return (
        when(fare > 0, prorated).when(F.col("vat_cash") > 0, amount).otherwise(money(0))
    )


def get_supplied_charges(
    items: DataFrame, supplied: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return the charges the booking system supplied for the items, with reductions negated."""
    signed_charges = with_item_keys(
        negate_reductions(with_charge_kind(supplied))
    ).select(
        *ITEM_KEY, lit("supplied").alias("origin"), *CHARGE_COLUMNS[1:], "charge_id"
    )
    projected_items = items.select(*dict.fromkeys([*ITEM_KEY, *keep_cols]))
    return signed_charges.join(projected_items, ITEM_KEY).select(
        *keep_cols, *CHARGE_COLUMNS, "charge_id"
    )


def exclude_items_with_supplied(items: DataFrame, supplied: DataFrame) -> DataFrame:
    """Return the items not referenced by any supplied charge or payment."""
    supplied_keys = with_item_keys(supplied.select("ticket_id", "service_id")).select(
        *ITEM_KEY
    )
    supplied_keys = coalesce_if_tiny(
        prefilter_by_keys(supplied_keys, items.select(*ITEM_KEY))
    ).distinct()
    return items.join(prevent_broadcast_if_large(supplied_keys), ITEM_KEY, "left_anti")


def with_derived_taxes(
    charges: DataFrame,
    line_key: str,
    decimals: int,
    enabled: ColumnOrName | None = None,
) -> DataFrame:
    """Compute zero or null taxes from their parent charge and flag them as ``derived``.

    The parent is the first non-zero charge with the same ``line_key`` whose code matches the tax's
    ``parent_code``. Only derivable taxes and their candidate parents are shuffled.
    """
    parents = (
        charges.where((F.col("charge_kind") == CHARGE) & (F.col("amount") != 0))
        .groupBy(line_key, F.col("code").alias("parent_code"))
        .agg(
            min_by(struct(*_AMOUNT_COLUMNS), struct("seq", "charge_id")).alias("parent")
        )
    )
    is_derivable = _is_derivable_tax(enabled)
    taxes = join_many_to_one(
        charges.where(is_derivable), parents, [line_key, "parent_code"], "left"
    )
    other_charges = charges.where(~is_derivable).withColumn("derived", lit(False))
    return other_charges.unionByName(with_taxes_from_parent(taxes, decimals))


def with_taxes_from_parent(
    charges: DataFrame, decimals: int, enabled: ColumnOrName | None = None
) -> DataFrame:
    """Compute derivable taxes that have a ``parent``, rounding each amount column independently."""
    df = charges.withColumn(
        "derived", _is_derivable_tax(enabled) & F.col("parent").isNotNull()
    )
    tax_amounts = {
        name: round_money(percent_of(f"parent.{name}", "rate"), decimals)
        for name in _AMOUNT_COLUMNS
    }
    return df.withColumns(
        {
            name: when(F.col("derived"), tax_amounts[name]).otherwise(F.col(name))
            for name in _AMOUNT_COLUMNS
        }
    ).drop("parent")


def _is_derivable_tax(enabled: ColumnOrName | None) -> Column:
    is_unset_tax = (
        (F.col("charge_kind") == TAX) & (or_zero("amount") == 0) & (F.col("rate") != 0)
    )
    return is_true(is_unset_tax if enabled is None else is_unset_tax & col(enabled))
