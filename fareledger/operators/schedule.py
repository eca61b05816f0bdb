"""Charge schedules: the charges, discounts, taxes and withholdings of a concept for a client.

A schedule is a short array, so it is built per row with array functions: the only shuffle is the
join to the client's account.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    lit,
    transform,
    when,
)

from fareledger.config import BillingConfig
from fareledger.functions.columns import is_true, make_struct
from fareledger.functions.lists import entries, find_first, array_length
from fareledger.functions.money import PERCENT_TYPE, percent_of, round_money
from fareledger.operators.accounts import client_price
from fareledger.operators.codes import (
    filter_master_by_kind,
    join_lookup,
    with_master_fields,
)

CHARGE = "C"
DISCOUNT = "D"
TAX = "I"
WITHHOLDING = "R"
FARE = "TAR"

# Client discounts sort after every scheduled entry.
_DISCOUNT_SEQ = 999


def is_levy(kind: Column) -> Column:
    """Return whether ``kind`` is a tax or a withholding; never null."""
    return is_true(kind.isin(TAX, WITHHOLDING))


def is_price(kind: Column) -> Column:
    """Return whether ``kind`` is a charge or a discount; never null."""
    return is_true(kind.isin(CHARGE, DISCOUNT))


def with_client_schedule(
    df: DataFrame, master: DataFrame, config: BillingConfig
) -> DataFrame:
    """Add the ``schedule`` for each row's account, dropping rows with an unknown ``concept``.

    The client's fiscal category overrides the concept's prices, its levies, or both. The client's
    discounts come last and override the concept's entries with the same code. With
    ``tax_by_unit``, ``df`` needs a ``unit`` column, and that unit's rates replace the listed ones.
    """
    df = join_lookup(
        df,
        "concept",
        _load_schedules(master, "CONCEPT", config),
        "code",
        _own=entries("schedule"),
        _concept_type="concept_type",
    ).where("_own is not null")
    category = concat("company_type", lit("/"), "_concept_type")
    df = join_lookup(
        df,
        category,
        _load_schedules(master, "FISCAL", config),
        "code",
        _fiscal="schedule",
    )
    df = df.withColumn("_price", client_price("concept")).withColumns(
        {
            "_own": transform(
                "_own", lambda e: _make_entry("concept", e, _entry_amount(e), config)
            ),
            "_fiscal": transform(
                F.filter(entries("_fiscal"), lambda e: _has_rate(e, config)),
                lambda e: _make_entry("fiscal", e, e.amount, config),
            ),
            "_discounts": _client_discounts(),
        }
    )

    fiscal_prices = F.filter("_fiscal", lambda e: is_price(e.kind))
    fiscal_levies = F.filter("_fiscal", lambda e: is_levy(e.kind))

    def is_overridden(entry: Column) -> Column:
        has_discount = is_true(array_contains("_discounts.code", entry.code))
        return (
            is_price(entry.kind) & ((array_length(fiscal_prices) > 0) | has_discount)
        ) | (is_levy(entry.kind) & (array_length(fiscal_levies) > 0))

    concept_entries = F.filter("_own", lambda entry: ~is_overridden(entry))
    merged = concat(concept_entries, fiscal_prices, fiscal_levies, "_discounts")
    schedule = array_distinct(F.filter(merged, lambda entry: entry.code.isNotNull()))
    return df.withColumn("schedule", schedule).drop(
        "_own", "_concept_type", "_fiscal", "_price", "_discounts"
    )


def _load_schedules(master: DataFrame, kind: str, config: BillingConfig) -> DataFrame:
    """Load one master data kind's schedules, adding per-unit tax rates if ``tax_by_unit`` is set."""
    schedules = filter_master_by_kind(master, kind)
    if not config.tax_by_unit:
        return schedules
    exploded = schedules.select(
        "code", "concept_type", explode_outer("schedule").alias("entry")
    )
    with_rates = with_master_fields(
        exploded, "entry.code", master, "TAX", unit_rates="unit_rates"
    )
    entry = col("entry").withField("unit_rates", col("unit_rates"))
    return with_rates.groupBy("code", "concept_type").agg(
        collect_list(entry).alias("schedule")
    )


def _unit_rate(entry: Column) -> Column:
    matching_rate = find_first(
        entry.unit_rates, lambda r: (r.unit == col("unit")) & r.rate.isNotNull()
    )
    return matching_rate.rate


def _has_rate(entry: Column, config: BillingConfig) -> Column:
    if not config.tax_by_unit:
        return lit(True)
    return ~is_levy(entry.kind) | _unit_rate(entry).isNotNull()


def _entry_amount(entry: Column) -> Column:
    """Return an entry's amount.

    A client price overrides the fare, and levies on the fare are recomputed at their listed rate.
    """
    price = col("_price")
    is_fare_levy = is_levy(entry.kind) & (entry.parent_code == FARE) & (entry.rate > 0)
    levy_amount = round_money(percent_of(price, entry.rate), 4)
    return coalesce(
        when(entry.code == FARE, price).when(is_fare_levy, levy_amount), entry.amount
    )


def _make_entry(
    origin: str, entry: Column, amount: Column, config: BillingConfig
) -> Column:
    rate = entry.rate
    if config.tax_by_unit:
        rate = coalesce(
            when(is_levy(entry.kind), _unit_rate(entry)), lit(0).cast(PERCENT_TYPE)
        )
    return make_struct(
        origin=lit(origin),
        code=entry.code,
        kind=entry.kind,
        parent_code=entry.parent_code,
        seq=entry.seq,
        rate=rate,
        amount=amount,
    )


def _client_discounts() -> Column:
    applicable_discounts = F.filter(
        entries("discounts"),
        lambda d: d.concept.isNull() | (d.concept == col("concept")),
    )
    return transform(
        applicable_discounts,
        lambda discount: make_struct(
            origin=lit("discount"),
            code=discount.code,
            kind=lit(DISCOUNT),
            parent_code=lit(None).cast("string"),
            seq=lit(_DISCOUNT_SEQ),
            rate=discount.rate,
            amount=discount.amount,
        ),
    )
