"""Break down the list price of generated fees into individual charges.

Many fees share the same concept and account, so each schedule is computed once per distinct pair.
Fees get their schedule in a single join, and each tax's parent charge is resolved within the row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    length,
    lit,
    transform,
    when,
)

from fareledger.config import BillingConfig, Vat
from fareledger.functions.columns import is_true, alias_columns, make_struct
from fareledger.functions.lists import inline_once, entries
from fareledger.functions.money import (
    PERCENT_TYPE,
    money,
    or_zero,
    percent_of,
    round_money,
)
from fareledger.functions.text import or_empty
from fareledger.operators.accounts import with_account
from fareledger.operators.attributes import choose_by_scope
from fareledger.operators.charges import OTHER
from fareledger.operators.codes import with_master_fields
from fareledger.operators.fees import ADMIN_CONCEPTS
from fareledger.operators.scale.joins import join_many_to_one
from fareledger.operators.schedule import CHARGE, FARE, TAX, with_client_schedule
from fareledger.sources.scratch import staged
from fareledger.sources.tables import Tables


def build_fee_charges(
    fees: DataFrame, tables: Tables, config: BillingConfig, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per fee charge: the base charges, the schedule entries and a single VAT.

    Each row has ``code``, ``kind``, ``rate`` and ``amount``. ``fees`` requires ``concept``,
    ``fee``, ``account`` and ``scope``, and is read twice. Zero-amount taxes are derived if
    ``auto_calculate`` is set on the concept or config; VAT on an admin fee is always derived.
    """
    df = with_schedule_entries(fees, tables, config)
    df = with_master_fields(
        df, "concept", tables.master_data, "CONCEPT", flag="auto_calculate"
    )
    base_charges = array(
        _base_charge_entry(FARE, col("fee")), _base_charge_entry(OTHER, money(0))
    )
    df = df.withColumn("charges", concat(base_charges, "scheduled"))

    auto_calculate = is_true("flag") | lit(config.auto_calculate)
    non_vat_charges = transform(
        "charges", lambda charge: _derive_tax(charge, auto_calculate, config)
    )
    vat = _derive_tax(col("open_vat"), auto_calculate | _is_admin_fee(), config)
    exploded_df = df.select(*keep_cols, inline_once(array_append(non_vat_charges, vat)))
    return exploded_df.select(*keep_cols, "code", "kind", "rate", "amount")


def with_schedule_entries(
    lines: DataFrame, tables: Tables, config: BillingConfig
) -> DataFrame:
    """Add ``open_vat`` (a zero-amount VAT entry) and ``scheduled`` (non-base, non-VAT entries).

    ``lines`` requires ``concept``, ``account`` and ``scope``, and is read twice.
    """
    # Hint a sort-merge join: the staged keys are small on disk and understate the schedules' size.
    schedules = _build_schedules(lines, tables, config).hint("merge")
    lines = lines.withColumn("terms", _schedule_key())
    joined_df = join_many_to_one(lines, schedules, "terms", "left")
    return joined_df.withColumns(
        {"scheduled": entries("scheduled"), "open_vat": _vat_entry(config)}
    )


def _build_schedules(
    fees: DataFrame, tables: Tables, config: BillingConfig
) -> DataFrame:
    """Return the non-base, non-VAT entries and the highest reduced VAT rate per ``terms`` key."""
    keys_df = staged(fees.select("concept", "account").distinct()).withColumn(
        "terms", _schedule_key()
    )
    keys_df = keys_df.withColumnRenamed("account", "_client")
    keys_df = with_account(keys_df, tables.client_accounts, "_client")
    extra_entries = F.filter(
        "schedule", lambda entry: ~entry.code.isin(FARE, OTHER, *config.vat_codes)
    )
    reduced_vat_entries = F.filter(
        "schedule", lambda entry: entry.code == config.international_fee_vat.code
    )
    return with_client_schedule(keys_df, tables.master_data, config).select(
        "terms",
        *alias_columns(
            scheduled=transform(
                extra_entries, lambda entry: entry.dropFields("origin")
            ),
            reduced_rate=array_max(reduced_vat_entries.rate),
        ),
    )


def _schedule_key() -> Column:
    """Build a string join key from account and concept; it sorts and compares faster than a struct."""
    account = concat(length("account"), lit(":"), "account")
    return concat(or_empty(account), lit("/"), "concept")


def _vat_entry(config: BillingConfig) -> Column:
    """Choose VAT by scope for admin fees; otherwise use the scheduled reduced rate or the full rate."""

    def make_vat_entry(vat: Vat, rate: Column | None = None) -> Column:
        rate = lit(vat.rate) if rate is None else rate
        return _make_entry(vat.code, TAX, FARE, rate, money(0))

    full_vat = config.domestic_fee_vat
    reduced_vat = config.international_fee_vat
    return (
        when(
            _is_admin_fee(),
            choose_by_scope(
                "scope", make_vat_entry(full_vat), make_vat_entry(reduced_vat)
            ),
        )
        .when(
            col("reduced_rate").isNotNull(),
            make_vat_entry(reduced_vat, col("reduced_rate")),
        )
        .otherwise(make_vat_entry(full_vat))
    )


def _derive_tax(charge: Column, enabled: Column, config: BillingConfig) -> Column:
    """If ``enabled``, compute a zero-amount tax from its first non-zero parent in ``charges``."""
    parents = F.filter(
        "charges",
        lambda c: (c.kind == CHARGE) & (c.code == charge.parent_code) & (c.amount != 0),
    )
    ranked = transform(
        parents, lambda c, index: make_struct(seq=c.seq, place=index, amount=c.amount)
    )
    tax_amount = round_money(
        percent_of(array_min(ranked).amount, charge.rate), config.decimals
    )
    is_derivable = (
        (charge.kind == TAX) & (or_zero(charge.amount) == 0) & (charge.rate != 0)
    )
    return charge.withField(
        "amount", coalesce(when(enabled & is_derivable, tax_amount), charge.amount)
    )


def _is_admin_fee() -> Column:
    return is_true(col("concept").isin(*ADMIN_CONCEPTS))


def _base_charge_entry(code: str, amount: Column) -> Column:
    return _make_entry(code, CHARGE, None, lit(0), amount)


def _make_entry(
    code: str, kind: str, parent_code: str | None, rate: Column, amount: Column
) -> Column:
    return make_struct(
        code=lit(code),
        kind=lit(kind),
        parent_code=lit(parent_code).cast("string"),
        seq=lit(0),
        rate=rate.cast(PERCENT_TYPE),
        amount=amount,
    )
