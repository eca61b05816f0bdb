"""Client account lookups and billing terms.

The accounts table grows with the business, so it is never broadcast in full. A large client or a
blank code would skew a shuffle join, so only the accounts for those hot keys are broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, min_by, posexplode, when

from fareledger.functions.columns import ColumnOrName, col, alias_columns
from fareledger.functions.lists import find_first
from fareledger.functions.money import WIDE_MONEY_TYPE, or_zero
from fareledger.functions.text import normalize_code, or_empty, default_if_blank
from fareledger.operators.scale.hot_keys import find_hot_keys, skew_left_join
from fareledger.operators.scale.joins import prevent_broadcast_if_large

_CONTACT_FIELDS = ("address", "city", "phone", "email")
_PREFIXED_COLUMN_NAMES = {
    name: f"account_{name}" for name in ("name", "seller", *_CONTACT_FIELDS)
}


def with_account(
    df: DataFrame, accounts: DataFrame, code: ColumnOrName = "client"
) -> DataFrame:
    """Left-join accounts on an exact code match; ``account`` is null for unmatched rows.

    Account columns that also exist on bookings are prefixed with ``account_``.
    """
    return _join_accounts(
        df,
        col(code),
        _prefix_account_columns(accounts),
        find_hot_keys(df, col(code), accounts),
    )


def with_matched_account(bookings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join each booking to its account by client code, falling back to the tax id."""
    client = normalize_code("client")
    tax_id = normalize_code("client_tax_id")
    hot_keys = find_hot_keys(bookings, explode(array(client, tax_id)), accounts)
    joined_by_code = _join_accounts(
        bookings, client, accounts.select(*alias_columns(account="client")), hot_keys
    )
    joined_by_code = joined_by_code.withColumnRenamed("account", "_named")
    matched = _join_accounts(
        joined_by_code,
        coalesce("_named", tax_id),
        _prefix_account_columns(accounts),
        hot_keys,
    )
    matched_by = (
        when(F.col("_named").isNotNull(), "code")
        .when(F.col("account").isNotNull(), "tax_id")
        .otherwise("none")
    )
    return matched.withColumn("matched_by", matched_by).drop("_named")


def with_client_snapshot(invoices: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add a snapshot of the current name and contact fields of each invoice's ``account``."""
    snapshot = accounts.select(
        *alias_columns(account="client", client_name="name"), *_CONTACT_FIELDS
    )
    join_key = F.col("_client")
    df = invoices.withColumnRenamed("account", "_client")
    df = _join_accounts(df, join_key, snapshot, find_hot_keys(df, join_key, accounts))
    return df.drop("account").withColumnRenamed("_client", "account")


def contact_details() -> dict[str, Column]:
    """Return a booking's contact columns, filling blanks from its account."""
    fallbacks = {
        "client_name": "account_name",
        **{name: _PREFIXED_COLUMN_NAMES[name] for name in _CONTACT_FIELDS},
    }
    return {
        name: or_empty(default_if_blank(name, fallback))
        for name, fallback in fallbacks.items()
    }


def opted_out() -> Column:
    """Return whether the account has opted out of automatic ticket invoicing.

    An account with a profile counts as opted out unless ``opt_out`` is explicitly false.
    """
    return F.col("profile").isNotNull() & ~F.col("profile.opt_out").eqNullSafe(False)


def client_price(concept: ColumnOrName) -> Column:
    """Return the account's first active, non-zero price for a billing concept."""
    return find_first(
        "prices", lambda p: (p.concept == col(concept)) & (p.amount != 0) & ~p.inactive
    ).amount


def credit_room(balance: ColumnOrName = "profile.balance") -> Column:
    """Return the account's available credit, or null if no credit limit is enforced."""
    available_credit = F.col("profile.credit_limit") - or_zero(balance)
    return when(F.col("profile.credit_check"), available_credit).cast(WIDE_MONEY_TYPE)


def contract_budgets(accounts: DataFrame) -> DataFrame:
    """Return ``(account, contract, budget)``, keeping the first entry for duplicate contracts."""
    exploded = accounts.select(
        "client", posexplode("contracts").alias("place", "entry")
    )
    by_contract = exploded.groupBy(
        *alias_columns(account="client", contract="entry.code")
    )
    return by_contract.agg(or_zero(min_by("entry.remaining", "place")).alias("budget"))


def _prefix_account_columns(accounts: DataFrame) -> DataFrame:
    return accounts.withColumnsRenamed({"client": "account", **_PREFIXED_COLUMN_NAMES})


def _join_accounts(
    df: DataFrame, join_key: Column, accounts: DataFrame, hot_keys: list
) -> DataFrame:
    if hot_keys:
        return skew_left_join(df, join_key, accounts, "account", hot_keys)
    return df.join(
        prevent_broadcast_if_large(accounts), join_key == F.col("account"), "left"
    )
