"""Operators for drafts: priced invoices submitted as one row with a nested array of lines.

Aggregates and predicates over the lines are evaluated per row and read only the fields they need.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    posexplode,
    transform,
    when,
)

from fareledger.config import BillingConfig
from fareledger.functions.columns import is_true, make_struct
from fareledger.functions.lists import (
    entries,
    find_last,
    array_length,
    select_struct_fields,
    array_of_non_nulls,
)
from fareledger.functions.money import sum_amounts, money
from fareledger.functions.text import first_non_blank, split_trimmed, default_if_blank
from fareledger.operators.codes import with_master_fields, with_office_fields

TICKET_LINE = "ticket"
ADMIN_FEE_LINE = "admin_fee"
SERVICE_LINE = "service"
LINE_KINDS = (TICKET_LINE, ADMIN_FEE_LINE, SERVICE_LINE)
DELIVERY_NOTE = "RM"

DRAFT_ORDER = ["requested_at", "request_id"]
SUPPLIED_NUMBER_KEY = ["source", "series", "doc_number"]


def line_sum(field: str) -> Column:
    """Sum a money field over the draft's lines."""
    return money(sum_amounts(f"line_items.{field}"))


def draft_total() -> Column:
    """Return the draft's total, including VAT."""
    return money(line_sum("amount") + line_sum("vat"))


def has_lines() -> Column:
    """Return whether the draft has at least one line."""
    return array_length("line_items.kind") > 0


def has_supplied_number() -> Column:
    """Return whether the draft supplies its own source, series and document number."""
    has_source, has_series, has_number = (
        col(name).isNotNull() for name in SUPPLIED_NUMBER_KEY
    )
    return has_source & has_series & has_number


def explode_draft_lines(
    drafts: DataFrame, keep_cols: Sequence[str], *fields: str
) -> DataFrame:
    """Return one row per line with its ``line_no`` and the given line fields (all by default)."""
    lines = select_struct_fields("line_items", *fields) if fields else col("line_items")
    exploded_df = drafts.select(*keep_cols, posexplode(lines).alias("place", "line"))
    return exploded_df.select(*keep_cols, (col("place") + 1).alias("line_no"), "line.*")


def last_concept(kind: str) -> Column:
    """Return the concept of the draft's last line of the given kind."""
    lines = select_struct_fields("line_items", "kind", "concept")
    return find_last(lines, lambda line: line.kind == kind).concept


def with_invoice_type(
    invoices: DataFrame,
    last_concepts: Sequence[Column],
    master: DataFrame,
    config: BillingConfig,
) -> DataFrame:
    """Set ``invoice_type`` from the first concept that defines one, falling back to the default.

    A concept cannot turn an invoice into a delivery note. If ``derive_invoice_type`` is disabled,
    the invoice keeps any type it already has.
    """
    default = lit(config.default_invoice_type)
    if not config.derive_invoice_type:
        if "invoice_type" in invoices.columns:
            default = default_if_blank("invoice_type", default)
        return invoices.withColumn("invoice_type", default)
    candidate_cols = [f"_type_{i}" for i in range(len(last_concepts))]
    for name, concept in zip(candidate_cols, last_concepts):
        invoices = with_master_fields(
            invoices, concept, master, "CONCEPT", **{name: "invoice_type"}
        )
    derived_type = first_non_blank(*candidate_cols)
    invoice_type = when(derived_type != DELIVERY_NOTE, derived_type).otherwise(default)
    return invoices.withColumn("invoice_type", invoice_type).drop(*candidate_cols)


def needs_attachment() -> Column:
    """Return whether the invoice is automatic and its account requires attachments."""
    return is_true(col("automatic") & col("profile.needs_attachment"))


def is_postable() -> Column:
    """Return whether the invoice should be posted to the ledger. Requires ``total``."""
    return ~is_true("skip_posting") & (col("total") != 0)


def with_follow_up_actions(
    invoices: DataFrame, offices: DataFrame, master: DataFrame, config: BillingConfig
) -> DataFrame:
    """Explode invoices into one row per ``action`` for downstream systems. Requires ``total``."""
    df = with_office_fields(invoices, "branch", offices, _branch_source="source")
    source = coalesce("source", "_branch_source")
    df = with_master_fields(df, source, master, "SOURCE", _online="enabled")
    should_print = when(col("automatic"), config.print_automatic).otherwise(
        config.print_manual
    )
    is_electronic = (
        lit(config.e_invoicing) & col("_online") & ~is_true("skip_e_invoice")
    )
    actions = array_of_non_nulls(
        when(is_electronic & ~is_true("contingency"), "e_invoice"),
        when(col("contingency"), "contingency"),
        when(should_print & ~is_true("imported"), "print"),
        when(is_postable(), "posting"),
    )
    return df.withColumn("action", explode(actions)).drop("_branch_source", "_online")


def explode_draft_links(drafts: DataFrame) -> DataFrame:
    """Return ``(request_id, link, target)`` for each re-billed invoice and billed quote of a draft."""

    def parse_links(link_type: str, targets_col: str) -> Column:
        targets = array_distinct(entries(split_trimmed(targets_col, ",")))
        return transform(
            targets, lambda target: make_struct(link=lit(link_type), target=target)
        )

    all_links = concat(parse_links("rebill", "rebills"), parse_links("quote", "quotes"))
    return drafts.select("request_id", inline(all_links))
