"""Invoice validation checks. An error rejects the whole invoice without affecting other invoices."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    concat,
    format_string,
    get,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from fareledger.config import BillingConfig
from fareledger.functions.cards import CARD
from fareledger.functions.columns import ColumnOrName, col, is_true, make_struct
from fareledger.functions.lists import (
    any_match,
    entries,
    array_length,
    select_struct_fields,
    array_of_non_nulls,
)
from fareledger.functions.money import sum_amounts, percent_of, round_money
from fareledger.functions.text import is_blank
from fareledger.operators.codes import with_master_fields
from fareledger.operators.drafts import (
    SUPPLIED_NUMBER_KEY,
    DRAFT_ORDER,
    TICKET_LINE,
    has_lines,
)
from fareledger.operators.duplicates import with_counted_to
from fareledger.operators.offices import days_to_expiry
from fareledger.operators.scale.joins import join_many_to_one

ERROR, WARNING = "error", "warning"
ISSUED = "issued"


@dataclass(frozen=True)
class Check:
    """A named validation rule. ``fails`` and ``detail`` are evaluated on each invoice row."""

    rule: str
    fails: Column
    detail: Column
    severity: str = ERROR


def violations(checks: Sequence[Check]) -> Column:
    """Return the failed checks as an array of ``(rule, severity, detail)``, in input order."""
    return array_of_non_nulls(
        *[
            when(
                c.fails,
                make_struct(
                    rule=lit(c.rule), severity=lit(c.severity), detail=c.detail
                ),
            )
            for c in checks
        ]
    )


def filter_errors(violations_col: ColumnOrName) -> Column:
    """Return the error-level violations, which reject the invoice."""
    return F.filter(violations_col, lambda violation: violation.severity == ERROR)


def with_status(invoices: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Append failed checks to ``violations``; set ``status`` to the first error's rule or 'issued'."""
    all_violations = violations(checks)
    if "violations" in invoices.columns:
        all_violations = concat("violations", all_violations)
    status = coalesce(get(filter_errors("violations"), 0).rule, lit(ISSUED))
    return invoices.withColumn("violations", all_violations).withColumn(
        "status", status
    )


def is_issued() -> Column:
    """Return whether the invoice has no errors from the checks applied so far."""
    return F.col("status") == ISSUED


def office_check() -> Check:
    """Check that the branch exists and the implant belongs to it. Requires the numbering office."""
    detail = when(F.col("branch_known"), implant_check().detail).otherwise(
        format_string("branch %s is unknown", "branch")
    )
    return Check("office", ~F.col("branch_known") | F.col("stray_implant"), detail)


def implant_check() -> Check:
    """Check that the implant belongs to the branch. Requires the numbering office."""
    detail = format_string("implant %s is not under branch %s", "implant", "branch")
    return Check("implant", F.col("stray_implant"), detail)


def seller_check() -> Check:
    """Check that the invoice has a seller."""
    return Check("seller", is_blank("seller"), lit("the seller is missing"))


def empty_draft_check() -> Check:
    """Check that the draft has at least one line."""
    return Check("empty", ~has_lines(), lit("the invoice has no lines"))


def provider_check(unknown_provider_col: str = "unknown_provider") -> Check:
    """Check that no line references an unknown provider, as reported in ``unknown_provider_col``."""
    detail = format_string("provider %s is unknown", unknown_provider_col)
    return Check("provider", F.col(unknown_provider_col).isNotNull(), detail)


def parent_check() -> Check:
    """Check that every add-on service has a parent. Requires the ``lacks_parent`` column."""
    detail = lit("an add-on service has nothing to attach to")
    return Check("parent", F.col("lacks_parent"), detail)


def variables_check() -> Check:
    """Check that lines have the client's mandatory variables. Requires ``missing_variable``."""
    detail = format_string("the client requires variable %s", "missing_variable")
    return Check("variables", F.col("missing_variable").isNotNull(), detail)


def expiry_check(config: BillingConfig) -> Check:
    """Check that the row's ``resolution`` has not expired, if its expiry is enforced."""
    expired = F.col("resolution.enforce") & (days_to_expiry(config) < 0)
    detail = format_string("resolution %s has expired", "resolution.code")
    return Check("expired", expired, detail)


def expiry_warning(config: BillingConfig) -> Check:
    """Warn when the row's ``resolution`` is close to expiry, if its alert is enabled."""
    days_left = days_to_expiry(config)
    alert_days = F.col("resolution.alert_days")
    expires_soon = (
        F.col("resolution.alert") & (alert_days > 0) & (days_left <= alert_days)
    )
    detail = format_string(
        "resolution %s has %d days left", "resolution.code", days_left
    )
    return Check("expiring", expires_soon, detail, WARNING)


def ticket_limit_check(config: BillingConfig) -> Check:
    """Check that a manual draft has at most ``manual_ticket_cap`` tickets with a route."""
    lines = select_struct_fields("line_items", "kind", "route")
    count = array_length(
        F.filter(lines, lambda x: (x.kind == TICKET_LINE) & ~is_blank(x.route))
    )
    exceeds_limit = ~F.col("automatic") & (count > lit(config.manual_ticket_cap))
    return Check(
        "ticket_cap",
        exceeds_limit,
        format_string("%d tickets on a manual invoice", count),
    )


def lacks_authorization(kind: Column, method: Column, auth_code: Column) -> Column:
    """Return whether a ticket was paid by card without an authorization code."""
    return (kind == TICKET_LINE) & (method == CARD) & is_blank(auth_code)


def has_unauthorized_line() -> Column:
    """Return whether any ticket line in the draft is missing its card authorization code."""
    lines = select_struct_fields("line_items", "kind", "method", "auth_code")
    return any_match(
        lines, lambda x: lacks_authorization(x.kind, x.method, x.auth_code)
    )


def authorization_check(unauthorized: Column, config: BillingConfig) -> Check:
    """Check that card payments for tickets are authorized, if the config requires it."""
    fails = lit(config.require_card_authorization) & unauthorized
    return Check(
        "card_auth", fails, lit("a ticket's card payment has no authorization code")
    )


def computed_vat(config: BillingConfig) -> Column:
    """Return the expected VAT for the draft's lines, rounded once after summing."""
    lines = select_struct_fields("line_items", "amount", "vat_rate")
    unrounded_vat = transform(
        lines, lambda line: percent_of(line.amount, line.vat_rate)
    )
    return round_money(sum_amounts(unrounded_vat, "decimal(37,10)"), config.decimals)


def vat_tolerance_check(config: BillingConfig) -> Check:
    """Check that a manual invoice's ``stored_vat`` is within tolerance of ``computed_vat``."""
    difference = F.abs(F.col("stored_vat") - F.col("computed_vat"))
    out_of_tolerance = ~F.col("automatic") & (difference >= lit(config.vat_tolerance))
    return Check(
        "tolerance", out_of_tolerance, format_string("the VAT is off by %s", difference)
    )


def vat_exemption_check(charges_vat: Column) -> Check:
    """Check that a VAT-exempt client is not charged VAT. Imported invoices are skipped."""
    fails = ~is_true("imported") & F.col("profile.vat_exempt") & charges_vat
    return Check("exempt", fails, lit("VAT is charged to an exempt client"))


def with_line_error_flags(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Add the ``unknown_provider`` (set but not in master data) and ``needs_parent`` flags."""
    df = with_master_fields(lines, "provider", master, "PROVIDER", _provider="code")
    df = with_master_fields(
        df, "concept", master, "CONCEPT", needs_parent="needs_parent"
    )
    return df.withColumns(
        {
            "unknown_provider": ~is_blank("provider") & F.col("_provider").isNull(),
            "needs_parent": is_true("needs_parent"),
        }
    ).drop("_provider")


def missing_variables(kind: ColumnOrName) -> Column:
    """Return the account's ``required`` variable names that a line of this kind leaves blank."""
    required = F.filter(
        entries("required"), lambda r: (r.kind == col(kind)) & r["name"].isNotNull()
    )
    provided = F.filter(
        entries("variables"), lambda variable: ~is_blank(variable.content)
    )
    return array_except(required["name"], provided["name"])


def with_number_conflict(drafts: DataFrame, offices: DataFrame) -> DataFrame:
    """Add ``clash`` and ``first_request_id`` to drafts that supply their own number.

    ``first_request_id`` is the earliest draft with that number. ``clash`` is 'issued' if an
    office's counter has already reached it, 'repeated' if an earlier draft uses it, otherwise null.
    """
    earliest = min_by("request_id", struct(*DRAFT_ORDER)).alias("first_request_id")
    df = join_many_to_one(
        drafts, drafts.groupBy(*SUPPLIED_NUMBER_KEY).agg(earliest), SUPPLIED_NUMBER_KEY
    )
    conflict = when(F.col("doc_number") <= F.col("counted_to"), "issued").when(
        F.col("request_id") != F.col("first_request_id"), "repeated"
    )
    return with_counted_to(df, offices).withColumn("clash", conflict).drop("counted_to")
