"""Jobs that validate invoice drafts and report violations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    sort_array,
    when,
)

from fareledger.config import DEFAULT_CONFIG, BillingConfig
from fareledger.functions.columns import alias_columns, make_struct
from fareledger.functions.lists import any_match, inline_once, array_of_non_nulls
from fareledger.operators import checks
from fareledger.operators.accounts import with_account
from fareledger.operators.drafts import (
    SUPPLIED_NUMBER_KEY,
    SERVICE_LINE,
    has_supplied_number,
    explode_draft_lines,
    line_sum,
)
from fareledger.operators.offices import with_numbering_office
from fareledger.sources.store import Store
from fareledger.sources.tables import Tables


def accept_or_reject(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    out_dir: str | None = None,
    further_checks: Sequence[checks.Check] = (),
) -> DataFrame:
    """Accept or reject each draft as a whole, listing every rule that it fails.

    Writes ``accepted_drafts``, ``rejected_drafts`` and their ``violations``. Pass custom rules as
    ``further_checks``; they are evaluated against each draft row.
    """
    tables = Tables(spark, data_dir)
    drafts = tables.invoice_requests
    rules = [
        checks.implant_check(),
        checks.seller_check(),
        checks.empty_draft_check(),
        checks.ticket_limit_check(config),
        checks.authorization_check(checks.has_unauthorized_line(), config),
        *further_checks,
    ]
    failed_rules = array_join(sort_array(checks.filter_errors("violations").rule), ",")
    validated = checks.with_status(with_numbering_office(drafts, tables.offices), rules)
    results = validated.select(*drafts.columns, failed_rules.alias("failed"))

    store = Store(spark, out_dir)
    store.commit(
        accepted_drafts=results.where("failed = ''"),
        rejected_drafts=results.where("failed != ''"),
        violations=validated.select("request_id", inline_once("violations")),
    )
    stored = store.snapshot("accepted_drafts").unionByName(
        store.snapshot("rejected_drafts")
    )
    return stored.select(
        "request_id", (col("failed") == "").alias("accepted"), "failed"
    )


def check_duplicate_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drafts whose supplied number was already used by a counter or an earlier draft."""
    tables = Tables(spark, data_dir)
    prenumbered = tables.invoice_requests.where(has_supplied_number())
    conflicts = checks.with_number_conflict(prenumbered, tables.offices).where(
        "clash is not null"
    )
    reason = col("clash").alias("reason")
    return conflicts.select(
        "request_id", *SUPPLIED_NUMBER_KEY, reason, "first_request_id"
    )


def check_line_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per draft, service lines with an unknown provider or a missing required parent."""
    tables = Tables(spark, data_dir)
    fields = ("kind", "concept", "provider", "parent_line")
    lines = explode_draft_lines(tables.invoice_requests, ["request_id"], *fields)
    lines = checks.with_line_error_flags(
        lines.where(col("kind") == SERVICE_LINE), tables.master_data
    )
    is_orphan = col("needs_parent") & col("parent_line").isNull()
    violations = array_of_non_nulls(
        when(
            col("unknown_provider"),
            make_struct(rule=lit("provider"), culprit="provider"),
        ),
        when(is_orphan, make_struct(rule=lit("parent"), culprit="concept")),
    )
    invalid_values = array_join(sort_array(collect_set("culprit")), ",")
    return (
        lines.select("request_id", inline(violations))
        .groupBy("request_id", "rule")
        .agg(*alias_columns(line_count=count("*"), detail=invalid_values))
    )


def check_vat(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return manual drafts that fail the VAT tolerance check and drafts that tax an exempt client."""
    tables = Tables(spark, data_dir)
    drafts = tables.invoice_requests.withColumns(
        {
            "stored_vat": line_sum("vat"),
            "computed_vat": checks.computed_vat(config),
            "charges_vat": any_match("line_items.vat", lambda vat: vat != 0),
        }
    )
    rules = [
        checks.vat_tolerance_check(config),
        checks.vat_exemption_check(col("charges_vat")),
    ]
    failed_rule = explode(checks.violations(rules).rule).alias("rule")
    return with_account(drafts, tables.client_accounts).select(
        "request_id", failed_rule, "stored_vat", "computed_vat"
    )


def check_required_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each client-required variable that is missing from a draft line."""
    tables = Tables(spark, data_dir)
    requirements = tables.client_accounts.where("size(required) > 0").select(
        "client", "required"
    )
    drafts = tables.invoice_requests.join(requirements, "client")
    lines = explode_draft_lines(drafts, ["request_id", "required"], "kind", "variables")
    missing_variable = explode(checks.missing_variables("kind")).alias("variable")
    return lines.select("request_id", "line_no", missing_variable, "kind")
