"""Check column pruning, predicate pushdown and that the largest table is shuffled only once."""

import re

import pytest

from fareledger.catalog import jobs


@pytest.fixture
def plan(crowded, small_data, capsys):
    def get_plan(job_name):
        jobs()[job_name](crowded, small_data).explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    ("name", "fields"),
    [
        ("vat_return", {"amount", "vat_rate", "vat"}),
        ("check_vat", {"amount", "vat_rate", "vat"}),
        ("office_sales_rollup", {"kind", "amount", "vat"}),
        ("check_line_references", {"kind", "concept", "provider", "parent_line"}),
        ("check_required_variables", {"kind", "variables", "name", "content"}),
        ("billing_log", {"kind"}),
    ],
)
def test_unused_nested_fields_of_draft_lines_are_pruned(plan, name, fields):
    (read_schema,) = re.findall(r"ReadSchema:.*line_items:(.*)", plan(name))
    assert set(re.findall(r"(\w+):", read_schema)) == fields


@pytest.mark.parametrize("name", ["pending_items", "air_items", "invoice_totals"])
def test_filters_are_pushed_down_and_large_columns_are_pruned(plan, name):
    plan_text = plan(name)
    pushed_filters = " ".join(re.findall("PushedFilters:.*", plan_text))
    assert "Not(EqualTo(used,true)), Not(EqualTo(voided,true))" in pushed_filters
    read_schemas = " ".join(re.findall("ReadSchema:.*", plan_text))
    assert [
        column
        for column in ("raw_record", "alerts", "variables", "card2")
        if column in read_schemas
    ] == []


@pytest.mark.parametrize("name", ["air_items", "ticket_eligibility", "rule_fee_tender"])
def test_tickets_are_shuffled_once(plan, name):
    assert len(re.findall(r"\d\) Exchange\nInput.*ticket_id", plan(name))) == 1
