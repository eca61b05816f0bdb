"""Billing rule tests with hand-computed results, validating both the jobs and their SQL."""

from datetime import date

import pytest

from fareledger.plans.intake import feeds, pending, routes, variables
from fareledger.plans.invoicing import records
from fareledger.plans.pricing import charges, exchange, payments, rule_fees
from fareledger.plans.reporting import audits, travel
from tests.examples import (
    booking,
    make_draft,
    entry,
    master,
    queued,
    make_billable_tables,
    rule,
    make_segment,
    service,
    ticket,
)
from tests.support import values


def make_charge(charge_id, kind, amount, **fields):
    ids = {"charge_id": charge_id, "booking_id": 1, "ticket_id": 1}
    return ids | {"kind": kind, "amount": amount} | fields


def variable(code, prefix="RM", marker=None, formula=None, **spec):
    spec = {"gds": 0, "prefix": prefix, "marker": marker, "length_type": 1} | spec
    return master("VARIABLE", code, var_type=1, formula=formula, specs=[spec])


def test_discounts_and_withholdings_are_negated(spark, tables):
    charge_rows = [make_charge(n, str(n), 10) for n in (1, 2, 3, 4, 5)]
    result = feeds.charge_feed(
        spark, tables(**make_billable_tables(1), booking_charges=charge_rows)
    )
    expected = [(None, 10), ("C", 10), ("D", -10), ("I", 10), ("R", -10)]
    assert values(result, "kind", "amount") == expected


def test_subtracts_surcharges_from_other_charges_unless_any_is_negative(spark, tables):
    tickets = [
        ticket(n, other=50, fuel=fuel, airport_tax=10) for n, fuel in ((1, 20), (2, -1))
    ]
    result = pending.pending_items(
        spark, tables(**make_billable_tables(1, tickets=tickets))
    )
    assert values(result, "item_id", "other") == [(1, 20), (2, 50)]


def test_surcharge_is_prorated_by_fare_cash_credit_split(spark, tables):
    data_dir = tables(
        tickets=[ticket(fare=200, fare_cash=50, fare_credit=150, airport_tax=40)]
    )
    result = charges.default_charges(spark, data_dir).where("code = 'TUA'")
    assert values(result, "cash", "credit") == [(10, 30)]


def test_derived_tax_rounds_cash_and_credit_separately(spark, tables):
    fare = make_charge(1, "1", 1, code="TAR", cash=0.5, credit=0.5)
    data_dir = tables(
        booking_charges=[fare, make_charge(2, "3", 0, parent_code="TAR", rate=19)]
    )
    assert values(charges.derive_taxes(spark, data_dir))[1] == (2, True, 0.19, 0.1, 0.1)


def test_rebalance_applies_difference_to_first_payment(spark, tables):
    payment_rows = [
        {"payment_id": n, "ticket_id": 1, "amount": amount}
        for n, amount in ((1, 60), (2, 40))
    ]
    data_dir = tables(
        booking_charges=[make_charge(1, "1", 119)], booking_payments=payment_rows
    )
    assert values(payments.payment_rebalance(spark, data_dir)) == [
        (1, 19, 79),
        (2, 0, 40),
    ]


def test_payment_defaults_to_fare_when_payment_slots_are_empty(spark, tables):
    result = payments.item_payments(spark, tables(tickets=[ticket(vat=19)]))
    assert values(result, "origin", "method", "amount") == [("fare", "EFE", 100)]


def test_fiscal_category_overrides_charges_but_keeps_taxes_on_client_price(
    spark, tables
):
    price = {"concept": "HTL", "amount": 50, "inactive": False}
    vat = entry("IVA", "I", parent_code="TAR", rate=19)
    data_dir = tables(
        bookings=[booking()],
        booked_services=[service()],
        client_accounts=[{"client": "C1", "company_type": "CORP", "prices": [price]}],
        master_data=[
            master("CONCEPT", "HTL", concept_type="LAND", schedule=[entry("TAR"), vat]),
            master("FISCAL", "CORP/LAND", schedule=[entry("STP", amount=1)]),
        ],
    )
    result = charges.charge_schedule(spark, data_dir)
    assert values(result, "code", "amount") == [("IVA", 9.5), ("STP", 1)]


def test_rule_with_null_concept_never_matches(spark, tables):
    rules = [
        rule(1, item_concept=None),
        rule(2),
        rule(3, client="C1"),
        rule(4, client="C2"),
    ]
    result = rule_fees.ticket_rule_match(
        spark, tables(**make_billable_tables(1), fee_rules=rules)
    )
    assert values(result, "line_id") == [(2,), (3,)]


def test_fx_conversion_uses_latest_rate_as_of_booking_date(spark, tables):
    rate_history = [
        ("2025-01-10", 4),
        ("2025-01-10", 5),
        ("2025-01-12", None),
        ("2025-01-20", 6),
    ]
    booking_dates = ["2025-01-09", "2025-01-19T23:59", "2031-01-01"]
    rates = [{"valid_from": day, "rate": rate} for day, rate in rate_history]
    data_dir = tables(
        bookings=[booking(n, booked_at=day) for n, day in enumerate(booking_dates)],
        tickets=[ticket(n, n, currency="USD") for n in range(3)],
        master_data=[master("CURRENCY", "USD", rates=rates)],
    )
    assert values(
        exchange.fx_conversion(spark, data_dir), "rate_date", "local_fare"
    ) == [
        (None, None),
        (date(2025, 1, 10), 500),
        (date(2025, 1, 20), 600),
    ]


def test_extracts_variables_from_last_matching_line_of_full_record(spark, tables):
    # The record is synthetic, including the embedded line feed.
    lines = [
        "RM CC-111",
        "RM *.[a+b",
        *["RM other"] * 50_000,
        "RM CC-98\n765",
        "XX CC-0",
    ]
    data_dir = tables(
        bookings=[booking(raw_record="\r\n".join(lines))],
        billing_queue=[queued()],
        master_data=[
            variable("CENTER", marker="CC-", length_type=0, start_at=1, width=3),
            variable("ODD", marker="*.["),
            variable("ELSEWHERE", marker="CC-", gds=2),
            variable("BOTH", formula="Z!VAR_CENTER!&/+Z!VAR_ODD!Z!VAR_ELSEWHERE!"),
        ],
    )
    assert values(
        variables.booking_variables(spark, data_dir), "variable", "content"
    ) == [
        ("BOTH", "987/abZ!VAR_ELSEWHERE!"),
        ("CENTER", "987"),
        ("ODD", "a+b"),
    ]


@pytest.mark.parametrize("count", [200, 2_000])
def test_carrier_path_counts_all_segments_when_truncated(spark, tables, count):
    flights = [make_segment(n, seq=-n, carrier=str(n % 10)) for n in range(count)]
    table_rows = make_billable_tables(
        1, bookings=[booking(route="AAA/BBB/AAA/BBB")], flight_segments=flights
    )
    result = routes.carrier_path(spark, tables(**table_rows))
    assert values(result, "matched", "carriers") == [
        (count, "/".join("9876543210" * 3)[:47])
    ]


def test_trip_ending_at_origin_is_round_trip(spark, tables):
    flights = [make_segment(2, origin="BBB", destination="AAA"), make_segment(1)]
    result = routes.trip_profile(
        spark, tables(bookings=[booking()], flight_segments=flights)
    )
    assert values(result, "route", "trip_type") == [("AAA-BBB-AAA", "RT")]


def test_fee_lines_follow_all_tickets_and_reference_parent_line(spark, tables):
    fees = [{"ticket_number": f"{n:010}", "concept": "FSV"} for n in (2, 1)]
    table_rows = make_billable_tables(
        1, bookings=[booking(fees=fees)], tickets=[ticket(2), ticket(1)]
    )
    result = records.line_order(
        spark, tables(**table_rows, master_data=[master("CONCEPT", "FSV")])
    )
    expected = [(1, 0, None), (2, 0, None), (3, 2, 1), (4, 1, 2)]
    assert values(result, "line_no", "fee_no", "parent_line") == expected


def test_reports_gaps_only_between_used_document_numbers(spark, tables):
    doc_numbers = enumerate([3, 4, 4, 8], start=1)
    drafts = [
        make_draft(n, source="FM", series="A", doc_number=number)
        for n, number in doc_numbers
    ]
    result = audits.number_gap_audit(spark, tables(invoice_requests=drafts))
    assert values(result) == [("FM", "A", 5, 7, 3)]


def test_excludes_routes_below_min_share(spark, tables):
    raw_routes = ["AAA/BBB", " aaa/ /bbb", "AAA/CCC", "AAA/DDD", "AAA", None]
    data_dir = tables(
        bookings=[booking(n, route=route) for n, route in enumerate(raw_routes)]
    )
    assert values(travel.frequent_routes(spark, data_dir, min_share=0.5)) == [
        ("AAA/BBB", 2)
    ]
