"""Tests for feeds and booking and item enrichment, with hand-computed results."""

from fareledger.plans.intake import enrichment, feeds, pending, routes
from tests.examples import (
    CARD,
    booking,
    master,
    office,
    queued,
    make_segment,
    service,
    ticket,
)
from tests.support import values


def test_segment_feed_fills_nulls_and_does_not_require_booking(spark, tables):
    flights = [
        make_segment(1, departs_on="2025-03-04T23:00", co2=7),
        make_segment(2, carrier=None),
    ]
    data_dir = tables(
        billing_queue=[queued(), queued()],
        flight_segments=[*flights, make_segment(3, 2)],
    )
    rows = values(
        feeds.segment_feed(spark, data_dir),
        "segment_id",
        "departs_on",
        "carrier",
        "co2",
    )
    assert rows == [(1, "2025/03/04", "A0", 7), (2, "", "", 0)]


def test_fee_feed_strips_airline_prefix_from_long_ticket_numbers(spark, tables):
    fees = [
        {"ticket_number": number}
        for number in ("1230000000001 ", "123000000001  ", None)
    ]
    data_dir = tables(
        bookings=[booking(n, fees=fees) for n in (1, 2)], billing_queue=[queued()]
    )
    rows = values(
        feeds.fee_feed(spark, data_dir), "fee_no", "ticket_number", "description"
    )
    assert rows == [(1, "0000000001", ""), (2, "123000000001", ""), (3, None, "")]


def test_payment_feed_masks_cards_and_drops_unknown_methods(spark, tables):
    raw_payments = [
        {"method": " tc ", "card": CARD},
        {"method": "TC"},
        {"method": "XX"},
    ]
    data_dir = tables(
        bookings=[booking()],
        billing_queue=[queued()],
        booking_payments=[
            {"payment_id": n, "booking_id": 1} | row
            for n, row in enumerate(raw_payments)
        ],
        master_data=[master("METHOD", "TC"), master("CARD", "KA")],
    )
    rows = values(
        feeds.payment_feed(spark, data_dir), "method", "card_known", "card_number"
    )
    assert rows == [("TC", False, ""), ("TC", True, "3333")]


def test_client_snapshot_prefers_code_over_tax_id_and_fills_blanks_from_account(
    spark, tables
):
    bookings = [
        booking(1, client=" c1 ", client_tax_id="C2", client_name=" "),
        booking(2, client="X", client_tax_id="c2", client_name=" Own "),
        booking(3, client=None),
    ]
    accounts = [
        {"client": "C1", "name": "One", "profile": {}},
        {"client": "C2", "name": "Two"},
    ]
    result = enrichment.client_snapshot(
        spark, tables(bookings=bookings, client_accounts=accounts)
    )
    assert values(
        result, "booking_id", "account", "matched_by", "client_name", "has_profile"
    ) == [
        (1, "C1", "code", "One", True),
        (2, "C2", "tax_id", " Own ", False),
        (3, None, "none", "", False),
    ]


def test_agent_attribution_uses_first_matching_rule(spark, tables):
    offices = [
        office("B1", fixed_agent="FIX", use_seller=True),
        office("B2", use_seller=True),
        office("I1", parent="B2"),
    ]
    cases = [
        {"branch": "B1"},
        {"branch": "B2"},
        {"issuing_desk": "Z"},
        {"issuing_desk": "I1"},
    ]
    data_dir = tables(
        offices=offices,
        bookings=[booking(n, agent="AG", **case) for n, case in enumerate(cases)],
        client_accounts=[{"client": "C1", "seller": "V9"}],
    )
    assert values(enrichment.agent_attribution(spark, data_dir)) == [
        (0, "FIX", "fixed", "V9"),
        (1, "V1", "branch", "V9"),
        (2, "V1", "foreign_desk", "V9"),
        (3, "AG", "booking", "V9"),
    ]


def test_implant_sets_header_dimensions_only_under_parent_branch(spark, tables):
    bookings = [
        booking(1, branch="B1", implant="I1", agent="AG"),
        booking(2, branch=" ", implant="I1", department="SALES"),
        booking(3, branch="B9", implant="I1"),
        booking(4, locator="LOC1"),
    ]
    offices = [office("B1", cost_center="CB"), office("I1", parent="B1", unit="U2")]
    data_dir = tables(
        offices=[office(unit="U0"), *offices],
        bookings=bookings,
        billing_queue=[queued(n) for n in range(1, 5)],
        master_data=[master("AGENT", "AG", sale_type=3)],
    )
    assert values(enrichment.header_dimensions(spark, data_dir)) == [
        ("LOC1", 1, "B1", "I1", True, "U2", 3, "CB"),
        ("LOC2", 2, "OFP", None, True, "U0", 1, "SALES"),
        ("LOC3", 3, "B9", None, False, "U0", 1, None),
    ]


def test_classification_prefers_item_scope_over_booking_scope(spark, tables):
    ancillary = {"airline": " a0", "ticket_type": "EMD"}
    data_dir = tables(
        bookings=[booking(scope=2)],
        tickets=[
            ticket(1, card1=CARD),
            ticket(2, **ancillary),
            ticket(3, scope=2, **ancillary),
        ],
        booked_services=[service(1, scope=0), service(2, scope=1, concept=" ")],
    )
    assert values(enrichment.item_classification(spark, data_dir)) == [
        ("air", 1, 2, "TKI", "TC", None),
        ("air", 2, 1, "TKN", "EFE", None),
        ("air", 3, 2, "TKI", "EFE", None),
        ("service", 1, 2, "HTL", None, "ABROAD"),
        ("service", 2, 1, "GEN", None, "GEN1"),
    ]


def test_lookup_prefers_primary_code_over_alternate_code(spark, tables):
    master_rows = [
        master("AIRLINE", "A0", alt_code="B0", domestic_doc="DOM"),
        master("AIRLINE", "B0", alt_code="002", off_gds=True),
        master("DOC_TYPE", "EMD"),
    ]
    tickets = [
        ticket(1, airline="a0 ", issuing_branch="77"),
        ticket(2, airline="B0", issuing_branch="I1"),
        ticket(3, airline="002", ticket_type="EMD"),
    ]
    offices = [office(alt_code="77"), office("I1", parent="OFP")]
    data_dir = tables(
        bookings=[booking()], tickets=tickets, master_data=master_rows, offices=offices
    )
    assert values(enrichment.ticket_document(spark, data_dir)) == [
        (1, "A0", "DOM", "BSP", "OFP"),
        (2, "B0", "ETK", "B0", None),
        (3, "B0", "EMD", "B0", None),
    ]


def test_service_with_car_and_hotel_stay_yields_two_quote_items(spark, tables):
    master_rows = [
        master("HOTEL", "H1", provider="P1"),
        master("PROVIDER", "P1", name="Beds"),
    ]
    data_dir = tables(
        bookings=[booking()],
        billing_queue=[queued()],
        booked_services=[
            service(car={"city": "A"}, stay={"hotel": "H1", "nights": 2}),
            service(2),
        ],
        master_data=[master("GDS", "1", enabled=True), *master_rows],
    )
    result = pending.pending_quote_items(spark, data_dir)
    assert values(
        result, "kind", "city", "nights", "tax_id", "provider", "provider_name"
    ) == [
        ("car", "A", None, "C1", "", ""),
        ("hotel", None, 2, "C1", "P1", "Beds"),
    ]


def test_uses_ticket_route_only_for_multi_ticket_bookings(spark, tables):
    data_dir = tables(
        bookings=[booking(1, route="aaa/BBB/ /CCC"), booking(2, route="AAA")],
        tickets=[
            ticket(1, route="XXX/YYY"),
            ticket(2, 2, route="XXX/YYY"),
            ticket(3, 2),
        ],
        flight_segments=[make_segment()],
    )
    assert values(routes.route_legs(spark, data_dir)) == [
        (1, 1, "AAA", "BBB", True),
        (1, 2, "BBB", "CCC", False),
        (2, 1, "XXX", "YYY", False),
    ]
