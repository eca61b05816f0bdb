"""Tests for audits, record linkage and travel reports, with hand-computed results."""

from fareledger.plans.invoicing.records import invoice_summary
from fareledger.plans.reporting import audits, finance, travel
from tests.examples import (
    booking,
    make_draft,
    master,
    queued,
    make_segment,
    service,
    ticket,
)
from tests.support import values


def test_duplicate_audit_keeps_billed_ticket(spark, tables):
    tickets = [
        ticket(1, ticket_number="N1", fare=30),
        ticket(2, 2, ticket_number=" N1", used=True),
        ticket(3, ticket_number="N1", fare=None),
        ticket(4, ticket_number="N2"),
        ticket(5, ticket_number="N2", voided=True),
    ]
    result = audits.duplicate_ticket_audit(spark, tables(tickets=tickets))
    assert values(result) == [("N1", 3, 2, 2, 2, 30)]


def test_adjacent_stays_do_not_overlap(spark, tables):
    # The traveller names are synthetic.
    def make_stay(service_id, check_in_day, check_out_day, last_name="Doe"):
        dates = {
            "check_in": f"2025-05-0{check_in_day}",
            "check_out": f"2025-05-0{check_out_day}",
        }
        return service(service_id, first_name="Sam", last_name=last_name, stay=dates)

    stays = [
        make_stay(1, 1, 3),
        make_stay(2, 3, 5),
        make_stay(3, 2, 4, "\tDOE "),
        make_stay(4, 1, 5, "Roe"),
    ]
    result = audits.overlapping_stays(
        spark, tables(bookings=[booking()], booked_services=stays)
    )
    assert values(result) == [(1, "C1", 1, 3), (2, "C1", 1, 3), (3, "C1", 2, 1)]


def test_backlog_age_uses_earliest_enqueue_time(spark, tables):
    data_dir = tables(
        bookings=[booking(1), booking(2), booking(3, branch=" ")],
        billing_queue=[
            queued(1, "2025-06-24"),
            queued(2, "2025-06-23"),
            queued(2, "2025-06-30"),
        ],
        tickets=[
            ticket(1),
            ticket(2, 2),
            ticket(3, 3),
            ticket(4, fare=None),
            ticket(5, used=True),
        ],
    )
    assert values(finance.queue_backlog_aging(spark, data_dir)) == [
        ("OFP", "LOC", "month", 1, 1, 100),
        ("OFP", "LOC", "not_queued", 1, 1, 100),
        ("OFP", "LOC", "week", 1, 2, 100),
    ]


def test_emissions_are_counted_per_traveller_per_segment(spark, tables):
    data_dir = tables(
        bookings=[
            booking(1, department="HR", cost_center="X"),
            booking(2, client="c1"),
        ],
        tickets=[ticket(1), ticket(2), ticket(3, voided=True), ticket(4, 2)],
        flight_segments=[
            make_segment(1, co2=15),
            make_segment(2),
            make_segment(3, 2, co2=10),
        ],
    )
    assert values(travel.cost_center_emissions(spark, data_dir)) == [
        ("C1", "", 1, 1, 10, 0.25),
        ("C1", "HR", 2, 4, 30, 0.75),
    ]


def test_top_routes_combine_both_directions_and_break_ties_by_code(spark, tables):
    legs = [("Z", "Y", "B0"), ("Y", "Z", "A0")]
    legs += [("A", "D", "A0"), ("A", "C", "A0"), ("B", "A", None)]
    flights = [
        make_segment(n, origin=src, destination=dst, carrier=carrier)
        for n, (src, dst, carrier) in enumerate(legs)
    ]
    data_dir = tables(bookings=[booking()], tickets=[ticket()], flight_segments=flights)
    assert values(travel.top_client_routes(spark, data_dir)) == [
        ("C1", 1, "Y", "Z", 2, "A0"),
        ("C1", 2, "A", "B", 1, None),
        ("C1", 3, "A", "C", 1, "A0"),
    ]


def test_summary_has_one_row_per_receipt_and_keeps_invoices_without_receipts(
    spark, tables
):
    receipts = [{"receipt": "R1", "method": "EFE", "kind": 1}, {"receipt": "R2"}]
    drafts = [
        make_draft(1, source="F1", series="A", doc_number=42, receipts=receipts),
        make_draft(2),
    ]
    data_dir = tables(
        invoice_requests=drafts, master_data=[master("METHOD", "EFE", name="Cash")]
    )
    summary_df = invoice_summary(spark, data_dir)
    assert values(summary_df, "receipt_no", "label", "method_name", "receipt_kind") == [
        (0, "D2", None, None),
        (1, "F1-A00000042-1", "Cash", "tickets"),
        (2, "F1-A00000042-1", None, "other"),
    ]
    assert values(summary_df.where("message like '%R1%'"), "receipt_no") == [(1,), (2,)]
