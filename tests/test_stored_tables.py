"""Tests for the tables persisted by the smaller jobs and for idempotent reruns."""

import pytest
from pyspark.sql.functions import col, lit

from fareledger.operators.checks import WARNING, Check
from fareledger.plans.intake.pending import booking_quarantine
from fareledger.plans.invoicing import aftermath, limits, records, validation
from fareledger.plans.pricing import fees
from fareledger.sources.store import Store
from tests.examples import (
    CARD,
    booking,
    make_draft,
    master,
    queued,
    make_billable_tables,
    rule,
    service,
    ticket,
)
from tests.support import values


@pytest.mark.parametrize(
    ("job", "row_counts"),
    [
        (records.invoice_headers, {"invoice_headers": 1}),
        (records.ticket_lines, {"ticket_lines": 1}),
        (records.ticket_segments, {"ticket_segments": 1}),
        (records.service_lines, {"service_lines": 2, "service_providers": 1}),
        (fees.admin_fees, {"admin_fee_lines": 1}),
        (aftermath.document_outbox, {"outbox": 1}),
        (aftermath.log_and_dequeue, {"log": 1}),
    ],
)
def test_rerun_is_idempotent(spark, tables, out_dir, job, row_counts):
    data_dir = tables(
        **make_billable_tables(1),
        booked_services=[service(1, provider="P1"), service(2)],
        invoice_requests=[make_draft()],
        master_data=[master("GDS", "1", enabled=True)],
    )
    for _ in range(2):
        job(spark, data_dir, out_dir=out_dir)
    store = Store(spark, out_dir)
    assert {table: store.read(table).count() for table in row_counts} == row_counts


def test_persists_violations_from_builtin_and_custom_checks(spark, tables, out_dir):
    data_dir = tables(
        invoice_requests=[make_draft(1), make_draft(2, seller=None, line_items=[])]
    )
    agent_check = Check(
        "agent", col("agent").isNull(), lit("no agent is named"), WARNING
    )
    result = validation.accept_or_reject(
        spark, data_dir, out_dir=out_dir, further_checks=[agent_check]
    )

    store = Store(spark, out_dir)
    assert values(result) == [(1, True, ""), (2, False, "empty,seller")]
    assert values(store.snapshot("rejected_drafts"), "doc_ref") == [("D2",)]
    assert values(store.snapshot("violations"), "request_id", "rule", "severity") == [
        (1, "agent", "warning"),
        (2, "agent", "warning"),
        (2, "empty", "error"),
        (2, "seller", "error"),
    ]


def test_rejected_draft_does_not_consume_budget_or_credit(spark, tables, out_dir):
    account = {
        "client": "C1",
        "profile": {"balance": 5},
        "contracts": [
            {"code": "K1", "remaining": 100},
            {"code": "K1", "remaining": 999},
        ],
    }
    drafts = [
        make_draft(n, amount, contract="K1")
        for n, amount in enumerate([60, 70, 30], start=1)
    ]
    data_dir = tables(client_accounts=[account], invoice_requests=drafts)

    result = limits.credit_and_budget_gate(spark, data_dir, out_dir)
    store = Store(spark, out_dir)
    assert values(result, "total", "status") == [
        (30, "accepted"),
        (60, "accepted"),
        (70, "budget"),
    ]
    assert values(store.snapshot("balances")) == [("C1", 95)]
    assert values(store.snapshot("budgets")) == [("C1", "K1", 10)]


def test_splits_items_into_clean_and_quarantined(spark, tables, out_dir):
    data_dir = tables(
        bookings=[booking()],
        tickets=[ticket(1), ticket(2, 9, fare=-1, used=None)],
        booked_services=[service(1, currency="loc")],
        master_data=[master("CURRENCY", "LOC")],
    )
    assert values(booking_quarantine(spark, data_dir, out_dir)) == [
        ("air", 2, 9, "booking,fare,flags,split"),
        ("service", 1, 1, "currency"),
    ]
    store = Store(spark, out_dir)
    assert values(store.snapshot("clean_tickets"), "ticket_id") == [(1,)]
    assert store.snapshot("clean_services").count() == 0


def test_quote_merge_preserves_state_of_quotes_absent_from_later_drafts(
    spark, tables, out_dir
):
    bookings = [booking(n, quotation={"code": f"Q{n}", "state": 1}) for n in (1, 2, 3)]
    services = [service(1, 1, used=True), service(2, 2, used=True), service(3, 2)]
    for quotes in ("Q1", "Q2", "Q2"):
        drafts = [make_draft(quotes=quotes)]
        data_dir = tables(
            bookings=bookings, booked_services=services, invoice_requests=drafts
        )
        aftermath.quote_status_merge(spark, data_dir, out_dir)

    store = Store(spark, out_dir)
    states = values(store.current("quotes", ["booking_id"]), "quote", "state")
    assert states == [("Q1", 3), ("Q2", 2), ("Q3", 1)]
    assert store.snapshot("quotes").count() == 0


def test_upserts_alerts_and_airline_notes(spark, tables, out_dir):
    alerts = [
        {"entity": 24, "doc_ref": "D1"},
        {"entity": 24, "doc_ref": "D2", "processed": False},
    ]
    accounts = [{"client": "C1", "alerts": alerts}]
    for drafts in (
        [make_draft(2, airline_note="N1")],
        [make_draft(1, airline_note="N1")],
    ):
        data_dir = tables(client_accounts=accounts, invoice_requests=drafts)
        aftermath.contract_alert_merge(spark, data_dir, out_dir)

    store = Store(spark, out_dir)
    alerts_df = store.current("alerts", ["client", "alert_no"])
    assert values(alerts_df, "alert_no", "processed") == [(1, True), (2, True)]
    assert values(store.current("airline_notes", ["airline_note"]), "request_id") == [
        (2,)
    ]


def test_queue_retains_incomplete_and_unattempted_bookings(spark, tables):
    data_dir = tables(
        billing_queue=[queued(n) for n in (1, 2, 3, 3, 4)],
        tickets=[ticket(1, 1), ticket(2, 2, used=True), ticket(3, 3)],
        invoice_requests=[make_draft(1, booking_id=1, seller="")]
        + [make_draft(n, booking_id=n) for n in (2, 3)],
    )
    assert values(aftermath.log_and_dequeue(spark, data_dir), "booking_id") == [
        (3,),
        (3,),
        (4,),
    ]


@pytest.fixture
def ticket_with_fees(tables):
    """Set up a lodge card ticket with a supplied fee, an admin fee and two equal rule fees."""
    account = {
        "client": "C1",
        "profile": {"own_tariffs": True, "one_way": 10},
        "stored_card": {
            "method": "LDG",
            "card_type": "LG",
            "card_number": "0000999988887777",
        },
    }
    supplied_fee = {"ticket_number": "1340000000001 ", "concept": "FUR", "amount": 8}
    return tables(
        **make_billable_tables(
            1, bookings=[booking(fees=[supplied_fee])], tickets=[ticket(card1=CARD)]
        ),
        client_accounts=[account],
        fee_rules=[rule(4, amount=3), rule(5, amount=3, client="C1")],
        master_data=[
            master("CONCEPT", "FUR", name="Urgency"),
            master("CARD", "KA", lodge=True),
        ],
    )


def test_persists_all_generated_fees_with_ticket_id(spark, ticket_with_fees, out_dir):
    fees.generate_fees(spark, ticket_with_fees, out_dir=out_dir)
    fees_df = Store(spark, out_dir).read("generated_fees")
    assert values(fees_df, "ticket_id", "origin", "description", "amount", "vat") == [
        (1, "admin", "CAN 0000000001", 10, 1.9),
        (1, "rule", "FSV 0000000001", 3, 0),
        (1, "supplied", "Urgency 0000000001", 8, 0),
    ]


def test_only_rule_fees_are_charged_to_client_lodge_card(spark, ticket_with_fees):
    assert values(fees.fee_payments(spark, ticket_with_fees)) == [
        (1, "admin", 0, "TC", "KA", "3333", 10),
        (1, "rule", 4, "LDG", "LG", "7777", 3),
        (1, "supplied", 1, "TC", "KA", "3333", 8),
    ]
