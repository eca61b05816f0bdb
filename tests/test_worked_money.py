"""Tests for individual pricing, validation and reporting jobs, with hand-computed results."""

from datetime import date

from fareledger.plans.intake.pending import invoice_totals
from fareledger.plans.invoicing import limits, validation
from fareledger.plans.pricing import charges, fees, payments, rule_fees
from fareledger.plans.reporting import audits, finance
from tests.examples import (
    CARD,
    booking,
    make_draft,
    entry,
    master,
    office,
    make_billable_tables,
    rule,
    service,
    ticket,
)
from tests.support import values


def test_service_fee_uses_first_applicable_price(spark, tables):
    bands = [
        {"above": 0, "up_to": 100, "amount": 1},
        {"above": 100, "up_to": 200, "amount": 2},
    ]
    prices = [
        {"client": "C1", "amount": 9},
        {"amount": 9, "rate": 50},
        {"base": 2, "rate": 50},
        {"base": 1, "rate": 2.5},
        {"bands": bands},
        {"base": 1, "bands": bands},
        {"base": 3, "bands": bands},
        {"rate": 9},
    ]
    client_prices = [
        {"concept": "FSV", "amount": n, "inactive": n == 6} for n in (0, 6, 7, 8)
    ]
    data_dir = tables(
        bookings=[booking()],
        booked_services=[service(vat=19, commission=4)],
        client_accounts=[{"client": "C1", "prices": client_prices}],
        fee_rules=[
            rule(n, item_concept="HTL", **price) for n, price in enumerate(prices)
        ],
    )
    result = values(
        rule_fees.service_rule_fees(spark, data_dir), "amount", "line_count"
    )
    assert result == [(0, 1), (1, 1), (2, 1), (2.98, 1), (4, 1), (7, 1), (9, 2)]


def test_converts_fixed_fee_using_daily_and_booking_fx_rates(spark, tables):
    rate_history = [
        ("2025-06-28", 2),
        ("2025-06-28", 4.005),
        ("2025-06-29", None),
        ("2025-06-30", 9),
    ]
    rates = [{"valid_from": day, "rate": rate} for day, rate in rate_history]
    data_dir = tables(
        bookings=[booking(1, fx_rate=3), booking(2, fx_rate=0)],
        tickets=[
            ticket(n, currency=code) for n, code in enumerate(["LOC", "USD", "EUR"])
        ]
        + [ticket(3, 2, currency="EUR")],
        fee_rules=[rule(client="C1", amount=1, fee_currency="USD")],
        master_data=[master("CURRENCY", "USD", rates=rates)],
    )
    result = values(
        rule_fees.rule_fee_currency(spark, data_dir), "ticket_id", "rate", "fee"
    )
    assert result == [(0, 4.005, 4.01), (1, 1, 1), (2, 4.005, 1.34), (3, 4.005, 4.01)]


def test_fiscal_taxes_apply_only_to_units_with_a_rate(spark, tables):
    data_dir = tables(
        offices=[office(unit="U1"), office("B01", unit="U2")],
        bookings=[booking(1), booking(2, branch="B01")],
        booked_services=[service(1, 1), service(2, 2)],
        client_accounts=[{"client": "C1", "company_type": "SA"}],
        master_data=[
            master(
                "CONCEPT",
                "HTL",
                concept_type="L",
                schedule=[entry("IVA", "I", rate=19)],
            ),
            master(
                "FISCAL",
                "SA/L",
                schedule=[entry("RET", "R", rate=3), entry("ICA", "I")],
            ),
            master(
                "TAX",
                "RET",
                unit_rates=[{"unit": "U2", "rate": rate} for rate in (None, 4)],
            ),
        ],
    )
    result = values(
        charges.unit_tax_rates(spark, data_dir), "unit", "origin", "code", "rate"
    )
    assert result == [("U1", "concept", "IVA", 0), ("U2", "fiscal", "RET", 4)]


def test_admin_fee_overrides_ticket_payment_details_per_field(spark, tables):
    overrides = {"fee_method": "EFE", "fee_card": {"auth_code": "B2", "instalments": 0}}
    data_dir = tables(
        tickets=[
            ticket(1, admin_fee=5, card1=CARD),
            ticket(2, admin_fee=6, card1=CARD, **overrides),
        ],
        master_data=[master("METHOD", "EFE"), master("CARD", "KA")],
    )
    columns = [
        "method",
        "card_number",
        "auth_code",
        "instalments",
        "cash",
        "credit",
        "paid_by",
    ]
    assert values(fees.admin_fee_tender(spark, data_dir), *columns) == [
        ("EFE", "3333", "B2", 1, 6, 0, "TC"),
        ("TC", "3333", "A1", 1, 0, 5, "TC"),
    ]


def test_invoice_total_does_not_double_count_included_surcharges(spark, tables):
    tickets = [
        ticket(1, vat=19, other=15, airport_tax=10),
        ticket(2, other=-5, airport_tax=10),
    ]
    assert values(
        invoice_totals(spark, tables(**make_billable_tables(1, tickets=tickets))),
        "total",
    ) == [(134 + 105,)]


def test_flags_preassigned_numbers_already_issued_or_used_by_earlier_draft(
    spark, tables
):
    doc_numbers = {1: 100, 2: 101, 3: 101, 4: 100}
    drafts = [
        make_draft(n, source="F1", series="OFP", doc_number=x)
        for n, x in doc_numbers.items()
    ]
    data_dir = tables(offices=[office()], invoice_requests=drafts)
    result = validation.check_duplicate_number(spark, data_dir)
    assert values(result, "request_id", "reason", "first_request_id") == [
        (1, "issued", 1),
        (3, "repeated", 2),
        (4, "issued", 1),
    ]


def test_running_balance_and_budget_exclude_rejected_drafts(spark, tables):
    account = {
        "client": "C1",
        "profile": {"credit_check": True, "credit_limit": 110, "balance": 20},
        "contracts": [{"code": "K1", "remaining": 100}],
    }
    drafts = [
        make_draft(n, amount, contract="K1")
        for n, amount in enumerate([60, 70, 30, -5], 1)
    ]
    data_dir = tables(client_accounts=[account], invoice_requests=drafts)
    balances = values(
        limits.check_credit_limit(spark, data_dir), "request_id", "balance_after"
    )
    assert balances == [(1, 80), (2, 80), (3, 110), (4, 105)]
    budgets = values(
        limits.check_contract_budget(spark, data_dir), "request_id", "remaining_after"
    )
    assert budgets == [(1, 40), (2, 40), (3, 10), (4, 15)]


def test_vat_due_is_rounded_per_line(spark, tables):
    lines = [{"amount": 0.5, "vat_rate": 19, "vat": 0.09}] * 2 + [{"amount": -3}]
    result = finance.vat_return(
        spark, tables(invoice_requests=[make_draft(line_items=lines)])
    )
    assert values(
        result, "month", "vat_rate", "line_count", "tax_base", "shortfall"
    ) == [
        (date(2025, 6, 1), 0, 1, -3, 0),
        (date(2025, 6, 1), 19, 2, 1, 0.02),
    ]


def test_airline_remittance_is_cash_minus_commission(spark, tables):
    sold_tickets = [
        ticket(1, airline=" a0", commission=7),
        ticket(2, airline="134", fare_cash=40, vat=19),
    ]
    data_dir = tables(
        bookings=[booking()],
        tickets=[*sold_tickets, ticket(3, airline="A0", voided=True)],
        master_data=[master("AIRLINE", "A0", alt_code="134")],
    )
    result = values(
        finance.airline_settlement(spark, data_dir), "airline", "sales", "to_remit"
    )
    assert result == [("A0", 219, 133)]


def test_statement_running_balance_is_partitioned_by_currency(spark, tables):
    drafts = [
        make_draft(1, receipts=[{"amount": 30}]),
        make_draft(2, 5, currency="EUR"),
        make_draft(3, 10),
    ]
    result = finance.client_statement(spark, tables(invoice_requests=drafts))
    assert values(result, "request_id", "open_after") == [(1, 70), (2, 5), (3, 80)]


def test_reconciliation_returns_only_unbalanced_items(spark, tables):
    charge_rows = [(1, "1", 100), (1, "2", 10), (2, "1", 50), (3, "1", 5)]
    payment_rows = [(1, 90), (2, 60), (4, 1)]
    data_dir = tables(
        booking_charges=[
            dict(zip(["ticket_id", "kind", "amount"], row)) for row in charge_rows
        ],
        booking_payments=[
            dict(zip(["ticket_id", "amount"], row)) for row in payment_rows
        ],
    )
    result = values(
        payments.payment_reconciliation(spark, data_dir), "difference", "state"
    )
    assert result == [(-5, "no_payments"), (1, "no_charges"), (10, "overpaid")]


def test_range_outlook_compares_remaining_numbers_with_days_to_expiry(spark, tables):
    resolutions = {
        "B01": (101, "2030-01-01"),
        "B02": (102, "2030-01-01"),
        "B03": (102, "2025-07-02"),
    }
    offices = [
        office(code, resolution={"range_to": range_end, "expires": expiry_date})
        for code, (range_end, expiry_date) in resolutions.items()
    ]
    drafts = [
        make_draft(n, branch=code) for n, code in enumerate(resolutions, start=20)
    ]
    result = audits.number_range_outlook(
        spark, tables(offices=offices, invoice_requests=drafts)
    )
    assert values(result, "office", "numbers_left", "outlook") == [
        ("B01", 0, "used_up"),
        ("B02", 1, "runs_out_early"),
        ("B03", 1, "sufficient"),
    ]
