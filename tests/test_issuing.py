"""Hand-computed test cases for issuing, validating, posting and auditing draft invoices."""

import random
from fareledger.plans.invoicing.posting import ledger_posting
from fareledger.plans.reporting.audits import ticket_billing_audit
from fareledger.plans.reporting.receivables import receivables_aging
from fareledger.sources.store import Store
from tests.examples import make_draft, ticket
from tests.support import values


def prenumbered_fields(doc_number, series="OFP"):
    return {"source": "F1", "series": series, "doc_number": doc_number}


def credit_limited_account(client, limit, **fields):
    return {
        "client": client,
        "profile": {"credit_check": True, "credit_limit": limit},
    } | fields


def test_journal_balances_and_posting_is_deferred_until_fx_rate_is_set(
    spark, tables, out_dir
):
    lines = [
        {"concept": "TKN", "amount": 1, "vat": 1, "credit": 3},
        {"amount": 1},
        None,
    ]
    drafts = [
        make_draft(1, currency="USD", fx_rate=1.005, line_items=lines),
        make_draft(2, currency="LOC", skip_posting=True),
        make_draft(3, 0, currency="LOC"),
    ]
    for fx_rate, expected_unposted in ((0, [(4,)]), (2, [])):
        data_dir = tables(
            invoice_requests=[*drafts, make_draft(4, currency="EUR", fx_rate=fx_rate)]
        )
        journal = ledger_posting(spark, data_dir, out_dir=out_dir)
        assert (
            values(Store(spark, out_dir).snapshot("unposted"), "request_id")
            == expected_unposted
        )
    assert values(
        journal, "request_id", "account", "concept", "amount", "local_amount"
    ) == [
        (1, "receivable", "", 3, 3.02),
        (1, "rounding", "", 0, 0.01),
        (1, "sales", "", -1, -1.01),
        (1, "sales", "TKN", -1, -1.01),
        (1, "vat", "", -1, -1.01),
        (4, "receivable", "", 100, 200),
        (4, "sales", "", -100, -200),
    ]


def test_audit_excludes_only_superseded_invoices(spark, tables):
    def make_ticket_draft(request_id, *ticket_ids, **fields):
        lines = [
            {"kind": "ticket", "ticket_number": f" {n:010}", "amount": 5}
            for n in ticket_ids
        ]
        return make_draft(request_id, line_items=lines, **fields)

    tickets = [
        *(ticket(n, used=True) for n in (1, 2, 3)),
        ticket(4, voided=True),
        ticket(5),
    ]
    drafts = [
        make_ticket_draft(1, 1, 2),
        make_ticket_draft(2, 1, 3, 3, rebills="D2, D1"),
        make_ticket_draft(3, 4, 5, 6),
    ]
    audit = ticket_billing_audit(
        spark, tables(tickets=tickets, invoice_requests=drafts)
    )
    assert values(audit) == [
        ("0000000002", "not_invoiced", 1, 0, None, 0),
        ("0000000003", "invoiced_twice", 1, 2, 2, 10),
        ("0000000004", "void_invoiced", 1, 1, 3, 5),
        ("0000000005", "still_open", 1, 1, 3, 5),
        ("0000000006", "no_ticket", 0, 1, 3, 5),
    ]


def test_credits_apply_to_oldest_receivables_in_same_currency(spark, tables):
    drafts = [
        make_draft(1, 100, requested_at="2025-01-01", receipts=[{"amount": 30}]),
        make_draft(2, 50, requested_at="2025-03-01", rebills=" D1 ,"),
        make_draft(3, 40, requested_at="2025-05-02", rebills="D3"),
        make_draft(4, 25, requested_at="2025-06-01"),
        make_draft(5, -35),
        make_draft(6, 10, requested_at="2025-04-01", currency="USD"),
        make_draft(7, 10, client="C2", receipts=[{"amount": 10}]),
        make_draft(8, 10, client=None),
    ]
    assert values(
        receivables_aging(spark, tables(invoice_requests=drafts)).drop("client")
    ) == [
        (3, None, 40, 15, 25, 60, "31-60"),
        (4, None, 25, 0, 25, 30, "0-30"),
        (6, "USD", 10, 0, 10, 91, "older"),
    ]
