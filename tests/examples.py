"""Row factories with valid defaults; each test overrides only the fields it exercises.

All names, card numbers and authorization codes are synthetic.
"""

CARD = {"card_type": "KA", "card_number": "0000111122223333", "auth_code": "A1"}


def office(code="OFP", **fields):
    return {"office": code, "source": "F1", "series": code, "last_number": 100} | fields


def booking(booking_id=1, **fields):
    defaults = {
        "locator": f"LOC{booking_id}",
        "gds": 1,
        "client": "C1",
        "branch": "OFP",
        "scope": 1,
    }
    return (
        {"booking_id": booking_id, "seller": "V1", "booked_at": "2025-05-01"}
        | defaults
        | fields
    )


def queued(booking_id=1, at="2025-06-01", **fields):
    return {"booking_id": booking_id, "branch": "OFP", "queued_at": at} | fields


def make_segment(segment_id=1, booking_id=1, **fields):
    defaults = {
        "seq": segment_id,
        "origin": "AAA",
        "destination": "BBB",
        "carrier": "A0",
    }
    return {"segment_id": segment_id, "booking_id": booking_id} | defaults | fields


def ticket(ticket_id=1, booking_id=1, **fields):
    identifiers = {"ticket_id": ticket_id, "ticket_number": f"{ticket_id:010}"}
    return identifiers | _make_item(booking_id) | fields


def service(service_id=1, booking_id=1, **fields):
    return (
        {"service_id": service_id, "concept": "HTL"} | _make_item(booking_id) | fields
    )


def make_draft(request_id=1, amount=100, **fields):
    defaults = {
        "doc_ref": f"D{request_id}",
        "requested_at": f"2025-06-{request_id:02}",
        "branch": "OFP",
        "client": "C1",
        "seller": "V1",
        "line_items": [{"kind": "ticket", "amount": amount, "credit": amount}],
    }
    return {"request_id": request_id} | defaults | fields


def rule(line_id=1, **fields):
    match_any_ticket = {
        "item_concept": "TKN",
        "reissue": 0,
        "emd": 0,
        "exempt": 0,
        "one_way": 0,
    }
    fee = {"active": True, "fee_concept": "FSV", "fee_currency": "LOC", "base": 0}
    return {"line_id": line_id, "rule_id": 1} | match_any_ticket | fee | fields


def master(kind, code, **fields):
    return {"kind": kind, "code": code} | fields


def entry(code, kind="C", **fields):
    return {"code": code, "kind": kind, "seq": 9, "rate": 0, "amount": 0} | fields


def make_billable_tables(*booking_ids, **overrides):
    """Build queued bookings with one segment and ticket each; keywords add or replace tables."""
    return {
        "offices": [office()],
        "bookings": [booking(n) for n in booking_ids],
        "billing_queue": [queued(n) for n in booking_ids],
        "flight_segments": [make_segment(n, n) for n in booking_ids],
        "tickets": [ticket(n, n) for n in booking_ids],
    } | overrides


def _make_item(booking_id):
    amounts = {"currency": "LOC", "fare": 100, "fare_cash": 100, "fare_credit": 0}
    return {"booking_id": booking_id, "used": False, "voided": False} | amounts
