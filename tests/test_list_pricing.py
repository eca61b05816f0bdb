"""Check priced lines, charges and payments against a hand-computed case and a Python reference."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fareledger.plans.pricing.priced import (
    priced_charges,
    priced_lines,
    priced_payments,
)
from tests.examples import (
    CARD,
    booking,
    entry,
    master,
    make_billable_tables,
    rule,
    service,
    ticket,
)
from tests.plain_pricing import ReferencePricing
from tests.support import assert_dataframe_rows, values


def priced(spark, data_dir):
    with ThreadPoolExecutor() as pool:
        jobs = (priced_lines, priced_charges, priced_payments)
        return list(pool.map(lambda job: job(spark, data_dir), jobs))


@pytest.mark.parametrize(
    "setup", [("spark", "medium_data"), ("crowded", "awkward_data")], ids=str
)
def test_priced_tables_match_reference_implementation(request, setup, tmp_path):
    session, data_dir = map(request.getfixturevalue, setup)
    reference = ReferencePricing(data_dir, tmp_path)
    lines, charges, payments = priced(session, data_dir)
    assert_dataframe_rows(lines, reference.lines())
    assert_dataframe_rows(charges, reference.charges())
    assert_dataframe_rows(payments, reference.payments())


def test_prices_card_paid_ticket_and_hotel_with_all_fees(spark, tables):
    # Synthetic card processor response.
    auth_response = {
        "card_type": "KA",
        "card_number": "9999888877776666",
        "air_code": "AIR",
    }
    fee = {"ticket_number": "0000000001", "concept": "FUR", "amount": 8}
    card_payment = {
        "fare_cash": 0,
        "fare_credit": 100,
        "card1": CARD,
        "pay1": 100,
        "method": "TC",
    }
    table_rows = make_billable_tables(
        1,
        bookings=[booking(fees=[fee], card_auth=auth_response | {"fee_code": "FEE"})],
        tickets=[ticket(vat=0, other=30, airport_tax=10, **card_payment)],
        booked_services=[service(fare=50, fare_cash=50)],
        client_accounts=[{"client": "C1", "discounts": [{"code": "D1", "amount": 9}]}],
        fee_rules=[
            rule(1, rate=5),
            rule(2, item_concept="HTL", amount=3, fee_currency="USD"),
        ],
        master_data=[
            master("GDS", "1", enabled=True),
            master("CARD", "KA"),
            master("CURRENCY", "USD", rates=[{"valid_from": "2025-01-01", "rate": 4}]),
            master(
                "CONCEPT",
                "FUR",
                schedule=[entry("IVR", "I", parent_code="TAR", rate=5)],
            ),
        ],
    )
    lines, charges, payments = priced(spark, tables(**table_rows))

    assert values(lines.drop("kind", "item_id")) == [
        ("LOC1", 1, None, "item", 0, "TKN", 100, 0, 0, None),
        ("LOC1", 2, 1, "supplied", 1, "FUR", 8, 0, 0, True),
        ("LOC1", 3, 1, "admin", 0, "CAN", 12, 0, 0, True),
        ("LOC1", 4, 1, "rule", 0, "FSV", 5, 100, 5, True),
        ("LOC1-C", 1, None, "item", 0, "HTL", 50, 0, 0, None),
        ("LOC1-C", 2, 1, "rule", 0, "FSV", 12, 0, 0, False),
    ]
    ticket_charges = charges.where(
        "invoice_key = 'LOC1' and line_no < 3 and amount != 0"
    )
    assert values(ticket_charges, "line_no", "code", "amount", "cash", "credit") == [
        (1, "IVA", 19, 0, 19),
        (1, "OTR", 20, 0, 20),
        (1, "TAR", 100, 0, 100),
        (1, "TUA", 10, 0, 10),
        (2, "D1", -8, -8, 0),
        (2, "IVR", 0.4, 0, 0.4),
        (2, "TAR", 8, 0, 8),
    ]
    assert values(payments.drop("pay_no", "card_type")) == [
        ("LOC1", 1, "TC", "6666", "AIR", 49, 149),
        ("LOC1", 2, "TC", "6666", "AIR", -7.6, 0.4),
        ("LOC1", 3, "TC", "6666", "FEE", 2.28, 14.28),
        ("LOC1", 4, "EFE", None, None, 0.95, 5.95),
        ("LOC1-C", 1, "EFE", None, None, 0, 50),
        ("LOC1-C", 2, "EFE", None, None, 2.28, 14.28),
    ]
