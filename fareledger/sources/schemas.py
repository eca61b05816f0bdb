"""Declared schemas of the input tables, in Spark's DDL notation."""

from fareledger.functions.money import MONEY_TYPE, PERCENT_TYPE

CARD_DETAILS = """struct<card_type string, card_number string, expiry string, auth_code string,
    voucher string, instalments int>"""

_VARIABLES = "array<struct<name string, content string>>"

_TENDER_FIELDS = f"""fare_cash {MONEY_TYPE}, fare_credit {MONEY_TYPE}, vat_cash {MONEY_TYPE}, vat_credit {MONEY_TYPE},
    other_cash {MONEY_TYPE}, other_credit {MONEY_TYPE}, pay1 {MONEY_TYPE}, pay2 {MONEY_TYPE},
    card1 {CARD_DETAILS}, card2 {CARD_DETAILS}"""

_RESOLUTION = """struct<code string, range_from bigint, range_to bigint, wording string,
    expires date, enforce boolean, alert boolean, alert_days int>"""

BOOKINGS = f"""
    booking_id bigint, locator string, gds int, booked_at timestamp_ntz,
    client string, client_tax_id string, client_name string,
    address string, city string, phone string, email string,
    agent string, seller string, branch string, implant string, desk string, issuing_desk string,
    route string, scope int, tour_code string,
    cost_center string, department string, category string,
    transaction_type string, fx_rate {MONEY_TYPE}, contract string,
    card_auth struct<card_type string, card_number string, air_code string, air_voucher string,
        fee_code string, fee_voucher string, fee_reversal string, instalments int>,
    fees array<struct<ticket_number string, concept string, subcode string, amount {MONEY_TYPE},
        description string>>,
    quotation struct<code string, is_group boolean, closing boolean, state int>,
    raw_record string"""

BILLING_QUEUE = """
    booking_id bigint, branch string, implant string, file_name string, queued_at timestamp_ntz"""

TICKETS = f"""
    ticket_id bigint, booking_id bigint, ticket_number string, airline string, ticket_type string,
    first_name string, last_name string, currency string, route string, scope int,
    fare {MONEY_TYPE}, vat {MONEY_TYPE}, other {MONEY_TYPE}, airport_tax {MONEY_TYPE}, fuel {MONEY_TYPE},
    commission {MONEY_TYPE}, {_TENDER_FIELDS}, method string,
    admin_fee {MONEY_TYPE}, admin_fee_vat {MONEY_TYPE}, fee_method string, fee_card {CARD_DETAILS},
    reissue_of string, penalty_code string, tour_code string, issuing_branch string,
    conjunctions int, billed_share {PERCENT_TYPE}, passengers int,
    variables {_VARIABLES}, used boolean, voided boolean"""

BOOKED_SERVICES = f"""
    service_id bigint, booking_id bigint, seq int, concept string, service_type string,
    provider string, description string, first_name string, last_name string,
    currency string, scope int,
    fare {MONEY_TYPE}, vat {MONEY_TYPE}, other {MONEY_TYPE}, commission {MONEY_TYPE}, {_TENDER_FIELDS},
    car struct<pickup timestamp_ntz, dropoff timestamp_ntz, car_type string, city string,
        confirmation string>,
    stay struct<hotel string, city string, check_in timestamp_ntz, check_out timestamp_ntz,
        nights int, rooms int, guests int>,
    variables {_VARIABLES}, used boolean, voided boolean"""

FLIGHT_SEGMENTS = f"""
    segment_id bigint, booking_id bigint, seq int, origin string, destination string, cabin string,
    departs_on timestamp_ntz, departure_time string, arrival_time string, terminal string,
    carrier string, fare_basis string, flight string, amount {MONEY_TYPE}, co2 {MONEY_TYPE}"""

BOOKING_CHARGES = f"""
    charge_id bigint, booking_id bigint, ticket_id bigint, service_id bigint, seq int,
    code string, name string, kind string, parent_code string, rate {PERCENT_TYPE},
    cash {MONEY_TYPE}, credit {MONEY_TYPE}, amount {MONEY_TYPE}"""

BOOKING_PAYMENTS = f"""
    payment_id bigint, booking_id bigint, ticket_id bigint, service_id bigint, seq int,
    method string, card {CARD_DETAILS}, bank string, reference string, amount {MONEY_TYPE}"""

INVOICE_REQUESTS = f"""
    request_id bigint, doc_ref string, requested_at timestamp_ntz, booking_id bigint,
    branch string, implant string, client string, seller string, agent string,
    currency string, fx_rate {MONEY_TYPE}, automatic boolean, imported boolean,
    skip_posting boolean, skip_e_invoice boolean, contingency boolean,
    source string, series string, doc_number bigint, invoice_type string, receipt_type string,
    contract string, airline_note string, quotes string, rebills string,
    line_items array<struct<kind string, concept string, ticket_number string, route string,
        provider string, parent_line int, amount {MONEY_TYPE}, vat_rate {PERCENT_TYPE}, vat {MONEY_TYPE},
        credit {MONEY_TYPE}, method string, auth_code string, variables {_VARIABLES}>>,
    receipts array<struct<receipt string, method string, kind int, amount {MONEY_TYPE}>>"""

CLIENT_ACCOUNTS = f"""
    client string, name string, address string, city string, phone string, email string,
    seller string, company_type string, no_fiscal_number boolean, enrolled boolean,
    profile struct<opt_out boolean, vat_exempt boolean, own_tariffs boolean,
        one_way {MONEY_TYPE}, round_trip {MONEY_TYPE},
        band1 {MONEY_TYPE}, band2 {MONEY_TYPE}, band3 {MONEY_TYPE}, band4 {MONEY_TYPE},
        two_decimals boolean, needs_attachment boolean,
        credit_check boolean, credit_limit {MONEY_TYPE}, balance {MONEY_TYPE}>,
    stored_card struct<method string, card_type string, card_number string>,
    prices array<struct<concept string, amount {MONEY_TYPE}, inactive boolean>>,
    discounts array<struct<concept string, code string, rate {PERCENT_TYPE}, amount {MONEY_TYPE}>>,
    required array<struct<kind string, name string>>,
    contracts array<struct<code string, remaining {MONEY_TYPE}>>,
    alerts array<struct<entity int, doc_ref string, processed boolean>>"""

FEE_RULES = f"""
    line_id bigint, rule_id bigint, item_concept string, client string, service_type string,
    airline string, tour_code string, method string, currency string, scope int,
    branch string, implant string, reissue int, emd int, exempt int, one_way int, active boolean,
    fee_concept string, fee_currency string, amount {MONEY_TYPE}, rate {PERCENT_TYPE}, base int,
    bands array<struct<above {MONEY_TYPE}, up_to {MONEY_TYPE}, amount {MONEY_TYPE}>>"""

OFFICES = f"""
    office string, parent string, alt_code string, unit string, cost_center string,
    fixed_agent string, use_seller boolean, delegate string,
    source string, series string, last_number bigint, fiscal_prefix string, last_fiscal bigint,
    resolution {_RESOLUTION}, contingency_resolution {_RESOLUTION},
    own_cards array<struct<card_number string, method string>>"""

MASTER_DATA = f"""
    kind string, code string, name string, alt_code string,
    off_gds boolean, domestic_doc string, international_doc string,
    exempt boolean, lodge boolean, emd boolean, enabled boolean, sale_type int,
    provider string, provider_type string,
    concept_type string, auto_calculate boolean, needs_parent boolean, invoice_type string,
    schedule array<struct<code string, kind string, parent_code string, seq int, rate {PERCENT_TYPE},
        amount {MONEY_TYPE}>>,
    unit_rates array<struct<unit string, rate {PERCENT_TYPE}>>,
    rates array<struct<valid_from date, rate {MONEY_TYPE}>>,
    var_type int, formula string,
    specs array<struct<gds int, prefix string, marker string, length_type int, start_at int,
        width int>>"""

SCHEMAS = {
    "bookings": BOOKINGS,
    "billing_queue": BILLING_QUEUE,
    "tickets": TICKETS,
    "booked_services": BOOKED_SERVICES,
    "flight_segments": FLIGHT_SEGMENTS,
    "booking_charges": BOOKING_CHARGES,
    "booking_payments": BOOKING_PAYMENTS,
    "invoice_requests": INVOICE_REQUESTS,
    "client_accounts": CLIENT_ACCOUNTS,
    "fee_rules": FEE_RULES,
    "offices": OFFICES,
    "master_data": MASTER_DATA,
}

# Columns that only some installations provide, possibly in only some of a table's files.
OPTIONAL_COLUMNS = {"tickets": {"prepurchase_id": "bigint"}}


def read_schema(table: str) -> str:
    """Return a table's DDL schema including optional columns, which are read as null if absent."""
    optional_fields = [
        f"{name} {dtype}" for name, dtype in OPTIONAL_COLUMNS.get(table, {}).items()
    ]
    return ", ".join([SCHEMAS[table], *optional_fields])
