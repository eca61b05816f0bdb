"""Generate small random input tables covering the edge cases that the schemas allow.

Each field is sampled from a small pool, producing duplicate keys, tied timestamps and orphaned
foreign keys. Optional fields, structs, lists and list elements are occasionally null. All names,
card numbers and records are synthetic.
"""

import random

import pyarrow as pa

from tests.support import arrow_schema

ROW_COUNTS = {
    "bookings": 120,
    "billing_queue": 260,
    "tickets": 400,
    "booked_services": 300,
    "flight_segments": 330,
    "booking_charges": 420,
    "booking_payments": 200,
    "invoice_requests": 300,
    "fee_rules": 150,
}
NON_NULL_COLUMNS = {
    "bookings": ["locator"],
    "billing_queue": ["booking_id", "queued_at"],
    "invoice_requests": ["branch", "requested_at"],
    "fee_rules": ["rule_id"],
    "offices": ["source", "series", "last_number"],
}

BLANKS = ["", "  "]
CLIENTS = [f"C{n}" for n in range(1, 13)]
OFFICES = {
    "OFP": None,
    "B01": None,
    "B02": None,
    "I01": "OFP",
    "I02": "B01",
    "I12": "OFP",
}
CONCEPTS = ["TKN", "TKI", "CAN", "CAI", "HTL", "GEN", "FSV"]
CHARGES = ["TAR", "TAR", "IVA", "OTR", "HND", "RTE"]
AIRPORTS = ["AAA", "BBB", "CCC"]
CODES = {
    "AIRLINE": ["A0", "F0", "K0", "90"],
    "AIRPORT": AIRPORTS,
    "CARD": ["KA", "LG", "PV"],
    "METHOD": ["EFE", "TC", "POL"],
    "DOC_TYPE": ["ETK", "EMD", "MCX"],
    "GDS": ["1", "2", "3"],
    "SOURCE": ["F1", "F2"],
    "AGENT": ["AG1", "AG2"],
    "PROVIDER": ["P1", "P2"],
    "HOTEL": ["H1", "H2", "H3"],
    "CONCEPT": CONCEPTS,
    "FISCAL": ["CORP/AIR", "CORP/LAND", "SMALL/LAND"],
    "TAX": ["IVA", "RTE", "HND"],
    "CURRENCY": ["LOC", "USD", "EUR"],
    "VARIABLE": ["CENTER", "PROJECT", "BADGE", "ORDER", "MIX", "BUDGET", "SEAT"],
}
TIMESTAMPS = [
    "2024-09-08T00:30:00",
    "2024-12-28T10:00:00",
    "2024-12-31T23:59:59.999999",
    "2025-01-01T00:00:00",
    "2025-01-04T10:00:00",
    "2025-01-08T00:00:00",
    "2025-04-01T00:00:00",
    "2025-04-06T23:30:00.5",
    "2025-06-24T08:00:00",
    "2025-07-03T08:00:00",
]
DATES = [
    "2024-09-08",
    "2025-01-01",
    "2025-06-29",
    "2025-06-30",
    "2025-07-01",
    "2025-07-03",
]
MONEY = [0, 0, -5, 0.005, 1.0001, 19.995, 33.33, 100, 300, 300.01, 500, 800.5]
PERCENTS = [0, 19, 19, 2.5, 33.3333, 100, -1]
RECORD_LINES = [
    "RM CC-1234",
    "RM CC-9 & 8+7",
    "RX P*% x.y",
    "RM P*%_CC- z",
    "\nRM CC-\r5",
    "",
    "é",
]

VALUE_POOLS = {
    "booking_id": range(1, 126),
    "ticket_id": [*range(1, 40), *[None] * 15, 9999],
    "service_id": [*range(1, 15), *[None] * 50, 9999],
    "locator": [*(f"L{n}" for n in range(70)), "L1-C", "C1-0"],
    "gds": [1, 1, 2, 2, 3, 0],
    "client client_tax_id": [
        *CLIENTS,
        "C1",
        "C1",
        "C1",
        " c1 ",
        "c2",
        "NOBODY",
        *BLANKS,
    ],
    "branch": ["OFP", "OFP", "OFP", "B01", "B01", "B02", "B77", "I01", *BLANKS],
    "implant": [None, None, None, None, "I01", "I02", "I12", "I99", "0", *BLANKS],
    "delegate desk issuing_desk": [*OFFICES, "B77", None, None, ""],
    "issuing_branch alt_code": ["OFP", "B01", "I01", "X1", "X1", "90", "91"],
    "seller": ["V1", "V2", " V3", "V4", "V5", "V6", "V7", "V8", *BLANKS],
    "agent fixed_agent": ["AG1", "AG2", "AG9", None, ""],
    "route": [
        "AAA/BBB",
        "aaa / bbb/ /AAA",
        "BBB/CCC/BBB/CCC",
        "AAA",
        "/",
        "AAA/BBB/" * 9,
        *BLANKS,
    ],
    "origin destination": [*AIRPORTS, *AIRPORTS, "aaa", ""],
    "scope": [1, 1, 2, 2, 0, 3],
    "airline carrier": [
        "A0",
        "A0",
        " f0",
        "K0",
        "90",
        "91",
        "ZZ",
        "A LONG CARRIER NAME" * 2,
        "",
    ],
    "ticket_number reissue_of": [
        *(f"10000000{n:02}" for n in range(45)),
        *[
            "1000000001",
            "1341000000001",
            "1341000000002  ",
            " 1000000003",
            "1000000002 ",
        ]
        * 4,
        *BLANKS * 5,
    ],
    "ticket_type domestic_doc international_doc": [*CODES["DOC_TYPE"], "ZZZ"],
    "first_name last_name": ["Añón", " AÑÓN\t", "\tbo", "\t", *BLANKS[:1]],
    "currency fee_currency": ["LOC"] * 8 + ["USD", "USD", "EUR", "XTS", "usd"],
    "method fee_method": ["TC", "TC", "EFE", "POL", " tc", "XXX", *BLANKS],
    "card_type": [*CODES["CARD"], "ZZ", *BLANKS],
    "card_number": ["0000111122223333", "0000999988887777", "12345", "123456", " "],
    "concept item_concept fee_concept": [*CONCEPTS, "HTL", "TKN", "ZZZ", ""],
    "provider": [*CODES["PROVIDER"] * 4, "P9", "p1", *BLANKS],
    "hotel": [*CODES["HOTEL"], "H9"],
    "code parent_code": CHARGES,
    "booking_charges.kind": ["1", "1", "1", "2", "3", "3", "3", "4", "9"],
    "schedule.kind": ["C", "C", "D", "I", "I", "R", "X"],
    "line_items.kind required.kind": [
        "ticket",
        "ticket",
        "admin_fee",
        "service",
        "other",
    ],
    "contract contracts.code": ["K1", "K1", "K2", "K3", " K1", *BLANKS],
    "quotation.code": [*(f"Q{n}" for n in range(12)), ""],
    "quotes": ["Q1", " Q2 ,,Q1,Q1", "q3,Q4", "Q5,Q6", ",", *BLANKS],
    "alerts.doc_ref": [f"D{n}" for n in range(1, 330, 7)],
    "entity": [24, 24, 25, 26],
    "source": ["F1", "F2", "FM"],
    "series": ["AA", "AB"],
    "doc_number last_number last_fiscal": [1, 2, 5, 6, 9, 40, 99999990, 123456789],
    "range_from range_to": [0, 1, 20, 999999999],
    "fiscal_prefix": ["N001001", "N00200299", "N"],
    "invoice_type": ["RM", "FT", "FS", *BLANKS],
    "receipt_type": ["01", "02", *BLANKS],
    "transaction_type": ["1", "2", "A", "B"],
    "company_type": ["CORP", "SMALL"],
    "concept_type": ["AIR", "LAND"],
    "unit": ["U1", "U2", *BLANKS[:1]],
    "email": [*(f"{n}@firm.example" for n in range(20)), " 1@FIRM.example", *BLANKS],
    "phone": [*(f"000-{n}" for n in range(20)), "(000) 1", "none", *BLANKS],
    "variables.name required.name": ["BUDGET", "SEAT", "budget", "CENTER"],
    "prefix": ["R", "RM", "RX", ""],
    "marker": ["CC-", "CC-", "P*%", "."],
    "start_at width": [-1, 0, 1, 1, 2, 3, 40],
    "fee_rules.reissue fee_rules.emd fee_rules.exempt fee_rules.one_way": [0, 3] * 6
    + [1, 2, 7],
}
POOL_BY_COLUMN = {
    name: list(pool) for names, pool in VALUE_POOLS.items() for name in names.split()
}

# Bias these columns; otherwise almost no item would be billable or match a rule.
MOSTLY_FALSE = {"used", "voided", "opt_out", "inactive", "enforce", "vat_exempt"}
MOSTLY_TRUE = {"enabled", "active", "credit_check"}
MOSTLY_WILDCARD = (
    "client service_type airline tour_code method currency scope branch implant".split()
)


def generate_edge_case_tables(seed):
    """Generate rows for every input table, deterministically for a given seed."""
    rng = random.Random(seed)

    def make_row(table, **overrides):
        non_null_columns = NON_NULL_COLUMNS.get(table, ["booking_id"])
        schema = arrow_schema(table)
        sampled = {
            f.name: _random_value(
                rng, table, f.name, f.type, f.name in non_null_columns
            )
            for f in schema
        }
        return sampled | overrides

    tables = {
        table: [
            make_row(table, **{arrow_schema(table).names[0]: n})
            for n in range(1, row_count + 1)
        ]
        for table, row_count in ROW_COUNTS.items()
    }
    queue_rows = [make_row("billing_queue") for _ in range(ROW_COUNTS["billing_queue"])]
    tables["billing_queue"] = queue_rows + queue_rows[::5]
    tables["client_accounts"] = [
        make_row("client_accounts", client=code) for code in CLIENTS
    ]
    tables["offices"] = [
        make_row("offices", office=o, parent=p) for o, p in OFFICES.items()
    ]
    tables["master_data"] = [
        make_row("master_data", kind=kind, code=code, **_variable_definition(code))
        for kind, codes in CODES.items()
        for code in codes
    ]
    for booking in tables["bookings"]:
        if booking["raw_record"] is not None:
            booking["raw_record"] = "\r\n".join(rng.choices(RECORD_LINES, k=4))
        if rng.random() < 0.8:
            booking["client_tax_id"] = rng.choice([None, booking["client"], "NOBODY"])
    for request in tables["invoice_requests"]:
        request["doc_ref"] = f"D{request['request_id']}"
        rebilled_refs = [
            f" D{rng.randrange(330)}" for _ in range(rng.choice([0, 0, 0, 1, 2]))
        ]
        request["rebills"] = ",".join(rebilled_refs + rebilled_refs[:1]) or None
    for rule in tables["fee_rules"]:
        rule.update({name: None for name in MOSTLY_WILDCARD[1:] if rng.random() < 0.9})
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _variable_definition(code):
    formulas = {
        "BADGE": "Z+Z!VAR_CENTER!&/Z!VAR_PROJECT!",
        "MIX": "Z!VAR_BADGE!Z!VAR_ORDER! Z!",
    }
    return {
        "var_type": 2 if code in ("BUDGET", "SEAT") else 1,
        "formula": formulas.get(code, " "),
    }


def _random_value(rng, parent, name, data_type, non_null=False):
    if not non_null and rng.random() < 0.08:
        return None
    if pa.types.is_struct(data_type):
        return {
            field.name: _random_value(rng, name, field.name, field.type)
            for field in data_type
        }
    if pa.types.is_list(data_type):
        length = rng.choice([0, 1, 2, 3, 4, 5, 6, 20 if name == "line_items" else 3])
        return [
            _random_value(rng, parent, name, data_type.value_type)
            for _ in range(length)
        ]
    if pa.types.is_boolean(data_type):
        probability = (
            0.1 if name in MOSTLY_FALSE else 0.9 if name in MOSTLY_TRUE else 0.5
        )
        return rng.random() < probability
    if pa.types.is_decimal(data_type):
        return rng.choice(PERCENTS if data_type.precision == 8 else MONEY)
    if pa.types.is_temporal(data_type):
        return rng.choice(DATES if pa.types.is_date(data_type) else TIMESTAMPS)
    default_pool = (
        ["x", "y", " x", *BLANKS] if pa.types.is_string(data_type) else [0, 1, 1, 2, 3]
    )
    return rng.choice(
        POOL_BY_COLUMN.get(f"{parent}.{name}")
        or POOL_BY_COLUMN.get(name)
        or default_pool
    )
