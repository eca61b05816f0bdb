"""Plain-Python reference implementations of composite jobs, built on their components' SQL."""

from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq

from fareledger.catalog import sql_statements
from tests.examples import booking, service
from tests.support import run_sql, write_tables

SQL_STATEMENTS = sql_statements()


def table(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def run_job_sql(data_dir, job):
    return run_sql(data_dir, SQL_STATEMENTS[job]).to_pylist()


def by(key, rows):
    return {row[key]: row for row in rows}


def nulls_first_key(value):
    return value is not None, value


def get_invalid_draft_ids(data_dir):
    validation_jobs = ("check_line_references", "check_vat", "check_required_variables")
    violations = [row for job in validation_jobs for row in run_job_sql(data_dir, job)]
    violations += [
        row for row in run_job_sql(data_dir, "accept_or_reject") if not row["accepted"]
    ]
    return {row["request_id"] for row in violations}


def get_exceeded_limit(account, contract, credit, total, spent):
    profile = account["profile"] or defaultdict(lambda: None)
    balance = (profile["balance"] or 0) + spent[account["client"]] + credit
    limit = profile["credit_limit"]
    if profile["credit_check"] and limit is not None and balance > limit:
        return "credit"
    if not (contract or "").strip(" "):
        return None
    contracts = filter(None, account["contracts"] or [])
    budgets = [
        entry["remaining"] or 0 for entry in contracts if entry["code"] == contract
    ]
    if not budgets:
        return "unknown"
    return "budget" if spent[account["client"], contract] + total > budgets[0] else None


def create_invoices_sequentially(data_dir):
    """Create invoices directly from the input tables, without using the library's SQL."""
    offices = by("office", table(data_dir, "offices"))
    used_numbers = set()
    auto_number_counts = Counter()
    providers = {
        row["code"]
        for row in table(data_dir, "master_data")
        if row["kind"] == "PROVIDER"
    }
    drafts = table(data_dir, "invoice_requests")
    for draft in sorted(
        drafts, key=lambda row: (row["requested_at"], row["request_id"])
    ):
        branch, implant = (
            offices.get(draft[name], {}) for name in ("branch", "implant")
        )
        candidates = [
            branch.get("delegate"),
            implant.get("delegate"),
            draft["implant"],
            draft["branch"],
        ]
        office = next((code for code in candidates if code in offices), None)
        resolution = offices.get(office, {}).get("resolution") or {}
        lines = list(filter(None, draft["line_items"] or []))
        line_providers = {
            line["provider"] for line in lines if (line["provider"] or "").strip(" ")
        }
        number = (draft["source"], draft["series"], draft["doc_number"])
        if (is_auto_numbered := None in number) and office:
            issuer = offices[office]
            number = (
                issuer["source"],
                issuer["series"],
                issuer["last_number"] + auto_number_counts[office] + 1,
            )
        series_offices = [
            o for o in offices.values() if (o["source"], o["series"]) == number[:2]
        ]

        if (
            not branch
            or draft["implant"] is not None
            and implant.get("parent") != draft["branch"]
        ):
            status = "office"
        elif not (draft["seller"] or "").strip(" "):
            status = "seller"
        elif resolution.get("enforce") and (resolution["expires"] or date.max) < date(
            2025, 7, 1
        ):
            status = "expired"
        elif line_providers - providers:
            status = "provider"
        elif not draft["line_items"]:
            status = "empty"
        elif number in used_numbers or any(
            o["last_number"] >= number[2] for o in series_offices
        ):
            status = "duplicate"
        else:
            status = "issued"
            used_numbers.add(number)
            auto_number_counts[office] += is_auto_numbered
        total = sum((line["amount"] or 0) + (line["vat"] or 0) for line in lines)
        assigned_number = number if status == "issued" else [None] * 3
        yield draft["request_id"], office, status, *assigned_number, total


def is_number_allowed(number, draft, offices, issuing_office):
    requesting_office = offices.get(draft["implant"]) or offices[draft["branch"]]
    contingency_resolution = (
        draft["contingency"] and requesting_office["contingency_resolution"]
    )
    resolution = contingency_resolution or offices[issuing_office]["resolution"] or {}
    range_from = resolution.get("range_from")
    range_to = resolution.get("range_to")
    in_range = (range_from is None or number >= range_from) and (
        range_to is None or number <= range_to
    )
    return in_range and number <= 99_999_999


def resolve_schedules(pairs, data_dir, scratch_dir):
    """Resolve the charge schedule of each (concept, client) pair by booking one service per pair."""
    write_tables(
        scratch_dir,
        bookings=[booking(n, client=client) for n, (_, client) in enumerate(pairs)],
        booked_services=[
            service(n, n, concept=concept) for n, (concept, _) in enumerate(pairs)
        ],
    )
    for name in ("client_accounts", "master_data"):
        pq.write_table(
            pq.read_table(f"{data_dir}/{name}.parquet"), scratch_dir / f"{name}.parquet"
        )
    schedules = defaultdict(list)
    for entry in run_job_sql(scratch_dir, "charge_schedule"):
        schedules[entry["concept"], entry["client"]].append(entry)
    return schedules


def compute_fee_charges(concept, fee_amount, scope, schedule, auto_calculate):
    reduced_rates = [
        e["rate"] for e in schedule if e["code"] == "IVR" and e["rate"] is not None
    ]
    if is_admin_fee := concept in ("CAN", "CAI"):
        reduced_rates = [5] if scope == 2 else []
    vat = (
        {"code": "IVR", "rate": max(reduced_rates)}
        if reduced_rates
        else {"code": "IVA", "rate": 19}
    )
    vat |= {"kind": "I", "parent_code": "TAR", "amount": 0}
    defaults = {"kind": "C", "rate": 0, "seq": 0}
    charges = [
        defaults | {"code": "TAR", "amount": fee_amount},
        defaults | {"code": "OTR", "amount": 0},
        vat,
    ]
    charges += [
        e for e in schedule if e["code"] not in ("TAR", "OTR", "IVA", "IVR", None)
    ]
    taxable_charges = [c for c in charges if c["kind"] == "C" and c["amount"]]
    for charge in charges:
        amount = charge["amount"]
        is_derived = auto_calculate or (is_admin_fee and charge is vat)
        if is_derived and charge["kind"] == "I" and charge["rate"] and not amount:
            if parents := [
                c for c in taxable_charges if c["code"] == charge["parent_code"]
            ]:
                base = min(parents, key=lambda c: nulls_first_key(c["seq"]))["amount"]
                amount = (base * charge["rate"] / 100).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
        yield charge["code"], charge["kind"], charge["rate"], amount


def compute_listed_fee_charges(data_dir, scratch_dir):
    bookings = by("booking_id", table(data_dir, "bookings"))
    queued_ids = {row["booking_id"] for row in table(data_dir, "billing_queue")} & set(
        bookings
    )
    pending_bookings = {
        row["ticket_id"]: bookings[row["booking_id"]]
        for row in table(data_dir, "tickets")
        if row["used"] is False
        and row["voided"] is False
        and row["booking_id"] in queued_ids
    }
    rule_fees = [
        row
        for row in run_job_sql(data_dir, "ticket_rule_fees")
        if row["ticket_id"] in pending_bookings
    ]
    fees = run_job_sql(data_dir, "generate_fees")
    fees += [
        row | {"origin": "rule", "concept": row["fee_concept"]} for row in rule_fees
    ]
    for fee in fees:
        fee["client"] = (
            (pending_bookings[fee["ticket_id"]]["client"] or "").strip(" ").upper()
        )
    schedules = resolve_schedules(
        {(fee["concept"], fee["client"]) for fee in fees}, data_dir, scratch_dir
    )
    accounts = by("client", table(data_dir, "client_accounts"))
    concepts = by(
        "code", [r for r in table(data_dir, "master_data") if r["kind"] == "CONCEPT"]
    )

    for fee in fees:
        concept = concepts.get(fee["concept"], {})
        schedule = schedules[fee["concept"], fee["client"]]
        if fee["client"] not in accounts:
            schedule = list(
                {str(e): e for e in concept.get("schedule") or [] if e}.values()
            )
        scope = pending_bookings[fee["ticket_id"]]["scope"]
        auto_calculate = concept.get("auto_calculate")
        for charge in compute_fee_charges(
            fee["concept"], fee["amount"], scope, schedule, auto_calculate
        ):
            yield fee["ticket_id"], fee["origin"], fee["concept"], fee[
                "amount"
            ], *charge
