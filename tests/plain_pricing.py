"""Row-by-row reference implementation of priced lines, charges and payments in plain Python."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby
from operator import itemgetter

from fareledger.config import DEFAULT_CONFIG
from tests.plain_billing import (
    by,
    nulls_first_key,
    resolve_schedules,
    run_job_sql,
    table,
)

AMOUNT_FIELDS = ("amount", "cash", "credit")
CARD_FIELDS = ("card_type", "card_number", "auth_code")
CHARGE_KINDS = {"1": "C", "2": "D", "3": "I", "4": "R"}
LINE_COLUMNS = (
    """invoice_key line_no parent_line kind item_id origin fee_no concept amount
    base_used rate_used on_credit""".split()
)


def round_to_cents(amount):
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def filled(text):
    return text if (text or "").strip(" ") else None


def sort_rows(rows, *fields):
    return sorted(
        rows, key=lambda row: [nulls_first_key(row[field]) for field in fields]
    )


def group_by_item(rows):
    groups = defaultdict(list)
    for row in rows:
        if "item_id" in row:
            groups[row["kind"], row["item_id"]].append(row)
        for kind, id_column in (("air", "ticket_id"), ("service", "service_id")):
            groups[kind, row.get(id_column)].append(row)
    return groups


class ReferencePricing:
    """Reference pricing that takes fees, schedules and default charges from their jobs' SQL."""

    def __init__(self, data_dir, scratch_dir):
        self._dir, self._scratch = data_dir, scratch_dir
        self._master = {
            (row["kind"], row["code"]): row for row in table(data_dir, "master_data")
        }
        self._bookings = by("booking_id", table(data_dir, "bookings"))
        self._accounts = by("client", table(data_dir, "client_accounts"))
        self._items = group_by_item(
            table(data_dir, "tickets") + table(data_dir, "booked_services")
        )
        self._lines = self._numbered(list(self._unnumbered()))
        self._charges = list(self._charges_by_line())

    def lines(self):
        return list(map(itemgetter(*LINE_COLUMNS), self._lines))

    def charges(self):
        for line, line_charges in zip(self._lines, self._charges):
            for charge in line_charges:
                fields = (
                    charge["code"],
                    charge["kind"],
                    charge.get("parent_code") or "",
                    charge.get("rate") or 0,
                )
                yield line["invoice_key"], line["line_no"], *fields, *map(
                    charge.get, AMOUNT_FIELDS
                )

    def payments(self):
        source_payments = group_by_item(
            row | {"method": method}
            for row in sort_rows(
                table(self._dir, "booking_payments"), "seq", "payment_id"
            )
            if ("METHOD", method := (row["method"] or "").strip(" ").upper())
            in self._master
        )
        for line, line_charges in zip(self._lines, self._charges):
            line_payments = self._paid(
                line, source_payments[line["kind"], line["item_id"]]
            )
            amounts_due = [x["amount"] for x in line_charges if x["amount"]]
            difference = (
                sum(amounts_due) - sum(amount or 0 for *_, amount in line_payments)
                if amounts_due
                else 0
            )
            for position, (method, card, amount) in enumerate(line_payments, start=1):
                card_type, number, auth_code = (
                    filled((card or {}).get(name)) for name in CARD_FIELDS
                )
                masked_card = (
                    card_type,
                    number[-4:] if len(number or "") > 5 else number,
                    auth_code,
                )
                adjustment = difference if position == 1 else 0
                key = line["invoice_key"], line["line_no"], position
                yield *key, method, *masked_card, adjustment, (amount or 0) + adjustment

    def _unnumbered(self):
        jobs = "generate_fees admin_fees ticket_rule_fees rule_fee_tender".split()
        generated_fees, admin_fees, rule_fees, tenders = (
            group_by_item(run_job_sql(self._dir, job)) for job in jobs
        )
        rules = sort_rows(
            [x for x in table(self._dir, "fee_rules") if x["active"]], "line_id"
        )
        for pending in run_job_sql(self._dir, "pending_items"):
            key = pending["kind"], pending["item_id"]
            item = self._items[key][0]
            booking = self._bookings[pending["booking_id"]]
            line = pending | {
                "item": item,
                "booking": booking,
                "on_credit": None,
                "fee_no": 0,
            }
            line |= {"client": (booking["client"] or "").strip(" ").upper()}
            line |= {"invoice_key": pending["locator"] + "-C" * (key[0] == "service")}
            line |= {"base_used": 0, "rate_used": 0}
            yield line | {"origin": "item", "amount": item["fare"]}
            if key[0] == "service":
                yield from self._service_fees(line, rules)
                continue
            yield from (
                line | fee for fee in generated_fees[key] if fee["origin"] == "supplied"
            )
            has_card = filled((item["card1"] or {}).get("card_type"))
            method = filled(item["method"]) or ("TC" if has_card else "EFE")
            if ("METHOD", item["fee_method"]) in self._master:
                method = item["fee_method"]
            for fee in admin_fees[key]:
                yield line | fee | {"origin": "admin", "on_credit": method == "TC"}
            for fee in rule_fees[key]:
                fee_fields = {
                    "base_used": fee["basis"] or 0,
                    "rate_used": fee["percent"] or 0,
                }
                fee_fields |= {
                    "origin": "rule",
                    "concept": fee["fee_concept"],
                    "amount": fee["amount"],
                }
                yield line | fee_fields | {
                    "on_credit": tenders[key][0]["side"] == "credit"
                }

    def _service_fees(self, line, rules):
        item = line["item"]
        booking = line["booking"]
        fees = {}
        match_fields = ("airline", "tour_code", "method", "service_type", "currency")
        match_values = {name: item.get(name) for name in match_fields} | {
            "client": line["client"]
        }
        match_values |= {name: booking[name] for name in ("branch", "implant")}
        parts = ("fare", "vat", "other")
        cash, credit = (
            sum(item[f"{part}_{side}"] or 0 for part in parts)
            for side in AMOUNT_FIELDS[1:]
        )
        for rule in rules:
            if rule["item_concept"] is None or rule["item_concept"] != item["concept"]:
                continue
            if rule["scope"] in (None, 3, booking["scope"]) and all(
                filled(rule[name]) in (None, value)
                for name, value in match_values.items()
            ):
                fee = {"origin": "rule", "concept": rule["fee_concept"]} | self._price(
                    rule, item
                )
                fees.setdefault((fee["concept"], fee["amount"]), fee)
        return [
            line | fee | {"on_credit": cash == 0 != credit} for fee in fees.values()
        ]

    def _price(self, rule, item):
        parts = ["fare"] if rule["base"] == 0 else ["fare", "vat", "other"]
        basis = sum((item[part] or 0 for part in parts), Decimal(0))
        prices = filter(
            None, self._accounts.get(rule["client"], {}).get("prices") or []
        )
        negotiated_prices = [
            x["amount"]
            for x in prices
            if x["amount"]
            and x["inactive"] is False
            and x["concept"] == (rule["fee_concept"] or 0)
        ]
        if negotiated_prices or (rule["amount"] or 0) > 0:
            flat_amount = [*negotiated_prices, rule["amount"]][0]
        elif rule["base"] == 2:
            return {"amount": round_to_cents(item["commission"] or Decimal(0))}
        elif (rate := rule["rate"] or 0) > 0:
            return {
                "amount": round_to_cents(basis * rate / 100),
                "base_used": basis,
                "rate_used": rate,
            }
        else:
            bands = filter(None, rule["bands"] or [] if rule["base"] in (0, 1) else [])
            valid_bands = [x for x in bands if None not in (x["above"], x["up_to"])]
            flat_amount = next(
                (x["amount"] for x in valid_bands if x["above"] < basis <= x["up_to"]),
                0,
            )
        rate, currency = 1, rule["fee_currency"]
        needs_conversion = item["currency"] is not None and currency not in (
            None,
            "LOC",
            item["currency"],
        )
        if flat_amount and needs_conversion:
            fx_rates = filter(
                None, self._master.get(("CURRENCY", currency), {}).get("rates") or []
            )
            valid_rates = [x for x in fx_rates if None not in x.values()]
            valid_rates = sort_rows(
                [x for x in valid_rates if x["valid_from"] <= DEFAULT_CONFIG.run_day],
                "valid_from",
            )
            rate = valid_rates[-1]["rate"] if valid_rates else None
        return {
            "amount": (
                None
                if rate is None
                else round_to_cents(Decimal(flat_amount or 0) * rate)
            )
        }

    def _numbered(self, lines):
        for line in lines:
            line["block"] = {"item": 0, "rule": 2}.get(line["origin"], 1)
            line["is_admin"] = line["origin"] == "admin"
        sort_keys = (
            "invoice_key block kind item_id is_admin fee_no concept amount".split()
        )
        lines, parents = sort_rows(lines, *sort_keys), {}
        for _, invoice_lines in groupby(lines, itemgetter("invoice_key")):
            for number, line in enumerate(invoice_lines, start=1):
                key = line["kind"], line["item_id"]
                line |= {"line_no": number, "parent_line": parents.get(key)}
                parents.setdefault(key, number)
        return lines

    def _charges_by_line(self):
        source_charges = group_by_item(
            sort_rows(table(self._dir, "booking_charges"), "seq", "charge_id")
        )
        defaults = group_by_item(run_job_sql(self._dir, "default_charges"))
        schedule_keys = {(line["concept"], line["client"]) for line in self._lines}
        schedules = resolve_schedules(schedule_keys, self._dir, self._scratch)
        for line in self._lines:
            key = (line["kind"], line["item_id"]) if line["origin"] == "item" else ()
            schedule = schedules[line["concept"], line["client"]]
            if line["client"] not in self._accounts:
                concept_schedule = (
                    self._master.get(("CONCEPT", line["concept"]), {}).get("schedule")
                    or []
                )
                schedule = list(
                    {str(entry): entry for entry in concept_schedule if entry}.values()
                )
            line_charges = [
                row | {"kind": CHARGE_KINDS.get(row["kind"])}
                for row in source_charges[key]
            ]
            for charge in line_charges:
                if charge["kind"] in ("D", "R"):
                    charge |= {
                        side: charge[side] and -charge[side] for side in AMOUNT_FIELDS
                    }
            yield apply_taxes(
                line_charges
                or resolve_line_charges(line, by("code", defaults[key]), schedule)
            )

    def _paid(self, line, source_payments):
        item, origin = line["item"], line["origin"]
        card, fee_card = self._cards(line)
        if origin == "item":
            slots = [
                (card, item["pay1"] or 0),
                (item["card2"] or {}, item["pay2"] or 0),
            ]
            slots = slots if item["pay1"] or item["pay2"] else [({}, item["fare"] or 0)]
            return [
                (row["method"], row["card"], row["amount"]) for row in source_payments
            ] or [
                (
                    ("TC", slot_card, amount)
                    if filled(slot_card.get("card_type"))
                    else ("EFE", None, amount)
                )
                for slot_card, amount in slots
                if amount > 0
            ]
        if origin == "admin":
            card = {
                name: filled(fee_card.get(name)) or card.get(name)
                for name in CARD_FIELDS
            }
        card_master = self._master.get(("CARD", card.get("card_type")))
        stored_card = self._accounts.get(line["client"], {}).get("stored_card")
        if origin != "rule":
            tender = ("TC", card) if card_master else ("EFE", None)
        elif ("METHOD", item.get("fee_method")) in self._master:
            is_chargeable = ("CARD", fee_card.get("card_type")) in self._master
            tender = item["fee_method"], (
                fee_card | {"auth_code": None} if is_chargeable else None
            )
        elif (
            line["kind"] == "air"
            and card_master
            and card_master["lodge"]
            and stored_card
        ):
            tender = stored_card["method"], stored_card
        else:
            tender = "EFE", None
        return [(*tender, line["amount"])]

    def _cards(self, line):
        item = line["item"]
        card_auth = line["booking"]["card_auth"] or {}
        card = dict(item["card1"] or {})
        fee_card = dict(item.get("fee_card") or {})
        if line["kind"] == "air":
            is_lodge_card = self._master.get(("CARD", card.get("card_type")), {}).get(
                "lodge"
            )
            existing_code = filled(card.get("auth_code"))
            auth_code = filled(card_auth.get("air_code")) or existing_code
            card["auth_code"] = (
                item["ticket_number"]
                if is_lodge_card and not existing_code
                else auth_code
            )
            fee_card["auth_code"] = filled(card_auth.get("fee_code")) or fee_card.get(
                "auth_code"
            )
            if card_auth:
                card["card_number"] = card_auth["card_number"]
                fee_card |= {name: card_auth[name] for name in CARD_FIELDS[:2]}
        return card, fee_card


def resolve_line_charges(line, defaults, schedule):
    overridden_codes = (
        "TAR",
        "OTR",
        "IVA",
        "IVR",
        None,
        *(("TUA", "CMB") if defaults else ()),
    )
    if not defaults:
        side = "credit" if line["on_credit"] else "cash"
        defaults = {
            code: dict.fromkeys(AMOUNT_FIELDS, 0) for code in ("TAR", "OTR", "IVA")
        }
        defaults["TAR"] |= {"amount": line["amount"], side: line["amount"]}
    reduced_rates = [
        x["rate"] for x in schedule if x["code"] == "IVR" and x["rate"] is not None
    ]
    if line["concept"] in ("CAN", "CAI"):
        reduced_rates = [5] if line["booking"]["scope"] == 2 else []
    vat = (
        {"code": "IVR", "rate": max(reduced_rates)}
        if reduced_rates
        else {"code": "IVA", "rate": 19}
    )
    vat |= {"kind": "I", "parent_code": "TAR"}
    charges = [
        amounts | (vat if code == "IVA" else {"code": code, "kind": "C"})
        for code, amounts in defaults.items()
    ]

    extra_charges = [x for x in schedule if x["code"] not in overridden_codes]
    remaining = sum(
        x["amount"] or 0 for x in charges + extra_charges if x["kind"] == "C"
    )
    for entry in sort_rows(
        extra_charges, "seq", "code", "amount", "rate", "kind", "parent_code"
    ):
        amount = entry["amount"]
        if entry["kind"] in ("D", "R") and amount is not None:
            amount = -min(amount, max(remaining, 0))
            remaining += amount
        charges.append(entry | {"amount": amount, "cash": amount, "credit": 0})
    return charges


def apply_taxes(charges):
    taxable_charges = [
        x for x in charges if x["kind"] == "C" and x["amount"] and x["code"] is not None
    ]
    for tax in charges:
        if tax["kind"] == "I" and tax["rate"] and not tax["amount"]:
            for parent in [
                x for x in taxable_charges if x["code"] == tax["parent_code"]
            ][:1]:
                tax |= {
                    s: parent[s] and round_to_cents(parent[s] * tax["rate"] / 100)
                    for s in AMOUNT_FIELDS
                }
    return charges
