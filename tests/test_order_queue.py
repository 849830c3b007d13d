"""The queue of order requests against plain one-at-a-time processing of the same tables."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from haulwise.functions.codes import ORDER_STATUSES, ORDER_TRANSITIONS
from haulwise.operators import order_queue
from haulwise.sources.tables import load
from tests.builders import frame
from tests.conftest import data_root

CENT, FOUR = Decimal("0.01"), Decimal("0.0001")


def rounded(x, unit=FOUR):
    return x.quantize(unit, ROUND_HALF_UP)


def clean(x):
    return (x or "").strip(" ")


class Desk:
    """Takes one request after the other and changes the tables at once."""

    def __init__(self, tables):
        self.t = {name: {next(iter(r.values())): dict(r) for r in rows} for name, rows in tables.items()}
        self.rules = tables["rate_rules"]
        self.of_order = {name: defaultdict(list) for name in ("shipments", "invoices")}
        for name, found in self.of_order.items():
            for r in self.t[name].values():
                found[r["order_id"]].append(r)
        self.log = []

    def price(self, o, at, pct):
        kind = clean(self.t["accounts"].get(o["account_id"], {}).get("customer_type")).upper()
        kind, weight = {"G": "R"}.get(kind, kind), o["total_weight"] or 0
        fits = [r for r in self.rules if clean(r["customer_type"]).upper() == kind and r["weight_from"] <= weight < r["weight_to"] and r["is_active"]
                and r["effective_date"] <= at and (r["expiry_date"] is None or r["expiry_date"] > at)]
        rule = max(fits, key=lambda r: (r["effective_date"], r["rule_id"]), default=None)
        base, mile = (rule["base_rate"], rule["per_mile_rate"]) if rule else (Decimal(500), Decimal("0.9"))
        c = rounded((base + (50 if o["estimated_miles"] is None else o["estimated_miles"]) * mile) * Decimal("1.15"))
        c = c + 75 if o["is_hazmat"] else c
        c = rounded(c * {"H": Decimal("1.1"), "U": Decimal("1.25")}.get(clean(o["priority"]).upper(), 1))
        return rounded(rounded(c * (100 - pct) / 100) if pct and pct > 0 else c, CENT), rule is None

    def balance(self, account):
        if account in self.t["accounts"]:
            self.t["accounts"][account]["current_balance"] = sum(
                (i["total_amount"] - i["paid_amount"] for i in self.t["invoices"].values()
                 if i["account_id"] == account and clean(i["status"]).lower() not in ("paid", "void")), Decimal(0))

    def free(self, s):
        for table, key in (("drivers", "driver_id"), ("vehicles", "vehicle_id")):
            if s[key] in self.t[table]:
                self.t[table][s[key]]["status"] = "Available"

    def take(self, q):
        """(order, reason) of one request."""
        kind, o = clean(q["action"]).lower(), self.t["freight_orders"].get(q["order_id"])
        before = (o["status"], o["total_cost"]) if o else ("Pending", None)
        self.no_rate, old_id = False, q["order_id"]
        handler = getattr(self, kind, None) if kind in order_queue.KINDS else lambda q, o: (o, "unknown_action")
        o, reason = handler(q, o)
        if reason is None:
            o["last_modified_date"], o["last_modified_by"] = q["requested_at"], q["requested_by"] or "system"
            if (before[0], before[1] or 0) != (o["status"], o["total_cost"] or 0):
                text = ["Status=%s;TotalCost=%s" % (s, "NULL" if c is None else rounded(c, CENT)) for s, c in (before, (o["status"], o["total_cost"]))]
                self.log.append((q["request_id"], "UPDATE", *text, q["requested_by"] or "system"))
            if self.no_rate:
                self.log.append((q["request_id"], "WARN", None, order_queue.WARN_RATE, "system"))
        return o, reason

    def create(self, q, _):
        f = q["form"] or defaultdict(lambda: None)
        weight, miles, date = clean(f["weight"]), clean(f["miles"]), clean(f["required_date"])
        account = self.t["accounts"].get(f["account_id"])
        if f["account_id"] is None:
            return None, "no_account"
        for end in ("pickup", "delivery"):
            if not clean(f[f"{end}_address"]):
                return None, f"no_{end}_address"
        if not re.fullmatch(r"\+?(\d+(\.\d*)?|\.\d+)", weight) or not re.search("[1-9]", weight):
            return None, "bad_weight"
        if miles and not re.fullmatch(r"[+-]?\d+", miles):
            return None, "bad_miles"
        try:
            date = dt.datetime.strptime(date, "%m/%d/%Y") if date else None
        except ValueError:
            return None, "bad_date"
        if not account or not account["is_active"]:
            return None, "unknown_account"
        weight, miles = rounded(Decimal(weight), CENT), int(miles) if miles else None
        estimate = weight * Decimal("0.5") + (50 if miles is None else miles) * Decimal("0.75")
        if clean(account["customer_type"]).upper() not in ("C", "G") and account["current_balance"] + estimate > account["credit_limit"]:
            return None, "over_credit"
        o = dict.fromkeys(next(iter(self.t["freight_orders"].values()))) | {
            "order_id": max(self.t["freight_orders"]) + 1, "account_id": f["account_id"], "order_date": q["requested_at"], "required_date": date,
            "status": "Pending", "total_weight": weight, "estimated_miles": miles, "priority": clean(f["priority"]).upper() or "N",
            "special_instructions": clean(f["instructions"]) or None, "is_hazmat": bool(f["is_hazmat"]), "is_billed": False, "discount_pct": Decimal(0),
            "created_by": q["requested_by"] or "unknown"}
        for end in ("pickup", "delivery"):
            for c in ("address", "city", "state", "zip"):
                text = f[f"{end}_{c}"]
                o[f"{end}_{c}"] = text and (clean(text).upper() if c == "state" else clean(text))
        o["total_cost"], self.no_rate = self.price(o, q["requested_at"], 0)
        self.t["freight_orders"][o["order_id"]] = o
        return o, None

    def assign(self, q, o):
        if not o or o["status"] != "Pending":
            return o, "not_pending"
        d, v = self.t["drivers"].get(q["driver_id"]), self.t["vehicles"].get(q["vehicle_id"])
        if not d or d["status"] != "Available":
            return o, "driver_unavailable"
        if not v or v["status"] != "Available":
            return o, "vehicle_unavailable"
        o["status"], d["status"], v["status"], v["assigned_driver_id"] = "Assigned", "OnRoute", "InUse", d["driver_id"]
        s = dict.fromkeys(next(iter(self.t["shipments"].values()))) | {
            "shipment_id": max(self.t["shipments"]) + 1, "order_id": o["order_id"], "driver_id": d["driver_id"], "vehicle_id": v["vehicle_id"],
            "assigned_date": q["requested_at"], "status": "Assigned"}
        self.t["shipments"][s["shipment_id"]] = s
        self.of_order["shipments"][o["order_id"]].append(s)
        if (o["total_weight"] or 0) > (99999 if v["max_weight_lbs"] is None else v["max_weight_lbs"]):
            most = Decimal("99999.00") if v["max_weight_lbs"] is None else v["max_weight_lbs"]
            self.log.append((q["request_id"], "WARN", None, f"Weight {o['total_weight']} exceeds vehicle max {most}", q["requested_by"] or "system"))
        return o, None

    def cancel(self, q, o):
        return self.setstatus(q | {"new_status": "Cancelled"}, o)

    def setstatus(self, q, o):
        to = {s.lower(): s for s in ORDER_STATUSES}.get(clean(q["new_status"]).lower())
        if to is None or not o:
            return o, "invalid_status" if to is None else "unknown_order"
        if to not in ORDER_TRANSITIONS.get(o["status"], ()):
            return o, "bad_transition"
        at, mine = q["requested_at"], self.of_order["shipments"][o["order_id"]]
        o["status"] = to
        if to in ("Failed", "Cancelled"):
            for s in mine:
                self.free(s)
        if to == "Delivered":
            for s in mine:
                if s["status"] == "InTransit":
                    self.free(s)
        for s in mine:
            if to == "PickedUp" and s["status"] == "Assigned":
                s["status"], s["actual_pickup_time"] = to, at
            elif to == "InTransit" and s["status"] == "PickedUp":
                s["status"], s["start_time"] = to, s["start_time"] or at
            elif to in ("Delivered", "Failed") and s["status"] in ("InTransit", "PickedUp"):
                s["status"], s["end_time"] = to, at
                if to == "Delivered":
                    s["actual_delivery_time"] = at
                else:
                    s["failure_reason"] = q["notes"]
            elif to == "Cancelled" and s["status"] in ("Assigned", "PickedUp"):
                s["status"] = to
        if q["notes"] is not None:
            o["special_instructions"] = (o["special_instructions"] or "") + f" | {at:%Y-%m-%d %H:%M:%S}: {q['notes']}"
        if to in ("Delivered", "Cancelled"):
            o["shipped_date"] = at if to == "Delivered" else None
        if to == "Delivered" and not self.of_order["invoices"][o["order_id"]]:
            if not o["total_cost"]:
                o["total_cost"], self.no_rate = self.price(o, at, o["discount_pct"])
            off = rounded(o["total_cost"] * o["discount_pct"] / 100, CENT)
            i = dict.fromkeys(next(iter(self.t["invoices"].values()))) | {
                "invoice_id": max(self.t["invoices"]) + 1, "account_id": o["account_id"], "order_id": o["order_id"], "invoice_date": at,
                "due_date": at + dt.timedelta(days=30), "sub_total": o["total_cost"], "tax_amount": Decimal(0), "discount_amount": off,
                "total_amount": o["total_cost"] - off, "paid_amount": Decimal(0), "status": "Draft", "created_by": "system"}
            self.t["invoices"][i["invoice_id"]] = i
            self.of_order["invoices"][o["order_id"]].append(i)
            o["is_billed"] = True
            self.balance(o["account_id"])
        return o, None

    def discount(self, q, o):
        pct = q["discount_pct"]
        if pct is None or not 0 <= pct <= 100:
            return o, "bad_discount"
        if not o:
            return o, "unknown_order"
        o["total_cost"], self.no_rate = self.price(o, q["requested_at"], pct)
        o["discount_pct"] = pct
        open_ = [i for i in self.of_order["invoices"][o["order_id"]] if clean(i["status"]).lower() not in ("paid", "void")]
        if open_:
            i = max(open_, key=lambda i: i["invoice_id"])
            i["sub_total"], i["discount_amount"] = o["total_cost"], rounded(o["total_cost"] * pct / 100, CENT)
            i["total_amount"] = i["sub_total"] - i["discount_amount"]
            self.balance(i["account_id"])
        reason = "" if q["notes"] is None else f"; Reason={q['notes']}"
        self.log.append((q["request_id"], "DISCOUNT", None, f"DiscountPct={pct}{reason}", q["requested_by"] or "system"))
        return o, None


TABLES = ["accounts", "freight_orders", "shipments", "drivers", "vehicles", "invoices", "rate_rules"]


def random_requests(tables, n, seed):
    """Made-up requests on few orders, drivers, vehicles and accounts, so that many hinge on each other."""
    rng = random.Random(seed)
    orders = rng.sample(sorted(r["order_id"] for r in tables["freight_orders"]), 25)
    orders += [max(r["order_id"] for r in tables["freight_orders"]) + i for i in range(1, 30)]
    drivers, vehicles = ([r[k] for r in tables[t] if r["status"] == "Available"][:3] + [-1] for t, k in (("drivers", "driver_id"), ("vehicles", "vehicle_id")))
    accounts = [r["account_id"] for r in tables["accounts"]][:6]
    out = []
    for i in range(n):
        kind = rng.choice(["Create", "Assign", "Assign", "Assign", "SetStatus", "SetStatus", "SetStatus", "SetStatus", " cancel", "DISCOUNT", "Other"])
        q = {"request_id": 3 * i + 1, "requested_at": dt.datetime(2025, 1, 1, 6) + dt.timedelta(minutes=7 * i), "action": kind,
             "requested_by": rng.choice(["ann", None]), "notes": rng.choice([None, "note"])}
        if kind == "Create":
            q["form"] = {"account_id": rng.choice(accounts), "pickup_address": "1 A St", "delivery_address": " 2 B St ", "delivery_state": " tx",
                         "weight": rng.choice(["100", "4000.5", "x"]), "miles": rng.choice(["", "300"]), "priority": rng.choice(["h", None]), "instructions": " "}
        else:
            q["order_id"] = rng.choice(orders)
        if kind == "Assign":
            q |= {"driver_id": rng.choice(drivers), "vehicle_id": rng.choice(vehicles)}
        if kind == "SetStatus":
            q["new_status"] = rng.choice(["PickedUp", "pickedup ", "InTransit", "InTransit", "Delivered", "Delivered", "Failed", "Pending", "OnHold", "Assigned", "Lost"])
        if kind == "DISCOUNT":
            q["discount_pct"] = rng.choice([Decimal("10.00"), Decimal("100.00"), Decimal("101.00"), None])
        out.append(q)
    return out


@pytest.mark.parametrize("folder, seed", [("sf0.001", None), ("odd", None), ("sf0.001", 1), ("sf0.001", 2)])
def test_equals_one_at_a_time(spark, folder, seed, monkeypatch):
    monkeypatch.setattr(order_queue, "RUN", 100)
    t = load(spark, os.path.join(data_root(), folder))
    tables = {name: [r.asDict(True) for r in t[name].collect()] for name in TABLES}
    if seed is not None:
        t = t.with_tables(order_requests=frame(spark, "order_requests", random_requests(tables, 500, seed)))
    desk, expected = Desk(tables), {}
    for q in sorted((r.asDict(True) for r in t["order_requests"].collect()), key=lambda r: r["request_id"]):
        o, reason = desk.take(q)
        expected[q["request_id"]] = (o["order_id"] if o and (reason is None or q["order_id"] is not None) else q["order_id"], reason, o and o["status"])
    worked = order_queue.work_through(t)
    assert {r.request_id: (r.order_id, r.reason, r.order_status) for r in worked.decisions.collect()} == expected
    for name, after in order_queue.tables_after(t, worked).items():
        if name != "order_lines":
            key = after.columns[0]
            got = {r[key]: r.asDict(True) for r in after.collect()}
            wrong = [(r, desk.t[name].get(k)) for k, r in got.items() if r != desk.t[name].get(k)]
            assert not wrong and len(got) == len(desk.t[name]), (name, len(wrong), [(c, wrong[0][0][c], wrong[0][1][c]) for c in wrong[0][0] if wrong[0][0][c] != wrong[0][1][c]])
    log = [(r.request_id, r.action, r.old_values, r.new_values, r.changed_by) for r in order_queue.log_rows(t, worked).collect()]
    assert sorted(log, key=str) == sorted(desk.log, key=str)
