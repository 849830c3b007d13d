"""Account and driver requests against plain one-at-a-time processing of the same tables, and
driving time and mileage against plain sums. Worked rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest

from haulwise.operators import driving, requests
from haulwise.plans import desk, jobs
from haulwise.sources.tables import is_committed, load
from tests.builders import frame
from tests.conftest import data_root


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def rows(spark, folder, name, order=None):
    found = [r.asDict() for r in load(spark, folder)[name].collect()]
    return sorted(found, key=lambda r: r[order]) if order else found


def by_key(df, key="request_id"):
    found = [r.asDict() for r in df.collect()]
    out = {r[key]: r for r in found}
    assert len(out) == len(found)
    return out


def test_accounts_equal_one_at_a_time(spark, folder):
    """Sign-ups, patches and deletions: the table they leave, and the outcome of each kind alone."""
    stored = {r["account_id"]: r for r in rows(spark, folder, "accounts")}
    used = {r["account_id"] for r in rows(spark, folder, "freight_orders")}
    feed = rows(spark, folder, "account_requests", "request_id")
    live = {k: r | {"last_request_id": None} for k, r in stored.items()}
    patched = {k: dict(r) for k, r in stored.items()}
    next_id = max(stored)
    opened, after = {}, {}
    for q in feed:
        action, key = q["action"].strip().lower(), q["account_id"]
        if action == "signup":
            opened[q["request_id"]] = None
            if (q["company_name"] or "").strip(" "):
                next_id += 1
                kind = (q["customer_type"] or "").strip().upper()
                live[next_id] = {c: q.get(c) for c in next(iter(stored.values()))} | {
                    "account_id": next_id, "customer_type": kind if kind in ("R", "P", "C", "G") else "R", "current_balance": 0,
                    "credit_limit": 5000 if q["credit_limit"] is None else q["credit_limit"], "is_active": True,
                    "created_date": q["requested_at"], "last_request_id": q["request_id"]}
                opened[q["request_id"]] = next_id
        elif action == "patch":
            given = {c: q[c] for c in requests.PATCHED if q[c] is not None}
            if key in live:
                live[key] |= given | {"last_request_id": q["request_id"]}
            if key in patched:
                patched[key] |= given
            after[q["request_id"]] = {c: patched[key][c] for c in requests.PATCHED} if key in patched else None
        elif action == "delete" and key in live and key not in used:
            del live[key]
    assert by_key(desk.refresh_accounts(spark, folder), "account_id") == live
    assert {k: r["account_id"] for k, r in by_key(desk.create_customers_result(spark, folder)).items()} == opened
    got = by_key(desk.update_customers_result(spark, folder))
    assert {k: {c: r[c] for c in requests.PATCHED} if r["accepted"] else None for k, r in got.items()} == after


def test_patches_carry_over_runs(spark, monkeypatch):
    monkeypatch.setattr(requests, "RUN", 2)
    accounts = frame(spark, "accounts", [{"account_id": 1, "phone": "0", "city": "A"}])
    feed = frame(spark, "account_requests", [
        {"request_id": 1, "action": " patch", "account_id": 1, "phone": "1"}, {"request_id": 4, "action": "Patch", "account_id": 1, "city": ""},
        {"request_id": 9, "action": "Patch", "account_id": 1}, {"request_id": 10, "action": "Patch"}])
    got = by_key(requests.patch_accounts(accounts, feed))
    assert [(got[i]["phone"], got[i]["city"], got[i]["reason"]) for i in (1, 4, 9, 10)] == [
        ("1", "A", None), ("1", "", None), ("1", "", None), (None, None, "unknown_account")]


def test_drivers_equal_one_at_a_time(spark, folder):
    drivers = {r["driver_id"]: r for r in rows(spark, folder, "drivers")}
    free = {k for k, r in drivers.items() if r["status"].strip().lower() == "available"}
    vehicles = {r["vehicle_id"] for r in rows(spark, folder, "vehicles") if r["status"].strip().lower() == "available"}
    licences = {(r["license_number"] or "").strip().upper() for r in drivers.values()}
    next_id = max(drivers)
    hired, sent = {}, {}
    for q in rows(spark, folder, "driver_requests", "request_id"):
        if q["action"].strip().lower() == "signup":
            if q["first_name"] is None or q["last_name"] is None:
                hired[q["request_id"]] = (None, None)
                continue
            next_id += 1
            own = (q["license_number"] or "").strip().upper()
            hired[q["request_id"]] = (next_id, own != "" and own in licences)
            licences.add(own)
        else:
            driver, vehicle = q["driver_id"], q["vehicle_id"]
            reason = "unknown_driver" if driver not in drivers else None if driver in free else "driver_unavailable"
            got = reason is None and vehicle in vehicles
            if reason is None:
                free.remove(driver)
                vehicles.discard(vehicle)
            warn = reason is None and vehicle is not None and not got
            sent[q["request_id"]] = (reason, got, f"Vehicle {vehicle} not available when assigning driver" if warn else None)
    assert {k: (r["driver_id"], r["license_repeated"]) for k, r in by_key(desk.create_drivers_result(spark, folder)).items()} == hired
    assert {k: (r["reason"], r["vehicle_assigned"], r["warning"]) for k, r in by_key(desk.assign_drivers_result(spark, folder)).items()} == sent


def test_changes_are_written(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(desk, "work_dir", lambda spark, purpose: str(tmp_path / purpose))
    got = desk.assign_drivers_result(spark, tiny_dir)
    tables = f"{tmp_path}/driver-assignments/tables"
    assert is_committed(spark, tables)
    assert {r["status"] for r in spark.read.parquet(f"{tables}/changed_drivers.parquet").collect()} == {"OnRoute"}
    assert spark.read.parquet(f"{tables}/changed_vehicles.parquet").count() == got.where("vehicle_assigned").count()
    assert spark.read.parquet(f"{tables}/rejects.parquet").count() == got.where("not accepted").count()
    assert spark.read.parquet(f"{tmp_path}/driver-assignments/audit_log.parquet").count() == got.where("warning is not null").count()


def test_overlapping_trips_count_once(spark):
    drivers = frame(spark, "drivers", [{"driver_id": 1, "first_name": "Ann", "last_name": "Lee"}])
    times = [("2024-05-01 08:00:00", "2024-05-01 12:00:00"), ("2024-05-01 11:00:00", "2024-05-01 20:00:00"),
             ("2024-05-02 23:59:59.500000", "2024-05-04 00:00:00"), ("2024-05-06 09:00:00", "2024-05-06 09:00:00"), ("2024-05-07 09:00:00", None)]
    trips = frame(spark, "shipments", [{"shipment_id": i, "driver_id": 1, "start_time": a, "end_time": b} for i, (a, b) in enumerate(times)])
    got = sorted(tuple(r) for r in driving.driver_hours(trips, drivers, 12).collect())
    day = lambda n: dt.date(2024, 5, n)
    assert got == [(1, "Ann Lee", day(1), 2, 43200, 12, False), (1, "Ann Lee", day(2), 1, 0, 12, False), (1, "Ann Lee", day(3), 1, 86400, 12, True)]


@pytest.mark.parametrize("value, hours", [(" 12 ", 12), ("0", 10), ("9.5", 10), (None, 10), ("-3", 10)])
def test_hours_limit(spark, value, hours):
    keys = [{"setting_id": 1, "setting_key": "MaxDriverHoursDay", "setting_value": "8"},
            {"setting_id": 2, "setting_key": " maxdriverhoursday ", "setting_value": value}]
    assert driving.hours_limit(frame(spark, "settings", keys)) == hours
    assert driving.hours_limit(frame(spark, "settings", [])) == 10


def test_gps_miles_equal_plain_sums(spark, folder):
    known = {r["driver_id"] for r in rows(spark, folder, "drivers")}
    logged, pings = defaultdict(int), defaultdict(dict)
    for s in rows(spark, folder, "shipments"):
        if s["end_time"]:
            logged[s["driver_id"], s["end_time"].date()] += s["miles_logged"] or 0
    for p in rows(spark, folder, "gps_pings"):
        lat, lng = p["latitude"], p["longitude"]
        if p["driver_id"] in known and None not in (lat, lng) and (lat, lng) != (0, 0) and abs(lat) <= 90 and abs(lng) <= 180:
            pings[p["driver_id"]][p["ping_time"], p["ping_id"]] = (math.radians(lat), math.radians(lng))
    want = {}
    for driver, own in pings.items():
        last = None
        for (at, _), (lat, lng) in sorted(own.items()):
            n, miles = want.get((driver, at.date()), (0, 0.0))
            if last:
                half = math.sin((lat - last[0]) / 2) ** 2 + math.cos(lat) * math.cos(last[0]) * math.sin((lng - last[1]) / 2) ** 2
                miles += 2 * 3958.8 * math.asin(math.sqrt(half))
            want[driver, at.date()], last = (n + 1, miles), (lat, lng)
    got = {(r["driver_id"], r["day"]): r for r in jobs.driver_gps_miles(spark, folder).collect()}
    assert {k: r["pings"] for k, r in got.items()} == {k: n for k, (n, _) in want.items()}
    assert {k: r["logged_miles"] for k, r in got.items()} == {k: logged[k] for k in want}
    assert all(got[k]["gps_miles"] == pytest.approx(miles, abs=1e-6) for k, (_, miles) in want.items())
