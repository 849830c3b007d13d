"""Worked cases for reports and lookups on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from haulwise.operators import billing, customers, drivers, shipments
from tests.builders import frame


def _drivers(spark, ids):
    return frame(spark, "drivers", [dict(driver_id=i, first_name=f"F{i}", last_name=f"L{i}", status="Available",
                                         total_miles_driven=0) for i in ids])


def _delivered(sid, driver, pickup, delivery, order=None):
    return dict(shipment_id=sid, order_id=order or sid, driver_id=driver, vehicle_id=1,
                assigned_date="2024-12-10 08:00:00", status="Delivered",
                actual_pickup_time=pickup, actual_delivery_time=delivery)


def test_tracking_eta(spark):
    ships = frame(spark, "shipments", [
        dict(shipment_id=1, order_id=1, driver_id=1, vehicle_id=1, assigned_date="2025-01-02 07:00:00",
             status="InTransit", start_time="2025-01-02 08:00:00"),
        dict(shipment_id=2, order_id=2, driver_id=1, vehicle_id=1, assigned_date="2025-01-02 07:00:00",
             status="PickedUp")])
    o = frame(spark, "freight_orders", [
        dict(order_id=1, account_id=1, order_date="2025-01-01 00:00:00", status="InTransit", estimated_miles=149,
             priority="N", is_billed=False, is_hazmat=False, discount_pct=0),
        dict(order_id=2, account_id=1, order_date="2025-01-01 00:00:00", status="PickedUp",
             priority="N", is_billed=False, is_hazmat=False, discount_pct=0)])
    v = frame(spark, "vehicles", [dict(vehicle_id=1, license_plate="P1", status="InUse", current_mileage=0,
                                       vehicle_type="Van")])
    d = frame(spark, "drivers", [dict(driver_id=1, first_name="Ana", last_name="Ruiz", status="OnRoute",
                                      total_miles_driven=0)])
    got = {r.shipment_id: r for r in shipments.shipment_tracking(ships, o, d, v, order_ids=[1, 2]).collect()}
    assert got[1].eta == dt.datetime(2025, 1, 2, 10, 0) and got[1].driver == "Ana R."
    assert got[2].eta is None


def test_revenue_grains(spark):
    inv = frame(spark, "invoices", [
        dict(invoice_id=i, account_id=i, order_id=i, invoice_date=d, total_amount=10, paid_amount=4,
             status="Sent", sub_total=10, tax_amount=0, discount_amount=0)
        for i, d in enumerate(["2022-01-01 10:00:00", "2022-01-02 10:00:00", "2022-02-05 10:00:00",
                               "2022-01-05 10:00:00"])])
    week = {(r.year, r.period): r.invoice_count
            for r in billing.revenue_report(inv, "2022-01-01 00:00:00", "2022-12-31 00:00:00", "Week").collect()}
    assert week[(2022, 1)] == 1 and week[(2022, 2)] == 2
    day = {(r.year, r.period): r for r in
           billing.revenue_report(inv, "2022-01-01 00:00:00", "2022-12-31 00:00:00", "Day").collect()}
    assert day[(2022, 5)].invoice_count == 2 and day[(2022, 5)].accounts == 2
    assert day[(2022, 5)].outstanding == Decimal("12")


def test_search_wildcards_and_sort(spark):
    a = frame(spark, "accounts", [
        dict(account_id=1, company_name="acme Freight", customer_type="R", is_active=True, phone="555-0101"),
        dict(account_id=2, company_name="Beta Co", contact_name="Acme Person", customer_type=" r", is_active=True),
        dict(account_id=3, company_name="Gamma", customer_type="P", is_active=False, phone="555-0199")])
    assert [r.account_id for r in customers.search_customers(a, term="ACME").collect()] == [1, 2]
    assert [r.account_id for r in customers.search_customers(a, term="555-01_9").collect()] == [3]
    assert [r.account_id for r in customers.search_customers(a, customer_type="r", sort_dir="DESC").collect()] == [2, 1]
    assert [r.account_id for r in customers.search_customers(a, is_active=False).collect()] == [3]


def test_schedule_days_and_reversed_range(spark):
    ships = frame(spark, "shipments", [
        dict(shipment_id=7, order_id=1, driver_id=1, vehicle_id=1, assigned_date="2024-12-23 09:00:00",
             status="Cancelled"),
        dict(shipment_id=5, order_id=2, driver_id=1, vehicle_id=1, assigned_date="2024-12-24 09:00:00",
             status="Assigned"),
        dict(shipment_id=3, order_id=3, driver_id=1, vehicle_id=1, assigned_date="2024-12-24 19:00:00",
             status="Delivered")])
    d = _drivers(spark, (1,))
    rows = {r.day: r for r in drivers.driver_schedule(d, ships, "2024-12-21", "2024-12-24").collect()}
    assert rows[dt.date(2024, 12, 21)].day_status == "Weekend"
    mon = rows[dt.date(2024, 12, 23)]
    assert (mon.weekday, mon.day_status, mon.shipments, mon.shipment_ids) == ("Monday", "Available", 0, "7")
    tue = rows[dt.date(2024, 12, 24)]
    assert (tue.day_status, tue.shipments, tue.shipment_ids) == ("Scheduled", 2, "3,5")
    assert drivers.driver_schedule(d, ships, "2024-12-24", "2024-12-21").count() == 0


def test_approximate_accounts_error_bound(spark):
    # Made-up invoices: March has 20,000 distinct accounts (estimated), April has 30 (exact).
    from pyspark.sql import functions as F
    big = (spark.range(0, 40_000).select(
        (F.col("id") + 1).alias("invoice_id"), (F.col("id") % 20_000).alias("account_id"),
        F.col("id").alias("order_id"), F.lit("2024-03-15 10:00:00").cast("timestamp_ntz").alias("invoice_date")))
    small_month = (spark.range(0, 90).select(
        (F.col("id") + 100_000).alias("invoice_id"), (F.col("id") % 30).alias("account_id"),
        F.col("id").alias("order_id"), F.lit("2024-04-15 10:00:00").cast("timestamp_ntz").alias("invoice_date")))
    inv = big.unionByName(small_month).select(
        "invoice_id", "account_id", "order_id", "invoice_date",
        F.lit(None).cast("timestamp_ntz").alias("due_date"), F.lit(10).cast("decimal(19,4)").alias("sub_total"),
        F.lit(0).cast("decimal(19,4)").alias("tax_amount"), F.lit(0).cast("decimal(19,4)").alias("discount_amount"),
        F.lit(10).cast("decimal(19,4)").alias("total_amount"), F.lit(0).cast("decimal(19,4)").alias("paid_amount"),
        F.lit("Sent").alias("status"))
    got = {(r.year, r.period): r for r in billing.revenue_report_approx(
        inv, "2024-01-01 00:00:00", "2024-12-31 00:00:00").collect()}
    assert abs(got[(2024, 3)].accounts - 20_000) <= 0.05 * 20_000
    assert got[(2024, 3)].invoice_count == 40_000
    assert got[(2024, 4)].accounts == 30
