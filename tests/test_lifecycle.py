"""Order desk and billing rules on small made-up batches."""

from __future__ import annotations

from decimal import Decimal

from haulwise.operators import billing
from haulwise.operators.billing import apply_payments, monthly_statement
from tests.builders import frame

T0 = "2025-01-02 09:00:00"


def _orders(spark, rows):
    base = dict(account_id=1, order_date="2024-12-30 10:00:00", priority="N", is_billed=False,
                is_hazmat=False, discount_pct=0)
    return frame(spark, "freight_orders", [{**base, **r} for r in rows])


def test_payments_status_sequence(spark):
    invoices = frame(spark, "invoices", [
        dict(invoice_id=1, account_id=1, order_id=1, invoice_date=T0, total_amount=100, paid_amount=0,
             status="Draft", sub_total=100, tax_amount=0, discount_amount=0),
        dict(invoice_id=2, account_id=1, order_id=2, invoice_date=T0, total_amount=50, paid_amount=0,
             status=" void", sub_total=50, tax_amount=0, discount_amount=0)])
    payments = frame(spark, "payments", [
        dict(payment_id=1, invoice_id=1, payment_date="2025-01-03 00:00:00", amount=40),
        dict(payment_id=2, invoice_id=1, payment_date="2025-01-04 00:00:00", amount=60),
        dict(payment_id=2, invoice_id=1, payment_date="2025-01-04 00:00:00", amount=60),
        dict(payment_id=3, invoice_id=1, payment_date="2025-01-05 00:00:00", amount=-100),
        dict(payment_id=4, invoice_id=2, payment_date="2025-01-05 00:00:00", amount=5),
        dict(payment_id=5, invoice_id=9, payment_date="2025-01-05 00:00:00", amount=5)])
    out = apply_payments(payments, invoices)
    got = {r.payment_id: r for r in out.result.collect()}
    assert [got[i].status_after for i in (1, 2, 3)] == ["PartialPaid", "Paid", "Paid"]
    assert got[3].paid_after == Decimal("0")
    assert (got[4].accepted, got[4].reason) == (False, "void_invoice")
    assert (got[5].reason, got[5].paid_after) == ("unknown_invoice", None)
    final = {r.invoice_id: (r.paid_amount, r.status) for r in out.tables["invoices"].collect()}
    assert final[1] == (Decimal("0"), "Paid")


def test_statement_running_closing_and_final(spark):
    accounts = frame(spark, "accounts", [dict(account_id=1, company_name="A", customer_type="R")])
    invoices = frame(spark, "invoices", [
        dict(invoice_id=1, account_id=1, order_id=1, invoice_date="2024-12-02 10:00:00", total_amount=100,
             paid_amount=0, status="Draft"),
        dict(invoice_id=2, account_id=1, order_id=2, invoice_date="2024-12-05 10:00:00", total_amount=50,
             paid_amount=0, status="Draft")])
    payments = frame(spark, "payments", [
        dict(payment_id=1, invoice_id=1, payment_date="2024-12-05 10:00:00", amount=120)])
    rows = sorted(monthly_statement(accounts, invoices, payments).collect(), key=lambda r: r.line_no)
    assert [r.reference for r in rows] == ["INV-1", "INV-2", "PMT-1"]
    assert [r.running_balance for r in rows] == [Decimal(100), Decimal(150), Decimal(30)]
    assert {r.closing_balance for r in rows} == {Decimal(150)}
    assert {r.final_balance for r in rows} == {Decimal(30)}


def test_invoice_takes_discount_again_and_rerun_creates_nothing(spark):
    accounts = frame(spark, "accounts", [dict(account_id=1, customer_type="R", current_balance=0)])
    rules = frame(spark, "rate_rules", [])
    orders = _orders(spark, [dict(order_id=1, status="Delivered", total_cost="129.38", discount_pct=10),
                             dict(order_id=2, status="Delivered", total_cost="10.00")])
    invoices = frame(spark, "invoices", [dict(invoice_id=5000, account_id=1, order_id=2, invoice_date=T0,
                                              total_amount=10, paid_amount=0, status="Draft")])
    out = billing.create_invoices(orders, invoices, accounts, rules)
    rows = out.result.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.invoice_id, r.discount_amount, r.total_amount) == (5001, Decimal("12.94"), Decimal("116.44"))
    again = billing.create_invoices(out.tables["freight_orders"], out.tables["invoices"], accounts, rules)
    assert again.result.count() == 0
    assert {a.current_balance for a in out.tables["accounts"].collect()} == {Decimal("126.44")}


def test_payment_reference_dedupe_option(spark):
    invoices = frame(spark, "invoices", [
        dict(invoice_id=1, account_id=1, order_id=1, invoice_date=T0, total_amount=100, paid_amount=0,
             status="Sent", sub_total=100, tax_amount=0, discount_amount=0)])
    payments = frame(spark, "payments", [
        dict(payment_id=1, invoice_id=1, payment_date="2025-01-03 00:00:00", amount=40, reference_number="ach-1"),
        dict(payment_id=2, invoice_id=1, payment_date="2025-01-04 00:00:00", amount=40, reference_number=" ACH-1")])
    plain = {r.payment_id: r.accepted for r in apply_payments(payments, invoices).result.collect()}
    strict = {r.payment_id: r.reason for r in
              apply_payments(payments, invoices, dedupe_references=True).result.collect()}
    assert plain == {1: True, 2: True}
    assert strict == {1: None, 2: "repeated_reference"}


def test_shipment_miles_replace_and_add(spark):
    from haulwise.operators import shipments
    ships = frame(spark, "shipments", [dict(shipment_id=1, order_id=1, driver_id=1, vehicle_id=1,
                                            assigned_date=T0, status="Assigned", miles_logged=5)])
    orders = _orders(spark, [dict(order_id=1, status="Assigned")])
    drivers = frame(spark, "drivers", [dict(driver_id=1, first_name="A", last_name="B", status="OnRoute",
                                            total_miles_driven=100)])
    vehicles = frame(spark, "vehicles", [dict(vehicle_id=1, license_plate="P1", status="InUse", current_mileage=1000)])
    events = frame(spark, "shipment_events", [
        dict(event_id=1, shipment_id=1, event_time="2025-01-02 10:00:00", received_at="2025-01-02 10:01:00",
             kind="Status", new_status="PickedUp", miles_logged=10),
        dict(event_id=2, shipment_id=1, event_time="2025-01-02 12:00:00", received_at="2025-01-02 12:01:00",
             kind="Complete", new_status="Delivered", miles_logged=25),
        dict(event_id=2, shipment_id=1, event_time="2025-01-02 12:00:00", received_at="2025-01-02 12:01:00",
             kind="Complete", new_status="Delivered", miles_logged=25)])
    out = shipments.apply_shipment_events(events, ships, orders, drivers, vehicles)
    r = out.result.first()
    assert (r.status, r.miles_logged, r.order_status) == ("Delivered", 25, "Delivered")
    assert out.tables["drivers"].first().total_miles_driven == 135
    assert out.tables["vehicles"].first().current_mileage == 1035
    assert out.tables["drivers"].first().status == "Available"


def test_second_close_is_refused_and_a_rerun_bills_nothing(spark):
    from haulwise.operators import batch
    accounts = frame(spark, "accounts", [dict(account_id=1, customer_type="R", current_balance=0)])
    rules = frame(spark, "rate_rules", [])
    orders = _orders(spark, [dict(order_id=1, status="Delivered", total_cost="50.00",
                                  shipped_date="2024-12-30 10:00:00")])
    invoices = frame(spark, "invoices", [])
    drivers = frame(spark, "drivers", [dict(driver_id=1, first_name="A", last_name="B", status="OffDuty",
                                            total_miles_driven=0)])
    shipments = frame(spark, "shipments", [])
    first = batch.end_of_day(orders, invoices, drivers, shipments, accounts, rules, run_date="2025-01-01")
    assert tuple(first.result.first())[1:] == (False, False, 1, 0, 1, 0)
    skipped = batch.end_of_day(orders, invoices, drivers, shipments, accounts, rules, run_date="2025-01-01",
                               completed={"2025-01-01"})
    assert skipped.result.first().skipped
    t = first.tables
    again = batch.end_of_day(t["freight_orders"], t["invoices"], t["drivers"], shipments, t["accounts"], rules,
                             run_date="2025-01-01", force_rerun=True)
    assert (again.result.first().billed, again.result.first().drivers_reset) == (0, 0)
