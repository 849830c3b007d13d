"""Runnable jobs over a data folder.

Each function takes a Spark session and the folder that holds the freight tables, runs one
operator with its business defaults and returns the result DataFrame (lazily; nothing is
collected). Write jobs return the rows they report; archiving and the nightly close also write
their changed tables below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulwise.operators import (batch, billing, customers, drivers, driving, integrity, order_desk, orders,
                                pricing, reports, shipments)
from haulwise.plans import closing
from haulwise.session import checkpoint_dir, work_dir
from haulwise.sources.tables import load, write_snapshot


# ----------------------------------------------------------------------------- pricing

def price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiered price of every order at the snapshot time, keeping existing costs."""
    t = load(spark, data_dir)
    return pricing.price_orders(t["freight_orders"], t["accounts"], t["rate_rules"])


# ----------------------------------------------------------------------------- billing

def create_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """New invoices for Delivered orders that have none."""
    t = load(spark, data_dir)
    return billing.create_invoices(t["freight_orders"], t["invoices"], t["accounts"],
                                   t["rate_rules"]).result


def apply_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received payments applied to invoices, one row per receipt."""
    t = load(spark, data_dir)
    return billing.apply_payments(t["payments"], t["invoices"], t["accounts"]).result


def apply_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount requests applied to orders and their latest open invoice."""
    t = load(spark, data_dir)
    return billing.apply_discounts(t["order_requests"], t["freight_orders"], t["invoices"],
                                   t["accounts"], t["rate_rules"]).result


def customer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's balance recomputed from open invoices, with a drift flag."""
    t = load(spark, data_dir)
    return billing.customer_balances(t["accounts"], t["invoices"])


def outstanding_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open invoices with balance due and days overdue."""
    t = load(spark, data_dir)
    return billing.outstanding_invoices(t["invoices"], t["accounts"])


def invoice_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open receivables per account by days past due at the snapshot time."""
    t = load(spark, data_dir)
    return billing.invoice_aging(t["invoices"], t["accounts"])


def monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """December 2024 statement lines of every account."""
    t = load(spark, data_dir)
    return billing.monthly_statement(t["accounts"], t["invoices"], t["payments"])


def invoice_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """All invoices with account, order and payment details."""
    t = load(spark, data_dir)
    return billing.invoice_detail(t["invoices"], t["accounts"], t["freight_orders"], t["payments"])


def revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of the second half of 2024."""
    t = load(spark, data_dir)
    return billing.revenue_report(t["invoices"])


def revenue_report_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with an estimated distinct-account count."""
    t = load(spark, data_dir)
    return billing.revenue_report_approx(t["invoices"])


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders billed more than once."""
    t = load(spark, data_dir)
    return billing.duplicate_invoices(t["invoices"])


def billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that were billed too little, too much, too early, repeatedly or never."""
    t = load(spark, data_dir)
    return billing.billing_reconciliation(t["freight_orders"], t["invoices"])


def lane_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight lanes compared year by year."""
    t = load(spark, data_dir)
    return reports.lane_report(t["freight_orders"], t["shipments"])


def repeated_payment_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment references used by more than one receipt."""
    t = load(spark, data_dir)
    return billing.repeated_payment_references(t["payments"])


# ----------------------------------------------------------------------------- reports

def daily_shipment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment outcomes per assigned day."""
    t = load(spark, data_dir)
    return reports.daily_shipment_report(t["shipments"], t["freight_orders"])


def daily_failed_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed shipments with customer, driver and destination."""
    t = load(spark, data_dir)
    return reports.daily_failed_shipments(t["shipments"], t["freight_orders"], t["accounts"],
                                          t["drivers"])


def driver_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver performance over the month before the snapshot."""
    t = load(spark, data_dir)
    return reports.driver_performance(t["drivers"], t["shipments"], t["freight_orders"])


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """December 2024 driver scorecard."""
    t = load(spark, data_dir)
    return reports.driver_scorecard(t["drivers"], t["shipments"], t["freight_orders"])


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 active accounts by delivered revenue in the last quarter."""
    t = load(spark, data_dir)
    return reports.customer_activity(t["accounts"], t["freight_orders"], t["invoices"])


def delayed_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late active shipments at the snapshot time."""
    t = load(spark, data_dir)
    return reports.delayed_shipments(t["shipments"], t["freight_orders"], t["accounts"],
                                     t["drivers"])


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row operations dashboard at the snapshot time."""
    t = load(spark, data_dir)
    return reports.dashboard_kpis(t["freight_orders"], t["shipments"], t["drivers"], t["vehicles"])


# ----------------------------------------------------------------------------- loading, checks

def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, normalised, de-duplicated snapshot of every table, with counts per table.

    The snapshot goes to a fresh folder under the session's shared checkpoint folder when one
    is configured; otherwise only the counts are computed.
    """
    root = checkpoint_dir(spark)
    target = work_dir(spark, "snapshots") if root else None
    return integrity.load_tables(spark, data_dir, target)


def settings_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known setting with the value in effect."""
    return integrity.settings_lookup(load(spark, data_dir)["settings"])


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, reference, not-null and length violations in the state tables."""
    return integrity.check_constraints(load(spark, data_dir))


# ----------------------------------------------------------------------------- customers

def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of every account."""
    return customers.customer_lookup(load(spark, data_dir)["accounts"])


def search_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All accounts in the search layout, by company name."""
    return customers.search_customers(load(spark, data_dir)["accounts"])


def active_customer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active accounts for order entry."""
    return customers.active_customer_list(load(spark, data_dir)["accounts"])


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's orders of the last year with line count and latest shipment."""
    t = load(spark, data_dir)
    return customers.customer_order_history(t["freight_orders"], t["order_lines"], t["shipments"],
                                            t["drivers"])


# ----------------------------------------------------------------------------- orders

def order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order as one nested row with its lines and shipments."""
    t = load(spark, data_dir)
    return orders.order_detail(t["freight_orders"], t["accounts"], t["order_lines"], t["shipments"],
                               t["drivers"], t["vehicles"])


def search_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 newest order rows (one per shipment attempt)."""
    t = load(spark, data_dir)
    return orders.search_orders(t["freight_orders"], t["accounts"], t["shipments"], t["drivers"])


def pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pending-order queue at the snapshot time."""
    t = load(spark, data_dir)
    return orders.pending_orders(t["freight_orders"], t["accounts"])


def customer_orders_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of every account's orders."""
    t = load(spark, data_dir)
    return orders.customer_orders_page(t["freight_orders"], t["invoices"])


def order_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed screen actions for every order."""
    t = load(spark, data_dir)
    return orders.order_actions(t["freight_orders"], t["shipments"])


def order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-order requests validated, credit-checked, created and priced."""
    t = load(spark, data_dir)
    return order_desk.order_intake(t["order_requests"], t["accounts"], t["rate_rules"],
                                   t["freight_orders"], t["order_lines"]).result


def apply_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and cancel requests decided by the order state machine."""
    t = load(spark, data_dir)
    return order_desk.apply_order_status(t["order_requests"], t["freight_orders"], t["shipments"],
                                         t["drivers"], t["vehicles"], t["invoices"], t["accounts"],
                                         t["rate_rules"]).result


def order_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows of the order changes made by the status requests."""
    t = load(spark, data_dir)
    return order_desk.order_audit_trail(t["order_requests"], t["freight_orders"], t["shipments"],
                                        t["drivers"], t["vehicles"], t["invoices"], t["accounts"],
                                        t["rate_rules"])


def assign_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignment requests resolved in request order."""
    t = load(spark, data_dir)
    return order_desk.assign_orders(t["order_requests"], t["freight_orders"], t["drivers"],
                                    t["vehicles"], t["shipments"]).result


# ----------------------------------------------------------------------------- shipments

def shipment_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking rows for the shipments of every order."""
    t = load(spark, data_dir)
    return shipments.shipment_tracking(t["shipments"], t["freight_orders"], t["drivers"], t["vehicles"],
                                       order_ids=t["freight_orders"].select("order_id"))


def active_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dispatch board at the snapshot time."""
    t = load(spark, data_dir)
    return shipments.active_shipments(t["shipments"], t["freight_orders"], t["accounts"], t["drivers"],
                                      t["vehicles"])


def overweight_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active shipments heavier than their vehicle allows."""
    t = load(spark, data_dir)
    return shipments.overweight_assignments(t["shipments"], t["freight_orders"], t["vehicles"])


def apply_shipment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment events applied to shipments and cascaded to orders."""
    t = load(spark, data_dir)
    return shipments.apply_shipment_events(t["shipment_events"], t["shipments"], t["freight_orders"],
                                           t["drivers"], t["vehicles"]).result


def cascade_shipment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order statuses derived from the shipment status changes in the event feed."""
    t = load(spark, data_dir)
    return shipments.cascade_shipment_status(t["shipment_events"], t["shipments"],
                                             t["freight_orders"]).result


# ----------------------------------------------------------------------------- drivers

def available_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers free to dispatch at the snapshot time."""
    t = load(spark, data_dir)
    return drivers.available_drivers(t["drivers"], t["vehicles"], t["shipments"])


def driver_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every driver's days from 18 to 31 December 2024."""
    t = load(spark, data_dir)
    return drivers.driver_schedule(t["drivers"], t["shipments"])


def repeated_license_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence numbers held by more than one driver."""
    return drivers.repeated_license_numbers(load(spark, data_dir)["drivers"])


def update_driver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every driver's last known position after all GPS pings."""
    t = load(spark, data_dir)
    return drivers.update_driver_locations(t["gps_pings"], t["drivers"]).result


def driver_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driving time per driver and day against the limit in the settings."""
    t = load(spark, data_dir)
    return driving.driver_hours(t["shipments"], t["drivers"], driving.hours_limit(t["settings"]))


def driver_gps_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Miles by GPS and miles logged on shipments, per driver and day."""
    t = load(spark, data_dir)
    return driving.driver_gps_miles(t["gps_pings"], t["drivers"], t["shipments"])


# ----------------------------------------------------------------------------- batch

def end_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly close for 1 January 2025, written below a new folder."""
    return closing.close_day(load(spark, data_dir), work_dir(spark, "end-of-day"), "2025-01-01")


def archive_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move orders due for the archive; the live and the archive table are written together."""
    out = batch.archive_orders(load(spark, data_dir)["freight_orders"])
    write_snapshot(out.tables, work_dir(spark, "archive"))
    return out.result


def reprice_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-pricing of all Pending orders at current rates (a dry run)."""
    t = load(spark, data_dir)
    return batch.reprice_orders(t["freight_orders"], t["accounts"], t["rate_rules"]).result


def cleanup_inconsistencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the inconsistencies the clean-up job would repair (a dry run)."""
    t = load(spark, data_dir)
    return batch.cleanup_inconsistencies(t["order_lines"], t["freight_orders"], t["drivers"],
                                         t["vehicles"], t["shipments"]).result
