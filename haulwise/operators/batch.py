"""Nightly and maintenance jobs: end of day, archiving, re-pricing and clean-up.

Each returns the summary the job reports plus its changed tables; a dry run is the same plan
with the tables left unwritten, so its figures always equal a real run's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.functions import codes
from haulwise.functions.money import MONEY_TYPE
from haulwise.functions.rows import side_by_side
from haulwise.functions.timecalc import parse_date, parse_ts, ts
from haulwise.operators.billing import Outcome, bill_orders
from haulwise.operators.pricing import price

AS_OF = "2025-01-01 06:00:00"

# Columns of the order archive: the live order columns it keeps, plus archived_date.
ARCHIVE_COLUMNS = ("order_id", "account_id", "order_date", "required_date", "shipped_date", "status",
                   "pickup_address", "pickup_city", "pickup_state", "pickup_zip", "delivery_address",
                   "delivery_city", "delivery_state", "delivery_zip", "total_weight", "priority",
                   "estimated_miles", "total_cost", "is_billed")


def end_of_day(orders: DataFrame, invoices: DataFrame, drivers: DataFrame, shipments: DataFrame,
               accounts: DataFrame, rate_rules: DataFrame, run_date: str | dt.date = "2025-01-01",
               dry_run: bool = False, force_rerun: bool = False,
               completed: set | None = None, include_missing_ship_date: bool = False) -> Outcome:
    """The nightly close for ``run_date``.

    1. bill Delivered, unbilled orders with no invoice shipped in the last 7 days;
    2. mark Draft/Sent/PartialPaid invoices past due and not fully paid as Overdue;
    3. reset OffDuty drivers with no termination date and OnRoute drivers with no active
       shipment to Available;
    4. count Pending orders older than 48 hours.

    A run date already in ``completed`` is skipped unless forced. ``include_missing_ship_date``
    also bills delivered orders whose shipped date was never set.
    """
    day = parse_date(run_date)
    spark = orders.sparkSession
    midnight = dt.datetime.combine(day, dt.time())
    at = ts(midnight)
    skipped = day in {parse_date(c) for c in (completed or set())} and not force_rerun
    header = spark.createDataFrame([(day, skipped, dry_run)], "run_date date, skipped boolean, dry_run boolean")
    if skipped:
        row = header.select("run_date", "skipped", "dry_run", *[F.lit(0).cast("bigint").alias(c) for c in
                                                                 ("billed", "overdue", "drivers_reset", "stale_orders")])
        return Outcome(row, {})

    shipped_recent = F.col("shipped_date") >= ts(midnight - dt.timedelta(days=7))
    if include_missing_ship_date:
        shipped_recent = shipped_recent | F.col("shipped_date").isNull()
    to_bill = (orders.filter((F.col("status") == "Delivered") & ~F.col("is_billed") & shipped_recent)
               .join(invoices.select("order_id"), "order_id", "left_anti"))
    billed = bill_orders(to_bill, orders, invoices, accounts, rate_rules, at, created_by="EOD_BATCH")
    inv1 = billed.tables["invoices"]

    overdue_cond = (F.col("status").isin("Draft", "Sent", "PartialPaid") & (F.col("due_date") < at)
                    & (F.col("paid_amount") < F.col("total_amount")))
    new_invoices = inv1.withColumn("status", F.when(overdue_cond, F.lit("Overdue")).otherwise(F.col("status")))

    busy = (shipments.filter(F.col("status").isin(*codes.ACTIVE_SHIPMENT_STATUSES))
            .select("driver_id").distinct().withColumn("_busy", F.lit(True)))
    d = drivers.join(busy, "driver_id", "left")
    reset = (((F.col("status") == "OffDuty") & F.col("terminated_date").isNull())
             | ((F.col("status") == "OnRoute") & F.col("_busy").isNull()))
    new_drivers = d.withColumn("_reset", reset).withColumn(
        "status", F.when(F.col("_reset"), F.lit("Available")).otherwise(F.col("status")))

    stale_cut = ts(midnight - dt.timedelta(hours=48))
    counts = side_by_side(
        billed.result.agg(F.count(F.lit(1)).alias("billed")),
        inv1.agg(F.count(F.when(overdue_cond, 1)).alias("overdue")),
        new_drivers.agg(F.count(F.when(F.col("_reset"), 1)).alias("drivers_reset")),
        orders.agg(F.count(F.when((F.col("status") == "Pending") & (F.col("order_date") < stale_cut), 1))
                   .alias("stale_orders")))
    row = counts.select(
        F.lit(day).alias("run_date"), F.lit(skipped).alias("skipped"), F.lit(dry_run).alias("dry_run"),
        *[F.col(c).cast("bigint") for c in ("billed", "overdue", "drivers_reset", "stale_orders")])
    tables = {} if dry_run else {
        "freight_orders": billed.tables["freight_orders"], "invoices": new_invoices,
        "accounts": billed.tables["accounts"], "drivers": new_drivers.select(*drivers.columns)}
    audit = None
    if not dry_run:
        steps = [("EOD_START", "start"), ("EOD_BILLED", "billed"), ("EOD_OVERDUE", "overdue"),
                 ("EOD_DRIVERS", "drivers_reset"), ("EOD_STALE", "stale_orders"), ("EOD_COMPLETE", "complete")]
        audit = spark.createDataFrame(
            [("end_of_day", int(day.strftime("%Y%m%d")), action, None, f"step={step};run_date={day}",
              "EOD_BATCH", midnight) for action, step in steps],
            "table_name string, record_id bigint, action string, old_values string, new_values string, "
            "changed_by string, changed_at timestamp_ntz")
    return Outcome(row, tables, audit=audit)


def archive_orders(orders: DataFrame, archive: DataFrame | None = None, as_of: str = AS_OF,
                   days_old: int = 365, dry_run: bool = False) -> Outcome:
    """Move old Delivered and Cancelled orders to the archive; their child rows stay."""
    t = parse_ts(as_of)
    cut = ts(t - dt.timedelta(days=days_old))
    st = F.lower(F.trim(F.col("status")))
    sel = orders.filter(st.isin("delivered", "cancelled") & (F.col("order_date") < cut))
    if archive is not None:
        sel = sel.join(archive.select("order_id"), "order_id", "left_anti")
    result = sel.select("order_id", "account_id", "status", "order_date", "total_cost",
                        ts(t).alias("archived_date"))
    if dry_run:
        return Outcome(result, {})
    rows = sel.select(*ARCHIVE_COLUMNS, ts(t).alias("archived_date"))
    new_archive = rows if archive is None else archive.unionByName(rows)
    live = orders.join(sel.select("order_id"), "order_id", "left_anti")
    return Outcome(result, {"freight_orders": live, "orders_archive": new_archive})


def reprice_orders(orders: DataFrame, accounts: DataFrame, rate_rules: DataFrame,
                   status_filter: str = "Pending", customer_type: str | None = None,
                   as_of: str = AS_OF, dry_run: bool = True) -> Outcome:
    """Force a fresh price on Pending (or Assigned) orders; report count and total change."""
    if status_filter not in ("Pending", "Assigned"):
        raise ValueError("status_filter must be 'Pending' or 'Assigned'")
    sel = orders.filter(F.col("status") == status_filter)
    if customer_type is not None:
        match = accounts.filter(codes.upper_trim(F.col("customer_type")) == customer_type.strip().upper())
        sel = sel.join(match.select("account_id"), "account_id", "left_semi")
    priced = price(sel, accounts, rate_rules, at=as_of, recalculate=True)
    change = F.col("price") - F.coalesce(F.col("total_cost"), F.lit(0))
    row = priced.agg(F.count(F.lit(1)).alias("orders_repriced"),
                     F.coalesce(F.sum(change), F.lit(0)).cast(MONEY_TYPE).alias("total_change")) \
        .select(F.lit(status_filter).alias("status_filter"), "orders_repriced", "total_change")
    if dry_run:
        return Outcome(row, {})
    upd = priced.select("order_id", F.col("price").alias("_new"))
    new_orders = (orders.join(upd, "order_id", "left")
                  .withColumn("last_modified_date", F.when(F.col("_new").isNotNull(), ts(parse_ts(as_of))).otherwise(F.col("last_modified_date")))
                  .withColumn("last_modified_by", F.when(F.col("_new").isNotNull(), "REPRICE").otherwise(F.col("last_modified_by")))
                  .withColumn("total_cost", F.coalesce(F.col("_new"), F.col("total_cost")))
                  .select(*orders.columns))
    text = lambda c: F.concat(F.lit("TotalCost="), F.coalesce(c.cast("string"), F.lit("NULL")))
    audit = priced.filter(~F.col("price").eqNullSafe(F.col("total_cost"))).select(
        F.lit("freight_orders").alias("table_name"), F.col("order_id").alias("record_id"), F.lit("UPDATE").alias("action"),
        text(F.col("total_cost")).alias("old_values"), text(F.col("price")).alias("new_values"),
        F.lit("REPRICE").alias("changed_by"), ts(parse_ts(as_of)).alias("changed_at"))
    return Outcome(row, {"freight_orders": new_orders}, audit=audit)


def cleanup_inconsistencies(lines: DataFrame, orders: DataFrame, drivers: DataFrame,
                            vehicles: DataFrame, shipments: DataFrame, dry_run: bool = True) -> Outcome:
    """Remove orphan item lines, terminate drivers with a termination date, free idle vehicles."""
    orphans = lines.join(orders.select("order_id"), "order_id", "left_anti")
    term = F.col("terminated_date").isNotNull() & (F.col("status") != "Terminated")
    used = (shipments.filter(F.col("status").isin(*codes.ACTIVE_SHIPMENT_STATUSES))
            .select("vehicle_id").distinct().withColumn("_used", F.lit(True)))
    v = vehicles.join(used, "vehicle_id", "left")
    idle = (F.col("status") == "InUse") & F.col("_used").isNull()
    row = side_by_side(orphans.agg(F.count(F.lit(1)).alias("orphan_lines")),
                       drivers.agg(F.count(F.when(term, 1)).alias("drivers_terminated")),
                       v.agg(F.count(F.when(idle, 1)).alias("vehicles_freed"))) \
        .select(*[F.col(c).cast("bigint") for c in ("orphan_lines", "drivers_terminated", "vehicles_freed")])
    if dry_run:
        return Outcome(row, {})
    new_lines = lines.join(orders.select("order_id"), "order_id", "left_semi")
    new_drivers = drivers.withColumn("status", F.when(term, F.lit("Terminated")).otherwise(F.col("status")))
    new_vehicles = (v.withColumn("assigned_driver_id", F.when(idle, F.lit(None).cast("bigint"))
                                 .otherwise(F.col("assigned_driver_id")))
                    .withColumn("status", F.when(idle, F.lit("Available")).otherwise(F.col("status")))
                    .select(*vehicles.columns))
    return Outcome(row, {"order_lines": new_lines, "drivers": new_drivers, "vehicles": new_vehicles})


# Reference formulations for tests (DuckDB dialect), with the default parameters.
ARCHIVE_ORDERS_SQL = """
SELECT order_id, account_id, status, order_date, total_cost, TIMESTAMP '2025-01-01 06:00:00' AS archived_date
FROM freight_orders
WHERE lower(trim(status)) IN ('delivered', 'cancelled')
  AND order_date < TIMESTAMP '2025-01-01 06:00:00' - INTERVAL 365 DAY
"""

CLEANUP_INCONSISTENCIES_SQL = """
SELECT
  (SELECT count(*) FROM order_lines l WHERE NOT EXISTS (SELECT 1 FROM freight_orders o WHERE o.order_id = l.order_id))
    AS orphan_lines,
  (SELECT count(*) FROM drivers WHERE terminated_date IS NOT NULL AND status <> 'Terminated') AS drivers_terminated,
  (SELECT count(*) FROM vehicles v WHERE v.status = 'InUse' AND NOT EXISTS (
     SELECT 1 FROM shipments s WHERE s.vehicle_id = v.vehicle_id AND s.status IN ('Assigned', 'PickedUp', 'InTransit')))
    AS vehicles_freed
"""

END_OF_DAY_SQL = """
SELECT DATE '2025-01-01' AS run_date, false AS skipped, false AS dry_run,
  (SELECT count(*) FROM freight_orders o WHERE o.status = 'Delivered' AND NOT o.is_billed
     AND o.shipped_date >= TIMESTAMP '2024-12-25 00:00:00'
     AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.order_id = o.order_id)) AS billed,
  (SELECT count(*) FROM invoices WHERE status IN ('Draft', 'Sent', 'PartialPaid')
     AND due_date < TIMESTAMP '2025-01-01 00:00:00' AND paid_amount < total_amount) AS overdue,
  (SELECT count(*) FROM drivers d WHERE (d.status = 'OffDuty' AND d.terminated_date IS NULL)
     OR (d.status = 'OnRoute' AND NOT EXISTS (SELECT 1 FROM shipments s WHERE s.driver_id = d.driver_id
                                              AND s.status IN ('Assigned', 'PickedUp', 'InTransit')))) AS drivers_reset,
  (SELECT count(*) FROM freight_orders WHERE status = 'Pending'
     AND order_date < TIMESTAMP '2024-12-30 00:00:00') AS stale_orders
"""
