"""Order lookups: detail, search, pending queue, paging and screen actions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulwise.functions.timecalc import hour_boundaries, parse_ts, ts

AS_OF = "2025-01-01 06:00:00"
ORDER_SORT_COLUMNS = ("order_date", "order_id", "total_cost", "status", "company_name")


def _driver_name():
    return F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))


def _ids_filter(df: DataFrame, col: str, ids) -> DataFrame:
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        return df.join(ids.select(col).distinct(), col, "left_semi")
    return df.filter(F.col(col).isin(list(ids)))


def order_detail(orders: DataFrame, accounts: DataFrame, lines: DataFrame, shipments: DataFrame,
                 drivers: DataFrame, vehicles: DataFrame, order_ids=None) -> DataFrame:
    """One nested row per order: header, sorted item lines and shipments (newest first).

    Child rows are grouped per order before the join, so the join is one-to-one.
    """
    o = _ids_filter(orders, "order_id", order_ids)
    lns = (_ids_filter(lines, "order_id", order_ids).groupBy("order_id")
           .agg(F.sort_array(F.collect_list(F.struct("line_id", "description", "quantity",
                                                     "weight_lbs"))).alias("lines")))
    names = drivers.select("driver_id", _driver_name().alias("driver_name"))
    plates = vehicles.select("vehicle_id", "license_plate")
    shp = (_ids_filter(shipments, "order_id", order_ids).join(names, "driver_id").join(plates, "vehicle_id")
           .groupBy("order_id")
           .agg(F.sort_array(F.collect_list(F.struct("assigned_date", "shipment_id", "status",
                                                     "driver_name", "license_plate")),
                             asc=False).alias("_s")))
    shipments_arr = F.transform(F.coalesce(F.col("_s"), F.array()), lambda s: F.struct(
        s["shipment_id"].alias("shipment_id"), s["status"].alias("status"),
        s["assigned_date"].alias("assigned_date"), s["driver_name"].alias("driver_name"),
        s["license_plate"].alias("license_plate")))
    line_type = "array<struct<line_id:bigint,description:string,quantity:int,weight_lbs:decimal(10,2)>>"
    return (o.select("order_id", "account_id", "status", "order_date", "total_cost")
            .join(accounts.select("account_id", "company_name"), "account_id")
            .join(lns, "order_id", "left")
            .join(shp, "order_id", "left")
            .select("order_id", "account_id", "company_name", "status", "order_date", "total_cost",
                    F.coalesce(F.col("lines"), F.array().cast(line_type)).alias("lines"),
                    shipments_arr.alias("shipments")))


def _whole_second(value: str | dt.datetime) -> dt.datetime:
    return parse_ts(value).replace(microsecond=0)


def search_orders(orders: DataFrame, accounts: DataFrame, shipments: DataFrame,
                  drivers: DataFrame, account_id: int | None = None, status: str | None = None,
                  date_from: str | None = None, date_to: str | None = None,
                  driver_id: int | None = None, sort_by: str = "order_date",
                  sort_dir: str = "DESC", max_rows: int = 500) -> DataFrame:
    """Orders with customer and driver name, one row per shipment attempt; top ``max_rows``."""
    if sort_by not in ORDER_SORT_COLUMNS:
        raise ValueError(f"sort_by must be one of {ORDER_SORT_COLUMNS}")
    if sort_dir.upper() not in ("ASC", "DESC"):
        raise ValueError("sort_dir must be ASC or DESC")
    o = orders
    if account_id is not None:
        o = o.filter(F.col("account_id") == account_id)
    if status is not None:
        o = o.filter(F.lower(F.trim(F.col("status"))) == status.strip().lower())
    if date_from is not None:
        o = o.filter(F.col("order_date") >= ts(_whole_second(date_from)))
    if date_to is not None:
        o = o.filter(F.col("order_date") <= ts(_whole_second(date_to)))
    s = shipments.select("shipment_id", "order_id", F.col("status").alias("shipment_status"), "driver_id")
    if driver_id is not None:
        s = s.filter(F.col("driver_id") == driver_id)
        rows = o.join(s, "order_id")
    else:
        rows = o.join(s, "order_id", "left")
    names = drivers.select("driver_id", _driver_name().alias("driver_name"))
    key = F.col(sort_by)
    key = key.desc() if sort_dir.upper() == "DESC" else key.asc()
    return (rows.join(accounts.select("account_id", "company_name"), "account_id")
            .join(names, "driver_id", "left")
            .select("order_id", "account_id", "company_name", "order_date", "status", "total_cost",
                    "shipment_id", "shipment_status", "driver_name")
            .orderBy(key, F.col("order_id"), F.col("shipment_id").asc_nulls_first())
            .limit(max_rows))


def pending_orders(orders: DataFrame, accounts: DataFrame, as_of: str = AS_OF,
                   hours_old: int = 48) -> DataFrame:
    """Pending queue: urgent first, then high, then oldest, with hours waiting."""
    at = ts(as_of)
    hours = hour_boundaries(F.col("order_date"), at)
    rank = F.when(F.col("priority") == "U", 1).when(F.col("priority") == "H", 2).otherwise(3)
    return (orders.filter(F.col("status") == "Pending")
            .select("order_id", "account_id", "order_date", "priority")
            .join(accounts.select("account_id", "company_name"), "account_id")
            .select("order_id", "account_id", "company_name", "order_date", "priority",
                    hours.alias("hours_pending"), (hours > hours_old).alias("is_overdue"))
            .orderBy(rank, F.col("order_date"), F.col("order_id")))


def customer_orders_page(orders: DataFrame, invoices: DataFrame, page_size: int = 50,
                         page: int = 1, status: str | None = None,
                         account_id: int | None = None) -> DataFrame:
    """One page of each account's orders, newest first, with the latest invoice.

    Only the first ``page * page_size`` rows per account are ranked in full: Spark applies
    the row-number limit on each map task before the shuffle, so a very busy account does
    not send all its orders to one task. The per-account total is a plain aggregate.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be positive")
    o = orders
    if status is not None:
        o = o.filter(F.lower(F.trim(F.col("status"))) == status.strip().lower())
    if account_id is not None:
        o = o.filter(F.col("account_id") == account_id)
    o = o.select("account_id", "order_id", "order_date", "status", "total_cost")
    w = Window.partitionBy("account_id").orderBy(F.col("order_date").desc(), F.col("order_id").desc())
    lo, hi = (page - 1) * page_size + 1, page * page_size
    ranked = o.withColumn("row_no", F.row_number().over(w)).filter(F.col("row_no") <= hi) \
        .filter(F.col("row_no") >= lo)
    totals = o.groupBy("account_id").agg(F.count(F.lit(1)).alias("total_rows"))
    latest = (invoices.groupBy("order_id")
              .agg(F.max_by(F.struct("invoice_id", "status"), "invoice_id").alias("_i"))
              .select("order_id", F.col("_i.invoice_id").alias("invoice_id"),
                      F.col("_i.status").alias("invoice_status")))
    return (ranked.join(latest, "order_id", "left").join(totals, "account_id")
            .select("account_id", F.col("row_no").cast("bigint"), "order_id", "order_date", "status",
                    "total_cost", "invoice_id", "invoice_status", "total_rows"))


def order_actions(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Which actions the order screen offers, and the shipment a failure would apply to."""
    moving = (shipments.filter(F.col("status").isin("PickedUp", "InTransit"))
              .groupBy("order_id").agg(F.max("shipment_id").alias("moving_shipment_id")))
    st = F.col("status")
    return (orders.select("order_id", "status").join(moving, "order_id", "left")
            .select("order_id", "status", st.isin("Pending", "Assigned").alias("can_cancel"),
                    st.isin("PickedUp", "InTransit").alias("can_fail"),
                    (st == "InTransit").alias("can_deliver"), "moving_shipment_id"))


# Reference formulations for tests (DuckDB dialect), with the default parameters.
PENDING_ORDERS_SQL = """
SELECT o.order_id, o.account_id, a.company_name, o.order_date, o.priority,
       date_diff('hour', o.order_date, TIMESTAMP '2025-01-01 06:00:00') AS hours_pending,
       date_diff('hour', o.order_date, TIMESTAMP '2025-01-01 06:00:00') > 48 AS is_overdue
FROM freight_orders o JOIN accounts a ON a.account_id = o.account_id
WHERE o.status = 'Pending'
"""

ORDER_ACTIONS_SQL = """
SELECT o.order_id, o.status, o.status IN ('Pending', 'Assigned') AS can_cancel,
       o.status IN ('PickedUp', 'InTransit') AS can_fail, o.status = 'InTransit' AS can_deliver,
       (SELECT max(s.shipment_id) FROM shipments s
         WHERE s.order_id = o.order_id AND s.status IN ('PickedUp', 'InTransit')) AS moving_shipment_id
FROM freight_orders o
"""

CUSTOMER_ORDERS_PAGE_SQL = """
WITH r AS (
  SELECT account_id, order_id, order_date, status, total_cost,
         row_number() OVER (PARTITION BY account_id ORDER BY order_date DESC, order_id DESC) AS row_no,
         count(*) OVER (PARTITION BY account_id) AS total_rows
  FROM freight_orders),
li AS (SELECT order_id, max(invoice_id) AS invoice_id FROM invoices GROUP BY order_id)
SELECT r.account_id, r.row_no, r.order_id, r.order_date, r.status, r.total_cost, li.invoice_id,
       i.status AS invoice_status, r.total_rows
FROM r LEFT JOIN li ON li.order_id = r.order_id LEFT JOIN invoices i ON i.invoice_id = li.invoice_id
WHERE r.row_no BETWEEN 1 AND 50
"""

SEARCH_ORDERS_SQL = """
SELECT o.order_id, o.account_id, a.company_name, o.order_date, o.status, o.total_cost, s.shipment_id,
       s.status AS shipment_status, d.first_name || ' ' || d.last_name AS driver_name
FROM freight_orders o JOIN accounts a ON a.account_id = o.account_id
LEFT JOIN shipments s ON s.order_id = o.order_id LEFT JOIN drivers d ON d.driver_id = s.driver_id
ORDER BY o.order_date DESC, o.order_id, s.shipment_id NULLS FIRST
LIMIT 500
"""

ORDER_DETAIL_SQL = """
WITH l AS (SELECT order_id, list({'line_id': line_id, 'description': description, 'quantity': quantity,
                                  'weight_lbs': weight_lbs} ORDER BY line_id) AS lines
           FROM order_lines GROUP BY order_id),
s AS (SELECT s.order_id,
             list({'shipment_id': s.shipment_id, 'status': s.status, 'assigned_date': s.assigned_date,
                   'driver_name': d.first_name || ' ' || d.last_name, 'license_plate': v.license_plate}
                  ORDER BY s.assigned_date DESC, s.shipment_id DESC) AS shipments
      FROM shipments s JOIN drivers d ON d.driver_id = s.driver_id JOIN vehicles v ON v.vehicle_id = s.vehicle_id
      GROUP BY s.order_id)
SELECT o.order_id, o.account_id, a.company_name, o.status, o.order_date, o.total_cost,
       coalesce(l.lines, []) AS lines, coalesce(s.shipments, []) AS shipments
FROM freight_orders o JOIN accounts a ON a.account_id = o.account_id
LEFT JOIN l ON l.order_id = o.order_id LEFT JOIN s ON s.order_id = o.order_id
"""
