"""Shipments: tracking, dispatch board, direct creation and the shipment event feed.

Shipment events (status reports, completions, failures) arrive late and repeated. They are
applied set-wise: counted once per event_id, ordered per shipment by (event_time, event_id)
regardless of arrival, and folded with aggregates (last / first matching event) rather than
row by row. The order status follows the latest event that changed a shipment's status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwise.functions import codes
from haulwise.functions.ids import assign_ids, max_id
from haulwise.functions.timecalc import add_hours, minute_boundaries, ts
from haulwise.operators.billing import Outcome

AS_OF = "2025-01-01 06:00:00"


def _driver_name() -> Column:
    return F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))


def _ids_filter(df: DataFrame, col: str, ids) -> DataFrame:
    if isinstance(ids, DataFrame):
        return df.join(ids.select(col).distinct(), col, "left_semi")
    return df.filter(F.col(col).isin(list(ids)))


def shipment_tracking(shipments: DataFrame, orders: DataFrame, drivers: DataFrame,
                      vehicles: DataFrame, order_ids=None, shipment_ids=None) -> DataFrame:
    """Tracked shipments with a masked driver name and an estimated arrival.

    ``order_ids`` / ``shipment_ids`` are lists or DataFrames of ids; a shipment matching
    either is kept. At least one must be given.
    """
    if order_ids is None and shipment_ids is None:
        raise ValueError("give order_ids or shipment_ids")
    parts = []
    if order_ids is not None:
        parts.append(_ids_filter(shipments, "order_id", order_ids))
    if shipment_ids is not None:
        parts.append(_ids_filter(shipments, "shipment_id", shipment_ids))
    s = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]).dropDuplicates(["shipment_id"])
    o = orders.select("order_id", F.col("status").alias("order_status"), "estimated_miles")
    d = drivers.select("driver_id", F.concat(F.col("first_name"), F.lit(" "),
                                                   F.substring("last_name", 1, 1), F.lit(".")).alias("driver"))
    v = vehicles.select("vehicle_id", "vehicle_type")
    hours = F.coalesce((F.col("estimated_miles") / 50).cast("int"), F.lit(2))
    eta = (F.when(F.col("status") == "Delivered", F.col("actual_delivery_time"))
           .when(F.col("status").isin("PickedUp", "InTransit"), add_hours(F.col("start_time"), hours)))
    return (s.join(o, "order_id").join(d, "driver_id").join(v, "vehicle_id")
            .select("shipment_id", "order_id", "status", "assigned_date", "start_time", "order_status",
                    "driver", "vehicle_type", eta.alias("eta")))


def active_shipments(shipments: DataFrame, orders: DataFrame, accounts: DataFrame,
                     drivers: DataFrame, vehicles: DataFrame, as_of: str = AS_OF,
                     home_base: str | None = None) -> DataFrame:
    """Dispatch board: active shipments, overdue first, then priority letter and due date."""
    at = ts(as_of)
    s = shipments.filter(F.col("status").isin(*codes.ACTIVE_SHIPMENT_STATUSES))
    d = drivers.select("driver_id", _driver_name().alias("driver_name"), "home_base")
    if home_base is not None:
        d = d.filter(F.col("home_base") == home_base)
    overdue = F.coalesce(F.col("required_date") < at, F.lit(False))
    return (s.join(orders.select("order_id", "account_id", "priority", "required_date"), "order_id")
            .join(accounts.select("account_id", "company_name"), "account_id")
            .join(d, "driver_id")
            .join(vehicles.select("vehicle_id", "license_plate"), "vehicle_id")
            .select("shipment_id", "order_id", "company_name", "driver_name", "license_plate", "status",
                    "priority", "required_date",
                    minute_boundaries(F.col("assigned_date"), at).alias("minutes_since_assigned"),
                    overdue.alias("is_overdue"))
            .orderBy(F.col("is_overdue").desc(), F.col("priority"),
                     F.col("required_date").asc_nulls_first(), F.col("shipment_id")))


def overweight_assignments(shipments: DataFrame, orders: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Active shipments whose order weight exceeds the vehicle's capacity."""
    s = shipments.filter(F.col("status").isin(*codes.ACTIVE_SHIPMENT_STATUSES))
    j = (s.select("shipment_id", "order_id", "vehicle_id")
         .join(orders.select("order_id", "total_weight"), "order_id")
         .join(vehicles.select("vehicle_id", "max_weight_lbs"), "vehicle_id"))
    return (j.filter(F.coalesce(F.col("total_weight"), F.lit(0))
                     > F.coalesce(F.col("max_weight_lbs"), F.lit(99999)))
            .select("shipment_id", "order_id", "vehicle_id", "total_weight", "max_weight_lbs"))


def new_shipment_rows(accepted: DataFrame) -> DataFrame:
    """Shipment table rows for accepted requests (shipment_id, order, driver, vehicle, time)."""
    none_ts = F.lit(None).cast("timestamp_ntz")
    none_s = F.lit(None).cast("string")
    return accepted.select(
        "shipment_id", "order_id", "driver_id", "vehicle_id",
        F.col("requested_at").alias("assigned_date"), none_ts.alias("start_time"),
        none_ts.alias("end_time"), F.lit("Assigned").alias("status"),
        none_ts.alias("actual_pickup_time"), none_ts.alias("actual_delivery_time"),
        none_s.alias("failure_reason"), none_s.alias("proof_of_delivery_path"),
        none_s.alias("driver_notes"), F.lit(None).cast("int").alias("miles_logged"))


def create_shipments(requests: DataFrame, orders: DataFrame, shipments: DataFrame) -> Outcome:
    """Create Assigned shipments for orders with no live or delivered shipment.

    ``requests``: request_id, order_id, driver_id, vehicle_id, requested_at. The first request
    per order wins; driver and vehicle are not checked and no other table changes.
    """
    blocking = (shipments.filter(~F.col("status").isin("Cancelled", "Failed"))
                .select("order_id").distinct().withColumn("_blocked", F.lit(True)))
    known = orders.select("order_id", F.lit(True).alias("_known"))
    first = requests.groupBy("order_id").agg(F.min("request_id").alias("_first"))
    r = (requests.join(known, "order_id", "left").join(blocking, "order_id", "left")
         .join(first, "order_id", "left"))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_order"))
              .when(F.col("_blocked"), F.lit("has_shipment"))
              .when(F.col("request_id") != F.col("_first"), F.lit("not_first")))
    r = r.withColumn("reason", reason)
    start = max_id(shipments, "shipment_id", 0)
    ok = assign_ids(r.filter(F.col("reason").isNull()), "request_id", "shipment_id", start).cache()
    cols = ["request_id", "order_id", "accepted", "reason", "shipment_id"]
    result = (ok.withColumn("accepted", F.lit(True)).select(*cols)
              .unionByName(r.filter(F.col("reason").isNotNull())
                           .withColumn("accepted", F.lit(False))
                           .withColumn("shipment_id", F.lit(None).cast("bigint")).select(*cols)))
    return Outcome(result, {"shipments": shipments.unionByName(new_shipment_rows(ok))})


# ----------------------------------------------------------------------------- events

def event_status(kind: Column, new_status: Column) -> Column:
    """Shipment status an event reports: Complete is Delivered, Fail is Failed."""
    k = codes.canonical(kind, codes.EVENT_KINDS)
    return (F.when(k == "Complete", F.lit("Delivered")).when(k == "Fail", F.lit("Failed"))
            .otherwise(codes.canonical(new_status, codes.SHIPMENT_STATUSES)))


def known_events(events: DataFrame, shipments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events of known shipments, once per event_id, with ``ev_status`` and order_id;
    quarantined events of unknown shipments)."""
    ev = (events.dropDuplicates(["event_id"])
          .withColumn("ev_status", event_status(F.col("kind"), F.col("new_status")))
          .withColumn("is_fail", codes.canonical(F.col("kind"), codes.EVENT_KINDS) == "Fail"))
    ship = shipments.select("shipment_id", "order_id", F.col("status").alias("stored_status"))
    return ev.join(ship, "shipment_id"), ev.join(ship, "shipment_id", "left_anti")


def with_changes(ev: DataFrame) -> DataFrame:
    """Flag events whose status differs from the shipment's status just before them."""
    w = Window.partitionBy("shipment_id").orderBy("event_time", "event_id")
    prev = F.coalesce(F.lag("ev_status").over(w), F.col("stored_status"))
    return ev.withColumn("changed", ~F.col("ev_status").eqNullSafe(prev))


def order_status_changes(ev: DataFrame) -> DataFrame:
    """Per touched order, the latest change into a cascaded status.

    Columns: order_id, status, last_event_id, last_event_time.
    """
    ch = with_changes(ev).filter(F.col("changed") & F.col("ev_status").isin(*codes.CASCADED_STATUSES))
    return (ch.groupBy("order_id")
            .agg(F.max_by(F.struct("ev_status", "event_id", "event_time"),
                          F.struct("event_time", "event_id")).alias("_l"))
            .select("order_id", F.col("_l.ev_status").alias("status"),
                    F.col("_l.event_id").alias("last_event_id"),
                    F.col("_l.event_time").alias("last_event_time")))


def cascade_shipment_status(events: DataFrame, shipments: DataFrame,
                            orders: DataFrame | None = None) -> Outcome:
    """Order statuses derived from shipment status changes (no order transition check)."""
    ev, quarantined = known_events(events, shipments)
    result = order_status_changes(ev)
    tables = {}
    audit = None
    if orders is not None:
        upd = result.select("order_id", F.col("status").alias("_new"),
                            F.col("last_event_time").alias("_at"))
        joined = orders.join(upd, "order_id", "left")
        changed = F.col("_new").isNotNull() & (F.col("_new") != F.col("status"))
        audit = joined.filter(changed).select(
            F.lit("freight_orders").alias("table_name"), F.col("order_id").alias("record_id"),
            F.lit("UPDATE").alias("action"),
            F.concat(F.lit("Status="), F.col("status")).alias("old_values"),
            F.concat(F.lit("Status="), F.col("_new")).alias("new_values"),
            F.lit("system").alias("changed_by"), F.col("_at").alias("changed_at"))
        tables["freight_orders"] = (
            joined.withColumn("last_modified_date", F.when(changed, F.col("_at")).otherwise(F.col("last_modified_date")))
            .withColumn("last_modified_by", F.when(changed, F.lit("system")).otherwise(F.col("last_modified_by")))
            .withColumn("status", F.when(changed, F.col("_new")).otherwise(F.col("status")))
            .select(*orders.columns))
    return Outcome(result, tables, rejects=quarantined, audit=audit)


def progress() -> list[Column]:
    """What a shipment's events say of its progress. Repeated events change none of it, nor does
    the order of arrival, so streams use these aggregates too."""
    order = F.struct("event_time", "event_id")
    st = F.col("ev_status")

    def last_time(*statuses: str) -> Column:
        return F.max(F.when(st.isin(*statuses), F.col("event_time")))

    return [F.max_by("ev_status", order).alias("_status"),
            last_time("PickedUp").alias("_pickup"),
            F.min(F.when(st == "InTransit", F.col("event_time"))).alias("_transit"),
            last_time("Delivered").alias("_delivered"),
            last_time("Delivered", "Failed").alias("_end"),
            F.max_by(F.col("miles_logged"), F.when(F.col("miles_logged").isNotNull(), order)).alias("_miles")]


def progressed() -> dict[str, Column]:
    """The fields of a stored shipment, joined with its ``progress`` if it has any."""
    return {
        "status": F.coalesce("_status", "status"),
        "actual_pickup_time": F.coalesce("_pickup", "actual_pickup_time"),
        "start_time": F.coalesce("start_time", "_transit"),
        "actual_delivery_time": F.coalesce("_delivered", "actual_delivery_time"),
        "end_time": F.coalesce("_end", "end_time"),
        "miles_logged": F.coalesce("_miles", "miles_logged"),
    }


def shipment_updates(ev: DataFrame) -> DataFrame:
    """Per shipment, the fields the events set (NULL where no event sets them)."""
    order = F.struct("event_time", "event_id")
    st = F.col("ev_status")
    return (ev.groupBy("shipment_id")
            .agg(*progress(),
                 F.max_by(F.col("notes"), F.when(st == "Failed", order)).alias("_reason"),
                 F.max(F.when(st == "Failed", F.lit(True))).alias("_has_fail"),
                 F.max_by(F.col("pod_path"),
                          F.when((codes.canonical(F.col("kind"), codes.EVENT_KINDS) == "Complete") & F.col("pod_path").isNotNull(), order)).alias("_pod"),
                 F.sort_array(F.collect_list(F.when(~F.col("is_fail") & F.col("notes").isNotNull(),
                                                    F.struct("event_time", "event_id", "notes")))).alias("_notes"),
                 F.max(F.when(F.col("gps_lat").isNotNull() & F.col("gps_lng").isNotNull(),
                              F.struct("event_time", "event_id", "gps_lat", "gps_lng"))).alias("_seen"),
                 F.sum(F.when(F.col("miles_logged") > 0, F.col("miles_logged")).otherwise(0)).alias("_miles_added"),
                 F.max(F.when(st.isin("Delivered", "Failed", "Cancelled"), F.lit(True))).alias("_frees")))


def apply_shipment_events(events: DataFrame, shipments: DataFrame, orders: DataFrame,
                          drivers: DataFrame | None = None,
                          vehicles: DataFrame | None = None) -> Outcome:
    """Apply status reports, completions and failures to shipments, orders, drivers, vehicles."""
    ev, quarantined = known_events(events, shipments)
    upd = shipment_updates(ev)
    s = shipments.join(upd, "shipment_id")
    new_cols = {
        **progressed(),
        "failure_reason": F.when(F.col("_has_fail"), F.col("_reason")).otherwise(F.col("failure_reason")),
        "proof_of_delivery_path": F.coalesce(F.col("_pod"), F.col("proof_of_delivery_path")),
        # Notes follow those the shipment has; concat_ws leaves out what is NULL.
        "driver_notes": F.when(F.size("_notes") > 0, F.concat_ws(" | ", "driver_notes", F.transform("_notes", lambda x: x["notes"])))
        .otherwise(F.col("driver_notes")),
    }
    touched = s.withColumns(new_cols)

    changes = order_status_changes(ev)
    fails = (ev.filter("is_fail").groupBy("order_id")
             .agg(F.max_by(F.struct(F.lit("Failed").alias("ev_status"), "event_id", "event_time"),
                           F.struct("event_time", "event_id")).alias("_f")))
    latest = (changes.select("order_id", F.struct(F.col("status").alias("ev_status"),
                                                 F.col("last_event_id").alias("event_id"),
                                                 F.col("last_event_time").alias("event_time")).alias("_c"))
              .join(fails, "order_id", "full"))
    pick = F.when(F.col("_f").isNull(), F.col("_c")).when(F.col("_c").isNull(), F.col("_f")) \
        .when(F.struct(F.col("_f.event_time"), F.col("_f.event_id"))
              > F.struct(F.col("_c.event_time"), F.col("_c.event_id")), F.col("_f")).otherwise(F.col("_c"))
    order_new = latest.select("order_id", pick.alias("_o")).select(
        "order_id", F.col("_o.ev_status").alias("_order_status"), F.col("_o.event_time").alias("_order_at"))
    result = (touched.join(orders.select("order_id", F.col("status").alias("_stored_order")), "order_id", "left")
              .join(order_new, "order_id", "left")
              .select("shipment_id", "order_id", "status", "start_time", "actual_pickup_time",
                      "actual_delivery_time", "end_time", "miles_logged",
                      F.coalesce(F.col("_order_status"), F.col("_stored_order")).alias("order_status")))

    new_shipments = (shipments.join(touched.select("shipment_id", *[F.col(c).alias(f"_n_{c}") for c in new_cols]),
                                    "shipment_id", "left")
                     .withColumns({c: F.when(F.col("_n_status").isNotNull(), F.col(f"_n_{c}")).otherwise(F.col(c))
                                   for c in new_cols})
                     .select(*shipments.columns))
    changed_order = F.col("_order_status").isNotNull() & (F.col("_order_status") != F.col("status"))
    new_orders = (orders.join(order_new, "order_id", "left")
                  .withColumn("last_modified_date", F.when(changed_order, F.col("_order_at")).otherwise(F.col("last_modified_date")))
                  .withColumn("last_modified_by", F.when(changed_order, F.lit("system")).otherwise(F.col("last_modified_by")))
                  .withColumn("status", F.when(changed_order, F.col("_order_status")).otherwise(F.col("status")))
                  .select(*orders.columns))
    tables = {"shipments": new_shipments, "freight_orders": new_orders}
    per_ship = touched.select("shipment_id", "driver_id", "vehicle_id", "_miles_added", "_frees", "_seen")
    if drivers is not None:
        dm = per_ship.groupBy("driver_id").agg(F.sum("_miles_added").alias("_add"), F.max("_frees").alias("_free"), F.max("_seen").alias("_seen"))
        newer = F.col("_seen").isNotNull() & (F.col("last_location_update").isNull() | (F.col("_seen.event_time") > F.col("last_location_update")))
        place = {"last_known_lat": "gps_lat", "last_known_lng": "gps_lng", "last_location_update": "event_time"}
        tables["drivers"] = (drivers.join(dm, "driver_id", "left")
                             .withColumn("total_miles_driven",
                                         (F.col("total_miles_driven") + F.coalesce(F.col("_add"), F.lit(0))).cast("int"))
                             .withColumn("status", F.when(F.col("_free"), F.lit("Available")).otherwise(F.col("status")))
                             .withColumns({c: F.when(newer, F.col(f"_seen.{new}")).otherwise(F.col(c)) for c, new in place.items()})
                             .select(*drivers.columns))
    if vehicles is not None:
        vm = per_ship.groupBy("vehicle_id").agg(F.sum("_miles_added").alias("_add"), F.max("_frees").alias("_free"))
        tables["vehicles"] = (vehicles.join(vm, "vehicle_id", "left")
                              .withColumn("current_mileage",
                                          (F.col("current_mileage") + F.coalesce(F.col("_add"), F.lit(0))).cast("int"))
                              .withColumn("status", F.when(F.col("_free"), F.lit("Available")).otherwise(F.col("status")))
                              .select(*vehicles.columns))
    audit = ev.filter("is_fail").select(
        F.lit("shipments").alias("table_name"), F.col("shipment_id").alias("record_id"),
        F.lit("FAIL").alias("action"), F.lit(None).cast("string").alias("old_values"),
        F.col("notes").alias("new_values"), F.coalesce(F.col("reported_by"), F.lit("system")).alias("changed_by"),
        F.col("event_time").alias("changed_at"))
    return Outcome(result, tables, rejects=quarantined, audit=audit)


# Reference formulations for tests (DuckDB dialect), with the default parameters.
ACTIVE_SHIPMENTS_SQL = """
SELECT s.shipment_id, s.order_id, a.company_name, d.first_name || ' ' || d.last_name AS driver_name,
       v.license_plate, s.status, o.priority, o.required_date,
       date_diff('minute', s.assigned_date, TIMESTAMP '2025-01-01 06:00:00') AS minutes_since_assigned,
       coalesce(o.required_date < TIMESTAMP '2025-01-01 06:00:00', false) AS is_overdue
FROM shipments s JOIN freight_orders o ON o.order_id = s.order_id JOIN accounts a ON a.account_id = o.account_id
JOIN drivers d ON d.driver_id = s.driver_id JOIN vehicles v ON v.vehicle_id = s.vehicle_id
WHERE s.status IN ('Assigned', 'PickedUp', 'InTransit')
"""

OVERWEIGHT_ASSIGNMENTS_SQL = """
SELECT s.shipment_id, s.order_id, s.vehicle_id, o.total_weight, v.max_weight_lbs
FROM shipments s JOIN freight_orders o ON o.order_id = s.order_id JOIN vehicles v ON v.vehicle_id = s.vehicle_id
WHERE s.status IN ('Assigned', 'PickedUp', 'InTransit')
  AND coalesce(o.total_weight, 0) > coalesce(v.max_weight_lbs, 99999)
"""

SHIPMENT_TRACKING_SQL = """
SELECT s.shipment_id, s.order_id, s.status, s.assigned_date, s.start_time, o.status AS order_status,
       d.first_name || ' ' || left(d.last_name, 1) || '.' AS driver, v.vehicle_type,
       CASE WHEN s.status = 'Delivered' THEN s.actual_delivery_time
            WHEN s.status IN ('PickedUp', 'InTransit')
            THEN s.start_time + to_hours(CAST(coalesce(o.estimated_miles // 50, 2) AS BIGINT)) END AS eta
FROM shipments s JOIN freight_orders o ON o.order_id = s.order_id
JOIN drivers d ON d.driver_id = s.driver_id JOIN vehicles v ON v.vehicle_id = s.vehicle_id
"""

CASCADE_SHIPMENT_STATUS_SQL = """
WITH e AS (
  SELECT DISTINCT ON (event_id) * FROM shipment_events),
k AS (
  SELECT e.event_id, e.shipment_id, e.event_time, s.order_id, s.status AS stored,
         CASE WHEN lower(trim(e.kind)) = 'complete' THEN 'Delivered' WHEN lower(trim(e.kind)) = 'fail' THEN 'Failed'
              ELSE coalesce((SELECT v FROM (VALUES ('Assigned'), ('PickedUp'), ('InTransit'), ('Delivered'),
                                                   ('Failed'), ('Cancelled')) t(v)
                             WHERE lower(v) = lower(trim(e.new_status))), e.new_status) END AS st
  FROM e JOIN shipments s ON s.shipment_id = e.shipment_id),
c AS (
  SELECT *, coalesce(lag(st) OVER (PARTITION BY shipment_id ORDER BY event_time, event_id), stored) AS prev FROM k),
ch AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) AS rn
  FROM c WHERE st IS DISTINCT FROM prev AND st IN ('PickedUp', 'InTransit', 'Delivered', 'Failed', 'Cancelled'))
SELECT order_id, st AS status, event_id AS last_event_id, event_time AS last_event_time FROM ch WHERE rn = 1
"""

APPLY_SHIPMENT_EVENTS_SQL = r"""
WITH e AS (SELECT DISTINCT ON (event_id) * FROM shipment_events),
k AS (
  SELECT e.*, s.order_id, s.status AS stored, lower(regexp_replace(e.kind, '\s+', '', 'g')) = 'fail' AS is_fail,
         CASE WHEN lower(regexp_replace(e.kind, '\s+', '', 'g')) = 'complete' THEN 'Delivered'
              WHEN lower(regexp_replace(e.kind, '\s+', '', 'g')) = 'fail' THEN 'Failed'
              ELSE coalesce((SELECT v FROM (VALUES ('Assigned'), ('PickedUp'), ('InTransit'), ('Delivered'),
                                                   ('Failed'), ('Cancelled')) t(v)
                             WHERE lower(v) = lower(trim(e.new_status))), e.new_status)
         END AS st
  FROM e JOIN shipments s ON s.shipment_id = e.shipment_id),
agg AS (
  SELECT shipment_id, arg_max(st, (event_time, event_id)) AS status,
         max(event_time) FILTER (WHERE st = 'PickedUp') AS pickup,
         min(event_time) FILTER (WHERE st = 'InTransit') AS transit,
         max(event_time) FILTER (WHERE st = 'Delivered') AS delivered,
         max(event_time) FILTER (WHERE st IN ('Delivered', 'Failed')) AS end_t,
         arg_max(miles_logged, (event_time, event_id)) FILTER (WHERE miles_logged IS NOT NULL) AS miles
  FROM k GROUP BY shipment_id),
ch AS (SELECT *, coalesce(lag(st) OVER (PARTITION BY shipment_id ORDER BY event_time, event_id), stored) AS prev
       FROM k),
cand AS (
  SELECT order_id, st, event_time, event_id FROM ch
  WHERE st IS DISTINCT FROM prev AND st IN ('PickedUp', 'InTransit', 'Delivered', 'Failed', 'Cancelled')
  UNION ALL
  SELECT order_id, 'Failed', event_time, event_id FROM k WHERE is_fail),
os AS (SELECT order_id, arg_max(st, (event_time, event_id)) AS order_status FROM cand GROUP BY order_id)
SELECT s.shipment_id, s.order_id, a.status, coalesce(s.start_time, a.transit) AS start_time,
       coalesce(a.pickup, s.actual_pickup_time) AS actual_pickup_time,
       coalesce(a.delivered, s.actual_delivery_time) AS actual_delivery_time,
       coalesce(a.end_t, s.end_time) AS end_time, coalesce(a.miles, s.miles_logged) AS miles_logged,
       coalesce(os.order_status, o.status) AS order_status
FROM agg a JOIN shipments s ON s.shipment_id = a.shipment_id
LEFT JOIN os ON os.order_id = s.order_id LEFT JOIN freight_orders o ON o.order_id = s.order_id
"""
