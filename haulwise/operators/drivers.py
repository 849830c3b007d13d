"""Drivers: availability, schedules, licences, locations, sign-up and assignment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulwise.functions import codes
from haulwise.functions.ids import assign_ids, max_id
from haulwise.functions.money import MONEY_TYPE
from haulwise.functions.timecalc import add_days, parse_date, ts, weekday_name
from haulwise.operators.billing import Outcome

AS_OF = "2025-01-01 06:00:00"
MAX_SCHEDULE_DAYS = 90


def available_drivers(drivers: DataFrame, vehicles: DataFrame, shipments: DataFrame,
                      as_of: str = AS_OF, home_base: str | None = None) -> DataFrame:
    """Drivers free to dispatch with licence flag, fleet-wide free vehicles, recent deliveries."""
    at = ts(as_of)
    d = drivers.filter((F.col("status") == "Available") & F.col("terminated_date").isNull())
    if home_base is not None:
        d = d.filter(F.col("home_base") == home_base)
    # One fleet-wide figure, the same on every row: computed once and added as a constant.
    free_vehicles = vehicles.filter(F.col("status") == "Available").count()
    recent = (shipments.filter((F.col("status") == "Delivered")
                               & (F.col("actual_delivery_time") >= add_days(at, -7)))
              .groupBy("driver_id").agg(F.count(F.lit(1)).alias("deliveries_7d")))
    expiring = F.coalesce(F.col("license_expiry_date") < F.timestamp_add("MONTH", F.lit(1), at), F.lit(False))
    return (d.join(recent, "driver_id", "left")
            .select("driver_id", "first_name", "last_name", "home_base", "license_expiry_date",
                    expiring.alias("license_expiring"),
                    F.lit(free_vehicles).cast("bigint").alias("available_vehicles"),
                    F.coalesce(F.col("deliveries_7d"), F.lit(0)).cast("bigint").alias("deliveries_7d"))
            .orderBy("last_name", "first_name", "driver_id"))


def driver_schedule(drivers: DataFrame, shipments: DataFrame, date_from: str = "2024-12-18",
                    date_to: str = "2024-12-31", driver_ids=None) -> DataFrame:
    """One row per driver and day: day state, non-cancelled count and all shipment ids."""
    start, end = parse_date(date_from), parse_date(date_to)
    if (end - start).days + 1 > MAX_SCHEDULE_DAYS:
        raise ValueError(f"the range may span at most {MAX_SCHEDULE_DAYS} days")
    d = drivers.select("driver_id")
    s = shipments.select("shipment_id", "driver_id", "status", "assigned_date")
    if driver_ids is not None:
        d = d.filter(F.col("driver_id").isin(list(driver_ids)))
        s = s.filter(F.col("driver_id").isin(list(driver_ids)))
    if end < start:
        return (d.select("driver_id", F.lit(None).cast("date").alias("day"),
                         F.lit(None).cast("string").alias("weekday"),
                         F.lit(None).cast("string").alias("day_status"),
                         F.lit(None).cast("bigint").alias("shipments"),
                         F.lit(None).cast("string").alias("shipment_ids")).limit(0))
    s = s.filter((F.col("assigned_date") >= ts(dt.datetime.combine(start, dt.time())))
                 & (F.col("assigned_date") < ts(dt.datetime.combine(end + dt.timedelta(days=1), dt.time()))))
    per_day = (s.groupBy("driver_id", F.to_date("assigned_date").alias("day"))
               .agg(F.count(F.when(F.col("status") != "Cancelled", F.lit(1))).alias("_n"),
                    F.array_join(F.sort_array(F.collect_list("shipment_id")).cast("array<string>"), ",")
                    .alias("shipment_ids")))
    days = d.withColumn("day", F.explode(F.sequence(F.lit(start), F.lit(end))))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    weekend = F.dayofweek("day").isin(1, 7)
    return (days.join(per_day, ["driver_id", "day"], "left")
            .select("driver_id", "day", weekday_name(F.col("day")).alias("weekday"),
                    F.when(weekend, F.lit("Weekend")).when(n > 0, F.lit("Scheduled"))
                    .otherwise(F.lit("Available")).alias("day_status"),
                    n.alias("shipments"), "shipment_ids"))


def repeated_license_numbers(drivers: DataFrame) -> DataFrame:
    """Licence numbers (trimmed, case-insensitive) held by two or more drivers."""
    lic = codes.upper_trim(F.col("license_number"))
    return (drivers.withColumn("license_number", lic)
            .filter(F.col("license_number").isNotNull() & (F.col("license_number") != ""))
            .groupBy("license_number")
            .agg(F.count(F.lit(1)).alias("drivers"),
                 F.sort_array(F.collect_list("driver_id")).alias("driver_ids"))
            .filter(F.col("drivers") >= 2))


def usable_pings(pings: DataFrame) -> DataFrame:
    """Pings once per ping_id with a usable position (both coordinates, not (0, 0))."""
    p = pings.dropDuplicates(["ping_id"])
    ok = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
          & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    return p.withColumn("usable", ok)


def latest_positions(pings: DataFrame) -> DataFrame:
    """Per driver, the latest usable ping by (ping_time, ping_id) and the ignored-ping count.

    An aggregate (partial per task, then merged), so a driver sending a large share of all
    pings does not concentrate them in one task.
    """
    order = F.struct("ping_time", "ping_id")
    return (usable_pings(pings).groupBy("driver_id")
            .agg(F.max_by(F.struct("latitude", "longitude", "ping_time"),
                          F.when(F.col("usable"), order)).alias("_p"),
                 F.count(F.when(~F.col("usable"), F.lit(1))).alias("rejected_pings"))
            .select("driver_id", F.col("_p.latitude").alias("latitude"),
                    F.col("_p.longitude").alias("longitude"),
                    F.col("_p.ping_time").alias("ping_time"), "rejected_pings"))


def update_driver_locations(pings: DataFrame, drivers: DataFrame) -> Outcome:
    """Each driver's last position from all pings; pings of unknown drivers are rejected."""
    latest = latest_positions(pings)
    j = drivers.join(latest, "driver_id", "left")
    newer = F.col("ping_time").isNotNull() & (
        F.col("last_location_update").isNull() | (F.col("ping_time") > F.col("last_location_update")))
    result = j.select(
        "driver_id",
        F.when(newer, F.col("latitude")).otherwise(F.col("last_known_lat")).alias("latitude"),
        F.when(newer, F.col("longitude")).otherwise(F.col("last_known_lng")).alias("longitude"),
        F.when(newer, F.col("ping_time")).otherwise(F.col("last_location_update")).alias("location_time"),
        F.coalesce(F.col("rejected_pings"), F.lit(0)).cast("bigint").alias("rejected_pings"))
    new_drivers = (drivers.join(result.select("driver_id", "latitude", "longitude", "location_time"),
                                "driver_id")
                   .withColumn("last_known_lat", F.col("latitude"))
                   .withColumn("last_known_lng", F.col("longitude"))
                   .withColumn("last_location_update", F.col("location_time"))
                   .select(*drivers.columns))
    unknown = usable_pings(pings).join(drivers.select("driver_id"), "driver_id", "left_anti")
    return Outcome(result, {"drivers": new_drivers}, rejects=unknown)


def create_drivers(drivers: DataFrame, requests: DataFrame, as_of: str = AS_OF) -> Outcome:
    """Register drivers from sign-up requests (``seq`` gives the order).

    First and last names must be present. A licence number already held (by a stored driver
    or an earlier request of the batch) only raises a warning; the driver is still created,
    Available, hired at ``as_of``, hourly rate 17 unless given.
    """
    r = requests.withColumn("reason", F.when(F.col("first_name").isNull() | F.col("last_name").isNull(),
                                             F.lit("missing_name")))
    ok = r.filter(F.col("reason").isNull())
    start = max_id(drivers, "driver_id", 0)
    new = assign_ids(ok, "seq", "driver_id", start).cache()
    lic = codes.upper_trim(F.col("license_number"))
    held = drivers.select(lic.alias("_lic")).filter(F.col("_lic").isNotNull()).distinct() \
        .withColumn("_held", F.lit(True))
    first_in_batch = Window.partitionBy("_lic").orderBy("seq")
    flagged = (new.withColumn("_lic", lic).join(held, "_lic", "left")
               .withColumn("_pos", F.when(F.col("_lic").isNotNull(), F.row_number().over(first_in_batch)))
               .withColumn("warning", F.when(F.col("_held") | (F.col("_pos") > 1),
                                             F.lit("repeated_license_number"))))
    none_ts = F.lit(None).cast("timestamp_ntz")
    rows = flagged.select(
        "driver_id", "first_name", "last_name", "license_number", "license_expiry_date", "phone",
        "cell_phone", "email", F.lit("Available").alias("status"), ts(as_of).alias("hired_date"),
        none_ts.alias("terminated_date"),
        F.coalesce(F.col("hourly_rate"), F.lit(17)).cast(MONEY_TYPE).alias("hourly_rate"),
        F.lit(0).alias("total_miles_driven"), "home_base", "emergency_contact", "emergency_phone",
        F.lit(None).cast("decimal(9,6)").alias("last_known_lat"),
        F.lit(None).cast("decimal(9,6)").alias("last_known_lng"), none_ts.alias("last_location_update"))
    result = (flagged.select("seq", "driver_id", F.lit(True).alias("accepted"),
                             F.lit(None).cast("string").alias("reason"), "warning")
              .unionByName(r.filter(F.col("reason").isNotNull())
                           .select("seq", F.lit(None).cast("bigint").alias("driver_id"),
                                   F.lit(False).alias("accepted"), "reason",
                                   F.lit(None).cast("string").alias("warning"))))
    return Outcome(result, {"drivers": drivers.unionByName(rows)})


def assign_drivers(drivers: DataFrame, vehicles: DataFrame, requests: DataFrame) -> Outcome:
    """Put Available drivers on route with an optional vehicle.

    ``requests``: seq, driver_id, vehicle_id (nullable). Only the first request per driver
    counts and the driver must be Available. Among accepted requests, the first per vehicle
    gets an Available vehicle (which becomes InUse and records the driver); otherwise the
    driver still goes on route and a warning is raised.
    """
    first = requests.groupBy("driver_id").agg(F.min("seq").alias("_first"))
    dstat = drivers.select("driver_id", F.col("status").alias("_dstatus"))
    r = requests.join(first, "driver_id").join(dstat, "driver_id", "left")
    reason = (F.when(F.col("seq") != F.col("_first"), F.lit("not_first"))
              .when(F.coalesce(F.col("_dstatus") != "Available", F.lit(True)), F.lit("driver_unavailable")))
    r = r.withColumn("reason", reason)
    ok = r.filter(F.col("reason").isNull())
    vstat = vehicles.select("vehicle_id", F.col("status").alias("_vstatus"))
    vfirst = ok.filter(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(F.min("seq").alias("_vfirst"))
    ok = ok.join(vstat, "vehicle_id", "left").join(vfirst, "vehicle_id", "left")
    gets_vehicle = (F.col("vehicle_id").isNotNull() & (F.col("_vstatus") == "Available")
                    & (F.col("seq") == F.col("_vfirst")))
    ok = ok.withColumn("vehicle_assigned", F.coalesce(gets_vehicle, F.lit(False)))
    ok = ok.withColumn("warning", F.when(F.col("vehicle_id").isNotNull() & ~F.col("vehicle_assigned"),
                                         F.lit("vehicle_unavailable")))
    cols = ["seq", "driver_id", "vehicle_id", "accepted", "reason", "vehicle_assigned", "warning"]
    result = (ok.withColumn("accepted", F.lit(True)).select(*cols)
              .unionByName(r.filter(F.col("reason").isNotNull())
                           .withColumn("accepted", F.lit(False))
                           .withColumn("vehicle_assigned", F.lit(False))
                           .withColumn("warning", F.lit(None).cast("string")).select(*cols)))
    on_route = ok.select("driver_id", F.lit(True).alias("_go"))
    new_drivers = (drivers.join(on_route, "driver_id", "left")
                   .withColumn("status", F.when(F.col("_go"), F.lit("OnRoute")).otherwise(F.col("status")))
                   .select(*drivers.columns))
    taken = ok.filter("vehicle_assigned").select("vehicle_id", F.col("driver_id").alias("_driver"))
    new_vehicles = (vehicles.join(taken, "vehicle_id", "left")
                    .withColumn("status", F.when(F.col("_driver").isNotNull(), F.lit("InUse")).otherwise(F.col("status")))
                    .withColumn("assigned_driver_id", F.coalesce(F.col("_driver"), F.col("assigned_driver_id")))
                    .select(*vehicles.columns))
    return Outcome(result, {"drivers": new_drivers, "vehicles": new_vehicles})


# Reference formulations for tests (DuckDB dialect), with the default parameters.
AVAILABLE_DRIVERS_SQL = """
SELECT d.driver_id, d.first_name, d.last_name, d.home_base, d.license_expiry_date,
       coalesce(d.license_expiry_date < TIMESTAMP '2025-01-01 06:00:00' + INTERVAL 1 MONTH, false) AS license_expiring,
       (SELECT count(*) FROM vehicles WHERE status = 'Available') AS available_vehicles,
       (SELECT count(*) FROM shipments s WHERE s.driver_id = d.driver_id AND s.status = 'Delivered'
          AND s.actual_delivery_time >= TIMESTAMP '2025-01-01 06:00:00' - INTERVAL 7 DAY) AS deliveries_7d
FROM drivers d WHERE d.status = 'Available' AND d.terminated_date IS NULL
"""

DRIVER_SCHEDULE_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-12-18', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
s AS (SELECT driver_id, CAST(assigned_date AS DATE) AS day, count(*) FILTER (WHERE status <> 'Cancelled') AS n,
             string_agg(CAST(shipment_id AS VARCHAR), ',' ORDER BY shipment_id) AS ids
      FROM shipments GROUP BY 1, 2)
SELECT d.driver_id, days.day, strftime(days.day, '%A') AS weekday,
       CASE WHEN dayofweek(days.day) IN (0, 6) THEN 'Weekend' WHEN coalesce(s.n, 0) > 0 THEN 'Scheduled'
            ELSE 'Available' END AS day_status,
       coalesce(s.n, 0) AS shipments, s.ids AS shipment_ids
FROM drivers d CROSS JOIN days LEFT JOIN s ON s.driver_id = d.driver_id AND s.day = days.day
"""

REPEATED_LICENSE_NUMBERS_SQL = """
SELECT upper(trim(license_number)) AS license_number, count(*) AS drivers, list_sort(list(driver_id)) AS driver_ids
FROM drivers WHERE license_number IS NOT NULL AND trim(license_number) <> ''
GROUP BY 1 HAVING count(*) >= 2
"""

UPDATE_DRIVER_LOCATIONS_SQL = """
WITH p AS (SELECT DISTINCT ON (ping_id) * FROM gps_pings),
k AS (SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0) AS ok FROM p),
best AS (SELECT driver_id, arg_max(latitude, (ping_time, ping_id)) AS lat, arg_max(longitude, (ping_time, ping_id)) AS lng,
                max(ping_time) AS t FROM k WHERE ok GROUP BY driver_id),
rej AS (SELECT driver_id, count(*) AS n FROM k WHERE NOT ok GROUP BY driver_id)
SELECT d.driver_id,
       CASE WHEN b.t IS NOT NULL AND (d.last_location_update IS NULL OR b.t > d.last_location_update) THEN b.lat ELSE d.last_known_lat END AS latitude,
       CASE WHEN b.t IS NOT NULL AND (d.last_location_update IS NULL OR b.t > d.last_location_update) THEN b.lng ELSE d.last_known_lng END AS longitude,
       CASE WHEN b.t IS NOT NULL AND (d.last_location_update IS NULL OR b.t > d.last_location_update) THEN b.t ELSE d.last_location_update END AS location_time,
       coalesce(r.n, 0) AS rejected_pings
FROM drivers d LEFT JOIN best b ON b.driver_id = d.driver_id LEFT JOIN rej r ON r.driver_id = d.driver_id
"""
