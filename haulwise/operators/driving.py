"""Driving time and mileage per driver and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_MILES = 3958.8
DAY = 86_400_000_000
HOURS_A_DAY = 10


def _time_of_day(at: str) -> Column:
    """Microseconds since midnight."""
    return ((F.hour(at) * 3600 + F.minute(at) * 60) * F.lit(1_000_000).cast("bigint")
            + (F.expr(f"extract(SECOND FROM {at})") * 1_000_000).cast("bigint"))


def hours_limit(settings: DataFrame) -> int:
    """The setting MaxDriverHoursDay, or HOURS_A_DAY if it is no whole number above 0."""
    own = settings.where("lower(trim(setting_key)) = 'maxdriverhoursday'")
    value = own.agg(F.max(F.struct("setting_id", F.expr("try_cast(trim(setting_value) as int)").alias("hours"))).alias("last")).first()["last"]
    return value["hours"] if value and (value["hours"] or 0) > 0 else HOURS_A_DAY


def driver_hours(shipments: DataFrame, drivers: DataFrame, limit_hours: int = HOURS_A_DAY) -> DataFrame:
    """Time on the road per driver and day, and whether it is over the limit.

    Trips are cut at midnight; time that several trips cover counts once.
    """
    trips = shipments.where("end_time > start_time").select(
        "driver_id", "start_time", "end_time", F.explode(F.sequence(F.to_date("start_time"), F.to_date("end_time"))).alias("day"))
    parts = trips.select(
        "driver_id", "day", F.when(F.to_date("start_time") == F.col("day"), _time_of_day("start_time")).otherwise(0).alias("begin"),
        F.when(F.to_date("end_time") == F.col("day"), _time_of_day("end_time")).otherwise(DAY).alias("end")).where("end > begin")
    before = Window.partitionBy("driver_id", "day").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.col("end") - F.greatest("begin", F.coalesce(F.max("end").over(before), F.lit(0))), F.lit(0))
    days = parts.withColumn("new", new).groupBy("driver_id", "day").agg(F.count("*").alias("trips"), F.sum("new").alias("driven"))
    names = drivers.select("driver_id", F.concat("first_name", F.lit(" "), "last_name").alias("driver_name"))
    return days.join(names, "driver_id").select(
        "driver_id", "driver_name", "day", "trips", F.expr("driven div 1000000").alias("driven_seconds"),
        F.lit(limit_hours).cast("int").alias("limit_hours"), (F.col("driven") > limit_hours * 3_600_000_000).alias("over_limit"))


def _miles(from_: str, lat: str, lng: str) -> Column:
    """Great-circle distance from the position ``from_`` (lat, lng); 0 where there is none."""
    a, b = F.radians(f"{from_}.lat"), F.radians(lat)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lng) - F.radians(f"{from_}.lng")) / 2), 2)
    return F.when(F.col(from_).isNull(), 0.0).otherwise(2 * EARTH_MILES * F.asin(F.sqrt(F.least(half, F.lit(1.0)))))


def driver_gps_miles(pings: DataFrame, drivers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Miles between a driver's GPS positions per day, beside those logged on shipments.

    Legs are measured within each day; the leg from an earlier day joins the last position there
    to the day's first, so a driver's whole history never meets in one task.
    """
    good = pings.where("abs(latitude) <= 90 and abs(longitude) <= 180 and not (latitude = 0 and longitude = 0)").join(
        drivers.select("driver_id"), "driver_id", "left_semi").select(
        "driver_id", F.to_date("ping_time").alias("day"), "ping_time", "ping_id",
        F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lng"))
    # Copies of a ping follow each other: they add no distance and are not counted again.
    order = Window.partitionBy("driver_id", "day").orderBy("ping_time", "ping_id")
    legs = good.withColumn("last", F.lag(F.struct("lat", "lng", "ping_id")).over(order))
    new = F.col("last").isNull() | (F.col("last.ping_id") != F.col("ping_id"))
    place, at = F.struct("lat", "lng"), F.struct("ping_time", "ping_id")
    days = legs.groupBy("driver_id", "day").agg(
        F.count_if(new).alias("pings"), F.sum(_miles("last", "lat", "lng")).alias("within"),
        F.min_by(place, at).alias("first"), F.max_by(place, at).alias("end"))
    days = days.withColumn("earlier", F.lag("end").over(Window.partitionBy("driver_id").orderBy("day")))
    logged = shipments.where("end_time is not null").groupBy("driver_id", F.to_date("end_time").alias("day")).agg(
        F.sum("miles_logged").alias("logged"))
    return days.join(logged, ["driver_id", "day"], "left").select(
        "driver_id", "day", "pings", (F.col("within") + _miles("earlier", "first.lat", "first.lng")).alias("gps_miles"),
        F.coalesce("logged", F.lit(0)).cast("bigint").alias("logged_miles"))
