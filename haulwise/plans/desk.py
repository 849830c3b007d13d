"""Jobs that work through requests on accounts and drivers and write what they change.

Each job judges the requests once and stores that; the changed rows, the rejected requests and
the warnings are derived from the stored decisions and written to a new folder below the
session's shared one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.operators import requests
from haulwise.session import work_dir
from haulwise.sources.tables import append_audit, load, write_snapshot


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _warnings(rows: DataFrame, table: str, key: str, text: Column) -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"), F.col(key).alias("record_id"), F.lit("WARN").alias("action"), text.alias("new_values"))


def create_customers_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open an account for every valid sign-up; one row per sign-up."""
    t, folder = load(spark, data_dir), work_dir(spark, "account-sign-ups")
    judged = _stored(requests.sign_up_accounts(t["accounts"], t["account_requests"]), f"{folder}/decisions")
    write_snapshot({"new_accounts": judged.where("accepted").select(t["accounts"].columns),
                    "rejects": judged.where("not accepted").select("request_id", "reason")}, f"{folder}/tables")
    return judged.select("request_id", "accepted", "reason", "account_id", "company_name", "customer_type", "credit_limit",
                         "current_balance", "is_active", "created_date")


def update_customers_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all account patches; one row per patch with the account's fields after it."""
    t, folder = load(spark, data_dir), work_dir(spark, "account-patches")
    judged = _stored(requests.patch_accounts(t["accounts"], t["account_requests"]), f"{folder}/decisions")
    write_snapshot({"changed_accounts": requests.patched_accounts(t["accounts"], judged),
                    "rejects": judged.where("not accepted").select("request_id", "account_id", "reason")}, f"{folder}/tables")
    return judged


def refresh_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts table after all sign-ups, patches and deletions in order."""
    t, folder = load(spark, data_dir), work_dir(spark, "account-refresh")
    signed = _stored(requests.sign_up_accounts(t["accounts"], t["account_requests"]), f"{folder}/sign-ups")
    judged = _stored(requests.judge_account_requests(t["accounts"], t["freight_orders"], t["account_requests"], signed), f"{folder}/decisions")
    new = requests.refreshed_accounts(t["accounts"], signed, judged)
    write_snapshot({"accounts": new, "rejects": judged.where("reason is not null").select("request_id", "account_id", "reason")}, f"{folder}/tables")
    return spark.read.schema(new.schema).parquet(f"{folder}/tables/accounts.parquet")


def create_drivers_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a driver for every valid sign-up; one row per sign-up."""
    t, folder = load(spark, data_dir), work_dir(spark, "driver-sign-ups")
    judged = _stored(requests.sign_up_drivers(t["drivers"], t["driver_requests"]), f"{folder}/decisions")
    write_snapshot({"new_drivers": judged.where("accepted").select(t["drivers"].columns),
                    "rejects": judged.where("not accepted").select("request_id", "reason")}, f"{folder}/tables")
    append_audit(_warnings(judged.where("license_repeated"), "drivers", "driver_id",
                           F.concat(F.lit("Licence already in use: "), "license_number")), folder)
    return judged.select("request_id", "accepted", "reason", "driver_id", "license_number", "license_repeated", "status", "hourly_rate", "hired_date")


def assign_drivers_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put available drivers on the road; one row per request."""
    t, folder = load(spark, data_dir), work_dir(spark, "driver-assignments")
    judged = _stored(requests.send_drivers(t["drivers"], t["vehicles"], t["driver_requests"]), f"{folder}/decisions")
    sent = judged.where("accepted").select("driver_id")
    taken = judged.where("vehicle_assigned").select("vehicle_id", F.col("driver_id").alias("assigned_driver_id"))
    write_snapshot({
        "changed_drivers": t["drivers"].join(sent, "driver_id", "left_semi").withColumn("status", F.lit("OnRoute")),
        "changed_vehicles": t["vehicles"].drop("assigned_driver_id").join(taken, "vehicle_id").withColumn("status", F.lit("InUse")).select(t["vehicles"].columns),
        "rejects": judged.where("not accepted").select("request_id", "driver_id", "reason")}, f"{folder}/tables")
    append_audit(_warnings(judged.where("warning is not null"), "drivers", "driver_id", F.col("warning")), folder)
    return judged
