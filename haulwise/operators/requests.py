"""Requests on accounts and drivers: sign-ups, patches, deletions and driver assignments.

Requests are judged in the order of their ids, each against the tables as earlier accepted ones
left them. Every function returns one row per request, from which the changed rows follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwise.functions import codes
from haulwise.functions.ids import assign_ids, max_id
from haulwise.functions.money import MONEY_TYPE
from haulwise.operators.customers import CUSTOMER_TYPES

PATCHED = ["company_name", "contact_name", "address", "city", "state", "zip_code", "phone", "email",
           "customer_type", "credit_limit", "is_active", "notes"]
# Patches of one account are followed in runs of so many request ids, which tasks share.
RUN = 100_000


def action() -> Column:
    return F.coalesce(F.lower(F.trim("action")), F.lit(""))


def _numbered(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Give rows without a reason the ids after the largest stored one, in request order."""
    new = assign_ids(rows.where("reason is null"), "request_id", key, max_id(stored, key, 0))
    return new.unionByName(rows.where("reason is not null").withColumn(key, F.lit(None).cast("bigint")))


def _as_stored(rows: DataFrame, stored: DataFrame, values: dict[str, Column], *more: str) -> DataFrame:
    """(request_id, accepted, reason, the columns of ``stored``, ``more``): ``values`` where
    named, else the request's own field or NULL. Rejected requests have NULL in all of them."""
    def value(name: str) -> Column:
        found = values.get(name, F.col(name) if name in rows.columns else F.lit(None))
        return F.when(F.col("reason").isNull(), found)

    return rows.select("request_id", F.col("reason").isNull().alias("accepted"), "reason",
                       *[value(f.name).cast(f.dataType).alias(f.name) for f in stored.schema], *[value(c).alias(c) for c in more])


def sign_up_accounts(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """New accounts from sign-ups; those without a company name are rejected."""
    blank = F.coalesce(F.trim("company_name"), F.lit("")) == ""
    rows = requests.where(action() == "signup").withColumn("reason", F.when(blank, F.lit("no_company_name")))
    kind = codes.upper_trim(F.col("customer_type"))
    return _as_stored(_numbered(rows, accounts, "account_id"), accounts, {
        "customer_type": F.when(kind.isin(*CUSTOMER_TYPES), kind).otherwise("R"),
        "credit_limit": F.coalesce("credit_limit", F.lit(5000).cast(MONEY_TYPE)),
        "current_balance": F.lit(0), "is_active": F.lit(True), "created_date": F.col("requested_at")})


def patch_accounts(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Each patch with the account's fields right after it. NULL keeps what the account has."""
    rows = requests.where(action() == "patch").select("request_id", "account_id", F.expr(f"request_id div {RUN}").alias("run"), *PATCHED)
    known = accounts.select("account_id", F.struct(*PATCHED).alias("stored"))
    mine = rows.join(known, "account_id")
    so_far = Window.partitionBy("account_id", "run").orderBy("request_id")
    before = Window.partitionBy("account_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    ends = mine.groupBy("account_id", "run").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("request_id"))).alias(c) for c in PATCHED])
    earlier = ends.select("account_id", "run", F.struct(*[F.last(c, True).over(before).alias(c) for c in PATCHED]).alias("earlier"))
    own = mine.select("request_id", "account_id", "run", "stored", *[F.last(c, True).over(so_far).alias(c) for c in PATCHED])
    accepted = own.join(earlier, ["account_id", "run"]).select(
        "request_id", "account_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"),
        *[F.coalesce(c, f"earlier.{c}", f"stored.{c}").alias(c) for c in PATCHED])
    unknown = rows.join(known, "account_id", "left_anti").select(
        "request_id", "account_id", F.lit(False).alias("accepted"), F.lit("unknown_account").alias("reason"))
    return accepted.unionByName(unknown, allowMissingColumns=True)


def patched_accounts(accounts: DataFrame, patches: DataFrame) -> DataFrame:
    """The rows of accounts that accepted patches touch, as the last patch leaves them."""
    last = patches.where("accepted").groupBy("account_id").agg(F.max_by(F.struct(*PATCHED), "request_id").alias("last"))
    return accounts.join(last, "account_id").select(
        *[F.col(f"last.{c}").alias(c) if c in PATCHED else F.col(c) for c in accounts.columns])


def judge_account_requests(accounts: DataFrame, orders: DataFrame, requests: DataFrame, signed: DataFrame) -> DataFrame:
    """(request_id, action, account_id, reason, patched fields) of all requests on accounts.

    ``signed`` is what ``sign_up_accounts`` returned for them. An account exists from its sign-up
    to its first deletion that finds no orders.
    """
    existing = accounts.select("account_id", F.lit(None).cast("bigint").alias("since")).unionByName(
        signed.where("accepted").select("account_id", F.col("request_id").alias("since")))
    used = orders.join(requests.select("account_id"), "account_id", "left_semi").select("account_id").distinct()
    state = existing.join(used.withColumn("used", F.lit(True)), "account_id", "left").select(
        "account_id", F.coalesce("since", F.lit(-1)).alias("since"), F.coalesce("used", F.lit(False)).alias("used"))
    rows = requests.select("request_id", action().alias("action"), "account_id", *PATCHED).where("action != 'signup'")
    removed = (rows.where("action = 'delete'").join(state.where("not used"), "account_id").where("request_id > since")
               .groupBy("account_id").agg(F.min("request_id").alias("until")))
    found = rows.join(state.join(removed, "account_id", "left"), "account_id", "left")
    alive = F.coalesce((F.col("request_id") > F.col("since")) & (F.col("request_id") <= F.coalesce("until", "request_id")), F.lit(False))
    reason = (F.when(~F.col("action").isin("patch", "delete"), "unknown_action").when(~alive, "unknown_account")
              .when((F.col("action") == "delete") & F.col("used"), "has_orders"))
    return found.select("request_id", "action", "account_id", reason.alias("reason"), *PATCHED).unionByName(
        signed.select("request_id", F.lit("signup").alias("action"), "account_id", "reason"), allowMissingColumns=True)


def refreshed_accounts(accounts: DataFrame, signed: DataFrame, judged: DataFrame) -> DataFrame:
    """The accounts table after all judged requests, with the last accepted request on each."""
    changes = judged.where("reason is null").groupBy("account_id").agg(
        F.max("request_id").alias("last_request_id"), F.max(F.col("action") == "delete").alias("gone"),
        F.struct(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("request_id"))).alias(c) for c in PATCHED]).alias("new"))
    everyone = accounts.unionByName(signed.where("accepted").select(accounts.columns))
    return everyone.join(changes, "account_id", "left").where("gone is null or not gone").select(
        *[F.coalesce(f"new.{c}", c).alias(c) if c in PATCHED else F.col(c) for c in accounts.columns], "last_request_id")


def sign_up_drivers(drivers: DataFrame, requests: DataFrame) -> DataFrame:
    """New drivers from sign-ups; ``license_repeated`` warns of a licence already in use."""
    nameless = F.col("first_name").isNull() | F.col("last_name").isNull()
    rows = requests.where(action() == "signup").withColumn("reason", F.when(nameless, F.lit("name_missing")))
    licence = codes.upper_trim(F.col("license_number"))
    # A missing licence equals no other: the request id after a space is no trimmed licence.
    rows = rows.withColumn("licence", F.when(licence != "", licence).otherwise(F.concat(F.lit(" "), F.col("request_id").cast("string"))))
    first = rows.where("reason is null").groupBy("licence").agg(F.min("request_id").alias("first"))
    held = drivers.select(licence.alias("licence")).where("licence != ''").distinct().withColumn("held", F.lit(True))
    rows = rows.join(first.join(held, "licence", "left"), "licence", "left").withColumn(
        "license_repeated", F.col("held").isNotNull() | (F.col("request_id") > F.col("first")))
    return _as_stored(_numbered(rows, drivers, "driver_id"), drivers, {
        "status": F.lit("Available"), "hired_date": F.col("requested_at"), "total_miles_driven": F.lit(0),
        "hourly_rate": F.coalesce("hourly_rate", F.lit(17).cast(MONEY_TYPE))}, "license_repeated")


def send_drivers(drivers: DataFrame, vehicles: DataFrame, requests: DataFrame) -> DataFrame:
    """Assignments of drivers, each with a vehicle if one is named and free.

    The first request for an available driver takes it; of the requests that took a driver, the
    first for an available vehicle takes that.
    """
    def free(table: DataFrame, key: str) -> DataFrame:
        return table.select(key, (F.lower(F.trim("status")) == "available").alias("free"))

    rows = requests.where(action() == "assign").select("request_id", "driver_id", "vehicle_id")
    first = rows.groupBy("driver_id").agg(F.min("request_id").alias("first"))
    rows = rows.join(free(drivers, "driver_id").join(first, "driver_id"), "driver_id", "left")
    reason = F.when(F.col("first").isNull(), "unknown_driver").when(
        ~F.coalesce("free", F.lit(False)) | (F.col("request_id") != F.col("first")), "driver_unavailable")
    rows = rows.select("request_id", "driver_id", "vehicle_id", reason.isNull().alias("accepted"), reason.alias("reason"))
    taken = (rows.where("accepted").groupBy("vehicle_id").agg(F.min("request_id").alias("taken_by"))
             .join(free(vehicles, "vehicle_id").where("free"), "vehicle_id").drop("free"))
    got = F.coalesce(F.col("request_id") == F.col("taken_by"), F.lit(False))
    warning = F.concat(F.lit("Vehicle "), F.col("vehicle_id").cast("string"), F.lit(" not available when assigning driver"))
    return rows.join(taken, "vehicle_id", "left").select(
        "request_id", "driver_id", "vehicle_id", "accepted", "reason", got.alias("vehicle_assigned"),
        F.when(F.col("accepted") & ~got, warning).alias("warning"))
