"""Account lookups, search, order history, and account sign-up, patch and delete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.functions import codes
from haulwise.functions.ids import assign_ids, max_id
from haulwise.functions.money import MONEY_TYPE
from haulwise.functions.timecalc import add_days, ts
from haulwise.operators.billing import Outcome

AS_OF = "2025-01-01 06:00:00"
CUSTOMER_TYPES = ("R", "P", "C", "G")
SEARCH_COLUMNS = ("company_name", "contact_name", "city", "customer_type", "current_balance",
                  "account_id")


def _ids_filter(df: DataFrame, col: str, ids) -> DataFrame:
    """Keep rows whose ``col`` is in ``ids`` (a list, or a DataFrame with that column)."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        return df.join(ids.select(col).distinct(), col, "left_semi")
    return df.filter(F.col(col).isin(list(ids)))


def customer_lookup(accounts: DataFrame, account_ids=None) -> DataFrame:
    """Full stored rows of the given accounts (all when ``account_ids`` is None)."""
    return _ids_filter(accounts, "account_id", account_ids)


def search_customers(accounts: DataFrame, term: str | None = None,
                     customer_type: str | None = None, is_active: bool | None = None,
                     sort_by: str = "company_name", sort_dir: str = "ASC") -> DataFrame:
    """Accounts whose company, contact or phone contains ``term`` ('%' and '_' are wildcards)."""
    if sort_by not in SEARCH_COLUMNS:
        raise ValueError(f"sort_by must be one of {SEARCH_COLUMNS}")
    if sort_dir.upper() not in ("ASC", "DESC"):
        raise ValueError("sort_dir must be ASC or DESC")
    a = accounts
    if term is not None:
        pattern = "%" + term.replace("\\", "\\\\") + "%"
        a = a.filter(F.coalesce(F.col("company_name").ilike(pattern), F.lit(False))
                     | F.coalesce(F.col("contact_name").ilike(pattern), F.lit(False))
                     | F.coalesce(F.col("phone").ilike(pattern), F.lit(False)))
    if customer_type is not None:
        a = a.filter(codes.upper_trim(F.col("customer_type")) == customer_type.strip().upper())
    if is_active is not None:
        a = a.filter(F.col("is_active") == F.lit(is_active))
    key = F.col(sort_by)
    if sort_by in ("company_name", "contact_name", "city", "customer_type"):
        key = F.lower(key)
    key = key.desc() if sort_dir.upper() == "DESC" else key.asc()
    return (a.select("account_id", "account_num", "company_name", "contact_name", "city", "state",
                     "phone", "email", "customer_type", "current_balance", "is_active")
            .orderBy(key, F.col("account_id")))


def active_customer_list(accounts: DataFrame) -> DataFrame:
    """Active accounts labelled 'Company (Type)' for order entry, by name."""
    label = F.concat(F.col("company_name"), F.lit(" ("), codes.upper_trim(F.col("customer_type")), F.lit(")"))
    return (accounts.filter(F.col("is_active"))
            .select("account_id", label.alias("label"), F.lower("company_name").alias("_k"))
            .orderBy("_k", "account_id").drop("_k"))


def latest_shipment(shipments: DataFrame) -> DataFrame:
    """Per order, the shipment with the highest shipment_id (status and driver)."""
    return (shipments.groupBy("order_id")
            .agg(F.max_by(F.struct("shipment_id", "status", "driver_id"), "shipment_id").alias("_s"))
            .select("order_id", F.col("_s.shipment_id").alias("shipment_id"),
                    F.col("_s.status").alias("shipment_status"), F.col("_s.driver_id").alias("driver_id")))


def customer_order_history(orders: DataFrame, lines: DataFrame, shipments: DataFrame,
                           drivers: DataFrame, as_of: str = AS_OF, days_back: int = 365,
                           include_cancelled: bool = False,
                           account_id: int | None = None) -> DataFrame:
    """Recent orders, newest first, with line count and the latest shipment's driver."""
    o = orders.filter(F.col("order_date") >= add_days(ts(as_of), -days_back))
    if not include_cancelled:
        o = o.filter(F.col("status") != "Cancelled")
    if account_id is not None:
        o = o.filter(F.col("account_id") == account_id)
    counts = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count"))
    names = drivers.select("driver_id", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
                           .alias("driver_name"))
    ship = latest_shipment(shipments).join(names, "driver_id", "left")
    return (o.select("order_id", "account_id", "order_date", "status", "total_cost")
            .join(counts, "order_id", "left")
            .join(ship, "order_id", "left")
            .select("order_id", "account_id", "order_date", "status", "total_cost",
                    F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint").alias("item_count"),
                    "shipment_id", "shipment_status", "driver_name")
            .orderBy(F.col("order_date").desc(), F.col("order_id").desc()))


def create_customers(accounts: DataFrame, requests: DataFrame, as_of: str = AS_OF) -> Outcome:
    """Create accounts from sign-up requests.

    ``requests`` carries ``seq`` (processing order) and the account fields. A NULL or blank
    company name is rejected; an unknown type becomes R; credit limit defaults to 5000;
    new accounts are active with balance 0. Duplicate names are allowed.
    """
    r = requests.withColumn(
        "reason", F.when(F.col("company_name").isNull() | (F.trim(F.col("company_name")) == ""),
                         F.lit("no_company_name")))
    ok = r.filter(F.col("reason").isNull())
    start = max_id(accounts, "account_id", 0)
    ctype = codes.upper_trim(F.col("customer_type"))
    new_ids = assign_ids(ok, "seq", "account_id", start).cache()
    new = new_ids.select(
        "account_id", F.lit(None).cast("string").alias("account_num"), "company_name",
        "contact_name", "address", "city", "state", "zip_code", "phone",
        F.lit(None).cast("string").alias("fax"), "email",
        F.when(ctype.isin(*CUSTOMER_TYPES), ctype).otherwise(F.lit("R")).alias("customer_type"),
        F.coalesce(F.col("credit_limit"), F.lit(5000)).cast(MONEY_TYPE).alias("credit_limit"),
        F.lit(0).cast(MONEY_TYPE).alias("current_balance"),
        ts(as_of).alias("created_date"), F.lit(True).alias("is_active"),
        F.lit(None).cast("string").alias("notes"), "sales_rep_name")
    result = new_ids.select(
        "seq", "account_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"))
    result = result.unionByName(r.filter(F.col("reason").isNotNull()).select(
        "seq", F.lit(None).cast("bigint").alias("account_id"), F.lit(False).alias("accepted"), "reason"))
    return Outcome(result, {"accounts": accounts.unionByName(new)})


PATCH_FIELDS = ("company_name", "contact_name", "address", "city", "state", "zip_code", "phone",
                "fax", "email", "customer_type", "credit_limit", "sales_rep_name")


def update_customers(accounts: DataFrame, patches: DataFrame) -> Outcome:
    """Apply sparse patches (NULL keeps the old value); the last non-NULL value by seq wins.

    Patches for unknown accounts are rejected. The customer type is not validated.
    """
    fields = [f for f in PATCH_FIELDS if f in patches.columns]
    known = accounts.select("account_id", F.lit(True).alias("_known"))
    p = patches.join(known, "account_id", "left")
    rejects = p.filter(F.col("_known").isNull()).select("seq", "account_id",
                                                        F.lit("unknown_account").alias("reason"))
    ok = p.filter(F.col("_known"))
    latest = ok.groupBy("account_id").agg(
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f"_new_{f}") for f in fields],
        F.count(F.lit(1)).alias("patches"))
    merged = accounts.join(latest, "account_id", "left")
    for f in fields:
        merged = merged.withColumn(f, F.coalesce(F.col(f"_new_{f}"), F.col(f)))
    new_accounts = merged.select(*accounts.columns)
    result = (latest.select("account_id", "patches")
              .join(new_accounts, "account_id")
              .select("account_id", "patches", *fields))
    return Outcome(result, {"accounts": new_accounts}, rejects=rejects)


def delete_customers(accounts: DataFrame, orders: DataFrame, requests: DataFrame) -> Outcome:
    """Delete requested accounts that have no orders; reject the others, each on its own."""
    req = requests.select("account_id").distinct()
    with_orders = orders.select("account_id").distinct().withColumn("_has", F.lit(True))
    judged = (req.join(with_orders, "account_id", "left")
              .select("account_id", F.col("_has").isNull().alias("deleted"),
                      F.when(F.col("_has"), F.lit("has_orders")).alias("reason")))
    gone = judged.filter("deleted").select("account_id")
    return Outcome(judged, {"accounts": accounts.join(gone, "account_id", "left_anti")})


# Reference formulations for tests (DuckDB dialect), with the default parameters.
CUSTOMER_LOOKUP_SQL = "SELECT * FROM accounts"

SEARCH_CUSTOMERS_SQL = """
SELECT account_id, account_num, company_name, contact_name, city, state, phone, email, customer_type,
       current_balance, is_active
FROM accounts
"""

ACTIVE_CUSTOMER_LIST_SQL = """
SELECT account_id, company_name || ' (' || upper(trim(customer_type)) || ')' AS label
FROM accounts WHERE is_active
"""

CUSTOMER_ORDER_HISTORY_SQL = """
WITH items AS (SELECT order_id, count(*) AS n FROM order_lines GROUP BY order_id),
last_ship AS (SELECT order_id, max(shipment_id) AS shipment_id FROM shipments GROUP BY order_id)
SELECT o.order_id, o.account_id, o.order_date, o.status, o.total_cost, coalesce(i.n, 0) AS item_count,
       ls.shipment_id, s.status AS shipment_status, d.first_name || ' ' || d.last_name AS driver_name
FROM freight_orders o
LEFT JOIN items i ON i.order_id = o.order_id
LEFT JOIN last_ship ls ON ls.order_id = o.order_id
LEFT JOIN shipments s ON s.shipment_id = ls.shipment_id
LEFT JOIN drivers d ON d.driver_id = s.driver_id
WHERE o.order_date >= TIMESTAMP '2025-01-01 06:00:00' - INTERVAL 365 DAY AND o.status <> 'Cancelled'
"""
