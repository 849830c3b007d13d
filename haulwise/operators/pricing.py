"""Tiered freight pricing.

Price of an order, in order of application:

1. weight = total_weight or 0, miles = estimated_miles or 50, discount = discount_pct or 0;
2. unless forced, an existing cost above 0 is kept;
3. government accounts (G) are priced on the regular (R) card;
4. the rule is the one of the account type whose band holds the weight
   (weight_from <= weight < weight_to), active and valid at pricing time
   (effective_date <= t, expiry_date NULL or after t); the latest effective date wins, then
   the highest rule_id;
5. with no rule: base 500.00 and 0.90 a mile, flagged as fallback;
6. cost = base + miles x per-mile rate, then the fuel surcharge (x 1.15);
7. hazardous freight adds 75 after fuel and before priority;
8. priority H x 1.10, U x 1.25;
9. a discount above 0 multiplies by (1 - pct/100); finally round to cents.

Every multiplication is rounded to four decimals, half away from zero.

Scale: the rules of an account type lie in one array, so the card has one row per type. Orders
meet it in a broadcast join and pick the latest rule that applies: no shuffle of the orders, and
work in proportion to the rules.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.functions.codes import upper_trim
from haulwise.functions.money import MONEY_TYPE, cents, money
from haulwise.functions.timecalc import ts

# Price parameters applied when no rule matches, and the surcharges.
FALLBACK_BASE = Decimal("500.00")
FALLBACK_PER_MILE = Decimal("0.90")
FUEL_SURCHARGE = Decimal("0.15")
HAZMAT_FEE = Decimal("75")
PRIORITY_FACTORS = {"H": Decimal("1.10"), "U": Decimal("1.25")}
DEFAULT_MILES = 50


def rate_card(rate_rules: DataFrame) -> DataFrame:
    """(rate_type, rules): the active rules of each account type in one array.

    Each rule starts with its effective date and id, so the largest of the rules that apply is
    the one that wins.
    """
    rule = F.struct("effective_date", "rule_id", "weight_from", "weight_to", "expiry_date", "base_rate", "per_mile_rate")
    return (rate_rules.filter(F.col("is_active")).groupBy(upper_trim(F.col("customer_type")).alias("rate_type"))
            .agg(F.collect_list(rule).alias("rules")))


def _winner(rules: Column, weight: Column, at: Column) -> Column:
    return F.array_max(F.filter(rules, lambda r: (weight >= r["weight_from"]) & (weight < r["weight_to"])
                                & (at >= r["effective_date"]) & (r["expiry_date"].isNull() | (at < r["expiry_date"]))))


def _dec(value: Decimal) -> Column:
    return F.lit(value)


def price(orders: DataFrame, accounts: DataFrame, rate_rules: DataFrame,
          at: Column | str | None = None, recalculate: bool = False,
          fuel_surcharge: Decimal = FUEL_SURCHARGE,
          discount: Column | None = None) -> DataFrame:
    """Add ``rule_id``, ``used_fallback`` and ``price`` to each order.

    ``at`` is the pricing time (a timestamp literal or a per-row column); ``discount``
    overrides the order's discount_pct. The orders keep their other columns.
    """
    at_col = ts(at or "2025-01-01 06:00:00") if not isinstance(at, Column) else at
    types = accounts.select("account_id",
                                  upper_trim(F.col("customer_type")).alias("_acct_type"))
    pct = F.coalesce(discount if discount is not None else F.col("discount_pct"),
                     F.lit(Decimal("0.00")))
    o = (orders.join(types, "account_id", "left")
         .withColumn("_price_at", at_col)
         .withColumn("_weight", F.coalesce(F.col("total_weight"), F.lit(Decimal("0.00"))))
         .withColumn("_miles", F.coalesce(F.col("estimated_miles"), F.lit(DEFAULT_MILES)))
         .withColumn("_pct", pct)
         .withColumn("_rate_type", F.when(F.col("_acct_type") == "G", F.lit("R"))
                     .otherwise(F.col("_acct_type"))))
    # One row per account type: the card is broadcast whatever the number of orders.
    matched = (o.join(F.broadcast(rate_card(rate_rules)), F.col("_rate_type") == F.col("rate_type"), "left")
               .withColumn("_rule", _winner(F.col("rules"), F.col("_weight"), F.col("_price_at")))
               .withColumns({c: F.col(f"_rule.{c}") for c in ("rule_id", "base_rate", "per_mile_rate")}))

    fallback = F.col("rule_id").isNull()
    base = F.coalesce(F.col("base_rate"), _dec(FALLBACK_BASE).cast(MONEY_TYPE))
    per_mile = F.coalesce(F.col("per_mile_rate"), _dec(FALLBACK_PER_MILE).cast(MONEY_TYPE))
    c = money(base + F.col("_miles") * per_mile)
    c = money(c * _dec(Decimal(1) + fuel_surcharge))
    c = F.when(F.coalesce(F.col("is_hazmat"), F.lit(False)), money(c + _dec(HAZMAT_FEE))).otherwise(c)
    prio = upper_trim(F.col("priority"))
    for letter, factor in PRIORITY_FACTORS.items():
        c = F.when(prio == letter, money(c * _dec(factor))).otherwise(c)
    c = F.when(F.col("_pct") > 0, money(c * (F.lit(100) - F.col("_pct")) / 100)).otherwise(c)
    fresh = cents(c)

    keep = F.lit(not recalculate) & F.coalesce(F.col("total_cost") > 0, F.lit(False))
    return (matched
            .withColumn("price", F.when(keep, F.col("total_cost")).otherwise(fresh).cast(MONEY_TYPE))
            .withColumn("used_fallback", F.when(keep, F.lit(False)).otherwise(fallback))
            .withColumn("rule_id", F.when(keep, F.lit(None).cast("bigint")).otherwise(F.col("rule_id")))
            .drop("_acct_type", "_price_at", "_weight", "_miles", "_pct", "_rate_type", "rate_type",
                  "w_lo", "w_hi", "t_lo", "t_hi", "base_rate", "per_mile_rate"))


def price_orders(orders: DataFrame, accounts: DataFrame, rate_rules: DataFrame,
                 as_of: str = "2025-01-01 06:00:00", recalculate: bool = False) -> DataFrame:
    """One row per order: order_id, rule_id, used_fallback, total_cost."""
    priced = price(orders.select("order_id", "account_id", "total_weight", "estimated_miles",
                                 "discount_pct", "is_hazmat", "priority", "total_cost"),
                   accounts, rate_rules, at=as_of, recalculate=recalculate)
    return priced.select("order_id", "rule_id", "used_fallback",
                         F.col("price").alias("total_cost"))


def price_sql(source: str, at: str) -> str:
    """Reference formulation of a fresh price (DuckDB dialect) for tests.

    ``source`` is a query with order_id, account_id, total_weight, estimated_miles,
    discount_pct, is_hazmat and priority; ``at`` is the pricing time as an expression over
    those columns (alias ``o``). Yields order_id, rule_id, fallback, price; one probe of the
    rate card per order.
    """
    return f"""
WITH o AS (
  SELECT o.order_id, {at} AS at, coalesce(o.total_weight, 0) AS w, coalesce(o.estimated_miles, 50) AS miles,
         coalesce(o.discount_pct, 0) AS pct, coalesce(o.is_hazmat, false) AS hazmat,
         upper(trim(o.priority)) AS prio,
         CASE WHEN upper(trim(a.customer_type)) = 'G' THEN 'R' ELSE upper(trim(a.customer_type)) END AS t
  FROM ({source}) o LEFT JOIN accounts a ON a.account_id = o.account_id),
r AS (
  SELECT o.order_id, r.rule_id, r.base_rate, r.per_mile_rate,
         row_number() OVER (PARTITION BY o.order_id ORDER BY r.effective_date DESC, r.rule_id DESC) AS rn
  FROM o JOIN rate_rules r
    ON upper(trim(r.customer_type)) = o.t AND r.weight_from <= o.w AND o.w < r.weight_to AND r.is_active
   AND r.effective_date <= o.at AND (r.expiry_date IS NULL OR r.expiry_date > o.at)),
p AS (
  SELECT o.*, r.rule_id, coalesce(r.base_rate, 500.00) AS base, coalesce(r.per_mile_rate, 0.90) AS rate
  FROM o LEFT JOIN (SELECT * FROM r WHERE rn = 1) r ON r.order_id = o.order_id),
c1 AS (SELECT *, round((base + miles * rate) * 1.15, 4) AS c FROM p),
c2 AS (SELECT *, CASE WHEN hazmat THEN c + 75 ELSE c END AS c2 FROM c1),
c3 AS (SELECT *, CASE WHEN prio = 'H' THEN round(c2 * 1.10, 4) WHEN prio = 'U' THEN round(c2 * 1.25, 4)
                      ELSE c2 END AS c3 FROM c2),
c4 AS (SELECT *, CASE WHEN pct > 0 THEN round(c3 * (100 - pct) * 0.01, 4) ELSE c3 END AS c4 FROM c3)
SELECT order_id, rule_id, rule_id IS NULL AS fallback, CAST(round(c4, 2) AS DECIMAL(19,4)) AS price FROM c4
"""


# Reference formulation for tests, with the defaults as_of = 2025-01-01 06:00:00 and
# recalculate = false: an existing cost above 0 is kept.
PRICE_ORDERS_SQL = """
WITH f AS (""" + price_sql("SELECT * FROM freight_orders", "TIMESTAMP '2025-01-01 06:00:00'") + """)
SELECT o.order_id,
       CASE WHEN o.total_cost > 0 THEN NULL ELSE f.rule_id END AS rule_id,
       CASE WHEN o.total_cost > 0 THEN false ELSE f.fallback END AS used_fallback,
       CAST(CASE WHEN o.total_cost > 0 THEN o.total_cost ELSE f.price END AS DECIMAL(19,4)) AS total_cost
FROM freight_orders o JOIN f ON f.order_id = o.order_id
"""
