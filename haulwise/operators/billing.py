"""Invoicing, payments, discounts, balances and billing reports.

Write operators return an ``Outcome``: the rows the caller reports (accepted and rejected
requests, new invoices ...) plus the changed tables, so that a job can write them as one
snapshot. Nothing here writes or reads the clock; "now" is always a parameter.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.functions import codes
from haulwise.functions.ids import assign_ids, max_id
from haulwise.functions.money import MONEY_TYPE, SUM_TYPE, cents, total
from haulwise.functions.scan import running_last, running_sum
from haulwise.functions.timecalc import add_days, ts, week_of_year
from haulwise.operators.pricing import PRICE_ORDERS_SQL, price, price_sql

AS_OF = "2025-01-01 06:00:00"
INVOICE_ID_FLOOR = 4999  # invoice ids start at 5000


@dataclass
class Outcome:
    """Result rows of a write operator and the tables it changed."""

    result: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    rejects: DataFrame | None = None
    audit: DataFrame | None = None


# --------------------------------------------------------------------------- balances

def account_balances(invoices: DataFrame) -> DataFrame:
    """Σ(total_amount − paid_amount) over each account's open invoices."""
    return (invoices.filter(codes.is_open_invoice(F.col("status")))
            .groupBy("account_id")
            .agg(F.sum(F.col("total_amount") - F.col("paid_amount")).alias("_open")))


def customer_balances(accounts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every account's balance recomputed from its open invoices, with a drift flag."""
    bal = account_balances(invoices)
    return (accounts.select("account_id", F.col("current_balance").alias("stored_balance"))
            .join(bal, "account_id", "left")
            .select("account_id", "stored_balance",
                    F.coalesce(F.col("_open"), F.lit(0)).cast(MONEY_TYPE).alias("balance"))
            .withColumn("drifted", F.col("balance") != F.col("stored_balance")))


def refresh_balances(accounts: DataFrame, invoices: DataFrame,
                     touched: DataFrame | None = None) -> DataFrame:
    """Accounts with current_balance recomputed, for all or only the touched account ids."""
    bal = account_balances(invoices)
    new = F.coalesce(F.col("_open"), F.lit(0)).cast(MONEY_TYPE)
    joined = accounts.join(bal, "account_id", "left")
    if touched is not None:
        flag = touched.select("account_id").distinct().withColumn("_touched", F.lit(True))
        joined = joined.join(flag, "account_id", "left")
        new = F.when(F.col("_touched"), new).otherwise(F.col("current_balance"))
    return joined.withColumn("current_balance", new).select(*accounts.columns)


# --------------------------------------------------------------------------- invoices

def invoice_rows(selected: DataFrame, accounts: DataFrame, rate_rules: DataFrame,
                 at: Column, payment_terms: int | Column = 30, double_discount: bool = True) -> DataFrame:
    """Invoice amounts for orders: price if unpriced, discount taken on the invoice.

    ``selected`` carries the order columns; returns order_id, account_id, invoice_date,
    due_date, sub_total, discount_amount, tax_amount, total_amount, status. The price already
    includes the order's discount, and the billing rule takes it a second time on the
    invoice; ``double_discount=False`` leaves the invoice discount at 0 instead.
    """
    priced = price(selected, accounts, rate_rules, at=at, recalculate=True)
    unpriced = F.col("total_cost").isNull() | (F.col("total_cost") == 0)
    sub = F.when(unpriced, F.col("price")).otherwise(F.col("total_cost")).cast(MONEY_TYPE)
    terms = payment_terms if isinstance(payment_terms, Column) else F.lit(payment_terms)
    return (priced
            .withColumn("invoice_date", at)
            .withColumn("sub_total", sub)
            .withColumn("discount_amount",
                        cents(F.col("sub_total") * F.col("discount_pct") / 100) if double_discount
                        else F.lit(0).cast(MONEY_TYPE))
            .withColumn("tax_amount", F.lit(0).cast(MONEY_TYPE))
            .withColumn("total_amount",
                        (F.col("sub_total") - F.col("discount_amount")).cast(MONEY_TYPE))
            .withColumn("due_date", add_days(F.col("invoice_date"), terms))
            .withColumn("status", F.lit("Draft"))
            .withColumn("was_unpriced", unpriced))


def invoice_table_rows(new: DataFrame, created_by: str) -> DataFrame:
    return new.select(
        "invoice_id", "account_id", "order_id", "invoice_date", "due_date", "sub_total",
        "tax_amount", "discount_amount", "total_amount",
        F.lit(0).cast(MONEY_TYPE).alias("paid_amount"), "status",
        F.lit(None).cast("string").alias("notes"), F.lit(created_by).alias("created_by"),
        F.lit(None).cast("timestamp_ntz").alias("sent_date"))


def bill_orders(selected: DataFrame, orders: DataFrame, invoices: DataFrame,
                accounts: DataFrame, rate_rules: DataFrame, at: Column,
                payment_terms: int = 30, created_by: str = "system",
                double_discount: bool = True, stamp: bool = True) -> Outcome:
    """Invoice the selected orders and derive the changed orders, invoices and accounts.

    ``stamp`` marks the orders as modified by ``created_by`` at the time of their invoice."""
    rows = invoice_rows(selected, accounts, rate_rules, at, payment_terms, double_discount)
    start = max_id(invoices, "invoice_id", INVOICE_ID_FLOOR)
    new = assign_ids(rows, "order_id", "invoice_id", start).cache()
    result = new.select("invoice_id", "order_id", "account_id", "invoice_date", "due_date",
                        "sub_total", "discount_amount", "tax_amount", "total_amount", "status")
    new_invoices = invoices.unionByName(invoice_table_rows(new, created_by))
    billed = new.select("order_id", F.col("sub_total").alias("_cost"),
                        F.col("was_unpriced").alias("_repriced"), F.col("invoice_date").alias("_at"))
    stamped = F.lit(stamp) & F.col("_at").isNotNull()
    new_orders = (orders.join(billed, "order_id", "left")
                  .withColumn("is_billed", F.col("is_billed") | F.col("_cost").isNotNull())
                  .withColumn("total_cost", F.when(F.col("_repriced"), F.col("_cost"))
                              .otherwise(F.col("total_cost")))
                  .withColumn("last_modified_date", F.when(stamped, F.col("_at")).otherwise(F.col("last_modified_date")))
                  .withColumn("last_modified_by", F.when(stamped, F.lit(created_by)).otherwise(F.col("last_modified_by")))
                  .select(*orders.columns))
    new_accounts = refresh_balances(accounts, new_invoices, touched=new)
    return Outcome(result, {"invoices": new_invoices, "freight_orders": new_orders,
                            "accounts": new_accounts})


def uninvoiced_delivered(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Delivered orders with no row in invoices."""
    return (orders.filter(F.col("status") == "Delivered")
            .join(invoices.select("order_id"), "order_id", "left_anti"))


def create_invoices(orders: DataFrame, invoices: DataFrame, accounts: DataFrame,
                    rate_rules: DataFrame, as_of: str = AS_OF, payment_terms: int = 30,
                    created_by: str = "system", double_discount: bool = True) -> Outcome:
    """Invoice every Delivered order that has no invoice yet (a re-run creates nothing)."""
    selected = uninvoiced_delivered(orders, invoices)
    return bill_orders(selected, orders, invoices, accounts, rate_rules, ts(as_of),
                       payment_terms, created_by, double_discount)


# --------------------------------------------------------------------------- payments

def receipts(payments: DataFrame) -> DataFrame:
    """One row per payment_id (repeated rows of a receipt are copies)."""
    return payments.dropDuplicates(["payment_id"])


def apply_payments(payments: DataFrame, invoices: DataFrame,
                   accounts: DataFrame | None = None, dedupe_references: bool = False) -> Outcome:
    """Apply receipts per invoice in (payment_date, payment_id) order.

    Unknown or Void invoices reject the receipt. With ``dedupe_references``, a receipt whose
    reference number (trimmed, case-insensitive) was used by an earlier receipt is rejected
    as repeated_reference; by default repeated references are accepted, as the billing rules
    allow. Accepted amounts accumulate on the stored
    paid amount; after each receipt the status is Paid when paid >= total, PartialPaid when
    paid > 0, and otherwise stays what it was.
    """
    inv = invoices.select("invoice_id", "total_amount",
                          F.col("paid_amount").alias("_paid0"), F.col("status").alias("_status0"),
                          F.lit(True).alias("_known"))
    r = receipts(payments).join(inv, "invoice_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_invoice"))
              .when(codes.is_void(F.col("_status0")), F.lit("void_invoice")))
    if dedupe_references:
        ref = codes.upper_trim(F.col("reference_number"))
        first = (receipts(payments).filter(ref.isNotNull() & (ref != "")).groupBy(ref.alias("_ref"))
                 .agg(F.min_by("payment_id", F.struct("payment_date", "payment_id")).alias("_first_pid")))
        r = r.withColumn("_ref", ref).join(first, "_ref", "left")
        reason = reason.when(F.col("_first_pid").isNotNull() & (F.col("_first_pid") != F.col("payment_id")),
                             F.lit("repeated_reference"))
    r = r.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())

    # Running paid amount and last status step per invoice, split into hour buckets of the
    # payment date so an invoice with very many receipts is spread over several tasks.
    acc = (r.filter("accepted")
           .withColumn("_bucket", F.datediff(F.to_date("payment_date"), F.lit("1970-01-01").cast("date")) * 24
                       + F.hour("payment_date")))
    order = ["payment_date", "payment_id"]
    acc = running_sum(acc, ["invoice_id"], "_bucket", order, "amount", "_paid_sum")
    acc = acc.withColumn("paid_after", (F.col("_paid0") + F.col("_paid_sum")).cast(MONEY_TYPE))
    step = (F.when(F.col("paid_after") >= F.col("total_amount"), F.lit("Paid"))
            .when(F.col("paid_after") > 0, F.lit("PartialPaid")))
    acc = running_last(acc.withColumn("_step", step), ["invoice_id"], "_bucket", order, "_step", "_last_step")
    acc = acc.withColumn("status_after", F.coalesce(F.col("_last_step"), F.col("_status0")))
    rej = (r.filter(~F.col("accepted"))
           .withColumn("paid_after", F.col("_paid0").cast(MONEY_TYPE))
           .withColumn("status_after", F.col("_status0")))
    cols = ["payment_id", "invoice_id", "accepted", "reason", "paid_after", "status_after"]
    result = acc.select(*cols).unionByName(rej.select(*cols))

    final = (acc.groupBy("invoice_id")
             .agg(F.max_by(F.struct("paid_after", "status_after"),
                           F.struct("payment_date", "payment_id")).alias("_last")))
    new_invoices = (invoices.join(final, "invoice_id", "left")
                    .withColumn("paid_amount", F.coalesce(F.col("_last.paid_after"), F.col("paid_amount")))
                    .withColumn("status", F.coalesce(F.col("_last.status_after"), F.col("status")))
                    .select(*invoices.columns))
    new_payments = acc.select(*payments.columns)
    tables = {"invoices": new_invoices, "payments": new_payments}
    if accounts is not None:
        touched = invoices.join(final.select("invoice_id"), "invoice_id", "left_semi")
        tables["accounts"] = refresh_balances(accounts, new_invoices, touched=touched)
    return Outcome(result, tables, rejects=rej.select(*cols))


# --------------------------------------------------------------------------- discounts

def apply_discounts(requests: DataFrame, orders: DataFrame, invoices: DataFrame,
                    accounts: DataFrame, rate_rules: DataFrame) -> Outcome:
    """Re-price discounted orders at request time and rewrite their latest open invoice."""
    reqs = requests.filter(codes.canonical(F.col("action"), codes.REQUEST_ACTIONS) == "Discount")
    known = orders.select("order_id", F.lit(True).alias("_known"))
    r = reqs.join(known, "order_id", "left")
    pct = F.col("discount_pct")
    reason = (F.when(pct.isNull() | (pct < 0) | (pct > 100), F.lit("bad_discount"))
              .when(F.col("_known").isNull(), F.lit("unknown_order")))
    r = r.withColumn("reason", reason)
    valid = r.filter(F.col("reason").isNull())
    winners = (valid.groupBy("order_id")
               .agg(F.max_by(F.struct("request_id", "requested_at", "discount_pct", "requested_by"),
                             F.col("request_id")).alias("_w"))
               .select("order_id", "_w.*"))
    target = orders.join(winners.withColumnRenamed("discount_pct", "_new_pct"), "order_id")
    priced = price(target, accounts, rate_rules, at=F.col("requested_at"), recalculate=True,
                   discount=F.col("_new_pct"))
    latest_open = (invoices.filter(codes.is_open_invoice(F.col("status")))
                   .groupBy("order_id").agg(F.max("invoice_id").alias("invoice_id")))
    res = (priced.select("order_id", "request_id", F.col("_new_pct").alias("discount_pct"),
                         F.col("price").alias("total_cost"))
           .join(latest_open, "order_id", "left"))
    has_inv = F.col("invoice_id").isNotNull()
    disc = cents(F.col("total_cost") * F.col("discount_pct") / 100)
    res = (res.withColumn("sub_total", F.when(has_inv, F.col("total_cost")).cast(MONEY_TYPE))
           .withColumn("discount_amount", F.when(has_inv, disc).cast(MONEY_TYPE))
           .withColumn("total_amount", (F.col("sub_total") - F.col("discount_amount")).cast(MONEY_TYPE)))
    result = res.select("order_id", "request_id", "discount_pct", "total_cost", "invoice_id",
                        "sub_total", "discount_amount", "total_amount")

    upd = result.select("order_id", F.col("discount_pct").alias("_pct"), F.col("total_cost").alias("_cost")).join(
        winners.select("order_id", F.col("requested_at").alias("_at"), F.coalesce("requested_by", F.lit("system")).alias("_by")), "order_id")
    new_orders = (orders.join(upd, "order_id", "left")
                  .withColumn("last_modified_date", F.coalesce("_at", "last_modified_date"))
                  .withColumn("last_modified_by", F.coalesce("_by", "last_modified_by"))
                  .withColumn("discount_pct", F.coalesce(F.col("_pct"), F.col("discount_pct")))
                  .withColumn("total_cost", F.coalesce(F.col("_cost"), F.col("total_cost")))
                  .select(*orders.columns))
    inv_upd = result.filter(has_inv).select(
        "invoice_id", F.col("sub_total").alias("_sub"), F.col("discount_amount").alias("_disc"),
        F.col("total_amount").alias("_tot"))
    new_invoices = (invoices.join(inv_upd, "invoice_id", "left")
                    .withColumn("sub_total", F.coalesce(F.col("_sub"), F.col("sub_total")))
                    .withColumn("discount_amount", F.coalesce(F.col("_disc"), F.col("discount_amount")))
                    .withColumn("total_amount", F.coalesce(F.col("_tot"), F.col("total_amount")))
                    .select(*invoices.columns))
    audit = (priced.select(F.lit("freight_orders").alias("table_name"),
                           F.col("order_id").alias("record_id"), F.lit("DISCOUNT").alias("action"),
                           F.concat(F.lit("DiscountPct="), F.col("discount_pct").cast("string")).alias("old_values"),
                           F.concat(F.lit("DiscountPct="), F.col("_new_pct").cast("string")).alias("new_values"),
                           F.coalesce(F.col("requested_by"), F.lit("system")).alias("changed_by"),
                           F.col("requested_at").alias("changed_at")))
    rejects = r.filter(F.col("reason").isNotNull()).select("request_id", "order_id", "reason")
    new_accounts = refresh_balances(accounts, new_invoices, touched=invoices.join(inv_upd.select("invoice_id"), "invoice_id", "left_semi"))
    return Outcome(result, {"freight_orders": new_orders, "invoices": new_invoices, "accounts": new_accounts},
                   rejects=rejects, audit=audit)


# --------------------------------------------------------------------------- reports

def outstanding_invoices(invoices: DataFrame, accounts: DataFrame, as_of: str = AS_OF,
                         account_id: int | None = None, overdue_only: bool = False,
                         min_amount: Decimal | float | None = None) -> DataFrame:
    """Open invoices with balance due and signed days overdue."""
    inv = invoices.filter(codes.is_open_invoice(F.col("status")))
    if account_id is not None:
        inv = inv.filter(F.col("account_id") == account_id)
    at = ts(as_of)
    if overdue_only:
        inv = inv.filter(F.col("due_date") < at)
    inv = inv.withColumn("balance_due", (F.col("total_amount") - F.col("paid_amount")).cast(MONEY_TYPE))
    if min_amount is not None:
        inv = inv.filter(F.col("balance_due") >= F.lit(Decimal(str(min_amount))))
    names = accounts.select("account_id", "company_name")
    return (inv.join(names, "account_id")
            .select("invoice_id", "account_id", "company_name", "order_id", "invoice_date",
                    "due_date", "total_amount", "paid_amount", "balance_due",
                    F.datediff(F.to_date(at), F.to_date("due_date")).cast("int").alias("days_overdue"))
            .orderBy(F.col("days_overdue").desc_nulls_last(), F.col("balance_due").desc(),
                     F.col("invoice_id")))


def invoice_aging(invoices: DataFrame, accounts: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Open receivables per account by days past due: not yet due, 1-30, 31-60, 61-90, over 90.

    Days past due are calendar days from the due date to ``as_of`` (as in the outstanding
    invoice list); an open invoice without a due date counts as not yet due. One partial
    aggregate per account, so a very large account is summed on every task before the shuffle.
    """
    inv = invoices.filter(codes.is_open_invoice(F.col("status")))
    days = F.datediff(F.to_date(ts(as_of)), F.to_date("due_date"))
    bal = F.col("total_amount") - F.col("paid_amount")

    def bucket(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, bal)), F.lit(0)).cast(SUM_TYPE)

    agg = inv.groupBy("account_id").agg(
        bucket(days.isNull() | (days <= 0)).alias("not_due"),
        bucket((days >= 1) & (days <= 30)).alias("days_1_30"),
        bucket((days >= 31) & (days <= 60)).alias("days_31_60"),
        bucket((days >= 61) & (days <= 90)).alias("days_61_90"),
        bucket(days > 90).alias("over_90"),
        F.sum(bal).cast(SUM_TYPE).alias("total_open"),
        F.count(F.lit(1)).alias("open_invoices"))
    return (agg.join(accounts.select("account_id", "company_name"), "account_id")
            .select("account_id", "company_name", "open_invoices", "not_due", "days_1_30", "days_31_60",
                    "days_61_90", "over_90", "total_open"))


def monthly_statement(accounts: DataFrame, invoices: DataFrame, payments: DataFrame,
                      year: int = 2024, month: int = 12, account_id: int | None = None) -> DataFrame:
    """Statement lines per account for one month with running, closing and final balances.

    closing_balance is the highest running balance of the month (the figure statements report);
    final_balance is the last one. The running total is computed in two levels (within
    hour buckets, then bucket offsets per account) so one very active account is spread over
    many tasks instead of one.
    """
    first, following = (F.lit(f"{y}-{m:02}-01").cast("timestamp_ntz")
                        for y, m in ((year, month), (year + month // 12, month % 12 + 1)))

    def in_month(c: Column) -> Column:
        return (c >= first) & (c < following)

    inv = invoices.filter(in_month(F.col("invoice_date")))
    if account_id is not None:
        inv = inv.filter(F.col("account_id") == account_id)
    inv_lines = inv.select("account_id", F.col("invoice_date").alias("line_date"),
                           F.lit(0).alias("_kind"), F.col("invoice_id").alias("_id"),
                           F.concat(F.lit("INV-"), F.col("invoice_id").cast("string")).alias("reference"),
                           F.col("total_amount").alias("amount"))
    owners = invoices.select("invoice_id", "account_id")
    if account_id is not None:
        owners = owners.filter(F.col("account_id") == account_id)
    pay = receipts(payments.filter(in_month(F.col("payment_date")))).join(owners, "invoice_id")
    pay_lines = pay.select("account_id", F.col("payment_date").alias("line_date"),
                           F.lit(1).alias("_kind"), F.col("payment_id").alias("_id"),
                           F.concat(F.lit("PMT-"), F.col("payment_id").cast("string")).alias("reference"),
                           (-F.col("amount")).cast(MONEY_TYPE).alias("amount"))
    lines = inv_lines.unionByName(pay_lines).withColumn(
        "_bucket", F.dayofmonth("line_date") * 24 + F.hour("line_date"))
    run = running_sum(lines, ["account_id"], "_bucket", ["line_date", "_kind", "_id"],
                      "amount", "running_balance", "line_no")
    totals = lines.groupBy("account_id").agg(F.sum("amount").alias("_final"))
    out = run.join(totals, "account_id")
    peak = run.groupBy("account_id").agg(F.max("running_balance").alias("_peak"))
    return (out.join(peak, "account_id")
            .select("account_id", F.col("line_no").cast("int"), "line_date", "reference",
                    F.col("amount").cast(MONEY_TYPE),
                    F.col("running_balance").cast(MONEY_TYPE),
                    F.col("_peak").cast(MONEY_TYPE).alias("closing_balance"),
                    F.col("_final").cast(MONEY_TYPE).alias("final_balance")))


def invoice_detail(invoices: DataFrame, accounts: DataFrame, orders: DataFrame,
                   payments: DataFrame, invoice_ids=None, order_ids=None) -> DataFrame:
    """Invoices with account and order fields and their sorted payments."""
    inv = invoices
    if invoice_ids is not None or order_ids is not None:
        cond = F.lit(False)
        if invoice_ids is not None:
            cond = cond | F.col("invoice_id").isin(list(invoice_ids))
        if order_ids is not None:
            cond = cond | F.col("order_id").isin(list(order_ids))
        inv = inv.filter(cond)
    pays = (receipts(payments)
            .groupBy("invoice_id")
            .agg(F.sort_array(F.collect_list(F.struct("payment_date", "payment_id", "amount",
                                                      "payment_method"))).alias("_p")))
    arr = F.transform(F.coalesce(F.col("_p"), F.array()), lambda p: F.struct(
        p["payment_id"].alias("payment_id"), p["payment_date"].alias("payment_date"),
        p["amount"].alias("amount"), p["payment_method"].alias("payment_method")))
    return (inv.join(accounts.select("account_id", "company_name"), "account_id")
            .join(orders.select("order_id"), "order_id", "left_semi")
            .join(pays, "invoice_id", "left")
            .select("invoice_id", "order_id", "account_id", "company_name", "invoice_date",
                    "due_date", "total_amount", "paid_amount", "status", arr.alias("payments")))


def _period(grain: str, d: Column) -> Column:
    """Period number within the year. Day is the day of the month, so the 5th of every month
    falls in one group (the established report grouping); Date is the day of the year, one group
    per calendar date."""
    grain = grain.capitalize()
    if grain == "Month":
        return F.month(d)
    if grain == "Week":
        return week_of_year(d)
    if grain == "Day":
        return F.dayofmonth(d)
    if grain == "Date":
        return F.dayofyear(d)
    raise ValueError(f"grain must be Month, Week, Day or Date, not {grain!r}")


def _revenue_base(invoices: DataFrame, date_from: str, date_to: str, grain: str,
                  account_id: int | None) -> DataFrame:
    inv = invoices.filter(~codes.is_void(F.col("status"))).filter(
        (F.col("invoice_date") >= ts(date_from)) & (F.col("invoice_date") <= ts(date_to)))
    if account_id is not None:
        inv = inv.filter(F.col("account_id") == account_id)
    return inv.select(F.year("invoice_date").alias("year"),
                      _period(grain, F.col("invoice_date")).alias("period"),
                      "account_id", "total_amount", "paid_amount")


def revenue_report(invoices: DataFrame, date_from: str = "2024-07-01 00:00:00",
                   date_to: str = AS_OF, grain: str = "Month",
                   account_id: int | None = None) -> DataFrame:
    """Non-void invoices by (year, period): count, billed, collected, outstanding, accounts."""
    base = _revenue_base(invoices, date_from, date_to, grain, account_id)
    return (base.groupBy("year", "period")
            .agg(F.count(F.lit(1)).alias("invoice_count"),
                 total(F.col("total_amount")).alias("billed"),
                 total(F.col("paid_amount")).alias("collected"),
                 F.count_distinct("account_id").alias("accounts"))
            .withColumn("outstanding", (F.col("billed") - F.col("collected")).cast(SUM_TYPE))
            .select(F.col("year").cast("int"), F.col("period").cast("int"), "invoice_count",
                    "billed", "collected", "outstanding", "accounts"))


# Groups whose HyperLogLog estimate is below this are counted exactly (the estimate has
# a relative standard error of 1%, so every group with < 100 distinct accounts lands here).
EXACT_BELOW = 200


def revenue_report_approx(invoices: DataFrame, date_from: str = "2024-07-01 00:00:00",
                          date_to: str = AS_OF, account_id: int | None = None) -> DataFrame:
    """Monthly revenue report with the distinct-account count estimated by HyperLogLog++.

    Sums are exact. Large groups use ``approx_count_distinct`` (1% standard error, so a 5%
    error is a five-sigma event); small groups are recounted exactly, which is cheap because
    they hold few distinct accounts.
    """
    base = _revenue_base(invoices, date_from, date_to, "Month", account_id)
    agg = (base.groupBy("year", "period")
           .agg(F.count(F.lit(1)).alias("invoice_count"),
                total(F.col("total_amount")).alias("billed"),
                total(F.col("paid_amount")).alias("collected"),
                F.approx_count_distinct("account_id", 0.01).alias("_approx")))
    few = agg.filter(F.col("_approx") < EXACT_BELOW).select("year", "period")
    exact = (base.join(F.broadcast(few), ["year", "period"], "left_semi")
             .select("year", "period", "account_id").distinct()
             .groupBy("year", "period").agg(F.count(F.lit(1)).alias("_exact")))
    return (agg.join(exact, ["year", "period"], "left")
            .withColumn("outstanding", (F.col("billed") - F.col("collected")).cast(SUM_TYPE))
            .select(F.col("year").cast("int"), F.col("period").cast("int"), "invoice_count",
                    "billed", "collected", "outstanding",
                    F.coalesce(F.col("_exact"), F.col("_approx")).cast("bigint").alias("accounts")))


def billing_reconciliation(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Orders whose invoices differ from what they should have been billed, with the first finding that applies.

    Delivered orders should be billed their cost once, others nothing. Void invoices do not count.
    """
    billed = (invoices.where(~codes.is_void(F.col("status"))).groupBy("order_id")
              .agg(F.count("*").alias("_n"), F.sum("total_amount").alias("_billed"), F.min_by("account_id", "invoice_id").alias("_payer")))
    delivered = F.lower(F.trim("status")) == "delivered"
    rows = (orders.select("order_id", "account_id", "is_billed", F.lit(True).alias("_known"), delivered.alias("_delivered"),
                          F.when(delivered, F.col("total_cost")).alias("_due"))
            .join(billed, "order_id", "full")
            .select("order_id", F.when(F.col("_known"), F.col("account_id")).otherwise(F.col("_payer")).alias("account_id"), "is_billed", "_known", "_delivered",
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias("invoice_count"),
                    *[F.coalesce(c, F.lit(0)).cast(SUM_TYPE).alias(name) for c, name in (("_due", "expected_amount"), ("_billed", "billed_amount"))]))
    n, due, paid = F.col("invoice_count"), F.col("expected_amount"), F.col("billed_amount")
    finding = (F.when(F.col("_known").isNull(), "unknown_order").when(~F.col("_delivered") & (n > 0), "billed_early")
               .when(F.col("_delivered") & (n == 0), "never_billed").when(n > 1, "billed_repeatedly")
               .when(paid < due, "underbilled").when(paid > due, "overbilled").when(F.col("is_billed") != (n > 0), "wrong_flag"))
    return (rows.withColumn("finding", finding).where("finding is not null")
            .select("order_id", "account_id", "finding", "invoice_count", "expected_amount", "billed_amount", (paid - due).cast(SUM_TYPE).alias("difference")))


def duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Orders with two or more non-void invoices and the amount billed beyond the first."""
    inv = invoices.filter(~codes.is_void(F.col("status")))
    return (inv.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("invoice_count"),
                 F.min_by("account_id", "invoice_id").alias("account_id"),
                 F.sort_array(F.collect_list("invoice_id")).alias("invoice_ids"),
                 F.min("invoice_id").alias("kept_invoice_id"),
                 F.sum("total_amount").alias("_sum"),
                 F.min_by("total_amount", "invoice_id").alias("_kept"))
            .filter(F.col("invoice_count") >= 2)
            .select("order_id", "account_id", "invoice_count", "invoice_ids", "kept_invoice_id",
                    (F.col("_sum") - F.col("_kept")).cast(SUM_TYPE).alias("excess_amount")))


def repeated_payment_references(payments: DataFrame) -> DataFrame:
    """Reference numbers used by two or more distinct receipts."""
    ref = codes.upper_trim(F.col("reference_number"))
    p = receipts(payments).withColumn("reference", ref).filter(
        F.col("reference").isNotNull() & (F.col("reference") != ""))
    return (p.groupBy("reference")
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.sort_array(F.collect_list("payment_id")).alias("payment_ids"),
                 F.sort_array(F.collect_set("invoice_id")).alias("invoice_ids"),
                 total(F.col("amount")).alias("total_amount"))
            .filter(F.col("receipts") >= 2))


# Reference formulations for tests (DuckDB dialect), with each query's default parameters.
# DuckDB's decimal division returns a double, so money is only multiplied here.
CUSTOMER_BALANCES_SQL = """
SELECT a.account_id, a.current_balance AS stored_balance,
       CAST(coalesce(b.bal, 0) AS DECIMAL(19,4)) AS balance,
       CAST(coalesce(b.bal, 0) AS DECIMAL(19,4)) <> a.current_balance AS drifted
FROM accounts a LEFT JOIN (
  SELECT account_id, sum(total_amount - paid_amount) AS bal FROM invoices
  WHERE lower(trim(status)) NOT IN ('paid', 'void') GROUP BY account_id) b ON b.account_id = a.account_id
"""

OUTSTANDING_INVOICES_SQL = """
SELECT i.invoice_id, i.account_id, a.company_name, i.order_id, i.invoice_date, i.due_date, i.total_amount,
       i.paid_amount, CAST(i.total_amount - i.paid_amount AS DECIMAL(19,4)) AS balance_due,
       CAST(date_diff('day', CAST(i.due_date AS DATE), DATE '2025-01-01') AS INTEGER) AS days_overdue
FROM invoices i JOIN accounts a ON a.account_id = i.account_id
WHERE lower(trim(i.status)) NOT IN ('paid', 'void')
"""

REVENUE_REPORT_SQL = """
SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS period,
       count(*) AS invoice_count, CAST(sum(total_amount) AS DECIMAL(29,4)) AS billed,
       CAST(sum(paid_amount) AS DECIMAL(29,4)) AS collected,
       CAST(sum(total_amount) - sum(paid_amount) AS DECIMAL(29,4)) AS outstanding,
       count(DISTINCT account_id) AS accounts
FROM invoices
WHERE lower(trim(status)) <> 'void'
  AND invoice_date BETWEEN TIMESTAMP '2024-07-01 00:00:00' AND TIMESTAMP '2025-01-01 06:00:00'
GROUP BY 1, 2
"""

DUPLICATE_INVOICES_SQL = """
SELECT order_id, arg_min(account_id, invoice_id) AS account_id, count(*) AS invoice_count,
       list_sort(list(invoice_id)) AS invoice_ids, min(invoice_id) AS kept_invoice_id,
       CAST(sum(total_amount) - arg_min(total_amount, invoice_id) AS DECIMAL(29,4)) AS excess_amount
FROM invoices WHERE lower(trim(status)) <> 'void'
GROUP BY order_id HAVING count(*) >= 2
"""

REPEATED_PAYMENT_REFERENCES_SQL = """
WITH p AS (SELECT DISTINCT ON (payment_id) * FROM payments),
r AS (SELECT upper(trim(reference_number)) AS reference, payment_id, invoice_id, amount FROM p
      WHERE reference_number IS NOT NULL AND trim(reference_number) <> '')
SELECT reference, count(*) AS receipts, list_sort(list(payment_id)) AS payment_ids,
       list_sort(list(DISTINCT invoice_id)) AS invoice_ids, CAST(sum(amount) AS DECIMAL(29,4)) AS total_amount
FROM r GROUP BY reference HAVING count(*) >= 2
"""

MONTHLY_STATEMENT_SQL = """
WITH lines AS (
  SELECT account_id, invoice_date AS line_date, 0 AS kind, invoice_id AS id, 'INV-' || invoice_id AS reference,
         total_amount AS amount
  FROM invoices WHERE year(invoice_date) = 2024 AND month(invoice_date) = 12
  UNION ALL
  SELECT i.account_id, p.payment_date, 1, p.payment_id, 'PMT-' || p.payment_id, -p.amount
  FROM (SELECT DISTINCT ON (payment_id) * FROM payments) p JOIN invoices i ON i.invoice_id = p.invoice_id
  WHERE year(p.payment_date) = 2024 AND month(p.payment_date) = 12),
r AS (
  SELECT *, row_number() OVER w AS line_no, sum(amount) OVER w AS running
  FROM lines WINDOW w AS (PARTITION BY account_id ORDER BY line_date, kind, id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT account_id, CAST(line_no AS INTEGER) AS line_no, line_date, reference, CAST(amount AS DECIMAL(19,4)) AS amount,
       CAST(running AS DECIMAL(19,4)) AS running_balance,
       CAST(max(running) OVER (PARTITION BY account_id) AS DECIMAL(19,4)) AS closing_balance,
       CAST(sum(amount) OVER (PARTITION BY account_id) AS DECIMAL(19,4)) AS final_balance
FROM r
"""

APPLY_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT ON (payment_id) * FROM payments),
j AS (SELECT p.*, i.total_amount, i.paid_amount AS paid0, i.status AS status0, i.invoice_id IS NOT NULL AS known
      FROM p LEFT JOIN invoices i ON i.invoice_id = p.invoice_id),
acc AS (
  SELECT *, paid0 + sum(amount) OVER w AS paid_after FROM j
  WHERE known AND lower(trim(status0)) <> 'void'
  WINDOW w AS (PARTITION BY invoice_id ORDER BY payment_date, payment_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
st AS (
  SELECT *, CASE WHEN paid_after >= total_amount THEN 'Paid' WHEN paid_after > 0 THEN 'PartialPaid' END AS step
  FROM acc)
SELECT payment_id, invoice_id, true AS accepted, NULL AS reason, CAST(paid_after AS DECIMAL(19,4)) AS paid_after,
       coalesce(last_value(step IGNORE NULLS) OVER (PARTITION BY invoice_id ORDER BY payment_date, payment_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), status0) AS status_after
FROM st
UNION ALL
SELECT payment_id, invoice_id, false, CASE WHEN NOT known THEN 'unknown_invoice' ELSE 'void_invoice' END,
       CAST(paid0 AS DECIMAL(19,4)), status0
FROM j WHERE NOT known OR lower(trim(status0)) = 'void'
"""

# At this scale every month has fewer distinct accounts than the exact-recount bound, so the
# approximate report must equal the exact one.
REVENUE_REPORT_APPROX_SQL = REVENUE_REPORT_SQL

INVOICE_DETAIL_SQL = """
WITH p AS (SELECT DISTINCT ON (payment_id) * FROM payments),
g AS (SELECT invoice_id,
             list({'payment_id': payment_id, 'payment_date': payment_date, 'amount': amount,
                   'payment_method': payment_method} ORDER BY payment_date, payment_id) AS payments
      FROM p GROUP BY invoice_id)
SELECT i.invoice_id, i.order_id, i.account_id, a.company_name, i.invoice_date, i.due_date, i.total_amount,
       i.paid_amount, i.status, coalesce(g.payments, []) AS payments
FROM invoices i JOIN accounts a ON a.account_id = i.account_id
LEFT JOIN g ON g.invoice_id = i.invoice_id
WHERE EXISTS (SELECT 1 FROM freight_orders o WHERE o.order_id = i.order_id)
"""

CREATE_INVOICES_SQL = """
WITH priced AS (""" + PRICE_ORDERS_SQL + """),
sel AS (
  SELECT o.order_id, o.account_id, o.discount_pct, p.total_cost AS sub_total
  FROM freight_orders o JOIN priced p ON p.order_id = o.order_id
  WHERE o.status = 'Delivered' AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.order_id = o.order_id))
SELECT (SELECT max(invoice_id) FROM invoices) + row_number() OVER (ORDER BY order_id) AS invoice_id,
       order_id, account_id, TIMESTAMP '2025-01-01 06:00:00' AS invoice_date,
       TIMESTAMP '2025-01-01 06:00:00' + INTERVAL 30 DAY AS due_date, sub_total,
       CAST(round(sub_total * discount_pct * 0.01, 2) AS DECIMAL(19,4)) AS discount_amount,
       CAST(0 AS DECIMAL(19,4)) AS tax_amount,
       CAST(sub_total - round(sub_total * discount_pct * 0.01, 2) AS DECIMAL(19,4)) AS total_amount,
       'Draft' AS status
FROM sel
"""

INVOICE_AGING_SQL = """
WITH i AS (SELECT account_id, total_amount - paid_amount AS bal,
                  date_diff('day', CAST(due_date AS DATE), DATE '2025-01-01') AS d
           FROM invoices WHERE lower(trim(status)) NOT IN ('paid', 'void'))
SELECT i.account_id, a.company_name, count(*) AS open_invoices,
       CAST(coalesce(sum(bal) FILTER (WHERE d IS NULL OR d <= 0), 0) AS DECIMAL(29,4)) AS not_due,
       CAST(coalesce(sum(bal) FILTER (WHERE d BETWEEN 1 AND 30), 0) AS DECIMAL(29,4)) AS days_1_30,
       CAST(coalesce(sum(bal) FILTER (WHERE d BETWEEN 31 AND 60), 0) AS DECIMAL(29,4)) AS days_31_60,
       CAST(coalesce(sum(bal) FILTER (WHERE d BETWEEN 61 AND 90), 0) AS DECIMAL(29,4)) AS days_61_90,
       CAST(coalesce(sum(bal) FILTER (WHERE d > 90), 0) AS DECIMAL(29,4)) AS over_90,
       CAST(sum(bal) AS DECIMAL(29,4)) AS total_open
FROM i JOIN accounts a ON a.account_id = i.account_id
GROUP BY i.account_id, a.company_name
"""

APPLY_DISCOUNTS_SQL = r"""
WITH r AS (
  SELECT q.* FROM order_requests q
  WHERE lower(regexp_replace(q.action, '\s+', '', 'g')) = 'discount' AND q.discount_pct BETWEEN 0 AND 100
    AND EXISTS (SELECT 1 FROM freight_orders o WHERE o.order_id = q.order_id)),
w AS (SELECT order_id, arg_max(request_id, request_id) AS request_id FROM r GROUP BY order_id),
src AS (
  SELECT o.order_id, o.account_id, o.total_weight, o.estimated_miles, r.discount_pct, o.is_hazmat, o.priority,
         r.requested_at, r.request_id
  FROM w JOIN r ON r.request_id = w.request_id JOIN freight_orders o ON o.order_id = w.order_id),
pr AS (""" + price_sql("SELECT * FROM src", "o.requested_at") + r"""),
inv AS (SELECT order_id, max(invoice_id) AS invoice_id FROM invoices
        WHERE lower(trim(status)) NOT IN ('paid', 'void') GROUP BY order_id)
SELECT src.order_id, src.request_id, src.discount_pct, pr.price AS total_cost, inv.invoice_id,
       CASE WHEN inv.invoice_id IS NOT NULL THEN pr.price END AS sub_total,
       CASE WHEN inv.invoice_id IS NOT NULL THEN CAST(round(pr.price * src.discount_pct * 0.01, 2) AS DECIMAL(19,4)) END
         AS discount_amount,
       CASE WHEN inv.invoice_id IS NOT NULL
            THEN CAST(pr.price - round(pr.price * src.discount_pct * 0.01, 2) AS DECIMAL(19,4)) END AS total_amount
FROM src JOIN pr ON pr.order_id = src.order_id LEFT JOIN inv ON inv.order_id = src.order_id
"""

BILLING_RECONCILIATION_SQL = """
WITH b AS (
  SELECT order_id, count(*) AS n, sum(total_amount) AS billed, arg_min(account_id, invoice_id) AS payer
  FROM invoices WHERE lower(trim(status)) <> 'void' GROUP BY order_id),
j AS (
  SELECT coalesce(o.order_id, b.order_id) AS order_id, o.order_id IS NOT NULL AS known,
         CASE WHEN o.order_id IS NULL THEN b.payer ELSE o.account_id END AS account_id, lower(trim(o.status)) = 'delivered' AS delivered,
         o.is_billed, coalesce(b.n, 0) AS n, CAST(coalesce(b.billed, 0) AS DECIMAL(29,4)) AS billed,
         CAST(CASE WHEN lower(trim(o.status)) = 'delivered' THEN coalesce(o.total_cost, 0) ELSE 0 END AS DECIMAL(29,4)) AS due
  FROM freight_orders o FULL JOIN b ON b.order_id = o.order_id),
f AS (
  SELECT *, CASE WHEN NOT known THEN 'unknown_order' WHEN NOT delivered AND n > 0 THEN 'billed_early'
                 WHEN delivered AND n = 0 THEN 'never_billed' WHEN n > 1 THEN 'billed_repeatedly' WHEN billed < due THEN 'underbilled'
                 WHEN billed > due THEN 'overbilled' WHEN is_billed <> (n > 0) THEN 'wrong_flag' END AS finding FROM j)
SELECT order_id, account_id, finding, n AS invoice_count, due AS expected_amount, billed AS billed_amount,
       CAST(billed - due AS DECIMAL(29,4)) AS difference
FROM f WHERE finding IS NOT NULL
"""
