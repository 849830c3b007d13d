"""All requests of the order desk, whatever their kind, worked through in the order they came.

Each request meets the tables as earlier accepted ones left them, so requests depend on each other
through four kinds of keys: a driver or vehicle that one assignment takes is missing for the next
until its order ends, an order on hold can't be assigned, and an invoice counts in the next credit
check. One pass over all requests in order would need one task. Instead all requests are decided
at once from a first guess of what they find; what they find is then worked out from the decisions,
and orders that find something else are decided again, until nothing changes. A request depends on
earlier ones only, so the outcome is the one of taking them one at a time, and the number of rounds
is at most the length of the longest chain of requests that really hinge on each other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwise.functions import codes
from haulwise.functions.ids import assign_ids, max_id
from haulwise.functions.money import MONEY_TYPE, cents, money_text
from haulwise.functions.scan import running_last, running_sum
from haulwise.operators.billing import INVOICE_ID_FLOOR, account_balances, invoice_rows, invoice_table_rows, refresh_balances
from haulwise.operators.order_desk import (ORDER_ID_FLOOR, credit_check, fold_moves, order_effects, parse_order_form,
                                           shipment_effects)
from haulwise.operators.pricing import price
from haulwise.operators.shipments import new_shipment_rows
from haulwise.sources.tables import Tables, staged

KINDS = ("create", "assign", "setstatus", "cancel", "discount")
# Requests on one driver, vehicle or account are followed in runs of so many ids, which tasks share.
RUN = 100_000
WARN_RATE = "No pricing rule found, used fallback rate"


@dataclass
class Worked:
    """What a queue of requests comes to.

    ``decisions``: one row per request, with its kind, order, reason, the order's status before and
    after it and the request's own fields. ``costs``: every change of an order's price, with the
    invoice amounts it sets. ``created``: new orders as their requests made them.
    """

    decisions: DataFrame
    costs: DataFrame
    created: DataFrame


def _rows(requests: DataFrame) -> DataFrame:
    kind = F.lower(F.trim("action"))
    target = F.when(kind == "cancel", F.lit("Cancelled")).when(
        kind == "setstatus", codes.canonical_or_null(F.col("new_status"), codes.ORDER_STATUSES))
    return requests.select("request_id", F.when(kind.isin(*KINDS), kind).alias("kind"), "order_id", "driver_id", "vehicle_id",
                           target.alias("to_status"), "discount_pct", "requested_at", "requested_by", "notes")


def _resources(drivers: DataFrame, vehicles: DataFrame) -> DataFrame:
    free = (F.lower(F.trim("status")) == "available").alias("at_first")
    return drivers.select(F.lit("driver").alias("what"), F.col("driver_id").alias("id"), free).unionByName(
        vehicles.select(F.lit("vehicle").alias("what"), F.col("vehicle_id").alias("id"), free))


def _each(rows: DataFrame, *more: str) -> DataFrame:
    """A row each for the driver and the vehicle of ``rows``, as (what, id) and the columns ``more``."""
    pair = F.array(F.struct(F.lit("driver").alias("what"), F.col("driver_id").alias("id")), F.struct(F.lit("vehicle").alias("what"), F.col("vehicle_id").alias("id")))
    return rows.select(F.explode(pair).alias("one"), *more).select("one.*", *more)


def releases(moves: DataFrame, shipments: DataFrame, assigned: DataFrame) -> DataFrame:
    """(driver_id, vehicle_id, request_id): who is set free by which accepted move.

    Failed and Cancelled free all shipments that the order has by then, Delivered those in transit.
    An order is delivered once, at its end; a shipment is in transit then if it was picked up after
    the order's last failure. ``assigned`` are the accepted assignments, each a new shipment.
    """
    def first(status: str) -> Column:
        return F.min(F.when(F.col("to_status") == status, F.col("request_id")))

    facts = moves.groupBy("order_id").agg(F.max(F.when(F.col("to_status") == "Failed", F.col("request_id"))).alias("failed"),
                                          first("PickedUp").alias("picked"), first("InTransit").alias("moving"))
    ends = moves.where(F.col("to_status").isin("Delivered", "Failed", "Cancelled")).select("order_id", "request_id", "to_status").join(facts, "order_id")
    held = shipments.select("order_id", "driver_id", "vehicle_id", "status", F.lit(-1).cast("long").alias("born")).unionByName(
        assigned.select("order_id", "driver_id", "vehicle_id", F.lit("New").alias("status"), F.col("request_id").alias("born")))
    calm, status = F.col("failed").isNull(), F.col("status")
    transit = (F.when(status == "New", calm | (F.col("failed") < F.col("born")))
               .when(status == "Assigned", F.col("picked").isNotNull() & (calm | (F.col("failed") < F.col("picked"))))
               .when(status == "PickedUp", calm & F.col("moving").isNotNull()).when(status == "InTransit", calm).otherwise(False))
    return held.join(ends, "order_id").where((F.col("born") < F.col("request_id")) & ((F.col("to_status") != "Delivered") | transit)).select(
        "driver_id", "vehicle_id", "request_id")


def _assigned(rows: DataFrame, decided: DataFrame) -> DataFrame:
    return rows.where("kind = 'assign'").join(decided.where("accepted").select("request_id"), "request_id", "left_semi")


def _found_free(rows: DataFrame, decided: DataFrame, free: DataFrame, shipments: DataFrame, resources: DataFrame) -> DataFrame:
    """(request_id, driver, vehicle): whether each assignment finds its driver and vehicle free."""
    moves = decided.where("accepted")
    freed = _each(releases(moves, shipments, _assigned(rows, decided)), "request_id").select(
        "what", "id", (2 * F.col("request_id") + 1).alias("at"), F.lit(True).alias("free"))
    asks = rows.where("kind = 'assign'").select("request_id", "order_id", "driver_id", "vehicle_id")
    # A request for a pending order takes its driver, unless the vehicle is missing. Whether the
    # driver was free does not matter: afterwards it is taken either way. The same goes for vehicles.
    takes = asks.join(free.select("request_id", "driver", "vehicle"), "request_id").join(decided.where("from_status = 'Pending'").select("request_id"), "request_id")
    taken = _each(takes, "request_id", "driver", "vehicle").where("if(what = 'driver', vehicle, driver)").select(
        "what", "id", (2 * F.col("request_id") + 1).alias("at"), F.lit(False).alias("free"))
    events = _each(asks, "request_id").select("what", "id", (2 * F.col("request_id")).alias("at"), F.lit(None).cast("boolean").alias("free"))
    events = events.unionByName(freed).unionByName(taken).join(resources, ["what", "id"]).withColumn("run", F.expr(f"at div {2 * RUN}"))
    seen = running_last(events, ["what", "id"], "run", ["at"], "free", "last").where("at % 2 = 0")
    now = F.coalesce("last", "at_first")
    found = seen.groupBy(F.expr("at div 2").alias("request_id")).agg(
        F.max(F.when(F.col("what") == "driver", now)).alias("driver"), F.max(F.when(F.col("what") == "vehicle", now)).alias("vehicle"))
    return asks.select("request_id", "order_id").join(found, "request_id", "left").na.fill(False, ["driver", "vehicle"])


def settled(rows: DataFrame, starts: DataFrame, shipments: DataFrame, resources: DataFrame,
            before: tuple[DataFrame, DataFrame] | None = None, stale: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(moves, found): the status moves of all orders and what assignments find free, in agreement.

    ``starts`` (order_id, status, born): orders and the request that made them. ``before`` is an
    earlier outcome, of which only the orders ``stale`` start differently.
    """
    decided, free = before or (None, None)
    if free is None:
        first = _each(rows.where("kind = 'assign'"), "request_id").join(resources, ["what", "id"]).groupBy("request_id").agg(
            F.max(F.when(F.col("what") == "driver", F.col("at_first"))).alias("driver"), F.max(F.when(F.col("what") == "vehicle", F.col("at_first"))).alias("vehicle"))
        free = staged(rows.where("kind = 'assign'").select("request_id").join(first, "request_id", "left").na.fill(False, ["driver", "vehicle"]), "found-free")
    alive = rows.join(starts.select("order_id", "born"), "order_id").where("request_id > born")
    while True:
        target = F.when(F.col("kind") != "assign", F.col("to_status")).when(F.col("driver") & F.col("vehicle"), "Assigned")
        moves = alive.join(free.select("request_id", "driver", "vehicle"), "request_id", "left").select("request_id", "order_id", target.alias("to_status"))
        kept = None
        if decided is not None:
            moves, kept = moves.join(stale, "order_id", "left_semi"), decided.join(stale, "order_id", "left_anti")
        again = fold_moves(moves, starts).join(moves.select("request_id", "to_status"), "request_id").select(
            "request_id", "order_id", "from_status", "to_status", "accepted")
        decided = staged(again if kept is None else kept.unionByName(again), "order-moves")
        last = free.select("request_id", F.col("driver").alias("d"), F.col("vehicle").alias("v"))
        free = staged(_found_free(rows, decided, free, shipments, resources).join(last, "request_id").select(
            "request_id", "order_id", "driver", "vehicle", F.expr("driver != d or vehicle != v").alias("changed")), "found-free")
        stale = free.where("changed").select("order_id").distinct()
        if stale.isEmpty():
            return decided, free


def _new_orders(parsed: DataFrame, accounts: DataFrame, rate_rules: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders as valid requests make them, priced, with the request and the item line's fields."""
    f = lambda name: F.trim(F.col(f"form.{name}"))
    values = {
        "account_id": F.col("account_id"), "order_date": F.col("requested_at"), "required_date": F.col("_req_date"), "status": F.lit("Pending"),
        **{f"{end}_{c}": f(f"{end}_{c}") for end in ("pickup", "delivery") for c in ("address", "city", "zip")},
        **{f"{end}_state": F.upper(f(f"{end}_state")) for end in ("pickup", "delivery")},
        "total_weight": F.col("_weight"), "estimated_miles": F.col("_miles"), "special_instructions": F.when(f("instructions") != "", f("instructions")),
        "priority": F.coalesce(F.when(f("priority") != "", F.upper(f("priority"))), F.lit("N")), "is_billed": F.lit(False), "discount_pct": F.lit(0),
        "created_by": F.coalesce("requested_by", F.lit("unknown")), "last_modified_by": F.coalesce("requested_by", F.lit("system")),
        "last_modified_date": F.col("requested_at"), "is_hazmat": F.coalesce("form.is_hazmat", F.lit(False))}
    rows = parsed.select("request_id", "requested_at", "form", *[
        values.get(c.name, F.lit(None)).cast(c.dataType).alias(c.name) for c in orders.schema if c.name != "order_id"])
    priced = price(rows, accounts, rate_rules, at=F.col("requested_at"), recalculate=True)
    return priced.withColumn("total_cost", F.col("price")).drop("price", "rule_id", "rules", "_rule")


def _costs(rows: DataFrame, moves: DataFrame, starts: DataFrame, orders: DataFrame, t: Tables) -> DataFrame:
    """Every change of an order's cost or invoice, in ``request_id`` order per order.

    Discounts price the order anew and rewrite its latest open invoice; the delivery of an order
    without invoices makes one, from the last discount before it.
    """
    invoices, at = t["invoices"], F.col("requested_at")
    valid = rows.where("kind = 'discount' and discount_pct between 0 and 100").select("request_id", "order_id", "requested_at", F.col("discount_pct").alias("pct"))
    valid = valid.join(starts.select("order_id", "born"), "order_id").where("request_id > born").drop("born")
    cut = price(orders.join(valid, "order_id"), t["accounts"], t["rate_rules"], at=at, recalculate=True, discount=F.col("pct")).select(
        "request_id", "order_id", "account_id", "requested_at", "pct", F.col("price").alias("cost"), "used_fallback")
    cut = staged(cut, "discounts")
    billed = invoices.select("order_id").distinct()
    done = moves.where("accepted and to_status = 'Delivered'").select("order_id", "request_id").join(billed, "order_id", "left_anti").join(
        rows.select("request_id", "requested_at"), "request_id")
    basis = done.join(cut.select("order_id", F.col("request_id").alias("r"), "cost", "pct"), "order_id").where("r < request_id").groupBy("order_id").agg(
        F.max_by(F.struct("cost", "pct"), "r").alias("basis"))
    due = orders.join(done, "order_id").join(basis, "order_id", "left").withColumns({
        "total_cost": F.when(F.col("basis").isNull(), F.col("total_cost")).otherwise(F.col("basis.cost")),
        "discount_pct": F.coalesce("basis.pct", "discount_pct")})
    made = invoice_rows(due, t["accounts"], t["rate_rules"], at).select(
        "request_id", "order_id", "account_id", "requested_at", F.col("discount_pct").alias("pct"), F.col("sub_total").alias("cost"),
        (F.col("used_fallback") & F.col("was_unpriced")).alias("used_fallback"), F.lit(True).alias("delivery"))
    open_ = invoices.where(codes.is_open_invoice(F.col("status"))).groupBy("order_id").agg(
        F.max_by(F.struct("invoice_id", "account_id", "total_amount"), "invoice_id").alias("open"))
    steps = cut.withColumn("delivery", F.lit(False)).unionByName(made).join(open_, "order_id", "left").join(
        done.select("order_id", F.col("request_id").alias("billed_by")), "order_id", "left")
    mine = F.col("request_id") >= F.col("billed_by")
    off = cents(F.col("cost") * F.col("pct") / 100)
    # An invoice that a delivery makes here is the order's only one.
    invoiced = F.coalesce(mine, F.lit(False)) | F.col("open").isNotNull()
    return steps.select(
        "request_id", "order_id", "requested_at", "pct", "cost", "used_fallback", "delivery", F.col("open.invoice_id").alias("invoice_id"),
        F.coalesce("open.account_id", "account_id").alias("account_id"), "billed_by", invoiced.alias("invoiced"),
        F.when(invoiced, off).alias("discount_amount"), F.when(invoiced, (F.col("cost") - off).cast(MONEY_TYPE)).alias("total_amount"),
        F.coalesce("open.total_amount", F.lit(0)).cast(MONEY_TYPE).alias("stored_total"))


def _owed_since(parsed: DataFrame, costs: DataFrame, accounts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Requests with ``owed_since``: what earlier invoices added to their account's stored balance.

    The first change of an account's invoices also sets its balance to the sum of the open ones.
    """
    before = F.lag("total_amount").over(Window.partitionBy("order_id").orderBy("request_id"))
    steps = costs.where("invoiced").select("account_id", "request_id", (F.col("total_amount") - F.coalesce(before, "stored_total")).alias("more"))
    first = steps.groupBy("account_id").agg(F.min("request_id").alias("request_id"))
    reset = accounts.join(first, "account_id").join(account_balances(invoices), "account_id", "left").select(
        "account_id", "request_id", (F.coalesce("_open", F.lit(0)) - F.col("current_balance")).alias("more"))
    kind = "decimal(29,4)"
    events = steps.unionByName(reset).groupBy("account_id", "request_id").agg(F.sum("more").cast(kind).alias("more")).withColumn("asks", F.lit(False))
    events = events.unionByName(parsed.where("account_id is not null").select("account_id", "request_id", F.lit(0).cast(kind).alias("more"), F.lit(True).alias("asks")))
    owed = running_sum(events.withColumn("run", F.expr(f"request_id div {RUN}")), ["account_id"], "run", ["request_id"], "more", "owed_since")
    return parsed.join(owed.where("asks").select("request_id", "owed_since"), "request_id", "left")


def work_through(t: Tables) -> Worked:
    """Decide all ``order_requests`` of ``t`` in order."""
    rows = staged(_rows(t["order_requests"]), "requests")
    touched = rows.select("order_id").distinct()
    stored = t["freight_orders"].join(touched, "order_id", "left_semi")
    known = staged(stored.select("order_id", codes.canonical(F.col("status"), codes.ORDER_STATUSES).alias("status"), F.lit(-1).cast("long").alias("born")), "orders")
    status = codes.canonical(F.col("status"), codes.SHIPMENT_STATUSES)
    shipments = staged(t["shipments"].join(touched, "order_id", "left_semi").select("order_id", "driver_id", "vehicle_id", status.alias("status")), "shipments")
    resources = _resources(t["drivers"], t["vehicles"])
    parsed = parse_order_form(t["order_requests"].withColumn("action", F.lower(F.trim("action"))))
    parsed = staged(parsed.select("request_id", "requested_at", "requested_by", "form", "account_id", "_weight", "_miles", "_req_date", "reason"), "order-forms")
    drafts = staged(_new_orders(parsed.where("reason is null"), t["accounts"], t["rate_rules"], t["freight_orders"]), "order-drafts")
    start = max_id(t["freight_orders"], "order_id", ORDER_ID_FLOOR)

    def numbered(judged: DataFrame) -> DataFrame:
        return staged(assign_ids(judged.where("reason is null").select("request_id"), "request_id", "order_id", start), "new-orders")

    judged = staged(credit_check(parsed, t["accounts"]).select("request_id", "reason"), "credit")
    new, outcome, stale = numbered(judged), None, None
    while True:
        starts = known.unionByName(new.select("order_id", F.lit("Pending").alias("status"), F.col("request_id").alias("born")))
        if outcome is None or not stale.isEmpty():
            outcome = settled(rows, starts, shipments, resources, outcome, stale)
        created = drafts.join(new, "request_id")
        orders = stored.unionByName(created.select(stored.columns))
        costs = staged(_costs(rows, outcome[0], starts, orders, t), "costs")
        judged = staged(credit_check(_owed_since(parsed, costs, t["accounts"], t["invoices"]), t["accounts"]).select("request_id", "reason"), "credit")
        again = numbered(judged)
        moved = new.withColumn("old", F.lit(1)).unionByName(again.withColumn("old", F.lit(-1))).groupBy("request_id", "order_id").agg(F.sum("old").alias("n")).where("n != 0")
        if moved.isEmpty():
            break
        # Orders that other requests made now, as far as any request names them.
        stale, new = staged(moved.select("order_id").distinct().join(touched, "order_id", "left_semi"), "moved-orders"), again
    moves, found = outcome
    return Worked(staged(_decisions(rows, moves, found, judged, new, starts), "decisions"), costs, staged(created, "created-orders"))


def _decisions(rows: DataFrame, moves: DataFrame, found: DataFrame, judged: DataFrame, new: DataFrame, starts: DataFrame) -> DataFrame:
    j = (rows.join(moves.select("request_id", "from_status", "accepted", F.col("to_status").alias("target")), "request_id", "left")
         .join(found.select("request_id", "driver", "vehicle"), "request_id", "left").join(judged, "request_id", "left").join(new.select("request_id", F.col("order_id").alias("new_id")), "request_id", "left"))
    kind, missing = F.col("kind"), F.col("from_status").isNull()
    moved = F.coalesce("accepted", F.lit(False))
    reason = (F.when(kind.isNull(), "unknown_action").when(kind == "create", F.col("reason"))
              .when(kind == "discount", F.when(F.coalesce(~F.col("discount_pct").between(0, 100), F.lit(True)), "bad_discount").when(missing, "unknown_order"))
              .when(moved, F.lit(None))
              .when(kind == "assign", F.when(missing | (F.col("from_status") != "Pending"), "not_pending").when(~F.col("driver"), "driver_unavailable")
                    .otherwise("vehicle_unavailable"))
              .when(F.col("to_status").isNull(), "invalid_status").when(missing, "unknown_order").otherwise("bad_transition"))
    after = F.when(F.col("new_id").isNotNull(), "Pending").when(moved, F.col("target")).otherwise(F.col("from_status"))
    return j.select("request_id", "kind", F.coalesce("new_id", "order_id").alias("order_id"), reason.alias("reason"), "from_status", after.alias("order_status"),
                    "driver_id", "vehicle_id", "discount_pct", "requested_at", "requested_by", "notes")


# --------------------------------------------------------------------------- what it changes

def _accepted(worked: Worked) -> DataFrame:
    return worked.decisions.where("reason is null")


def _moves(worked: Worked) -> DataFrame:
    """Accepted status moves with their target. The notes of assignments are not the order's."""
    return _accepted(worked).where("kind in ('assign', 'setstatus', 'cancel')").select(
        "request_id", "kind", "order_id", F.col("order_status").alias("to_status"), "driver_id", "vehicle_id", "requested_at", "requested_by",
        F.when(F.col("kind") != "assign", F.col("notes")).alias("notes"))


def orders_after(t: Tables, worked: Worked) -> DataFrame:
    """The orders table after all requests."""
    orders = t["freight_orders"]
    last = _accepted(worked).groupBy("order_id").agg(F.max_by(F.struct("requested_at", F.coalesce("requested_by", F.lit("system")).alias("by")), "request_id").alias("stamp"))
    moved = order_effects(_moves(worked)).select("order_id", F.col("_last.to_status").alias("to_status"), F.col("_ship_evt").alias("ship"), "_notes")
    cost = worked.costs.groupBy("order_id").agg(F.max_by(F.struct("cost", "pct"), "request_id").alias("c"), F.max("delivery").alias("billed"))
    new = {
        "status": F.coalesce("to_status", "status"),
        "shipped_date": F.when(F.col("ship").isNull(), F.col("shipped_date")).when(F.col("ship.to_status") == "Delivered", F.col("ship.requested_at")),
        "special_instructions": F.when(F.col("_notes").isNull(), F.col("special_instructions")).otherwise(
            F.concat(F.coalesce("special_instructions", F.lit("")), "_notes")),
        "total_cost": F.coalesce("c.cost", "total_cost"), "discount_pct": F.coalesce("c.pct", "discount_pct"),
        "is_billed": F.col("is_billed") | F.coalesce("billed", F.lit(False)),
        "last_modified_date": F.coalesce("stamp.requested_at", "last_modified_date"), "last_modified_by": F.coalesce("stamp.by", "last_modified_by")}
    changed = orders.unionByName(worked.created.select(orders.columns)).join(last, "order_id").join(moved, "order_id", "left").join(cost, "order_id", "left")
    return orders.join(last, "order_id", "left_anti").unionByName(changed.select(
        *[new.get(c.name, F.col(c.name)).cast(c.dataType).alias(c.name) for c in orders.schema]))


def lines_after(t: Tables, worked: Worked) -> DataFrame:
    """Item lines with one more for each new order that describes its freight."""
    lines = t["order_lines"]
    item = worked.created.where("trim(form.item_description) != ''")
    values = {"description": F.trim("form.item_description"), "quantity": F.coalesce(F.expr("try_cast(trim(form.item_quantity) as int)"), F.lit(0)),
              "weight_lbs": F.col("total_weight"), "is_fragile": F.lit(False), "order_id": F.col("order_id"), "line_id": F.col("line_id")}
    new = assign_ids(item, "request_id", "line_id", max_id(lines, "line_id", 0))
    return lines.unionByName(new.select(*[values.get(c.name, F.lit(None)).cast(c.dataType).alias(c.name) for c in lines.schema]))


def invoices_after(t: Tables, worked: Worked, terms: int = 30) -> DataFrame:
    """Invoices with the amounts that discounts gave them, and those of delivered orders."""
    invoices = t["invoices"]
    final = worked.costs.where("invoiced").groupBy("order_id").agg(
        F.max_by(F.struct("invoice_id", "account_id", "billed_by", F.col("cost").alias("sub_total"), "discount_amount", "total_amount"), "request_id").alias("f"),
        F.max(F.when(F.col("delivery"), F.col("requested_at"))).alias("invoice_date")).select("order_id", "invoice_date", "f.*")
    amounts = ["sub_total", "discount_amount", "total_amount"]
    rewritten = final.where("billed_by is null").select("invoice_id", F.struct(*amounts).alias("new"))
    kept = invoices.join(rewritten, "invoice_id", "left").select(*[F.coalesce(f"new.{c}", c).alias(c) if c in amounts else F.col(c) for c in invoices.columns])
    made = assign_ids(final.where("billed_by is not null").drop("invoice_id"), "billed_by", "invoice_id", max_id(invoices, "invoice_id", INVOICE_ID_FLOOR))
    made = made.withColumns({"tax_amount": F.lit(0).cast(MONEY_TYPE), "status": F.lit("Draft"), "due_date": F.expr(f"invoice_date + make_dt_interval({terms})")})
    return kept.unionByName(invoice_table_rows(made, "system").select(invoices.columns))


def shipments_after(t: Tables, worked: Worked) -> DataFrame:
    """Shipments with those of accepted assignments, after the moves of their orders."""
    moves, stored = _moves(worked), t["shipments"]
    new = assign_ids(moves.where("kind = 'assign'"), "request_id", "shipment_id", max_id(stored, "shipment_id", 0))
    born = new_shipment_rows(new).join(new.select("shipment_id", F.col("request_id").alias("born")), "shipment_id")
    return shipment_effects(moves, stored.unionByName(born, allowMissingColumns=True))[0].select(stored.columns)


def drivers_and_vehicles_after(t: Tables, worked: Worked) -> tuple[DataFrame, DataFrame]:
    """Both tables as the last assignment or release leaves each row."""
    moves = _moves(worked)
    taken = moves.where("kind = 'assign'").select("order_id", "driver_id", "vehicle_id", "request_id")
    status = codes.canonical(F.col("status"), codes.SHIPMENT_STATUSES)
    freed = releases(moves, t["shipments"].withColumn("status", status), taken)
    events = freed.withColumn("free", F.lit(True)).unionByName(taken.drop("order_id").withColumn("free", F.lit(False)))
    out = []
    for table, key, busy in (("drivers", "driver_id", "OnRoute"), ("vehicles", "vehicle_id", "InUse")):
        last = events.groupBy(key).agg(F.max_by("free", "request_id").alias("free"), F.max_by("driver_id", F.when(~F.col("free"), F.col("request_id"))).alias("by"))
        rows = t[table].join(last.withColumnRenamed("driver_id", "by_driver") if key != "driver_id" else last, key, "left").withColumn(
            "status", F.when(F.col("free"), "Available").when(~F.col("free"), busy).otherwise(F.col("status")))
        if key == "vehicle_id":
            rows = rows.withColumn("assigned_driver_id", F.coalesce("by", "assigned_driver_id"))
        out.append(rows.select(t[table].columns))
    return out[0], out[1]


def log_rows(t: Tables, worked: Worked) -> DataFrame:
    """The audit log of the accepted requests, one row per request and action.

    UPDATE tells an order's status and cost before and after, WARN a missing rate or an order too
    heavy for its vehicle, DISCOUNT each discount.
    """
    done = _accepted(worked).join(worked.costs.select("request_id", "cost", "used_fallback"), "request_id", "left")
    made = worked.created.select("request_id", F.col("total_cost").alias("first_cost"), F.col("used_fallback").alias("no_rate"))
    stored = t["freight_orders"].select("order_id", F.col("total_cost").alias("stored_cost"), "total_weight").unionByName(
        worked.created.select("order_id", F.lit(None).cast(MONEY_TYPE).alias("stored_cost"), "total_weight"))
    done = done.join(made, "request_id", "left").join(stored, "order_id").join(t["vehicles"].select("vehicle_id", "max_weight_lbs"), "vehicle_id", "left")
    sofar = Window.partitionBy("order_id").orderBy("request_id")
    cost = F.coalesce("cost", "first_cost")
    done = done.withColumns({"was": F.coalesce(F.last(cost, True).over(sofar.rowsBetween(Window.unboundedPreceding, -1)), "stored_cost"),
                             "now": F.coalesce(F.last(cost, True).over(sofar), "stored_cost"), "from_status": F.coalesce("from_status", F.lit("Pending"))})

    def image(status: str, amount: str) -> Column:
        return F.concat(F.lit("Status="), F.col(status), F.lit(";TotalCost="), money_text(F.col(amount)))

    def two(c: str, missing: str) -> Column:
        return F.coalesce(F.col(c).cast("decimal(12,2)").cast("string"), F.lit(missing))

    zero = F.lit(0)
    changed = (F.col("from_status") != F.col("order_status")) | (F.coalesce("was", zero) != F.coalesce("now", zero))
    heavy = (F.col("kind") == "assign") & (F.coalesce("total_weight", zero) > F.coalesce("max_weight_lbs", F.lit(99999)))
    by, none = F.coalesce("requested_by", F.lit("system")), F.lit(None).cast("string")

    def row(applies: Column, action: str, old: Column, new: Column, who: Column = by) -> Column:
        return F.when(applies, F.struct(F.lit(action).alias("action"), old.alias("old_values"), new.alias("new_values"), who.alias("changed_by")))

    rows = F.array(
        row(changed, "UPDATE", image("from_status", "was"), image("order_status", "now")),
        row(F.coalesce("used_fallback", "no_rate", F.lit(False)), "WARN", none, F.lit(WARN_RATE), F.lit("system")),
        row(heavy, "WARN", none, F.concat(F.lit("Weight "), two("total_weight", "0.00"), F.lit(" exceeds vehicle max "), two("max_weight_lbs", "99999.00"))),
        row(F.col("kind") == "discount", "DISCOUNT", none, F.concat(
            F.lit("DiscountPct="), two("discount_pct", ""), F.when(F.col("notes").isNull(), "").otherwise(F.concat(F.lit("; Reason="), "notes")))))
    return done.select("request_id", "order_id", F.explode(F.filter(rows, lambda x: x.isNotNull())).alias("r"), "requested_at").select(
        "request_id", "order_id", "r.*", F.col("requested_at").alias("changed_at"))


def tables_after(t: Tables, worked: Worked) -> dict[str, DataFrame]:
    """All tables that the requests change."""
    invoices = staged(invoices_after(t, worked), "invoices")
    drivers, vehicles = drivers_and_vehicles_after(t, worked)
    return {"freight_orders": orders_after(t, worked), "order_lines": lines_after(t, worked), "shipments": shipments_after(t, worked),
            "drivers": drivers, "vehicles": vehicles, "invoices": invoices,
            "accounts": refresh_balances(t["accounts"], invoices, touched=worked.costs.where("invoiced"))}
