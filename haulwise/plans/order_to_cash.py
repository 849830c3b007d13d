"""A day of back-office work, end to end, as one job.

Steps, each over the whole batch of its requests or events:

1. order intake (Create requests): new priced Pending orders and their item lines;
2. assignments (Assign requests): shipments, order/driver/vehicle statuses;
3. status changes (SetStatus and Cancel requests) with their side effects;
4. discounts (Discount requests);
5. shipment events: status reports, completions, failures;
6. invoicing of delivered orders that have none;
7. payments and the balances they change;
8. the nightly close.

After each step the changed tables are written as a committed snapshot in the shared
checkpoint folder (the step's audit rows are appended to the audit log) and read back, so
every step starts from stored data (short lineage, and a failed step leaves the earlier
snapshots intact). Requests of different kinds are applied
kind by kind in the order above; interleaving across kinds is not reproduced.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.operators import batch, billing, order_desk, shipments
from haulwise.operators.billing import Outcome
from haulwise.session import checkpoint_dir, small_broadcasts, work_dir
from haulwise.sources.tables import append_audit, load, read_table, write_snapshot

WEEK_END = "2025-01-08 06:00:00"


def _summary(step: str, outcome: Outcome, accepted_col: str | None = "accepted") -> DataFrame:
    r = outcome.result
    if accepted_col and accepted_col in r.columns:
        return r.agg(F.count(F.lit(1)).alias("rows"),
                     F.count(F.when(F.col(accepted_col), 1)).alias("accepted")).select(
            F.lit(step).alias("step"), "rows", "accepted", (F.col("rows") - F.col("accepted")).alias("rejected"))
    return r.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(step).alias("step"), "rows", F.col("rows").alias("accepted"), F.lit(0).cast("bigint").alias("rejected"))


class _Stepper:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.tables = load(spark, data_dir)
        self.root = work_dir(spark, "order_to_cash") if checkpoint_dir(spark) else None
        self.summaries: list[DataFrame] = []
        self.n = 0

    def commit(self, step: str, outcome: Outcome, accepted_col: str | None = "accepted") -> None:
        summary = _summary(step, outcome, accepted_col)
        changed = dict(outcome.tables)
        if self.root is not None:
            self.n += 1
            snap = f"{self.root}/{self.n:02d}-{step}"
            summary.write.parquet(f"{snap}/_summary")
            write_snapshot(changed, snap)
            append_audit(outcome.audit, self.root)
            changed = {name: read_table(self.spark, snap, name) for name in changed}
            summary = self.spark.read.parquet(f"{snap}/_summary")
        self.summaries.append(summary)
        self.tables = self.tables.with_tables(**changed)


@small_broadcasts
def order_to_cash(spark: SparkSession, data_dir: str, as_of: str = WEEK_END) -> DataFrame:
    """Run the day's work over the tables and return one summary row per step."""
    s = _Stepper(spark, data_dir)
    t = lambda: s.tables
    s.commit("order_intake", order_desk.order_intake(t()["order_requests"], t()["accounts"], t()["rate_rules"],
                                                     t()["freight_orders"], t()["order_lines"]))
    s.commit("assign_orders", order_desk.assign_orders(t()["order_requests"], t()["freight_orders"], t()["drivers"],
                                                       t()["vehicles"], t()["shipments"]))
    s.commit("apply_order_status", order_desk.apply_order_status(
        t()["order_requests"], t()["freight_orders"], t()["shipments"], t()["drivers"], t()["vehicles"],
        t()["invoices"], t()["accounts"], t()["rate_rules"]))
    s.commit("apply_discounts", billing.apply_discounts(t()["order_requests"], t()["freight_orders"],
                                                        t()["invoices"], t()["accounts"], t()["rate_rules"]), None)
    s.commit("apply_shipment_events", shipments.apply_shipment_events(
        t()["shipment_events"], t()["shipments"], t()["freight_orders"], t()["drivers"], t()["vehicles"]), None)
    s.commit("create_invoices", billing.create_invoices(t()["freight_orders"], t()["invoices"], t()["accounts"],
                                                        t()["rate_rules"], as_of=as_of), None)
    s.commit("apply_payments", billing.apply_payments(t()["payments"], t()["invoices"], t()["accounts"]))
    balances = billing.refresh_balances(t()["accounts"], t()["invoices"])
    s.commit("customer_balances", Outcome(balances.select("account_id"), {"accounts": balances}), None)
    run_date = (dt.datetime.fromisoformat(as_of)).date()
    s.commit("end_of_day", batch.end_of_day(t()["freight_orders"], t()["invoices"], t()["drivers"], t()["shipments"],
                                            t()["accounts"], t()["rate_rules"], run_date=run_date), None)
    return reduce(DataFrame.unionByName, s.summaries)
