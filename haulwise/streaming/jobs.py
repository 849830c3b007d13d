"""Streaming jobs over the shipment-event, payment and GPS feeds.

Each job reads its feed as a file stream (a landing folder of Parquet files) and aggregates it
per order, shipment, invoice or driver with Spark's own streaming aggregates. These depend neither
on the order of arrival nor on repeats, so late and redelivered events need no care of their own.
Every micro-batch yields the new values of the keys it touches; ``foreachBatch`` derives the rows
that depend on them with the operators of the batch jobs and merges them into a ``LiveTable``.

The final tables are read with ``*_result`` functions; untouched keys keep their values from
the stored tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from haulwise.functions import codes
from haulwise.operators import billing, reports, shipments as shp
from haulwise.sources.schemas import GPS_PINGS, PAYMENTS, SHIPMENT_EVENTS
from haulwise.sources.tables import Tables
from haulwise.streaming.live import LiveTable

BOARD_AS_OF = "2025-01-08 06:00:00"


@dataclass
class StreamConfig:
    """Where a streaming job reads from and keeps its state."""

    source_dir: str          # landing folder of the feed (Parquet files)
    work_dir: str            # shared folder for the checkpoint and the job's tables
    max_files_per_trigger: int = 1
    available_now: bool = True

    def path(self, name: str) -> str:
        return f"{self.work_dir.rstrip('/')}/{name}"


def read_feed(spark: SparkSession, cfg: StreamConfig, schema: T.StructType) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", cfg.max_files_per_trigger)
            .parquet(cfg.source_dir))


def _run(writer: DataStreamWriter, cfg: StreamConfig) -> StreamingQuery:
    query = (writer.trigger(availableNow=True) if cfg.available_now else writer.trigger(processingTime="30 seconds")).start()
    if cfg.available_now:
        query.awaitTermination()
    return query


def _start(changed: DataFrame, cfg: StreamConfig, name: str, handle: Callable[[DataFrame], None]) -> StreamingQuery:
    """Give ``handle`` the rows of ``changed`` that each micro-batch updates.

    They are stored first: every further look at the batch would aggregate it again."""
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(cfg.path("batch"))
        handle(batch.sparkSession.read.schema(batch.schema).parquet(cfg.path("batch")))

    return _run(changed.writeStream.queryName(name).outputMode("update")
                .option("checkpointLocation", cfg.path("checkpoint")).foreachBatch(each), cfg)


# ----------------------------------------------------------------------------- order status

def order_changes(spark: SparkSession, tables: Tables, cfg: StreamConfig) -> DataFrame:
    """(order_id, changes): all changes (event_time, event_id, status) of an order's shipments into
    a status that the order takes over.

    The state of an order is the set of its events, of which a shipment has a handful."""
    ships = tables["shipments"].select("shipment_id", "order_id", F.col("status").alias("stored"))
    event = F.struct("shipment_id", "event_time", "event_id", shp.event_status(F.col("kind"), F.col("new_status")).alias("status"), "stored")
    seen = (read_feed(spark, cfg, SHIPMENT_EVENTS).join(ships, "shipment_id").groupBy("order_id")
            .agg(F.collect_set(event).alias("seen")).select("order_id", F.array_sort("seen").alias("seen")))

    def changes(e: Column, i: Column) -> Column:
        last = F.get("seen", i - 1)
        before = F.when(last["shipment_id"] == e["shipment_id"], last["status"]).otherwise(e["stored"])
        return ~e["status"].eqNullSafe(before) & e["status"].isin(*codes.CASCADED_STATUSES)

    return seen.select("order_id", F.transform(F.filter("seen", changes), lambda e: F.struct(e["event_time"], e["event_id"], e["status"])).alias("changes"))


def order_status_table(cfg: StreamConfig) -> LiveTable:
    return LiveTable(cfg.path("order_status"), "order_id long, status string, last_event_id long, last_event_time timestamp_ntz",
                     "order_id", "order_id div 100000")


def stream_order_status(spark: SparkSession, tables: Tables, cfg: StreamConfig) -> StreamingQuery:
    """Keep order statuses current from shipment events (the stream twin of the cascade)."""
    last = order_changes(spark, tables, cfg).select("order_id", F.array_max("changes").alias("c")).where("c is not null")
    return _start(last.selectExpr("order_id", "c.status", "c.event_id as last_event_id", "c.event_time as last_event_time"),
                  cfg, "order_status", order_status_table(cfg).merge)


def order_status_result(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    return order_status_table(cfg).read(spark)


# ----------------------------------------------------------------------------- invoices

def invoice_table(cfg: StreamConfig) -> LiveTable:
    return LiveTable(cfg.path("invoices"), "order_id long, account_id long, invoice_date timestamp_ntz, due_date timestamp_ntz, "
                     "sub_total decimal(19,4), discount_amount decimal(19,4), total_amount decimal(19,4), status string",
                     "order_id", "order_id div 100000")


def billed_table(cfg: StreamConfig) -> LiveTable:
    """Orders that the stream invoiced, with the price they have since."""
    return LiveTable(cfg.path("billed_orders"), "order_id long, total_cost decimal(19,4), is_billed boolean", "order_id", "order_id div 100000")


def stream_invoice_on_delivery(spark: SparkSession, tables: Tables, cfg: StreamConfig,
                               payment_terms: int = 30) -> StreamingQuery:
    """Invoice each order once, as of its first change into Delivered, and mark it billed.

    An event that arrives late may move the time of delivery: the order's one invoice is then rewritten."""
    delivered = F.array_min(F.filter("changes", lambda c: c["status"] == "Delivered"))["event_time"]
    deliveries = order_changes(spark, tables, cfg).select("order_id", delivered.alias("_delivered_at")).where("_delivered_at is not null")

    def handle(batch: DataFrame) -> None:
        due = tables["freight_orders"].join(tables["invoices"], "order_id", "left_anti").join(batch, "order_id")
        invoices = billing.invoice_rows(due, tables["accounts"], tables["rate_rules"], at=F.col("_delivered_at"), payment_terms=payment_terms).persist()
        invoice_table(cfg).merge(invoices)
        billed_table(cfg).merge(invoices.select("order_id", F.col("sub_total").alias("total_cost"), F.lit(True).alias("is_billed")))
        invoices.unpersist()

    return _start(deliveries, cfg, "invoice_on_delivery", handle)


def invoice_on_delivery_result(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    """Invoices created by the stream, one per order."""
    return invoice_table(cfg).read(spark)


# ----------------------------------------------------------------------------- balances

def paid_table(cfg: StreamConfig) -> LiveTable:
    return LiveTable(cfg.path("paid_invoices"), "invoice_id long, _paid decimal(19,4), _status string", "invoice_id", "invoice_id div 100000")


def balance_table(cfg: StreamConfig) -> LiveTable:
    return LiveTable(cfg.path("balances"), "account_id long, balance decimal(19,4)", "account_id", "account_id div 100000")


def _after_receipts(receipts: str) -> Column:
    """Paid amount and status of an invoice after its receipts, in (payment_date, payment_id) order:
    Paid once nothing is left to pay, PartialPaid while something is paid, otherwise as before."""
    def pay(inv: Column, receipt: Column) -> Column:
        paid = (inv["paid"] + receipt["amount"]).cast("decimal(19,4)")
        return F.struct(paid.alias("paid"), F.when(paid >= F.col("total_amount"), "Paid").when(paid > 0, "PartialPaid").otherwise(inv["status"]).alias("status"))

    return F.aggregate(F.array_sort(receipts), F.struct(F.col("paid_amount").cast("decimal(19,4)").alias("paid"), "status"), pay)


def stream_customer_balances(spark: SparkSession, tables: Tables, cfg: StreamConfig) -> StreamingQuery:
    """Recompute the balances of accounts whose invoices receive payments.

    The state of an invoice is the set of its receipts. Receipts of Void and unknown invoices
    are left out."""
    payable = tables["invoices"].where(F.lower(F.trim("status")) != "void")
    receipts = (read_feed(spark, cfg, PAYMENTS).join(payable.select("invoice_id"), "invoice_id").groupBy("invoice_id")
                .agg(F.collect_set(F.struct("payment_date", "payment_id", "amount")).alias("_receipts")))

    def handle(batch: DataFrame) -> None:
        paid = payable.join(batch, "invoice_id").withColumn("_new", _after_receipts("_receipts")).persist()
        paid_table(cfg).merge(paid.selectExpr("invoice_id", "_new.paid as _paid", "_new.status as _status"))
        touched = paid.select("account_id").distinct()
        now = (tables["invoices"].join(touched, "account_id", "left_semi").join(paid_table(cfg).read(spark), "invoice_id", "left")
               .withColumns({"paid_amount": F.coalesce("_paid", "paid_amount"), "status": F.coalesce("_status", "status")}))
        balance_table(cfg).merge(touched.join(billing.account_balances(now), "account_id", "left")
                                 .select("account_id", F.coalesce("_open", F.lit(0)).alias("balance")))
        paid.unpersist()

    return _start(receipts, cfg, "customer_balances", handle)


def customer_balances_result(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    return balance_table(cfg).read(spark)


# ----------------------------------------------------------------------------- positions

def position_table(cfg: StreamConfig) -> LiveTable:
    return LiveTable(cfg.path("positions"), "driver_id long, latitude decimal(9,6), longitude decimal(9,6), ping_time timestamp_ntz, ping_id long",
                     "driver_id", "driver_id div 100000")


def stream_driver_locations(spark: SparkSession, tables: Tables, cfg: StreamConfig) -> StreamingQuery:
    """Latest usable ping per known driver; repeated or late pings never move it back.

    Pings of unknown drivers go to a table of their own (``unknown_driver_pings``), each once."""
    known = tables["drivers"].select("driver_id")
    pings = read_feed(spark, cfg, GPS_PINGS)
    _run(pings.join(known, "driver_id", "left_anti").dropDuplicates(["ping_id"]).writeStream.queryName("unknown_driver_pings")
         .option("checkpointLocation", cfg.path("checkpoint-unknown")).option("path", cfg.path("unknown_driver_pings")).format("parquet"), cfg)
    usable = (pings.join(known, "driver_id")
              .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                      & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))))
    latest = (usable.groupBy("driver_id")
              .agg(F.max_by(F.struct("latitude", "longitude", "ping_time", "ping_id"),
                            F.struct("ping_time", "ping_id")).alias("_p"))
              .select("driver_id", "_p.*"))
    return _start(latest, cfg, "driver_locations", position_table(cfg).merge)


def unknown_driver_pings(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    """Pings set aside because no driver has their id."""
    return spark.read.schema(GPS_PINGS).parquet(cfg.path("unknown_driver_pings"))


def driver_locations_result(spark: SparkSession, tables: Tables, cfg: StreamConfig) -> DataFrame:
    """Per driver with a kept ping: the newer of the stored position and the latest ping."""
    d = tables["drivers"]
    p = position_table(cfg).read(spark)
    newer = F.col("last_location_update").isNull() | (F.col("ping_time") > F.col("last_location_update"))
    return (p.join(d.select("driver_id", "last_known_lat", "last_known_lng", "last_location_update"), "driver_id")
            .select("driver_id",
                    F.when(newer, F.col("latitude")).otherwise(F.col("last_known_lat")).alias("latitude"),
                    F.when(newer, F.col("longitude")).otherwise(F.col("last_known_lng")).alias("longitude"),
                    F.when(newer, F.col("ping_time")).otherwise(F.col("last_location_update")).alias("location_time")))


# ----------------------------------------------------------------------------- shipments

def progress_table(cfg: StreamConfig) -> LiveTable:
    """What the events say of each shipment (see ``shipments.progress``)."""
    return LiveTable(cfg.path("shipments"), "shipment_id long, _status string, _pickup timestamp_ntz, _transit timestamp_ntz, "
                     "_delivered timestamp_ntz, _end timestamp_ntz, _miles int", "shipment_id", "shipment_id div 100000")


def _shipment_stream(spark: SparkSession, tables: Tables, cfg: StreamConfig, name: str,
                     refresh: Callable[[Callable[[DataFrame], DataFrame], DataFrame], None]) -> StreamingQuery:
    """Keep shipments updated by their events, then let ``refresh`` bring a derived table up to date.

    ``refresh(current, touched)`` gets the stored rows of the shipments that the batch touched, and
    a function that brings any stored shipments up to date."""
    events = (read_feed(spark, cfg, SHIPMENT_EVENTS).join(tables["shipments"].select("shipment_id"), "shipment_id")
              .withColumn("ev_status", shp.event_status(F.col("kind"), F.col("new_status"))))

    def current(stored: DataFrame) -> DataFrame:
        return stored.join(progress_table(cfg).read(spark), "shipment_id", "left").withColumns(shp.progressed()).select(stored.columns)

    def handle(batch: DataFrame) -> None:
        progress_table(cfg).merge(batch)
        refresh(current, tables["shipments"].join(batch, "shipment_id", "left_semi"))

    return _start(events.groupBy("shipment_id").agg(*shp.progress()), cfg, name, handle)


def daily_report_table(cfg: StreamConfig) -> LiveTable:
    return LiveTable(cfg.path("daily_report"), "report_date date, total long, delivered long, failed long, cancelled long, active long, "
                     "on_time long, late long, revenue decimal(29,4), avg_delivery_minutes long", "report_date", "year(report_date)")


def stream_daily_shipment_report(spark: SparkSession, tables: Tables, cfg: StreamConfig) -> StreamingQuery:
    """Refresh the daily shipment report for the days of the shipments each batch touches."""
    orders = tables["freight_orders"].select("order_id", "required_date", "total_cost")

    def refresh(current, touched: DataFrame) -> None:
        days = touched.select(F.to_date("assigned_date").alias("_day")).distinct()
        stored = tables["shipments"].withColumn("_day", F.to_date("assigned_date")).join(days, "_day", "left_semi").drop("_day")
        daily_report_table(cfg).merge(reports.daily_counts(current(stored).join(orders, "order_id")))

    return _shipment_stream(spark, tables, cfg, "daily_shipment_report", refresh)


def daily_report_result(spark: SparkSession, tables: Tables, cfg: StreamConfig) -> DataFrame:
    base = reports.daily_shipment_report(tables["shipments"], tables["freight_orders"])
    new = daily_report_table(cfg).read(spark)
    return base.join(new, "report_date", "left_anti").unionByName(new)


def performance_table(cfg: StreamConfig) -> LiveTable:
    return LiveTable(cfg.path("driver_performance"), "driver_id long, driver_name string, home_base string, current_status string, assigned long, "
                     "delivered long, failed long, delivery_pct double, avg_delivery_minutes long, miles long, on_time_pct double",
                     "driver_id", "driver_id div 100000")


def stream_driver_performance(spark: SparkSession, tables: Tables, cfg: StreamConfig) -> StreamingQuery:
    """Refresh the drivers whose shipments each batch touches."""
    def refresh(current, touched: DataFrame) -> None:
        drivers = tables["drivers"].join(touched, "driver_id", "left_semi")
        stored = tables["shipments"].join(touched.select("driver_id"), "driver_id", "left_semi")
        performance_table(cfg).merge(reports.driver_performance(drivers, current(stored), tables["freight_orders"]))

    return _shipment_stream(spark, tables, cfg, "driver_performance", refresh)


def driver_performance_result(spark: SparkSession, tables: Tables, cfg: StreamConfig) -> DataFrame:
    base = reports.driver_performance(tables["drivers"], tables["shipments"], tables["freight_orders"])
    new = performance_table(cfg).read(spark)
    return (base.join(new, "driver_id", "left_anti").unionByName(new)
            .orderBy(F.col("delivery_pct").desc_nulls_last(), F.col("driver_id")))


def board_table(cfg: StreamConfig) -> LiveTable:
    """Board rows of all shipments with events; ``on_board`` is false for those that left it."""
    return LiveTable(cfg.path("board"), "shipment_id long, order_id long, company_name string, driver_name string, license_plate string, "
                     "status string, priority string, required_date timestamp_ntz, minutes_since_assigned long, is_overdue boolean, on_board boolean",
                     "shipment_id", "shipment_id div 100000")


def stream_active_shipments(spark: SparkSession, tables: Tables, cfg: StreamConfig,
                            as_of: str = BOARD_AS_OF) -> StreamingQuery:
    """Add, change and take off dispatch-board rows for the shipments each batch touches."""
    def refresh(current, touched: DataFrame) -> None:
        board = shp.active_shipments(current(touched), tables["freight_orders"], tables["accounts"], tables["drivers"],
                                     tables["vehicles"], as_of=as_of).withColumn("on_board", F.lit(True))
        board_table(cfg).merge(touched.select("shipment_id").join(board, "shipment_id", "left").fillna(False, ["on_board"]))

    return _shipment_stream(spark, tables, cfg, "active_shipments", refresh)


def active_shipments_result(spark: SparkSession, tables: Tables, cfg: StreamConfig,
                            as_of: str = BOARD_AS_OF) -> DataFrame:
    new = board_table(cfg).read(spark)
    base = shp.active_shipments(tables["shipments"], tables["freight_orders"], tables["accounts"],
                                tables["drivers"], tables["vehicles"], as_of=as_of)
    return (base.join(new, "shipment_id", "left_anti").unionByName(new.where("on_board").drop("on_board"))
            .orderBy(F.col("is_overdue").desc(), F.col("priority"), F.col("required_date").asc_nulls_first(), F.col("shipment_id")))
