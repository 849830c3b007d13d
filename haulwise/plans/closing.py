"""The nightly close with its guard against closing a date twice."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.operators import batch
from haulwise.sources.tables import Tables, append_audit, path_exists, write_snapshot


def close_day(tables: Tables, log_dir: str, run_date: str, force_rerun: bool = False) -> DataFrame:
    """Close ``run_date`` and write the changed tables and audit rows below ``log_dir``.

    The audit log there tells which dates are closed; those are skipped unless forced. The
    completion row is written last, so a close that broke off runs again.
    """
    spark = tables.spark
    log = f"{log_dir}/audit_log.parquet"
    done = set()
    if path_exists(spark, log):
        done = {str(r[0]) for r in spark.read.parquet(log).where("action = 'EOD_COMPLETE'")
                .select(F.to_date(F.col("record_id").cast("string"), "yyyyMMdd")).distinct().collect()}
    out = batch.end_of_day(tables["freight_orders"], tables["invoices"], tables["drivers"], tables["shipments"],
                           tables["accounts"], tables["rate_rules"], run_date=run_date, completed=done, force_rerun=force_rerun)
    if out.tables:
        write_snapshot(out.tables, f"{log_dir}/{run_date}-{uuid.uuid4().hex}")
        append_audit(out.audit, log_dir)
    return out.result
