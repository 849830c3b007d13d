"""Spark session settings and the shared working folder.

Jobs that cut lineage or keep streaming state write to the folder named by the session's
``spark.checkpoint.dir`` (a folder every executor can reach). A local session for tests and
single-machine runs may set it when it is not set already.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import SparkSession

# Settings every haulwise session should carry. Zone-less timestamps are wall-clock values,
# so the session zone is pinned to UTC; AQE re-plans joins and splits skewed partitions.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}

# Jobs of many joins broadcast tables up to this size only.
BROADCAST_BYTES = 256 << 10


def local_session(app: str = "haulwise", cores: int | str = "*",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A local session with the haulwise settings (for tests and one-machine runs)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for k, v in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, or None."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """The session's checkpoint folder; ``default`` is set only when none is configured."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.conf.set("spark.checkpoint.dir", default)
    spark.sparkContext.setCheckpointDir(default)
    return default


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder for one run of one job."""
    root = checkpoint_dir(spark)
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        # One machine: its temporary folder is shared by all there is.
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="haulwise-"))
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
    return f"{root.rstrip('/')}/haulwise/{purpose}/{uuid.uuid4().hex}"


def small_broadcasts(job: Callable) -> Callable:
    """``job`` (spark, ...) with its joins of growing tables shuffled instead of broadcast.

    A broadcast passes through the driver. Spark allows each join 10 MB by default, which a job
    of some hundred joins adds up to gigabytes. While the job runs, only tables of up to
    ``BROADCAST_BYTES``, or the session's own limit if that is lower, are broadcast unasked.
    """
    name = "spark.sql.autoBroadcastJoinThreshold"

    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        before, limit = spark.conf.get(name), spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
        spark.conf.set(name, str(min(limit, BROADCAST_BYTES)))
        try:
            return job(spark, *args, **kwargs)
        finally:
            spark.conf.set(name, before)

    return run
