"""Reading documents and keeping intermediate tables in the session's shared folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from haulwise.session import checkpoint_dir, ensure_checkpoint_dir, work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder as it is stored."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir``, which all executors share.

    A session on one machine may leave that setting out; it then gets a temporary folder.
    On a cluster it must be set.
    """
    if not checkpoint_dir(spark) and spark.sparkContext.master.split("[")[0] == "local":
        ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="haulwise-"))
    return work_dir(spark, purpose)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, its lineage cut, and
    safe against the loss of executors. Spark also knows its size when it plans later joins."""
    path = folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
