"""Parquet tables that a stream keeps current.

A table is partitioned by ranges of its key. A micro-batch rewrites the partitions that it
touches, by Spark's dynamic partition overwrite; as events concern recent orders, these are few.
Rows hold whole values, not changes, so a batch that runs again after a restart leaves the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.sources.tables import path_exists


@dataclass(frozen=True)
class LiveTable:
    """One row per ``key``; ``part`` is the SQL expression (an int) of a row's partition."""

    path: str
    schema: str
    key: str
    part: str

    def _stored(self, spark: SparkSession) -> DataFrame:
        schema = f"{self.schema}, part int"
        return spark.read.schema(schema).parquet(self.path) if path_exists(spark, self.path) else spark.createDataFrame([], schema)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._stored(spark).drop("part")

    def merge(self, rows: DataFrame) -> None:
        """Put ``rows`` in the place of those with the same keys."""
        stored = self._stored(rows.sparkSession)
        new = rows.withColumn("part", F.expr(self.part)).select([F.col(f.name).cast(f.dataType) for f in stored.schema]).persist()
        touched = [r.part for r in new.select("part").distinct().collect()]
        others = stored.where(F.col("part").isin(touched)).join(new, self.key, "left_anti")
        (others.unionByName(new).repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("part").parquet(self.path))
        new.unpersist()
