"""Typed scans of the freight tables and snapshot sinks.

A data folder holds one Parquet dataset per table, named ``<table>.parquet`` (a file or a
directory of part files). ``read_table`` checks the stored schema against the declared one and
fails on any difference, so downstream operators can rely on exact types.

Snapshots are written the same way, one dataset per table, under a new folder; a ``_COMMITTED``
marker is written last, so a reader never picks up a half-written snapshot and a failed job
leaves the previous snapshot as it was.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulwise.session import work_dir
from haulwise.sources.schemas import DIRECT_SCHEMAS, SCHEMAS

READABLE = {**SCHEMAS, **DIRECT_SCHEMAS}


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    # A zone-less Parquet timestamp reads as timestamp or timestamp_ntz depending on the
    # session's inference setting; both are the same stored type here.
    return [(f.name, f.dataType.simpleString().replace("timestamp_ntz", "timestamp"))
            for f in schema.fields]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; raise SchemaMismatch if the file differs."""
    declared = READABLE[name]
    path = _path(data_dir, name)
    stored = spark.read.parquet(path).schema
    if _shape(stored) != _shape(declared):
        raise SchemaMismatch(
            f"{name}: stored {_shape(stored)} differs from declared {_shape(declared)}"
        )
    return spark.read.schema(declared).parquet(path)


class Tables(Mapping):
    """Lazily loaded, cached-by-name view of the tables in one data folder.

    ``with_tables`` returns a new view in which some tables are replaced by derived
    DataFrames, which is how one job hands its new state to the next.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None,
                 overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in READABLE or self.data_dir is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def __iter__(self):
        return iter(dict.fromkeys([*SCHEMAS, *self._frames]))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.data_dir, merged)


def load(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def write_snapshot(tables: Mapping[str, DataFrame], snapshot_dir: str,
                   names: Iterable[str] | None = None,
                   partition_by: Mapping[str, list[str]] | None = None) -> str:
    """Write the named tables as one snapshot and mark it committed.

    Each table is written in full to ``<snapshot_dir>/<name>.parquet``; the marker file
    ``_COMMITTED`` is written only after all of them succeed. ``snapshot_dir`` must be new:
    the sink never overwrites a path that may still be read.
    """
    names = list(names or tables.keys())
    partition_by = partition_by or {}
    spark = None
    for name in names:
        df = tables[name]
        spark = df.sparkSession
        writer = df.write.mode("errorifexists")
        if name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(_path(snapshot_dir, name))
    if spark is not None:
        marker = spark.createDataFrame([(len(names),)], "tables int")
        marker.coalesce(1).write.mode("errorifexists").json(f"{snapshot_dir.rstrip('/')}/_COMMITTED")
    return snapshot_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written below the session's shared folder and read back: computed once, with its
    lineage cut, and safe when executors are lost."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, name: str) -> bool:
    """Whether a file or folder exists in any store that Spark reaches."""
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return bool(path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path))


def is_committed(spark: SparkSession, snapshot_dir: str) -> bool:
    """True when a snapshot folder carries its commit marker."""
    return path_exists(spark, f"{snapshot_dir.rstrip('/')}/_COMMITTED")


def append_audit(audit: DataFrame | None, audit_dir: str) -> None:
    """Append audit rows (table_name, record_id, action, old_values, new_values, changed_by,
    changed_at) to the audit log dataset, which is only ever appended to."""
    if audit is None:
        return
    from haulwise.sources.schemas import AUDIT_LOG
    rows = audit.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in audit.columns
                          else F.lit(None).cast(f.dataType).alias(f.name) for f in AUDIT_LOG.fields])
    rows.write.mode("append").parquet(f"{audit_dir.rstrip('/')}/audit_log.parquet")
