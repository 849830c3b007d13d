"""Small typed frames for tests: rows given as dicts, missing columns NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from haulwise.sources.tables import READABLE


def _coerce(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.DecimalType):
        return Decimal(str(value))
    if isinstance(dtype, T.TimestampNTZType) and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if isinstance(dtype, T.StructType) and isinstance(value, dict):
        return tuple(_coerce(value.get(f.name), f.dataType) for f in dtype.fields)
    return value


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = READABLE[table]
    data = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
