"""Dense, ordered id assignment without a single-task global sort.

New rows get ids ``start + 1, start + 2, ...`` in the order of a key column. A global
``row_number()`` would pull every row into one task, and ``monotonically_increasing_id``
depends on partitioning. Instead the key range is cut into buckets at approximate quantiles,
rows are numbered within their bucket, and each bucket adds the count of all lower buckets.
The buckets only balance the work: the ids are exact and the same under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(key: Column, bounds: list[float]) -> Column:
    expr = F.lit(0)
    for b in bounds:
        expr = expr + F.when(key >= F.lit(b), 1).otherwise(0)
    return expr


def assign_ids(df: DataFrame, order_col: str, id_col: str, start: Column | int,
               buckets: int | None = None) -> DataFrame:
    """Add ``id_col`` = start + rank of ``order_col`` (unique, ascending) within ``df``.

    ``start`` is an int or a one-row aggregate column expression already evaluated into a
    literal by the caller; ranks start at 1.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    bounds = sorted(set(df.approxQuantile(order_col, [i / n for i in range(1, n)], 0.01)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    if not bounds:
        # No key at all (an empty input): plain numbering, nothing to spread.
        return df.withColumn(id_col, (start_col + F.row_number().over(Window.orderBy(order_col))).cast("bigint"))
    keyed = df.withColumn("_bucket", _bucket(F.col(order_col), bounds))
    local = keyed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col)))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_bucket")
                                       .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_bucket", "_offset")), "_bucket")
            .withColumn(id_col, (start_col + F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_bucket", "_local", "_offset"))


def max_id(df: DataFrame, col: str, floor: int) -> int:
    """Largest value of an id column (a one-row aggregate), or ``floor`` when empty."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else floor
