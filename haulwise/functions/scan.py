"""Running totals that do not put a whole group into one task.

A running sum over ``Window.partitionBy(group)`` sends every row of a group to one task; one
busy account can then hold a large share of all rows. ``running_sum`` splits each group by a
bucket column that is monotone in the sort order (e.g. the hour of the line date): rows are
summed within (group, bucket), bucket totals get exclusive prefix sums per group (a small
table of one row per bucket), and the two are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, group_cols: list[str], bucket_col: str, order_cols: list[str],
                value_col: str, out_col: str, rank_col: str | None = None) -> DataFrame:
    """Add ``out_col`` = Σ value over rows of the group up to this one, in
    (bucket, *order_cols) order, and optionally ``rank_col`` = 1-based position.

    ``bucket_col`` must not decrease along the order; the last order column must make the
    order total within a group.
    """
    keys = [*group_cols, bucket_col]
    local_w = (Window.partitionBy(*keys).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = df.withColumn("_local_sum", F.sum(value_col).over(local_w))
    if rank_col:
        local = local.withColumn("_local_rank",
                                 F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols)))
    sizes = df.groupBy(*keys).agg(F.sum(value_col).alias("_bsum"), F.count(F.lit(1)).alias("_bcnt"))
    before = (Window.partitionBy(*group_cols).orderBy(bucket_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (sizes.withColumn("_off_sum", F.sum("_bsum").over(before))
               .withColumn("_off_cnt", F.coalesce(F.sum("_bcnt").over(before), F.lit(0)))
               .drop("_bsum", "_bcnt"))
    out = local.join(offsets, keys)
    out = out.withColumn(out_col, F.coalesce(F.col("_off_sum"), F.lit(0)) + F.col("_local_sum"))
    if rank_col:
        out = out.withColumn(rank_col, (F.col("_off_cnt") + F.col("_local_rank")).cast("bigint"))
        out = out.drop("_local_rank")
    return out.drop("_local_sum", "_off_sum", "_off_cnt")


def running_last(df: DataFrame, group_cols: list[str], bucket_col: str, order_cols: list[str],
                 value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = the last non-NULL ``value_col`` of the group up to this row, in
    (bucket, *order_cols) order, split like ``running_sum``: within (group, bucket) by a
    window, across buckets by the last non-NULL value each earlier bucket ends with."""
    keys = [*group_cols, bucket_col]
    local_w = (Window.partitionBy(*keys).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = df.withColumn("_local_last", F.last(value_col, ignorenulls=True).over(local_w))
    order = F.struct(*order_cols)
    ends = df.groupBy(*keys).agg(
        F.max_by(F.col(value_col), F.when(F.col(value_col).isNotNull(), order)).alias("_bucket_last"))
    before = (Window.partitionBy(*group_cols).orderBy(bucket_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = ends.withColumn("_carry", F.last("_bucket_last", ignorenulls=True).over(before)).drop("_bucket_last")
    return (local.join(carry, keys)
            .withColumn(out_col, F.coalesce(F.col("_local_last"), F.col("_carry")))
            .drop("_local_last", "_carry"))
