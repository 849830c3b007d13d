"""Keyed merge of changes into a table, with before and after images.

Parquet tables are not updated in place: a merge yields the new table (to be written as a
new snapshot) and the changed keys' before and after values, from which audit rows and
derived updates are computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_changes(base: DataFrame, updates: DataFrame | None, keys: list[str],
                  deletes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply keyed updates (non-NULL update values replace stored ones) and deletes.

    ``updates`` holds the key columns and any subset of the other columns; ``deletes`` holds
    keys to remove. Returns (new table, images) where images has, per changed key, the
    key, ``change`` ('update' or 'delete') and structs ``before`` and ``after``.
    """
    cols = [c for c in base.columns if c not in keys]
    after = base
    images = []
    if updates is not None:
        upd_cols = [c for c in updates.columns if c not in keys]
        u = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in upd_cols], F.lit(True).alias("_hit"))
        j = base.join(u, keys, "left").withColumn("_before", F.struct(*cols))
        after_j = j.withColumns({c: F.coalesce(F.col(f"_u_{c}"), F.col(c)) for c in upd_cols})
        images.append(after_j.filter(F.col("_hit")).select(
            *keys, F.lit("update").alias("change"), F.col("_before").alias("before"),
            F.struct(*cols).alias("after")))
        after = after_j.select(*base.columns)
    if deletes is not None:
        gone = deletes.select(*keys).distinct()
        images.append(after.join(gone, keys, "left_semi").select(
            *keys, F.lit("delete").alias("change"), F.struct(*cols).alias("before"),
            F.lit(None).cast(after.select(F.struct(*cols)).schema.fields[0].dataType).alias("after")))
        after = after.join(gone, keys, "left_anti")
    if not images:
        empty = base.limit(0).select(*keys, F.lit("update").alias("change"), F.struct(*cols).alias("before"),
                                     F.struct(*cols).alias("after"))
        return after, empty
    out = images[0]
    for extra in images[1:]:
        out = out.unionByName(extra)
    return after, out
