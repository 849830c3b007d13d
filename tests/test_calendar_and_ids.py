"""Calendar traps, exact means, id assignment and the split running sum."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from haulwise.functions.ids import assign_ids
from haulwise.functions.scan import running_sum
from haulwise.functions.timecalc import hour_boundaries, minute_boundaries, week_of_year


def test_boundaries_and_weeks(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 10, 59), dt.datetime(2025, 1, 3, 11, 0),
                                 dt.date(2022, 1, 1), dt.date(2022, 1, 2), dt.date(2000, 12, 31))],
                               "a timestamp_ntz, b timestamp_ntz, w1 date, w2 date, w3 date")
    r = df.select(hour_boundaries(F.col("a"), F.col("b")).alias("h"),
                  minute_boundaries(F.col("a"), F.col("b")).alias("m"),
                  week_of_year(F.col("w1")).alias("k1"), week_of_year(F.col("w2")).alias("k2"),
                  week_of_year(F.col("w3")).alias("k3")).first()
    assert (r.h, r.m) == (49, 2 * 24 * 60 + 1)
    assert (r.k1, r.k2, r.k3) == (1, 2, 54)


def test_assign_ids_dense_and_ordered(spark):
    df = spark.range(0, 5000, 7).withColumnRenamed("id", "key").repartition(13)
    out = assign_ids(df, "key", "new_id", 100, buckets=6).collect()
    pairs = sorted((r.key, r.new_id) for r in out)
    assert [p[1] for p in pairs] == list(range(101, 101 + len(pairs)))


def test_running_sum_equals_plain_window(spark):
    rows = [(g, b, i, i % 5 - 2) for g in (1, 2) for i in range(200) for b in [i // 30]]
    df = spark.createDataFrame(rows, "g int, b int, i int, v int")
    got = {(r.g, r.i): (r.s, r.n) for r in running_sum(df, ["g"], "b", ["i"], "v", "s", "n").collect()}
    for g in (1, 2):
        acc = 0
        for i in range(200):
            acc += i % 5 - 2
            assert got[(g, i)] == (acc, i + 1)


def test_running_last_equals_plain_scan(spark):
    from haulwise.functions.scan import running_last
    rows = [(g, i // 17, i, None if (i * 7 + g) % 5 else f"v{i}") for g in (1, 2) for i in range(150)]
    df = spark.createDataFrame(rows, "g int, b int, i int, v string")
    got = {(r.g, r.i): r.last for r in running_last(df, ["g"], "b", ["i"], "v", "last").collect()}
    for g in (1, 2):
        last = None
        for i in range(150):
            v = None if (i * 7 + g) % 5 else f"v{i}"
            last = v if v is not None else last
            assert got[(g, i)] == last


def test_schema_mismatch_fails(spark, tmp_path):
    import pytest
    from haulwise.sources.tables import SchemaMismatch, read_table
    # Made-up table with the wrong type for one column.
    spark.createDataFrame([(1, "x")], "rule_id string, customer_type string") \
        .write.parquet(str(tmp_path / "rate_rules.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "rate_rules")


def test_merge_changes_images(spark):
    from haulwise.functions.merge import merge_changes
    base = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30)], "k int, s string, n int")
    upd = spark.createDataFrame([(1, None, 11), (2, "B", None)], "k int, s string, n int")
    after, images = merge_changes(base, upd, ["k"], deletes=spark.createDataFrame([(3,)], "k int"))
    assert sorted(tuple(r) for r in after.collect()) == [(1, "a", 11), (2, "B", 20)]
    im = {r.k: r for r in images.collect()}
    assert (im[1].before.n, im[1].after.n) == (10, 11)
    assert im[3].change == "delete" and im[3].after is None
