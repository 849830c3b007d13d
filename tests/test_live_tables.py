"""Tables that streams keep current."""

from haulwise.streaming.live import LiveTable


def test_merged_rows_take_the_place_of_old_ones(spark, tmp_path):
    table = LiveTable(str(tmp_path / "t"), "k long, v string", "k", "k div 10")
    assert table.read(spark).count() == 0
    table.merge(spark.createDataFrame([(1, "a"), (2, "b"), (11, "c")], "k long, v string"))
    new = spark.createDataFrame([(2, "B"), (3, None)], "k long, v string")
    for _ in range(2):
        table.merge(new)
        assert sorted(map(tuple, table.read(spark).collect())) == [(1, "a"), (2, "B"), (3, None), (11, "c")]
    table.merge(new.limit(0))
    assert table.read(spark).count() == 4
