"""Jobs of several steps that go on after the last one finished when they are started again."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from haulwise.sources.tables import READABLE, path_exists, read_table, write_snapshot


def step(spark: SparkSession, folder: str, name: str, make: Callable[[], Mapping[str, DataFrame]]) -> dict[str, DataFrame]:
    """The tables of one step, made and written unless an earlier run in ``folder`` finished it.

    Each try writes to a place of its own; a note of that place, written last, marks the step done.
    """
    note = f"{folder}/{name}/done"
    if not path_exists(spark, note):
        place = f"{folder}/{name}/{uuid.uuid4().hex}"
        tables = make()
        write_snapshot(tables, place)
        spark.createDataFrame([(place, list(tables))], "place string, tables array<string>").coalesce(1).write.json(note)
    place, names = spark.read.schema("place string, tables array<string>").json(note).first()
    return {n: read_table(spark, place, n) if n in READABLE else spark.read.parquet(f"{place}/{n}.parquet") for n in names}
