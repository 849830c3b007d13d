"""Combining one-row aggregates without joins.

Several reports put figures from different tables side by side in one row. Joining one-row
frames would plan a nested-loop (cartesian) join; instead the frames are stacked and folded
by one global aggregate, each column coming from the one frame that carries it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*frames: DataFrame) -> DataFrame:
    """One row with the columns of all given one-row frames (column names must not repeat)."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])
