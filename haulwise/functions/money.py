"""Exact decimal money.

Money is decimal(19,4) throughout. Each pricing step rounds to four decimals half away from
zero (Spark's ``round`` on decimals uses HALF_UP, which is away from zero), so results never
depend on floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(19,4)"
SUM_TYPE = "decimal(29,4)"


def money(x: Column) -> Column:
    """Round to four decimals and store as money."""
    return F.round(x, 4).cast(MONEY_TYPE)


def cents(x: Column) -> Column:
    """Round to two decimals, kept in the money type."""
    return F.round(x, 2).cast(MONEY_TYPE)


def total(x: Column) -> Column:
    """Sum of money values in the report-total type."""
    return F.sum(x).cast(SUM_TYPE)


def money_text(x: Column) -> Column:
    """Money printed with two decimals, or the word NULL."""
    return F.coalesce(F.round(x, 2).cast("decimal(19,2)").cast("string"), F.lit("NULL"))
