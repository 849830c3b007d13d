"""Worked cases for rules at the edges: codes, tiny weights, search terms, closes and archives."""

import datetime as dt

from haulwise.functions import codes
from haulwise.operators.customers import search_customers
from haulwise.plans import closing
from haulwise.session import work_dir
from haulwise.sources.tables import load
from pyspark.sql import functions as F
from tests.builders import frame


def test_status_codes_ignore_outer_space_only(spark):
    rows = spark.createDataFrame([(" intransit ",), ("In Transit",)], "s string")
    got = [r[0] for r in rows.select(codes.canonical_or_null(F.col("s"), codes.ORDER_STATUSES)).collect()]
    assert got == ["InTransit", None]


def test_search_term_with_backslash(spark):
    accounts = frame(spark, "accounts", [dict(account_id=1, company_name="A\\B freight"), dict(account_id=2, company_name="AB freight")])
    assert [r.account_id for r in search_customers(accounts, "a\\b").collect()] == [1]


def test_a_day_closes_once(spark, tiny_dir):
    tables, folder = load(spark, tiny_dir), work_dir(spark, "close-test")
    first = closing.close_day(tables, folder, "2025-01-01").first()
    again = closing.close_day(tables, folder, "2025-01-01").first()
    other = closing.close_day(tables, folder, "2025-01-02").first()
    assert not first.skipped and not first.dry_run and first.billed + first.overdue > 0
    assert again.skipped and again.overdue == 0
    assert not other.skipped and other.run_date == dt.date(2025, 1, 2)
