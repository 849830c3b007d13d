"""Tiered pricing: worked cases on the standard seed rate card, and card resolution."""

from __future__ import annotations

from decimal import Decimal

import pytest

from haulwise.operators.pricing import price, rate_card
from tests.builders import frame

# The standard seed rate card: (type, weight from, weight to, base, per mile).
SEED_CARD = [
    ("R", 0, 50, "25.00", "0.85"), ("R", 50, 200, "45.00", "0.80"), ("R", 200, 500, "75.00", "0.75"),
    ("R", 500, 1000, "120.00", "0.70"), ("R", 1000, 99999, "200.00", "0.65"),
    ("P", 0, 50, "22.00", "0.75"), ("P", 50, 200, "40.00", "0.70"), ("P", 200, 500, "65.00", "0.65"),
    ("P", 500, 1000, "105.00", "0.60"), ("P", 1000, 99999, "175.00", "0.55"),
    ("C", 0, 50, "18.00", "0.60"), ("C", 50, 200, "32.00", "0.55"), ("C", 200, 500, "55.00", "0.50"),
    ("C", 500, 1000, "90.00", "0.48"), ("C", 1000, 99999, "150.00", "0.45"),
]

# (type, weight, miles, hazmat, priority, discount %, expected price, fallback)
GOLDEN = [
    ("R", None, None, False, "N", 0, "77.63", False),
    ("R", 49.99, 100, False, "N", 0, "126.50", False),
    ("R", 50, 100, False, "N", 0, "143.75", False),
    ("G", 50, 100, False, "N", 0, "143.75", False),
    ("P", 200, 120, False, "H", 0, "180.90", False),
    ("C", 1000, 300, True, "U", 0, "503.44", False),
    ("R", 50, 100, False, "N", 10, "129.38", False),
    ("C", 500, 37, True, "H", 12.5, "191.46", False),
    ("R", 99999, 100, False, "N", 0, "678.50", True),
    ("R", 10, 21, False, "H", 5, "51.50", False),
    ("r ", 50, 100, False, " h", 0, "158.13", False),
]


@pytest.fixture(scope="module")
def card(spark):
    return frame(spark, "rate_rules", [
        dict(rule_id=i + 1, customer_type=t, weight_from=lo, weight_to=hi, base_rate=b, per_mile_rate=m,
             effective_date="2010-01-01 00:00:00", is_active=True)
        for i, (t, lo, hi, b, m) in enumerate(SEED_CARD)])


def test_golden_prices(spark, card):
    accounts = frame(spark, "accounts", [dict(account_id=i, customer_type=g[0]) for i, g in enumerate(GOLDEN)])
    orders = frame(spark, "freight_orders", [
        dict(order_id=i, account_id=i, total_weight=g[1], estimated_miles=g[2], is_hazmat=g[3], priority=g[4],
             discount_pct=g[5], total_cost=None) for i, g in enumerate(GOLDEN)])
    got = {r.order_id: r for r in price(orders, accounts, card, at="2025-01-01 06:00:00").collect()}
    for i, g in enumerate(GOLDEN):
        assert got[i].price == Decimal(g[6]), (g, got[i].price)
        assert got[i].used_fallback == g[7], g


def test_existing_cost_kept_unless_forced(spark, card):
    accounts = frame(spark, "accounts", [dict(account_id=1, customer_type="R")])
    orders = frame(spark, "freight_orders", [dict(order_id=1, account_id=1, total_weight=50, estimated_miles=100,
                                                  priority="N", discount_pct=0, total_cost="999.99")])
    kept = price(orders, accounts, card).first()
    assert kept.price == Decimal("999.99") and kept.rule_id is None
    forced = price(orders, accounts, card, recalculate=True).first()
    assert forced.price == Decimal("143.75") and forced.rule_id == 2


def test_missing_account_uses_fallback(spark, card):
    accounts = frame(spark, "accounts", [])
    orders = frame(spark, "freight_orders", [dict(order_id=1, account_id=7, priority="N", discount_pct=0)])
    r = price(orders, accounts, card).first()
    assert r.used_fallback and r.price == Decimal("626.75")


def test_latest_effective_rule_wins_and_validity(spark):
    # Made-up card: an old rule, a newer overlapping one, an expired and an inactive one.
    rules = frame(spark, "rate_rules", [
        dict(rule_id=1, customer_type="R", weight_from=0, weight_to=100, base_rate=10, per_mile_rate=1,
             effective_date="2020-01-01 00:00:00", is_active=True),
        dict(rule_id=2, customer_type="R", weight_from=20, weight_to=40, base_rate=20, per_mile_rate=1,
             effective_date="2024-01-01 00:00:00", expiry_date="2024-06-01 00:00:00", is_active=True),
        dict(rule_id=3, customer_type="R", weight_from=0, weight_to=100, base_rate=30, per_mile_rate=1,
             effective_date="2023-01-01 00:00:00", is_active=False),
    ])
    accounts = frame(spark, "accounts", [dict(account_id=1, customer_type="R")])
    orders = frame(spark, "freight_orders", [
        dict(order_id=1, account_id=1, total_weight=30, estimated_miles=0, priority="N", discount_pct=0),
        dict(order_id=2, account_id=1, total_weight=50, estimated_miles=0, priority="N", discount_pct=0)])
    during = {r.order_id: r.rule_id for r in price(orders, accounts, rules, at="2024-03-01 00:00:00").collect()}
    after = {r.order_id: r.rule_id for r in price(orders, accounts, rules, at="2024-06-01 00:00:00").collect()}
    assert during == {1: 2, 2: 1}
    assert after == {1: 1, 2: 1}
    assert sorted(rule.rule_id for row in rate_card(rules).collect() for rule in row.rules) == [1, 2]
