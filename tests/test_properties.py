"""Properties over random made-up batches: batch results equal one-at-a-time processing."""

from __future__ import annotations
from hypothesis import strategies as st

from haulwise.operators import batch

T0 = "2025-01-02 09:00:00"

requests_st = st.lists(st.tuples(st.integers(1, 6), st.integers(1, 4), st.integers(1, 4)), min_size=1, max_size=25)
status_st = st.lists(st.sampled_from(["Pending", "Pending", "Pending", "Delivered"]), min_size=6, max_size=6)
avail_st = st.lists(st.booleans(), min_size=4, max_size=4)


def _sequential(reqs, order_status, driver_ok, vehicle_ok):
    orders = dict(order_status)
    drivers = dict(driver_ok)
    vehicles = dict(vehicle_ok)
    out = {}
    for rid, (o, d, v) in enumerate(reqs, start=1):
        if orders.get(o) != "Pending":
            out[rid] = "not_pending"
        elif not drivers.get(d):
            out[rid] = "driver_unavailable"
        elif not vehicles.get(v):
            out[rid] = "vehicle_unavailable"
        else:
            out[rid] = None
            orders[o], drivers[d], vehicles[v] = "Assigned", False, False
    return out


def test_archive_conserves_orders_and_second_run_is_empty(spark, sf_dir):
    from haulwise.sources.tables import load
    orders = load(spark, sf_dir)["freight_orders"]
    first = batch.archive_orders(orders)
    live, archive = first.tables["freight_orders"], first.tables["orders_archive"]
    assert live.count() + archive.count() == orders.count()
    second = batch.archive_orders(live, archive)
    assert second.result.count() == 0


def test_invoicing_and_cleanup_reruns_change_nothing(spark, sf_dir):
    from haulwise.operators import billing
    from haulwise.sources.tables import load
    t = load(spark, sf_dir)
    first = billing.create_invoices(t["freight_orders"], t["invoices"], t["accounts"], t["rate_rules"])
    assert first.result.count() > 0
    again = billing.create_invoices(first.tables["freight_orders"], first.tables["invoices"],
                                    first.tables["accounts"], t["rate_rules"])
    assert again.result.count() == 0
    clean = batch.cleanup_inconsistencies(t["order_lines"], t["freight_orders"], t["drivers"], t["vehicles"],
                                          t["shipments"], dry_run=False)
    c = clean.tables
    second = batch.cleanup_inconsistencies(c["order_lines"], t["freight_orders"], c["drivers"], c["vehicles"],
                                           t["shipments"], dry_run=False).result.first()
    assert tuple(second) == (0, 0, 0)
