"""Lane report and billing reconciliation on hand-worked rows, made up for the tests."""

from haulwise.operators import billing
from tests.builders import frame


def test_first_finding_of_each_order(spark):
    order = lambda i, status, cost=100, flag=True: dict(order_id=i, account_id=7, status=status, total_cost=cost, is_billed=flag)
    bill = lambda i, n, amount, status="Sent": dict(invoice_id=n, order_id=i, account_id=8, total_amount=amount, status=status)
    orders = [order(1, "Delivered"), order(2, "Pending"), order(3, "delivered"), order(4, "Delivered"), order(5, "Delivered", None), order(6, "Delivered", flag=False),
              order(7, "Delivered"), order(8, "Failed")]
    bills = [bill(1, 1, 90), bill(2, 2, 5), bill(3, 3, 100, " void"), bill(4, 4, 50), bill(4, 5, 50), bill(5, 6, 1), bill(6, 7, 100), bill(7, 8, 100), bill(99, 9, 3)]
    got = billing.billing_reconciliation(frame(spark, "freight_orders", orders), frame(spark, "invoices", bills)).collect()
    assert {r.order_id: (r.finding, r.account_id, int(r.difference)) for r in got} == {
        1: ("underbilled", 7, -10), 2: ("billed_early", 7, 5), 3: ("never_billed", 7, -100), 4: ("billed_repeatedly", 7, 0), 5: ("overbilled", 7, 1),
        6: ("wrong_flag", 7, 0), 8: ("wrong_flag", 7, 0), 99: ("unknown_order", 8, 3)}
