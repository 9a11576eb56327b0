"""Promises, hand-offs and reconciled payments on made-up orders whose answers are computed by hand."""

from __future__ import annotations

from datetime import date

from builders import customer, item, order, payment, seller, tables, ts
from deliverlens.plans import promises, reconciliation


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect()),
                  key=lambda row: tuple((v is None, v) for v in row))


def test_promises_are_counted_in_the_week_they_fall_due(spark):
    # 2022-01-03 is a Monday.  The last purchase is on 2022-06-01, so estimates after it are not due.
    due = lambda i, day, delivered="2022-01-01 00:00:00", status="delivered", who="c1": order(
        i, who, status, "2021-12-20 00:00:00", delivered, f"{day} 00:00:00")
    orders = [
        due("a", "2022-01-03"), due("b", "2022-01-09", "2022-01-09 00:00:01"), due("c", "2022-01-05", None, "shipped"),
        due("d", "2022-01-04", None, "canceled"), due("e", "2022-01-04", None, "unavailable"),
        due("f", "2022-02-28"),                              # Eight weeks later: the first week still counts.
        due("g", "2022-03-07", "2022-03-07 00:00:00"),       # Nine weeks later: only the week of f counts.
        due("h", "2022-05-30", None, "DELIVERED"),           # No due orders in the eight weeks before.
        due("i", "2022-01-03", who="nobody"), due("j", "2022-06-02"),
        order("k", purchase="2022-06-01 00:00:00", estimate="2022-07-01 00:00:00"),
    ]
    source = tables(spark, market_orders=orders)
    assert _rows(promises.broken_promises_by_week(source.market_orders, source.customers)) == [
        (date(2022, 1, 3), "SP", 3, 1, 1, 0.666667, None),
        (date(2022, 1, 3), None, 1, 0, 0, 0.0, None),
        (date(2022, 2, 28), "SP", 1, 0, 0, 0.0, 0.666667),
        (date(2022, 3, 7), "SP", 1, 0, 0, 0.0, 0.0),
        (date(2022, 5, 30), "SP", 1, 0, 1, 1.0, None),
    ]


def test_needed_days_are_the_fewest_that_keep_the_promise(spark):
    # 40 orders bought at noon on 1 March; two may be late.  Midnight of day d counts as d days, a second later as d + 1.
    arrivals = ["2022-03-03 12:00:00"] * 36 + ["2022-03-06 00:00:00", "2022-03-07 00:00:01",
                                               "2022-03-20 12:00:00", "2022-03-21 12:00:00"]
    orders = [order(f"o{i}", purchase="2022-03-01 12:00:00", delivered=day) for i, day in enumerate(arrivals)]
    orders += [order("early", "c2", purchase="2022-03-01 12:00:00", delivered="2022-02-27 12:00:00"),
               order("open", status="shipped"), order("undated", delivered=None)]
    items = [item(f"o{i}") for i in range(40)]
    source = tables(spark, market_orders=orders, order_items=items, customers=[customer(), customer("c2", state=None)])
    assert _rows(promises.delivery_promise_by_route(source)) == [
        ("SP", "SP", 40, 9.0, 0.05, 7), (None, None, 1, 9.0, 0.0, 0)]
    strict = {row[2]: row[5] for row in _rows(promises.delivery_promise_by_route(source, late_one_in=41))}
    assert strict == {40: 20 + 1, 1: 0}


def test_hand_off_counts_an_order_once(spark):
    handed = lambda row, approved, carrier: row | {
        "order_approved_at": approved and ts(approved), "order_delivered_carrier_date": carrier and ts(carrier)}
    orders = [
        handed(order("a", delivered="2022-03-05 00:00:00"), "2022-03-01 00:00:00", "2022-03-02 12:00:00"),
        handed(order("b", status="shipped", delivered=None), "2022-03-03 00:00:00", "2022-03-02 12:00:00"),
        handed(order("c", delivered=None), "2022-03-01 00:00:00", "2022-03-02 00:00:00"),
        handed(order("d"), None, "2022-03-02 00:00:00"), handed(order("e"), "2022-03-02 00:00:00", None)]
    items = [item("a"), item("a", 2), item("a", 3, seller_id="s2"), item("b")]
    source = tables(spark, market_orders=orders, order_items=items, sellers=[seller(), seller("s2", "RJ")])
    assert _rows(promises.carrier_handoff_by_seller_region(source)) == [
        ("SP", "2022-03", 2, 0.5, 2.5), (None, "2022-03", 1, 1.0, None)]


def test_only_orders_that_are_not_paid_to_the_cent_are_listed(spark):
    items = [item("even", price=0.1, freight=0.2), item("over"), item("over"), item("under", price=10.0, freight=None),
             item("unpaid"), item("free", price=0.0, freight=0.0)]
    payments = [payment("even", value=0.3), payment("over", value=12.01), payment("under", value=5.0),
                payment("under", 2, value=4.99), payment("lost", value=3.0), payment("nothing", value=0.0)]
    expected = [("lost", 0.0, 3.0, 3.0, "no_items"), ("over", 12.0, 12.01, 0.01, "overpaid"),
                ("under", 10.0, 9.99, -0.01, "underpaid"), ("unpaid", 12.0, 0.0, -12.0, "no_payment")]
    source = tables(spark, order_items=items, order_payments=payments)
    for copies in (1, 2):
        twice = [table if copies == 1 else table.union(table) for table in (source.order_items, source.order_payments)]
        assert _rows(reconciliation.payment_reconciliation(*twice)) == expected
