"""Histories, complaint terms and drivers on made-up orders whose answers are computed by hand."""

from __future__ import annotations

import pytest

from builders import customer, item, order, review, seller, tables, ts
from deliverlens.operators.review_terms import review_complaint_terms
from deliverlens.operators.rollups import review_rollup
from deliverlens.plans import drivers, history, marts


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect()),
                  key=lambda row: tuple((v is None, v) for v in row))


def _dated(order_id, day, score=1, review_id=None):
    return review(order_id, review_id or f"r-{order_id}-{day}", score) | {"review_creation_date": ts(f"{day} 00:00:00")}


def test_a_seller_is_known_by_what_happened_before_the_purchase(spark):
    orders = [
        order("a", purchase="2022-03-01 00:00:00", delivered="2022-03-04 00:00:00", estimate="2022-03-03 00:00:00"),
        order("b", purchase="2022-03-02 00:00:00", delivered="2022-03-05 00:00:00"),
        order("c", purchase="2022-03-05 00:00:00", delivered="2022-03-04 12:00:00"),  # Delivered before it was bought.
        order("d", purchase="2022-03-09 00:00:00", status="shipped", delivered="2022-03-01 00:00:00"),
    ]
    items = [item("a"), item("a"), item("a", 2, seller_id="gone"), item("b"), item("c"), item("d"), item("unknown")]
    reviews = [_dated("a", "2022-03-05"), _dated("a", "2022-03-04", 5), _dated("a", "2022-03-04", 5),
               _dated("c", "2022-03-03"), _dated("b", "2022-03-06", None), _dated("d", "2022-03-08", 2)]
    source = tables(spark, market_orders=orders, order_items=items, order_reviews=reviews)
    assert _rows(history.seller_history_at_purchase(source.market_orders, source.order_items, source.order_reviews)) == [
        ("a", "gone", 0, 0, 0, 0), ("a", "s1", 0, 0, 0, 0), ("b", "s1", 0, 0, 0, 0),
        # b arrived at the very moment of this purchase, and c is its own order.
        ("c", "s1", 1, 1, 2, 0), ("d", "s1", 3, 1, 4, 2)]


def test_a_month_is_judged_by_what_was_known_at_each_month_end(spark):
    orders = [
        order("a", purchase="2022-01-10 00:00:00", delivered="2022-01-20 00:00:00", estimate="2022-01-15 00:00:00"),
        order("b", purchase="2022-01-20 00:00:00", delivered="2022-02-01 00:00:00", estimate="2022-02-02 00:00:00"),
        order("last", purchase="2022-04-01 00:00:00", delivered=None)]
    reviews = [_dated("a", "2022-01-25", 2), _dated("a", "2022-03-02", 5), _dated("b", "2022-01-30", 1)]
    source = tables(spark, market_orders=orders, order_reviews=reviews)
    assert _rows(history.monthly_figures_as_known(source.market_orders, source.order_reviews)) == [
        ("2022-01", 0, 1, 1.0, 1, 1.0), ("2022-01", 1, 2, 0.5, 2, 1.0), ("2022-01", 2, 2, 0.5, 2, 0.5)]


@pytest.mark.parametrize("accent", ["é", "é"])
def test_complaint_terms_ignore_case_accents_and_repetition(spark, accent):
    said = lambda i, score, title, message: review(f"o{i}", f"r{i}", score) | {
        "review_comment_title": title, "review_comment_message": message}
    reviews = [said(1, 1, f"P{accent}ssimo", "PÉSSIMO\r\nnunca2chegou \U0001f621"), said(2, 5, None, "chegou"),
               said(2, 5, None, "chegou"), said(3, None, "chegou", None), said(4, 1, "10/10", None), said(5, 1, None, None)]
    found = _rows(review_complaint_terms(tables(spark, order_reviews=reviews).order_reviews))
    assert found == [("chegou", 3, 1, 0.333333, 1.0), ("nunca", 1, 1, 1.0, 3.0), ("péssimo", 1, 1, 1.0, 3.0)]
    happy = review_complaint_terms(tables(spark, order_reviews=reviews[1:3]).order_reviews)
    assert _rows(happy) == [("chegou", 2, 0, 0.0, None)]


def test_drivers_compare_otherwise_equal_orders(spark):
    orders = [("x", 1, 1), ("x", 1, 0), ("x", 0, 0), ("x", 0, 0), ("y", 1, 1), ("z", 0, 1)]
    rows = [(1, late, low, 0, 1.0, category, 1) for category, late, low in orders] + [(0, 1, 1, 1, 1.0, "x", 2)]
    mart = spark.createDataFrame(rows, "delivered int, late int, low_review int, cross_state int, review_score double, "
                                       "primary_category string, sellers_count long")
    # Only category x has late and punctual orders: 1/2 against 0.
    assert _rows(drivers.low_review_drivers(mart)) == [
        ("cross_state", 0, None, 0, None), ("late", 3, 0.333333, 2, 0.5), ("multi_seller", 0, None, 0, None)]
    assert [row[0] for row in _rows(drivers.low_review_drivers(mart.limit(0)))] == sorted(drivers.DRIVERS)


def test_a_change_of_routes_is_told_from_a_change_on_routes(spark):
    def bought(i, month, who, late):
        return order(f"o{i}", who, purchase=f"2022-0{month}-01 00:00:00", delivered=f"2022-0{month}-1{3 if late else 1} 00:00:00",
                     estimate=f"2022-0{month}-12 00:00:00")

    # January: near 0 of 3 late, far 1 of 1.  March: near 0 of 1, far 1 of 1, so only the mix has changed.
    plan = [(1, "c1", False)] * 3 + [(1, "c2", True), (3, "c1", False), (3, "c2", True)]
    orders = [bought(i, *row) for i, row in enumerate(plan)]
    source = tables(spark, market_orders=orders, order_items=[item(f"o{i}") for i in range(len(plan))],
                    customers=[customer(), customer("c2", state="AM")])
    assert _rows(drivers.delay_rate_change_by_month(source)) == [
        ("2022-01", 4, 0.25, None, None, None), ("2022-03", 2, 0.5, 0.25, 0.25, 0.0)]


def test_subtotals_of_the_cube_add_up(spark):
    orders = [order("a"), order("b", "c2"), order("c", "c2", purchase="2022-04-01 00:00:00", delivered=None)]
    source = tables(spark, market_orders=orders, order_items=[item("a"), item("b"), item("c")],
                    customers=[customer(), customer("c2", "u-c1", None)], sellers=[seller()])
    cube = drivers.dashboard_cube(marts.order_mart(source)).collect()
    total = next(row for row in cube if not (row.by_month or row.by_state or row.by_category))
    assert (total.orders, total.customers, total.revenue, total.median_delivery_days) == (3, 1, 36.0, 4.0)
    for subset in {(row.by_month, row.by_state, row.by_category) for row in cube}:
        rows = [row for row in cube if (row.by_month, row.by_state, row.by_category) == subset]
        assert sum(row.orders for row in rows) == 3 and sum(row.revenue for row in rows) == 36.0
    assert len({row[:6] for row in map(tuple, cube)}) == len(cube) == 1 + 2 + 2 + 1 + 3 + 2 + 2 + 3


def test_contradictory_deliveries(spark):
    orders = [order("a"), order("b", delivered="2022-02-01 00:00:00"), order("c", delivered=None),
              order("d", status="DELIVERED"), order("e", status="shipped", delivered=None), order("f")]
    reviews = [review(o.lower(), f"r{o}", 1 if o in "abe" else 5) for o in "abcde"] + [review("f", "rf", None)]
    source = tables(spark, market_orders=orders, order_reviews=reviews)
    assert _rows(drivers.review_after_redelivery(source.market_orders, review_rollup(source.order_reviews))) == [
        ("clean", 2, 2, 1.0), ("delivered_before_purchase", 1, 1, 1.0), ("status_mismatch", 2, 0, 0.0)]
