"""The four comparison questions on a few made-up orders whose answers are computed by hand."""

from __future__ import annotations

import pytest

from builders import customer, item, order, payment, review, seller, tables
from deliverlens.plans import marts, questions


@pytest.fixture(scope="module")
def hypothesis(spark):
    # a: on time after 4 days, score 5, one seller in the customer's region.
    # b: late after 14 days, score 1, a seller elsewhere.  c: late after 12 days, score 4, two sellers
    # elsewhere.  d: on time after 2 days, score 2, no items.  e: not delivered.  f: no review.
    orders = [order("a"), order("b", delivered="2022-03-15 10:00:00"),
              order("c", delivered="2022-03-13 10:00:00"), order("d", delivered="2022-03-03 10:00:00"),
              order("e", status="shipped", delivered=None), order("f")]
    items = [item("a"), item("b", seller_id="s2", freight=6.0), item("c", seller_id="s2", freight=3.0),
             item("c", 2, seller_id="s3", freight=5.0), item("e"), item("f")]
    reviews = [review("a", "ra", 5), review("b", "rb", 1), review("c", "rc", 4), review("d", "rd", 2),
               review("e", "re", 1)]
    source = tables(spark, market_orders=orders, order_items=items, order_reviews=reviews,
                    customers=[customer()], sellers=[seller(), seller("s2", "RJ"), seller("s3", "RJ")])
    return marts.hypothesis_mart(marts.order_mart(source)).cache()


def _rows(df):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect()]


def test_late_against_on_time_orders(hypothesis):
    # Both halves have one low review of two; ties are ordered by name.
    assert _rows(questions.late_vs_review(hypothesis)) == [
        ("late_delivery", 2, 0.5, 2.5, 13.0), ("on_time_or_early", 2, 0.5, 3.5, 3.0)]


def test_orders_across_regions(hypothesis):
    # Order d has no items and so no known route; it counts as same_state and has no freight.
    rows = _rows(questions.route_friction(hypothesis))
    assert [r[:3] for r in rows] == [("cross_state", 2, 13.0), ("same_state", 2, 3.0)]
    assert [r[4:] for r in rows] == [(1.0, 0.5), (0.0, 0.5)]
    assert rows[0][3] == 7.0


def test_categories_by_number_of_low_reviews(hypothesis):
    rows = _rows(questions.category_pain(hypothesis, min_orders=1))
    # The category of a, b and c has one low review, and so has order d, which has no category.
    assert [r[1] for r in rows] == [3, 1]
    assert rows[0][2] == round(1 / 3, 6) and rows[1][0] is None
    assert rows[0][3] == round(2 / 3, 6)


def test_orders_of_several_sellers(hypothesis):
    assert _rows(questions.seller_complexity(hypothesis)) == [
        ("multi_seller", 1, 0.0, 1.0, 12.0),
        ("single_seller", 3, round(2 / 3, 6), round(1 / 3, 6), round(20 / 3, 6))]


@pytest.fixture(scope="module")
def metrics(spark):
    # a and b go to SP after 4 and 14 days, b late; c has no items, no score and no region.  d and e do not count.
    orders = [order("a"), order("b", delivered="2022-03-15 10:00:00"), order("c", "c2"), order("d", status="shipped"),
              order("e", delivered=None)]
    source = tables(spark, market_orders=orders, order_items=[item("a"), item("b", freight=6.0), item("d"), item("e")],
                    order_payments=[payment("a", installments=3)], customers=[customer(), customer("c2", state=None)],
                    order_reviews=[review("a", "ra", 5), review("b", "rb", 1), review("b", "rc", 3), review("c", "rd", None)])
    return marts.order_metrics_mart(source).cache()


def test_deliveries_by_region(metrics):
    assert _rows(questions.delivery_by_state(metrics)) == [("SP", 2, 9.0, 0.5, 4.0), (None, 1, 4.0, 0.0, None)]


def test_low_reviews_against_others(metrics):
    # A mean score of exactly 2 is low.
    assert _rows(questions.review_risk_profile(metrics)) == [
        (0, 1, 4.0, -4.583333, 1.0, 1.0, 10.0, 2.0, 3.0), (1, 1, 14.0, 5.416667, 1.0, 1.0, 10.0, 6.0, None)]
