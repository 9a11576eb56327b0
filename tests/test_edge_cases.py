"""Hand-built cases for the semantics that a naive build gets wrong."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import item, order, payment, product, review, seller, tables, translation
from deliverlens.functions.columns import round_half_even
from deliverlens.operators import order_fields
from deliverlens.plans import marts, questions
from deliverlens.sources.tables import read_table, read_tables


def mart_row(spark, t, order_id):
    return marts.order_mart(t).where(F.col("order_id") == order_id).first()


def test_children_never_multiply(spark):
    t = tables(spark, market_orders=[order("o1")],
               order_items=[item("o1", 1, price=10.0, freight=1.0), item("o1", 2, price=20.0, freight=2.0)],
               order_payments=[payment("o1", 1, value=15.0), payment("o1", 2, value=18.0)],
               order_reviews=[review("o1", "r1", 5), review("o1", "r2", 3)])
    row = mart_row(spark, t, "o1")
    assert marts.order_mart(t).count() == 1
    assert (row.items_count, row.item_revenue, row.freight_revenue) == (2, 30.0, 3.0)
    assert (row.payment_value, row.review_score, row.review_count) == (33.0, 4.0, 2)
    assert row.total_gmv == 33.0


def test_mode_ties_go_to_the_smallest_value(spark):
    t = tables(spark, market_orders=[order("o1")],
               order_items=[item("o1", 1, product_id="p1"), item("o1", 2, product_id="p2")],
               products=[product("p1", "toys"), product("p2", "auto")],
               category_translation=[])
    assert mart_row(spark, t, "o1").primary_category == "auto"


def test_unregistered_sellers_are_unknown_and_cross_state(spark):
    t = tables(spark, market_orders=[order("o1")], order_items=[item("o1", seller_id="gone")])
    row = mart_row(spark, t, "o1")
    assert row.seller_state == "unknown" and row.cross_state is True and row.same_state is False


@pytest.mark.parametrize("delivered, late", [("2022-03-10 00:00:00", False),
                                             ("2022-03-10 00:00:01", True)])
def test_late_is_strictly_after_the_estimate(spark, delivered, late):
    t = tables(spark, market_orders=[order("o1", delivered=delivered)])
    assert mart_row(spark, t, "o1").late_flag is late


def test_delivered_without_date(spark):
    t = tables(spark, market_orders=[order("o1", delivered=None)])
    assert mart_row(spark, t, "o1").late_flag is False
    exp = marts.order_experience_mart(t).first()
    assert exp.delayed_flag is None and exp.delivery_experience_segment == "fast_or_expected"
    assert questions.delivery_by_state(marts.order_metrics_mart(t)).count() == 0


def test_canceled_but_delivered_late(spark):
    t = tables(spark, market_orders=[order("o1", status="canceled",
                                           delivered="2022-03-12 00:00:00")])
    assert mart_row(spark, t, "o1").late_flag is False
    exp = marts.order_experience_mart(t).first()
    assert exp.delayed_flag == 1 and exp.delivery_experience_segment == "late"


@pytest.mark.parametrize("delivered, segment", [("2022-03-16 10:00:00", "fast_or_expected"),
                                                ("2022-03-16 10:00:01", "slow_on_time")])
def test_slow_means_more_than_fifteen_days(spark, delivered, segment):
    t = tables(spark, market_orders=[order("o1", delivered=delivered,
                                           estimate="2022-04-01 00:00:00")])
    got = order_fields.delivery_segment(t.market_orders).first().delivery_experience_segment
    assert got == segment


@pytest.mark.parametrize("scores, low", [((1, 3), True), ((1, 4), False), ((), False)])
def test_low_review_uses_the_mean(spark, scores, low):
    reviews = [review("o1", f"r{i}", s) for i, s in enumerate(scores)]
    t = tables(spark, market_orders=[order("o1")], order_reviews=reviews)
    assert mart_row(spark, t, "o1").low_review_flag is low
    exp = marts.order_experience_mart(t).first()
    assert exp.low_review_flag == (None if not scores else int(low))


def test_all_null_prices(spark):
    t = tables(spark, market_orders=[order("o1")],
               order_items=[item("o1", price=None, freight=None)])
    assert mart_row(spark, t, "o1").item_revenue == 0.0
    assert marts.order_metrics_mart(t).first().revenue is None
    assert marts.order_experience_mart(t).first().product_value is None


def test_rounding_is_half_to_even_like_numpy(spark):
    values = [1 / 32, 0.00015, -0.00001, 2.675, 0.12345, 0.00005, 1.00005, 12.34565]
    values += [i / 100000 for i in range(-3000, 3000, 7)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 4)).collect()]
    assert got == [float(np.round(v, 4)) + 0.0 for v in values]
    assert got[0] == 0.0312
    assert str(got[2]) == "0.0"


def test_durations_ignore_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        t = tables(spark, market_orders=[order("o1", purchase="2017-10-14 12:00:00",
                                               delivered="2017-10-15 00:30:00")])
        days = order_fields.order_durations(t.market_orders).first().delivery_days
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert days * 86400 == pytest.approx(45000.0, abs=1e-6)


def test_csv_binds_by_name_and_keeps_quoted_newlines(spark, scratch):
    path = os.path.join(scratch, "order_reviews.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up review text with a quoted line break and a doubled quote.
        fh.write("order_id,review_score,review_id,review_comment_message,review_comment_title,"
                 "review_creation_date,review_answer_timestamp\n")
        fh.write('o1,4,r1,"line one\nline ""two""",,2022-01-02 00:00:00,NA\n')
    df = read_table(spark, path, "order_reviews", "csv", multiline_csv=True)
    rows = df.collect()
    assert len(rows) == 1
    assert rows[0].review_id == "r1" and rows[0].review_score == 4
    assert rows[0].review_comment_message == 'line one\nline "two"'
    assert rows[0].review_answer_timestamp is None


def test_missing_source_names_its_path(spark, scratch):
    with pytest.raises(FileNotFoundError, match="market_orders"):
        read_tables(spark, scratch)
