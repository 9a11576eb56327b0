"""Laws that the published reports satisfy, and the thresholds of the questions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from builders import item, order, payment, review, tables
from deliverlens import entrypoints
from deliverlens.modeling import features
from deliverlens.plans import marts, questions


def test_monthly_orders_sum_to_delivered_orders(spark, data_dir):
    source = f"{data_dir}/odd"
    monthly = entrypoints.monthly_orders_revenue(spark, source).agg(F.sum("orders")).first()[0]
    summary = entrypoints.executive_summary(spark, source).first()
    assert monthly == summary.delivered_orders


def test_transactions_sum_to_typed_payment_rows(spark, data_dir):
    source = f"{data_dir}/odd"
    total = entrypoints.payment_summary(spark, source).agg(F.sum("transactions")).first()[0]
    payments = spark.read.parquet(f"{source}/order_payments.parquet")
    assert total == payments.where(F.col("payment_type").isNotNull()).count()


def _hypothesis_rows(spark, orders_in_category: int):
    orders = [order(f"o{i}") for i in range(orders_in_category)]
    items = [item(f"o{i}") for i in range(orders_in_category)]
    reviews = [review(f"o{i}", f"r{i}", 1 if i % 4 == 0 else 5) for i in range(orders_in_category)]
    t = tables(spark, market_orders=orders, order_items=items, order_reviews=reviews)
    return marts.hypothesis_mart(marts.order_mart(t))


def test_category_pain_needs_one_hundred_orders(spark):
    assert questions.category_pain(_hypothesis_rows(spark, 99)).count() == 0
    rows = questions.category_pain(_hypothesis_rows(spark, 100)).collect()
    assert [(r.primary_category, r.orders, r.low_review_rate) for r in rows] == [("toys", 100, 0.25)]


def test_model_frame_drops_incomplete_orders(spark):
    t = tables(spark,
               market_orders=[order("full"), order("free"), order("unpaid"), order("empty")],
               order_items=[item("full"), item("free", price=0.0), item("unpaid")],
               order_payments=[payment("full"), payment("free"), payment("empty")],
               order_reviews=[review(o, f"r-{o}", 3) for o in ("full", "free", "unpaid", "empty")])
    frame = features.model_frame(marts.order_mart(t))
    assert [r.order_id for r in frame.collect()] == ["full"]


def test_executive_summary_matches_its_parts(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    summary = entrypoints.executive_summary(spark, source).first()
    quality = entrypoints.data_quality_summary(spark, source).first()
    assert summary.orders == quality.orders and summary.items == quality.items
    assert abs(summary.total_gmv - (summary.item_revenue + summary.freight_revenue)) < 1e-6
