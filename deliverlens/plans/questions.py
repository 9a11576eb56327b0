"""Analytical questions over the lean mart and the integer-coded hypothesis mart.

These are not rounded.  Several groupings use an ELSE branch that also absorbs unknown values;
each docstring says where, because the resulting labels can mislead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverlens.functions.columns import LOW_REVIEW_MAX, days_between, money_avg

MIN_CATEGORY_ORDERS = 100
TOP_PAIN_CATEGORIES = 20


def _delivered(mart: DataFrame) -> DataFrame:
    return mart.where(F.col("order_status") == F.lit("delivered"))


def delivery_by_state(metrics_mart: DataFrame) -> DataFrame:
    """Delivered orders with a delivery date, by customer region (null is its own group): orders,
    mean delivery days, share delivered after the estimate and mean freight; most orders first."""
    rows = _delivered(metrics_mart).where(F.col("order_delivered_customer_date").isNotNull())
    return (
        rows.groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg(days_between("order_purchase_timestamp", "order_delivered_customer_date"))
            .alias("avg_delivery_days"),
            F.avg((F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
                  .cast("double")).alias("delay_rate"),
            money_avg("freight").alias("avg_freight"),
        )
        .orderBy(F.desc("orders"), F.asc_nulls_last("customer_state"))
    )


def review_risk_profile(metrics_mart: DataFrame, low_max: int = LOW_REVIEW_MAX) -> DataFrame:
    """Delivered, scored orders split by low review (mean score at most ``low_max``): counts and
    operational means, nulls skipped."""
    rows = _delivered(metrics_mart).where(F.col("review_score").isNotNull())
    return (
        rows.groupBy((F.col("review_score") <= F.lit(float(low_max))).cast("int").alias("low_review"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg(days_between("order_purchase_timestamp", "order_delivered_customer_date"))
            .alias("avg_delivery_days"),
            F.avg(days_between("order_estimated_delivery_date", "order_delivered_customer_date"))
            .alias("avg_delay_days"),
            F.avg(F.col("items_count").cast("double")).alias("avg_items_count"),
            F.avg(F.col("sellers_count").cast("double")).alias("avg_sellers_count"),
            money_avg("revenue").alias("avg_revenue"),
            money_avg("freight").alias("avg_freight"),
            F.avg(F.col("payment_installments").cast("double")).alias("avg_installments"),
        )
        .orderBy("low_review")
    )


def _population(hypothesis: DataFrame) -> DataFrame:
    return hypothesis.where((F.col("delivered") == 1) & F.col("review_score").isNotNull())


def _share(c: str) -> F.Column:
    return F.avg(F.when(F.col(c) == 1, F.lit(1.0)).otherwise(F.lit(0.0)))


def late_vs_review(hypothesis: DataFrame) -> DataFrame:
    """Late versus on-time (or early) delivered, reviewed orders: low-review rate, mean score and
    mean delivery days; highest low-review rate first."""
    return (
        _population(hypothesis)
        .groupBy(F.when(F.col("late") == 1, F.lit("late_delivery"))
                 .otherwise(F.lit("on_time_or_early")).alias("segment"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _share("low_review").alias("low_review_rate"),
            F.avg("review_score").alias("avg_review_score"),
            F.avg("delivery_days").alias("avg_delivery_days"),
        )
        .orderBy(F.desc("low_review_rate"), F.asc("segment"))
    )


def route_friction(hypothesis: DataFrame) -> DataFrame:
    """Order-weighted outcomes by route type.  An unknown route (null cross_state) falls into the
    ELSE branch and is reported as 'same_state'."""
    return (
        _population(hypothesis)
        .groupBy(F.when(F.col("cross_state") == 1, F.lit("cross_state"))
                 .otherwise(F.lit("same_state")).alias("route_type"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            money_avg("freight").alias("avg_freight"),
            _share("late").alias("delay_rate"),
            _share("low_review").alias("low_review_rate"),
        )
        .orderBy("route_type")
    )


def category_pain(hypothesis: DataFrame, min_orders: int = MIN_CATEGORY_ORDERS,
                  top: int = TOP_PAIN_CATEGORIES) -> DataFrame:
    """Primary categories with at least ``min_orders`` delivered, reviewed orders, ranked by the
    number of low reviews (rate x orders, computed as the exact integer count); 'unknown' is a
    category and orders without items form a null group."""
    grouped = (
        _population(hypothesis)
        .groupBy("primary_category")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _share("low_review").alias("low_review_rate"),
            _share("late").alias("delay_rate"),
            money_avg("freight").alias("avg_freight"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            F.count_if(F.col("low_review") == 1).alias("_low_reviews"),
        )
        .where(F.col("orders") >= min_orders)
    )
    order = [F.desc("_low_reviews"), F.asc_nulls_last("primary_category")]
    return grouped.orderBy(*order).limit(top).orderBy(*order).drop("_low_reviews")


def seller_complexity(hypothesis: DataFrame) -> DataFrame:
    """Multi-seller (more than one seller) versus single-seller orders.  An order without items
    has a null seller count and falls into the ELSE branch, 'single_seller'."""
    return (
        _population(hypothesis)
        .groupBy(F.when(F.col("sellers_count") > 1, F.lit("multi_seller"))
                 .otherwise(F.lit("single_seller")).alias("seller_complexity"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _share("low_review").alias("low_review_rate"),
            _share("late").alias("delay_rate"),
            F.avg("delivery_days").alias("avg_delivery_days"),
        )
        .orderBy("seller_complexity")
    )
