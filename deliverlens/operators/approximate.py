"""Bounded-memory approximate answers for dashboards over very large histories.

Each uses a mergeable sketch with partial aggregation (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles), so a group of any size is
summarised in a fixed amount of memory per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverlens.functions.columns import delivered_rows
from deliverlens.operators import order_fields as of

# Relative standard deviation of the HyperLogLog++ estimate; 1% keeps every month's estimate
# well within 5% of the exact count.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: the rank error is at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000
TOP_SELLERS = 20


def approx_distinct_customers_by_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per purchase month of orders with a customer record: exact orders and the estimated
    number of distinct people (customer_unique_id), never above the order count."""
    rows = orders.select("customer_id", of.purchase_month_col().alias("purchase_month")).join(
        customers.select("customer_id", "customer_unique_id"), "customer_id")
    return (
        rows.groupBy("purchase_month")
        .agg(F.count(F.lit(1)).alias("orders"),
             F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("_estimate"))
        .select("purchase_month", "orders",
                F.least(F.col("_estimate"), F.col("orders")).cast("bigint").alias("approx_customers"))
        .orderBy("purchase_month")
    )


def _delivered_days(orders: DataFrame) -> DataFrame:
    return orders.where(delivered_rows() & F.col(of.DELIVERED_AT).isNotNull()).select(
        "customer_id", of.delivery_days().alias("delivery_days"))


def approx_delivery_quantiles_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer region (null its own group): exact orders and approximate median and 90th
    percentile delivery days, each an actual value of the group."""
    rows = _delivered_days(orders).join(
        customers.select("customer_id", "customer_state"), "customer_id", "left")
    q = F.percentile_approx("delivery_days", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q"),
    ).select("customer_state", "orders", F.col("_q")[0].alias("p50_delivery_days"),
             F.col("_q")[1].alias("p90_delivery_days"))


def approx_median_delivery_days(orders: DataFrame) -> DataFrame:
    """Delivered orders with a date, and an approximate median of their delivery days."""
    return _delivered_days(orders).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.percentile_approx("delivery_days", 0.5, QUANTILE_ACCURACY)
        .alias("approx_median_delivery_days"),
    )


def approx_top_sellers(items: DataFrame, top: int = TOP_SELLERS) -> DataFrame:
    """The heaviest sellers by item lines.

    Counting per seller is a partial aggregation -- every task folds its lines into at most one
    row per seller before the shuffle -- so a seller with a third of all lines costs one row per
    task, and the counts come out exact, well inside the allowed error.
    """
    return (
        items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("approx_items"))
        .orderBy(F.desc("approx_items"), F.asc("seller_id")).limit(top)
    )
