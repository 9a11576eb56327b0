"""Per-order derived fields: durations, flags, route, GMV, month, dates and delivery segment.

These are column expressions over one order row; the functions that return DataFrames are thin
projections used where a field is wanted on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverlens.functions.columns import (
    LOW_REVIEW_MAX,
    SLOW_DELIVERY_DAYS,
    days_between,
    from_cents,
    cents,
    delivered_rows,
    is_delivered,
)

PURCHASE = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATE = "order_estimated_delivery_date"


def delivery_days() -> Column:
    return days_between(PURCHASE, DELIVERED_AT)


def delay_days() -> Column:
    """Negative when the parcel arrived before the estimate."""
    return days_between(ESTIMATE, DELIVERED_AT)


def promised_days() -> Column:
    return days_between(PURCHASE, ESTIMATE)


def arrived_after_estimate() -> Column:
    """Strictly after the estimate on full timestamps; null without a delivery date."""
    return F.col(DELIVERED_AT) > F.col(ESTIMATE)


def late_flag() -> Column:
    """Delivered status, a delivery date, and arrival strictly after the estimate; never null."""
    return is_delivered() & F.coalesce(arrived_after_estimate(), F.lit(False))


def low_review(score: str = "review_score", low_max: int = LOW_REVIEW_MAX) -> Column:
    """Mean score at most ``low_max``; false without a score."""
    return F.coalesce(F.col(score) <= F.lit(float(low_max)), F.lit(False))


def purchase_month_col() -> Column:
    return F.date_format(PURCHASE, "yyyy-MM")


def segment(delivery: Column, delay: Column, slow_days: int = SLOW_DELIVERY_DAYS) -> Column:
    """'late' if delay > 0, else 'slow_on_time' if delivery > ``slow_days``, else
    'fast_or_expected'.  Null durations fail both tests, so an order that was never delivered is
    labelled 'fast_or_expected' -- read that label as "not late and not known to be slow"."""
    return (
        F.when(delay > 0, F.lit("late"))
        .when(delivery > F.lit(float(slow_days)), F.lit("slow_on_time"))
        .otherwise(F.lit("fast_or_expected"))
    )


def order_durations(orders: DataFrame) -> DataFrame:
    """Per order: delivery, delay and promised time in fractional days (null without a date)."""
    return orders.select(
        "order_id",
        delivery_days().alias("delivery_days"),
        delay_days().alias("delay_days"),
        promised_days().alias("promised_days"),
    )


def order_flags(orders: DataFrame, review_scores: DataFrame) -> DataFrame:
    """Per order: delivered, late and low-review flags, never null.

    ``review_scores`` is the review rollup (order_id, review_score).
    """
    return (
        orders.join(review_scores.select("order_id", "review_score"), "order_id", "left")
        .select(
            "order_id",
            is_delivered().alias("delivered_flag"),
            late_flag().alias("late_flag"),
            low_review().alias("low_review_flag"),
        )
    )


def route_columns(customer_state: str = "customer_state",
                  seller_state: str = "seller_state") -> list[Column]:
    """same_state / cross_state; null when either region is null.  'unknown' is an ordinary
    value, so an order whose sellers are all unregistered counts as cross-state."""
    return [
        (F.col(customer_state) == F.col(seller_state)).alias("same_state"),
        (F.col(customer_state) != F.col(seller_state)).alias("cross_state"),
    ]


def gmv_col(item_revenue: str = "item_revenue", freight_revenue: str = "freight_revenue") -> Column:
    """Items plus freight with null read as 0, summed in cents."""
    return from_cents(
        F.coalesce(cents(item_revenue), F.lit(0)) + F.coalesce(cents(freight_revenue), F.lit(0))
    )


def order_dates(orders: DataFrame) -> DataFrame:
    """Per order: calendar dates, durations and a 1 / 0 / null delayed flag that ignores status."""
    return orders.select(
        "order_id",
        F.to_date(PURCHASE).alias("purchase_date"),
        F.to_date(DELIVERED_AT).alias("delivered_date"),
        F.to_date(ESTIMATE).alias("estimated_delivery_date"),
        delivery_days().alias("delivery_days"),
        delay_days().alias("delay_days"),
        arrived_after_estimate().cast("int").alias("delayed_flag"),
    )


def delivery_segment(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id", segment(delivery_days(), delay_days()).alias("delivery_experience_segment"))


def purchase_month(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", purchase_month_col().alias("purchase_month"))


def delivered_reviewed_orders(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Delivered orders, each marked ``reviewed`` when any of its reviews carries a score."""
    scored = reviews.where(F.col("review_score").isNotNull()).select("order_id").distinct()
    return (
        orders.where(delivered_rows()).select("order_id")
        .join(scored.withColumn("reviewed", F.lit(True)), "order_id", "left")
        .select("order_id", F.coalesce("reviewed", F.lit(False)).alias("reviewed"))
    )
