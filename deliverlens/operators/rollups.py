"""Per-order rollups of the child tables: items, payments and reviews.

Each rollup is one ``groupBy("order_id")`` whose output is hash-partitioned by ``order_id``, so
the marts join all three to the orders without shuffling them again.  Children are aggregated
before any join, so items, payments and reviews never multiply one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverlens.functions.columns import (
    LOW_REVIEW_MAX,
    money_sum,
    money_sum_or_zero,
    mode_or_unknown,
)


def group_mode(payments: DataFrame, value: str = "payment_type") -> DataFrame:
    """Per order, the most frequent non-null ``value`` (smallest on a tie; 'unknown' if none)."""
    return payments.groupBy("order_id").agg(mode_or_unknown(value).alias(f"primary_{value}"))


def item_rollup(enriched: DataFrame) -> DataFrame:
    """Per order of the item lines: counts, exact money sums and the modal category and region.

    items_count counts rows (repeats too); products_count and sellers_count count distinct
    non-null ids; sums are 0 when every value is null.  The modes ignore null values and fall back
    to 'unknown'.

    Two aggregations, joined on ``order_id``: counts, sums and modes in one hash aggregation, and
    the distinct counts in Spark's two-level distinct aggregation, so an order with very many
    lines is spread over tasks instead of being held as one set.  Both come out partitioned by
    ``order_id``, so the join adds no shuffle; keeping the modes out of the distinct aggregation
    also keeps that aggregation hash-based instead of sort-based.
    """
    sums = enriched.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items_count"),
        money_sum_or_zero("price").alias("item_revenue"),
        money_sum_or_zero("freight_value").alias("freight_revenue"),
        mode_or_unknown("product_category_name_english").alias("primary_category"),
        mode_or_unknown("seller_state").alias("seller_state"),
    )
    distinct = enriched.groupBy("order_id").agg(
        F.count_distinct("product_id").alias("products_count"),
        F.count_distinct("seller_id").alias("sellers_count"),
    )
    return sums.join(distinct, "order_id").select(
        "order_id", "items_count", "products_count", "sellers_count", "item_revenue",
        "freight_revenue", "primary_category", "seller_state",
    )


def item_metrics(items: DataFrame) -> DataFrame:
    """Per order, item counts and SQL-style sums (null when every value is null)."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items_count"),
        F.count_distinct("product_id").alias("unique_products"),
        F.count_distinct("seller_id").alias("sellers_count"),
        money_sum("price").alias("revenue"),
        money_sum("freight_value").alias("freight"),
    )


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: total paid (0 when all null), largest instalment count, modal payment type."""
    return payments.groupBy("order_id").agg(
        money_sum_or_zero("payment_value").alias("payment_value"),
        F.max("payment_installments").cast("int").alias("payment_installments"),
        mode_or_unknown("payment_type").alias("primary_payment_type"),
    )


def payment_mix(payments: DataFrame) -> DataFrame:
    """Per order: payment rows, total (null when all null), largest instalment count and the
    distinct payment types sorted and joined with ','."""
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_installments_count"),
        money_sum("payment_value").alias("payment_value"),
        F.max("payment_installments").cast("int").alias("max_installments"),
        F.array_sort(F.collect_set("payment_type")).alias("_types"),
    ).select(
        "order_id", "payment_installments_count", "payment_value", "max_installments",
        F.when(F.size("_types") > 0, F.array_join("_types", ",")).alias("payment_types"),
    )


def review_rollup(reviews: DataFrame, low_max: int = LOW_REVIEW_MAX) -> DataFrame:
    """Per order: mean non-null score, rows with a review id, and 1/0 for a mean of at most
    ``low_max`` (0 also when no score exists).  Every row counts, repeats included."""
    return reviews.groupBy("order_id").agg(
        F.avg(F.col("review_score").cast("double")).alias("review_score"),
        F.count("review_id").alias("review_count"),
    ).withColumn(
        "low_review_flag",
        F.coalesce(F.col("review_score") <= F.lit(float(low_max)), F.lit(False)).cast("int"),
    )
