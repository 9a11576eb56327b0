"""Orders whose payments do not match the value of their items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverlens.functions.columns import cents, from_cents


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order that is not paid to the cent: the value of its items and freight, what was paid, the difference, and
    whether it has no payment, no items, or was over- or underpaid.

    Rows that are equal in every column are copies of one delivery and count once, so loading a file twice changes
    nothing.  Amounts are summed in whole cents.  Both tables are stacked and grouped once, which keeps the orders that
    only one of them knows.
    """
    due = cents("price") + F.coalesce(cents("freight_value"), F.lit(0))
    none = F.lit(None).cast("long")
    amounts = items.distinct().select("order_id", F.coalesce(due, F.lit(0)).alias("_due"), none.alias("_paid")).unionByName(
        payments.distinct().select("order_id", none.alias("_due"),
                                   F.coalesce(cents("payment_value"), F.lit(0)).alias("_paid")))
    totals = amounts.groupBy("order_id").agg(F.sum("_due").alias("_due"), F.sum("_paid").alias("_paid"))
    difference = F.coalesce("_paid", F.lit(0)) - F.coalesce("_due", F.lit(0))
    problem = F.when(F.col("_paid").isNull(), "no_payment").when(F.col("_due").isNull(), "no_items") \
        .when(difference > 0, "overpaid").otherwise("underpaid")
    return totals.where(difference != 0).select(
        "order_id", from_cents(F.coalesce("_due", F.lit(0))).alias("items_total"),
        from_cents(F.coalesce("_paid", F.lit(0))).alias("paid_total"), from_cents(difference).alias("difference"),
        problem.alias("problem"))
