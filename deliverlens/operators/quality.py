"""Data-quality audits of the raw tables: repeats, referential integrity, orphan item lines and
contradictory order timelines.

Audits aggregate before they join: child keys are first reduced to (key, rows) pairs, so a key
that holds a large share of all rows becomes one row before any shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverlens.functions.frames import stack_rows
from deliverlens.sources.tables import SourceTables

# Every order status the marketplace uses.
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing",
                  "created", "approved")

# (child table, child column, parent table, parent column) for each join the marts use.
RELATIONS = [
    ("order_items", "order_id", "market_orders", "order_id"),
    ("order_payments", "order_id", "market_orders", "order_id"),
    ("order_reviews", "order_id", "market_orders", "order_id"),
    ("market_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
]


def _row_groups(df: DataFrame) -> DataFrame:
    """Distinct rows (nulls equal) with the number of copies of each."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_rows_audit(tables: SourceTables) -> DataFrame:
    """Per table: rows, distinct rows (every column equal, nulls equal) and distinct non-null
    values of the table's first column."""
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        parts.append(_row_groups(df).agg(
            F.sum("_copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct(key).alias("distinct_keys"),
        ).select(F.lit(name).alias("table_name"),
                 F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                 "distinct_rows", "distinct_keys"))
    return stack_rows(parts)


def dedupe_table(df: DataFrame, out_dir: str, name: str, spark) -> DataFrame:
    """Write the distinct rows of ``df`` to ``<out_dir>/deduplicated/<name>`` and the repeated
    rows, with how many surplus copies were removed, to ``<out_dir>/removed/<name>``.

    The grouped rows are written once and both outputs are read from that stored table, so the
    grouping runs once and an executor loss cannot make the two outputs disagree.
    """
    grouped_path = f"{out_dir}/grouped/{name}"
    _row_groups(df).write.mode("errorifexists").parquet(grouped_path)
    grouped = spark.read.parquet(grouped_path)
    grouped.drop("_copies").write.mode("errorifexists").parquet(f"{out_dir}/deduplicated/{name}")
    grouped.where(F.col("_copies") > 1).select(
        *[c for c in grouped.columns if c != "_copies"],
        (F.col("_copies") - 1).alias("removed_copies"),
    ).write.mode("errorifexists").parquet(f"{out_dir}/removed/{name}")
    return grouped.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.count(F.lit(1)).alias("rows_out"),
    ).select(F.lit(name).alias("table_name"), "rows_in", "rows_out",
             (F.col("rows_in") - F.col("rows_out")).alias("rows_removed"))


def dedupe_raw_tables(spark, tables: SourceTables, out_dir: str) -> DataFrame:
    """Remove exact repeated rows from every table; keep the removed copies in a side table.
    Rows that differ in any column (such as one review filed against two orders) all stay."""
    return stack_rows([dedupe_table(df, out_dir, name, spark) for name, df in tables.items()])


def referential_integrity_audit(tables: SourceTables) -> DataFrame:
    """Per relation child.column->parent.column: child rows, rows with a null key, and rows
    whose non-null key matches no parent row exactly."""
    parts = []
    for child, ckey, parent, pkey in RELATIONS:
        keys = getattr(tables, child).groupBy(F.col(ckey).alias("_k")).agg(
            F.count(F.lit(1)).alias("_rows"))
        parent_keys = getattr(tables, parent).select(F.col(pkey).alias("_k")).where(
            F.col("_k").isNotNull()).distinct().withColumn("_found", F.lit(True))
        matched = keys.join(parent_keys, "_k", "left")
        parts.append(matched.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_rows"))), F.lit(0))
            .alias("null_keys"),
            F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & F.col("_found").isNull(),
                                    F.col("_rows"))), F.lit(0)).alias("orphan_rows"),
        ).select(F.lit(f"{child}.{ckey}->{parent}.{pkey}").alias("relation"),
                 F.col("child_rows").cast("bigint"), F.col("null_keys").cast("bigint"),
                 F.col("orphan_rows").cast("bigint")))
    return stack_rows(parts)


def item_checks(tables: SourceTables) -> DataFrame:
    """Every item line with ``reason``: 'missing_order', else 'missing_product', else
    'missing_seller' when that parent row is absent (a null key fails), null when clean.

    Parent keys are unique, as everywhere in the marts; grouping them again would keep Spark from splitting
    the lines of the largest seller over several tasks."""
    def present(df: DataFrame, key: str, flag: str) -> DataFrame:
        return df.select(key).where(F.col(key).isNotNull()).withColumn(flag, F.lit(True))

    checked = (
        tables.order_items
        .join(present(tables.market_orders, "order_id", "_has_order"), "order_id", "left")
        .join(present(tables.products, "product_id", "_has_product"), "product_id", "left")
        .join(present(tables.sellers, "seller_id", "_has_seller"), "seller_id", "left")
    )
    reason = (
        F.when(F.col("_has_order").isNull(), F.lit("missing_order"))
        .when(F.col("_has_product").isNull(), F.lit("missing_product"))
        .when(F.col("_has_seller").isNull(), F.lit("missing_seller"))
    )
    return checked.select(*tables.order_items.columns, reason.alias("reason"))


def orphan_items_quarantine(spark, tables: SourceTables, out_dir: str) -> DataFrame:
    """Split the item lines into ``<out_dir>/clean_items`` and ``<out_dir>/quarantine`` (the
    failing lines with their reason), and return the quarantined lines.

    The checked lines are written once, partitioned by outcome, and both tables are read back
    from it, so every input line lands in exactly one of them.
    """
    staged = f"{out_dir}/checked_items"
    item_checks(tables).withColumn("_outcome", F.coalesce("reason", F.lit("clean"))) \
        .write.mode("errorifexists").partitionBy("_outcome").parquet(staged)
    checked = spark.read.parquet(staged)
    item_columns = tables.order_items.columns
    checked.where(F.col("_outcome") == "clean").select(*item_columns) \
        .write.mode("errorifexists").parquet(f"{out_dir}/clean_items")
    checked.where(F.col("_outcome") != "clean").select(*item_columns, "reason") \
        .write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine").select(
        "order_id", "order_item_id", "product_id", "seller_id", "reason")


def order_timeline_audit(orders: DataFrame) -> DataFrame:
    """Counts of orders whose dates or status contradict each other.  A comparison with a null
    side counts nowhere."""
    status = F.col("order_status")
    delivered = F.col("order_delivered_customer_date")
    purchase = F.col("order_purchase_timestamp")
    approved = F.col("order_approved_at")
    carrier = F.col("order_delivered_carrier_date")
    estimate = F.col("order_estimated_delivery_date")

    def count(cond):
        return F.count_if(F.coalesce(cond, F.lit(False)))

    return orders.agg(
        F.count(F.lit(1)).alias("orders"),
        count((status == "delivered") & delivered.isNull()).alias("delivered_without_date"),
        count((status != "delivered") & delivered.isNotNull()).alias("date_without_delivered_status"),
        count(delivered < purchase).alias("delivered_before_purchase"),
        count(approved < purchase).alias("approved_before_purchase"),
        count(carrier < approved).alias("carrier_before_approval"),
        count(estimate < purchase).alias("estimate_before_purchase"),
        count(~status.isin(*ORDER_STATUSES)).alias("unknown_status"),
    )
