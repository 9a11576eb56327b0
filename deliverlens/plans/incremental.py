"""Incremental maintenance of a stored order mart.

The stored mart keeps, beside every order's row, a fingerprint of all source rows that feed
that row: the order itself, its customer record, and its item (with the product's category and
the seller's region), payment and review rows, repeats included.  A merge recomputes only the
fingerprints -- per-order sums of row hashes, one grouped pass over each child table with no
modes, durations or flags -- finds the orders whose fingerprint is new or different and rebuilds
the mart rows of just those orders.

The stored mart is dealt into buckets by a hash of ``order_id``.  A merge writes new files for the
buckets that hold a changed order and leaves the files of all others alone; without a change it
writes nothing.  A snapshot, written last, lists the folder of every bucket, so readers see a merge
as a whole or not at all, and one that was cut off leaves the mart as it was::

    <path>/data/<write>/_bucket=<n>/...     rows of the buckets that one build or merge wrote
    <path>/snapshots/<number>-<write>/...   bucket and the write that holds it
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverlens.functions.columns import EXACT_TIMES
from deliverlens.plans.marts import items_enriched, order_mart
from deliverlens.session import fresh_dir, store
from deliverlens.sources.sinks import committed_subfolders
from deliverlens.sources.tables import SourceTables

FINGERPRINT = "_fingerprint"
BUCKET = "_bucket"
# Aim at buckets of a few hundred MB.
BUCKETS = 64
MERGED_COLUMNS = ["order_id", "order_status", "items_count", "item_revenue", "payment_value",
                  "review_score", "late_flag", "total_gmv", "purchase_month"]


def _row_hash(df: DataFrame, exclude: tuple[str, ...] = ()) -> Column:
    cols = [c for c in df.columns if c not in exclude]
    return F.xxhash64(F.to_json(F.struct(*cols), EXACT_TIMES)).cast("decimal(20,0)")


def _child_hash(df: DataFrame, name: str) -> DataFrame:
    """Per order: the number of child rows and the sum of their row hashes (repeats count)."""
    return df.groupBy("order_id").agg(
        F.count(F.lit(1)).alias(f"_{name}_rows"),
        F.sum(_row_hash(df, ("order_id",))).alias(f"_{name}_hash"))


def fingerprints(tables: SourceTables, enriched: DataFrame | None = None) -> DataFrame:
    """``order_id, _fingerprint`` for every order, over everything its mart row depends on.  ``enriched`` are the item
    lines of ``items_enriched``, if they are already stored."""
    orders = tables.market_orders
    customers = tables.customers
    base = orders.select("order_id", "customer_id", _row_hash(orders).alias("_order_hash")).join(
        customers.select("customer_id", _row_hash(customers).alias("_customer_hash")),
        "customer_id", "left")
    parts = [
        _child_hash(items_enriched(tables) if enriched is None else enriched, "items"),
        _child_hash(tables.order_payments, "payments"),
        _child_hash(tables.order_reviews, "reviews"),
    ]
    joined = base
    for part in parts:
        joined = joined.join(part, "order_id", "left")
    pieces = [c for c in joined.columns if c not in ("order_id", "customer_id")]
    return joined.select("order_id", F.sha2(F.to_json(F.struct(*pieces)), 256).alias(FINGERPRINT))


def _snapshot(spark: SparkSession, path: str) -> tuple[int, dict[int, str]]:
    """Number of the latest complete snapshot, and the write that holds each bucket."""
    numbers = {int(name.split("-")[0]): name for name in committed_subfolders(spark, f"{path}/snapshots", "")}
    if not numbers:
        raise FileNotFoundError(f"no stored mart at {path}")
    rows = spark.read.parquet(f"{path}/snapshots/{numbers[max(numbers)]}").collect()
    return max(numbers), {row["bucket"]: row["write"] for row in rows}


def _write_buckets(rows: DataFrame, path: str, number: int, writes: dict[int, str], touched: list[int]) -> None:
    """Store ``rows``, which fill the ``touched`` buckets, and publish a snapshot in which they replace the old ones."""
    write, spark = uuid.uuid4().hex, rows.sparkSession
    in_bucket = F.pmod(F.xxhash64("order_id"), F.lit(len(writes))).cast("int")
    rows.withColumn(BUCKET, in_bucket).repartition(BUCKET).write.partitionBy(BUCKET).parquet(f"{path}/data/{write}")
    filled = {row[BUCKET] for row in spark.read.parquet(f"{path}/data/{write}").select(BUCKET).distinct().collect()}
    writes = writes | {bucket: write if bucket in filled else "" for bucket in touched}
    snapshot = pa.table({"bucket": pa.array(list(writes), pa.int32()), "write": pa.array(list(writes.values()), pa.string())})
    spark.createDataFrame(snapshot).coalesce(1).write.parquet(f"{path}/snapshots/{number}-{write}")


def _read_buckets(spark: SparkSession, path: str, writes: dict[int, str], buckets: list[int]) -> DataFrame | None:
    files = [f"{path}/data/{writes[bucket]}/{BUCKET}={bucket}" for bucket in buckets if writes[bucket]]
    return spark.read.parquet(*files) if files else None


def read_stored_mart(spark: SparkSession, path: str) -> DataFrame:
    """The mart stored at ``path`` as of its latest snapshot, with fingerprints."""
    _, writes = _snapshot(spark, path)
    stored = _read_buckets(spark, path, writes, list(writes))
    return stored if stored is not None else spark.read.parquet(f"{path}/empty")


def build_stored_mart(spark: SparkSession, tables: SourceTables, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Write the full mart with fingerprints to ``path`` in ``buckets`` and return the stored table."""
    # Looking up products and sellers shuffles all item lines, so it is done once for the rows and the fingerprints.
    enriched = store(items_enriched(tables), f"{fresh_dir(spark, 'build')}/enriched_items")
    mart = order_mart(tables, enriched).join(fingerprints(tables, enriched), "order_id")
    # Gives the columns of a mart without orders.
    mart.limit(0).write.mode("errorifexists").parquet(f"{path}/empty")
    _write_buckets(mart, path, 0, dict.fromkeys(range(buckets), ""), list(range(buckets)))
    return read_stored_mart(spark, path)


def merge_into(spark: SparkSession, path: str, tables: SourceTables) -> DataFrame:
    """Upsert the mart stored at ``path`` against the current ``tables``: insert new orders, replace
    orders whose inputs changed, keep the rest; return the stored mart after it.

    Orders missing from ``tables`` stay as stored; an order is never deleted.
    """
    # Both are used several times below, so they are computed once and stored.
    work = fresh_dir(spark, "merge")
    number, writes = _snapshot(spark, path)
    enriched = store(items_enriched(tables), f"{work}/enriched_items")
    current = store(fingerprints(tables, enriched).join(
        read_stored_mart(spark, path).select("order_id", FINGERPRINT), ["order_id", FINGERPRINT], "left_anti"),
        f"{work}/changed")
    changed = current.select("order_id")
    touched = [row[0] for row in changed.select(
        F.pmod(F.xxhash64("order_id"), F.lit(len(writes))).cast("int")).distinct().collect()]
    if not touched:
        return read_stored_mart(spark, path)
    affected = tables.with_tables(
        market_orders=tables.market_orders.join(changed, "order_id", "left_semi"),
        order_payments=tables.order_payments.join(changed, "order_id", "left_semi"),
        order_reviews=tables.order_reviews.join(changed, "order_id", "left_semi"),
    )
    merged = order_mart(affected, enriched.join(changed, "order_id", "left_semi")).join(current, "order_id")
    stored = _read_buckets(spark, path, writes, touched)
    if stored is not None:
        merged = stored.join(changed, "order_id", "left_anti").unionByName(merged)
    _write_buckets(merged, path, number + 1, writes, touched)
    return read_stored_mart(spark, path)


def changed_orders(stored: DataFrame, tables: SourceTables) -> DataFrame:
    """Orders that a merge would insert or replace."""
    return fingerprints(tables).join(stored.select("order_id", FINGERPRINT),
                                     ["order_id", FINGERPRINT], "left_anti").select("order_id")
