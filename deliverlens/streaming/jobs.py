"""Structured Streaming versions of the payment summary, review alerts, daily delivery KPIs,
review landing and the order mart.

Every job reads its tables with the file stream source, keeps its running aggregates in
Spark's state store under a checkpoint folder, and writes through ``foreachBatch`` into a keyed
log: each micro-batch writes the rows it changed into a new ``batch=<id>/attempt=<uuid>``
folder and never touches earlier output.  A batch replayed after a failure or restart writes the
same rows again under a new attempt; readers keep one committed attempt per batch (an attempt
that failed before its commit holds no visible files), so nothing is counted twice
(exactly-once).  The current table is the latest version of every key.

The jobs run with ``availableNow`` triggers: each call consumes what has arrived, in as many
micro-batches as ``files_per_trigger`` allows, and stops; calling again later continues from
the checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverlens.functions.columns import (
    EXACT_TIMES,
    SECONDS_PER_DAY,
    cents,
    from_cents,
    round_half_even,
)
from deliverlens.sources.sinks import committed_subfolders, committed_writes
from deliverlens.sources.tables import SCHEMAS

BATCH = "batch"
ATTEMPT = "attempt"
SNAPSHOTS = "snapshots"


def read_stream(spark: SparkSession, source_dir: str, table: str, pattern: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``table`` from ``source_dir``, typed by the table's declared schema.

    The table is ``<table>.parquet``, one file or a folder of part files, unless ``pattern`` names
    other files.  The path is always given as a pattern: the file source then accepts both forms.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{pattern or f'{table}.parque[t]'}")


def _log_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = f"a{uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(f"{sink}/{BATCH}={batch_id}/{ATTEMPT}={attempt}")
    return write


def _log(spark: SparkSession, work_dir: str) -> DataFrame:
    """The rows of a job's sink, taking one committed attempt per micro-batch.  An attempt that was
    cut off while its files were moved has no success marker and is skipped."""
    sink = f"{work_dir}/sink"
    first: dict[str, str] = {}
    for batch, attempt in sorted(committed_writes(spark, sink, f"{BATCH}=*/{ATTEMPT}=*")):
        first.setdefault(batch, f"{sink}/{batch}/{attempt}")
    return spark.read.option("basePath", sink).parquet(*first.values()).drop(ATTEMPT)


def _run(updates: DataFrame, work_dir: str, mode: str) -> None:
    query = (
        updates.writeStream.outputMode(mode)
        .foreachBatch(_log_writer(f"{work_dir}/sink"))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _newest_snapshot(spark: SparkSession, work_dir: str) -> int | None:
    names = committed_subfolders(spark, f"{work_dir}/{SNAPSHOTS}", "upto=")
    return max((int(n.split("=", 1)[1]) for n in names), default=None)


def latest(spark: SparkSession, work_dir: str, keys: Sequence[str]) -> DataFrame:
    """The current version of every key in a job's keyed log: the newest committed snapshot
    (see ``compact``) plus the batches written after it."""
    log = _log(spark, work_dir)
    upto = _newest_snapshot(spark, work_dir)
    if upto is not None:
        snapshot = spark.read.parquet(f"{work_dir}/{SNAPSHOTS}/upto={upto}")
        log = log.where(F.col(BATCH) > F.lit(upto)).unionByName(
            snapshot.withColumn(BATCH, F.lit(upto)))
    values = [c for c in log.columns if c not in (*keys, BATCH)]
    return log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")).select(*keys, "_v.*")


def compact(spark: SparkSession, work_dir: str, keys: Sequence[str]) -> int | None:
    """Write the current version of every key as a snapshot covering all batches written so
    far, so that later reads start from it instead of the whole log; returns the last batch the
    snapshot covers.  Earlier batch folders are kept (readers skip them by partition pruning).
    Safe to run while the stream is running: batches after the snapshot are still read."""
    log = _log(spark, work_dir)
    upto = log.agg(F.max(BATCH)).first()[0]
    if upto is None or upto == _newest_snapshot(spark, work_dir):
        return upto
    # Exactly the batches up to ``upto``: a batch committed meanwhile is read again later.
    bounded = log.where(F.col(BATCH) <= F.lit(upto))
    values = [c for c in bounded.columns if c not in (*keys, BATCH)]
    previous = _newest_snapshot(spark, work_dir)
    if previous is not None:
        snapshot = spark.read.parquet(f"{work_dir}/{SNAPSHOTS}/upto={previous}")
        bounded = bounded.where(F.col(BATCH) > F.lit(previous)).unionByName(
            snapshot.withColumn(BATCH, F.lit(previous)))
    current = bounded.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")).select(*keys, "_v.*")
    current.write.mode("errorifexists").parquet(f"{work_dir}/{SNAPSHOTS}/upto={upto}")
    return upto


# --- payment summary ------------------------------------------------------------------------

def streaming_payment_summary(spark: SparkSession, source_dir: str, work_dir: str,
                              pattern: str | None = None,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Payment rows by type kept current as payments stream in; returns the current summary
    (rows, value and mean instalments per non-null type, rounded; largest value first)."""
    payments = read_stream(spark, source_dir, "order_payments", pattern, files_per_trigger)
    running = payments.where(F.col("payment_type").isNotNull()).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(cents("payment_value")).alias("value_cents"),
        F.sum("payment_installments").alias("installments"),
        F.count("payment_installments").alias("installment_rows"),
    )
    _run(running, work_dir, "update")
    current = latest(spark, work_dir, ["payment_type"])
    return current.select(
        "payment_type", "transactions",
        round_half_even(from_cents("value_cents"), 4).alias("value"),
        round_half_even(F.col("installments") / F.col("installment_rows"), 4)
        .alias("avg_installments"),
    ).orderBy(F.desc("value"), F.asc("payment_type"))


# --- review alerts --------------------------------------------------------------------------

def streaming_review_alerts(spark: SparkSession, source_dir: str, work_dir: str,
                            pattern: str | None = None, files_per_trigger: int | None = None,
                            low_max: int = 2) -> DataFrame:
    """Orders whose mean review score so far is at most ``low_max``.  Per-order sums live in
    the state store, so an order's reviews may arrive in any batches; an order whose mean rises
    above the bound drops out of the current result."""
    reviews = read_stream(spark, source_dir, "order_reviews", pattern, files_per_trigger)
    running = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("scored"),
        F.count("review_id").alias("review_count"),
    )
    _run(running, work_dir, "update")
    current = latest(spark, work_dir, ["order_id"])
    return current.where(F.col("scored") > 0).select(
        "order_id", (F.col("score_sum") / F.col("scored")).alias("review_score"), "review_count",
    ).where(F.col("review_score") <= F.lit(float(low_max)))


# --- daily delivery KPIs --------------------------------------------------------------------

def streaming_daily_delivery_kpis(spark: SparkSession, source_dir: str, work_dir: str,
                                  pattern: str | None = None,
                                  files_per_trigger: int | None = None) -> DataFrame:
    """Per delivery date of delivered orders: deliveries, late deliveries and mean delivery
    days.  No watermark drops anything: a row arriving long after its date updates that
    date's totals.  Elapsed time is summed as exact decimal seconds, so the mean does not
    depend on how rows were split into batches."""
    orders = read_stream(spark, source_dir, "market_orders", pattern, files_per_trigger)
    delivered = orders.where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())
    running = delivered.groupBy(
        F.to_date("order_delivered_customer_date").alias("delivery_date")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
        .alias("late_orders"),
        F.sum((F.col("order_delivered_customer_date") - F.col("order_purchase_timestamp"))
              .cast("decimal(20,6)")).alias("seconds"),
    )
    _run(running, work_dir, "update")
    current = latest(spark, work_dir, ["delivery_date"])
    return current.select(
        "delivery_date", "delivered_orders", "late_orders",
        (F.col("seconds").cast("double") / F.col("delivered_orders") / F.lit(SECONDS_PER_DAY))
        .alias("avg_delivery_days"),
    ).orderBy("delivery_date")


# --- exactly-once review landing ------------------------------------------------------------

def row_key(columns: Sequence[str]) -> Column:
    """A 256-bit digest of a whole row (null fields are left out of the JSON, so a null and a
    value never collide); deduplication state then holds 32 bytes per distinct row."""
    return F.sha2(F.to_json(F.struct(*columns), EXACT_TIMES), 256)


def streaming_review_dedup(spark: SparkSession, source_dir: str, work_dir: str,
                           pattern: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Land review rows once each: rows equal in every column are one row, across batches and
    restarts.  Returns the landed table."""
    reviews = read_stream(spark, source_dir, "order_reviews", pattern, files_per_trigger)
    columns = reviews.columns
    unique = reviews.withColumn("_row_key", row_key(columns)).dropDuplicates(["_row_key"])
    _run(unique, work_dir, "append")
    return _log(spark, work_dir).select(*columns)


# --- order mart -----------------------------------------------------------------------------

STREAMED_MART_COLUMNS = [
    "order_id", "order_status", "items_count", "item_revenue", "freight_revenue", "payment_value",
    "review_score", "review_count", "late_flag", "low_review_flag", "total_gmv",
]


def _events(orders: DataFrame, items: DataFrame, payments: DataFrame,
            reviews: DataFrame) -> DataFrame:
    """The four streams as one stream of per-order events with a shared schema."""
    null_ts = F.lit(None).cast("timestamp_ntz")
    null_long = F.lit(None).cast("long")

    def shape(df: DataFrame, kind: str, status=None, delivered=null_ts, estimate=null_ts,
              price=null_long, freight=null_long, paid=null_long, score=None, review_id=None):
        return df.select(
            "order_id", F.lit(kind).alias("kind"),
            (status if status is not None else F.lit(None).cast("string")).alias("order_status"),
            delivered.alias("delivered_at"), estimate.alias("estimate"),
            price.alias("price_cents"), freight.alias("freight_cents"), paid.alias("paid_cents"),
            (score if score is not None else F.lit(None).cast("int")).alias("score"),
            (review_id if review_id is not None else F.lit(None).cast("string")).alias("review_id"),
        )

    return (
        shape(orders, "order", status=F.col("order_status"),
              delivered=F.col("order_delivered_customer_date"),
              estimate=F.col("order_estimated_delivery_date"))
        .unionByName(shape(items, "item", price=cents("price"), freight=cents("freight_value")))
        .unionByName(shape(payments, "payment", paid=cents("payment_value")))
        .unionByName(shape(reviews, "review", score=F.col("review_score"),
                           review_id=F.col("review_id")))
    )


def streaming_order_mart(spark: SparkSession, source_dir: str, work_dir: str,
                         patterns: dict[str, str] | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Keep the order mart's order-level measures current while orders, items, payments and
    reviews stream in, in any order; returns one row per order that has arrived.

    Children may arrive before their order: every event folds into the order's running state,
    and the order appears once its own row has been seen.
    """
    patterns = patterns or {}

    def src(table):
        return read_stream(spark, source_dir, table, patterns.get(table), files_per_trigger)

    events = _events(src("market_orders"), src("order_items"), src("order_payments"),
                     src("order_reviews"))
    kind = F.col("kind")
    running = events.groupBy("order_id").agg(
        F.count_if(kind == "order").alias("order_rows"),
        F.max("order_status").alias("order_status"),
        F.max("delivered_at").alias("delivered_at"),
        F.max("estimate").alias("estimate"),
        F.count_if(kind == "item").alias("item_rows"),
        F.sum("price_cents").alias("price_cents"),
        F.sum("freight_cents").alias("freight_cents"),
        F.count_if(kind == "payment").alias("payment_rows"),
        F.sum("paid_cents").alias("paid_cents"),
        F.count_if(kind == "review").alias("review_rows"),
        F.sum("score").alias("score_sum"),
        F.count("score").alias("scored"),
        F.count("review_id").alias("review_ids"),
    )
    _run(running, work_dir, "update")
    current = latest(spark, work_dir, ["order_id"]).where(F.col("order_rows") > 0)
    has_items = F.col("item_rows") > 0
    review_score = F.when(F.col("scored") > 0, F.col("score_sum") / F.col("scored"))
    return current.select(
        "order_id", "order_status",
        F.when(has_items, F.col("item_rows")).alias("items_count"),
        F.when(has_items, from_cents(F.coalesce("price_cents", F.lit(0)))).alias("item_revenue"),
        F.when(has_items, from_cents(F.coalesce("freight_cents", F.lit(0)))).alias("freight_revenue"),
        F.when(F.col("payment_rows") > 0, from_cents(F.coalesce("paid_cents", F.lit(0))))
        .alias("payment_value"),
        review_score.alias("review_score"),
        F.when(F.col("review_rows") > 0, F.col("review_ids")).alias("review_count"),
        F.coalesce((F.col("order_status") == "delivered")
                   & (F.col("delivered_at") > F.col("estimate")), F.lit(False)).alias("late_flag"),
        F.coalesce(review_score <= 2, F.lit(False)).alias("low_review_flag"),
        from_cents(F.coalesce("price_cents", F.lit(0)) + F.coalesce("freight_cents", F.lit(0)))
        .alias("total_gmv"),
    )
