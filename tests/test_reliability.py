"""Streams over tables stored as folders, half-written output, exact times and faithful CSV files."""

from __future__ import annotations

import csv
import os
from datetime import datetime

from builders import item, order, review, tables
from deliverlens.plans import incremental
from deliverlens.sources.tables import SCHEMAS
from deliverlens.streaming import jobs


def test_a_stream_reads_a_table_of_several_part_files(spark, data_dir, scratch):
    payments = spark.read.parquet(f"{data_dir}/sf0.001/order_payments.parquet")
    payments.repartition(3).write.parquet(f"{scratch}/order_payments.parquet")
    whole = jobs.streaming_payment_summary(spark, f"{data_dir}/sf0.001", f"{scratch}/one").collect()
    parts = jobs.streaming_payment_summary(spark, scratch, f"{scratch}/many").collect()
    assert whole == parts and sum(r.transactions for r in parts) > 0


def test_an_attempt_without_a_success_marker_is_ignored(spark, data_dir, scratch):
    source, work = f"{data_dir}/sf0.001", f"{scratch}/work"
    before = jobs.streaming_payment_summary(spark, source, work).collect()
    # A made-up attempt that sorts first, as if its writer had died while moving files.
    partial = f"{work}/sink/batch=0/attempt=a0"
    jobs._log(spark, work).drop("batch").limit(1).write.parquet(partial)
    os.rename(f"{partial}/_SUCCESS", f"{scratch}/_SUCCESS")
    assert jobs.streaming_payment_summary(spark, source, work).collect() == before


def test_reviews_a_microsecond_apart_are_two_rows(spark, scratch):
    rows = [review("a") | {"review_creation_date": datetime(2022, 3, 6, 0, 0, 0, micro)}
            for micro in (1, 2, 2)]
    schema = SCHEMAS["order_reviews"]
    spark.createDataFrame([tuple(r[f] for f in schema.names) for r in rows], schema) \
        .write.parquet(f"{scratch}/order_reviews.parquet")
    assert jobs.streaming_review_dedup(spark, scratch, f"{scratch}/work").count() == 2


def test_a_merge_sees_a_change_of_a_microsecond(spark, scratch):
    def source(delivered):
        return tables(spark, market_orders=[order("a", delivered=delivered)], order_items=[item("a")])

    stored = incremental.build_stored_mart(spark, source("2022-03-10 00:00:00"), f"{scratch}/first")
    moved = source("2022-03-10 00:00:00.000001")
    assert not stored.first()["late_flag"]
    assert incremental.merge_into(spark, f"{scratch}/first", moved).first()["late_flag"]


def test_a_merge_writes_only_buckets_with_changed_orders(spark, scratch):
    def source(reviewed, names="abcdefghij"):
        return tables(spark, market_orders=[order(name) for name in names], order_items=[item(name) for name in names],
                      order_reviews=[review(reviewed)])

    def files():
        return set(incremental.read_stored_mart(spark, path).inputFiles())

    path = f"{scratch}/mart"
    incremental.build_stored_mart(spark, source("none"), path, buckets=5)
    before = files()
    assert len(before) > 2
    merged = incremental.merge_into(spark, path, source("c"))
    assert {r.order_id for r in merged.where("review_score is not null").collect()} == {"c"} and merged.count() == 10
    after = files()
    assert len(before - after) == len(after - before) == 1
    assert incremental.merge_into(spark, path, source("c")).count() == 10 and files() == after
    # A made-up write that died before its snapshot was complete changes nothing.
    os.makedirs(f"{path}/snapshots/9-cut-off")
    assert incremental.merge_into(spark, path, source("c", "k")).count() == 11
