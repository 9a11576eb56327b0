"""Audits, the referential sample, the approximate answers and the batch job."""

from __future__ import annotations

import csv
import json
import math
import os

import numpy as np
from pyspark.sql import functions as F

from deliverlens import entrypoints, job
from deliverlens.operators import approximate, quality
from deliverlens.sources.tables import read_tables


def test_dedupe_is_idempotent(spark, data_dir, scratch):
    tables = read_tables(spark, f"{data_dir}/odd")
    first = {r.table_name: r for r in quality.dedupe_raw_tables(spark, tables, f"{scratch}/a").collect()}
    assert first["order_items"].rows_removed > 0
    deduped = tables.map(lambda name, df: spark.read.parquet(f"{scratch}/a/deduplicated/{name}"))
    second = quality.dedupe_raw_tables(spark, deduped, f"{scratch}/b").collect()
    assert all(r.rows_removed == 0 for r in second)
    removed = spark.read.parquet(f"{scratch}/a/removed/order_items").agg(
        F.sum("removed_copies")).first()[0]
    assert removed == first["order_items"].rows_removed


def test_quarantine_plus_clean_is_everything(spark, data_dir, scratch):
    tables = read_tables(spark, f"{data_dir}/odd")
    bad = quality.orphan_items_quarantine(spark, tables, scratch).count()
    clean = spark.read.parquet(f"{scratch}/clean_items").count()
    assert bad > 0 and bad + clean == tables.order_items.count()


def test_approximate_answers_stay_in_bounds(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.01")
    approx = {r.purchase_month: r for r in
              approximate.approx_distinct_customers_by_month(t.market_orders, t.customers).collect()}
    exact = (t.market_orders.join(t.customers, "customer_id")
             .groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("m"))
             .agg(F.count_distinct("customer_unique_id").alias("n")).collect())
    for row in exact:
        got = approx[row.m].approx_customers
        assert abs(got - row.n) <= 0.05 * row.n and got <= approx[row.m].orders

    days = [r.d for r in t.market_orders.where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    ).select(((F.col("order_delivered_customer_date") - F.col("order_purchase_timestamp"))
              .cast("decimal(20,6)").cast("double") / 86400).alias("d")).collect()]
    med = approximate.approx_median_delivery_days(t.market_orders).first()
    ordered = np.sort(days)
    m = len(ordered)
    ranks = np.where(np.isclose(ordered, med.approx_median_delivery_days, rtol=0, atol=1e-12))[0]
    assert med.delivered_orders == m and ranks.size > 0
    assert np.min(np.abs(ranks - 0.5 * (m - 1))) <= 0.005 * m

    n_items = t.order_items.count()
    top = approximate.approx_top_sellers(t.order_items).collect()
    exact_counts = {r.seller_id: r["count"] for r in t.order_items.groupBy("seller_id").count().collect()}
    twentieth = sorted(exact_counts.values(), reverse=True)[19]
    for row in top:
        assert abs(row.approx_items - exact_counts[row.seller_id]) <= 0.001 * n_items
    listed = {r.seller_id for r in top}
    assert all(s in listed for s, c in exact_counts.items() if c > twentieth + 0.002 * n_items)


def test_sampled_run_writes_every_artifact(spark, data_dir, scratch):
    out = os.path.join(scratch, "out")
    manifest = job.run_job(spark, f"{data_dir}/sf0.01", out, sample_orders=2500).first()
    assert manifest.sample_orders == 2500 and manifest.models == ["Logistic Regression",
                                                                  "Random Forest"]
    files = sorted(os.listdir(out))
    assert sorted(f for f in files if not f.startswith(".")) == sorted(
        job.DASHBOARD_EXPORTS + [job.MANIFEST])
    with open(os.path.join(out, "executive_summary.csv"), encoding="utf-8") as fh:
        rows = list(csv.DictReader(fh))
    assert len(rows) == 1 and rows[0]["orders"] == "2500"
    with open(os.path.join(out, "model_metrics.csv"), encoding="utf-8") as fh:
        assert [r["model"] for r in csv.DictReader(fh)] == ["Logistic Regression", "Random Forest"]
    for name, columns in [
        ("data_quality_summary.csv", {"missing_review_share", "undelivered_share"}),
        ("calibration_by_model.csv", {"model", "bin", "mean_predicted_probability", "observed_rate"}),
        ("confusion_matrix_summary.csv", {"true_negative", "false_positive", "false_negative",
                                          "true_positive"}),
        ("threshold_metrics.csv", {"threshold", "precision", "recall", "f1",
                                   "positive_predictions"}),
    ]:
        with open(os.path.join(out, name), encoding="utf-8") as fh:
            assert columns <= set(next(csv.reader(fh)))
    with open(os.path.join(out, job.MANIFEST), encoding="utf-8") as fh:
        meta = json.loads(fh.read())
    frame_rows = entrypoints.model_frame(spark, f"{data_dir}/sf0.01").count()
    assert meta["test_rows"] < math.ceil(0.2 * frame_rows)
    for row in job.exported_row_counts(spark, out).collect():
        if row.file_name in ("executive_summary.csv", "data_quality_summary.csv"):
            assert row.rows == 1
        if row.file_name in ("threshold_metrics.csv",):
            assert row.rows == 10
        if row.file_name == "feature_importance.csv":
            assert row.rows == 14


def test_run_manifest_is_one_json_object(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.01"
    row = job.run_manifest(spark, read_tables(spark, source), source, scratch).first()
    with open(os.path.join(scratch, job.MANIFEST), encoding="utf-8") as fh:
        text = fh.read()
    meta = json.loads(text)
    assert text.count("\n") <= 1 and "sample_orders" in meta and meta["sample_orders"] is None
    frame_rows = entrypoints.model_frame(spark, source).count()
    assert meta["test_rows"] == row.test_rows == math.ceil(0.2 * frame_rows)
    assert meta["models"] == ["Logistic Regression", "Random Forest"]
    assert meta["dashboard_exports"] == job.DASHBOARD_EXPORTS


def test_approximate_quantiles_by_state_are_actual_values_near_the_rank(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/odd")
    got = approximate.approx_delivery_quantiles_by_state(t.market_orders, t.customers).collect()
    rows = (t.market_orders.where((F.col("order_status") == "delivered")
                                  & F.col("order_delivered_customer_date").isNotNull())
            .join(t.customers.select("customer_id", "customer_state"), "customer_id", "left")
            .select("customer_state",
                    ((F.col("order_delivered_customer_date") - F.col("order_purchase_timestamp"))
                     .cast("decimal(20,6)").cast("double") / 86400).alias("d")).collect())
    by_state = {}
    for r in rows:
        by_state.setdefault(r.customer_state, []).append(r.d)
    assert {r.customer_state for r in got} == set(by_state)
    for r in got:
        values = np.sort(by_state[r.customer_state])
        m = len(values)
        assert r.orders == m and r.p50_delivery_days <= r.p90_delivery_days
        for q, v in ((0.5, r.p50_delivery_days), (0.9, r.p90_delivery_days)):
            ranks = np.where(np.isclose(values, v, rtol=0, atol=1e-12))[0]
            assert ranks.size > 0
            assert np.min(np.abs(ranks - q * (m - 1))) <= max(1.0, 0.01 * m)
