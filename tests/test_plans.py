"""Physical plans: no Python in the report paths, filters pushed into the scan, and results
that do not depend on how the data is partitioned."""

from __future__ import annotations

import contextlib
import io

import pytest

from compare import mismatches
from deliverlens import entrypoints

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", [
    "order_mart", "executive_summary", "monthly_orders_revenue", "top_categories",
    "delivery_by_state", "seller_scorecard", "delivery_days_by_state", "stratified_split",
])
def test_report_plans_stay_in_the_jvm(spark, data_dir, name):
    text = plan_text(getattr(entrypoints, name)(spark, f"{data_dir}/sf0.01"))
    assert not [node for node in PYTHON_NODES if node in text]


@pytest.mark.parametrize("name, pushed", [
    ("monthly_orders_revenue", "EqualNullSafe(order_status,delivered)"),
    ("promise_accuracy_by_month", "EqualTo(order_status,delivered)"),
    ("late_vs_review", "EqualNullSafe(order_status,delivered)"),
])
def test_status_filter_reaches_the_scan(spark, data_dir, name, pushed):
    text = plan_text(getattr(entrypoints, name)(spark, f"{data_dir}/sf0.01"))
    assert pushed in text


def test_scans_read_only_used_columns(spark, data_dir):
    text = plan_text(entrypoints.payment_summary(spark, f"{data_dir}/sf0.01"))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("payment_sequential" not in s for s in schemas)


@pytest.mark.parametrize("name", ["order_mart", "top_categories", "delivery_days_by_state",
                                  "stratified_split", "seller_scorecard"])
def test_results_do_not_depend_on_partitioning(spark, data_dir, name):
    source = f"{data_dir}/odd"
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append([tuple(r) for r in getattr(entrypoints, name)(spark, source).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    problems = mismatches(results[0], results[1])
    assert not problems, "\n".join(problems)


def test_summary_has_no_cross_join(spark, data_dir):
    text = plan_text(entrypoints.executive_summary(spark, f"{data_dir}/sf0.01"))
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text
