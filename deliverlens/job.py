"""The batch job: load the sources, optionally sample, build the mart once, publish the six
reports, train and evaluate the two low-review models, and write eleven report files plus a
run manifest.

Intermediate results that several steps reuse -- the sampled tables, the mart, the enriched
item lines, the train/test split and the model scores -- are written once to a work folder
below the shared checkpoint folder and read back, which both avoids recomputation and cuts the
lineage, so a lost executor only recomputes from the last stored table.

Command line::

    python -m deliverlens.job RAW_DIR OUTPUT_DIR [--sample-orders N] [--format csv] [--file TABLE=NAME ...]
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverlens.modeling import evaluation, features, split
from deliverlens.modeling.models import LOGISTIC, MODEL_NAMES, ForestSettings, score_holdout
from deliverlens.operators.sampling import referential_sample, write_tables
from deliverlens.plans import marts, reports
from deliverlens.session import fresh_dir, store
from deliverlens.sources.sinks import write_csv_report, write_json_object
from deliverlens.sources.tables import SourceTables, profile_columns, read_tables

# The report files of a run, in manifest order.
DASHBOARD_EXPORTS = [
    "executive_summary.csv",
    "monthly_orders_revenue.csv",
    "payment_summary.csv",
    "same_state_vs_cross_state_delivery.csv",
    "top_categories_summary.csv",
    "model_metrics.csv",
    "feature_importance.csv",
    "data_quality_summary.csv",
    "calibration_by_model.csv",
    "confusion_matrix_summary.csv",
    "threshold_metrics.csv",
]
MANIFEST = "model_run_metadata.json"
# Reports that are planned and written at a time, beside the training.
REPORTS_AT_ONCE = 4


def manifest_row(spark: SparkSession, raw_dir: str, sample_orders: int | None,
                 test_rows: DataFrame) -> DataFrame:
    """One row: input location, sample size, test-row count (from the one-value ``test_rows``
    frame), model names and the exported file names."""
    return test_rows.select(
        F.lit(raw_dir).alias("raw_dir"),
        F.lit(sample_orders).cast("bigint").alias("sample_orders"),
        F.col("test_rows").cast("bigint").alias("test_rows"),
        F.array(*[F.lit(m) for m in MODEL_NAMES]).alias("models"),
        F.array(*[F.lit(f) for f in DASHBOARD_EXPORTS]).alias("dashboard_exports"),
    )


def run_manifest(spark: SparkSession, tables: SourceTables, raw_dir: str, output_dir: str,
                 sample_orders: int | None = None) -> DataFrame:
    """Write ``model_run_metadata.json`` for the given tables without training: the test-row
    count follows from the split rule (ceil of a fifth of the model frame)."""
    frame = features.model_frame(marts.order_mart(tables))
    test_rows = split.test_quota(frame).agg(F.sum("test_rows").alias("test_rows"))
    row = manifest_row(spark, raw_dir, sample_orders, test_rows)
    write_json_object(spark, row, output_dir, MANIFEST)
    return row


def run_job(spark: SparkSession, raw_dir: str, output_dir: str, sample_orders: int | None = None,
            forest: ForestSettings = ForestSettings(), work_dir: str | None = None,
            fmt: str = "parquet", files: dict[str, str] | None = None) -> DataFrame:
    """Run the whole job and return the manifest row.

    ``fmt`` is the format of the source tables, parquet or csv; ``files`` names those that are not called after
    their table.  A CSV source is stored as typed tables in ``<work_dir>/typed`` first.  A missing source table fails before
    anything is written.  With ``sample_orders`` the job runs on the earliest orders and everything
    they reference, sampled before any mart is built.  The fitted models stay in
    ``<work_dir>/holdout``, from where ``load_holdout`` reads them.
    """
    if sample_orders is not None and sample_orders < 1:
        raise ValueError(f"sample size must be at least 1, got {sample_orders}")
    work = work_dir or fresh_dir(spark, "job")
    tables = read_tables(spark, raw_dir, fmt, files=files)
    if fmt == "csv" and sample_orders is None:
        # Text is parsed once; everything below reads the typed copy.
        tables = write_tables(spark, tables, f"{work}/typed")
    if sample_orders is not None:
        tables = write_tables(spark, referential_sample(tables, sample_orders), f"{work}/sample")

    enriched = store(marts.items_enriched(tables), f"{work}/enriched_items")
    mart = store(marts.order_mart(tables, enriched), f"{work}/order_mart")
    facts = marts.item_order_facts(enriched, mart)

    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        def publish(reports_of: dict[str, Callable[[], DataFrame]]) -> list[Future]:
            """Start to write each report; its job keeps the caller's settings, such as the pool it is scheduled in."""
            return [pool.submit(inheritable_thread_target(spark)(
                lambda name=name, build=build: write_csv_report(spark, build(), output_dir, name)))
                for name, build in reports_of.items()]

        # The reports are many small jobs that leave most of a cluster idle, so the models train meanwhile.
        written = publish({
            "executive_summary.csv": lambda: reports.executive_summary(tables, mart),
            "monthly_orders_revenue.csv": lambda: reports.monthly_orders_revenue(mart),
            "payment_summary.csv": lambda: reports.payment_summary(tables.order_payments),
            "same_state_vs_cross_state_delivery.csv": lambda: reports.route_summary(facts),
            "top_categories_summary.csv": lambda: reports.top_categories(facts),
            "data_quality_summary.csv": lambda: reports.data_quality_summary(tables, mart),
        })
        frame = store(features.model_frame(mart), f"{work}/model_frame")
        holdout = score_holdout(frame, forest, folder=f"{work}/holdout")
        scores = holdout.scores
        # What takes longest starts first, and the other reports are written meanwhile.
        importance = evaluation.importance_of_best(holdout)
        written += publish({
            "model_metrics.csv": lambda: evaluation.model_metrics(scores),
            "calibration_by_model.csv": lambda: evaluation.calibration_bins(scores),
            "confusion_matrix_summary.csv": lambda: evaluation.confusion_summary(scores),
            "threshold_metrics.csv": lambda: evaluation.threshold_sweep(scores),
        })
        write_csv_report(spark, importance, output_dir, "feature_importance.csv")
        for report in written:
            report.result()

    test_rows = scores.where(F.col("model") == LOGISTIC).agg(
        F.count(F.lit(1)).alias("test_rows"))
    row = store(manifest_row(spark, raw_dir, sample_orders, test_rows), f"{work}/manifest")
    write_json_object(spark, row, output_dir, MANIFEST)
    return row


def run_job_from_csv(spark: SparkSession, csv_dir: str, output_dir: str, forest: ForestSettings = ForestSettings(),
                     files: dict[str, str] | None = None) -> DataFrame:
    """Run the whole job on a folder of CSV files and return an account of every column that was loaded."""
    work = fresh_dir(spark, "job")
    run_job(spark, csv_dir, output_dir, forest=forest, work_dir=work, fmt="csv", files=files)
    return profile_columns(read_tables(spark, f"{work}/typed"))


def exported_row_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Data rows (header excluded) of each exported report file."""
    parts = [
        spark.read.option("header", True).csv(f"{output_dir.rstrip('/')}/{name}")
        .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("file_name"), "rows")
        for name in DASHBOARD_EXPORTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("raw_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--sample-orders", type=int, default=None)
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--file", action="append", default=[], metavar="TABLE=NAME",
                        help="file of a table that is not called after it; may be repeated")
    args = parser.parse_args(argv)
    files = dict(pair.split("=", 1) for pair in args.file)
    spark = SparkSession.builder.getOrCreate()
    run_job(spark, args.raw_dir, args.output_dir, args.sample_orders, fmt=args.format,
            files=files).show(truncate=False)


if __name__ == "__main__":
    main()

