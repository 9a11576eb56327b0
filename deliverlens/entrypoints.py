"""One function per published query, each taking ``(spark, source_dir)``.

``source_dir`` holds the eight source tables as ``<name>.parquet``.  Each function reads them,
builds what the query needs and returns a lazy DataFrame; jobs that also write tables write
below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverlens import job
from deliverlens.modeling import evaluation, features, forecast, models, split
from deliverlens.operators import (
    approximate,
    enrich,
    order_fields,
    quality,
    review_terms,
    rollups,
    sampling,
)
from deliverlens.plans import (
    analysis,
    drivers,
    history,
    marts,
    promises,
    questions,
    reconciliation,
    reports,
)
from deliverlens.session import fresh_dir, shared_root, store
from deliverlens.sources.sinks import committed_writes, file_versions
from deliverlens.streaming import jobs as streams
from deliverlens.sources.tables import TABLE_NAMES, SourceTables, read_tables, table_path


def _tables(spark: SparkSession, source_dir: str) -> SourceTables:
    return read_tables(spark, source_dir)


def _mart(tables: SourceTables) -> DataFrame:
    return marts.order_mart(tables)


def _facts(tables: SourceTables, extra: tuple[str, ...] = ()) -> DataFrame:
    return marts.item_order_facts(marts.items_enriched(tables), marts.order_outcomes(tables), extra)


# --- item, payment and review rollups -------------------------------------------------------

def group_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.group_mode(_tables(spark, source_dir).order_payments)


def item_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.item_rollup(marts.items_enriched(_tables(spark, source_dir)))


def payment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.payment_rollup(_tables(spark, source_dir).order_payments)


def payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.payment_mix(_tables(spark, source_dir).order_payments)


def review_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.review_rollup(_tables(spark, source_dir).order_reviews)


# --- dimension lookups ----------------------------------------------------------------------

def category_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return enrich.category_translation(t.products, t.category_translation)


def enriched_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item lines with their product's English category and their seller's region."""
    return marts.items_enriched(_tables(spark, source_dir))


def item_order_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item lines with their order's delivery, lateness, route and review outcome."""
    return _facts(_tables(spark, source_dir))


# --- per-order fields -----------------------------------------------------------------------

def order_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_fields.order_durations(_tables(spark, source_dir).market_orders)


def order_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return order_fields.order_flags(t.market_orders, rollups.review_rollup(t.order_reviews))


def route_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.route_flags(_tables(spark, source_dir))


def order_gmv(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.order_gmv(_tables(spark, source_dir))


def purchase_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order, the 'YYYY-MM' month of purchase used as the monthly report key."""
    return order_fields.purchase_month(_tables(spark, source_dir).market_orders)


def order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_fields.order_dates(_tables(spark, source_dir).market_orders)


def delivery_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: late, slow but on time, or fast/expected."""
    return order_fields.delivery_segment(_tables(spark, source_dir).market_orders)


def delivered_reviewed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return order_fields.delivered_reviewed_orders(t.market_orders, t.order_reviews)


# --- marts ----------------------------------------------------------------------------------

def order_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full order-grain mart behind the reports and the models."""
    return _mart(_tables(spark, source_dir))


def order_metrics_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.order_metrics_mart(_tables(spark, source_dir))


def order_experience_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.order_experience_mart(_tables(spark, source_dir))


def hypothesis_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.hypothesis_mart(_mart(_tables(spark, source_dir)))


def mart_views(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_views(spark, _tables(spark, source_dir))


# --- reports --------------------------------------------------------------------------------

def executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return reports.executive_summary(t, _mart(t))


def monthly_orders_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_orders_revenue(_mart(_tables(spark, source_dir)))


def payment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.payment_summary(_tables(spark, source_dir).order_payments)


def route_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.route_summary(_facts(_tables(spark, source_dir)))


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_categories(_facts(_tables(spark, source_dir)))


def data_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return reports.data_quality_summary(t, _mart(t))


# --- questions ------------------------------------------------------------------------------

def delivery_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.delivery_by_state(marts.order_metrics_mart(_tables(spark, source_dir)))


def review_risk_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.review_risk_profile(marts.order_metrics_mart(_tables(spark, source_dir)))


def _hypothesis(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.hypothesis_mart(_mart(_tables(spark, source_dir)))


def late_vs_review(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.late_vs_review(_hypothesis(spark, source_dir))


def route_friction(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.route_friction(_hypothesis(spark, source_dir))


def category_pain(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.category_pain(_hypothesis(spark, source_dir))


def seller_complexity(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.seller_complexity(_hypothesis(spark, source_dir))


# --- further analyses -----------------------------------------------------------------------

def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return analysis.seller_scorecard(_facts(t), t.sellers)


def category_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.category_monthly_trend(_facts(_tables(spark, source_dir), ("purchase_month",)))


def state_route_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.state_route_matrix(_facts(_tables(spark, source_dir), ("customer_state",)))


def repeat_customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return analysis.repeat_customer_summary(t.market_orders, t.customers)


def delivery_days_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return analysis.delivery_days_by_state(t.market_orders, t.customers)


def promise_accuracy_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.promise_accuracy_by_month(_tables(spark, source_dir).market_orders)


def repurchase_after_low_review(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return analysis.repurchase_after_low_review(_mart(t), t.market_orders, t.customers)


# --- promises, history and drivers ----------------------------------------------------------

def broken_promises_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return promises.broken_promises_by_week(t.market_orders, t.customers)


def delivery_promise_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    return promises.delivery_promise_by_route(_tables(spark, source_dir))


def carrier_handoff_by_seller_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return promises.carrier_handoff_by_seller_region(_tables(spark, source_dir))


def seller_history_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return history.seller_history_at_purchase(t.market_orders, t.order_items, t.order_reviews)


def monthly_figures_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return history.monthly_figures_as_known(t.market_orders, t.order_reviews)


def low_review_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return drivers.low_review_drivers(_hypothesis(spark, source_dir))


def delay_rate_change_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return drivers.delay_rate_change_by_month(_tables(spark, source_dir))


def dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline measures for every combination of month, region and category, stored for a dashboard."""
    mart = store(_mart(_tables(spark, source_dir)), fresh_dir(spark, "dashboard_mart"))
    return store(drivers.dashboard_cube(mart), fresh_dir(spark, "dashboard_cube"))


def review_after_redelivery(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return drivers.review_after_redelivery(t.market_orders, rollups.review_rollup(t.order_reviews))


def review_complaint_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_terms.review_complaint_terms(_tables(spark, source_dir).order_reviews)


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return reconciliation.payment_reconciliation(t.order_items, t.order_payments)


# --- low-review models ----------------------------------------------------------------------

def _frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.model_frame(_mart(_tables(spark, source_dir)))


def _stored_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model frame written once to the shared folder, for jobs that pass over it often."""
    return store(_frame(spark, source_dir), fresh_dir(spark, "model_frame"))


def model_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered, reviewed orders with fourteen complete features and a 0/1 low-review label."""
    return _frame(spark, source_dir)


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each model-frame order with its exact, repeatable 80/20 train/test assignment."""
    return split.stratified_split(_frame(spark, source_dir)).select("order_id", "label", "split")


def standard_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and population deviation of the ten numeric features over the model frame."""
    return features.scaling_stats(_frame(spark, source_dir))


def one_hot_rare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Level counts of the four text features and the column each level encodes to."""
    return features.level_counts(_frame(spark, source_dir))


def balanced_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class weights that balance low and other reviews over the training rows."""
    parts = split.stratified_split(_frame(spark, source_dir))
    return features.balanced_weights(parts.where(F.col("split") == "train"))


def logistic_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic regression fitted on the model frame."""
    return models.logistic_coefficients(
        spark, models.fit_logistic(_stored_frame(spark, source_dir)))


def _holdouts(spark: SparkSession, source_dir: str) -> str:
    """Folder for the models trained on exactly the present files of ``source_dir``."""
    files = [line for name in TABLE_NAMES for line in file_versions(spark, table_path(source_dir, name))]
    return f"{shared_root(spark)}/deliverlens/holdouts/{hashlib.sha256(repr(files).encode()).hexdigest()}"


def _train_holdout(spark: SparkSession, source_dir: str, holdout_dir: str | None = None) -> models.Holdout:
    folder = holdout_dir or f"{_holdouts(spark, source_dir)}/{uuid.uuid4().hex}"
    return models.score_holdout(_stored_frame(spark, source_dir), folder=folder)


def _trained_holdout(spark: SparkSession, source_dir: str, holdout_dir: str | None) -> models.Holdout:
    """The models in ``holdout_dir``, or those that an earlier query trained on the same files; trained only if there
    are none."""
    if holdout_dir:
        return models.load_holdout(spark, holdout_dir)
    # The scores are stored last, so a folder that has them is complete.
    folder = _holdouts(spark, source_dir)
    complete = sorted(name for name, _ in committed_writes(spark, folder, "*/scores"))
    return models.load_holdout(spark, f"{folder}/{complete[0]}") if complete else _train_holdout(spark, source_dir)


def score_holdout(spark: SparkSession, source_dir: str, holdout_dir: str | None = None) -> DataFrame:
    """Both models fitted on the training rows; every test row's class and probability per model.

    The models, split and scores are stored for the functions below, in ``holdout_dir`` if given.
    """
    return _train_holdout(spark, source_dir, holdout_dir).scores


def forest_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class-balanced random forest trained on the training rows, scoring the test rows."""
    holdout_split = models.stored_split(_frame(spark, source_dir))
    train = holdout_split.where(F.col("split") == "train").drop("split")
    test = holdout_split.where(F.col("split") == "test").drop("split")
    return models.fit_forest(train).score(test)


def permutation_importance(spark: SparkSession, source_dir: str,
                           holdout_dir: str | None = None) -> DataFrame:
    """Accuracy lost when each raw feature is shuffled, for the model with the best ROC area.

    Uses the models and test rows that ``score_holdout`` stored, in ``holdout_dir`` or for the same source files.
    """
    return evaluation.importance_of_best(_trained_holdout(spark, source_dir, holdout_dir))


def low_review_risk_scoring(spark: SparkSession, source_dir: str,
                            holdout_dir: str | None = None) -> DataFrame:
    """Every model-frame order scored by the forest and ranked by low-review risk (stored).

    Uses the forest that ``score_holdout`` stored, in ``holdout_dir`` or for the same source files.
    """
    holdout = _trained_holdout(spark, source_dir, holdout_dir)
    # Models for the same source files come with the whole model frame of these files, stored as their split.
    frame = _frame(spark, source_dir) if holdout_dir else holdout.split.drop("split")
    return store(models.risk_scores(frame, holdout.models[models.FOREST]), fresh_dir(spark, "low_review_risk_scores"))


def open_order_review_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open orders ranked by low-review risk by a saved forest that knows nothing of deliveries, beside the latest
    delivered orders, which it never saw (stored)."""
    folder = fresh_dir(spark, "open_order_review_risk")
    mart = store(_mart(_tables(spark, source_dir)), f"{folder}/mart")
    test = forecast.train_early_model(mart, folder)
    return store(forecast.rank_open_orders(mart, folder, test), f"{folder}/ranked")


def low_review_model_backtest(spark: SparkSession, source_dir: str, cutoff: str = "2023-01-01") -> DataFrame:
    """Both models trained on orders before ``cutoff`` and judged on every later month."""
    return forecast.backtest(_mart(_tables(spark, source_dir)), cutoff)


# --- data quality ---------------------------------------------------------------------------

def duplicate_rows_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_rows_audit(_tables(spark, source_dir))


def dedupe_raw_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeats removed from every table (copies kept aside), with row counts."""
    out = fresh_dir(spark, "dedupe_raw_tables")
    counts = quality.dedupe_raw_tables(spark, _tables(spark, source_dir), out)
    return store(counts, f"{out}/summary")


def referential_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.referential_integrity_audit(_tables(spark, source_dir))


def orphan_items_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item lines whose order, product or seller is missing, split from the clean lines."""
    return quality.orphan_items_quarantine(
        spark, _tables(spark, source_dir), fresh_dir(spark, "orphan_items_quarantine"))


def order_timeline_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.order_timeline_audit(_tables(spark, source_dir).market_orders)


# --- sampling -------------------------------------------------------------------------------

def earliest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return sampling.earliest_orders(_tables(spark, source_dir).market_orders)


def referential_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight tables cut to the earliest orders and what they reference, stored, with counts."""
    sample = sampling.referential_sample(_tables(spark, source_dir))
    stored = sampling.write_tables(spark, sample, fresh_dir(spark, "referential_sample"))
    return sampling.table_counts(stored)


# --- approximate answers --------------------------------------------------------------------

def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return approximate.approx_distinct_customers_by_month(t.market_orders, t.customers)


def approx_delivery_quantiles_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return approximate.approx_delivery_quantiles_by_state(t.market_orders, t.customers)


def approx_top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_top_sellers(_tables(spark, source_dir).order_items)


def approx_median_delivery_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_median_delivery_days(_tables(spark, source_dir).market_orders)


# --- the batch job and its pieces -----------------------------------------------------------

def raw_table_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed copies of the eight source tables, stored, with their row counts."""
    stored = sampling.write_tables(spark, _tables(spark, source_dir),
                                   fresh_dir(spark, "raw_table_ingest"))
    return sampling.table_counts(stored)


def run_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run manifest (input, sample size, test rows, models, report files), written as JSON."""
    return job.run_manifest(spark, _tables(spark, source_dir), source_dir,
                            fresh_dir(spark, "run_manifest"))


def full_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole batch job over all orders; returns the manifest row."""
    return job.run_job(spark, source_dir, fresh_dir(spark, "full_run"))


def sampled_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole batch job over the 2,500 earliest orders and what they reference."""
    return job.run_job(spark, source_dir, fresh_dir(spark, "sampled_run"),
                       sample_orders=sampling.SAMPLE_ORDERS)


def report_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the job and lists each written report file with its data-row count."""
    output = fresh_dir(spark, "report_csv_export")
    job.run_job(spark, source_dir, output)
    return job.exported_row_counts(spark, output)


# --- streaming ------------------------------------------------------------------------------

def streaming_payment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.streaming_payment_summary(
        spark, source_dir, fresh_dir(spark, "streaming_payment_summary"))


def streaming_review_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.streaming_review_alerts(
        spark, source_dir, fresh_dir(spark, "streaming_review_alerts"))


def streaming_daily_delivery_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.streaming_daily_delivery_kpis(
        spark, source_dir, fresh_dir(spark, "streaming_daily_delivery_kpis"))


def streaming_review_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.streaming_review_dedup(
        spark, source_dir, fresh_dir(spark, "streaming_review_dedup"))


def streaming_order_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.streaming_order_mart(
        spark, source_dir, fresh_dir(spark, "streaming_order_mart"))


# --- catalogue and service follow-ups -------------------------------------------------------

def review_answer_time_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.review_answer_time_by_month(_tables(spark, source_dir).order_reviews)


def untranslated_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return analysis.untranslated_categories(t.products, t.category_translation, t.order_items)


def seller_monthly_late_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.seller_monthly_late_share(
        _facts(_tables(spark, source_dir), ("purchase_month",)))


def category_review_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.category_review_gap(_facts(_tables(spark, source_dir)))


def freight_share_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    return analysis.freight_share_by_route(_facts(_tables(spark, source_dir), ("customer_state",)))
