"""Model frame, split, preprocessing, models and evaluators."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from deliverlens import entrypoints
from deliverlens.modeling import features
from deliverlens.session import fresh_dir


@pytest.fixture(scope="module")
def frame(spark, data_dir):
    return entrypoints.model_frame(spark, f"{data_dir}/sf0.01").cache()


def test_preprocessor_pools_rare_levels_and_zeroes_unseen_ones(spark, frame):
    pre = features.fit_preprocessor(frame)
    levels = {(r.feature, r.level): r for r in features.level_counts(frame).collect()}
    for (feature, level), row in levels.items():
        if row.rows >= 20:
            assert level in pre.columns[feature]
        else:
            assert level in pre.rare[feature] and "infrequent" in pre.columns[feature]
    sample = frame.limit(1).withColumn("primary_category", F.lit("never_seen_level"))
    vec = pre.transform(sample).select(vector_to_array("features").alias("x")).first().x
    start = len(features.NUMERIC_FEATURES) + sum(
        len(pre.columns[f]) for f in ("customer_state", "seller_state", "same_state"))
    assert sum(vec[start:start + len(pre.columns["primary_category"])]) == 0.0


def test_scaling_uses_population_deviation(frame):
    stats = {r.feature: r for r in features.scaling_stats(frame).collect()}
    values = np.array([r.delay_days for r in frame.select("delay_days").collect()])
    assert stats["delay_days"].mean == pytest.approx(values.mean())
    assert stats["delay_days"].scale == pytest.approx(values.std(ddof=0))


def _scores(spark, rows):
    return spark.createDataFrame(
        [(m, f"o{i}", lab, p, int(p > 0.5)) for i, (m, lab, p) in enumerate(rows)],
        "model string, order_id string, label int, probability double, prediction int")


def test_risk_scoring_builds_the_model_frame_once(spark, data_dir, monkeypatch):
    source, built = f"{data_dir}/sf0.001", []
    build = entrypoints._frame

    def count(*args):
        built.append(args)
        return build(*args)

    monkeypatch.setattr(entrypoints, "_frame", count)
    monkeypatch.setattr(entrypoints, "_holdouts", lambda spark, source_dir: fresh_dir(spark, "holdouts"))
    ranked = entrypoints.low_review_risk_scoring(spark, source)
    assert len(built) == 1
    wanted = {row["order_id"] for row in build(spark, source).select("order_id").collect()}
    assert {row["order_id"] for row in ranked.collect()} == wanted and ranked.count() == len(wanted)
