"""Exact order statistics against brute-force answers, with a hot group and a null group."""

from __future__ import annotations

import random

import numpy as np
import pytest

from deliverlens.functions.ranking import (
    exact_percentiles,
    exact_roc_auc,
    row_ranks,
)


def _values(seed: int = 7):
    rng = random.Random(seed)
    rows = []
    for i in range(3000):
        # One group holds about a third of all rows; ties and a null group are included.
        group = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{i % 5}")
        value = round(rng.uniform(-5, 40), 2) if i % 11 else 7.0
        rows.append((group, value, f"id{i:05d}", rng.randint(0, 1)))
    return rows


def test_percentiles_match_numpy_linear(spark):
    rows = _values()
    df = spark.createDataFrame(rows, "g string, v double, id string, label int")
    got = {(r.g, r.prob): r.v for r in exact_percentiles(df, ["g"], "v", [0.0, 0.2, 0.5, 0.9, 1.0],
                                                        0.01).collect()}
    groups = {r[0] for r in rows}
    for g in groups:
        vals = np.array([r[1] for r in rows if r[0] == g])
        for q in (0.0, 0.2, 0.5, 0.9, 1.0):
            assert got[(g, q)] == pytest.approx(float(np.percentile(vals, q * 100)), abs=1e-9)


def test_percentile_of_everything(spark):
    rows = _values(3)
    df = spark.createDataFrame(rows, "g string, v double, id string, label int")
    got = exact_percentiles(df, [], "v", [0.5], 1.0).first().v
    assert got == pytest.approx(float(np.median([r[1] for r in rows])))


def test_row_ranks_are_a_dense_ordering(spark):
    rows = _values(5)
    df = spark.createDataFrame(rows, "g string, v double, id string, label int")
    ranked = row_ranks(df, ["g"], "v", ["id"], 0.5, "rank").collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r.g, []).append(r)
    for g, members in by_group.items():
        expected = sorted(members, key=lambda r: (r.v, r.id))
        assert [r.rank for r in expected] == list(range(1, len(members) + 1))


def test_auc_equals_pair_counting(spark):
    rows = _values(11)
    df = spark.createDataFrame([(r[0] or "x", r[1] / 50.0, r[3]) for r in rows],
                               "model string, probability double, label int")
    got = {r.model: r.roc_auc for r in exact_roc_auc(df).collect()}
    for model in got:
        pos = [r[1] / 50.0 for r in rows if (r[0] or "x") == model and r[3] == 1]
        neg = [r[1] / 50.0 for r in rows if (r[0] or "x") == model and r[3] == 0]
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert got[model] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_auc_laws(spark):
    same = spark.createDataFrame([("m", 0.3, 1), ("m", 0.3, 0), ("m", 0.3, 1)],
                                 "model string, probability double, label int")
    assert exact_roc_auc(same).first().roc_auc == 0.5
    one_class = spark.createDataFrame([("m", 0.3, 1), ("m", 0.5, 1)],
                                      "model string, probability double, label int")
    assert exact_roc_auc(one_class).first().roc_auc is None
    rows = [("m", p / 10, lab) for p, lab in [(1, 0), (2, 1), (3, 0), (4, 1), (5, 1), (5, 0)]]
    forward = exact_roc_auc(spark.createDataFrame(rows, "model string, probability double, label int"))
    reverse = exact_roc_auc(spark.createDataFrame([(m, 1 - p, lab) for m, p, lab in rows],
                                                  "model string, probability double, label int"))
    assert forward.first().roc_auc + reverse.first().roc_auc == pytest.approx(1.0)
