"""Hard negatives against a comparison of all rows.  All vectors are made up for the test."""

from __future__ import annotations

import math
import random

import pytest

from deliverlens.llm import hard_negatives, queries

VECTORS = "vec_id long, label int, embedding array<float>, score string"


def plain_search(rows):
    usable = {i: (label, [math.floor(256 * x) for x in vector]) for i, label, vector, _ in rows
              if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)}
    result = []
    for anchor, (label, vector) in usable.items():
        if anchor % 50:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, (_, other) in usable.items())
        for minus, positive in [r for r in ranked if usable[r[1]][0] == label and r[1] != anchor][:5]:
            fitting = [r for r in ranked if usable[r[1]][0] != label
                       and 50 * -minus <= 100 * -r[0] <= 95 * -minus][:3]
            result += [(anchor, positive, rank, i, -minus, -score)
                       for rank, (score, i) in enumerate(fitting, start=1)]
    return sorted(result)


@pytest.mark.parametrize("block, pack", [(8192, 2048), (60, 3)])
def test_negatives_equal_a_comparison_of_all_rows(spark, monkeypatch, block, pack):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "PACK_ROWS", pack)
    choose = random.Random(3)
    # Components are exact in single precision; some rows repeat the vector of another one.
    vectors = [[choose.randint(-200, 300) / 256 for _ in range(6)] for _ in range(250)]
    rows = [(i, choose.randrange(3), choose.choice(vectors), "x") for i in range(500)]
    rows += [(None, 1, vectors[0], "x"), (1000, None, vectors[0], "x"), (1001, 1, None, "x"),
             (1050, 1, [None] * 6, "x"), (1100, 1, [math.nan] * 6, "x"), (1150, 2, [0.0] * 6, "x"),
             (1200, 2, [1.0, 0.5], "x"), (1201, 2, [math.inf] * 6, "x")]
    got = queries.hard_negatives(spark.createDataFrame(rows, VECTORS)).collect()
    assert len(got) > 50 and sorted(map(tuple, got)) == plain_search(rows)


def test_repeated_rows_count_once_and_an_empty_table_gives_nothing(spark):
    rows = [(i, i % 2, [1.0 + i / 256, 1.0], "x") for i in range(0, 60, 5)]
    once, twice = (queries.hard_negatives(spark.createDataFrame(table, VECTORS)).collect()
                   for table in (rows, rows * 2))
    assert sorted(once) == sorted(twice) == sorted(map(tuple, once))
    assert queries.hard_negatives(spark.createDataFrame([], VECTORS)).collect() == []
