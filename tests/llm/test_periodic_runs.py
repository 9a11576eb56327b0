"""Periodic runs against a search that tries every period.  All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from deliverlens.llm import periodic_runs, queries


def plain_runs(words, least_length=24, least_repeats=3):
    """``(start, length, period)`` of all runs, found period by period."""
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least_length, least_repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((*run, period) for run, period in found.items()), key=lambda run: (run[0], run[2]))


def looping_words(choose, size):
    words = [choose.randrange(choose.choice([1, 2, 5])) for _ in range(size)]
    for _ in range(choose.randint(0, 3) if size else 0):
        first, period = choose.randrange(size), choose.randint(1, 12)
        for i in range(first, min(size, first + choose.randint(10, 70))):
            words[i] = words[first + (i - first) % period]
    return words


def test_runs_equal_a_search_over_all_periods():
    choose = random.Random(1)
    for _ in range(400):
        words, least = looping_words(choose, choose.randint(0, 120)), choose.choice([6, 10, 24])
        got = periodic_runs.find_runs(np.array(words, np.int64), least)
        assert [tuple(run) for run in got.tolist()] == plain_runs(words, least)


def test_digests_describe_all_runs_and_the_kept_words(spark):
    choose = random.Random(2)
    texts = {i: "\n".join(f"é{word}" for word in looping_words(choose, 90)) for i in range(40)}
    texts |= {40: None, 41: "", 42: " one\t\ttwo ", 43: "same " * 5000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in queries.repeated_stretches(docs).collect():
        words = (texts[row.doc_id] or "").split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None,) * 3)
        assert tuple(row) == (
            row.doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            digest("".join(f"{a},{b},{c}\n" for a, b, c in runs)),
            digest(" ".join(word for i, word in enumerate(words) if i not in repeats)))


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    docs = odd_docs.withColumns({"runs": F.lit(1), "n_words": F.lit("x")})
    result = periodic_runs.collapse_runs(docs)
    assert len(set(result.columns)) == len(result.columns) and result.count() == odd_docs.count()
    assert periodic_runs.collapse_runs(no_docs).collect() == []
