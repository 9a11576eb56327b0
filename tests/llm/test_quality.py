"""The quality network on texts and labels that are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from deliverlens.llm import quality

from corpus import sentence

LABELS = "doc_id long, quality int"


def test_held_out_texts(spark):
    choose = random.Random(4)
    words = ["the", "river", "was", "calm", "and", "people", "walked", "home"]
    text = lambda bad: " ".join(choose.choice(words) + ("#%" if bad else "") for _ in range(choose.randint(5, 300)))
    rows = [(i, text(i % 4 == 0)) for i in range(800)]
    # The flaw stands at the end of a long text only.
    rows.append((800, text(False) * 40 + text(True) * 20))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(800)], LABELS)
    scores = {r.doc_id: r.score for r in quality.score(
        docs, quality.train(docs, labels, labels["doc_id"] >= 300)).collect()}
    assert sum((scores[i] >= 0.5) == (i % 4 != 0) for i in range(300)) >= 290
    clean = np.median([scores[i] for i in range(300) if i % 4])
    assert scores[800] < clean


def test_every_byte_of_every_text_counts():
    random_bytes = np.random.default_rng(1)
    network = quality.Network(
        random_bytes.normal(size=(quality.WIDTH, 256, quality.FILTERS)).astype(np.float32),
        random_bytes.normal(size=quality.FILTERS).astype(np.float32),
        random_bytes.normal(size=3 * quality.FILTERS) / 10, 0.1, 0.25)
    texts = ["a", "", None, "é" * 64, sentence(1, 23), sentence(2, 900), "x" * quality.CHUNK]
    half = quality.CHUNK // 2
    expected = []
    for text in texts:
        data = np.frombuffer((text or "").encode(), np.uint8)
        padded = np.concatenate((data, np.zeros(2 * quality.CHUNK, np.uint8)))
        best = []
        for start in range(0, len(data), half):
            places = range(start, start + (quality.CHUNK if start + half < len(data) else half))
            best.append(np.max([sum(network.filters[i][padded[p + i]] for i in range(quality.WIDTH))
                                for p in places], axis=0))
        pooled = np.maximum(np.array(best) + network.shift, 0) if best else None
        expected.append(0.25 if pooled is None else 1 / (1 + np.exp(-(np.concatenate(
            (pooled.mean(0), pooled.max(0), pooled.min(0))) @ network.output + network.bias))))
    assert np.allclose(quality.score_texts(pa.array(texts), network), expected, atol=1e-5)


def test_odd_rows_and_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (6, 0), (2, 0), (None, 1), (99, 0), (9, None)], LABELS)
    for some in (labels, labels.where("quality = 1"), labels.where("false")):
        result = quality.score(odd_docs, quality.train(odd_docs, some))
        rows = result.collect()
        assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
        assert len(set(result.columns)) == len(result.columns)
    assert quality.score(no_docs, quality.train(no_docs, labels)).collect() == []
