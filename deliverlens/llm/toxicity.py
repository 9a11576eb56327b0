"""Toxicity scores from a sparse logistic regression over hashed words and word groups.

Features of a text are hashed into a fixed number of buckets: its words, the beginnings of its
words (inflected forms share them), pairs of neighbouring words, and pairs with one word between.
A feature counts once per text.  The model is fitted by FTRL-proximal: every coordinate has its own
learning rate, and the L1 term keeps a weight at exactly zero until enough evidence has gathered, so
the fitted weights are few and small enough to send to every task.

The fit uses a sample of at most about ``max_rows`` labelled texts, drawn by a hash of the id and
dealt into shards of ``SHARD_ROWS``; each shard is fitted in its own task and the weights are
averaged.  Scoring covers every text in full.

Defined results: a null or empty text has no features and gets the score of the intercept, at most
``EMPTY_SCORE``; labels that are null, or whose id is null or in no document, are ignored; a repeated
row is scored like the first; without any usable label every score is 0.  Input columns named
``score`` or ``predicted`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deliverlens.llm.words import Texts, Words, find_words, mix, text_chunks

BUCKET_BITS = 20
BEGINNING_BYTES = (4, 5, 6, 7)
SHARD_ROWS = 5000
MAX_ROWS = 20_000
EMPTY_SCORE = 0.49


@dataclass(frozen=True)
class Settings:
    """FTRL-proximal: rate and its offset, the two penalties, and passes over the shard."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 1.0
    passes: int = 5


@dataclass(frozen=True)
class Model:
    """Non-zero weights by ascending bucket, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def table(self) -> np.ndarray:
        dense = np.zeros(1 << BUCKET_BITS, np.float32)
        dense[self.buckets] = self.weights
        return dense


def features(texts: Texts, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(text, bucket)`` pairs, one kind of feature at a time; a pair may repeat."""
    shift = np.uint64(64 - BUCKET_BITS)
    yield words.text, words.hash >> shift
    length = words.end - words.start
    for size in BEGINNING_BYTES:
        long_enough = np.flatnonzero(length > size)
        start = words.start[long_enough]
        value = np.zeros(len(start), np.uint64)
        for step in range(size):
            value = (value << np.uint64(8)) | texts.data[start + step].astype(np.uint64)
        # Setting bit 5 lower-cases ASCII letters; it only has to be the same for equal beginnings.
        value |= np.uint64(int.from_bytes(b"\x20" * size, "big"))
        yield words.text[long_enough], mix(value + np.uint64(size)) >> shift
    for gap in (1, 2):
        if len(words.text) > gap:
            same = words.text[gap:] == words.text[:-gap]
            pair = words.hash[:-gap] * np.uint64(2 * gap + 1) + words.hash[gap:]
            yield words.text[gap:][same], mix(pair[same]) >> shift


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def fit_rows(texts: pd.Series, labels: np.ndarray, settings: Settings) -> Model:
    """Fit one shard by FTRL-proximal, one text at a time, in the given order."""
    rows: list[np.ndarray] = []
    for chunk in text_chunks(pa.array(texts, pa.large_string())):
        text, bucket = (np.concatenate(x) for x in zip(*features(chunk, find_words(chunk))))
        pairs = np.unique((text.astype(np.uint64) << np.uint64(BUCKET_BITS)) | bucket)
        ends = np.searchsorted(pairs >> np.uint64(BUCKET_BITS), np.arange(1, len(chunk)))
        rows += np.split((pairs & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int32), ends)
    a, b, l1, l2 = settings.alpha, settings.beta, settings.l1, settings.l2
    z, n = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    intercept, seen = 0.0, 0.0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = z[at]
        return -np.sign(pull) * np.maximum(np.abs(pull) - l1, 0) / ((b + np.sqrt(n[at])) / a + l2)

    for _ in range(settings.passes):
        for at, label in zip(rows, labels, strict=True):
            now = weights(at)
            miss = _sigmoid(now.sum() + intercept) - label
            grown = n[at] + miss * miss
            z[at] += miss - (np.sqrt(grown) - np.sqrt(n[at])) / a * now
            n[at] = grown
            seen += miss * miss
            intercept -= a / (b + np.sqrt(seen)) * miss
    fitted = weights(slice(None))
    kept = np.flatnonzero(fitted)
    return Model(kept, fitted[kept].astype(np.float32), float(intercept))


def fit(labelled: DataFrame, max_rows: int = MAX_ROWS, settings: Settings = Settings()) -> Model:
    """Fit a model on ``labelled`` (``doc_id, text, label``), at most about ``max_rows`` of them.

    Callers with large texts should sample the labels first, as ``score_documents`` does.
    """
    rows = labelled.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull())
    count = rows.select("doc_id").count()
    shards = max(1, -(-min(count, max_rows) // SHARD_ROWS))

    def fit_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["_order", "text"], na_position="first")
        model = fit_rows(shard["text"], shard["label"].to_numpy(float), settings)
        return pd.DataFrame({"bucket": np.append(model.buckets, -1),
                             "weight": np.append(model.weights, model.intercept).astype(float)})

    order = F.xxhash64(F.lit("order"), "doc_id")
    fitted = (rows.withColumns({"_order": order, "_shard": F.pmod(order, F.lit(shards))})
              .groupBy("_shard").applyInPandas(fit_shard, "bucket long, weight double")
              .groupBy("bucket").agg((F.sum("weight") / shards).alias("weight")).toPandas())
    fitted = fitted.sort_values("bucket")
    found = fitted[fitted["bucket"] >= 0]
    intercept = fitted.loc[fitted["bucket"] < 0, "weight"]
    return Model(found["bucket"].to_numpy(), found["weight"].to_numpy(np.float32),
                 float(intercept.iloc[0]) if len(intercept) else -np.inf)


def score_texts(column: pa.Array, table: np.ndarray, intercept: float) -> np.ndarray:
    """Score every text of an Arrow column with a dense table of weights."""
    scores = np.zeros(len(column))
    for chunk in text_chunks(column):
        total = np.full(len(chunk), intercept)
        words = find_words(chunk)
        hits = []
        for text, bucket in features(chunk, words):
            weighted = np.flatnonzero(table[bucket])
            hits.append((text[weighted].astype(np.uint64) << np.uint64(BUCKET_BITS)) | bucket[weighted])
        pairs = np.unique(np.concatenate(hits))
        text = (pairs >> np.uint64(BUCKET_BITS)).astype(np.int64)
        weight = table[pairs & np.uint64((1 << BUCKET_BITS) - 1)]
        total += np.bincount(text, weight, len(chunk))
        score = _sigmoid(total)
        score = np.where(words.per_text == 0, np.minimum(score, EMPTY_SCORE), score)
        scores[chunk.first:chunk.first + len(chunk)] = score if np.isfinite(intercept) else 0.0
    return scores


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5) to every row."""
    docs = docs.drop("score", "predicted")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value.table()
        for batch in batches:
            scores = score_texts(batch.column(text_col), table, sent.value.intercept)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                [*batch.schema.names, "score", "predicted"])

    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType()),
                           T.StructField("predicted", T.IntegerType())])
    return docs.mapInArrow(run, schema)


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
          max_rows: int = MAX_ROWS) -> Model:
    """Fit on the documents that ``labels`` (``doc_id, toxic``) marks, of which ``usable`` selects
    the rows to learn from.  The labels are sampled before the texts are read, so at most about
    ``max_rows`` ids are sent out and as many texts are shuffled."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    known = known.where(usable) if usable is not None else known
    known = known.groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
    share = min(1.0, max_rows / max(1, known.count()))
    drawn = F.pmod(F.xxhash64(F.lit("draw"), "doc_id"), F.lit(1_000_000)) < round(share * 1_000_000)
    sample = F.broadcast(known.where(drawn))
    return fit(docs.select("doc_id", "text").join(sample, "doc_id"), max_rows)
