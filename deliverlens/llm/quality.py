"""Quality scores of texts from a small convolutional network over their bytes.

A text is cut into chunks of ``CHUNK`` bytes that overlap by half and cover it from end to end.  Learned filters
slide over the bytes; each keeps its strongest response in a chunk.  The responses are averaged over all chunks
of the text, joined by the strongest and weakest chunk's, and a logistic output turns them into one probability.

The fit uses at most about ``MAX_ROWS`` labelled texts, drawn by a hash of the id, and of each at most
``FIT_CHUNKS`` chunks spread evenly over the whole text.  Scoring reads every byte of every text.

Defined results: a null text is an empty one, and an empty text scores the share of label 1 among the labelled
empty texts, drawn towards the share among all; labels that are null, or whose id is null or in no document, are
ignored; of repeated labels the highest counts; a repeated row is scored like the first; with labels of one kind
only, every text scores their share, and without labels 0.  Input columns named ``score`` or ``predicted`` are
replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deliverlens.llm.words import text_chunks

CHUNK = 256
WIDTH = 5
FILTERS = 16
MAX_ROWS = 4000
FIT_CHUNKS = 64
PREDICTED_FROM = 0.3
CHUNKS_AT_ONCE = 256


@dataclass(frozen=True)
class Network:
    """Filters by place, byte and number; their shifts; and the logistic output over each filter's mean,
    highest and lowest chunk.  Without filters, every text scores like an empty one."""

    filters: np.ndarray
    shift: np.ndarray
    output: np.ndarray
    bias: float
    empty_score: float

    def respond(self, pieces: np.ndarray) -> np.ndarray:
        """Responses of all filters at every place of every piece of bytes."""
        places = pieces.shape[1] - WIDTH + 1
        total = self.filters[0].take(pieces[:, :places], axis=0)
        for i in range(1, WIDTH):
            total += self.filters[i].take(pieces[:, i:i + places], axis=0)
        return total


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _pieces(data: np.ndarray, start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` places from each ``start`` on, with the bytes that a filter needs after the last one; zeros
    stand beyond ``end``."""
    at = start[:, None] + np.arange(size + WIDTH - 1)
    return np.where(at < end[:, None], data[np.minimum(at, len(data) - 1)], 0)


def _text_features(pooled: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean, highest and lowest response per text, from those of its chunks; ``first`` is each text's first."""
    count = np.diff(np.append(first, len(pooled)))[:, None]
    return np.concatenate((np.add.reduceat(pooled, first) / count, np.maximum.reduceat(pooled, first),
                           np.minimum.reduceat(pooled, first)), axis=1)


def score_texts(column: pa.Array, network: Network) -> np.ndarray:
    """Probability of label 1 for every text of an Arrow column."""
    scores = np.full(len(column), network.empty_score)
    half = CHUNK // 2
    for texts in text_chunks(column):
        size = np.diff(texts.offsets)
        filled = np.flatnonzero(size)
        if not len(filled) or not len(network.filters):
            continue
        # Half chunks are read once; a chunk is two neighbours, the last one of a text may be alone.
        count = -(-size[filled] // half)
        last = np.cumsum(count) - 1
        first = last - count + 1
        number = np.arange(last[-1] + 1) - np.repeat(first, count)
        start = np.repeat(texts.offsets[filled], count) + number * half
        end = np.repeat(texts.offsets[filled + 1], count)
        pooled = np.concatenate([
            network.respond(_pieces(texts.data, start[row:row + CHUNKS_AT_ONCE], end[row:row + CHUNKS_AT_ONCE],
                                    half)).max(1) for row in range(0, len(start), CHUNKS_AT_ONCE)])
        following = np.minimum(np.arange(len(pooled)) + 1, np.repeat(last, count))
        pooled = np.maximum(np.maximum(pooled, pooled[following]) + network.shift, 0)
        scores[texts.first + filled] = _sigmoid(_text_features(pooled, first) @ network.output + network.bias)
    return scores


def fit_network(chunks: np.ndarray, first: np.ndarray, labels: np.ndarray, empty_score: float, steps: int = 500,
                batch: int = 64, per_text: int = 8, seed: int = 11) -> Network:
    """Fit on ``chunks`` of bytes, those of text i starting at ``first[i]``.  Every step reads ``per_text``
    chunks, drawn anew, of ``batch`` texts."""
    random = np.random.default_rng(seed)
    parts = {"filters": random.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
             "shift": np.zeros(FILTERS, np.float32), "output": random.normal(0, 0.1, 3 * FILTERS),
             "bias": np.zeros(1)}
    moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in parts.items()}
    count = np.diff(np.append(first, len(chunks)))
    column = np.arange(FILTERS)
    for step in range(1, steps + 1):
        rows = random.integers(0, len(labels), batch)
        drawn = first[rows][:, None] + (random.random((batch, per_text)) * count[rows][:, None]).astype(int)
        pieces = chunks[drawn.ravel()]
        network = Network(parts["filters"], parts["shift"], parts["output"], float(parts["bias"][0]), 0.0)
        response = network.respond(pieces)
        at = response.argmax(1)
        pooled = np.take_along_axis(response, at[:, None], 1)[:, 0] + network.shift
        active = np.maximum(pooled, 0).reshape(batch, per_text, FILTERS)
        features = np.concatenate((active.mean(1), active.max(1), active.min(1)), axis=1)
        error = (_sigmoid(features @ network.output + network.bias) - labels[rows]) / batch
        mean, high, low = np.split(error[:, None] * network.output, 3, axis=1)
        back = np.repeat(mean[:, None] / per_text, per_text, axis=1)
        text = np.arange(batch)[:, None]
        back[text, active.argmax(1), column] += high
        back[text, active.argmin(1), column] += low
        back = back.reshape(-1, FILTERS) * (pooled > 0)
        slopes = {"output": features.T @ error, "bias": np.array([error.sum()]), "shift": back.sum(0),
                  "filters": np.zeros_like(parts["filters"])}
        for i in range(WIDTH):
            np.add.at(slopes["filters"][i], (np.take_along_axis(pieces, at + i, 1), column), back)
        for name, slope in slopes.items():  # Adam
            mean, square = moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            parts[name] -= (0.01 * (mean / (1 - 0.9 ** step))
                            / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)).astype(parts[name].dtype)
    return Network(parts["filters"], parts["shift"], parts["output"], float(parts["bias"][0]), empty_score)


def _fit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by at most ``FIT_CHUNKS`` of its chunks, joined into one value."""
    for batch in batches:
        values = []
        for texts in text_chunks(batch.column("text")):
            for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True):
                count = -(-(b - a) // (CHUNK // 2))
                number = np.unique(np.linspace(0, max(count - 1, 0), min(count, FIT_CHUNKS)).astype(int))
                start = a + number * (CHUNK // 2)
                values.append(_pieces(texts.data, start, np.full(len(start), b), CHUNK).tobytes() if b > a else b"")
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"),
                                          pa.array(values, pa.binary())], ["doc_id", "label", "chunks"])


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_rows: int = MAX_ROWS) -> Network:
    """Fit on the documents that ``labels`` (``doc_id, quality``) marks, of which ``usable`` selects the rows to
    learn from.  Labels are drawn before texts are read, so about ``max_rows`` ids are sent out."""
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    known = known.where(usable) if usable is not None else known
    known = known.groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    share = min(1.0, max_rows / max(1, known.count()))
    drawn = F.pmod(F.xxhash64(F.lit("quality"), "doc_id"), F.lit(1_000_000)) < round(share * 1_000_000)
    sample = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        F.broadcast(known.where(drawn)), "doc_id")
    rows = sample.mapInArrow(_fit_chunks, "doc_id long, label double, chunks binary").toPandas()
    rows = rows.sort_values(["doc_id", "chunks"], ignore_index=True)
    if not len(rows):
        return Network(np.zeros(0), np.zeros(0), np.zeros(0), 0.0, 0.0)
    empty = rows["chunks"].str.len() == 0
    share = rows["label"].mean()
    empty_score = float((rows["label"][empty].sum() + share) / (empty.sum() + 1))
    rows = rows[~empty]
    if rows["label"].nunique() < 2:
        return Network(np.zeros(0), np.zeros(0), np.zeros(0), 0.0, empty_score)
    size = rows["chunks"].str.len().to_numpy() // (CHUNK + WIDTH - 1)
    chunks = np.frombuffer(b"".join(rows["chunks"]), np.uint8).reshape(-1, CHUNK + WIDTH - 1)
    return fit_network(chunks, np.cumsum(size) - size, rows["label"].to_numpy(), empty_score)


def score(docs: DataFrame, network: Network, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from ``PREDICTED_FROM``) to every
    row."""
    docs = docs.drop("score", "predicted")
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(batch.column(text_col), sent.value)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= PREDICTED_FROM).astype(np.int32))],
                [*batch.schema.names, "score", "predicted"])

    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType()),
                           T.StructField("predicted", T.IntegerType())])
    return docs.mapInArrow(run, schema)
