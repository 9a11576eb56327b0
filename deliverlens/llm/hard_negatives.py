"""Mine hard negatives for contrastive training: rows of another label that score almost as high against an
anchor as its own positives do.

Components are scaled and rounded down to whole numbers, so the score of two rows, their inner product, is
exact.  For each anchor the best rows of the same label are its positives.  Each positive opens a window of
scores, from ``low_percent`` to ``high_percent`` of its own, and the best rows of other labels inside the
window are the negatives.  Higher scores come first, ties go by the smaller id.

The search is Fagin's threshold algorithm.  The candidates are dealt into blocks by a hash of their id.  A
block is sorted once for every dimension; an anchor reads each list from the end that its sign prefers, and
every row met is scored in full.  The values at the current depth bound the score of all rows not met yet.  The
search of a block stops when that bound lies strictly below the last score that each window needs.  Blocks
meet the anchors in packs, so a task holds at most about ``BLOCK_ROWS`` candidates and ``PACK_ROWS`` anchors,
however many rows share a label or a vector, and only the few best rows of a block leave its task.

Defined results: rows without an id, a label or a vector, or with a null or non-finite component, take no
part; shorter vectors are read as if filled with zeros; of rows that share an id, one counts (the smallest
label, then vector); an anchor without positives, or without a row inside a window, gives no result for it.
Scores are exact below 2**53.  Other columns of the input play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deliverlens.session import fresh_dir, store

BLOCK_ROWS = 8192
PACK_ROWS = 2048
FIRST_DEPTH = 32
FEW = 4

WINDOWS = "array<struct<positive_id: long, positive_score: double, low: double, high: double>>"
_FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()),
                    ("positive_score", pa.float64()), ("vec_id", pa.int64()), ("score", pa.float64())])
_FOUND_DDL = "anchor_id long, positive_id long, positive_score double, vec_id long, score double"


class SortedLists:
    """A block of candidates with its rows sorted by every dimension, in both directions."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        rising = np.argsort(rows, axis=0).T.astype(np.int32)
        self.lists = np.ascontiguousarray(np.stack((rising, rising[:, ::-1])))
        self.dimensions = np.arange(rows.shape[1])

    def _score(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        # Fetching many single rows costs more than a product with all of them.
        return self.rows[rows] @ anchor if 8 * len(rows) < len(self.rows) else (self.rows @ anchor)[rows]

    def best(self, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray,
             count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each window from ``low`` to ``high``: the ``allowed`` rows with the ``count`` highest scores
        (ties at the last one included), and their scores."""
        size = len(self.rows)
        unmet, scores = allowed.copy(), np.full(size, -np.inf)
        depth, end, side = 0, FIRST_DEPTH, (anchor >= 0).astype(int)
        while True:
            end = min(end, size)
            reached = np.zeros(size, bool)
            reached[self.lists[side, self.dimensions, depth:end].ravel()] = True
            # Reading on would cost more than to score the few rows that are left.
            reached |= FEW * np.count_nonzero(unmet) < size
            fresh = np.flatnonzero(reached & unmet)
            scores[fresh] = self._score(fresh, anchor)
            unmet[fresh] = False
            threshold = self.rows[self.lists[side, self.dimensions, end - 1], self.dimensions] @ anchor
            known = np.sort(scores[scores >= low.min()])
            # Scores inside a window are neighbours in sorted order; its count-th highest decides.
            first, after = np.searchsorted(known, low), np.searchsorted(known, high, "right")
            least = np.where(after - first >= count, known[np.maximum(after - count, 0)] if len(known) else low,
                             low)
            if np.all(threshold < least) or not unmet.any():
                break
            depth, end = end, end * 2
        for bottom, top in zip(least, high, strict=True):
            rows = np.flatnonzero((scores >= bottom) & (scores <= top) & (scores > -np.inf))
            yield rows, scores[rows]


def _numbers(column: pa.ChunkedArray, width: int, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers, filled with zeros up to ``width``."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy()
    numbers = np.zeros((len(column), width))
    numbers[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return np.floor(numbers * scale)


def _search(anchors: pa.Table, candidates: pa.Table, same_label: bool, count: int, scale: float) -> pa.Table:
    if not len(anchors) or not len(candidates):
        return _FOUND.empty_table()
    width = max(1, *(int(np.max(t["embedding"].combine_chunks().value_lengths().to_numpy()))
                     for t in (anchors, candidates)))
    ids, labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
    lists = SortedLists(_numbers(candidates["embedding"], width, scale))
    found: list[tuple] = []
    for anchor, label, vector, windows in zip(
            anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(),
            _numbers(anchors["embedding"], width, scale), anchors["windows"].to_pylist(), strict=True):
        allowed = (labels == label) & (ids != anchor) if same_label else labels != label
        low, high = (np.array([window[bound] for window in windows]) for bound in ("low", "high"))
        for window, (rows, scores) in zip(windows, lists.best(vector, allowed, low, high, count), strict=True):
            best = np.lexsort((ids[rows], -scores))[:count]
            found += [(anchor, window["positive_id"], window["positive_score"], *row) for row in
                      zip(ids[rows][best].tolist(), scores[best].tolist(), strict=True)]
    return pa.Table.from_arrays(
        [pa.array(column, field.type) for column, field in
         zip(zip(*found) if found else [[]] * len(_FOUND), _FOUND, strict=True)], schema=_FOUND)


def _best_rows(anchors: DataFrame, candidates: DataFrame, blocks: int, packs: int, same_label: bool, count: int,
               scale: float) -> DataFrame:
    """The ``count`` best rows of every window, with their ``rank``, over all blocks."""
    dealt = lambda rows, own, number, other, others: rows.withColumns({
        own: F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int"),
        other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))}).groupBy("_block", "_pack")
    found = dealt(anchors, "_pack", packs, "_block", blocks).cogroup(
        dealt(candidates, "_block", blocks, "_pack", packs)).applyInArrow(
        lambda left, right: _search(left, right, same_label, count, scale), _FOUND_DDL)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95, scale: float = 256.0) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows of
    ``vectors`` (``vec_id, label, embedding``) that ``is_anchor`` selects."""
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite) \
        .groupBy(F.col("vec_id").cast("long").alias("vec_id")) \
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"),
                            F.col("embedding").cast("array<double>").alias("embedding"))).alias("_row")) \
        .select("vec_id", "_row.*")
    folder = fresh_dir(spark, "hard_negatives")
    rows = store(usable, f"{folder}/rows")
    # Read anew: Spark mixes up the columns of grouped tables that come from the same read.
    anchors = spark.read.parquet(f"{folder}/rows").where(is_anchor)
    blocks, packs = (max(1, -(-table.count() // size)) for table, size in
                     ((rows, BLOCK_ROWS), (anchors, PACK_ROWS)))
    everything = F.array(F.struct(F.lit(None), F.lit(None), F.lit(float("-inf")), F.lit(float("inf"))))
    found = _best_rows(anchors.withColumn("windows", everything.cast(WINDOWS)), rows, blocks, packs, True,
                       positives, scale)
    percent = lambda share: F.col("score") * share / 100
    # At most ``positives`` windows for each anchor.
    windows = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        "vec_id", "score", F.ceil(percent(low_percent)), F.floor(percent(high_percent)))).cast(WINDOWS)
        .alias("windows"))
    windows = store(windows, f"{folder}/windows")
    return _best_rows(anchors.join(windows, "vec_id"), rows, blocks, packs, False, negatives, scale).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"),
        F.col("score").cast("long").alias("negative_score"))
