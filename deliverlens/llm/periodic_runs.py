"""Find stretches of text that repeat themselves, such as a looping phrase or a pasted table row, and
collapse each to its first period.

A run is a stretch of consecutive words with smallest period q (words q apart are equal) that holds at
least ``LEAST_LENGTH`` words and ``LEAST_REPEATS`` periods, and that neither neighbouring word extends.

The runs of a text come from its suffixes.  Suffixes are sorted, each neighbouring pair has a longest
common prefix (LCP), and the pairs are united from the longest LCP down, as Kruskal's algorithm takes
edges.  Every class of suffixes keeps its positions in order.  When two positions become neighbours in a
class while they are no further apart than the LCP, the words between them repeat: that seeds a run, whose
start is the seed that cannot be extended to the left.  Only LCPs that a long enough run needs are united,
so ordinary text costs little more than the sort.

Defined results: words are separated by ASCII blanks; a null or empty text has no words, no runs and an
empty collapsed text; repeated rows and ids are handled row by row; an empty table gives an empty result.
Input columns named ``n_words``, ``runs`` or ``collapsed`` are replaced.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from deliverlens.llm.words import text_chunks

LEAST_LENGTH = 24
LEAST_REPEATS = 3

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_RUN_LIST = pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names]))


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Index of the first row of each row's group, for rows sorted by ``keys``."""
    first = np.ones(len(keys[0]), bool)
    first[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))


def suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes of ``words`` by their first 1, 2, 4, ... words, until no two are equal.

    A rank is the number of suffixes in smaller groups, so each level refines the one before.  Every level
    ends with a rank of its own for the place after the last word.
    """
    size = len(words)
    levels: list[np.ndarray] = []
    live, major, minor = np.arange(size), words, np.zeros(size, np.int64)
    rank = np.append(np.zeros(size, np.int64), -1)
    width = 0
    while len(live):
        order = np.lexsort((minor, major)) if not levels else np.argsort(major * (size + 2) + minor + 1)
        live, major, minor = live[order], major[order], minor[order]
        group = _starts(major, minor)
        rank = rank.copy()
        rank[live] = group if not levels else major + group - _starts(major)
        levels.append(rank)
        members = np.bincount(group, minlength=len(live))[group]
        live = live[members > 1]
        width = width * 2 or 1
        # A suffix shorter than ``width`` is alone in its group, so live ones never reach past the end.
        major, minor = rank[live], rank[live + width]
    return levels


def common_prefixes(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of equal words from positions ``left`` and ``right`` on."""
    length = np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks = levels[level]
        length += (ranks[left + length] == ranks[right + length]).astype(np.int64) << level
    return length


def _seeds(left: list[int], right: list[int], prefix: list[int]) -> Iterator[tuple[int, int, int]]:
    """Unite suffixes over the given pairs, which come by falling LCP; yield ``(position, distance, LCP)``
    for positions that become neighbours at a distance of at most the LCP."""
    classes: dict[int, list[int]] = {}
    for a, b, length in zip(left, right, prefix, strict=True):
        large, small = classes.get(a) or [a], classes.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        if len(large) == 1:
            classes[large[0]] = large
        places = [bisect_left(large, position) for position in small]
        for position, at in zip(small, places, strict=True):
            if at and position - large[at - 1] <= length:
                yield large[at - 1], position - large[at - 1], length
            if at < len(large) and large[at] - position <= length:
                yield position, large[at] - position, length
        for position, at in zip(reversed(small), reversed(places), strict=True):
            large.insert(at, position)
            classes[position] = large


def find_runs(words: np.ndarray, least_length: int = LEAST_LENGTH,
              least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs, by start, then period.

    ``words`` are numbers that are equal for equal words.  To search several texts at once, give them
    different numbers.
    """
    # A run of length n and period q has an LCP of n - q, which is at least this.
    least = -(-least_length * (least_repeats - 1) // least_repeats)
    levels = suffix_ranks(words)
    if len(levels) <= least.bit_length() - 1:
        return np.zeros((0, 3), np.int64)
    order = np.empty(len(words), np.int64)
    order[levels[-1][:-1]] = np.arange(len(words))
    shared = levels[least.bit_length() - 1][order]
    pair = np.flatnonzero(shared[1:] == shared[:-1])
    left, right = order[pair], order[pair + 1]
    prefix = common_prefixes(levels, left, right)
    by_prefix = np.argsort(-prefix, kind="stable")
    by_prefix = by_prefix[prefix[by_prefix] >= least]
    seeds = np.fromiter(
        _seeds(left[by_prefix].tolist(), right[by_prefix].tolist(), prefix[by_prefix].tolist()),
        np.dtype((np.int64, 3)))
    start, period, length = seeds[:, 0], seeds[:, 1], seeds[:, 1] + seeds[:, 2]
    whole = (start == 0) | (words[start - 1] != words[start - 1 + period])
    whole &= length >= np.maximum(least_length, least_repeats * period)
    runs = np.stack((start, length, period), axis=1)[whole]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch can also be seeded with a multiple of its period; the smallest one counts.
    first = np.ones(len(runs), bool)
    first[1:] = np.any(runs[1:, :2] != runs[:-1, :2], axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def kept_words(size: int, runs: np.ndarray) -> np.ndarray:
    """Mask of the words that stay when every run is cut to its first period."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change)[:-1] == 0


def _collapse(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column(text_col)):
            data = chunk.data.tobytes()
            # bytes.split() cuts at exactly the ASCII blanks.
            texts = [data[a:b].split() for a, b in zip(chunk.offsets[:-1], chunk.offsets[1:], strict=True)]
            sizes = np.array([len(words) for words in texts])
            ends = np.cumsum(sizes)
            known = pa.array([word for words in texts for word in words], pa.binary()).dictionary_encode()
            text = np.repeat(np.arange(len(texts)), sizes)
            runs = find_runs(text * len(known.dictionary) + known.indices.to_numpy())
            of_text = np.searchsorted(ends, runs[:, 0], "right")
            runs[:, 0] -= (ends - sizes)[of_text]
            found, collapsed = [], []
            bounds = np.searchsorted(of_text, np.arange(len(texts) + 1))
            for words, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
                own = runs[a:b]
                found.append([dict(zip(RUN.names, run)) for run in own.tolist()])
                collapsed.append(b" ".join(compress(words, kept_words(len(words), own)) if b > a else words))
            rows = batch.slice(chunk.first, len(chunk))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(sizes, pa.int64()), pa.array(found, _RUN_LIST),
                 pa.array(collapsed, pa.binary()).cast(pa.string())],
                [*rows.schema.names, "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs`` (start and length in words, and period; by start, then period) and
    ``collapsed``, the text without the words that follow the first period of a run, to every row."""
    docs = docs.drop("n_words", "runs", "collapsed")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
    return docs.mapInArrow(lambda batches: _collapse(batches, text_col), schema)
