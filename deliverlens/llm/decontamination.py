"""Find benchmark passages in training documents with an FM-index over the documents.

A phrase is any ``WINDOW`` consecutive words of a benchmark item (an item with fewer words is one
phrase).  The documents of an Arrow chunk form one indexed shard: its words become symbols, and the
Burrows-Wheeler transform of the symbols is kept in a wavelet matrix that answers "how often does
this symbol occur before position i".  All phrases are searched backwards at once; the matches are
located through sampled suffix positions and merged into spans.

Only runs of words that occur in the benchmark, and that are long enough for its shortest phrase,
can hold a phrase, so everything else is indexed as one separator.  This loses no match and leaves
little to sort.

The benchmark is read in blocks of at most ``BLOCK_CHARS`` characters; a larger one takes one pass
over the documents for each block.  What a pass finds is stored before the next one starts and its block is
released, so neither a task nor the driver ever holds more than one block.

Defined results: null texts and texts without words have no words and no spans; null benchmark texts
have no phrases; items without an id mark words but are not listed; repeated items are listed once;
an empty benchmark marks nothing.  Input columns with the names of the results are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deliverlens.llm.words import Texts, Words, find_words, text_chunks
from deliverlens.session import fresh_dir, store

WINDOW = 13
BLOCK_CHARS = 4_000_000
SAMPLE_EVERY = 8
SPAN = T.StructType([T.StructField(name, T.LongType()) for name in
                     ("first_word", "end_word", "start", "end")])
RESULTS = T.StructType([T.StructField("n_words", T.LongType()),
                        T.StructField("spans", T.ArrayType(SPAN)),
                        T.StructField("items", T.ArrayType(T.StringType()))])


class Phrases:
    """The distinct phrases of a block of benchmark items, as rows of word symbols.

    Symbols are 1 for the smallest word hash of ``vocabulary`` and so on; ``symbols[i]`` holds
    phrase i, padded with 0 on the left; ``items[owner_start[i]:owner_start[i + 1]]`` own it.
    """

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int):
        self.vocabulary = np.zeros(0, np.uint64)
        found = []
        for chunk in text_chunks(pa.array(texts, pa.large_string())):
            words = find_words(chunk)
            found += [(chunk.first + row, part) for row, part in
                      enumerate(np.split(words.hash, np.cumsum(words.per_text)[:-1])) if len(part)]
        if found:
            self.vocabulary = np.unique(np.concatenate([part for _, part in found]))
        rows, owners = [], []
        for row, part in found:
            symbols = np.searchsorted(self.vocabulary, part).astype(np.int32) + 1
            padded = np.concatenate((np.zeros(max(0, window - len(symbols)), np.int32), symbols))
            views = np.lib.stride_tricks.sliding_window_view(padded, window)
            rows.append(views)
            owners.append(np.full(len(views), row))
        stacked = np.concatenate(rows) if rows else np.zeros((0, window), np.int32)
        self.symbols, phrase = np.unique(stacked, axis=0, return_inverse=True)
        self.length = (self.symbols > 0).sum(axis=1)
        pairs = sorted({(int(p), ids[o]) for p, o in
                        zip(phrase.ravel(), np.concatenate(owners) if owners else [], strict=True)
                        if ids[o] is not None})
        self.items = [item for _, item in pairs]
        self.owner_start = np.searchsorted([p for p, _ in pairs], np.arange(len(self.symbols) + 1))


class ShardIndex:
    """FM-index of a sequence of symbols, in which 0 separates the parts that are searched."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        size = len(sequence)
        order = self._sort_suffixes(sequence)
        transformed = sequence[order - 1]
        self.before = np.searchsorted(np.sort(sequence), np.arange(symbols + 2))
        # A walk back from a match must not step over a separator, so the first position after one
        # is sampled as well.
        sampled = (order % SAMPLE_EVERY == 0) | (transformed == 0)
        self.sampled, self.position = sampled, np.where(sampled, order, -1)
        self.transformed = transformed
        self.levels = []
        level = transformed
        for bit in reversed(range(max(1, int(symbols).bit_length()))):
            ones = (level >> bit) & 1
            count = np.zeros(size + 1, np.int64)
            np.cumsum(ones, out=count[1:])
            self.levels.append((bit, count, size - int(count[-1])))
            level = np.concatenate((level[ones == 0], level[ones == 1]))

    @staticmethod
    def _sort_suffixes(sequence: np.ndarray) -> np.ndarray:
        """Suffix order by prefix doubling; every separator counts as a symbol of its own, so the
        sort is finished after as many words as the longest searched part has."""
        size = len(sequence)
        separators = np.cumsum(sequence == 0)
        rank = np.where(sequence == 0, separators - 1, sequence.astype(np.int64) + separators[-1])
        step = 1
        while True:
            following = np.zeros(size, np.int64)
            following[:size - step] = rank[step:] + 1
            key = rank * (int(rank.max()) + 2 + size) + following if step < size else rank
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank = np.empty(size, np.int64)
            rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
            if step >= size or rank[order[-1]] == size - 1:
                return order
            step *= 2

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs in the transform before its ``end``."""
        start = np.zeros(len(end), np.int64)
        for bit, count, zeros in self.levels:
            one = ((symbol >> bit) & 1).astype(bool)
            ones_start, ones_end = count[start], count[end]
            start = np.where(one, zeros + ones_start, start - ones_start)
            end = np.where(one, zeros + ones_end, end - ones_end)
        return end - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Suffix ranges of the phrases that occur: ``(phrase, low, high)``."""
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.transformed))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[alive, column]
            more = symbol > 0
            low[more] = self.before[symbol[more]] + self.rank(symbol[more], low[more])
            high[more] = self.before[symbol[more]] + self.rank(symbol[more], high[more])
            left = low < high
            alive, low, high = alive[left], low[left], high[left]
        return alive, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position in the sequence of each row of the suffix order."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            symbol = self.transformed[rows[walking]]
            rows[walking] = self.before[symbol] + self.rank(symbol, rows[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.position[rows] + steps


def find_phrases(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """All occurrences in a chunk of texts as ``(index of the first word, phrase)``."""
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(phrases.symbols) or not len(words.hash):
        return nothing
    place = np.searchsorted(phrases.vocabulary, words.hash)
    place[place == len(phrases.vocabulary)] = 0
    known = phrases.vocabulary[place] == words.hash
    begins = known & np.concatenate(([True], ~known[:-1] | (words.text[1:] != words.text[:-1])))
    ends = known & np.concatenate((~known[1:] | (words.text[1:] != words.text[:-1]), [True]))
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    long_enough = end - start >= phrases.length.min()
    start, length = start[long_enough], (end - start)[long_enough]
    if not len(start):
        return nothing
    # Each part is followed by a separator; one more stands before the first part.
    part_start = np.concatenate(([0], np.cumsum(length + 1)[:-1])) + 1
    sequence = np.zeros(int((length + 1).sum()) + 1, np.int32)
    inner = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    word = np.repeat(start, length) + inner
    at = np.repeat(part_start, length) + inner
    sequence[at] = place[word] + 1
    word_at = np.zeros(len(sequence), np.int64)
    word_at[at] = word
    index = ShardIndex(sequence, len(phrases.vocabulary))
    phrase, low, high = index.search(phrases.symbols)
    count = high - low
    rows = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
    return word_at[index.locate(rows)], np.repeat(phrase, count)


def _mark_chunk(texts: Texts, phrases: Phrases, known: list[dict] | None) -> list[dict]:
    """Results for each text, joined with those of earlier blocks."""
    words = find_words(texts)
    first, phrase = find_phrases(words, phrases)
    results = [{"n_words": int(n), "spans": [], "items": []} for n in words.per_text]
    cover = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, first + phrases.length[phrase], -1)
    touched = set(np.unique(words.text[first]).tolist())
    items: dict[int, set[str]] = {}
    for text, found in np.unique(np.stack((words.text[first], phrase)), axis=1).T.tolist():
        owners = slice(phrases.owner_start[found], phrases.owner_start[found + 1])
        items.setdefault(text, set()).update(phrases.items[owners])
    begin = words.first
    for row, earlier in enumerate(known or []):
        if earlier["spans"]:
            touched.add(row)
            items.setdefault(row, set()).update(earlier["items"])
            for span in earlier["spans"]:
                cover[begin[row] + span["first_word"]] += 1
                cover[begin[row] + span["end_word"]] -= 1
    hit = np.cumsum(cover[:-1]) > 0
    for row in touched:
        own = slice(begin[row], begin[row] + words.per_text[row])
        edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[own].astype(np.int8), [0]))))
        data = texts.data[texts.offsets[row]:texts.offsets[row + 1]]
        chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        start, end = words.start[own] - texts.offsets[row], words.end[own] - texts.offsets[row]
        results[row]["spans"] = [
            {"first_word": int(a), "end_word": int(b), "start": int(chars[start[a]]),
             "end": int(chars[end[b - 1]])} for a, b in edges.reshape(-1, 2)]
        results[row]["items"] = sorted(items.get(row, ()))
    return results


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, list]]:
    """The benchmark's ids and texts, at most about ``BLOCK_CHARS`` characters at a time."""
    items = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")) \
        .where(F.col("text").isNotNull())
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // BLOCK_CHARS))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield [r["id"] for r in rows], [r["text"] for r in rows]


def mark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                  item_col: str = "item_id", window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``spans`` (merged stretches of benchmark text, in words and in characters)
    and ``items`` (ids of the items found, as sorted strings) to every row."""
    marked = docs.drop(*RESULTS.names)
    columns = list(marked.columns)
    results = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct(
        [(name, pa.int64()) for name in SPAN.names]))), ("items", pa.list_(pa.string()))])
    folder, sent = fresh_dir(docs.sparkSession, "benchmark"), None
    for number, (ids, texts) in enumerate(_blocks(benchmark, item_col, text_col)):
        if sent is not None:
            marked = store(marked, f"{folder}/{number}")
            sent.destroy()
        sent = docs.sparkSession.sparkContext.broadcast(Phrases(ids, texts, window))

        def run(batches: Iterator[pa.RecordBatch], sent=sent, number=number) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for chunk in text_chunks(batch.column(text_col)):
                    rows = slice(chunk.first, chunk.first + len(chunk))
                    earlier = batch.slice(chunk.first, len(chunk)).select(["spans", "items"]) \
                        .to_pylist() if number else None
                    found += _mark_chunk(chunk, sent.value, earlier)
                    assert len(found) == rows.stop
                added = pa.array(found, results)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c) for c in columns], *added.flatten()], [*columns, *RESULTS.names])

        schema = T.StructType([*docs.drop(*RESULTS.names).schema.fields, *RESULTS.fields])
        marked = marked.mapInArrow(run, schema)
    return marked


def hit_words() -> Column:
    """Number of words inside the spans of a marked row."""
    return F.aggregate("spans", F.lit(0).cast("long"),
                       lambda total, span: total + span["end_word"] - span["first_word"])


def is_contaminated(least_share: int = 20) -> Column:
    """Whether at least one word in ``least_share`` of a marked row is benchmark text."""
    return (hit_words() > 0) & (hit_words() * least_share >= F.col("n_words"))
