"""Tell the language of texts with character language models.

Every language has an interpolated Kneser-Ney model of ``ORDER`` characters, counted over all training
texts.  A text gets the language whose model needs the fewest bits per character.  Texts are read as
lower-case letters with one blank between words.

The counts of all sequences are stored as tables, a row per sequence with one value per language; nothing
is left out of them.  The log probabilities of the most frequent sequences, at most ``FREQUENT_VALUES``
numbers, are sent to every task in a hash array: sorted by the hash of the sequence, with a small table of
bucket starts that makes a lookup a step or two.  The other sequences of a text, rare or never seen, get
theirs from the stored tables by a join.  Where a sequence is looked up makes no difference to its
probability.

A prediction is ``accepted`` if the text costs no more bits per character than all but a
``REJECTED`` share of the training texts of that language.

Defined results: a text that is null or has no letter gets ``und``, a score of 0 and is not accepted; so
does every text if there is nothing to learn from; rows without a language or a text teach nothing;
ties go to the language that sorts first.  Columns named like the results are replaced.  Texts are told
apart by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverlens.llm.words import Texts, mix, text_chunks
from deliverlens.session import fresh_dir, store

ORDER = 4
DISCOUNT = 0.75
REJECTED = 0.001
FREQUENT_VALUES = 4_000_000
UNKNOWN = "und"
# Probability of every symbol before any text is counted.
UNIFORM = 1.0 / (1 << 12)
_BITS = np.uint64(16)


@cache
def _letters() -> np.ndarray:
    """16-bit symbol of every code point: its lower-case form if it is a letter, else 0."""
    table = np.zeros(0x110000, np.uint16)
    for code in range(0x32400):
        if chr(code).isalpha():
            table[code] = (ord(chr(code).lower()[0]) & 0xFFFF) or 1
    return table


def sequences(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """``(text, sequence)`` of every run of ``ORDER`` symbols, packed into 64 bits.  A text starts after
    blanks, and blanks follow each other only there."""
    codes = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    chars = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))[texts.offsets]
    symbols = _letters()[codes]
    text = np.repeat(np.arange(len(texts)), np.diff(chars))
    before = np.concatenate(([0], symbols[:-1]))
    first = np.concatenate(([True], text[1:] != text[:-1])) if len(text) else np.zeros(0, bool)
    kept = (symbols > 0) | ((before > 0) & ~first)
    text, symbols = text[kept], symbols[kept].astype(np.uint64)
    packed = symbols.copy()
    for back in range(1, ORDER):
        same = np.zeros(len(text), bool)
        same[back:] = text[back:] == text[:-back]
        packed[same] |= symbols[:-back][same[back:]] << (_BITS * np.uint64(back))
    return text, packed


class HashArray:
    """Sorted hashes of 64-bit keys, found through a table of bucket starts."""

    def __init__(self, keys: np.ndarray):
        hashes = mix(keys + np.uint64(1))
        self.order = np.argsort(hashes)
        self.hashes = np.append(hashes[self.order], np.uint64(0xFFFFFFFFFFFFFFFF))
        self.shift = np.uint64(64 - max(1, int(len(keys)).bit_length()))
        starts = np.arange((1 << (64 - int(self.shift))), dtype=np.uint64) << self.shift
        self.start = np.searchsorted(self.hashes[:-1], starts).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key in the sorted array, or -1."""
        hashes = mix(keys + np.uint64(1))
        at = self.start[hashes >> self.shift]
        there = self.hashes[at]
        walking = np.flatnonzero(there < hashes)
        while len(walking):
            at[walking] += 1
            there[walking] = self.hashes[at[walking]]
            walking = walking[there[walking] < hashes[walking]]
        return np.where((there == hashes) & (at < len(self.order)), at, -1)


@dataclass(frozen=True)
class Model:
    """Fitted models of all ``languages``, with arrays of one value per language throughout.

    ``folder`` holds ``sequences-n``, the count of every sequence of n symbols, and ``contexts-n``, the total
    and the number of distinct continuations of their first n - 1 symbols.  ``frequent`` finds the rows
    of ``log_probability``; ``limits`` are the highest accepted bits per character.
    """

    languages: list[str]
    folder: str
    frequent: HashArray | None = None
    log_probability: np.ndarray | None = None
    limits: list[float] | None = None


def _context(order: int) -> Column:
    """All symbols of ``key`` but the last."""
    return F.shiftrightunsigned("key", 16) if order > 1 else F.lit(0).cast("long")


def _shorter(order: int) -> Column:
    """All symbols of ``key`` but the first."""
    return F.col("key").bitwiseAND(F.lit((1 << (16 * (order - 1))) - 1))


def store_counts(counts: DataFrame, languages: list[str], folder: str) -> Model:
    """Store the tables of a model.  ``counts`` has ``lang, key, n`` for the longest sequences; shorter ones
    count the distinct symbols that precede them."""
    def sums(value: Callable[[Column], Column]) -> Column:
        return F.array(*[F.sum(value(F.get("count", F.lit(i)))) for i in range(len(languages))])

    present = lambda n: (n > 0).cast("long")
    level = counts.groupBy("key").agg(F.array(*[
        F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)) for lang in languages]).alias("count"))
    for order in range(ORDER, 0, -1):
        level = store(level, f"{folder}/sequences-{order}")
        store(level.groupBy(_context(order).alias("context"))
              .agg(sums(lambda n: n).alias("total"), sums(present).alias("kinds")), f"{folder}/contexts-{order}")
        level = level.groupBy(_shorter(order).alias("key")).agg(sums(present).alias("count"))
    return Model(languages, folder)


def probabilities(keys: DataFrame, model: Model, order: int = ORDER) -> DataFrame:
    """``(key, probability)``: the Kneser-Ney probability of the last symbol of each of the distinct ``keys``
    after the others, in every language."""
    read = keys.sparkSession.read.parquet
    rows = keys.select("key", _context(order).alias("context"), _shorter(order).alias("shorter"))
    if order == 1:
        rows = rows.withColumn("lower", F.array_repeat(F.lit(UNIFORM), len(model.languages)))
    else:
        lower = probabilities(rows.select(F.col("shorter").alias("key")).distinct(), model, order - 1)
        rows = rows.join(lower.toDF("shorter", "lower"), "shorter")
    rows = rows.join(read(f"{model.folder}/sequences-{order}"), "key", "left") \
        .join(read(f"{model.folder}/contexts-{order}"), "context", "left")

    def smoothed(language: Column) -> Column:
        lower, total = F.get("lower", language), F.get("total", language)
        above = F.greatest(F.coalesce(F.get("count", language), F.lit(0)) - DISCOUNT, F.lit(0.0))
        return F.when(total > 0, (above + DISCOUNT * F.get("kinds", language) * lower) / total).otherwise(lower)

    every = F.sequence(F.lit(0), F.lit(len(model.languages) - 1))
    return rows.select("key", F.transform(every, smoothed).alias("probability"))


def _log_probabilities(keys: DataFrame, model: Model) -> DataFrame:
    logs = F.transform("probability", lambda p: F.log2(p).cast("float"))
    return probabilities(keys, model).select("key", logs.alias("log"))


def _with_frequent(model: Model, read: Callable[[str], DataFrame]) -> Model:
    """``model`` with the hash array of the sequences that make up the largest shares of any language."""
    width = len(model.languages)
    totals = read(f"{model.folder}/contexts-{ORDER}") \
        .agg(*[F.sum(F.get("total", F.lit(i))) for i in range(width)]).first()
    share = F.array_max(F.zip_with("count", F.array(*[F.lit(float(n)) for n in totals]), lambda n, all_: n / all_))
    graded = read(f"{model.folder}/sequences-{ORDER}") \
        .select("key", F.floor(-8 * F.log2(share)).alias("grade"))
    # There are a few hundred grades at most, as a share is at least one part in the size of the corpus.
    sizes = sorted(graded.groupBy("grade").count().collect())
    fitting = np.cumsum([size for _, size in sizes]) * width <= FREQUENT_VALUES
    last = sizes[int(fitting.sum()) - 1][0] if fitting.any() else -1
    table = _log_probabilities(graded.where(F.col("grade") <= last).select("key"), model).toArrow() \
        .combine_chunks()
    frequent = HashArray(table.column("key").to_numpy().view(np.uint64))
    logs = np.concatenate([np.zeros(0, np.float32), *[
        chunk.flatten().to_numpy(zero_copy_only=False) for chunk in table.column("log").chunks]])
    return replace(model, frequent=frequent,
                   log_probability=logs.astype(np.float32).reshape(-1, width)[frequent.order])


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model | None:
    """Count all rows of ``docs`` that have a text and a language, fit the models, and take the limits of
    every language from all its texts."""
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").dictionary_encode()
            code = names.indices.to_numpy(zero_copy_only=False)
            for chunk in text_chunks(batch.column("text")):
                text, keys = sequences(chunk)
                spoken = code[chunk.first + text]
                for language in np.unique(spoken):
                    found, times = np.unique(keys[spoken == language], return_counts=True)
                    name = pa.array([names.dictionary[int(language)].as_py()] * len(found), pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [name, pa.array(found.view(np.int64)), pa.array(times)], ["lang", "key", "n"])

    folder = fresh_dir(docs.sparkSession, "language-models")
    counts = store(rows.mapInArrow(count, "lang string, key long, n long").groupBy("lang", "key")
                   .agg(F.sum("n").alias("n")), f"{folder}/counts")
    languages = sorted(row["lang"] for row in counts.select("lang").distinct().collect())
    if not languages:
        return None
    model = _with_frequent(store_counts(counts, languages, folder), docs.sparkSession.read.parquet)
    limits = dict(identify(rows, model).where(F.col("lang") == F.col("lang_pred")).groupBy("lang")
                  .agg(F.percentile_approx("bits", 1 - REJECTED, 10_000)).collect())
    return replace(model, limits=[limits.get(lang, float("inf")) for lang in languages])


def _read_texts(texts: DataFrame, model: Model) -> DataFrame:
    """For every row of ``text_id, text``: its number of characters, their log probabilities by language as far
    as they are among the frequent ones, and how often it has which other sequences."""
    sent = texts.sparkSession.sparkContext.broadcast((model.frequent, model.log_probability))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, logs = sent.value
        width = logs.shape[1]
        lists = lambda offsets, values: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                text, keys = sequences(chunk)
                row = frequent.find(keys)
                known, other = row >= 0, np.flatnonzero(row < 0)
                bits = np.stack([np.bincount(text[known], logs[row[known], i], len(chunk))
                                 for i in range(width)], axis=1)
                other = other[np.lexsort((keys[other], text[other]))]
                owner, key = text[other], keys[other]
                first = np.flatnonzero(np.concatenate(
                    ([True], (owner[1:] != owner[:-1]) | (key[1:] != key[:-1])))[:len(other)])
                ends = np.searchsorted(owner[first], np.arange(len(chunk) + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_id").slice(chunk.first, len(chunk)),
                     pa.array(np.bincount(text, minlength=len(chunk))),
                     lists(np.arange(len(chunk) + 1) * width, bits.ravel().astype(float)),
                     lists(ends, key[first].view(np.int64)),
                     lists(ends, np.diff(np.append(first, len(other))))],
                    ["text_id", "size", "logs", "key", "times"])

    return texts.mapInArrow(run, "text_id long, size long, logs array<double>, key array<long>, times array<long>")


def identify(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1, the share of the best language), ``bits`` per character and
    ``accepted`` to every row.  Equal texts are judged once."""
    docs = docs.drop("lang_pred", "score", "bits", "accepted")
    unknown = {"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "bits": F.lit(0.0), "accepted": F.lit(False)}
    if model is None:
        return docs.withColumns(unknown)
    folder, width = fresh_dir(docs.sparkSession, "languages"), len(model.languages)
    text = F.coalesce(text_col, F.lit(""))
    texts = store(_read_texts(docs.select(F.xxhash64(text).alias("text_id"), text.alias("text")), model)
                  .groupBy("text_id")
                  .agg(F.first(F.struct("size", "logs", "key", "times")).alias("found"), F.count("*").alias("copies"))
                  .select("text_id", "found.*", "copies"), f"{folder}/texts")
    others = texts.select("text_id", F.inline(F.arrays_zip("key", "times")))
    keys = store(others.select("key").distinct(), f"{folder}/other-sequences")
    looked_up = others.join(_log_probabilities(keys, model), "key").groupBy("text_id").agg(F.array(*[
        F.sum(F.col("times") * F.get("log", F.lit(i))) for i in range(width)]).alias("more"))
    costs = F.when(F.col("size") > 0, F.zip_with(
        "logs", F.coalesce("more", F.array_repeat(F.lit(0.0), width)), lambda one, two: -(one + two) / F.col("size")))
    judged = texts.join(looked_up, "text_id", "left").select("text_id", "copies", costs.alias("costs")) \
        .withColumn("bits", F.array_min("costs")) \
        .withColumn("place", F.array_position("costs", F.col("bits")).cast("int"))
    pick = lambda values: F.when(F.col("place").isNotNull(), F.element_at(
        F.array(*[F.lit(value) for value in values]), F.col("place")))
    total = F.aggregate("costs", F.lit(0.0), lambda sum_, cost: sum_ + F.pow(F.lit(2.0), 4 * (F.col("bits") - cost)))
    results = store(judged.select(
        F.col("text_id").alias("_text_id"), "copies", pick(model.languages).alias("lang_pred"),
        (1 / total).alias("score"), "bits",
        (F.col("bits") <= pick(model.limits) if model.limits else F.lit(False)).alias("accepted")), f"{folder}/results")
    # At most a thousand texts make up a thousandth of all rows; their copies are not shuffled.
    rows = results.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    often = F.broadcast(results.where(F.col("copies") * 1000 >= rows).drop("copies"))
    docs, same = docs.withColumn("_text", F.xxhash64(text)), F.col("_text") == F.col("_text_id")
    found = docs.join(often, same).unionByName(
        docs.join(often, same, "left_anti").join(results.drop("copies"), same, "left"))
    return found.drop("_text", "_text_id") \
        .withColumns({name: F.coalesce(name, value) for name, value in unknown.items()})
