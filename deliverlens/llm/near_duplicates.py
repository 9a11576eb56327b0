"""Group near-duplicate documents: DartMinHash signatures, banded joining and an exact check.

Two texts are near duplicates if they share at least ``SIMILARITY`` of their distinct shingles of
five words (Jaccard similarity); groups are the connected components of those links.

*Signatures.*  A text is a set of weighted elements, its shingles.  Every element has an endless,
hash-determined rain of darts over a plane of weight and rank; a text sees the darts that fall below
the weight of its elements.  Darts are dealt to the coordinates of the signature, and each coordinate
keeps its dart of the lowest rank, so two texts agree in a coordinate with a probability equal to
their weighted similarity.  Only ranks low enough to give each coordinate a few darts are looked at,
which costs about one dart for each element of a long text.

*Joining.*  Coordinates are joined into bands, and texts with an equal band are candidates.  Comparing
all texts of a band's bucket would cost the square of its size, so each is compared with leaders: a
hash-chosen member of the bucket, one among the members that also share the next band, and one among
those that share the next two, which are ever more alike.  In a second step each is compared with
the member of its bucket that has the most links so far.  These steps make a few comparisons per row
and find most groups.  Where a bucket still holds several groups, a join on the rarest shingles of its
texts finds every pair of near duplicates between them, and no bucket is cut.

*Check.*  The similarity of each candidate pair is computed from the whole texts.

Equal texts are one node from the start.  Nodes are 64-bit hashes of the text; among N distinct texts
about N*N/2**65 pairs share one by chance.

Defined results: a null text counts as empty; equal texts are always one group, also when they are
empty or have no words; a group is named by its smallest id, null if no member has one; every input
row is returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverlens.functions.frames import stack_rows
from deliverlens.llm.components import components
from deliverlens.llm.words import Texts, find_words, mix, shingles, text_chunks
from deliverlens.session import fresh_dir, store

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
BAND_ROWS = 4
# Bands that members share with their leader.
LEVELS = 3
# Shingles are ordered by how many fall into their slot, a stand-in for how common they are.
SLOTS = 1 << 20
PAIR_BYTES = 1 << 20
# Short texts look at many more darts than they have shingles, so signatures are made for this many
# texts at a time, whatever their length.
SETS_AT_ONCE = 256

_SLOT_SHIFT = np.uint64(64 - SLOTS.bit_length() + 1)
_FRACTION_BITS = 48
_NO_DART = np.uint64(0xFFFFFFFFFFFFFFFF)
# Chance of at most 0, 1, 2, ... darts in a unit cell: a Poisson distribution with mean 1.
_POISSON = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])


def dart_signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, owners: int,
                    size: int) -> np.ndarray:
    """Signatures of ``owners`` weighted sets as an array of ``size`` columns.

    Set ``owner[i]`` holds ``element[i]`` (a 64-bit hash) with ``weight[i]``; a repeated element
    counts once.  Sets without elements keep the highest value everywhere.
    """
    signature = np.full((owners, size), _NO_DART, np.uint64)
    total = np.bincount(owner, weight, owners)
    limit = np.divide(size * (math.log(size) + 4), total, out=np.zeros(owners), where=total > 0)
    open_sets = total > 0
    while open_sets.any():
        chosen = np.flatnonzero(open_sets[owner])
        # A unit cell covers one unit of weight and one of rank and holds a Poisson number of darts.
        ranks = np.ceil(limit[owner[chosen]]).astype(np.int64)
        cells = ranks * np.ceil(weight[chosen]).astype(np.int64)
        source = np.repeat(chosen, cells)
        cell = np.arange(len(source)) - np.repeat(np.cumsum(cells) - cells, cells)
        rank, level = cell % np.repeat(ranks, cells), cell // np.repeat(ranks, cells)
        place = (rank.astype(np.uint64) << np.uint64(20)) + level.astype(np.uint64) + np.uint64(1)
        seed = mix(element[source] + place * np.uint64(0xD6E8FEB86659FD93))
        darts = np.searchsorted(_POISSON, (seed >> np.uint64(11)) / 2.0 ** 53)
        number = np.arange(int(darts.sum())) - np.repeat(np.cumsum(darts) - darts, darts)
        source, rank, level = (np.repeat(x, darts) for x in (source, rank, level))
        dart = mix(np.repeat(seed, darts) + (number + 1).astype(np.uint64))
        height = (rank.astype(np.uint64) << np.uint64(_FRACTION_BITS)) \
            | (dart >> np.uint64(64 - _FRACTION_BITS))
        target = mix(dart)
        low = (height / 2.0 ** _FRACTION_BITS < limit[owner[source]]) \
            & (level + (target >> np.uint64(40)) / 2.0 ** 24 < weight[source])
        coordinate = (target & np.uint64(0xFFFFFFFF)) % np.uint64(size)
        np.minimum.at(signature.reshape(-1),
                      owner[source[low]] * size + coordinate[low].astype(np.int64), height[low])
        # A set with an empty coordinate looks at twice as many ranks.
        open_sets &= (signature == _NO_DART).any(axis=1)
        limit[open_sets] *= 2
    return signature


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key for each band of neighbouring coordinates."""
    parts = signature.reshape(len(signature), bands, -1)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for column in range(parts.shape[2]):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, column])
    return key.view(np.int64)


def _band_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch.column("text")):
            owner, element = shingles(find_words(chunk), SHINGLE_WORDS)
            keys = np.zeros((len(chunk), BANDS), np.int64)
            for first in range(0, len(chunk), SETS_AT_ONCE):
                sets = min(SETS_AT_ONCE, len(chunk) - first)
                own = slice(*np.searchsorted(owner, (first, first + sets)))
                keys[first:first + sets] = band_keys(dart_signatures(
                    owner[own] - first, element[own], np.ones(own.stop - own.start), sets,
                    BANDS * BAND_ROWS))
            has = np.bincount(owner, minlength=len(chunk)) > 0
            nodes = batch.column("node").slice(chunk.first, len(chunk)).filter(pa.array(has))
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(0, has.sum() * BANDS + 1, BANDS), pa.int32()),
                pa.array(keys[has].reshape(-1)))
            yield pa.RecordBatch.from_arrays([nodes, lists], ["node", "bands"])


def _pair_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of pairs with about ``PAIR_BYTES`` of text."""
    size = np.cumsum(pc.binary_length(batch.column("text_a")).to_numpy(zero_copy_only=False)
                     + pc.binary_length(batch.column("text_b")).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(size):
        done = size[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(size, done + PAIR_BYTES)))
        yield batch.slice(row, end - row)
        row = end


def _distinct_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct shingles of each text, and all of them keyed by text, ascending."""
    size, keys = np.zeros(len(column), np.int64), []
    for chunk in text_chunks(column):
        owner, element = shingles(find_words(chunk), SHINGLE_WORDS)
        owner = owner + chunk.first
        key, at = np.unique(mix(owner.astype(np.uint64) + np.uint64(1)) ^ element, return_index=True)
        size += np.bincount(owner[at], minlength=len(column))
        keys.append(np.stack((key, owner[at].astype(np.uint64))))
    joined = np.concatenate(keys, axis=1)
    return size, joined[:, np.argsort(joined[0])]


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _pair_slices(batch):
            size_a, keys_a = _distinct_shingles(part.column("text_a"))
            size_b, keys_b = _distinct_shingles(part.column("text_b"))
            _, at, _ = np.intersect1d(keys_a[0], keys_b[0], assume_unique=True, return_indices=True)
            common = np.bincount(keys_a[1][at].astype(np.int64), minlength=len(part))
            alike = common >= SIMILARITY * (size_a + size_b - common) - 1e-9
            yield pa.RecordBatch.from_arrays(
                [part.column("a"), part.column("b"), pa.array(alike & (common > 0))],
                ["a", "b", "alike"])


def _with_leader(members: DataFrame, key: str, leader: Column) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of every member and the ``leader`` (an aggregate) of its bucket."""
    # A hashed key makes Spark shuffle both sides, so that it can split a large bucket.
    leaders = members.groupBy(key).agg(leader.alias("_leader")) \
        .select(F.xxhash64(key).alias("_k"), F.col(key).alias("_key"), "_leader")
    return (members.select(F.xxhash64(key).alias("_k"), key, "node").join(leaders, "_k")
            .where((F.col(key) == F.col("_key")) & (F.col("node") != F.col("_leader")))
            .select(F.least("node", "_leader").alias("a"), F.greatest("node", "_leader").alias("b")))


def _check(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``(a, b, alike)`` of each pair, from the whole texts."""
    with_b = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    with_both = with_b.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    return with_both.select("a", "b", "text_a", "text_b") \
        .mapInArrow(_link_batches, "a long, b long, alike boolean")


def _ordered_shingles(texts: Texts, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text, shingle)`` without repeats; within a text, shingles of the least filled slots come first."""
    owner, element = shingles(find_words(texts), SHINGLE_WORDS)
    order = np.lexsort((element, counts[element >> _SLOT_SHIFT], owner))
    owner, element = owner[order], element[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (element[1:] != element[:-1])
    return owner[new], element[new]


def _slot_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of ``texts`` fall into each of ``SLOTS`` slots by their hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                _, element = shingles(find_words(chunk), SHINGLE_WORDS)
                counts += np.bincount((element >> _SLOT_SHIFT).astype(np.int64), minlength=SLOTS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])

    total = texts.select("text").mapInArrow(run, "slot long, n long").groupBy("slot") \
        .agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[total.column("slot").to_numpy()] = total.column("n").to_numpy()
    return counts


def _pairs_between_groups(texts: DataFrame, folder: str) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of ``texts`` (``node, root, text``) with different roots, among them
    every pair of near duplicates.

    Near duplicates share one of their first shingles in any order that is the same for all texts: a text
    of n shingles can miss at most n - SIMILARITY * n of them.  With rare shingles first, few other texts
    share one.
    """
    sent = texts.sparkSession.sparkContext.broadcast(_slot_counts(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                owner, element = _ordered_shingles(chunk, sent.value)
                size = np.bincount(owner, minlength=len(chunk))
                place = np.arange(len(owner)) - (np.cumsum(size) - size)[owner]
                early = place <= size[owner] - np.ceil(SIMILARITY * size[owner] - 1e-9)
                row = pa.array(chunk.first + owner[early])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(element[early].view(np.int64)), batch.column("node").take(row),
                     batch.column("root").take(row), pa.array(size[owner[early]]),
                     pa.array((size[owner] - place)[early])], ["shingle", "node", "root", "size", "left"])

    rows = store(texts.select("node", "root", "text").mapInArrow(
        run, "shingle long, node long, root long, size long, left long"), f"{folder}/first-shingles")
    # Texts of the largest group that has a shingle are not compared with each other.
    largest = rows.groupBy("shingle", "root").agg(F.count("*").alias("_rows")).groupBy("shingle") \
        .agg(F.max_by("root", F.struct("_rows", "root")).alias("_main"), F.count("*").alias("_groups")) \
        .where("_groups > 1").select(F.xxhash64("shingle").alias("_k"), F.col("shingle").alias("_s"), "_main")
    mixed = store(rows.withColumn("_k", F.xxhash64("shingle")).join(largest, "_k")
                  .where("shingle = _s").drop("_s"), f"{folder}/mixed-shingles")
    others = mixed.where("root != _main").select("_k", *[F.col(name).alias(f"_{name}") for name in
                                                         ("shingle", "node", "root", "size", "left")])
    # What two texts have in common is at most what is left of either from their first common shingle on.
    enough = F.least("left", "_left") * (1 + SIMILARITY) >= SIMILARITY * (F.col("size") + F.col("_size")) - 1e-6
    return (mixed.join(others, "_k").where((F.col("shingle") == F.col("_shingle"))
                                           & (F.col("root") != F.col("_root")) & enough)
            .select(F.least("node", "_node").alias("a"), F.greatest("node", "_node").alias("b")).distinct())


def find_groups(texts: DataFrame) -> DataFrame:
    """``(node, root)`` of every text among ``texts`` (``node, text``, where equal texts have equal
    nodes) that has near duplicates and is not the smallest node of its group, which is the root."""
    folder = fresh_dir(texts.sparkSession, "near-duplicates")
    bands = texts.mapInArrow(_band_batches, "node long, bands array<long>") \
        .groupBy("node").agg(F.first("bands").alias("bands"))
    levels = [f"level_{i}" for i in range(LEVELS)]
    following = [F.get("bands", F.pmod(F.col("_at") + i, F.lit(BANDS))) for i in range(LEVELS)]
    rows = store(bands.select("node", "bands", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
                              .alias("_at"))
                 .select("node", *[F.xxhash64(*following[:i + 1]).alias(name)
                                   for i, name in enumerate(levels)]), f"{folder}/bands")
    buckets = rows.groupBy(levels[0]).agg(F.min("node").alias("_low"), F.max("node").alias("_high")) \
        .where(F.col("_low") != F.col("_high")).select(F.xxhash64(levels[0]).alias("_k"))
    members = store(rows.withColumn("_k", F.xxhash64(levels[0])).join(buckets, "_k", "left_semi")
                    .drop("_k"), f"{folder}/members")
    # Only texts that share a band are compared; equal texts are reduced to one before the shuffle.
    shared = store(texts.dropDuplicates(["node"]).join(members.select("node").distinct(), "node"),
                   f"{folder}/texts")
    orders = [0x5851F42D4C957F2D * (i + 1) % (1 << 62) for i in range(LEVELS)]
    first = [_with_leader(members, name, F.min(F.col("node").bitwiseXOR(F.lit(order)))
                          .bitwiseXOR(F.lit(order))) for name, order in zip(levels, orders, strict=True)]
    checked = store(_check(stack_rows(first).distinct(), shared), f"{folder}/checked")
    links = checked.where("alike").select("a", "b")
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node") \
        .agg(F.count("*").alias("_degree"))
    linked = members.select("node", levels[0]).join(degrees, "node", "left")
    hubs = _with_leader(linked, levels[0], F.max_by("node", F.struct(
        F.coalesce("_degree", F.lit(0)), "node"))).distinct()
    more = store(_check(hubs.join(checked, ["a", "b"], "left_anti"), shared), f"{folder}/hubs")
    roots = components(links.union(more.where("alike").select("a", "b")))
    placed = members.select(F.xxhash64(levels[0]).alias("_k"), "node").join(roots, "node", "left") \
        .withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("_k").agg(F.min("root").alias("_low"), F.max("root").alias("_high")) \
        .where("_low != _high").select(F.xxhash64("_k").alias("_m"))
    open_nodes = store(placed.withColumn("_m", F.xxhash64("_k")).join(mixed, "_m", "left_semi")
                       .select("node", "root").distinct(), f"{folder}/open")
    pairs = _pairs_between_groups(shared.join(open_nodes, "node"), folder) \
        .join(checked.union(more).select("a", "b"), ["a", "b"], "left_anti")
    last = store(_check(pairs, shared), f"{folder}/between")
    return components(last.where("alike").select("a", "b").union(roots.select("node", "root")))


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``<id_col>, node, group_id, group_size, keep``.

    ``group_id`` is the smallest id of the group and ``group_size`` its number of rows.  ``keep``
    marks the row that stands for the group; rows equal to it in id and text are marked as well.
    """
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .withColumn("node", F.xxhash64("text"))
    roots = find_groups(texts.select("node", "text"))
    folder = fresh_dir(docs.sparkSession, "groups")
    rows = texts.select(id_col, "node")
    rooted = store(rows.join(roots, "node", "left")
                   .select(id_col, "node", F.coalesce("root", "node").alias("root")), f"{folder}/rows")
    # The smallest id, and among rows that share it the smallest node, stands for the group.
    ids = rooted.groupBy("root").agg(F.min(id_col).alias("group_id"), F.count("*").alias("group_size"))
    ids = ids.select(F.xxhash64("root").alias("_k"), F.col("root").alias("_root"), "group_id",
                     "group_size")
    named = rooted.withColumn("_k", F.xxhash64("root")).join(ids, "_k") \
        .where(F.col("root") == F.col("_root"))
    first = named.where(F.col(id_col).eqNullSafe(F.col("group_id"))).groupBy("root") \
        .agg(F.min("node").alias("_first")).select(F.xxhash64("root").alias("_k"),
                                                  F.col("root").alias("_root"), "_first")
    return named.drop("_root").join(first, "_k").where(F.col("root") == F.col("_root")).select(
        id_col, "node", "group_id", "group_size",
        (F.col(id_col).eqNullSafe(F.col("group_id")) & (F.col("node") == F.col("_first"))).alias("keep"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stand for their group, exactly one for each group."""
    groups = group_near_duplicates(docs, id_col, text_col)
    groups = store(groups.where("keep").groupBy(id_col, "node").count(),
                   f"{fresh_dir(docs.sparkSession, 'kept')}/rows")
    chosen = groups.select(F.col(id_col).alias("_id"), F.col("node").alias("_node"))
    node = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    kept = docs.withColumn("_n", node).join(
        chosen, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_n") == F.col("_node")), "left_semi")
    if not groups.where("count > 1").isEmpty():
        kept = kept.dropDuplicates([id_col, "_n"])
    return kept.drop("_n")
