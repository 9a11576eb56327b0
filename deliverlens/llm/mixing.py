"""Mix sources to target weights: how many words of each document a training mix takes.

Every document gets a hash-random key.  Within a source, documents are taken in key order until
the source's word budget is used up, so a partial pass is a uniform random sample of the source;
a budget above the source's size starts with whole passes.

The cut is found with prefix sums over ranges of the key: word totals per (source, key range)
come from a partial aggregation, a window over those few totals finds the range that holds the
cut, and only the documents of that one range per source are sorted.  No source, however large,
is ever gathered or sorted in one task, and the texts themselves are not shuffled: the result is
a join with one row per source.

Defined results: a null text counts 0 words and takes 0; a null source is a source of its own; rows
that are equal in every key column share one key, and if the cut falls on them they share the
remaining words evenly; an empty table gives an empty result.  Columns of the input that carry
one of the output names are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deliverlens.functions.frames import join_null_safe
from deliverlens.session import fresh_dir, store

WORD = r"[^\x20\x09-\x0D]+"
KEY_RANGES = 1 << 12


def count_words(text: Column) -> Column:
    """Number of runs of non-blank characters; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycle_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources (one row each) the ``weights`` in turn, by code point order, null last."""
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choices = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn(
        "weight", F.element_at(choices, (position % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, share: float, max_passes: float) -> DataFrame:
    """Word target per source from ``source, source_size, weight``.

    The targets add up to ``share`` times all words, in proportion to the weights, except that no
    source gives more than ``max_passes`` times its size; what it cannot give is shared again by
    weight.  That fixed point is ``min(level * weight, limit)`` for one common level, found by
    trying each source, in the order in which they reach their limit, as the first one that stays
    below it.
    """
    everything = Window.partitionBy()
    limit = F.col("source_size") * F.lit(float(max_passes))
    by_limit = Window.orderBy("_reach", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = (
        sources.withColumn("_limit", limit).withColumn("_reach", F.col("_limit") / F.col("weight"))
        .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_level", (F.col("_total") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
                    / F.sum("weight").over(onward))
    )
    fits = F.when(F.col("_level") <= F.col("_reach"), F.col("_level"))
    level = F.max(fits).over(everything)
    return levels.withColumn("_common", level).select(
        "source", "source_size",
        F.coalesce(F.least(F.col("_common") * F.col("weight"), F.col("_limit")), F.col("_limit"))
        .alias("target"))


def find_cuts(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole passes, and the key at which the last, partial pass stops.

    ``keyed`` has ``source, key, size``; ``targets`` has ``source, source_size, target``.  Returns
    ``source, source_size, target, passes, cut_key, cut_words, cut_size``: rows below ``cut_key``
    are taken once more, and the rows at it share ``cut_words`` of their ``cut_size`` words.
    """
    width = (1 << 64) // KEY_RANGES
    ranged = keyed.withColumn("_range", F.floor(F.col("key") / F.lit(float(width))))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))) \
        .otherwise(F.lit(0)).cast("long")
    # Rounded down, the rest stays below the size of the source, so that a cut always exists.
    budgets = targets.withColumn("passes", passes).withColumn(
        "_rest", F.floor(F.col("target") - F.col("passes") * F.col("source_size")))

    def crossing(totals: DataFrame, order: str, rest: str) -> DataFrame:
        running = Window.partitionBy("source").orderBy(order) \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        with_end = totals.withColumn("_end", F.sum("_words").over(running))
        return with_end.where((F.col(rest) < F.col("_end"))
                              & (F.col(rest) >= F.col("_end") - F.col("_words")))

    range_totals = ranged.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    cut_ranges = crossing(join_null_safe(range_totals, budgets.select("source", "_rest"), ["source"]),
                          "_range", "_rest") \
        .select("source", "_range", (F.col("_rest") - F.col("_end") + F.col("_words")).alias("_left"))
    key_totals = join_null_safe(ranged, cut_ranges, ["source", "_range"]) \
        .groupBy("source", "key", "_left").agg(F.sum("size").alias("_words"))
    cuts = crossing(key_totals, "key", "_left").select(
        "source", F.col("key").alias("cut_key"),
        (F.col("_left") - F.col("_end") + F.col("_words")).alias("cut_words"),
        F.col("_words").alias("cut_size"))
    return join_null_safe(budgets.drop("_rest"), cuts, ["source"], "left")


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, max_passes: float = 2.0,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (words the mix takes, repeats
    counted) to every row of ``docs``.

    ``weights`` are dealt to the sources in turn (see ``cycle_weights``); ``share`` is the size of
    the mix relative to all words.  The same input and seed give the same mix.
    """
    spark = docs.sparkSession
    out_names = ["size", "source_size", "target", "taken"]
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    rows = docs.drop(*out_names).withColumns({"size": count_words(F.col(text_col)), "_key": key})
    folder = fresh_dir(spark, "mix")
    keyed = store(rows.select(F.col(source_col).alias("source"), F.col("_key").alias("key"), "size"),
                  f"{folder}/keys")
    sources = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = store(source_targets(cycle_weights(sources, weights), share, max_passes),
                    f"{folder}/targets")
    # One row per source, stored so that Spark knows its size when it chooses the join.
    cuts = store(find_cuts(keyed, targets), f"{folder}/cuts")
    cuts = cuts.select(F.col("source").alias("_source"), *[F.col(c).alias(f"_{c}") for c in
                       ("source_size", "target", "passes", "cut_key", "cut_words", "cut_size")])
    partial = F.when(F.col("_key") < F.col("_cut_key"), F.col("size")) \
        .when(F.col("_key") == F.col("_cut_key"),
              F.floor(F.col("_cut_words") * F.col("size") / F.col("_cut_size"))) \
        .otherwise(F.lit(0))
    mixed = rows.join(cuts, F.col(source_col).eqNullSafe(F.col("_source")))
    return mixed.select(
        *[c for c in docs.columns if c not in out_names], "size",
        F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("_passes") * F.col("size") + partial).cast("long").alias("taken"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: one row per document and pass, with ``words``, the words that the pass
    takes from the start of the document.  Documents the mix does not take are left out."""
    passes = F.ceil(F.col("taken") / F.col("size")).cast("int")
    copies = mixed.where(F.col("taken") > 0).withColumn("pass", F.explode(F.sequence(F.lit(1), passes)))
    return copies.withColumn(
        "words", F.least(F.col("size"), F.col("taken") - (F.col("pass") - 1) * F.col("size")))
