"""Document fingerprints: the smallest hashes of a text's word shingles.

The ``k`` smallest distinct shingle hashes (a bottom-k sketch) of two texts tell how alike they
are, how much of one is in the other and how many distinct shingles each has.  Sketches of parts
merge into the sketch of the whole.  Everything here is a column expression or a DataFrame
operation that runs inside Spark.

Defined results: a null text counts as empty; an empty text has an empty sketch; two empty
sketches are alike (1.0); a text of fewer words than a shingle has one shingle of all its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
NOT_IN_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ROWS_PER_RANGE = 4000
MOST_RANGES = 10_000
_LAST_ID = (1 << 63) - 1


def add_sketch(df: DataFrame, text_col: str, sketch_col: str, k: int = SKETCH_SIZE) -> DataFrame:
    """Add the bottom-k sketch of ``text_col`` as an ascending array of 64-bit hashes."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), NOT_IN_WORD), "")
    hashed = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    at = [lambda i, step=step: F.get(F.col("_words"), i + step) for step in range(SHINGLE_WORDS)]
    last = F.greatest(F.size("_words") - SHINGLE_WORDS, F.lit(0))
    all_shingles = F.transform(F.sequence(F.lit(0), last),
                               lambda i: F.xxhash64(*[word(i) for word in at]))
    smallest = F.slice(F.array_distinct(F.sort_array(all_shingles)), 1, k)
    none = F.array().cast("array<bigint>")
    return hashed.withColumn(sketch_col, F.when(F.size("_words") > 0, smallest).otherwise(none)) \
        .drop("_words")


def merge_sketches(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Sketch of the union of two shingle sets."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_groups(df: DataFrame, groups: list[str], sketch_col: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One merged sketch per group.  Hashes are made distinct and cut to the ``k`` smallest before
    they are gathered, so a large group costs one task no more than ``k`` hashes per input task."""
    values = df.select(*groups, F.explode(sketch_col).alias("_hash")).distinct()
    smallest = Window.partitionBy(*groups).orderBy("_hash")
    return (values.withColumn("_rank", F.row_number().over(smallest)).where(F.col("_rank") <= k)
            .groupBy(*groups).agg(F.sort_array(F.collect_list("_hash")).alias(sketch_col)))


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts (0 to 1)."""
    union = merge_sketches(a, b, k)
    shared = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(shared / F.size(union))


def distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    reached = (F.element_at(sketch, k).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / reached)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that are also in ``b`` (0 to 1)."""
    alike = resemblance(a, b, k)
    shared = alike / (1 + alike) * (distinct_shingles(a, k) + distinct_shingles(b, k))
    return F.when(F.size(a) == 0, F.lit(1.0)) \
        .otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(sketch: Column) -> Column:
    """The sketch as one string, 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def _range_of(value: Column, starts: list[int]) -> Column:
    """Index of the last of the ascending ``starts`` that is not above ``value``, found in two
    steps so that the cost per row grows with the square root of their number."""
    step = max(1, round(len(starts) ** 0.5))
    parts = [starts[i:i + step] for i in range(0, len(starts), step)]
    longs = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    below = lambda array: F.size(F.filter(array, lambda start: start <= value))
    part = below(longs([p[0] for p in parts]))
    return (part - 1) * step + below(F.element_at(F.array(*[longs(p) for p in parts]), part)) - 1


def follow_order(df: DataFrame, id_col: str) -> tuple[DataFrame, Window]:
    """Prepare ``df`` so that ``F.lead`` over the returned window sees the next row by ascending
    ``id_col``, and the first row after the last one, without sorting all rows in one task.

    The ids are cut into ranges at approximate quantiles.  The first rows of a range are also
    copied to the end of the range before it, marked by ``_copy``; drop the marked rows after use.
    Rows without an id come last; rows with equal ids follow each other by their text.
    """
    keyed = df.withColumn("_id", F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)))
    rows = keyed.count()
    ranges = min(max(1, rows // ROWS_PER_RANGE), MOST_RANGES)
    quantiles = F.percentile_approx("_id", [i / ranges for i in range(ranges)], 20 * ranges + 100)
    found = keyed.agg(quantiles.alias("at"), F.min("_id").alias("least")).first()
    starts = sorted({found["least"], *found["at"]}) if rows else [_LAST_ID]
    index = _range_of(F.col("_id"), starts)
    before = (F.col("_range") + len(starts) - 1) % len(starts)
    is_start = F.element_at(F.array(*[F.lit(s).cast("long") for s in starts]), F.col("_range") + 1) \
        == F.col("_id")
    place = lambda at, copy: F.struct(at.cast("int").alias("_range"), F.lit(copy).alias("_copy"))
    placed = keyed.withColumn("_range", index).withColumn("_place", F.explode(
        F.when(is_start, F.array(place(F.col("_range"), 0), place(before, 1)))
        .otherwise(F.array(place(F.col("_range"), 0)))))
    placed = placed.withColumns({"_range": F.col("_place._range"), "_copy": F.col("_place._copy")}) \
        .drop("_place")
    return placed, Window.partitionBy("_range").orderBy("_copy", "_id", "text")


def compare_with_next(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprint each document and an edited text, whose last quarter is taken from the start of
    the next document, and estimate how alike the document is to both.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id, text, edited_text, sketch,
    edited_sketch, near_edited, near_next``.
    """
    whole = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed, following = follow_order(whole, "doc_id")
    sketched = add_sketch(placed.withColumn("_next", F.lead("text").over(following)), "text",
                          "sketch", k)
    paired = sketched.withColumn("_next_sketch", F.lead("sketch").over(following)) \
        .where(F.col("_copy") == 0)
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - quarter),
                      F.substring("_next", F.lit(1), quarter))
    both = add_sketch(paired.withColumn("edited_text", edited), "edited_text", "edited_sketch", k)
    return both.select(
        "doc_id", "text", "edited_text", "sketch", "edited_sketch",
        resemblance(F.col("sketch"), F.col("edited_sketch"), k).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("_next_sketch"), k).alias("near_next"))
