"""Words of review comments and how often they go with low scores."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverlens.functions.columns import LOW_REVIEW_MAX

COMMENTS = ["review_comment_title", "review_comment_message"]
# Anything but letters and combining marks separates terms.
SEPARATOR = r"[^\pL\pM]+"


def _find_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = pc.binary_join_element_wise(*[batch.column(name) for name in COMMENTS], "\n",
                                           null_handling="replace", null_replacement="")
        found = pc.split_pattern_regex(text, SEPARATOR)
        words = found.flatten().dictionary_encode()
        # Spark has no composed form; each distinct word of a batch is brought into it once.
        terms = pa.array([unicodedata.normalize("NFC", word.lower()) for word in words.dictionary.to_pylist()],
                         pa.string())
        lists = pa.ListArray.from_arrays(found.offsets, terms.take(words.indices))
        yield pa.RecordBatch.from_arrays([batch.column("low"), lists], ["low", "terms"])


def review_complaint_terms(reviews: DataFrame, low_max: int = LOW_REVIEW_MAX) -> DataFrame:
    """Per word of scored review comments: reviews that hold it, how many of them are low, their share, and how many
    times that exceeds the share among all reviews with words.

    A word is a run of letters and combining marks, in lower case and composed form.  Each review counts once per
    word, however often the word stands in its title and message.
    """
    commented = F.concat_ws(" ", *COMMENTS).rlike(r"[\p{L}\p{M}]")
    rows = reviews.where(F.col("review_score").isNotNull() & commented).select(
        (F.col("review_score") <= low_max).cast("int").alias("low"), *COMMENTS)
    terms = rows.mapInArrow(_find_terms, "low int, terms array<string>").select(
        "low", F.explode(F.array_distinct("terms")).alias("term")).where("term != ''")
    usual = rows.agg(F.avg("low")).scalar()
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("reviews"), F.sum("low").alias("low_reviews"))
    rate = F.col("low_reviews") / F.col("reviews")
    return counts.select("*", rate.alias("low_review_rate"), F.try_divide(rate, usual).alias("lift"))
