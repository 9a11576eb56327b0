"""Prepare a training corpus: drop toxic documents, near duplicates and benchmark text, hide secrets
and mix the sources.

Each stage takes the session, the documents that the stage before it kept, and the folder that holds
the tables.  ``run`` stores what every stage returns, so a lost executor never repeats earlier stages.

All columns of the documents come through unchanged, whatever their names; only the mix at the end replaces
those that are named like its own results (``size``, ``source_size``, ``target``, ``taken``, ``pass``, ``words``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverlens.llm import decontamination, mixing, secret_scan, toxicity
from deliverlens.llm.near_duplicates import keep_one_of_each
from deliverlens.session import fresh_dir, store


def _set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """The documents with every column but ``used`` under a private name, which no result of an operator can
    replace, and the columns that bring the names back."""
    private = {name: name if name in used else f"_own_{place}" for place, name in enumerate(docs.columns)}
    return docs.withColumnsRenamed(private), [F.col(new).alias(name) for name, new in private.items()]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier fitted on the labels does not call toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    rows, own = _set_aside(docs, "text")
    return toxicity.score(rows, model).where(F.col("predicted") == 0).select(own)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows, own = _set_aside(docs, "text")
    marked = decontamination.mark_passages(rows, benchmark)
    return marked.where(~decontamination.is_contaminated()).select(own)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced and ``n_chars`` counted anew."""
    rows, own = _set_aside(docs, "text", "n_chars")
    hidden = secret_scan.scan(rows, secret_scan.train(docs), redact=True)
    changed = F.size("findings") > 0
    return hidden.withColumn(
        "n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(own)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: a row for each time a document is taken, with the words it gives."""
    mixed = mixing.mix_sources(docs, weights=[5, 2, 1], share=1.5, max_passes=2)
    return mixing.repeat_documents(mixed)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scan", hide_secrets),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the training mix."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    shared = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, folder), f"{shared}/{number}")
    return docs
