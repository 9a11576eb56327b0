"""The operators applied to whole tables: each function takes the session and the folder that
holds the tables, and returns the full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverlens.llm import (
    decontamination,
    fingerprints,
    language_id,
    licenses,
    mixing,
    quality,
    secret_scan,
    toxicity,
    url_filter,
    warc,
)
from deliverlens.llm.hard_negatives import mine_hard_negatives
from deliverlens.llm.near_duplicates import group_near_duplicates
from deliverlens.llm.periodic_runs import collapse_runs
from deliverlens.session import fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of all words takes from every document, with the sources weighted
    5, 2 and 1 in turn and no document taken more than twice."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, weights=[5, 2, 1], share=1.5, max_passes=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, with their estimated likeness and the
    likeness to the next document."""
    compared = fingerprints.compare_with_next(
        _table(spark, folder, "documents").select("doc_id", "text"))
    return compared.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("sketch")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        "near_edited", "near_next")


def _id_remainder(column: str, divisor: int) -> Column:
    """Split ids into reproducible parts by the CRC-32 of the id written as text."""
    return F.pmod(F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")),
                  F.lit(divisor))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model that never sees the labels of the held-out
    fifth of the ids."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, _table(spark, folder, "labels"), _id_remainder("doc_id", 5) != 0)
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", (_id_remainder("doc_id", 5) == 0).alias("held_out"), "score",
                         "predicted")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a network that never sees the labels of the held-out fifth
    of the ids."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    network = quality.train(docs, _table(spark, folder, "labels"), _id_remainder("doc_id", 5) != 0)
    return quality.score(docs, network).select(
        "doc_id", (_id_remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text in every document: words inside it, the items it comes from, and whether it
    makes up a twentieth of the document."""
    marked = decontamination.mark_passages(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return marked.select(
        "doc_id", "n_words", decontamination.hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, the size of the group, and the one to keep."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return group_near_duplicates(docs).select("doc_id", "group_id", "group_size", "keep")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many each rule finds, and where all of them are."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scanned = secret_scan.scan(docs, secret_scan.train(docs))
    by_rules = F.filter("findings", lambda f: f["kind"] != secret_scan.NETWORK)
    return scanned.select(
        "doc_id", *[secret_scan.count_kind(kind).alias(f"n_{kind}") for kind in
                    ("assign", "access", "hex")],
        F.sha2(secret_scan.as_text(by_rules).cast("binary"), 256).alias("base_sha256"),
        secret_scan.as_text(F.col("findings")).alias("spans"))


URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that decides it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page after a round trip through WARC archives, with its payload digest and, for repeated
    payloads, the page that holds the payload."""
    shared = fresh_dir(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages").select("page_id", "html"),
                        f"{shared}/archives", f"{shared}/shared")
    records = warc.read_archives(spark, f"{shared}/archives", with_payload=False).where("gap is null")
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", page("refers_to").alias("refers_to"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document grants, with the licence sentences found in it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs).select("doc_id", "licenses", "sentences", "unmatched")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by models that never see the held-out third of the ids."""
    docs = _table(spark, folder, "documents")
    held_out = _id_remainder("doc_id", 3) == 1
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits", "accepted")


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """For every fiftieth id and each of its five best rows of the same label: the three best rows of other
    labels that score 50 to 95% as high."""
    return mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in every document: their number, the one with the most periods, and digests of
    all runs and of the text without their repeats."""
    found = collapse_runs(docs.select("doc_id", "text"))
    # The runs come by start, then period, so the first of equal ones stays.
    longest = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", *[run[name].cast("string") for name in ("start", "length", "period")]), F.lit("\n")))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.*",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
