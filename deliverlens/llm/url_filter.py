"""Allow or block URLs by lists of host and path rules.

A rule such as ``example.org/es/`` fits its host and all subdomains, for every path that starts with
its path.  Each URL is expanded into the rule texts that would fit it: every suffix of its host with
every beginning of its path that is as long as some rule's path.  Expansions meet the rules in an
equi-join on the first digits of their SHA-256 digest; the full digest then confirms the match, and
the longest rule decides.  Work is done once for each distinct host and path.

Defined results: a null URL, or one without ``://``, has an empty host and path and fits no rule; a URL
that no rule fits gets the default verdict; of equally long rules that fit, block wins; rules with a
null part are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def _expansions(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every rule text that fits: suffixes of the host with beginnings of the path."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    beginnings = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n))
                                    for n in lengths]), lambda p: p.isNotNull())
    return F.flatten(F.transform(suffixes, lambda s: F.transform(beginnings, lambda p: F.concat(s, p))))


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row.  ``rules`` has ``host``, ``path`` (both parts of
    the rule's text) and ``verdict`` (allow or block)."""
    names = ["host", "path", "rule", "verdict"]
    host, path = host_and_path(F.col(url_col))
    parsed = urls.withColumns({"_host": host, "_path": path}).drop(*names)
    usable = rules.dropna(subset=["host", "path", "verdict"])
    lengths = sorted(r[0] for r in usable.select(F.length("path")).distinct().collect())
    if not lengths:
        return parsed.withColumnsRenamed({"_host": "host", "_path": "path"}).withColumns(
            {"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    text = F.concat("host", "path")
    listed = usable.select(text.alias("rule"), "verdict", F.sha2(text, 256).alias("_digest")) \
        .withColumn("_short", F.left("_digest", F.lit(PREFIX_DIGITS)))
    distinct = parsed.select("_host", "_path").distinct()
    hashed = distinct.withColumn("_text", F.explode(_expansions(F.col("_host"), F.col("_path"), lengths))) \
        .select("_host", "_path", F.sha2("_text", 256).alias("_full")) \
        .withColumn("_short", F.left("_full", F.lit(PREFIX_DIGITS)))
    best = hashed.join(listed, "_short").where(F.col("_full") == F.col("_digest")) \
        .groupBy("_host", "_path").agg(F.max(F.struct(F.length("rule").alias("length"), "verdict", "rule"))
                                       .alias("_best"))
    # A hashed key makes Spark shuffle both sides, so that it can split a very common URL.
    key = F.xxhash64("_host", "_path").alias("_k")
    best = best.select(key, F.col("_host").alias("_h"), F.col("_path").alias("_p"), "_best")
    joined = parsed.withColumn("_k", F.xxhash64("_host", "_path")).join(
        best.withColumnRenamed("_k", "_bk"), (F.col("_k") == F.col("_bk")) & (F.col("_host") == F.col("_h"))
        & (F.col("_path") == F.col("_p")), "left")
    return joined.select(
        *[c for c in urls.columns if c not in names], F.col("_host").alias("host"),
        F.col("_path").alias("path"), F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
