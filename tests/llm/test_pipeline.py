"""The corpus pipeline and its stages on made-up documents whose own columns are named like results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from deliverlens.llm import mixing

from corpus import sentence


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    # The key is made up for the test.
    texts = {i: sentence(i) for i in range(400)} | {i: sentence(i) + " vilewort " * 3 for i in range(0, 400, 5)}
    texts |= {401: sentence(1) + " again", 402: sentence(900, 80), 403: sentence(800, 50) + " AKIA" + "Q7" * 8}
    rows = [(i, text, "en", "a" if i % 3 else None, len(text), f"s{i}", [f"i{i}"], i, "p") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string, "
                                "items array<string>, findings long, predicted string") \
        .write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, sentence(900, 80))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_decide_and_leave_other_columns_alone(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    stages = dict(corpus_pipeline.STAGES)
    kept = {}
    for name in ("toxicity", "near duplicates", "benchmark decontamination", "secret scan"):
        result = stages[name](spark, docs, folder)
        assert result.columns == docs.columns
        kept[name] = {r.doc_id: r for r in result.collect()}
        for i, row in kept[name].items():
            unchanged = [c for c in docs.columns if name != "secret scan" or c not in ("text", "n_chars")]
            assert [row[c] for c in unchanged] == [before[i][c] for c in unchanged]
    toxic = set(range(0, 400, 5))
    assert len(toxic & set(kept["toxicity"])) <= 4 and len(set(before) - toxic - set(kept["toxicity"])) <= 4
    assert set(before) - set(kept["near duplicates"]) == {401}
    assert set(before) - set(kept["benchmark decontamination"]) == {402}
    hidden = kept["secret scan"][403]
    assert hidden.text == sentence(800, 50) + " [secret]" and hidden.n_chars == len(hidden.text)


def test_the_whole_pipeline_returns_a_mix(spark, folder):
    mix = corpus_pipeline.run(spark, folder)
    assert mix.count() > 300
    assert mix.where(F.col("doc_id").isin(401, 402)).isEmpty()


def test_a_target_just_below_a_whole_pass_is_met(spark):
    rows = [(k * 1000 + i, "w", source) for k, (source, size) in enumerate({"a": 52, "b": 152, "c": 169}.items())
            for i in range(size)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), [5, 2, 1])
    for row in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert abs(row.taken - row.target) <= 1
