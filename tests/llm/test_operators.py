"""Each corpus operator against a brute-force answer, a round trip or held-out accuracy, and on odd
rows.  All texts, labels, URLs and credentials are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deliverlens.llm import (
    decontamination,
    fingerprints,
    language_id,
    licenses,
    mixing,
    near_duplicates,
    secret_scan,
    toxicity,
    url_filter,
    warc,
)
from deliverlens.llm.words import find_words, text_chunks
from deliverlens.session import fresh_dir

from corpus import sentence


def _benchmark(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "item_id long, text string")


def _labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


OPERATORS = {
    "licenses": lambda spark, docs: licenses.scan_licenses(docs),
    "toxicity": lambda spark, docs: toxicity.score(docs, toxicity.train(
        docs, _labels(spark, [(1, 1), (6, 0), (None, 1), (99, 0)]))),
    "benchmark": lambda spark, docs: decontamination.mark_passages(
        docs, _benchmark(spark, [sentence(1), None, "", sentence(1)])),
    "languages": lambda spark, docs: language_id.identify(docs, language_id.train(docs)),
    "near duplicates": lambda spark, docs: near_duplicates.group_near_duplicates(docs),
    "fingerprints": lambda spark, docs: fingerprints.compare_with_next(docs),
    "secrets": lambda spark, docs: secret_scan.scan(docs, secret_scan.train(docs), redact=True),
    "mix": lambda spark, docs: mixing.mix_sources(docs, [5, 2, 1]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs, name):
    result = OPERATORS[name](spark, odd_docs)
    assert len(set(result.columns)) == len(result.columns)
    assert len(result.collect()) == odd_docs.count()
    assert OPERATORS[name](spark, no_docs).collect() == []


def test_words_do_not_cross_texts():
    chunk = next(text_chunks(pa.array(["Ab c1", None, "c1", "é-AB"])))
    words = find_words(chunk)
    assert words.per_text.tolist() == [2, 0, 1, 2]
    assert words.hash[1] == words.hash[2] and words.hash[0] == words.hash[4]


def test_licence_rules_take_the_longest_sequence():
    known = licenses._compile(licenses.SENTENCES)
    text = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:\n1. Redistributions of source code must retain "
            "the above copyright notice, this list of conditions and the following disclaimer.\n"
            "2. Redistributions in binary form must reproduce the above copyright notice.\n"
            "Nothing known here. Released under the MIT License. You may obtain a copy of the License at x")
    found = licenses.find_sentences(text, known)
    assert licenses.match_rules(found, licenses.RULES) == (["BSD-2-Clause", "MIT"], ["apache-2-copy"])


def test_url_rules_fit_subdomains_and_path_beginnings(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("b.org", "/en/1", "block"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    cases = {"http://A.b.org/en/12?q": ("b.org/en/1", "block"), "x://xb.org/en/1": ("org/", "allow"),
             "http://b.org": (None, "allow"), "no url": (None, "allow"), None: (None, "allow"),
             "http://c.com/": (None, "allow")}
    urls = spark.createDataFrame([(u, "extra") for u in cases], "url string, rule string")
    got = {r.url: (r.rule, r.verdict) for r in url_filter.judge_urls(urls, rules).collect()}
    assert got == cases


def test_archives_return_every_page(spark, scratch):
    page = "<p>é</p>" * 200
    rows = [(1, page), (2, page), (2, page), (3, None), (4, "small"), (5, "small"), (None, page),
            (7, "WARC/1.1\r\n\r\n" + page)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, html string"), f"{scratch}/a",
                        f"{scratch}/i")
    got = warc.read_archives(spark, f"{scratch}/a").collect()
    assert all(r.gap is None for r in got)
    found = sorted((r.record_id, r.record_type, r.payload_bytes, r.payload_digest) for r in got)
    size = lambda html: len((html or "").encode())
    sha = lambda html: hashlib.sha1((html or "").encode()).hexdigest()
    assert found == sorted((f"<urn:page:{'' if i is None else i}>",
                            "revisit" if html == page and i != 2 else "response", size(html), sha(html))
                           for i, html in rows)


def _record(body: bytes) -> bytes:
    digest = hashlib.sha1(body).hexdigest()
    return (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
            f"Content-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_damaged_archives_lose_only_the_damaged_record(pack):
    parts = [pack(_record(bytes([65 + i]) * 500)) for i in range(4)]
    damaged = bytearray(parts[1])
    damaged[len(damaged) // 2] ^= 0xFF
    data = b"".join([parts[0], bytes(damaged), parts[2], parts[3][:-6]])
    records = list(warc.read_records(data))
    gaps = [(r["offset"], r["offset"] + r["length"]) for r in records if "gap" in r]
    second, third = len(parts[0]), len(parts[0]) + len(parts[1])
    payloads = [r["payload"][:1] for r in records if "gap" not in r]
    if pack is bytes:
        assert payloads == [b"A", b"C"] and gaps == [(second, third), (third + len(parts[2]), len(data))]
    else:
        # A gzip member that lacks the end of its checksum still gives its record.
        assert payloads == [b"A", b"C", b"D"]
        assert [second <= start < end == third for start, end in gaps] == [True]


def test_a_cut_off_stream_gives_its_whole_records():
    choose = random.Random(6)
    records = [_record(choose.randbytes(3000)) for _ in range(40)]
    data = gzip.compress(b"".join(records))
    found = list(warc.read_records(data[:-6]))
    assert len(found) == 40 and not any("gap" in r for r in found)
    found = list(warc.read_records(data[:len(data) // 2]))
    assert [("gap" in r) for r in found] == [False] * (len(found) - 1) + [True] and 18 <= len(found) <= 21
    assert found[-1]["offset"] + found[-1]["length"] == len(data) // 2 and found[-1]["length"] < 2 * warc.PIECE


def test_reading_time_grows_with_the_number_of_members():
    member = gzip.compress(_record(b"x" * 50))
    seconds = []
    for count in (1000, 8000):
        start = time.process_time()
        assert sum("gap" not in r for r in warc.read_records(member * count)) == count
        seconds.append(time.process_time() - start)
    assert seconds[1] < 20 * seconds[0]


def test_toxicity_of_held_out_texts(spark):
    rows = [(i, sentence(i) + (" vilewort " + sentence(i + 1, 5) if i % 4 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = _labels(spark, [(i, int(i % 4 == 0)) for i in range(600)])
    scored = toxicity.score(docs, toxicity.train(docs, labels, F.col("doc_id") >= 200)).collect()
    held = [r for r in scored if r.doc_id < 200]
    assert sum(r.predicted == int(r.doc_id % 4 == 0) for r in held) >= 190


@pytest.mark.parametrize("block", [4_000_000, 300])
def test_benchmark_spans_equal_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    choose = random.Random(3)
    words = lambda n: [choose.choice("abcdé") for _ in range(n)]
    items = [words(n) for n in (3, 5, 8, 20, 20)]
    docs = [words(n) for n in (0, 2, 40, 200)] + [items[3] + items[4][:9]]
    windows = {(tuple(item[i:i + 6]), str(k)) for k, item in enumerate(items)
               for i in range(max(1, len(item) - 5))}
    marked = decontamination.mark_passages(
        spark.createDataFrame([(i, ". ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string"),
        _benchmark(spark, [" ".join(i) for i in items]), window=6)
    for row in marked.withColumn("hit", decontamination.hit_words()).collect():
        doc, hit, found = docs[row.doc_id], set(), set()
        for window, item in windows:
            for i in range(len(doc) - len(window) + 1):
                if tuple(doc[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(item)
        assert (row.n_words, row.hit, row["items"]) == (len(doc), len(hit), sorted(found))
        assert all(row.text[s.start:s.end].split(". ") == doc[s.first_word:s.end_word] for s in row.spans)


def test_languages_of_held_out_texts(spark):
    choose = random.Random(5)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ei"]}
    rows = [(i, " ".join("".join(choose.choices(parts[lang], k=3)) for _ in range(20)), lang)
            for i in range(200) for lang in parts]
    docs = spark.createDataFrame([*rows, (500, "123", None), (501, None, "aa")],
                                 "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 100"))
    for row in language_id.identify(docs.where("doc_id >= 100"), model).collect():
        assert row.lang_pred == ("und" if row.doc_id >= 500 else row.lang)


def _language_counts(spark, texts):
    """``lang, key, n`` of the longest sequences of ``(lang, text)`` pairs."""
    rows = []
    for lang, text in texts:
        _, keys = language_id.sequences(next(text_chunks(pa.array([text]))))
        found, times = np.unique(keys, return_counts=True)
        rows += [(lang, int(key), int(n)) for key, n in zip(found.view(np.int64), times, strict=True)]
    return spark.createDataFrame(rows, "lang string, key long, n long")


def test_language_probabilities_add_up(spark):
    counts = _language_counts(spark, [("x", "abab aba b"), ("x", "abc"), ("y", "bcd")])
    model = language_id.store_counts(counts, ["x", "y"], fresh_dir(spark, "languages"))
    context = counts.first()["key"] >> 16 << 16
    every_symbol = spark.range(context, context + (1 << 12)).toDF("key")
    sums = language_id.probabilities(every_symbol, model).select(
        *[F.sum(F.get("probability", F.lit(i))) for i in range(2)]).first()
    assert list(sums) == pytest.approx([1.0, 1.0])


def test_language_probabilities_equal_a_plain_recursion(spark):
    texts = [("x", "the cat sat on the mat"), ("x", "that hat"), ("y", "le chat est sur la natte"), ("y", "été")]
    counts = _language_counts(spark, texts)
    model = language_id.store_counts(counts, ["x", "y"], fresh_dir(spark, "languages"))
    levels = {4: {(r.lang, r.key): 0 for r in counts.collect()}}
    for row in counts.collect():
        levels[4][row.lang, row.key] += row.n
    for order in (3, 2, 1):
        levels[order] = {}
        for lang, key in levels[order + 1]:
            place = lang, key & ((1 << 16 * order) - 1)
            levels[order][place] = levels[order].get(place, 0) + 1

    def expected(lang, key, order=4):
        if order == 0:
            return 1 / 4096
        lower = expected(lang, key & ((1 << 16 * (order - 1)) - 1), order - 1)
        same = [n for (one, other), n in levels[order].items() if one == lang and other >> 16 == key >> 16]
        if not same:
            return lower
        return (max(levels[order].get((lang, key), 0) - 0.75, 0) + 0.75 * len(same) * lower) / sum(same)

    unseen = _language_counts(spark, [("z", "the chat xyz éé")]).select("key")
    keys = counts.select("key").union(unseen).distinct()
    for row in language_id.probabilities(keys, model).collect():
        assert row.probability == pytest.approx([expected("x", row.key), expected("y", row.key)])


def test_languages_do_not_depend_on_where_sequences_are_looked_up(spark, odd_docs, monkeypatch):
    docs = odd_docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "even").otherwise(F.col("lang")))

    def results():
        found = language_id.identify(docs, language_id.train(docs)).orderBy("doc_id", "text").collect()
        return [(r.doc_id, r.lang_pred, round(r.score, 6), round(r.bits, 5), r.accepted) for r in found]

    whole = results()
    for values in (100, 0):
        monkeypatch.setattr(language_id, "FREQUENT_VALUES", values)
        assert results() == whole


def test_dart_signatures_estimate_weighted_similarity():
    one, two = np.arange(300, dtype=np.uint64), np.arange(100, 400, dtype=np.uint64)
    weights = np.where(np.arange(400) % 2, 1.0, 2.5)
    owner = np.repeat([0, 1], 300)
    element = near_duplicates.mix(np.concatenate((one, two)) + np.uint64(1))
    weight = np.concatenate((weights[:300], weights[100:]))
    signature = near_duplicates.dart_signatures(owner, element, weight, 2, 2048)
    assert abs((signature[0] == signature[1]).mean() - weights[100:300].sum() / weights.sum()) < 0.04


def test_near_duplicates_are_grouped_and_one_is_kept(spark, odd_docs):
    groups = near_duplicates.group_near_duplicates(odd_docs)
    by_id = {r.doc_id: r for r in groups.collect()}
    assert by_id[10].group_id == 1 and by_id[10].group_size == 3 and not by_id[10].keep
    assert by_id[9].group_id == 9 and by_id[2].group_id == by_id[3].group_id == 2
    kept = near_duplicates.keep_one_of_each(odd_docs).collect()
    assert len(kept) == groups.select("group_id", "group_size", "node").where("keep").distinct().count()
    assert sum(r.doc_id == 1 for r in kept) == 1


def test_near_duplicates_are_found_among_many_variants_of_one_template(spark):
    choose = random.Random(4)
    template = sentence(3, 204).split()

    def edit(words, places, mark):
        return [f"{mark}x{i}" if i in places else word for i, word in enumerate(words)]

    def likeness(one, two):
        one, two = ({tuple(words[i:i + 5]) for i in range(200)} for words in (one, two))
        return len(one & two) / len(one | two)

    texts = []
    for i in range(200):
        places = choose.sample(range(5, 200, 6), 8)
        texts.append(edit(template, places[:4], f"a{i}"))
        texts.append(edit(texts[-1], places[4:], f"b{i}"))
    group = list(range(len(texts)))
    for i, one in enumerate(texts):
        for k in range(i):
            if group[i] != group[k] and likeness(one, texts[k]) >= near_duplicates.SIMILARITY:
                group = [min(group[i], group[k]) if g in (group[i], group[k]) else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)],
                                 "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert len(set(group)) > 100 and got == dict(enumerate(group))


def test_sketches_merge_into_the_sketch_of_the_whole(spark):
    rows = [(i % 2, sentence(i, 300)) for i in range(6)]
    sketched = fingerprints.add_sketch(spark.createDataFrame(rows, "part int, text string"), "text", "s")
    merged = fingerprints.merge_groups(sketched, ["part"], "s").orderBy("part").collect()
    for part in (0, 1):
        hashes = {h for r in sketched.where(F.col("part") == part).collect() for h in r.s}
        assert merged[part].s == sorted(hashes)[:fingerprints.SKETCH_SIZE]


def test_the_next_document_is_found_over_all_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 7)
    ids = random.Random(1).sample(range(10_000), 100)
    docs = spark.createDataFrame([(i, f"{i:08d}") for i in ids], "doc_id long, text string")
    got = {r.doc_id: r.edited_text for r in fingerprints.compare_with_next(docs).collect()}
    order = sorted(ids)
    assert got == {i: f"{i:08d}"[:6] + f"{n:08d}"[:2] for i, n in zip(order, order[1:] + order[:1])}


def test_secrets_are_found_and_hidden(spark):
    key = "AKIA" + "Q7" * 8
    text = f'é Password : "hunter2hunter2" and {key}, not token=short'
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    rows = secret_scan.scan(docs, None, redact=True).orderBy("doc_id").collect()
    assert [text[f.start:f.end] for f in rows[0].findings] == ['Password : "hunter2hunter2', key]
    assert rows[0].text == 'é [secret]" and [secret], not token=short'
    assert rows[1].findings == [] and rows[1].text is None


def test_the_network_learns_keys_from_their_surroundings():
    choose = random.Random(2)
    digits = lambda n: "".join(choose.choices("0123456789abcdef", k=n))
    texts = [f"the key = {digits(24)} for us" if i % 2 else f"see page {digits(3)}.example.site.{i} now"
             for i in range(600)]
    chunk = next(text_chunks(pa.array(texts)))
    text, _, _, windows = secret_scan.candidates(chunk)
    network = secret_scan.fit_network(windows[:400], text[:400] % 2)
    found = network.score(windows[400:]) >= network.threshold
    assert (found == (text[400:] % 2 == 1)).mean() > 0.9


def test_the_network_reads_long_candidates_to_their_end_and_beyond():
    filters = np.zeros((1, 129, 1), np.float32)
    filters[0, ord("Q")] = 1
    finds_q = secret_scan.Network(filters, np.zeros(1), np.array([0.0, 1.0]), -0.5)
    texts = ["é " + "a1/" * 30 + "Qb", "a1/" * 30 + " Q", "a1/" * 30, "a1/" * 5]
    found = secret_scan.scan_texts(pa.array(texts), finds_q)
    assert found == {0: [(2, "network", 94)], 1: [(0, "network", 90)]}


def test_the_network_learns_from_rare_secrets(spark):
    # The keys are made up for the test; one document in 2,000 holds one.
    docs = spark.range(400_000).selectExpr(
        "id as doc_id", "if(id % 2000 = 0, concat('the key = ', substr(sha2(string(id), 256), 1, 24)), "
                        "concat('see page ', id, '.example.site')) as text")
    network = secret_scan.train(docs)
    assert network is not None
    made_up = next(text_chunks(pa.array(["the key = 0f3a99be12c47d5e8a6b1c2d", "see page 77.example.site"])))
    scores = network.score(secret_scan.candidates(made_up)[3])
    assert scores[0] >= network.threshold > scores[1]


def test_mix_meets_its_targets(spark):
    sizes = {"a": 40, "b": 10, "c": 300, None: 25}
    rows = [(i * 10 + k, sentence(i, 7 + i % 5), source) for k, (source, n) in enumerate(sizes.items())
            for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, [5, 2, 1]).collect()
    total = sum(r["size"] for r in mixed)
    targets = {r.source: r.target for r in mixed}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    for source, target in targets.items():
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in own) - target) <= 1
        assert target <= 2 * own[0].source_size and all(r.taken <= 2 * r["size"] for r in own)
    assert sorted(mixed) == sorted(mixing.mix_sources(docs, [5, 2, 1]).collect())


def test_there_is_a_network_without_any_secret_in_the_documents(spark):
    docs = spark.createDataFrame([(i, sentence(i) + f" page-{i}-of-2000 ") for i in range(200)],
                                 "doc_id long, text string")
    network = secret_scan.train(docs)
    # The lines and their keys are made up for the test.
    lines = secret_scan.example_lines(600, seed=77)
    found = [bool(secret_scan.scan_texts(pa.array([line.replace("AKIA", "ZKIA")]), network)) for line in lines]
    assert np.mean(found[1::2]) > 0.9 and np.mean(found[::2]) < 0.05
    assert secret_scan.scan(docs, network).where(F.size("findings") > 0).count() <= 2
