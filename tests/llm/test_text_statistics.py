"""Quality rules, quality scores, license notices and benchmark windows against plain rewrites."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from odd_rows import no_docs, odd_docs

from hitpath.llm import decontamination, license_scan, queries, quality_classifier, quality_rules

SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def texts_of(spark, folder):
    return [(r.doc_id, r.text) for r in queries.table(spark, folder, "documents").select("doc_id", "text").collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


# --- quality rules ---------------------------------------------------------------


def plain_statistics(text):
    text = text or ""
    words = SPACE_WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if SPACE_WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_rule_verdicts_match_plain_statistics(spark, folder):
    want = sorted((str(k), *plain_statistics(t)) for k, t in texts_of(spark, folder))
    rows = queries.rule_verdicts(spark, folder).collect()
    assert sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows) == want
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_statistics_of_odd_texts(odd_docs, no_docs):
    got = quality_rules.apply_quality_rules(odd_docs, odd_docs.withColumn("quality", F.lit(1)))
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    want = sorted((str(r.doc_id), *plain_statistics(r.text)) for r in odd_docs.collect())
    assert sorted((str(r.doc_id), *(r[f] for f in fields)) for r in got.collect()) == want
    labels = no_docs.select("doc_id", F.lit(1).alias("quality"))
    assert quality_rules.apply_quality_rules(no_docs, labels).count() == 0


def test_cutoffs_limit_false_rejections(spark):
    draw = random.Random(3)
    good = [(i, " ".join(draw.choice("abcdefgh") * 5 + str(draw.randrange(9000)) for _ in range(60)), "en") for i in range(1500)]
    junk = [(i, text + " ###" * 90, "en") for i, text, _ in good[:300]]
    docs = spark.createDataFrame(good + [(i + 5000, t, g) for i, t, g in junk], "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") < 5000).cast("int").alias("quality"))
    got = quality_rules.apply_quality_rules(docs, labels).groupBy("passed", (F.col("doc_id") < 5000).alias("good")).count()
    counts = {(r.passed, r.good): r["count"] for r in got.collect()}
    assert counts.get((False, True), 0) <= 0.05 * 1500
    assert counts.get((True, False), 0) == 0
    few = quality_rules.apply_quality_rules(docs, labels.where("doc_id % 50 = 0"))
    assert few.where("not passed").count() == 0  # too few labels certify no cutoff


def test_binomial_tail_matches_direct_sum():
    want = sum([0.9**20, 20 * 0.1 * 0.9**19, 190 * 0.01 * 0.9**18])
    assert quality_rules.chance_of_at_most(2, 20, 0.1) == pytest.approx(want)
    assert quality_rules.chance_of_at_most(20, 20, 0.1) == 1


# --- quality classifier ------------------------------------------------------------


def test_scores_separate_held_out_labels(spark):
    folder = data_dir("sf0.1")
    held = queries.quality_scores(spark, folder).where("held_out").join(queries.table(spark, folder, "labels"), "doc_id")
    rows = held.select("score", "predicted", "quality").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert len(bad) > 20 and (good[:, None] > bad[None]).mean() + 0.5 * (good[:, None] == bad[None]).mean() > 0.98
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_scores_of_odd_texts_and_labels(odd_docs, no_docs):
    labels = odd_docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    got = quality_classifier.score_quality(odd_docs, labels, F.lit(True)).collect()
    assert len(got) == odd_docs.count() and all(0 <= r.score <= 1 for r in got)
    one = quality_classifier.score_quality(odd_docs, labels.where("quality = 1"), F.lit(True)).collect()
    assert {r.score for r in one} == {1.0}
    none = quality_classifier.score_quality(odd_docs, labels.where("false"), F.lit(True)).collect()
    assert {r.score for r in none} == {0.5}
    assert quality_classifier.score_quality(no_docs, labels, F.lit(True)).count() == 0


# --- license notices -----------------------------------------------------------------


def plain_phrases(text):
    words = PLAIN_WORD.findall(lower(text))
    found = []
    for phrase, label in license_scan.PHRASES.items():
        key = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(key)] == key]
    return len(words), sorted(found)


def test_license_phrases_match_plain_search(spark, folder):
    want = {}
    for key, text in texts_of(spark, folder):
        n, found = plain_phrases(text)
        places = [i for i, _ in found]
        labels = ",".join(sorted({label for _, label in found}))
        want.setdefault(key, []).append((n, len(found), min(places, default=None), max(places, default=None), labels))
    rows = queries.license_notices(spark, folder).collect()
    assert sum(map(len, want.values())) == len(rows)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) in want[r.doc_id]
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def plain_blocks(words, label, notice, frequency, threshold):
    """Every block by its definition, without filters."""
    own = PLAIN_WORD.findall(lower(notice))
    hits = set()
    for start in range(max(1, len(words))):
        block = range(start, min(len(words), start + 2 * len(own)))
        shared = {words[i] for i in block} & set(own)
        if len(shared) >= threshold * len(set(own)) - 1e-9:
            hits |= {i for i in block if words[i] in own}
    return hits


def test_notice_blocks_match_unfiltered_search(spark):
    draw = random.Random(5)
    filler = ["lorem", "the", "license", "this", "of", "is", "under", "work", "to", "software"]
    docs = []
    for i in range(120):
        words = [draw.choice(filler) for _ in range(draw.randrange(120))]
        label, notice = draw.choice(license_scan.NOTICES)
        kept = [w for w in notice.split() if draw.random() > 0.12]
        at = draw.randrange(len(words) + 1)
        docs.append((i, " ".join(words[:at]) + "\n" + "\n".join(kept) + " " + " ".join(words[at:])))
    df = spark.createDataFrame([*docs, (500, None), (501, "")], "doc_id long, text string")
    found = {r.doc_id: r.blocks for r in license_scan.scan_licenses(df).collect()}
    assert found[500] == found[501] == []
    total = 0
    for key, text in docs:
        words = PLAIN_WORD.findall(lower(text))
        for label, notice in license_scan.NOTICES:
            want = plain_blocks(words, label, notice, {}, 0.8)
            got = [b for b in found[key] if b.label == label]
            covered = {i for b in got for i in range(b.first_word, b.last_word + 1)}
            others = {n for name, n in license_scan.NOTICES if name == label}
            assert want <= covered and (want or not got or len(others) > 1)
            total += bool(want)
    assert total > 40


def test_similar_notices_get_their_own_labels(spark, tmp_path):
    creative = "This work is licensed under a Creative Commons Attribution{} 4.0 International License"
    gnu = "This work is licensed under the GNU General Public License, {}"
    free = (
        "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
        "as published by the Free Software Foundation"
    )
    texts = {
        creative.format(" NonCommercial"): "cc-by-nc",
        creative.format("-Non-Commercial"): "cc-by-nc",
        creative.format("-ShareAlike"): "cc-by-sa",
        creative.format("-Share Alike"): "cc-by-sa",
        creative.format("-NonCommercial-ShareAlike"): "cc-by-nc,cc-by-sa",
        creative.format(""): "",
        gnu.format("version 3"): "gpl-3",
        gnu.format("v3"): "gpl-3",
        gnu.format("version 2"): "",
        free.format("program", "General"): "gpl",
        free.format("program", "General") + ", either version 2 of the License": "gpl",
        free.format("program", "General") + ", either version 3 of the License": "gpl-3",
        free.format("library", "Lesser General") + ", either version 3 of the License": "lgpl",
        free.format("program", "Affero General") + ", either version 3 of the License": "agpl",
    }
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.labels for r in queries.license_notices(spark, str(tmp_path)).collect()}
    assert {text: got[i] for i, text in rows} == texts


def test_edited_notices_are_found_at_every_offset(spark):
    edited = (
        "This work by Jane is licensed under a Creative Commons Attribution NonCommercial 3.1 International License"
    )
    docs = spark.createDataFrame([(n, "lorem " * n + edited + " ipsum" * 40) for n in range(60)], "doc_id long, text string")
    for r in license_scan.scan_licenses(docs).collect():
        assert any(b.label == "cc-by-nc" and b.first_word == r.doc_id for b in r.blocks), r.doc_id


# --- benchmark windows -----------------------------------------------------------------


def plain_contamination(docs, items, size=10):
    windows = {}
    for item, text in items:
        words = PLAIN_WORD.findall(lower(text))
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    out = []
    for key, text in docs:
        words, hit, found = PLAIN_WORD.findall(lower(text)), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(words) - length + 1):
                if items_here := windows.get(tuple(words[i : i + length])):
                    hit |= set(range(i, i + length))
                    found |= items_here
        out.append((str(key), len(words), len(hit), sorted(map(str, found))))
    return sorted(out)


def check_contamination(docs, benchmark, **settings):
    got = decontamination.find_contamination(docs, benchmark, **settings)
    rows = sorted((str(r.doc_id), r.n_words, r.n_hit, sorted(map(str, r["items"]))) for r in got.collect())
    items = [(r.item_id, r.text) for r in benchmark.select("item_id", "text").collect()]
    want = plain_contamination([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], items)
    assert rows == want
    return want


def test_benchmark_windows_match_plain_search(spark, folder):
    want = check_contamination(queries.table(spark, folder, "documents"), queries.table(spark, folder, "benchmark"))
    assert folder.endswith("sf0.001") or any(hit for _, _, hit, _ in want)


def test_benchmark_windows_in_small_shards_and_blocks(spark, odd_docs, no_docs, monkeypatch):
    items = [(1, "quick brown fox"), (2, None), (3, ""), (4, "word"), (None, "one"), (6, "a b " * 9), (6, "a b " * 9), (7, "dog the quick")]
    benchmark = spark.createDataFrame([(k, t, 0) for k, t in items], "item_id long, text string, doc_id int")
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", 12)
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", 1)
    check_contamination(odd_docs, benchmark)
    assert decontamination.find_contamination(no_docs, benchmark).count() == 0
    got = decontamination.find_contamination(odd_docs, benchmark.where("false")).collect()
    assert len(got) == odd_docs.count() and not any(r.n_hit for r in got)


def test_proximity_matches(spark):
    docs = spark.createDataFrame([(1, "alpha beta gamma delta"), (2, "alpha beta x gamma delta"), (3, "delta beta")], "doc_id int, text string")
    benchmark = spark.createDataFrame([(9, "alpha beta gamma delta")], "item_id int, text string")
    got = {r.doc_id: (r["items"], r.near_items) for r in decontamination.find_contamination(docs, benchmark, slop=1).collect()}
    assert got == {1: ([9], []), 2: ([], [9]), 3: ([], [])}
