"""Tokenizer alignment, middle-filling texts and source mixing against plain Python versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from odd_rows import no_docs, odd_docs

from hitpath.llm import fill_in_middle, queries, source_mix, token_alignment


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# --- tokenizer alignment ---------------------------------------------------------------


@cache
def libraries():
    whole = Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_TOKENIZER))
    whole.encode_special_tokens = True
    return whole, SentencePieceProcessor(model_file=queries.tokenizer_path(queries.PIECE_MODEL))


@cache
def spell_a(token):
    """Bytes of a byte-level token, by the vocabulary's own decoder; incomplete characters by their letters' order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    return bytes(letters[c] for c in libraries()[0].id_to_token(token))


@cache
def spell_b(piece):
    name = libraries()[1].id_to_piece(piece)
    return bytes([int(name[3:5], 16)]) if libraries()[1].is_byte(piece) else name.replace("▁", " ").encode()


def plain_alignment(text):
    """(A ids, B ids, groups as text, links) by walking over all bytes, or None."""
    raw = f" {text}".encode()
    a = libraries()[0].encode(f" {text}", add_special_tokens=False).ids
    b = libraries()[1].encode(text or "")
    if not text or b"".join(map(spell_a, a)) != raw or b"".join(map(spell_b, b)) != raw:
        return None
    owner_a = [i for i, t in enumerate(a) for _ in spell_a(t)]
    owner_b = [i for i, t in enumerate(b) for _ in spell_b(t)]
    links = sorted(set(zip(owner_a, owner_b)))
    groups, group = [], ([], [])
    for at in range(len(raw)):
        ends = [at + 1 == len(raw) or owner[at] != owner[at + 1] for owner in (owner_a, owner_b)]
        for side, ids, owner, end in zip(group, (a, b), (owner_a, owner_b), ends):
            if end:
                side.append(str(ids[owner[at]]))
        if all(ends):
            groups.append("|".join(map(",".join, group)))
            group = ([], [])
    return a, b, groups, [(a[i], b[j]) for i, j in links]


def plain_alignments(docs):
    found = [(key, plain_alignment(text)) for key, text in docs]
    counts = Counter(link for _, x in found if x for link in set(x[3]))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    rows = []
    for key, x in found:
        if x is None:
            rows.append((key, 0, 0, 0, 0, "", 0, 0))
            continue
        a, b, groups, links = x
        best = sum(counts[link] == most[link[0]] for link in links)
        rows.append((key, len(a), len(b), len(groups), len(links), sha(";".join(groups)), best, sum(counts[link] for link in links)))
    return sorted(rows, key=str), counts


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_alignment_matches_a_walk_over_all_bytes(spark, dataset):
    docs = [(r.doc_id, r.text) for r in queries.table(spark, data_dir(dataset), "documents").collect()]
    got = queries.aligned_tokenizers(spark, data_dir(dataset))
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_alignments(docs)[0]


def test_alignment_of_odd_texts_over_many_blocks(spark, odd_docs, no_docs):
    files = queries.tokenizer_path(queries.BYTE_TOKENIZER), queries.tokenizer_path(queries.PIECE_MODEL)
    documents, links = token_alignment.align_tokenizers(odd_docs, *files, keep_groups=True, block_links=20)
    want, counts = plain_alignments([(r.doc_id, r.text) for r in odd_docs.collect()])
    rows = documents.collect()
    assert sorted((tuple(v for k, v in r.asDict().items() if k != "groups") for r in rows), key=str) == want
    assert all(r.groups_sha256 == (sha(r.groups) if r.groups else "") for r in rows)
    assert {(r.a, r.b): r.documents for r in links.collect()} == counts
    assert all(x.count() == 0 for x in token_alignment.align_tokenizers(no_docs, *files))


def test_words_in_use_are_aligned_once_with_and_without_closing_marks():
    files = (queries.tokenizer_path(name) for name in (queries.BYTE_TOKENIZER, queries.PIECE_MODEL))
    byte_tokenizer, model = next(files), open(next(files), "rb").read()
    aligner, learned = token_alignment.TextAligner(byte_tokenizer, model, words=40), Counter()
    learn = aligner.learn
    aligner.learn = lambda words: (learned.update(words), learn(words))
    # made-up words: some in every text, some in one text only
    rare = ["".join(chr(97 + int(c)) for c in str(n)) for n in range(1000, 1300)]
    for at in range(0, len(rare), 10):
        text = f"Été, the usual words. {' '.join(rare[at : at + 10])}, usual.\nthe x2, words), it's ½, the, été."
        a, b, groups, links = plain_alignment(text)
        (found,) = aligner.align_texts([text])
        assert (found.n_a, found.n_b, found.groups.decode()) == (len(a), len(b), ";".join(groups))
        assert sorted(np.frombuffer(found.links, np.int64).tolist()) == sorted(x << 32 | y for x, y in links)
    assert {*learned.values()} == {1}
    assert not {" usual.", " words.", " the,"} & {*learned}
    assert len(aligner.known) + len(aligner.older) < 150


def test_galloping_finds_the_ranks_of_uneven_lists():
    draw = np.random.default_rng(3)
    for few, many in ((1, 1), (1, 900), (40, 41), (60, 5000)):
        ends = np.sort(draw.choice(20_000, many, replace=False)) + 1
        ends[len(ends) // 2 :] += 100_000
        wanted = np.append(np.sort(draw.choice(ends[-1] - 1, few - 1, replace=False)) + 1, ends[-1]).astype(np.int64)
        assert (token_alignment.gallop(wanted, ends) == np.searchsorted(ends, wanted)).all()


# --- middle-filling texts -------------------------------------------------------------------


def plain_middle(key, text):
    """The row of one document by splitting its text into lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha(f"7:{'' if key is None else key}")
    one, two, _, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((one % (len(lines) + 1), two % (len(lines) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return key, len(lines), "plain", None, None, sha(text), sha(text)
    prefix, middle, suffix = ("".join(x) for x in (lines[:low], lines[low:high], lines[high:]))
    form = "spm" if order % 100 < 50 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return key, len(lines), form, len(prefix), len(middle), sha(out), sha(text)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_middle_filling_matches_split_lines(spark, dataset):
    want = [plain_middle(r.doc_id, r.text) for r in queries.table(spark, data_dir(dataset), "documents").collect()]
    got = [tuple(r) for r in queries.middle_filling_texts(spark, data_dir(dataset)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_middle_filling_of_odd_texts(spark, odd_docs, no_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    rows += [(n, "a<\n<P\n>b\n<S" + "\n" * n) for n in range(20)] + [(30, "has <M> mark\n"), (31, "x\n" * 70_000), (32, "\n" * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    outputs = fill_in_middle.fill_in_middle(docs)
    got = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, sha(r.output), sha(r.text)) for r in fill_in_middle.restore_texts(outputs).collect()]
    assert sorted(got, key=str) == sorted((plain_middle(*r) for r in rows), key=str)
    assert {r.form for r in fill_in_middle.fill_in_middle(docs, rate=0).collect()} == {"plain"}
    assert fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(no_docs)).count() == 0


def test_boundary_sets_select_from_every_kind_of_container():
    draw = np.random.default_rng(4)
    sparse, dense = draw.choice(65_536, 900, replace=False), draw.choice(65_536, 30_000, replace=False) + 3 * 65_536
    offsets = np.sort(np.concatenate((sparse, dense, np.arange(65_600, 70_000), np.arange(9 * 65_536, 9 * 65_536 + 5))))
    known = fill_in_middle.BoundarySet(offsets)
    assert len({type(c) for c in known.containers}) == 3 and len(known) == len(offsets)
    assert [known.select(k) for k in range(len(offsets))] == offsets.tolist()


# --- source mixing ------------------------------------------------------------------------------


def plain_targets(sizes, weights, most):
    """Targets by cutting off sources one round at a time."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed = {}
    while True:
        rest = [s for s in names if s not in fixed]
        level = (sum(sizes.values()) - sum(fixed.values())) / (sum(weight[s] for s in rest) or 1)
        over = [s for s in rest if level * weight[s] > most * sizes[s]]
        if not over:
            return fixed | {s: level * weight[s] for s in rest}
        fixed |= {s: most * sizes[s] for s in over}


def check_mix(docs, rows):
    """``rows``: (id, size, source_size, target, taken) of all ``docs`` (id, text, source)."""
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes, taken = Counter(), Counter()
    for _, text, source in docs:
        sizes[source] += size(text)
    targets = plain_targets(sizes, (5, 2, 1), 3)
    assert Counter((k, n) for k, n, *_ in rows) == Counter((k, size(text)) for k, text, _ in docs)
    assert all(0 <= t <= 3 * n for _, n, _, _, t in rows)
    for _, _, source_size, target, words in rows:
        taken[source_size, round(target, 3)] += words
    want = Counter()
    for source, target in targets.items():
        want[sizes[source], round(target, 3)] += target
    assert {*taken} == {*want}
    return [(taken[k], want[k]) for k in want]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_mix_takes_each_sources_target(spark, dataset):
    docs = [(r.doc_id, r.text, r.source) for r in queries.table(spark, data_dir(dataset), "documents").collect()]
    rows = [tuple(r) for r in queries.mixed_sources(spark, data_dir(dataset)).collect()]
    assert all(abs(got - want) <= 0.03 * want for got, want in check_mix(docs, rows))
    assert sorted(rows, key=str) == sorted((tuple(r) for r in queries.mixed_sources(spark, data_dir(dataset)).collect()), key=str)


def test_any_stretch_of_the_mix_holds_every_source_in_its_share(spark):
    docs = queries.table(spark, data_dir("sf0.01"), "documents")
    documents, mix = source_mix.mix_sources(docs)
    words = mix.join(documents, "row").groupBy("source", F.floor(F.col("slot") / 1000).alias("part")).agg(F.sum("words").alias("n"))
    target = {r.source: r.target for r in documents.select("source", "target").distinct().collect()}
    for r in words.where("part < 5").collect():
        share = target[r.source] / sum(target.values())
        assert abs(r.n - 50_000 * share) <= 0.25 * 50_000 * share


def test_mix_of_odd_texts_and_scarce_sources(spark, odd_docs, no_docs):
    # made-up sources: one that every weight would overdraw, one without words, and rows without a source
    rows = [(r.doc_id, r.text, "b") for r in odd_docs.collect()]
    rows += [(1, "few words here", "a"), (2, None, "c"), (2, "", "c"), (3, "w " * 400, None), (3, "w " * 400, None)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, size int, row int")
    documents, mix = source_mix.mix_sources(docs)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    found = documents.join(taken, "row", "left").na.fill(0, ["taken"])
    result = found.select("doc_id", "size", "source_size", "target", "taken").collect()
    assert all(abs(got - want) <= 150 for got, want in check_mix(rows, [tuple(r) for r in result]))
    assert all(x.count() == 0 for x in source_mix.mix_sources(no_docs))
