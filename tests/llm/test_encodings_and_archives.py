"""Piece encoding, token files and web archives: library results and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer

from odd_rows import no_docs, odd_docs

from hitpath.llm import piece_encoding, queries, token_files, web_archive
from hitpath.llm.common import file_system, map_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# --- pieces --------------------------------------------------------------------------


def test_piece_digests_match_the_library(spark, folder):
    library = SentencePieceProcessor(model_file=queries.tokenizer_path(queries.PIECE_MODEL))
    want = []
    for r in queries.table(spark, folder, "documents").collect():
        ids = library.encode(r.text or "")
        want.append((str(r.doc_id), len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))))
    got = queries.piece_digests(spark, folder).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in got) == sorted(want)


def test_piece_digests_come_with_the_source_of_every_piece(spark):
    library = SentencePieceProcessor(model_file=queries.tokenizer_path(queries.PIECE_MODEL))
    texts = {r.doc_id: r.text or "" for r in queries.table(spark, data_dir("sf0.001"), "documents").collect()}
    for r in queries.piece_digests(spark, data_dir("sf0.001")).collect():
        raw, ids = texts[r.doc_id].encode(), library.encode(texts[r.doc_id])
        assert len(r.starts) == len(r.ends) == r.n_tokens
        for piece, start, end in zip(ids, r.starts, r.ends):
            if not library.is_byte(piece):
                assert raw[start:end].decode().replace(" ", "▁") in (name := library.id_to_piece(piece), name[1:])


def test_pieces_of_odd_texts_and_their_spans(odd_docs, no_docs):
    path = queries.tokenizer_path(queries.PIECE_MODEL)
    library = SentencePieceProcessor(model_file=path)
    texts = sorted((str(r.doc_id), r.text or "") for r in odd_docs.collect())
    got = sorted(piece_encoding.encode_pieces(odd_docs, path).collect(), key=lambda r: (str(r.doc_id), r.decoded))
    texts = sorted((k, library.decode(library.encode(t)), t) for k, t in texts)
    for (key, decoded, text), r in zip(texts, got, strict=True):
        assert (str(r.doc_id), r["ids"], r.decoded) == (key, library.encode(text), decoded)
        raw = text.encode()
        for piece, start, end in zip(r["ids"], r.starts, r.ends):
            if not library.is_byte(piece):
                assert raw[start:end].decode().replace(" ", "▁") in (name := library.id_to_piece(piece), name[1:])
        assert r.ends[-1:] in ([], [len(raw)])
    assert piece_encoding.encode_pieces(no_docs, path).count() == 0


def test_long_texts_are_encoded_in_a_few_parts(monkeypatch):
    with open(queries.tokenizer_path(queries.PIECE_MODEL), "rb") as file:
        encoder = piece_encoding.PieceEncoder(file.read())
    real, calls = encoder.plain, []

    class Counted:
        def encode(self, texts, **options):
            calls.extend([texts] if isinstance(texts, str) else texts)
            return real.encode(texts, **options)

    monkeypatch.setattr(encoder, "plain", Counted())
    # made-up texts: words that never repeat, runs of spaces, and no space at all
    for text in (" ".join(f"w{i * 7919}" for i in range(2000)), ("a" + " " * 700) * 9, "é" * 5000, "x  é\n" * 900):
        calls.clear()
        ids, starts, ends = encoder.encode(text)
        assert ids.tolist() == encoder.library.encode(text)
        assert (ends[-1], int(starts[0])) == (len(text.encode()), 0)
        assert len(calls) <= len(text) // piece_encoding.PART_CHARS + 1


@pytest.mark.parametrize("rule", ["nfkc", "nmt_nfkc_cf"])
def test_character_map_matches_the_librarys_normaliser(rule):
    off = {"add_dummy_prefix": False, "escape_whitespaces": False, "remove_extra_whitespaces": False}
    normaliser = SentencePieceNormalizer(rule_name=rule, **off)
    compiled = read_map(rule)
    known = piece_encoding.CharacterMap(compiled)
    draw = random.Random(1)
    pool = "aÀé ﬁＡｶﾞ①㍿²½Åö한글ß゙́̈xyz"
    for _ in range(300):
        text = "".join(draw.choice(pool) for _ in range(draw.randrange(1, 12))).strip()
        chars, starts, ends = known.apply(text)
        assert "".join(chars) == normaliser.normalize(text)
        assert starts == sorted(starts) and all(a < b <= len(text) for a, b in zip(starts, ends))


def read_map(rule):
    import sentencepiece

    with open(os.path.join(os.path.dirname(sentencepiece.__file__), "package_data", f"{rule}.bin"), "rb") as file:
        return file.read()


# --- token files -------------------------------------------------------------------------


def plain_token_rows(docs):
    library = Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_TOKENIZER))
    out, start = [], 0
    for key, text in docs:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        out.append((key, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


def test_token_files_match_the_library(spark, folder):
    docs = [(r.doc_id, r.text) for r in queries.table(spark, folder, "documents").select("doc_id", "text").collect()]
    got = sorted(queries.token_file_documents(spark, folder).collect(), key=lambda r: r.start)
    keys = [r.doc_id for r in got]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))
    if len(set(keys)) == len(keys):
        want = plain_token_rows(sorted(docs, key=lambda d: (d[0] is not None, d[0])))
        assert [tuple(r) for r in got] == want


def test_token_files_of_odd_texts(odd_docs, no_docs):
    path = queries.tokenizer_path(queries.BYTE_TOKENIZER)
    index = token_files.write_token_files(odd_docs, path, file_ids=20)
    got = [tuple(r) for r in token_files.read_token_documents(index).collect()]
    want = plain_token_rows([(r.doc_id, r.text) for r in odd_docs.collect()])
    key = lambda r: (str(r[0]), *r[2:])
    assert sorted(map(key, got)) == sorted(map(key, want))
    ends = sorted((start, start + n) for _, start, n, _ in got)
    assert [a for a, _ in ends] == [0, *(b for _, b in ends[:-1])]
    assert token_files.read_token_documents(token_files.write_token_files(no_docs, path)).count() == 0


@pytest.mark.parametrize("plain_specials", [False, True])
def test_ids_of_random_texts_are_the_librarys(plain_specials):
    path = queries.tokenizer_path(queries.BYTE_TOKENIZER)
    library, known = Tokenizer.from_file(path), token_files.TextEncoder(path, 500, plain_specials)
    library.encode_special_tokens = plain_specials
    draw = random.Random(5)
    words = ["Total", "é", "5", "it's", "漢字", "end.", "a,b", "<|endoftext|>", "x\x1cy", "'tis", "٣", "…", "\0", "\u200b", "I'll,"]
    gaps = [*" " * 12, *"\n" * 6, "\t", "\xa0", "  ", "\n\n", "\n\n\n", " \n", "\n ", "\x1c", "\u2003", "\r\n", "", "\x85"]
    for _ in range(5000):
        text = "".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randrange(1, 8)))
        text = draw.choice([*gaps, "", "", ""]) + text
        assert known.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_batches_close_by_size(spark):
    rows = spark.range(6, numPartitions=1)
    texts = map_rows(rows, lambda found: ((i, "x" * (50 if i == 2 else 1)) for (i,) in found), "id long, text string", batch_bytes=40)
    sizes = texts.mapInArrow(lambda batches: (b.select(["id"]) for b in batches), "id long")
    assert sorted(r.id for r in sizes.collect()) == list(range(6))


def test_blocks_round_trip():
    draw = np.random.default_rng(2)
    for high in (1, 2, 300, 60_000, 2**32):
        for n in (1, 7, 1024):
            ids = draw.integers(0, high, n, dtype=np.uint64).astype("<u4")
            ids[draw.random(n) < 0.02] = 2**32 - 1
            data = token_files.pack_block(ids)
            back, end = token_files.unpack_block(b"xx" + data, 2)
            assert (back == ids).all() and end == len(data) + 2


# --- web archives ---------------------------------------------------------------------------


def plain_archive(pages):
    first = {}
    for key, _, body in pages:
        if key is not None:
            first[body or ""] = min(key, first.get(body or "", key))
    out = []
    for key, _, body in pages:
        raw, other = (body or "").encode(), first.get(body or "")
        revisit = other is not None and other != key
        out.append((key, len(raw), web_archive.digest_of(raw), "revisit" if revisit else "response", other if revisit else None))
    return sorted(out, key=str)


def test_archived_pages_match_plain_rules(spark, folder):
    pages = [(r.page_id, r.url, r.html) for r in queries.table(spark, folder, "pages").collect()]
    got = sorted((tuple(r) for r in queries.archived_pages(spark, folder).collect()), key=str)
    assert got == plain_archive(pages)


def test_archives_of_odd_pages(spark):
    pages = [(3, "http://a.example/x y", "<p>é</p>\r\n\r\nend"), (1, None, "<p>é</p>\r\n\r\nend"), (1, None, "<p>é</p>\r\n\r\nend")]
    pages += [(4, "http://b.example/\r\nWARC-Type: x", None), (5, "", ""), (None, None, "<p>é</p>\r\n\r\nend"), (None, None, "alone")]
    df = spark.createDataFrame([(*p, "x", 1) for p in pages], "page_id long, url string, html string, file string, offset int")
    index = web_archive.write_archives(df)
    got = web_archive.read_archives(index).collect()
    fields = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted((tuple(r[f] for f in fields) for r in got), key=str) == plain_archive(pages)
    assert {r.payload for r in got if r.record_type == "response"} == {"<p>é</p>\r\n\r\nend", "", "alone"}
    some = web_archive.read_archives(index.where("page_id = 5")).collect()
    assert [(r.page_id, r.refers_to) for r in some] == [(5, 4)]
    large = web_archive.read_archives(web_archive.write_archives(df, revisit_bytes=1)).where("payload_bytes = 0")
    assert {r.record_type for r in large.collect()} == {"response"}
    assert web_archive.read_archives(web_archive.write_archives(df.where("false"))).count() == 0


def test_revisits_name_the_record_that_holds_their_payload(spark):
    pages = spark.createDataFrame([("a:1/é", "same"), ("b 2", "same"), ("", "other")], "page_id string, html string")
    index = web_archive.write_archives(pages.withColumn("url", F.lit(None).cast("string")))
    # references come from the archives, whatever the index says
    got = web_archive.read_archives(index.withColumn("refers_to", F.lit("wrong"))).collect()
    assert sorted((r.page_id, r.refers_to) for r in got if r.record_type == "revisit") == [("b 2", "a:1/é")]
    assert sorted(r.page_id for r in got) == ["", "a:1/é", "b 2"]


def test_an_archive_is_a_run_of_gzip_members(spark):
    df = spark.createDataFrame([(i, f"http://x.example/{i}", f"page {i}") for i in range(5)], "page_id int, url string, html string")
    for r in web_archive.write_archives(df).select("file").distinct().collect():
        store, inside = file_system(r.file)
        with store.open_input_stream(inside, compression="gzip") as file:
            assert file.read().startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")


def test_near_ranges_are_read_together():
    records = [{"offset": o, "length": 10} for o in (0, 10, 25, 500, 505, 2000)]
    groups = [[r["offset"] for r in g] for g in web_archive.joined_ranges(records, gap=100, most=1000)]
    assert groups == [[0, 10, 25], [500, 505], [2000]]
