"""Personal data: strict patterns against Python's regular expressions, and discovery by context.

All names, numbers and addresses are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from conftest import data_dir
from odd_rows import no_docs, odd_docs

from hitpath.llm import personal_data, queries

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number):
    total = 0
    for i, d in enumerate(map(int, reversed(number))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            number = re.sub("[^0-9]", "", m[0])
            good = {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 12 <= len(number) <= 19 and luhn(number),
                "phone": lambda: 9 <= len(number) <= 15,
            }[kind]()
            if good:
                found.append((m.start(), rank, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def strict_rows(df):
    return sorted(str((r.doc_id, [(s.kind, s.start, s.end) for s in r.spans if s.strict])) for r in df.collect())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_spans_match_plain_search(spark, name):
    docs = queries.table(spark, data_dir(name), "documents").select("doc_id", "text").collect()
    want = []
    for r in docs:
        spans = plain_spans(r.text)
        line = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        counts = [sum(k == kind for k, _, _ in spans) for kind in PATTERNS]
        want.append((str(r.doc_id), *counts, hashlib.sha256(line.encode()).hexdigest(), line))
    rows = queries.personal_data_spans(spark, data_dir(name)).collect()
    got = [(str(r.doc_id), r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in rows]
    assert sorted(got) == sorted(w[:-1] for w in want)
    assert any(w[-1] for w in want)


def test_spans_of_hard_texts(spark, odd_docs, no_docs):
    draw = random.Random(6)
    pieces = ["a.b@c.de", "@", ".", "+", "1", "23", " ", "-", "4111 1111 1111 1111", "+49 (30) 123-456", "10.0.0.255", "\U0001f600", "é", "x_y%", "7.7.7.7.8.8.8.8", "\n", "(", "256"]
    docs = [(i, "".join(draw.choice(pieces) for _ in range(draw.randrange(40)))) for i in range(400)]
    docs += [(900, "a" * 200_000 + " " + "1" * 200_000 + " " + "1 " * 100_000), (901, None), (902, ""), (None, "me@example.org")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    want = sorted(str((key, plain_spans(text if key != 900 else ""))) for key, text in docs)
    assert strict_rows(personal_data.find_personal_data(df)) == want
    got = strict_rows(personal_data.find_personal_data(odd_docs))
    assert got == sorted(str((r.doc_id, plain_spans(r.text))) for r in odd_docs.collect())
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_contexts_discover_numbers_without_country_code(spark):
    draw = random.Random(8)
    number = lambda: f"{draw.randrange(200, 999)}-{draw.randrange(200, 999)}-{draw.randrange(1000, 9999)}"
    docs = [(i, f"Item {i}. Please phone me at +1 {number()} today") for i in range(40)]
    docs += [(100 + i, f"You can phone me at {number()} too") for i in range(10)]
    docs += [(200 + i, f"The invoice total {number()} was paid") for i in range(30)]
    got = personal_data.find_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    spans = {r.doc_id: [(s.kind, s.strict, docs_text[s.start : s.end]) for s in r.spans] for r in got for docs_text in [dict(docs)[r.doc_id]]}
    assert all([(k, s) for k, s, _ in spans[i]] == [("phone", True)] for i in range(40))
    assert all([(k, s) for k, s, _ in spans[100 + i]] == [("phone", False)] for i in range(10))
    assert all(re.fullmatch(r"[0-9]{3}-[0-9]{3}-[0-9]{4}", spans[100 + i][0][2]) for i in range(10))
    assert all(spans[200 + i] == [] for i in range(30))


def test_contexts_discover_other_forms(spark):
    seeds = {
        "phone me at": [f"+1 555 010 {i:04}" for i in range(40)],
        "write to": [f"user{i}@example.org" for i in range(40)],
        "server address": [f"10.0.{i}.7" for i in range(40)],
    }
    forms = {
        "phone me at": ["(555) 123-4567", "555.123.4567", "(030) 12 34 56", "030 / 123456", "555-123-4567"],
        "write to": ["jane [at] example [dot] org", "jane at example dot org", "jane@localhost", "jane(at)example.org"],
        "server address": ["2001:db8::17", "10[.]0[.]0[.]9", "192.168.1.x"],
    }
    kinds = dict(zip(seeds, ["phone", "email", "ip"]))
    texts = [(f"Please {words} {value}, thanks", None) for words in seeds for value in seeds[words]]
    texts += [(f"Please {words} {value}. 20 more", (kinds[words], value)) for words in forms for value in forms[words]]
    texts += [(f"The part {value} is sold out", ()) for words in forms for value in forms[words]]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    for r in personal_data.find_personal_data(df).collect():
        text, want = texts[r.doc_id]
        got = [(s.kind, text[s.start : s.end]) for s in r.spans if not s.strict]
        assert got == ([want] if want else []), text
