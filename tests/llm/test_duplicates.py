"""Near-duplicate groups and repeated passages against brute force over all pairs."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from conftest import data_dir
from odd_rows import no_docs, odd_docs

from hitpath.llm import line_dedup, near_duplicates, queries
from hitpath.llm.components import connected_components


def roots_of(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        parent[find(a)] = find(b)
    return {n: find(n) for n in nodes}


def plain_components(docs, size, threshold):
    """(id, set size, smallest id of the component) by comparing every pair of documents."""
    sets = []
    for _, text in docs:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    links = [
        (i, j)
        for i in range(len(docs))
        for j in range(i)
        if sets[i] and sets[j]
        and min(len(sets[i]), len(sets[j])) >= threshold * max(len(sets[i]), len(sets[j]))
        and 100 * len(sets[i] & sets[j]) >= round(100 * threshold) * len(sets[i] | sets[j])
    ]
    roots = roots_of(range(len(docs)), links)
    smallest = {}
    for i, (key, _) in enumerate(docs):
        if key is not None:
            smallest[roots[i]] = min(key, smallest.get(roots[i], key))
    return sorted((str(key), len(sets[i]), str(smallest.get(roots[i]))) for i, (key, _) in enumerate(docs))


def component_rows(df):
    return sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in df.collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_near_duplicates_match_all_pairs(spark, name):
    docs = [(r.doc_id, r.text) for r in queries.table(spark, data_dir(name), "documents").collect()]
    got = component_rows(queries.near_duplicate_components(spark, data_dir(name)))
    assert got == plain_components(docs, 3, 0.9)
    assert len({c for _, _, c in got}) < len(got)


@pytest.mark.parametrize("threshold", ["0.8", "0.9"])
def test_edited_copies_link_exactly_at_the_threshold(spark, threshold):
    draw = random.Random(7)
    docs = []
    for group in range(6):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.choice([12, 40, 150, 400]))]
        for _ in range(60):
            words = list(base)
            for _ in range(draw.randrange(1 + len(base) // 25)):
                words[draw.randrange(len(words))] = f"x{draw.randrange(9)}"
            docs.append((len(docs), " ".join(words)))
    draw.shuffle(docs)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    want = plain_components(docs, 3, float(threshold))
    assert component_rows(near_duplicates.find_components(df, size=3, threshold=threshold)) == want
    assert 6 < len({c for _, _, c in want}) < len(docs)


def test_near_duplicates_of_odd_texts(odd_docs, no_docs):
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert component_rows(near_duplicates.find_components(odd_docs)) == plain_components(docs, 5, 0.8)
    assert near_duplicates.find_components(no_docs).count() == 0


def test_components_of_paths_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 50)] + [(i, 2000 + (i + 1) % 7) for i in range(2000, 2007)]
    links += [(5000, 5000)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for link in links for n in link}
    want = roots_of(nodes, links)
    groups = lambda roots: sorted(sorted(n for n in got if roots[n] == r) for r in {roots[n] for n in got})
    assert set(got) == nodes - {5000} and groups(got) == groups(want)


# --- repeated passages ------------------------------------------------------------------


def passage(draw, words=20):
    return " ".join(f"p{draw.randrange(10**6)}" for _ in range(words))


def test_passages_stay_only_in_the_earliest_document(spark):
    draw = random.Random(2)
    shared = [passage(draw) for _ in range(4)]
    own = [passage(draw) for _ in range(6)]
    docs = [
        (1, "\n".join([own[0], shared[0], "Yes.", shared[1], own[1]])),
        (2, "\n".join([own[2], shared[0], "Yes.", shared[1]])),
        (3, "\n".join([shared[1], own[3], "", shared[0], shared[0], "Yes."])),
        (4, "\n".join([shared[2], "Yes.", own[4]])),
        (5, "\n".join(["Yes.", shared[2]])),
        (6, None),
        (None, shared[0]),
        (7, own[5]),
        (7, own[5]),
    ]
    df = spark.createDataFrame([(k, t, 9, "x") for k, t in docs], "doc_id long, text string, removed_lines int, id string")
    got = line_dedup.deduplicate_lines(df.repartition(3))
    assert got.columns == ["doc_id", "text", "id", "removed_lines", "removed_words"]
    texts = sorted(((r.doc_id, r.text) for r in got.collect()), key=str)
    want = [
        docs[0],
        (2, own[2]),
        (3, "\n".join([own[3], "", "Yes."])),
        docs[3],
        (5, "Yes."),
        (6, None),
        (None, shared[0]),
        docs[7],
        docs[8],
    ]
    # "Yes." leaves with the passage around it, and stays where it stands apart
    assert texts == sorted(want, key=str)


def test_passages_of_short_lines_go_whichever_document_holds_them(spark):
    notice = "Licensed under the terms that the file beside this one gives"
    docs = [
        (1, f"one two three\nalpha\n{notice}"),
        (2, "four five six\nbeta"),
        (3, "seven eight nine ten\ngamma"),
        (4, f"delta\none two three\n\nfour five six\nseven eight nine ten\nepsilon\n{notice}\nSee there."),
        (5, "zeta\none two three\nfour five six\nseven eight nine ten\neta"),
        (6, f"theta\n{notice}\nSee there.\nalpha"),
        (7, "beta\nbeta\none two three\nfour five six\nbeta\nseven eight nine ten"),
        (8, "beta\niota\nbeta\nkappa\nbeta\none two three\nfour five six\nbeta\nseven eight nine ten"),
    ]
    got = line_dedup.deduplicate_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    texts = {r.doc_id: r.text for r in got.collect()}
    assert [texts[i] for i in (1, 2, 3, 7)] == [dict(docs)[i] for i in (1, 2, 3, 7)]
    assert texts[4] == "delta\none two three\n\nfour five six\nseven eight nine ten\nepsilon\nSee there."
    assert (texts[5], texts[6], texts[8]) == ("zeta\neta", "theta\nalpha", "beta\niota\nbeta\nkappa")


def test_every_long_repeated_line_goes(spark):
    folder = data_dir("sf0.001")
    before = {r.doc_id: r.text or "" for r in queries.table(spark, folder, "documents").collect()}
    after = {r.doc_id: r.text or "" for r in queries.deduplicated_lines(spark, folder).collect()}
    assert before.keys() == after.keys()
    seen = set()
    for key in sorted(before):
        lines = [line.strip() for line in before[key].split("\n")]
        kept = after[key].split("\n")
        long = {line for line in lines if len(line.split()) >= 10}
        assert long & {line.strip() for line in kept} == long - seen
        seen |= long
        if not any(line in seen - long for line in lines):
            assert set(filter(None, lines)) >= set(filter(None, (k.strip() for k in kept)))


def test_rows_with_odd_texts_keep_their_columns(odd_docs, no_docs):
    got = line_dedup.deduplicate_lines(odd_docs)
    assert got.columns == [*odd_docs.columns, "removed_lines", "removed_words"]
    assert sorted(map(str, got.drop("removed_lines", "removed_words").collect())) == sorted(map(str, odd_docs.collect()))
    assert line_dedup.deduplicate_lines(no_docs).count() == 0


def test_longest_rise():
    draw = random.Random(4)
    for _ in range(50):
        values = draw.sample(range(30), 9)
        best = line_dedup.longest_rise(values)
        found = [values[i] for i in best]
        assert found == sorted(found) and best == sorted(best)
        lengths = []
        for i, v in enumerate(values):
            lengths.append(1 + max((lengths[j] for j in range(i) if values[j] < v), default=0))
        assert len(best) == max(lengths)


def test_sketches_rule_out_most_pairs_of_large_similar_texts(spark):
    draw = random.Random(8)
    shared = [str(draw.random()) for _ in range(4000)]
    # made-up texts that share half of their words in a row, and one near copy
    texts = [" ".join(shared[:2000] + [str(draw.random()) for _ in range(2000)]) for _ in range(30)]
    texts.append(texts[0] + " end")
    threshold = Fraction("0.8")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = near_duplicates.sketch_documents(docs, "doc_id", "text", 5, threshold)
    digest = {r.id: r.digest for r in table.collect()}
    pairs = [(digest[i], digest[j]) for i in digest for j in digest if i < j]
    left = near_duplicates.plausible(spark.createDataFrame(pairs, "a long, b long"), table, threshold).collect()
    assert {tuple(r) for r in left} == {(digest[0], digest[30])}
