"""Benchmark contamination through a positional inverted index of the training documents.

The index is partitioned by documents: a shard holds about a million words of whole documents, with the
positions of every term in ascending order. Benchmark items are cut into windows of consecutive words, saved
as files of bounded size that tasks read one after the other, so neither the driver nor a task holds a whole benchmark.
Only windows whose terms a shard all has are looked up. A window is looked up in a shard by intersecting the position lists of its terms, each shifted by the
term's place in the window, from the rarest term on. Terms
found exactly in place are a phrase match; with ``slop``, terms a few words off are a proximity match.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitpath.llm.common import file_system, map_rows, plain_words, saved, shared_folder

SHARD_WORDS = 1_000_000
#: Benchmark text that one task cuts into windows, and windows in one file.
BLOCK_CHARACTERS = 4_000_000
BLOCK_WINDOWS = 250_000


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Save the index: a row per shard with its documents, their first positions, terms and postings.

    ``ends`` (position after each document), ``stops`` (postings up to and with each term) and ``steps``
    (differences between successive postings) are little-endian 32-bit integers.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        ids, ends, words = [], [], []

        def shard() -> tuple:
            numbers: dict[bytes, int] = {}
            terms = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int32, len(words))
            postings = np.argsort(terms, kind="stable").astype("<i4")
            stops = np.cumsum(np.bincount(terms, minlength=len(numbers))).astype("<i4")
            steps = np.diff(postings, prepend=np.int32(0)).astype("<i4")
            names = [w.decode() for w in numbers]
            return uuid.uuid4().hex, ids, np.array(ends, "<i4").tobytes(), names, stops.tobytes(), steps.tobytes()

        for key, text in rows:
            ids.append(key)
            words += plain_words(text)
            ends.append(len(words))
            if len(words) >= SHARD_WORDS or len(ids) >= SHARD_WORDS:
                yield shard()
                ids, ends, words = [], [], []
        if ids:
            yield shard()

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"shard string, ids array<{kind}>, ends binary, terms array<string>, stops binary, steps binary"
    return saved(map_rows(docs.select(id_col, text_col), run, schema, batch=1), "positional-index")


def save_windows(benchmark: DataFrame, size: int) -> list[str]:
    """Save each item's distinct windows, as (item, words joined by blanks), and name the files.

    ``benchmark`` has two columns, the item's id and its text.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for item, text in rows:
            words = plain_words(text)
            starts = range(max(1, len(words) - size + 1) if words else 0)
            for window in {b" ".join(words[at : at + size]) for at in starts}:
                yield item, window.decode()

    item, text = benchmark.columns
    characters = benchmark.agg(F.sum(F.char_length(text))).first()[0] or 0
    schema = f"item {benchmark.schema[item].dataType.simpleString()}, window string"
    path = shared_folder(benchmark.sparkSession, "benchmark-windows")
    windows = map_rows(benchmark.repartition(1 + characters // BLOCK_CHARACTERS), run, schema)
    windows.write.option("maxRecordsPerFile", BLOCK_WINDOWS).parquet(path)
    return sorted(benchmark.sparkSession.read.schema(windows.schema).parquet(path).inputFiles())


class Windows:
    """Distinct windows as rows of term numbers; shorter windows are filled up with -1."""

    def __init__(self, rows: Iterable[tuple]):
        items: dict[str, set] = defaultdict(set)
        for item, window in rows:
            items[window].add(item)
        self.items = list(items.values())
        self.terms: dict[str, int] = {}
        numbers = [[self.terms.setdefault(w, len(self.terms)) for w in window.split(" ")] for window in items]
        self.numbers = np.full((len(numbers), max(map(len, numbers), default=0)), -1, np.int32)
        for row, window in zip(self.numbers, numbers):
            row[: len(window)] = window

    def search(self, names: list[str], stops: np.ndarray, postings: np.ndarray, slop: int) -> Iterator[tuple]:
        """(items, window length, first positions, which are exact) of the windows that occur in a shard."""
        lists: dict[int, np.ndarray] = {}
        held = np.zeros(len(self.terms) + 1, bool)
        held[-1] = True  # what fills up short windows
        for i, name in enumerate(names):
            if (term := self.terms.get(name)) is not None:
                lists[term] = postings[stops[i - 1] if i else 0 : stops[i]]
                held[term] = True
        for number in np.flatnonzero(held[self.numbers].all(axis=1)).tolist():
            window = [term for term in self.numbers[number].tolist() if term >= 0]
            order = sorted(range(len(window)), key=lambda i: len(lists[window[i]]))
            starts = lists[window[order[0]]] - order[0]
            exact = np.ones(len(starts), bool)
            for i in order[1:]:
                found = lists[window[i]]
                near = np.searchsorted(found, starts + i)
                right = np.abs(found[np.minimum(near, len(found) - 1)] - i - starts)
                off = np.minimum(right, np.abs(found[np.maximum(near - 1, 0)] - i - starts)) if slop else right
                keep = off <= slop
                starts, exact = starts[keep], exact[keep] & (off[keep] == 0)
                if not len(starts):
                    break
            if len(starts):
                yield self.items[number], len(window), starts, exact


@lru_cache(maxsize=1)
def read_windows(path: str) -> Windows:
    """One file of windows; a worker keeps the last one, which serves all shards if there is no other."""
    system, name = file_system(path)
    with system.open_input_file(name) as file:
        return Windows(zip(*(column.to_pylist() for column in pq.ParquetFile(file).read().columns)))


def search_index(index: DataFrame, files: list[str], item_kind: str, slop: int) -> DataFrame:
    """Matches per document: merged word ranges of phrase matches, and the items of either kind of match."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, ends, names, stops, steps in rows:
            ends = np.frombuffer(ends, "<i4").astype(np.int64)
            stops = np.frombuffer(stops, "<i4")
            postings = np.cumsum(np.frombuffer(steps, "<i4"), dtype=np.int64)
            ranges, exactly, nearly = defaultdict(list), defaultdict(set), defaultdict(set)
            for path in files:
                for items, length, starts, exact in read_windows(path).search(names, stops, postings, slop):
                    owners = np.searchsorted(ends, np.maximum(starts, 0), side="right")
                    inside = (starts >= 0) & (starts + length <= ends[np.minimum(owners, len(ends) - 1)])
                    for owner, start, whole in zip(owners[inside].tolist(), starts[inside].tolist(), exact[inside]):
                        (exactly if whole else nearly)[owner] |= items
                        if whole:
                            ranges[owner].append((start, start + length))
            for owner in exactly.keys() | nearly.keys():
                merged: list[list[int]] = []
                for start, end in sorted(ranges[owner]):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(end, merged[-1][1])
                    else:
                        merged.append([start, end])
                first = int(ends[owner - 1]) if owner else 0
                spans = [{"first": a - first, "last": b - first - 1} for a, b in merged]
                yield shard, owner, spans, list(exactly[owner]), list(nearly[owner] - exactly[owner])

    spans = "array<struct<first: long, last: long>>"
    schema = f"shard string, number long, spans {spans}, items array<{item_kind}>, near_items array<{item_kind}>"
    return map_rows(index.select("shard", "ends", "terms", "stops", "steps"), run, schema)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    slop: int = 2,
) -> DataFrame:
    """Occurrences of benchmark windows in every document.

    Returns the id, ``n_words``, ``n_hit`` (words inside phrase matches), ``spans`` (their word ranges),
    ``items`` with phrase matches and ``near_items`` with proximity matches only. An item with fewer words
    than a window is one window. Null and empty texts have no words and no matches, as items and as
    documents; repeated rows each keep their row; other columns are ignored.
    """
    index = build_index(docs, id_col, text_col)
    kind = benchmark.schema[item_col].dataType.simpleString()
    files = save_windows(benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")), window)
    hits = search_index(index, files, kind, slop)

    def listed(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, ids, ends in rows:
            lengths = np.diff(np.frombuffer(ends, "<i4"), prepend=0).tolist()
            for number, (key, n) in enumerate(zip(ids, lengths)):
                yield shard, number, key, n

    id_kind = docs.schema[id_col].dataType.simpleString()
    every = map_rows(index.select("shard", "ids", "ends"), listed, f"shard string, number long, id {id_kind}, n_words long")
    empty = lambda name: F.coalesce(F.col(name), F.array().cast(hits.schema[name].dataType))
    return every.join(hits, ["shard", "number"], "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1), F.lit(0)).alias("n_hit"),
        empty("spans").alias("spans"),
        empty("items").alias("items"),
        empty("near_items").alias("near_items"),
    )
