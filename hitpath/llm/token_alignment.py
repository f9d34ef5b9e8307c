"""Aligns the tokens of a byte-level BPE tokenizer with the pieces of a SentencePiece model, text by text.

Both tokenizers cut the same bytes, so a text has two sorted lists of token ends. Each end of the shorter list gallops
through the longer one: the range to search doubles until it holds the end, and a binary search finds its rank there.
Ends that both lists share cut the text into groups of tokens that spell the same bytes, and the ranks of a
token's two ends give the range of tokens that overlap it.

How many documents link two tokens is counted over all documents. Each task gathers its documents in blocks and numbers the
distinct links of a block, so that Spark joins one row for each link of a block instead of one for each link of a document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hitpath.llm.common import file_system, saved
from hitpath.llm.piece_encoding import SPACE, PieceEncoder
from hitpath.llm.token_files import TextEncoder

#: Links of documents that one block gathers before they are numbered.
BLOCK_LINKS = 2_000_000


def gallop(wanted: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each of the ``wanted`` offsets, the number of smaller members of ``ends``; both are sorted, with equal last members.

    All searches run in step. Each starts at the place that its own rank suggests and doubles its reach.
    """
    low = np.arange(len(wanted)) * len(ends) // max(1, len(wanted))
    high = low.copy()
    step, going = 1, np.flatnonzero(ends[high] < wanted)
    while len(going):
        low[going] = high[going] + 1
        high[going] = np.minimum(high[going] + step, len(ends) - 1)
        step, going = 2 * step, going[ends[high[going]] < wanted[going]]
    step, going = 1, np.flatnonzero((low > 0) & (ends[low - 1] >= wanted))
    while len(going):
        high[going] = low[going] - 1
        low[going] = np.maximum(low[going] - step, 0)
        step, going = 2 * step, going[(low[going] > 0) & (ends[low[going] - 1] >= wanted[going])]
    going = np.flatnonzero(low < high)
    while len(going):
        middle = (low[going] + high[going]) >> 1
        below = ends[middle] < wanted[going]
        low[going] = np.where(below, middle + 1, low[going])
        high[going] = np.where(below, high[going], middle)
        going = going[low[going] < high[going]]
    return low


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of two lists of token ends over the same bytes.

    Returns the number of tokens up to the end of each group, for both lists, and the token numbers of all
    overlapping pairs.
    """
    if len(ends_a) > len(ends_b):
        upto_b, upto_a, links_b, links_a = align(ends_b, ends_a)
        return upto_a, upto_b, links_a, links_b
    last = gallop(ends_a, ends_b)
    common = ends_b[last] == ends_a
    first = np.concatenate(([0], (last + common)[:-1]))
    count = last - first + 1
    links_a = np.repeat(np.arange(len(ends_a)), count)
    links_b = np.arange(len(links_a)) + np.repeat(first - np.cumsum(count) + count, count)
    shared = np.flatnonzero(common)
    return shared + 1, last[shared] + 1, links_a, links_b


def byte_level_tokens(encoder: TextEncoder) -> list[bytes]:
    """The bytes of each token id of a byte-level vocabulary."""
    byte_of = {chr(code): byte for byte, code in encoder.letters.items()}
    names = {i: token for token, i in encoder.library.get_vocab(with_added_tokens=True).items()}
    spell = lambda token: bytes(byte_of.get(c, ord(c)) for c in token)
    return [spell(names.get(i, "")) for i in range(max(names) + 1)]


def piece_tokens(encoder: PieceEncoder) -> list[bytes]:
    """The bytes of each piece id."""
    model = encoder.plain
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]


class AlignedWord(NamedTuple):
    """Tokens of both tokenizers, their links (pairs of ids in one number each, as bytes) and their groups as text."""

    n_a: int
    n_b: int
    links: bytes
    groups: bytes


class TextAligner:
    """Aligns texts with one pair of tokenizers.

    Both tokenizers end a token where a word ends, so texts are put together from aligned words. The words that a
    batch of texts adds are aligned in one go, as if they were one text, and remembered. After ``words`` of them a new
    memory begins and the full one is kept until the next is full, so that words in use pass from one to the other.
    """

    def __init__(self, byte_tokenizer: str, piece_model: bytes, words: int = 1 << 18):
        self.a = TextEncoder(byte_tokenizer, words=1 << 10, plain_specials=True)
        self.b = PieceEncoder(piece_model)
        self.bytes_a, self.bytes_b = byte_level_tokens(self.a), piece_tokens(self.b)
        self.sizes_a, self.sizes_b = (np.array([*map(len, x)], np.int64) for x in (self.bytes_a, self.bytes_b))
        names = [x.decode(errors="ignore") for x in self.bytes_b]
        #: pieces with a line break would tie the words around it together
        self.by_word = self.a.by_word and self.b.by_word and sum(b"\n" in x for x in self.bytes_b) == 1
        #: marks that end a token of both tokenizers before them if they follow a letter
        self.marks = [m for m in (".", ",") if self.by_word and not any(m in x and any(map(str.isalpha, x)) for x in names)]
        #: how ids are written: A within a group and at its end, B within a group, at its end and at the end of a word
        n, m = len(self.bytes_a), len(self.bytes_b)
        marks = ((",", n), ("|", n), (",", m), (";", m), ("\n", m))
        self.written = [f"{i}{mark}".encode() for mark, count in marks for i in range(count)]
        #: the fields of an ``AlignedWord`` for each word, or None
        self.known: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}
        self.letters, self.most = 0, words

    def forget(self) -> None:
        """Free the memory of all words."""
        self.known, self.older, self.letters = {}, {}, 0
        self.a.clear()

    def align_texts(self, texts: list[str | None]) -> list[AlignedWord | None]:
        """One result for each text; None if it is empty or a tokenizer doesn't spell it again byte for byte."""
        split = self.a.split if self.by_word else lambda text: [text]
        parts = [[*filter(None, split(" " + text))] if text else [] for text in texts]
        # long words count once more for every hundred characters
        if len(self.known) + self.letters // 100 > self.most:
            self.older, self.known, self.letters = self.known, {}, 0
            self.a.clear()
        new = self.unknown(set().union(*parts))
        marked = [word for word in new if word[-1] in self.marks and word[:-1].removeprefix(" ").isalpha()]
        if single := new.difference(marked) | self.unknown({part for word in marked for part in (word[:-1], word[-1])}):
            self.learn(list(single))
        for word in marked:
            stem, mark = self.known[word[:-1]], self.known[word[-1]]
            self.known[word] = stem and mark and (stem[0] + mark[0], stem[1] + mark[1], stem[2] + mark[2], stem[3] + b";" + mark[3])
        return [self.joined([*map(self.known.__getitem__, words)]) for words in parts]

    def unknown(self, words: set[str]) -> set[str]:
        """The words that are not remembered; those that only the older memory has pass to the present one."""
        new = words.difference(self.known)
        again = self.older.keys() & new
        self.known.update((word, self.older[word]) for word in again)
        self.letters += sum(map(len, new))
        return new - again

    @staticmethod
    def joined(words: list[tuple | None]) -> AlignedWord | None:
        if not words or None in words:
            return None
        n_a, n_b, links, groups = zip(*words)
        return AlignedWord(sum(n_a), sum(n_b), b"".join(links), b";".join(groups))

    def learn(self, words: list[str]) -> None:
        """Align new words."""
        coded = [self.a.ids_of(word) for word in words]
        pieces = self.b.plain.encode([word.replace(" ", SPACE) for word in words], num_threads=1)
        a, b = np.frombuffer(b"".join(coded), "<u4").astype(np.int64), np.fromiter(chain.from_iterable(pieces), np.int64)
        raw = "".join(words).encode()
        if any(b"".join(map(spell.__getitem__, ids.tolist())) != raw for spell, ids in ((self.bytes_a, a), (self.bytes_b, b))):
            # halves are tried until each word that can't be spelled stands alone
            if len(words) == 1:
                self.known[words[0]] = None
                return
            self.learn(words[: len(words) // 2])
            self.learn(words[len(words) // 2 :])
            return
        upto_a, upto_b, links_a, links_b = align(np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b]))
        n_a, n_b = [len(x) // 4 for x in coded], [*map(len, pieces)]
        groups = self.write_groups(a, b, upto_a, upto_b, np.cumsum(n_b)).split(b"\n")
        stops = (8 * np.searchsorted(links_a, np.cumsum(n_a))).tolist()
        links = (a[links_a] << 32 | b[links_b]).tobytes()
        own = [links[start:stop] for start, stop in zip([0, *stops], stops)]
        self.known.update(zip(words, zip(n_a, n_b, own, groups)))

    def write_groups(
        self, a: np.ndarray, b: np.ndarray, upto_a: np.ndarray, upto_b: np.ndarray, words: np.ndarray
    ) -> bytes:
        """Groups as text: A ids, a bar and B ids, in order; ``1,2|3;4|5,6`` for two groups, and a line for each word."""
        n, m = len(self.bytes_a), len(self.bytes_b)
        marks_a, marks_b = a.copy(), b + 2 * n
        marks_a[upto_a - 1] += n
        marks_b[upto_b - 1] += m
        marks_b[words - 1] += m
        # a group's A ids stand after all B ids of the groups before it, and its B ids after its A ids
        sizes_a, sizes_b = np.diff(upto_a, prepend=0), np.diff(upto_b, prepend=0)
        out = np.empty(len(a) + len(b), np.int64)
        out[np.arange(len(a)) + np.repeat(upto_b - sizes_b, sizes_a)] = marks_a
        out[np.arange(len(b)) + np.repeat(upto_a, sizes_b)] = marks_b
        return b"".join(map(self.written.__getitem__, out.tolist()))


@cache
def text_aligner(byte_tokenizer: str, piece_model: bytes) -> TextAligner:
    """One aligner per process, so that later tasks need not load the models again."""
    return TextAligner(byte_tokenizer, piece_model)


class Block:
    """Documents with their links, numbered within the block."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []
        self.links: list[np.ndarray] = []
        self.times: list[np.ndarray] = []
        self.held = 0

    def add(self, row: tuple, links: np.ndarray) -> None:
        found, times = np.unique(links, return_counts=True)
        self.rows.append(row)
        self.links.append(found)
        self.times.append(times.astype("<u4"))
        self.held += len(found) + 1

    def batches(self, number: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """The documents, then the distinct links with the number of documents that hold them."""
        links, places, documents = np.unique(np.concatenate(self.links), return_inverse=True, return_counts=True)
        stops = np.cumsum([*map(len, self.links)])
        own = [x.tobytes() for x in np.split(places.astype("<u4"), stops[:-1])]
        columns = [*zip(*self.rows), own, [x.tobytes() for x in self.times]]
        yield filled(schema, number, dict(zip(schema.names[1:], columns)))
        for at in range(0, len(links), 100_000):
            part = links[at : at + 100_000]
            yield filled(schema, number, {"a": part >> 32, "b": part & 0xFFFFFFFF, "documents": documents[at : at + 100_000]})


def filled(schema: pa.Schema, block: int, columns: dict) -> pa.RecordBatch:
    """A batch of one block with the given columns; the others are null."""
    n = len(next(iter(columns.values())))
    columns = {"block": np.full(n, block), **columns}
    arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def align_tokenizers(
    docs: DataFrame,
    byte_tokenizer: str,
    piece_model: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_groups: bool = False,
    block_links: int = BLOCK_LINKS,
) -> tuple[DataFrame, DataFrame]:
    """Align both tokenizers on every text; returns the documents and the links between token ids.

    Documents: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (overlapping token pairs),
    ``groups_sha256`` and, with ``keep_groups``, ``groups`` (see ``TextAligner.write_groups``), ``n_best`` (links that no other
    link of their A id beats in number of documents) and ``count_sum`` (the links' numbers of documents, summed). Links:
    ``a``, ``b``, ``documents`` that hold the link, and ``best``.

    The byte-level tokenizer reads a space before each text, as the piece model adds one. Special tokens in texts are
    ordinary text. Texts that are null or empty, or that a tokenizer doesn't spell again byte for byte, count as having no
    tokens: all numbers are 0 and the groups empty. Repeated rows and null ids keep their rows and count as documents.
    """
    store, inside = file_system(piece_model)
    with store.open_input_stream(inside) as file:
        model = file.read()
    kind = docs.schema[id_col].dataType.simpleString()
    numbers = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, groups string"
    schema = f"block long, id {kind}, {numbers}, links binary, times binary, a int, b int, documents long"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = text_aligner(byte_tokenizer, model), Block()
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                keys, texts = (column.to_pylist() for column in batch.slice(at, 100).columns)
                for key, found in zip(keys, aligner.align_texts(texts)):
                    if found is None:
                        block.add((key, 0, 0, 0, 0, "", ""), np.empty(0, np.int64))
                        continue
                    links, groups = np.frombuffer(found.links, np.int64), found.groups
                    kept = groups.decode() if keep_groups else None
                    digest = hashlib.sha256(groups).hexdigest()
                    block.add((key, found.n_a, found.n_b, groups.count(b"|"), len(links), digest, kept), links)
                    if block.held >= block_links:
                        yield from block.batches(number, arrow)
                        number, block = number + 1, Block()
        # the process outlives the task, and later stages need its memory
        aligner.forget()
        if block.rows:
            yield from block.batches(number, arrow)

    found = saved(docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema), "aligned-tokens")
    pairs = found.where("a is not null").select("block", "a", "b", "documents")
    counts = pairs.groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    links = saved(counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best")), "token-links")

    result = f"`{id_col}` {kind}, {numbers}, n_best long, count_sum long"
    arrow_result = to_arrow_schema(StructType.fromDDL(result))

    def score(documents: pa.Table, links: pa.Table) -> pa.Table:
        links = links.sort_by([("a", "ascending"), ("b", "ascending")])
        counts, best = links["documents"].to_numpy(), links["best"].to_numpy()
        n_best, count_sum = [], []
        for own, times in zip(documents["links"].to_pylist(), documents["times"].to_pylist()):
            own, times = np.frombuffer(own, "<u4"), np.frombuffer(times, "<u4").astype(np.int64)
            n_best.append(int(times[best[own]].sum()))
            count_sum.append(int(times @ counts[own]))
        columns = documents.columns[1:-2] + [pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64())]
        return pa.Table.from_arrays(columns, schema=arrow_result)

    documents = found.where("n_a is not null").drop("a", "b", "documents")
    counted = pairs.drop("documents").join(links, ["a", "b"]).select(F.col("block").alias("of"), "a", "b", "documents", "best")
    scored = documents.groupBy("block").cogroup(counted.groupBy("of")).applyInArrow(score, result)
    return (scored if keep_groups else scored.drop("groups")), links
