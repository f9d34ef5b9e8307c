"""Token-id files in blocks of patched frame-of-reference integers, and their reader.

Documents are encoded, closed with an end id and laid out in ascending id order over files. A file
is a run of blocks of ``BLOCK`` ids. A block stores its minimum and the differences to it, packed at
the smallest width that holds ``PERCENTILE`` of them; larger differences are patched from an exception
list. The index keeps each file's documents and where each block starts, so that any id range can be
read alone. Layout, little-endian:

    block: minimum uint32 | width uint8 | ids uint16 | exceptions uint16 | packed low bits
           | exception positions uint16[] | exception high bits uint32[]
"""

from __future__ import annotations

import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitpath.llm.common import file_system, map_rows, saved, shared_folder

BLOCK = 1024
PERCENTILE = 95
HEADER = np.dtype([("minimum", "<u4"), ("width", "u1"), ("ids", "<u2"), ("exceptions", "<u2")])
#: Longer words, such as texts without spaces, are encoded anew each time.
LONGEST_KNOWN = 100
_CHUNKS = re.compile(r"(?<=\S)(?= \S)")


def pack_block(ids: np.ndarray) -> bytes:
    """One block of at most ``BLOCK`` uint32 ids as bytes."""
    low = int(ids.min())
    rest = (ids - np.uint32(low)).astype("<u4")
    width = int(np.partition(rest, k := (len(rest) - 1) * PERCENTILE // 100)[k]).bit_length()
    over = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.empty(0, int)
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    head = np.array([(low, width, len(ids), len(over))], HEADER)
    high = (rest[over].astype(np.uint64) >> np.uint64(width)).astype("<u4")
    return b"".join(
        (head.tobytes(), np.packbits(bits, bitorder="little").tobytes(), over.astype("<u2").tobytes(), high.tobytes())
    )


def unpack_block(data: bytes, at: int = 0) -> tuple[np.ndarray, int]:
    """The ids of the block at byte ``at``, and the byte after it."""
    head = np.frombuffer(data, HEADER, 1, at)[0]
    width, n, patched = int(head["width"]), int(head["ids"]), int(head["exceptions"])
    at += HEADER.itemsize
    size = (n * width + 7) // 8
    bits = np.zeros((n, 32), np.uint8)
    packed = np.frombuffer(data, np.uint8, size, at)
    bits[:, :width] = np.unpackbits(packed, count=n * width, bitorder="little").reshape(n, width)
    rest = np.packbits(bits, axis=1, bitorder="little").view("<u4").reshape(n).copy()
    at += size
    where = np.frombuffer(data, "<u2", patched, at)
    high = np.frombuffer(data, "<u4", patched, at + 2 * patched).astype(np.uint64)
    rest[where] |= (high << np.uint64(width)).astype(np.uint32)
    return rest + head["minimum"], at + 6 * patched


def singly_spaced(text: str) -> bool:
    """True if every gap between words is one space or one line break, and no more than one character stands on either side."""
    left = text.lstrip()
    body = left.rstrip()
    around = max(len(text) - len(left), len(left) - len(body))
    return around <= 1 and " ".join(body.split()) == body.replace("\n", " ") and "\0" not in text


class TextEncoder(dict):
    """Ids of whole texts by the tokenizers library, which sees each distinct word once.

    Byte-level vocabularies split texts before every single space and around single line breaks, so a text's
    ids are those of its words in a row. A word of letters, with at most one full stop or comma, is a piece for
    the library's merge model; everything else goes through the whole tokenizer. The dictionary maps words
    to their ids as bytes and is emptied after ``words`` words, some 100 MB by default. Other kinds of tokenizers
    get whole texts. With ``plain_specials``, the strings of special tokens in a text are ordinary text.
    """

    def __init__(self, tokenizer_file: str, words: int = 500_000, plain_specials: bool = False):
        from tokenizers import Tokenizer, models, pre_tokenizers

        super().__init__()
        self.library = Tokenizer.from_file(tokenizer_file)
        self.library.encode_special_tokens = plain_specials
        self.model, split = self.library.model, self.library.pre_tokenizer
        self.by_word = (
            self.library.normalizer is None
            and isinstance(self.model, models.BPE)
            and isinstance(split, pre_tokenizers.ByteLevel)
            and split.use_regex
            and not split.add_prefix_space
        )
        self.most = words
        # byte-level vocabularies write printable bytes as themselves and the others from code point 256 on
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = (b for b in range(256) if b not in printable)
        self.letters = {b: 256 + i for i, b in enumerate(others)}
        self.space = chr(self.letters[32])

    def ids_of(self, word: str) -> bytes:
        """Ids of a word that :meth:`split` returned, as bytes."""
        if word.removeprefix(" ").isalpha():
            if word.isascii():
                spelled = word.replace(" ", self.space)
            else:
                spelled = word.encode().decode("latin-1").translate(self.letters)
            return array("I", [piece.id for piece in self.model.tokenize(spelled)]).tobytes()
        if word[-1:] in (".", ",") and word[:-1].removeprefix(" ").isalpha():
            return self[word[:-1]] + self[word[-1]]
        return np.array(self.library.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.ids_of(word)
        if len(word) <= LONGEST_KNOWN:
            self[word] = ids
        return ids

    def split(self, text: str) -> list[str]:
        """The text in parts whose ids don't depend on one another; some may be empty."""
        if not self.by_word:
            return [text]
        if singly_spaced(text):
            return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        return _CHUNKS.split(text)

    def encode(self, text: str) -> np.ndarray:
        if len(self) > self.most:
            self.clear()
        return np.frombuffer(b"".join([self[word] for word in self.split(text)]), "<u4")


@cache
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per process, so that later tasks find the words of earlier ones."""
    return TextEncoder(tokenizer_file)


class FileWriter:
    """Appends documents' ids to one file and remembers where documents and blocks start."""

    def __init__(self, path: str):
        store, inside = file_system(path)
        store.create_dir(inside.rpartition("/")[0], recursive=True)
        self.path, self.out = path, store.open_output_stream(inside, compression=None)
        self.waiting: list[np.ndarray] = []
        self.held = self.total = self.bytes = 0
        self.starts: list[int] = []

    def add(self, ids: np.ndarray) -> int:
        """Write the ids; returns how many the file held before."""
        before = self.total
        self.total += len(ids)
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= 64 * BLOCK:
            self.flush(BLOCK)
        return before

    def flush(self, least: int = 1) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, "<u4")
        at = 0
        while len(ids) - at >= least:
            data = pack_block(ids[at : at + BLOCK])
            self.starts.append(self.bytes)
            self.bytes += self.out.write(data)
            at += BLOCK
        self.waiting, self.held = [ids[at:]], max(0, len(ids) - at)

    def close(self) -> None:
        self.flush()
        self.out.close()


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    file_ids: int = 50_000_000,
) -> DataFrame:
    """Encode every document into token files; returns the saved index.

    Index rows are documents (``kind`` 'doc': id, file, ``first`` id within the file, ``n_tokens`` with the
    end id) and files (``kind`` 'file': ``n_tokens`` and ``blocks``, the byte each block starts at). ``part``
    and ``number`` order the files. Null texts encode as empty; null ids come first; rows with equal ids are
    ordered by text. Files of lost or repeated task attempts are not in the index.
    """
    folder = shared_folder(docs.sparkSession, "token-files")
    kind = docs.schema[id_col].dataType.simpleString()
    ordered = (
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .repartitionByRange("id", F.xxhash64("text"))
        .sortWithinPartitions("id", F.xxhash64("text"))
        .select(F.spark_partition_id().alias("part"), "id", "text")
    )

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder, writer, number, part = text_encoder(tokenizer_file), None, 0, 0
        end = np.array([end_id], "<u4")
        for part, key, text in rows:
            if writer is None:
                writer = FileWriter(f"{folder}/part-{part:05d}-{number:03d}-{uuid.uuid4().hex}.ids")
            ids = np.append(encoder.encode(text), end)
            yield "doc", part, number, writer.path, key, writer.add(ids), len(ids), None
            if writer.total >= file_ids:
                writer.close()
                yield "file", part, number, writer.path, None, 0, writer.total, writer.starts
                writer, number = None, number + 1
        if writer:
            writer.close()
            yield "file", part, number, writer.path, None, 0, writer.total, writer.starts

    schema = f"kind string, part int, number int, file string, id {kind}, first long, n_tokens long, blocks array<long>"
    return saved(map_rows(ordered, run, schema), "token-index").withColumnRenamed("id", id_col)


def read_ids(path: str, blocks: list[int], first: int, count: int) -> np.ndarray:
    """``count`` ids from ``first`` on, reading only the blocks that hold them."""
    store, inside = file_system(path)
    low, high = first // BLOCK, -(-(first + count) // BLOCK)
    with store.open_input_file(inside) as file:
        start = blocks[low]
        stop = blocks[high] if high < len(blocks) else file.size()
        data = file.read_at(stop - start, start)
    found, at = [], 0
    while at < len(data):
        ids, at = unpack_block(data, at)
        found.append(ids)
    return np.concatenate(found)[first - low * BLOCK :][:count]


def read_token_documents(index: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Every document as read back from the files: id, ``start`` over all files, ``n_tokens``, ``ids_crc32``."""
    files = index.where("kind = 'file'")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    # one row per file of tens of millions of ids, so that the running sum stays small
    files = files.select("file", "blocks", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    docs = index.where("kind = 'doc'").select("file", F.col(id_col).alias("id"), "first", "n_tokens")
    # stretches of about 4 million ids are read at once
    stretch = F.floor(F.col("first") / 4_000_000).alias("stretch")
    pieces = docs.groupBy("file", stretch).agg(
        F.sort_array(F.collect_list(F.struct("first", "n_tokens", "id"))).alias("docs")
    )

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for path, blocks, start, found in rows:
            low = found[0]["first"]
            ids = read_ids(path, blocks, low, found[-1]["first"] + found[-1]["n_tokens"] - low)
            for d in found:
                own = ids[d["first"] - low :][: d["n_tokens"]]
                yield d["id"], start + d["first"], len(own), zlib.crc32(own.astype("<u4").tobytes())

    kind = index.schema[id_col].dataType.simpleString()
    rows = pieces.join(files, "file").select("file", "blocks", "before", "docs")
    return map_rows(rows, run, f"`{id_col}` {kind}, start long, n_tokens long, ids_crc32 long")
