"""Fill-in-the-middle training texts, cut at line ends through a compressed set of boundaries.

A text's line ends are kept as a set of code-point offsets in containers of 65,536 offsets each, in the smallest of three
forms: a sorted array, a bitmap, or runs of neighbouring offsets. Cumulative counts over the containers find the one
that holds the k-th boundary, and a select within it returns the offset, so both cuts of a text cost two lookups.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitpath.llm.common import map_rows

CONTAINER_BITS = 16
#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


class ArrayContainer:
    """Sorted offsets, two bytes each."""

    def __init__(self, low: np.ndarray):
        self.low = low

    def select(self, k: int) -> int:
        return int(self.low[k])


class BitmapContainer:
    """One bit for each of the 65,536 offsets, with the number of set bits before each word of 64."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(1 << CONTAINER_BITS, np.uint8)
        bits[low] = 1
        self.bytes = np.packbits(bits, bitorder="little")
        self.before = np.concatenate(([0], np.cumsum(bits.reshape(-1, 64).sum(axis=1, dtype=np.int64))))

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, "right")) - 1
        bits = np.unpackbits(self.bytes[8 * word : 8 * word + 8], bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[k - self.before[word]])


class RunContainer:
    """First offsets of runs of neighbouring offsets, with the number of offsets before each run."""

    def __init__(self, low: np.ndarray, firsts: np.ndarray):
        self.starts, self.before = low[firsts], firsts

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


def container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest form of a container's sorted low halves: 4 bytes a run, 2 an offset, or 8,192 for a bitmap."""
    firsts = np.flatnonzero(np.diff(low.astype(np.int64), prepend=-2) != 1)
    sizes = {RunContainer: 4 * len(firsts), ArrayContainer: 2 * len(low), BitmapContainer: 1 << (CONTAINER_BITS - 3)}
    form = min(sizes, key=sizes.get)
    return form(low, firsts) if form is RunContainer else form(low)


class BoundarySet:
    """A set of offsets that returns its k-th smallest member."""

    def __init__(self, offsets: np.ndarray):
        keys = offsets >> CONTAINER_BITS
        firsts = np.flatnonzero(np.diff(keys, prepend=-1))
        self.keys = keys[firsts].tolist()
        #: members before each container, and in all
        self.before = [*firsts.tolist(), len(offsets)]
        low = (offsets & ((1 << CONTAINER_BITS) - 1)).astype(np.uint16)
        self.containers = [container(low[a:b]) for a, b in zip(self.before, self.before[1:])]

    def __len__(self) -> int:
        return self.before[-1]

    def select(self, k: int) -> int:
        """The member with ``k`` smaller ones."""
        at = bisect_right(self.before, k) - 1
        return (self.keys[at] << CONTAINER_BITS) + self.containers[at].select(k - self.before[at])


def line_ends(text: str) -> np.ndarray:
    """Offsets after each line, in code points; the last line may lack its line break."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    ends = np.flatnonzero(codes == 10) + 1
    return ends if not len(codes) or codes[-1] == 10 else np.append(ends, len(codes))


def draws(key: object, seed: int) -> list[int]:
    """Four numbers below 2 ** 32 that depend on the id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def cut_text(text: str, key: object, seed: int, rate: int, suffix_first: int) -> tuple[int, str, str, int, int]:
    """Number of lines, form, output, and the offsets of both cuts (the text's length twice if it stays plain)."""
    boundaries = BoundarySet(np.concatenate(([0], line_ends(text))))
    n = len(boundaries) - 1
    one, two, plain, order = draws(key, seed)
    if not text or any(mark in text for mark in MARKS) or plain % 100 >= rate:
        return n, "plain", text, len(text), len(text)
    first, last = (boundaries.select(k) for k in sorted((one % (n + 1), two % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    p, s, m = MARKS
    if order % 100 < suffix_first:
        return n, "spm", f"{s}{suffix}{p}{prefix}{m}{middle}", first, last
    return n, "psm", f"{p}{prefix}{s}{suffix}{m}{middle}", first, last


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 7,
    rate: int = 100,
    suffix_first: int = 50,
) -> DataFrame:
    """Cut each text at two line ends and move the middle part last.

    ``rate`` percent of the documents are cut, and ``suffix_first`` percent of these start with the suffix; both are
    drawn from the id, so rows with equal ids are treated alike and reruns agree. Returns the id, ``n`` (lines),
    ``form`` ('psm': prefix, suffix, middle; 'spm'; 'plain': the text as it was), ``output``, ``prefix_chars`` and
    ``middle_chars`` (null if plain). Null texts count as empty. Empty texts, and texts that contain a mark, stay
    plain. A null id draws as an empty one. Repeated rows keep their rows; other columns are ignored.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in rows:
            n, form, output, first, last = cut_text(text or "", key, seed, rate, suffix_first)
            cut = form != "plain"
            yield key, n, form, output, first if cut else None, last - first if cut else None

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n long, form string, output string, prefix_chars long, middle_chars long"
    return map_rows(docs.select(F.col(id_col), F.col(text_col)), run, schema)


def restore_texts(outputs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The original text of every row of :func:`fill_in_middle`, from its output and form, as ``text``."""
    p, s, m = MARKS
    out = F.col("output")
    middle = F.substring_index(out, m, -1)
    parts = F.substring(out, F.lit(len(p) + 1), F.char_length(out) - F.char_length(middle) - len(p) - len(m))
    psm = F.concat(F.substring_index(parts, s, 1), middle, F.substring_index(parts, s, -1))
    spm = F.concat(F.substring_index(parts, p, -1), middle, F.substring_index(parts, p, 1))
    text = F.when(F.col("form") == "psm", psm).when(F.col("form") == "spm", spm).otherwise(out)
    return outputs.withColumn("text", text)
