"""SentencePiece encoding that projects every piece back to the bytes of the original text.

A model's compiled character map is read from its double-array trie. Normalisation replaces, at each
position, the longest prefix that the map knows and records which source bytes every normalised
character came from. The library encodes the normalised text with its own normaliser switched off,
and each piece takes the source span of its characters. Byte pieces, which spell a character that the
vocabulary lacks, all take that character's span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitpath.llm.common import file_system, map_rows

SPACE = "▁"
_WORD_STARTS = re.compile(f"(?<=[^{SPACE}])(?={SPACE})")
#: Characters that go to the library at a time, up to the next start of a word; its memory grows with them.
PART_CHARS = 1000


def read_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of the fields of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or number()
        yield key >> 3, data[at : at + size]
        at += size


class CharacterMap:
    """The rules of a compiled character map: source text -> normalised text."""

    def __init__(self, compiled: bytes):
        self.rules: dict[str, str] = {}
        if compiled:
            size = int.from_bytes(compiled[:4], "little")
            self._walk(np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64), compiled[4 + size :])
        self.longest: dict[str, int] = {}
        for source in self.rules:
            self.longest[source[0]] = max(len(source), self.longest.get(source[0], 0))

    def _walk(self, units: np.ndarray, texts: bytes) -> None:
        """Collect every key of the double-array trie; a unit holds label, leaf mark and child offset."""
        offset = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        labels = np.arange(1, 256)
        stack = [(int(offset(units[0])), b"")]
        while stack:
            node, key = stack.pop()
            children = node ^ labels
            known = children < len(units)
            for label in labels[known][(units[children[known]] & 0x800000FF) == labels[known]]:
                unit = int(units[node ^ int(label)])
                child, word = (node ^ int(label)) ^ int(offset(unit)), key + bytes([label])
                if unit >> 8 & 1:
                    start = int(units[child]) & 0x7FFFFFFF
                    self.rules[word.decode()] = texts[start : texts.index(b"\0", start)].decode()
                stack.append((child, word))

    def apply(self, text: str) -> tuple[list[str], list[int], list[int]]:
        """Normalised characters, and the first and last + 1 source character of each."""
        out, starts, ends, at = [], [], [], 0
        while at < len(text):
            for size in range(min(self.longest.get(text[at], 0), len(text) - at), 0, -1):
                if (to := self.rules.get(text[at : at + size])) is not None:
                    break
            else:
                size, to = 1, text[at]
            out += to
            starts += [at] * len(to)
            ends += [at + size] * len(to)
            at += size
        return out, starts, ends


class PieceEncoder:
    """Encodes and decodes texts with one model, keeping the source span of every piece."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        spec = dict(read_fields(dict(read_fields(model)).get(3, b"")))
        self.map = CharacterMap(spec.get(2, b""))
        self.prefix, self.squeeze = bool(spec.get(3, 1)), bool(spec.get(4, 1))
        # a second normaliser entry overrides the first: no map, no added or removed spaces
        self.plain = SentencePieceProcessor(model_proto=model + b"\x1a\x06\x12\x00\x18\x00\x20\x00")
        self.library = SentencePieceProcessor(model_proto=model)
        pieces = [self.plain.id_to_piece(i) for i in range(self.plain.get_piece_size())]
        spelled = [int(p[3:5], 16) if self.plain.is_byte(i) else None for i, p in enumerate(pieces)]
        #: characters of each piece; the first byte of a spelled character counts as the character
        self.lengths = np.array(
            [len(p) if b is None else int(b & 0xC0 != 0x80) for b, p in zip(spelled, pieces)], np.int64
        )
        #: pieces never cross the start of a word, so a text can be encoded in parts that begin with one
        self.by_word = any(b is not None for b in spelled) and not any(SPACE in p.lstrip(SPACE) for p in pieces)
        #: normalising only adds the first space, if at all
        self.verbatim = not self.map.rules and not self.squeeze

    def normalise(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """Normalised text, and the source characters (first, last + 1) of each of its characters."""
        if self.verbatim:
            out = text.replace(" ", SPACE)
            starts = np.arange(len(text))
            ends = starts + 1
        else:
            chars, first, last = self.map.apply(text)
            if self.squeeze:
                keep = [i for i, c in enumerate(chars) if c != " " or (i and chars[i - 1] != " ")]
                while keep and chars[keep[-1]] == " ":
                    keep.pop()
                chars, first, last = ([x[i] for i in keep] for x in (chars, first, last))
            out = "".join(chars).replace(" ", SPACE)
            starts, ends = np.array(first, np.int64), np.array(last, np.int64)
        if self.prefix and out:
            out, starts, ends = SPACE + out, np.insert(starts, 0, starts[0]), np.insert(ends, 0, starts[0])
        return out, starts, ends

    def _ids(self, normal: str) -> np.ndarray:
        parts, at = [], 0
        while len(normal) - at > PART_CHARS and (cut := _WORD_STARTS.search(normal, at + PART_CHARS)):
            parts.append(self.plain.encode(normal[at : cut.start()], return_type="numpy"))
            at = cut.start()
        parts.append(self.plain.encode(normal[at:], return_type="numpy"))
        return np.concatenate(parts)

    def _pieces(self, normal: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, the number of normalised characters that each adds, and which begin a character."""
        if not self.by_word:
            found = self.plain.encode(normal, out_type="immutable_proto").pieces
            lengths = np.array([len(p.surface) for p in found], np.int64)
            return np.array([p.id for p in found], np.int32), lengths, lengths > 0
        ids = self._ids(normal)
        lengths = self.lengths[ids]
        return ids, lengths, lengths > 0

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the first and last + 1 byte of the original text that each piece stands for."""
        text = text or ""
        if self.verbatim and self.by_word and text.isascii():
            # every character is one byte, and none is spelled by several pieces
            added = SPACE if self.prefix and text else ""
            ids = self._ids(added + text.replace(" ", SPACE))
            lengths = self.lengths[ids]
            stops = np.cumsum(lengths) - len(added)
            return ids, np.maximum(stops - lengths, 0), stops
        normal, first, last = self.normalise(text)
        ids, lengths, head = self._pieces(normal)
        if not len(ids):
            return ids, np.empty(0, np.int64), np.empty(0, np.int64)
        stops = np.cumsum(lengths)
        starts = np.where(head, stops - lengths, stops - 1)
        if text.isascii():
            at = np.arange(len(text) + 1)
        else:
            codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
            at = np.concatenate(([0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))))
        return ids, at[first[starts]], at[last[stops - 1]]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids)


@cache
def piece_encoder(model: bytes) -> PieceEncoder:
    """One encoder per process, so that later tasks need not load the model again."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every document, their source byte spans, and the text decoded from the ids.

    Returns the id, ``ids``, ``starts`` and ``ends`` (byte offsets, end exclusive), ``decoded`` and
    ``lossless``, whether that is the text again. Null texts count as empty and have no pieces. Repeated rows
    and null ids keep their rows; other columns are ignored.
    """
    store, inside = file_system(model_file)
    with store.open_input_stream(inside) as file:
        model = file.read()

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = piece_encoder(model)
        for key, text in rows:
            ids, starts, ends = encoder.encode(text)
            decoded = encoder.decode(ids)
            yield key, ids, starts, ends, decoded, decoded == (text or "")

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, ids array<int>, starts array<long>, ends array<long>, decoded string, lossless boolean"
    return map_rows(docs.select(F.col(id_col), F.col(text_col)), run, schema)
