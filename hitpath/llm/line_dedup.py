"""Removes passages that earlier documents already hold, by aligning documents line by line.

Every line, and every shortest run of neighbouring lines with ``min_words`` words, points to its earliest holder
only, so a line in millions of documents finds as few partners as a rare one. A document is aligned with each
holder by a patience diff: lines that occur in both anchor the alignment, the longest ordered run of anchors
aligns the documents, and neighbouring anchors form common blocks. Anchors out of order form moved blocks.
Blocks of at least ``min_words`` words are deleted from the later document, and so are runs that both hold.

The shortest runs from each line on and up to each line cover every longer passage, so a passage of short lines
is found in whichever earlier document holds it, also where its single lines are older or repeat.
"""

from __future__ import annotations

import hashlib
from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitpath.llm.common import bit_map_parts, map_rows, saved, saved_alone, with_mark


def line_hash(line: str) -> int | None:
    """A 64-bit hash of the line without outer white space; blank lines have none."""
    return int.from_bytes(hashlib.blake2b(line.encode(), digest_size=8).digest(), "little", signed=True) if (line := line.strip()) else None


def numbered(lines: list) -> dict[tuple, int]:
    """(line, how often it occurred before) -> place, which makes repeated lines distinct. Blank lines are left out."""
    seen: dict = defaultdict(int)
    out = {}
    for place, line in enumerate(line for line in lines if line is not None):
        out[line, seen[line]] = place
        seen[line] += 1
    return out


def longest_rise(values: list[int]) -> list[int]:
    """Indexes of a longest increasing run, by patience sorting."""
    tops: list[int] = []
    at: list[int] = []
    before: list[int] = []
    for i, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(at[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(value)
            at.append(i)
        else:
            tops[pile], at[pile] = value, i
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def common_blocks(new: list, old: list) -> list[list[int]]:
    """Blocks of lines, as places in ``new``, that also stand in a row in ``old``; places skip blank lines."""
    places = numbered(old)
    anchors = [(at, places[key]) for key, at in numbered(new).items() if key in places]
    aligned = set(longest_rise([b for _, b in anchors]))
    blocks: list[list[int]] = []
    for group in (sorted(aligned), [i for i in range(len(anchors)) if i not in aligned]):
        last = None
        for a, b in (anchors[i] for i in group):
            if last == (a - 1, b - 1):
                blocks[-1].append(a)
            else:
                blocks.append([a])
            last = (a, b)
    return blocks


def line_runs(lines: list, sizes: list[int], min_words: int) -> Iterator[tuple[int, list[int]]]:
    """Hash and line numbers of the shortest runs of two or more lines with ``min_words`` words; they skip blank lines."""
    solid = [i for i, line in enumerate(lines) if line is not None]
    words = [0, *accumulate(sizes[i] for i in solid)]
    runs = {(a, bisect_left(words, words[a] + min_words)) for a in range(len(solid))}
    runs |= {(bisect_right(words, words[b] - min_words) - 1, b) for b in range(1, len(words))}
    for a, b in sorted(runs):
        if a >= 0 and b < len(words) and b - a > 1:
            run = array("q", [lines[i] for i in solid[a:b]]).tobytes()
            yield int.from_bytes(hashlib.blake2b(run, digest_size=8).digest(), "little", signed=True), solid[a:b]


def repeated_lines(new: list, sizes: list[int], old: list, old_runs: list[int], min_words: int) -> list[int]:
    """Numbers of the lines of ``new`` to delete: long enough common blocks and runs, and later repeats of their lines.

    A long line's second copy within ``new`` takes its short neighbours along only if ``old`` has a second copy too.
    """
    solid = [i for i, line in enumerate(new) if line is not None]
    found: set = set()
    if shared := set(old_runs):
        first: dict = {}
        copies = {i for i in solid if first.setdefault(new[i], i) != i and sizes[i] >= min_words}
        for run, places in line_runs(new, sizes, min_words):
            if run in shared and copies.isdisjoint(places):
                found.update(places)
    for block in common_blocks(new, old):
        if sum(sizes[solid[a]] for a in block) >= min_words:
            found.update(solid[a] for a in block)
    long = {new[i] for i in found if sizes[i] >= min_words}
    return sorted(found | {i for i in solid if new[i] in long})


def lines_to_delete(docs: DataFrame, id_col: str, text_col: str, mark: Column, min_words: int) -> DataFrame:
    """Per text with repeated lines: ``id``, ``text_id`` (its ``mark``), a flag for each line, and two counts."""
    kind = docs.schema[id_col].dataType.simpleString()

    def split(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text_id, text in rows:
            lines = text.split("\n")
            hashes, sizes = [line_hash(line) for line in lines], [len(line.split()) for line in lines]
            yield key, text_id, hashes, sizes, [run for run, _ in line_runs(hashes, sizes, min_words)]

    known = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    schema = f"id {kind}, text_id long, lines array<long>, sizes array<int>, runs array<long>"
    table = saved(map_rows(known.select(id_col, mark, text_col), split, schema, batch=500), "lines")

    lines = table.select("id", F.explode(F.array_union("lines", "runs")).alias("line")).where("line is not null")
    holders = lines.groupBy("line").agg(F.min("id").alias("holder"), F.max("id").alias("last"))
    holders = holders.where("holder < last").select("line", "holder")
    pairs = saved(lines.join(holders, "line").where("holder < id").select("id", "holder").distinct(), "line-pairs")

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text_id, new, sizes, *old in rows:
            if gone := repeated_lines(new, sizes, *old, min_words):
                yield key, text_id, len(new), gone, [sizes[i] for i in gone]

    old = table.select(F.col("id").alias("holder"), F.col("lines").alias("old"), F.col("runs").alias("old_runs")).distinct()
    both = pairs.join(table.distinct(), "id").join(old, "holder")
    both = both.select("id", "text_id", "lines", "sizes", "old", "old_runs")
    gone = map_rows(both, compare, f"id {kind}, text_id long, n int, gone array<int>, words array<int>")
    gone = gone.groupBy("id", "text_id", "n").agg(F.flatten(F.collect_list(F.arrays_zip("gone", "words"))).alias("gone"))

    def flags(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text_id, n, found in rows:
            words = {x["gone"]: x["words"] for x in found}
            yield key, text_id, [i not in words for i in range(n)], len(words), sum(words.values())

    schema = f"id {kind}, text_id long, kept array<boolean>, removed_lines int, removed_words int"
    return map_rows(gone, flags, schema)


def deduplicate_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 10
) -> DataFrame:
    """``docs`` with repeated passages deleted, and ``removed_lines`` and ``removed_words`` counts.

    A passage stays in the document with the smallest id that holds it. Rows that share an id count as one
    document and don't lose lines to one another. Null texts stay null, and rows with a null id keep their text.
    All columns are kept; ones named like the two counts are replaced.
    """
    mark = F.xxhash64(F.col(text_col))
    gone = saved_alone(lambda: lines_to_delete(docs, id_col, text_col, mark, min_words), "repeated-lines")

    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), mark.alias("text_id"))
    text = F.col(f"row.`{text_col}`")
    # pairs each line with its flag, so that the text is split once
    lines = F.zip_with(F.split(text, "\n"), "kept", lambda line, kept: F.when(kept, line))
    cleaned = F.when(F.col("kept").isNull(), text).otherwise(F.array_join(lines, "\n"))
    counts = ["removed_lines", "removed_words"]
    # only texts that may lose lines are moved to their flags
    number = F.xxhash64("id", "text_id")
    rows = with_mark(rows, number, saved(bit_map_parts(gone, number), "changed-texts"))
    moved = rows.where("marked").join(gone, ["id", "text_id"], "left")
    rows = rows.where("not marked").unionByName(moved, allowMissingColumns=True)
    return rows.select(
        *(cleaned.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in counts),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
    )
