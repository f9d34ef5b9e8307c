"""Near-duplicate documents by an exact Jaccard join of word shingles over parity sketches.

A document is the set of its hashed shingles. Shingles are dealt to parts, and a part's word of the sketch is
the XOR of the shingles in it, so a shingle that only one of two documents has changes one word at most: the
number of differing words never exceeds the symmetric difference. Two sets within the similarity threshold
differ in at most D shingles, where D follows from their size band. With more than D parts some words must
agree, and of a document's words, put in one fixed order with empty parts last, the first D + 1 are enough to
find every partner. Sets that share a word form a bucket.

Buckets can be large, so their pairs are never written out. Every set is first compared with its buckets'
leaders, the sets with the most shared words, which ties a group of copies to its original. Only sets that
remain apart from their leader's component are then compared with the other members. Both comparisons stand behind
further parity sketches, a short one and for large sets one that grows with the set, whose Hamming distance must not
exceed the difference the threshold allows. Every candidate that remains is verified on the full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hitpath.llm.common import FILTER_BITS, bit_map_parts, map_rows, saved, saved_alone, space_words, with_mark
from hitpath.llm.components import connected_components

#: Upper size of a band over its lower size.
BAND = 1.5
SKETCH_WORDS = 16
#: The part of a key that is counted; keys that agree in it alone are looked at for nothing.
LOWER_BITS = (1 << 40) - 1
_MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles; a shorter text is one shingle, an empty one has none."""
    words = space_words(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = mixed(out * _MIX + hashes[i : len(words) - size + 1 + i])
    return np.unique(out)


def band_of(n: int) -> int:
    return int(math.log(n) / math.log(BAND) + 1e-9)


def allowed_difference(total: int, threshold: Fraction) -> int:
    """Largest symmetric difference of two sets with ``total`` members together that still link."""
    return int(total * (1 - threshold) / (1 + threshold))


def bucket_keys(tokens: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Keys of the buckets that hold every possible partner of the set."""
    own = band_of(len(tokens))
    out = []
    for band in range(own, band_of(math.ceil(len(tokens) / threshold)) + 1):
        differ = allowed_difference(2 * math.ceil(BAND ** (band + 1)), threshold)
        parts = differ + 1 + max(1, differ // 4)
        part = (tokens >> np.uint64(20)) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        numbers, first = np.unique(part[order], return_index=True)
        words = np.zeros(parts, np.uint64)
        words[numbers] = np.bitwise_xor.reduceat(tokens[order], first)
        place = np.arange(parts, dtype=np.uint64) + np.uint64(band << 40)
        keys = mixed(words ^ mixed(place * _MIX)) >> np.uint64(1)
        keys[words == 0] |= np.uint64(1 << 63)  # empty parts come last
        out.append(np.partition(keys, differ)[: differ + 1])
    return np.concatenate(out).view(np.int64)


def parity_sketch(tokens: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    """``words`` 64-bit words, a power of two, with each bit the parity of the tokens that fall on it."""
    odd = np.bincount((tokens & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def wide_sketch(tokens: np.ndarray) -> np.ndarray | None:
    """A sketch of at least two bits a token, or None for sets that the fixed sketch tells apart as well."""
    words = 1 << (len(tokens) // 32).bit_length()
    return parity_sketch(tokens, words) if words > SKETCH_WORDS else None


def set_digest(tokens: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def sketch_documents(docs: DataFrame, id_col: str, text_col: str, size: int, threshold: Fraction) -> DataFrame:
    """Per document: id, set size ``n`` and 64-bit set ``digest``; keys and sketch once per set and partition."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen = set()
        for key, text in rows:
            tokens = shingle_hashes(text, size)
            digest = set_digest(tokens) if len(tokens) else None
            if digest is None or digest in seen:
                yield key, len(tokens), digest, None, None, None
            else:
                seen.add(digest)
                yield key, len(tokens), digest, bucket_keys(tokens, threshold), parity_sketch(tokens), wide_sketch(tokens)

    schema = f"id {kind}, n long, digest long, keys array<long>, sketch array<long>, wide array<long>"
    return saved(map_rows(docs.select(id_col, text_col), run, schema, batch=500), "sketches")


def bit_map(values: DataFrame, column: str) -> np.ndarray:
    """A bit map of fixed size that marks the numbers in ``column``."""
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in bit_map_parts(values, column).toLocalIterator():
        out[(r.part - 1) * 4096 : r.part * 4096] = np.frombuffer(r.bits, np.uint8)
    return out


def shared_keys(table: DataFrame) -> DataFrame:
    """(``digest``, ``key``) of every key that several sets have.

    Most keys have one set. A bit map of the others, which passes few keys too many, keeps them from being moved again.
    To find the others, one copy of each set is enough, and only the lower bits of its keys are moved and counted.
    """
    sets, copy = table.where("keys is not null"), F.xxhash64("id", "digest")
    firsts = saved(bit_map_parts(sets.groupBy("digest").agg(F.min(copy).alias("copy")), "copy"), "first-copies")
    lower = lambda keys: keys.withColumn("lower", F.col("key").bitwiseAND(F.lit(LOWER_BITS)))
    keys = lower(with_mark(sets, copy, firsts).where("marked").select(F.explode("keys").alias("key")))
    shared = saved(keys.groupBy("lower").count().where("count > 1").select("lower"), "shared-keys")
    marked = table.sparkSession.sparkContext.broadcast(bit_map(shared, "lower"))

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        marks = marked.value
        for digest, own in rows:
            own = np.array(own, np.int64)
            bits = own % FILTER_BITS
            yield digest, own[(marks[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)]

    kept = map_rows(sets.select("digest", "keys"), run, "digest long, keys array<long>")
    kept = lower(kept.select("digest", F.explode("keys").alias("key")))
    return kept.join(shared, "lower").distinct().select("digest", "key")


def verified(pairs: DataFrame, docs: DataFrame, text_col: str, size: int, threshold: Fraction) -> DataFrame:
    """The pairs of digests (``a``, ``b``) whose full sets reach the threshold."""
    digests = pairs.select(F.explode(F.array("a", "b")).alias("digest"))
    marked = docs.sparkSession.sparkContext.broadcast(bit_map(digests, "digest"))

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen, marks = set(), marked.value
        for (text,) in rows:
            tokens = shingle_hashes(text, size)
            if len(tokens) and (digest := set_digest(tokens)) not in seen:
                bit = digest % FILTER_BITS
                if marks[bit >> 3] >> (bit & 7) & 1:
                    seen.add(digest)
                    yield digest, tokens.view(np.int64)

    sets = map_rows(docs.select(text_col), run, "digest long, tokens array<long>", batch=200).dropDuplicates(["digest"])
    one = sets.select(F.col("digest").alias("a"), F.col("tokens").alias("one"))
    two = sets.select(F.col("digest").alias("b"), F.col("tokens").alias("two"))
    both = pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two")
    shared = F.size(F.array_intersect("one", "two"))
    union = F.size("one") + F.size("two") - shared
    up, down = threshold.numerator, threshold.denominator
    return both.where(shared * down >= union * up).select("a", "b")


def plausible(pairs: DataFrame, sketches: DataFrame, threshold: Fraction) -> DataFrame:
    """The pairs of digests (``a``, ``b``) whose sketches don't rule out a link.

    Large sets have a wide sketch too, whose length grows with the set; the longer one of two is folded to the
    other's length.
    """
    fields = ["n", "sketch", "wide"]
    one = sketches.select(F.col("digest").alias("a"), *fields)
    two = sketches.select(F.col("digest").alias("b"), *(F.col(c).alias(f"{c}_b") for c in fields))
    both = pairs.join(one, "a").join(two, "b").where(within_difference(threshold))
    length = F.least(F.size("wide"), F.size("wide_b"))
    xor = lambda x, y: x.bitwiseXOR(y)
    fold = lambda x: F.when(F.size(x) > length, F.zip_with(F.slice(x, 1, length), F.slice(x, length + 1, length), xor)).otherwise(F.col(x))
    apart = F.aggregate(F.zip_with(fold("wide"), fold("wide_b"), xor), F.lit(0), lambda n, x: n + F.bit_count(x))
    up, down = threshold.numerator, threshold.denominator
    near = apart * (down + up) <= (F.col("n") + F.col("n_b")) * (down - up)
    alike = F.col("wide").isNull() | F.col("wide_b").isNull() | (F.greatest(F.size("wide"), F.size("wide_b")) > 2 * length) | near
    return both.where(alike).select("a", "b")


def within_difference(threshold: Fraction) -> Column:
    """True where two sketched sets can still reach the threshold."""
    up, down = threshold.numerator, threshold.denominator
    apart = sum(F.bit_count(F.get("sketch", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i)))) for i in range(SKETCH_WORDS))
    return (
        (F.least("n", "n_b") * down >= F.greatest("n", "n_b") * up)
        & (apart * (down + up) <= (F.col("n") + F.col("n_b")) * (down - up))
    )


def find_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, threshold: str | float = "0.8"
) -> DataFrame:
    """The group of near duplicates of every document: id, ``n_shingles`` and ``component_id``.

    Documents link when the Jaccard similarity of their sets of ``size``-word shingles is at least
    ``threshold``; ``component_id`` is the smallest id that links reach. A text with fewer words is one shingle;
    null, empty and blank texts have none and link with nothing. Rows with a null id can link others and get the
    component's smallest id, or null. Repeated rows each keep their row; other columns are ignored.
    """
    threshold = Fraction(str(threshold))
    table = sketch_documents(docs, id_col, text_col, size, threshold)
    buckets = saved_alone(lambda: shared_keys(table), "buckets")

    weight = buckets.groupBy("digest").agg(F.count("*").alias("weight"))
    leaders = saved(
        buckets.join(weight, "digest").groupBy("key").agg(F.max_by("digest", F.struct("weight", "digest")).alias("leader")),
        "leaders",
    )
    pairs = buckets.join(leaders, "key").where("digest <> leader")
    pairs = pairs.select(F.col("digest").alias("a"), F.col("leader").alias("b")).distinct()
    sketches = table.where("keys is not null").select("digest", "n", "sketch", "wide").dropDuplicates(["digest"])
    pairs = saved(plausible(pairs, sketches, threshold), "leader-pairs")
    links = saved(verified(pairs, docs, text_col, size, threshold), "leader-links")
    roots = saved_alone(lambda: connected_components(links), "leader-roots")

    # members that are still apart from their leader's component, against all other members
    root = F.coalesce("root", "digest")
    placed = buckets.join(roots.withColumnRenamed("node", "digest"), "digest", "left").withColumn("root", root)
    heads = leaders.join(roots.withColumnRenamed("node", "leader"), "leader", "left").select(
        "key", "leader", F.coalesce("root", "leader").alias("head")
    )
    placed = placed.join(heads, "key").where("digest <> leader").withColumn("apart", F.col("root") != F.col("head"))
    placed = saved(placed.select("key", "digest", "root", "apart"), "placed")
    open_keys = placed.where("apart").select("key").distinct()
    open_rows = placed.join(open_keys, "key", "left_semi")
    short = table.where("keys is not null").select("digest", "n", "sketch")
    short = short.join(open_rows.select("digest").distinct(), "digest", "left_semi").dropDuplicates(["digest"])
    open_rows = saved(open_rows.join(short, "digest"), "open-buckets")
    others = open_rows.select("key", *(F.col(c).alias(f"{c}_b") for c in ("digest", "root", "apart", "n", "sketch")))
    rest = (
        open_rows.where("apart")
        .join(others, "key")
        .where((F.col("root") != F.col("root_b")) & (~F.col("apart_b") | (F.col("digest") < F.col("digest_b"))))
        .where(within_difference(threshold))
    )
    rest = rest.select(F.col("digest").alias("a"), F.col("digest_b").alias("b")).distinct()
    rest = saved(plausible(rest, sketches, threshold), "other-pairs")
    more = verified(rest, docs, text_col, size, threshold)
    roots = saved_alone(lambda: connected_components(links.unionAll(more)), "all-roots")

    members = table.select("id", "n", "digest").join(roots.withColumnRenamed("node", "digest"), "digest", "left")
    members = members.withColumn("root", root)
    smallest = members.where("root is not null").groupBy("root").agg(F.min("id").alias("smallest"))
    return members.join(smallest, "root", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("smallest")).alias("component_id"),
    )
