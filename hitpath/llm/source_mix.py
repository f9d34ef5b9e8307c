"""Mixing sources to target weights by a low-discrepancy schedule, with Spark functions only.

The mix is a row of slots. Slot ``i`` gets the van der Corput point of ``i`` (its bits mirrored behind the binary point),
and the cumulated needs of the sources map that point to a source. Any stretch of the mix therefore holds each source
in its share, up to a few slots. Each source's documents are shuffled, laid end to end and cut into blocks of equally many
words; the source's k-th slot takes its k-th block, starting over when all blocks are used up.

A source may hold most of the rows. Running sums are therefore taken in two steps: within small groups (buckets of the
shuffle hash, stretches of slots), and over one row for each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitpath.llm.common import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Bits of a slot number that are mirrored, and the leading ones that name the cell of a point.
POINT_BITS, CELL_BITS = 48, 12
#: Slots that are ranked together.
STRETCH = 1 << 16


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float = 1.0, most_repeats: int = 3) -> DataFrame:
    """Add ``target``, the words to take from each source, to rows of ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn, over and over, and divide ``share`` of all
    words in proportion to them. No target exceeds ``most_repeats`` times its source; what is cut off is divided among
    the others by weight. The windows hold one row for each source.
    """
    everything = Window.partitionBy()
    number = F.row_number().over(everything.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), number % len(weights) + 1)
    rows = sizes.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * float(most_repeats))
    # Sources reach their limits in this order while the common level of words per weight rises. The level
    # that spends all words is the highest of those found by taking the first 0, 1, 2 ... sources at their limits.
    rising = everything.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").isNull(), "source")
    full = F.coalesce(F.sum("_limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) * share
    rows = rows.withColumn("_level", (wanted - full) / open_weight)
    level = F.max("_level").over(everything)
    return rows.withColumn("target", F.least("_limit", level * F.col("_weight"))).select("source", "source_size", "target")


def shuffled_documents(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """Saved rows (``row``, id, ``source``, ``size``) with ``start``, the words before them in their shuffled source."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col).cast("string"), text).alias("order"),
    )
    rows = saved(rows, "document-sizes")
    # about as many buckets as rows in a bucket, so that neither kind of window grows large
    bits = (rows.count().bit_length() + 1) // 2
    rows = rows.withColumn("bucket", F.shiftrightunsigned("order", 64 - bits) if bits else F.lit(0))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    buckets = buckets.select(
        F.col("source").alias("_source"),
        F.col("bucket").alias("_bucket"),
        F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"),
    )
    within = Window.partitionBy("source", "bucket").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket"))
    placed = placed.join(buckets, same).withColumn("start", F.col("start") + F.col("before"))
    return saved(placed.select("row", "id", "source", "size", "start"), "shuffled-documents")


def schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """The mix as rows (``slot``, ``source``, ``rank``), ``rank`` counting the slots of a source from 0.

    ``sources`` has ``source``, ``source_size`` and ``target``; sources without words or target get no slots.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    wanted = sources.where("source_size > 0 and target > 0").select(
        "source", (F.col("target") * blocks / F.col("source_size")).alias("need")
    )
    upto = Window.partitionBy().orderBy(F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, 0)
    everything = F.sum("need").over(Window.partitionBy())
    wanted = wanted.select("source", "need", F.sum("need").over(upto).alias("upto"), everything.alias("all"))
    # each source owns a part of [0, 1); the parts are cut into cells so that points find their source by equality
    low, high = (F.col("upto") - F.col("need")) / F.col("all"), F.col("upto") / F.col("all")
    cells = 1 << CELL_BITS
    last = F.least(F.floor(high * cells), F.lit(cells - 1))
    owned = wanted.select("source", low.alias("low"), high.alias("high"), "all", F.explode(F.sequence(F.floor(low * cells), last)).alias("cell"))
    owned = saved(owned, "source-shares")
    slots = owned.agg(F.ceil(F.max("all"))).first()[0] or 0

    mirrored = F.reverse(F.lpad(F.bin("id"), POINT_BITS, "0"))
    point = F.conv(mirrored, 2, 10).cast("double") / float(1 << POINT_BITS)
    points = owned.sparkSession.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * cells))
    mine = (F.col("point") >= F.col("low")) & ((F.col("point") < F.col("high")) | (F.col("high") >= 1))
    drawn = points.join(owned, "cell").where(mine).select("slot", "source", F.floor(F.col("slot") / STRETCH).alias("stretch"))

    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = drawn.groupBy("source", "stretch").agg(F.count("*").alias("n"))
    stretches = stretches.select(
        F.col("source").alias("_source"),
        F.col("stretch").alias("_stretch"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"),
    )
    within = F.row_number().over(Window.partitionBy("source", "stretch").orderBy("slot")) - 1
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("stretch") == F.col("_stretch"))
    return drawn.withColumn("n", within).join(stretches, same).select(
        "slot", "source", (F.col("before") + F.col("n")).alias("rank")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.0,
    most_repeats: int = 3,
    block_words: int = 50,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Mix all documents of several sources to target weights.

    Returns the documents and the mix. Documents are rows (``row``, id, ``source``, ``size`` in words,
    ``source_size``, ``target`` words of the source). The mix has one row for each part of a document in a slot: ``slot``,
    ``row``, ``first_word`` within the document, ``words`` and ``pass``, the number of earlier uses of that part.

    Null texts have no words, and null sources form a source of their own. Repeated rows and null ids keep their
    rows. No part is used more than ``most_repeats`` times. The same input gives the same mix again.
    """
    rows = shuffled_documents(docs, id_col, text_col, source_col, seed)
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = saved(source_targets(sizes, weights, share, most_repeats), "source-targets")
    named = sources.withColumnRenamed("source", "_source")
    of_source = F.col("source").eqNullSafe(F.col("_source"))

    count = F.ceil(F.col("source_size") / block_words)
    slots = schedule(sources, block_words).join(named, of_source).select(
        "slot", F.col("source").alias("_source"), (F.col("rank") % count).alias("_block"), F.floor(F.col("rank") / count).alias("pass")
    )
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    parts = rows.where("size > 0").select("*", F.explode(F.sequence(first, last)).alias("block"))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    parts = parts.select("row", "source", "block", (begin - F.col("start")).alias("first_word"), (end - begin).alias("words"))
    mix = slots.where(F.col("pass") < most_repeats).join(parts, of_source & (F.col("block") == F.col("_block")))
    documents = rows.join(named, of_source).select("row", F.col("id").alias(id_col), "source", "size", "source_size", "target")
    return documents, mix.select("slot", "row", "first_word", "words", "pass")
