"""Connected components by repeated contraction, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitpath.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``root``) of every node in ``links`` (long columns ``a`` and ``b``); one root per component.

    In each round every node moves to the member of its neighbourhood with the smallest hash, in an order
    that changes from round to round, and the links move with their ends. Links within a node vanish, so the
    graph shrinks by a constant factor per round whatever its shape. Sums and minima combine before each
    shuffle, so a node with very many links is no burden.
    """
    links = saved(links.where("a <> b").select("a", "b").distinct(), "links")
    roots, turn = None, 0
    while turn == 0 or not links.isEmpty():
        ends = F.array(
            F.struct(F.col("a").alias("node"), F.col("b").alias("near")),
            F.struct(F.col("b").alias("node"), F.col("a").alias("near")),
            F.struct(F.col("a").alias("node"), F.col("a").alias("near")),
            F.struct(F.col("b").alias("node"), F.col("b").alias("near")),
        )
        order = F.xxhash64("near", F.lit(turn))
        moves = saved(links.select(F.inline(ends)).groupBy("node").agg(F.min_by("near", order).alias("to")), "moves")
        if roots is None:
            roots = moves.withColumnRenamed("to", "root")
        else:
            step = moves.select(F.col("node").alias("root"), "to")
            roots = roots.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        left = moves.select(F.col("node").alias("a"), F.col("to").alias("to_a"))
        right = moves.select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        moved = links.join(left, "a").join(right, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        links = saved(moved.where("a <> b").distinct(), "links")
        turn += 1
    return roots
