"""Turns a table of raw documents into token sequences for training.

Low-quality documents go first, then passages that earlier documents hold, near duplicates and documents
with benchmark passages; what remains is encoded. Each stage's result is written to the shared folder and read
again, so a lost executor repeats one stage's tasks at most.

``run(spark, base_dir)`` reads ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet`` in ``base_dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.llm import decontamination, line_dedup, near_duplicates, piece_encoding, quality_classifier, queries
from hitpath.llm.common import saved_alone


def without(docs: DataFrame, find: Callable[[], DataFrame], job: str) -> DataFrame:
    """``docs`` less the ids that ``find`` returns, which are saved first so that Spark knows their size. Null ids stay."""
    ids = saved_alone(lambda: find().select("doc_id").distinct(), job)
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = queries.table(spark, base_dir, "labels")

    def rejected() -> DataFrame:
        scores = quality_classifier.score_quality(docs, labels, queries.fold("doc_id") != 0)
        return scores.where(F.col("score") < queries.GOOD_SCORE)

    return without(docs, rejected, "rejected")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Delete passages that earlier documents hold, and documents of which nothing is left."""
    found = line_dedup.deduplicate_lines(docs).where("removed_lines = 0 or trim(text) <> ''")
    return found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""

    def copies() -> DataFrame:
        return near_duplicates.find_components(docs, size=5, threshold="0.8").where("component_id <> doc_id")

    return without(docs, copies, "near-duplicates")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    benchmark = queries.table(spark, base_dir, "benchmark")

    def contaminated() -> DataFrame:
        return decontamination.find_contamination(docs, benchmark, slop=0).where("n_hit > 0")

    return without(docs, contaminated, "contaminated")


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Piece ids of every document with their source byte spans, and whether decoding them gives the text again."""
    pieces = piece_encoding.encode_pieces(docs, queries.tokenizer_path(queries.PIECE_MODEL))
    return pieces.select("doc_id", "ids", F.size("ids").alias("n_tokens"), "lossless", "starts", "ends")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("piece encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``. A stage's result is removed once the next one is saved."""

    def after(stages: int) -> DataFrame:
        if not stages:
            return queries.table(spark, base_dir, "documents")
        name, stage = STAGES[stages - 1]
        return saved_alone(lambda: stage(spark, after(stages - 1), base_dir), name.replace(" ", "-"))

    return after(len(STAGES))
