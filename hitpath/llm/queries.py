"""The text operators applied to a folder of tables: ``query(spark, base_dir) -> DataFrame``.

``base_dir`` holds ``documents.parquet``, ``labels.parquet``, ``benchmark.parquet`` and ``pages.parquet``.
Tokenizer files are looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.llm import (
    decontamination,
    fill_in_middle,
    license_scan,
    line_dedup,
    near_duplicates,
    personal_data,
    piece_encoding,
    quality_classifier,
    quality_rules,
    source_mix,
    token_alignment,
    token_files,
    web_archive,
)

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
#: Documents scoring at least this are predicted to be of good quality.
GOOD_SCORE = 0.3


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(id_col: str, folds: int = 5) -> Column:
    """A stable fold number of an id, from its text's checksum."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def joined(values: Column) -> Column:
    """Sorted, comma-joined text of an array."""
    return F.array_join(F.array_sort(values.cast("array<string>")), ",")


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles are at least 90 % alike."""
    return near_duplicates.find_components(table(spark, base_dir, "documents"), size=3, threshold="0.9")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and prediction of every document; the held-out fifth of the labels is never learned from."""
    labels = table(spark, base_dir, "labels")
    scores = quality_classifier.score_quality(table(spark, base_dir, "documents"), labels, fold("doc_id") != 0)
    return scores.select(
        "doc_id",
        F.coalesce(fold("doc_id") == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices per document, with their labels and the best containment as score."""
    found = license_scan.scan_licenses(table(spark, base_dir, "documents"))
    base = F.array_distinct("phrases.label")
    starts = F.col("phrases.first_word")
    noticed = F.filter("blocks", lambda b: b["decisive"])["label"]
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.array_union(base, noticed)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0)))
        .alias("score"),
        "blocks",
    )


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word windows of benchmark items, and which items those are."""
    found = decontamination.find_contamination(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(joined(F.col("items")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def piece_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece count and source byte spans of each document, with digests of its ids and of the text decoded from them."""
    pieces = piece_encoding.encode_pieces(table(spark, base_dir, "documents"), tokenizer_path(PIECE_MODEL))
    return pieces.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "starts",
        "ends",
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to web archives and read all records back."""
    index = web_archive.write_archives(table(spark, base_dir, "pages"))
    return web_archive.read_archives(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    stats = quality_rules.apply_quality_rules(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return stats.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("passed")).alias("kept"),
    )


def token_file_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to token files and read every document's ids back."""
    index = token_files.write_token_files(table(spark, base_dir, "documents"), tokenizer_path(BYTE_TOKENIZER))
    return token_files.read_token_documents(index)


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without the passages that earlier documents hold."""
    found = line_dedup.deduplicate_lines(table(spark, base_dir, "documents"))
    return found.select("doc_id", "text", "removed_lines", "removed_words")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, digest and places of the personal data in each document."""
    found = personal_data.find_personal_data(table(spark, base_dir, "documents"))
    base = F.filter("spans", lambda s: s["strict"])
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.withColumn("base", base).select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(line(F.col("base")), 256).alias("base_sha256"),
        line(F.col("spans")).alias("spans"),
    )


def middle_filling_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document cut at two line ends with its middle moved last, and digests of the result and of the text restored from it."""
    outputs = fill_in_middle.fill_in_middle(table(spark, base_dir, "documents"))
    return fill_in_middle.restore_texts(outputs).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("text", 256).alias("restored_sha256"),
    )


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, with the target of its source."""
    documents, mix = source_mix.mix_sources(table(spark, base_dir, "documents"))
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def aligned_tokenizers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common its links are in all documents."""
    files = tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_MODEL)
    documents, _ = token_alignment.align_tokenizers(table(spark, base_dir, "documents"), *files)
    return documents
