"""Merges of newly arrived sessions into a per-visitor summary table.

A merge appends the latest visit of each visitor in its batch, so it costs as much as the batch, not the table. Readers take each
visitor's latest visit over all batches, which makes the order of arrival irrelevant. Every ``COMPACT_EVERY`` batches the
merged table is written too, and readers start from there. Batches survive a stop during a write, see
:mod:`hitpath.streaming.batches`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitpath.operators.joins import left_join_nonnull_keys
from hitpath.operators.sessions import with_hit_fields
from hitpath.plans.orders import backend_order_status
from hitpath.plans.visitors import latest_session_details
from hitpath.streaming.batches import BATCH, complete_batches, read_batches, write_batch

#: Batches between two copies of the merged table.
COMPACT_EVERY = 50

LATEST_VISIT_FIELDS = T.StructType(
    [
        T.StructField("fullvisitorid", T.StringType()),
        T.StructField("visitStartTime", T.LongType()),
        T.StructField("visitId", T.LongType()),
        T.StructField("address_changed", T.BooleanType()),
        T.StructField("transactionid", T.StringType()),
        T.StructField("operatingSystem", T.StringType()),
    ]
)


def latest_visits(visits: DataFrame) -> DataFrame:
    """Per visitor the visit with the larger (visitStartTime, visitId)."""
    cols = [f.name for f in LATEST_VISIT_FIELDS.fields]
    return visits.groupBy("fullvisitorid").agg(F.max(F.struct(*cols[1:])).alias("s")).select("fullvisitorid", "s.*")


def snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest visit per visitor over all merged batches."""
    start = max(complete_batches(spark, f"{table_dir}/merged"), default=-1)
    merged = read_batches(spark, f"{table_dir}/merged", LATEST_VISIT_FIELDS, after=start - 1)
    later = read_batches(spark, f"{table_dir}/changes", LATEST_VISIT_FIELDS, after=start)
    return latest_visits(merged.unionByName(later).drop(BATCH))


def merge_batch(
    spark: SparkSession, batch_sessions: DataFrame, table_dir: str, batch_id: int, compact_every: int = COMPACT_EVERY
) -> None:
    """Fold one batch of session rows into the summary table; repeating a batch changes nothing."""
    cols = [f.name for f in LATEST_VISIT_FIELDS.fields]
    write_batch(latest_session_details(batch_sessions).select(*cols), f"{table_dir}/changes", batch_id)
    if batch_id % compact_every == compact_every - 1:
        write_batch(snapshot(spark, table_dir), f"{table_dir}/merged", batch_id)


def summaries(spark: SparkSession, table_dir: str, backend_orders: DataFrame) -> DataFrame:
    """The current summary per visitor; order flags use ``backend_orders`` as it is now."""
    latest = snapshot(spark, table_dir)
    joined = left_join_nonnull_keys(latest, backend_order_status(backend_orders), "transactionid", "_order_id")
    return joined.select(
        F.col("fullvisitorid").alias("full_visitor_id"),
        "address_changed",
        F.coalesce(F.col("_placed"), F.lit(False)).alias("is_order_placed"),
        F.coalesce(F.col("_placed") & F.col("_not_declined"), F.lit(False)).alias("is_order_delivered"),
        F.col("operatingSystem").alias("application_type"),
    )


def merge_stream(sessions_stream: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None):
    """Merge every micro-batch of a session stream into the summary table (exactly once per batch)."""
    spark = sessions_stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, table_dir, batch_id)

    writer = with_hit_fields(sessions_stream, ["customDimensions"]).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
