"""Distinct visitors over any range of days, from one small stored sketch per day.

Each batch of sessions adds a sketch of its visitors to every day it touches. Sketches of a day, and of the days of
a range, merge into one without counting a visitor twice, so late files cost as much as the files and no answer reads the
sessions again. A repeated batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitpath.functions.timeparts import utc_day_of_epoch_seconds
from hitpath.streaming.batches import read_batches, write_batch

#: Two to this power is the number of registers; 16 keeps the standard error near 0.4 % in some 64 kB a day.
REGISTER_BITS = 16

DAY_SKETCH_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("sketch", T.BinaryType())])


def visitor_sketches(sessions: DataFrame) -> DataFrame:
    """One sketch of the visitors of each UTC day."""
    day = utc_day_of_epoch_seconds(F.col("visitStartTime")).alias("day")
    return sessions.groupBy(day).agg(F.hll_sketch_agg("fullvisitorid", REGISTER_BITS).alias("sketch"))


def sketch_stream(sessions_stream: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None):
    """Add every micro-batch of a session stream to the stored sketches."""

    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch(visitor_sketches(batch), folder, batch_id)

    writer = sessions_stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def visitors_over_ranges(spark: SparkSession, folder: str, range_days: Sequence[int]) -> DataFrame:
    """Per stored day and range length, the estimated distinct visitors of the range that ends on that day."""
    merged = F.hll_union_agg("sketch").alias("sketch")
    days = read_batches(spark, folder, DAY_SKETCH_SCHEMA).groupBy("day").agg(merged)
    lengths = F.explode(F.array(*[F.lit(n).cast("bigint") for n in range_days]))
    spread = days.withColumn("range_days", lengths).withColumn("ahead", F.explode(F.sequence(F.lit(0), F.col("range_days") - 1)))
    spread = spread.select(F.date_add("day", F.col("ahead").cast("int")).alias("last_day"), "range_days", "sketch")
    ends = days.select(F.col("day").alias("last_day"))
    ranges = spread.join(ends, "last_day", "left_semi").groupBy("last_day", "range_days").agg(merged)
    return ranges.select("last_day", "range_days", F.hll_sketch_estimate("sketch").cast("double").alias("visitors"))
