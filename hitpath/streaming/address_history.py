"""A history of each visitor's delivery location, kept current as session files arrive.

The history has one row per period, the time from a visitor's first hit at a point to their next hit elsewhere. A late
visit can split or move earlier periods, so the distinct located hits are kept as well. A merge adds the located hits of
its batch and derives the periods of that batch's visitors anew; other visitors' rows stay as they are. Readers take
each visitor's periods from the newest batch that has any. Merges survive a stop during a write, see
:mod:`hitpath.streaming.batches`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitpath.operators.hits import hit_dimensions
from hitpath.streaming.batches import BATCH, read_batches, write_batch

#: Longest stretch of one visitor's hits that is put in order at once.
STRETCH_MS = 3_600_000

POINTS_SCHEMA = T.StructType(
    [
        T.StructField("fullvisitorid", T.StringType()),
        T.StructField("at", T.LongType()),
        T.StructField("locationLon", T.DoubleType()),
        T.StructField("locationLat", T.DoubleType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("fullvisitorid", T.StringType()),
        T.StructField("period", T.LongType()),
        T.StructField("locationLon", T.DoubleType()),
        T.StructField("locationLat", T.DoubleType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
)


def located_moments(sessions: DataFrame) -> DataFrame:
    """Distinct (visitor, epoch milliseconds, point) of hits with a full point; hits without a time or visitor are left out."""
    at = F.col("visitStartTime") * 1000 + F.col("time")
    hits = hit_dimensions(sessions).select("fullvisitorid", at.alias("at"), "locationLon", "locationLat")
    return hits.dropna().distinct()


def stretch_starts(moments: DataFrame, stretch_ms: int = STRETCH_MS) -> DataFrame:
    """Moments that open a period within their ``stretch`` of ``stretch_ms``, numbered there, with the start after them.

    Moments at one instant are ordered by longitude, then latitude. Copies of a moment change nothing.
    """
    inside = Window.partitionBy("fullvisitorid", "stretch").orderBy("at", "locationLon", "locationLat")
    point = F.struct("locationLon", "locationLat")
    moments = moments.withColumn("stretch", F.floor(F.col("at") / stretch_ms)).withColumn("before", F.lag(point).over(inside))
    starts = moments.where(F.col("before").isNull() | (F.col("before") != point)).drop("before")
    return starts.withColumn("nth", F.row_number().over(inside)).withColumn("next_at", F.lead("at").over(inside))


def join_stretches(starts: DataFrame) -> DataFrame:
    """Periods of each visitor from the starts within stretches: a stretch may go on at the point where the last one ended.

    Only one row per stretch is ordered over a visitor's whole time, so a visitor with very many hits is spread over tasks.
    """
    key = ["fullvisitorid", "stretch"]
    across = Window.partitionBy("fullvisitorid").orderBy("stretch")
    backwards = Window.partitionBy("fullvisitorid").orderBy(F.desc("stretch"))
    before = Window.unboundedPreceding, -1

    of_first = lambda name: F.max(F.when(F.col("nth") == 1, F.col(name)))
    of_last = lambda name: F.max(F.when(F.col("next_at").isNull(), F.col(name)))
    stretches = starts.groupBy(*key).agg(
        F.count("*").alias("n"),
        of_first("at").alias("first_at"),
        of_first("next_at").alias("second_at"),
        *[of_first(name).alias(f"first_{name}") for name in ("locationLon", "locationLat")],
        *[of_last(name).alias(f"last_{name}") for name in ("locationLon", "locationLat")],
    )
    same = [F.lag(f"last_{name}").over(across) == F.col(f"first_{name}") for name in ("locationLon", "locationLat")]
    stretches = stretches.withColumn("goes_on", F.coalesce(same[0] & same[1], F.lit(False)).cast("int"))
    opens_at = F.when(F.col("goes_on") == 1, F.col("second_at")).otherwise(F.col("first_at"))
    stretches = stretches.withColumn("opens_at", opens_at).select(
        *key,
        "goes_on",
        F.coalesce(F.sum(F.col("n") - F.col("goes_on")).over(across.rowsBetween(*before)), F.lit(0)).alias("earlier"),
        F.last("opens_at", ignorenulls=True).over(backwards.rowsBetween(*before)).alias("later_at"),
    )
    return starts.join(stretches, key).where(F.col("nth") > F.col("goes_on")).select(
        "fullvisitorid",
        (F.col("earlier") + F.col("nth") - F.col("goes_on")).alias("period"),
        "locationLon",
        "locationLat",
        F.timestamp_millis("at").alias("valid_from"),
        F.timestamp_millis(F.coalesce("next_at", "later_at")).alias("valid_to"),
    )


def address_periods(moments: DataFrame, stretch_ms: int = STRETCH_MS) -> DataFrame:
    """Periods of each visitor, numbered in time order, from located moments."""
    return join_stretches(stretch_starts(moments, stretch_ms))


def merge_batch(spark: SparkSession, sessions: DataFrame, table_dir: str, batch_id: int) -> None:
    """Merge one batch of session rows into the history; repeating a batch changes nothing."""
    write_batch(located_moments(sessions), f"{table_dir}/moments", batch_id)
    stored = read_batches(spark, f"{table_dir}/moments", POINTS_SCHEMA)
    new = stored.where(F.col(BATCH) == batch_id).drop(BATCH)
    earlier = stored.where(F.col(BATCH) < batch_id).drop(BATCH)
    earlier = earlier.join(new.select("fullvisitorid").distinct(), "fullvisitorid", "left_semi")
    starts = stretch_starts(new.unionByName(earlier)).persist()
    write_batch(join_stretches(starts), f"{table_dir}/history", batch_id)
    starts.unpersist()


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current history: a row per visitor and period; ``valid_to`` is null for the point in force."""
    periods = read_batches(spark, f"{table_dir}/history", HISTORY_SCHEMA)
    newest = periods.groupBy("fullvisitorid").agg(F.max(BATCH).alias(BATCH))
    return periods.join(newest, ["fullvisitorid", BATCH], "left_semi").select(HISTORY_SCHEMA.names)


def location_at(history: DataFrame, moments: DataFrame, at: str = "at") -> DataFrame:
    """``moments`` (``fullvisitorid`` and a timestamp ``at``) with the point in force then, or nulls before the first."""
    periods = history.select(
        F.col("fullvisitorid").alias("_visitor"), "locationLon", "locationLat", "valid_from", "valid_to"
    )
    in_force = (F.col(at) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))
    joined = moments.join(periods, (F.col("fullvisitorid") == F.col("_visitor")) & in_force, "left")
    return joined.drop("_visitor", "valid_from", "valid_to")
