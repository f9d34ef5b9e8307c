"""A clean table of hits, stored by day, that session files are loaded into as they arrive.

A load reads the new file and, of the days it touches, the fingerprints of the rows loaded before. Rows that are
there already are skipped, so a file that arrives twice changes nothing, and late rows join the day they belong to.
Loads survive a stop during a write, see :mod:`hitpath.streaming.batches`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitpath.functions import dimensions as dim
from hitpath.functions.rows import row_fingerprint
from hitpath.functions.timeparts import utc_day_of_epoch_seconds
from hitpath.streaming.batches import BATCH, read_batches, write_batch

#: Fingerprint of the session row that a hit was loaded from.
ROW = "row"

VISIT_FIELDS = ["fullvisitorid", "visitId", "visitStartTime", "operatingSystem"]

HITS_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("fullvisitorid", T.StringType()),
        T.StructField("visitId", T.LongType()),
        T.StructField("visitStartTime", T.LongType()),
        T.StructField("operatingSystem", T.StringType()),
        T.StructField("hitNumber", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("screen", T.StringType()),
        T.StructField("locationLon", T.DoubleType()),
        T.StructField("locationLat", T.DoubleType()),
        T.StructField("transactionid", T.StringType()),
    ]
)
STORED_SCHEMA = T.StructType([*HITS_SCHEMA.fields, T.StructField(ROW, T.StringType())])


def clean_visits(sessions: DataFrame) -> DataFrame:
    """Each distinct session row once, with its day, fingerprint and typed ``hits``; rows without a hit are left out."""
    value = lambda hit, index: dim.first_dimension(hit["customDimensions"], index)
    # texts are looked up before they are parsed, as parsing uses its text several times
    found = lambda hit: F.struct(
        hit["hitNumber"].alias("hitNumber"),
        hit["time"].alias("time"),
        value(hit, dim.SCREEN).alias("screen"),
        F.trim(value(hit, dim.LONGITUDE)).alias("locationLon"),
        F.trim(value(hit, dim.LATITUDE)).alias("locationLat"),
        value(hit, dim.ORDER_ID).alias("transactionid"),
    )
    typed = lambda hit: F.struct(
        hit["hitNumber"].alias("hitNumber"),
        hit["time"].alias("time"),
        hit["screen"].alias("screen"),
        dim.parse_coordinate(hit["locationLon"]).alias("locationLon"),
        dim.parse_coordinate(hit["locationLat"]).alias("locationLat"),
        hit["transactionid"].alias("transactionid"),
    )
    hits = F.transform(F.transform(F.filter("hit", lambda hit: hit.isNotNull()), found), typed)
    rows = sessions.where(F.exists("hit", lambda hit: hit.isNotNull())).select(
        utc_day_of_epoch_seconds(F.col("visitStartTime")).alias("day"),
        *VISIT_FIELDS,
        row_fingerprint(sessions.columns).alias(ROW),
        hits.alias("hits"),
    )
    return rows.dropDuplicates([ROW])


def load_batch(spark: SparkSession, sessions: DataFrame, table_dir: str, batch_id: int) -> None:
    """Add the hits of session rows that no earlier batch has brought; repeating a batch changes nothing.

    The driver gets the list of days in the batch, with which the table's other days are passed over.
    """
    visits = clean_visits(sessions).persist()
    days = [r.day for r in visits.select(F.col("day").cast("string")).distinct().collect()]
    same_days = F.col("day").cast("string").isin([d for d in days if d is not None]) | F.col("day").isNull()
    loaded = read_batches(spark, table_dir, STORED_SCHEMA).where((F.col(BATCH) < batch_id) & same_days)
    new = visits.join(loaded.select(ROW).distinct(), ROW, "left_anti")
    hits = new.select("day", *VISIT_FIELDS, F.inline("hits"), ROW)
    write_batch(hits.hint("rebalance", "day"), table_dir, batch_id, partition_by=["day"])
    visits.unpersist()


def read_hits(spark: SparkSession, table_dir: str) -> DataFrame:
    """All hits loaded so far; a filter on ``day`` reads only the files of those days."""
    return read_batches(spark, table_dir, STORED_SCHEMA).select(HITS_SCHEMA.names)
