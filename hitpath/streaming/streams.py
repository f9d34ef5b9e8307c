"""Structured Streaming versions of the session and order analyses.

Each ``*_stream`` function turns a streaming DataFrame of session rows or
backend attempts into the streaming DataFrame to write; ``start`` writes it
through a :class:`Changelog` with a checkpoint, so a stopped query restarts
from its last committed micro-batch. The ``read_*`` helpers turn the change
log into the current result table.

State grows with the number of distinct keys (visits, visitors, order ids)
and is kept for late rows of any age; on a cluster, configure the RocksDB
state store (``spark.sql.streaming.stateStore.providerClass``) so it lives
on local disk instead of the executor heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hitpath.functions import dimensions as dim
from hitpath.functions.funnel import change_flag, stage_of
from hitpath.functions.rows import row_fingerprint
from hitpath.functions.timeparts import utc_day_of_epoch_seconds
from hitpath.operators.hits import SESSION_KEY, hit_dimensions
from hitpath.operators.joins import left_join_nonnull_keys
from hitpath.operators.journey import funnel_hits
from hitpath.operators.sessions import hit_count
from hitpath.sources.tables import BACKEND_ORDERS_SCHEMA, SESSIONS_SCHEMA, table_path
from hitpath.streaming.batches import path_exists
from hitpath.streaming.changelog import Changelog

# --- sources ------------------------------------------------------------------


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files landing in ``folder`` (optionally only names matching ``file_glob``).

    A micro-batch takes at most ``max_files_per_trigger`` files, or files of ``max_bytes_per_trigger`` together.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)


def table_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema: T.StructType,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream table ``name`` of ``base_dir``, stored either as a folder of files or as one file."""
    path = table_path(base_dir, name)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    if path_exists(spark, path) and p.getFileSystem(conf).getFileStatus(p).isDirectory():
        return parquet_stream(spark, path, schema, max_bytes_per_trigger=max_bytes_per_trigger)
    return parquet_stream(
        spark, base_dir.rstrip("/"), schema, file_glob=f"{name}.parquet", max_bytes_per_trigger=max_bytes_per_trigger
    )


def session_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_stream(spark, base_dir, "app_sessions", SESSIONS_SCHEMA)


def backend_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_stream(spark, base_dir, "backend_orders", BACKEND_ORDERS_SCHEMA)


# --- running ------------------------------------------------------------------


def start(
    df: DataFrame,
    changelog: Changelog,
    checkpoint: str,
    output_mode: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write ``df`` micro-batch by micro-batch into ``changelog``.

    ``trigger`` defaults to ``availableNow`` (process what has arrived, then
    stop); pass e.g. ``{"processingTime": "1 minute"}`` for a running job.
    """
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(changelog.writer())
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# --- sessions per visitor -----------------------------------------------------

SESSIONS_PER_VISITOR_SCHEMA = T.StructType(
    [T.StructField("fullvisitorid", T.StringType()), T.StructField("total_session", T.LongType())]
)


def sessions_per_visitor_stream(sessions: DataFrame) -> DataFrame:
    """Running distinct visit ids per visitor; copies and late rows are de-duplicated in state."""
    return (
        sessions.select("fullvisitorid", "visitId")
        .dropDuplicates(["fullvisitorid", "visitId"])
        .groupBy("fullvisitorid")
        .agg(F.count("visitId").alias("total_session"))
    )


# --- daily sessions -------------------------------------------------------------

DAILY_SESSIONS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.LongType()),
    ]
)


def daily_sessions_stream(sessions: DataFrame) -> DataFrame:
    """Running visits, visitors and hits (over distinct rows) per UTC start day.

    Three de-duplications (visit, visitor, whole row by fingerprint) feed one
    grouped sum, so a late row updates exactly the day it belongs to.
    """
    rows = sessions.select(
        utc_day_of_epoch_seconds(F.col("visitStartTime")).alias("day"),
        *SESSION_KEY,
        row_fingerprint(sessions.columns).alias("_fp"),
        hit_count().alias("hits"),
    )
    visits = (
        rows.where(F.col("fullvisitorid").isNotNull() & F.col("visitId").isNotNull())
        .dropDuplicates(["day", "fullvisitorid", "visitId"])
        .select("day", F.lit("sessions").alias("metric"), F.lit(1).cast("bigint").alias("n"))
    )
    visitors = (
        rows.where(F.col("fullvisitorid").isNotNull())
        .dropDuplicates(["day", "fullvisitorid"])
        .select("day", F.lit("visitors").alias("metric"), F.lit(1).cast("bigint").alias("n"))
    )
    hits = rows.dropDuplicates(["day", *SESSION_KEY, "_fp"]).select(
        "day", F.lit("hits").alias("metric"), F.col("hits").alias("n")
    )
    return (
        visits.unionByName(visitors)
        .unionByName(hits)
        .groupBy("day", "metric")
        .agg(F.sum("n").cast("bigint").alias("value"))
    )


def read_daily_sessions(spark: SparkSession, log: Changelog) -> DataFrame:
    latest = log.read_latest(spark, ["day", "metric"])

    def pick(metric: str):
        return F.coalesce(F.max(F.when(F.col("metric") == metric, F.col("value"))), F.lit(0))

    return latest.groupBy("day").agg(
        pick("sessions").cast("bigint").alias("sessions"),
        pick("visitors").cast("bigint").alias("visitors"),
        pick("hits").cast("bigint").alias("hits"),
    )


# --- order status -----------------------------------------------------------------

ORDER_STATUS_SCHEMA = T.StructType(
    [
        T.StructField("frontendOrderId", T.StringType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("declined", T.BooleanType()),
        T.StructField("delivered", T.BooleanType()),
        T.StructField("last_created", T.TimestampType()),
    ]
)


def order_status_stream(backend: DataFrame) -> DataFrame:
    """Running status per app order id; identical copies are dropped by backend id in state."""
    attempts = (
        backend.where(F.col("frontendOrderId").isNotNull() & F.col("backendOrderId").isNotNull())
        .select("backendOrderId", "frontendOrderId", "declinereason_code", "geopointDropoff", "createdAt")
        .dropDuplicates(["backendOrderId"])
    )
    return attempts.groupBy("frontendOrderId").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_and(F.col("declinereason_code").isNotNull()).alias("declined"),
        F.bool_or(F.col("geopointDropoff").isNotNull()).alias("delivered"),
        F.max("createdAt").alias("last_created"),
    )


# --- overdue orders -------------------------------------------------------------------

CONFIRMED_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("fullvisitorid", T.StringType()),
        T.StructField("transactionid", T.StringType()),
        T.StructField("confirmed_at", T.TimestampType()),
    ]
)

RECEIVED_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("transactionid", T.StringType()),
        T.StructField("first_received", T.TimestampType()),
        T.StructField("last_received", T.TimestampType()),
    ]
)


def confirmed_order_stream(sessions: DataFrame) -> DataFrame:
    """Running earliest instant at which the app showed each visitor's order id."""
    hits = hit_dimensions(sessions).where(F.col("transactionid").isNotNull() & F.col("time").isNotNull())
    instant = F.timestamp_micros(F.col("visitStartTime") * 1_000_000 + F.col("time") * 1_000)
    return hits.groupBy("fullvisitorid", "transactionid").agg(F.min(instant).alias("confirmed_at"))


def received_order_stream(backend: DataFrame) -> DataFrame:
    """Running first and last receipt per app order id; orders without one share a row, which moves the clock too."""
    return backend.groupBy(F.col("frontendOrderId").alias("transactionid")).agg(
        F.min("createdAt").alias("first_received"), F.max("createdAt").alias("last_received")
    )


def read_overdue_orders(spark: SparkSession, confirmed: Changelog, received: Changelog, wait_s: int) -> DataFrame:
    """Orders that the backend hadn't received ``wait_s`` seconds after the app showed them.

    The clock stands at the latest receipt of any order. A late row on either side corrects the answer, and an
    order stands in it once however often its rows arrive.
    """
    receipts = received.read_latest(spark, ["transactionid"])
    clock = receipts.agg(F.max("last_received")).first()[0]
    known = receipts.where(F.col("transactionid").isNotNull()).select("transactionid", "first_received")
    orders = confirmed.read_latest(spark, ["fullvisitorid", "transactionid"])
    orders = orders.withColumn("due_at", F.timestamp_micros(F.unix_micros("confirmed_at") + wait_s * 1_000_000))
    in_time = F.coalesce(F.col("first_received") <= F.col("due_at"), F.lit(False))
    return (
        orders.join(known, "transactionid", "left")
        .where(~in_time & (F.col("due_at") < F.lit(clock)))
        .select("fullvisitorid", "transactionid", "confirmed_at", "due_at")
    )


# --- address change alerts ------------------------------------------------------

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("fullvisitorid", T.StringType()),
        T.StructField("visitId", T.LongType()),
        T.StructField("visitStartTime", T.LongType()),
        T.StructField("transactionid", T.StringType()),
    ]
)


def address_change_alert_stream(sessions: DataFrame) -> DataFrame:
    """One alert per distinct (session key, order id) of rows whose address changed."""
    dims = dim.session_dimensions()
    rows = sessions.select(
        *SESSION_KEY,
        dim.address_changed(dims).alias("changed"),
        dim.smallest_order_id(dims).alias("transactionid"),
    )
    return rows.where("changed").drop("changed").dropDuplicates([*SESSION_KEY, "transactionid"])


# --- location changes -------------------------------------------------------------

LOCATION_CHANGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("fullvisitorid", T.StringType()),
        T.StructField("visitId", T.LongType()),
        T.StructField("visitStartTime", T.LongType()),
        T.StructField("screen", T.StringType()),
        T.StructField("change_flag", T.StringType()),
        T.StructField("transactionid", T.StringType()),
    ]
)


def location_change_stream(sessions: DataFrame) -> DataFrame:
    """Location-change flags per visit, re-derived whenever more rows of the visit arrive.

    The journey rows of each visit seen so far are kept in state and put in order again with every arrival, so late
    rows renumber the steps and no stale pair survives. A visit without pairs gives one row with a NULL
    ``change_flag``, which replaces pairs that it had before.
    """
    row = F.struct(
        "time",
        stage_of(F.col("screen")).alias("screen"),
        F.col("locationLon").alias("lon"),
        F.col("locationLat").alias("lat"),
        F.col("transactionid").alias("txid"),
    )
    visits = funnel_hits(hit_dimensions(sessions)).groupBy(*SESSION_KEY).agg(F.collect_list(row).alias("rows"))
    visits = visits.withColumn("rows", F.array_sort("rows"))

    # Equal times share a step and leave a gap after it, so a row has a next step only if it is alone at its time.
    rows = F.col("rows")
    opens = lambda i: (i == 0) | ~F.get(rows, i)["time"].eqNullSafe(F.get(rows, i - 1)["time"])
    places = F.sequence(F.lit(0), F.size(rows) - 1)
    visits = visits.withColumn("firsts", F.filter(places, opens))
    firsts = F.col("firsts")
    end = lambda k: F.coalesce(F.get(firsts, k + 1), F.size(rows))
    following = lambda first, k: F.slice(rows, end(k) + 1, F.when(end(k) - first == 1, end(k + 1) - end(k)).otherwise(0))
    steps = F.transform(firsts, lambda first, k: F.struct(F.get(rows, first).alias("a"), following(first, k).alias("nexts")))
    visits = visits.select(*SESSION_KEY, F.filter(steps, lambda s: F.size(s["nexts"]) > 0).alias("steps"))

    pairs = visits.select(*SESSION_KEY, F.explode_outer("steps").alias("step"))
    pairs = pairs.select(*SESSION_KEY, F.col("step.a").alias("a"), F.explode_outer("step.nexts").alias("b"))
    flag = change_flag(F.col("a.lon"), F.col("a.lat"), F.col("b.lon"), F.col("b.lat"))
    return pairs.select(
        *SESSION_KEY, "a.screen", F.when(F.col("a").isNotNull(), flag).alias("change_flag"), F.col("a.txid").alias("transactionid")
    )


def read_location_changes(spark: SparkSession, log: Changelog) -> DataFrame:
    current = log.read_latest(spark, SESSION_KEY)
    return current.where(F.col("change_flag").isNotNull()).select(
        "fullvisitorid", "visitId", "screen", "visitStartTime", "change_flag", "transactionid"
    )


# --- visitor summary --------------------------------------------------------------

LATEST_VISIT_SCHEMA = T.StructType(
    [
        T.StructField("fullvisitorid", T.StringType()),
        T.StructField("visitStartTime", T.LongType()),
        T.StructField("visitId", T.LongType()),
        T.StructField("address_changed", T.BooleanType()),
        T.StructField("transactionid", T.StringType()),
        T.StructField("operatingSystem", T.StringType()),
    ]
)

BACKEND_STATUS_SCHEMA = T.StructType(
    [T.StructField("frontendOrderId", T.StringType()), T.StructField("not_declined", T.BooleanType())]
)


def latest_visit_stream(sessions: DataFrame) -> DataFrame:
    """Running latest visit per visitor (start time, then visit id) with its session details.

    A late, older visit loses the running maximum and changes nothing.
    """
    dims = dim.session_dimensions()
    details = F.struct(
        "visitStartTime",
        "visitId",
        dim.address_changed(dims).alias("address_changed"),
        dim.smallest_order_id(dims).alias("transactionid"),
        "operatingSystem",
    )
    return sessions.groupBy("fullvisitorid").agg(F.max(details).alias("s")).select("fullvisitorid", "s.*")


def backend_status_stream(backend: DataFrame) -> DataFrame:
    """Running per app order id: whether some attempt was not declined."""
    return (
        backend.where(F.col("frontendOrderId").isNotNull())
        .groupBy("frontendOrderId")
        .agg(F.bool_or(F.col("declinereason_code").isNull()).alias("not_declined"))
    )


def read_visitor_summary(spark: SparkSession, latest_log: Changelog, status_log: Changelog) -> DataFrame:
    """Current summary: each visitor's latest visit joined to the current order status."""
    latest = latest_log.read_latest(spark, ["fullvisitorid"])
    status = status_log.read_latest(spark, ["frontendOrderId"]).select(
        F.col("frontendOrderId").alias("_order_id"), "not_declined"
    )
    joined = left_join_nonnull_keys(latest, status, "transactionid", "_order_id")
    return joined.select(
        F.col("fullvisitorid").alias("full_visitor_id"),
        "address_changed",
        F.col("_order_id").isNotNull().alias("is_order_placed"),
        F.coalesce(F.col("_order_id").isNotNull() & F.col("not_declined"), F.lit(False)).alias(
            "is_order_delivered"
        ),
        F.col("operatingSystem").alias("application_type"),
    )
