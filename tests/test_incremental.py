"""Streams, merges, ingestion and request validation: final tables equal the batch answers.

Restart tests land the session table as several files, run a stream over
the first files, stop, land the rest (including rows that arrive late) and
restart from the same checkpoint.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hitpath import jobs
from hitpath.plans import orders_sql, visitors_sql, visits_sql, locations_sql
from hitpath.sources import ingest
from hitpath.sources.tables import BACKEND_ORDERS_SCHEMA, SESSIONS_SCHEMA, Tables, table_path
from hitpath.streaming import address_history, hits_table, merge, streams
from hitpath.streaming.changelog import Changelog

from conftest import assert_same_rows, data_dir, duck_for, duck_rows, spark_rows

FINAL_EQUALS_BATCH = {
    "stream_sessions_per_visitor": (jobs.stream_sessions_per_visitor, visits_sql.SESSIONS_PER_VISITOR),
    "stream_daily_sessions": (jobs.stream_daily_sessions, visits_sql.DAILY_SESSIONS),
    "stream_order_status": (jobs.stream_order_status, orders_sql.STREAM_ORDER_STATUS),
    "stream_address_change_alerts": (jobs.stream_address_change_alerts, visitors_sql.ADDRESS_CHANGE_ALERTS),
    "stream_location_changes": (jobs.stream_location_changes, locations_sql.LOCATION_CHANGES),
    "stream_visitor_summary": (jobs.stream_visitor_summary, visitors_sql.VISITOR_SUMMARY),
    "upsert_visitor_summaries": (jobs.upsert_visitor_summaries, visitors_sql.VISITOR_SUMMARY),
    "validate_lookup_requests": (jobs.validate_lookup_requests, visitors_sql.VALIDATE_LOOKUP_REQUESTS),
    "ingest_sessions": (jobs.ingest_sessions, visits_sql.INGESTED_HITS),
    "visitor_address_history": (jobs.visitor_address_history, locations_sql.VISITOR_ADDRESS_HISTORY),
    "ingest_backend_orders": (jobs.ingest_backend_orders, orders_sql.INGESTED_BACKEND_ORDERS),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(FINAL_EQUALS_BATCH))
def test_final_table_equals_batch(spark, name, dataset):
    job, sql = FINAL_EQUALS_BATCH[name]
    folder = data_dir(dataset)
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(duck_for(folder), sql))


def land_in_files(source: str, folder: str, parts: int) -> list[str]:
    """Write the rows of ``source`` in stored order as ``parts`` files named in arrival order."""
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_sessions_per_visitor_restarts_and_counts_late_copies_once(spark):
    source = table_path(data_dir("odd"), "app_sessions")
    staging = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="work-", dir="/tmp")
    files = land_in_files(source, staging, 6)
    # Land the last file first: its rows arrive before older ones.
    order = [files[-1], *files[:-1]]
    log = Changelog(f"{work}/log", streams.SESSIONS_PER_VISITOR_SCHEMA)

    def run() -> None:
        stream = streams.parquet_stream(spark, landing, SESSIONS_SCHEMA, max_files_per_trigger=1)
        streams.start(streams.sessions_per_visitor_stream(stream), log, f"{work}/checkpoint", "update").awaitTermination()

    for f in order[:3]:
        shutil.copyfile(f, os.path.join(landing, os.path.basename(f)))
    run()
    for f in order[3:]:
        shutil.copyfile(f, os.path.join(landing, os.path.basename(f)))
    run()
    # Replaying the whole table again as a late copy changes nothing.
    shutil.copyfile(order[0], os.path.join(landing, "late-copy.parquet"))
    run()
    want = duck_rows(duck_for(data_dir("odd")), visits_sql.SESSIONS_PER_VISITOR)
    assert_same_rows(spark_rows(log.read_latest(spark, ["fullvisitorid"])), want)


def test_location_changes_stream_replaces_pairs_when_late_rows_arrive(spark):
    source = table_path(data_dir("sf0.001"), "app_sessions")
    staging = tempfile.mkdtemp(prefix="stage-", dir="/tmp")
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    work = tempfile.mkdtemp(prefix="work-", dir="/tmp")
    files = land_in_files(source, staging, 4)
    log = Changelog(f"{work}/log", streams.LOCATION_CHANGE_LOG_SCHEMA)

    def run() -> None:
        stream = streams.parquet_stream(spark, landing, SESSIONS_SCHEMA, max_files_per_trigger=1)
        streams.start(streams.location_change_stream(stream), log, f"{work}/checkpoint", "update").awaitTermination()

    for f in reversed(files[:2]):
        shutil.copyfile(f, os.path.join(landing, os.path.basename(f)))
    run()
    for f in files[2:]:
        shutil.copyfile(f, os.path.join(landing, os.path.basename(f)))
    run()
    want = duck_rows(duck_for(data_dir("sf0.001")), locations_sql.LOCATION_CHANGES)
    assert_same_rows(spark_rows(streams.read_location_changes(spark, log)), want)


def test_location_changes_stream_pairs_tied_times_without_python_workers(spark):
    landing, work = (tempfile.mkdtemp(prefix="ties-", dir="/tmp") for _ in range(2))
    hit = "named_struct('time', {}L, 'customDimensions', array({}))"
    entry = "named_struct('index', {}L, 'value', '{}')"
    at = lambda time, lon: hit.format(time, ", ".join(entry.format(*e) for e in ((11, "home"), (18, lon), (19, 52))))
    # Made up for the test: times 0, 10, 10, 20, 30 are steps 1, 2, 2, 4, 5; one visit has a single step.
    visits = {1: [at(10, 5), at(0, 5), at(10, 6), at(30, 7), at(20, 7)], 2: [at(0, 5)]}
    for visit, hits in visits.items():
        row = spark.range(1).selectExpr("'a' fullvisitorid", f"{visit}L visitId", "9L visitStartTime", f"array({', '.join(hits)}) hit")
        row.write.mode("append").parquet(f"{landing}/sessions")
    stream = streams.location_change_stream(streams.parquet_stream(spark, f"{landing}/sessions", row.schema))
    assert "Pandas" not in stream._jdf.queryExecution().logical().toString()
    log = Changelog(f"{work}/log", streams.LOCATION_CHANGE_LOG_SCHEMA)
    streams.start(stream, log, f"{work}/checkpoint", "update").awaitTermination()
    found = streams.read_location_changes(spark, log).select("visitId", "change_flag").collect()
    assert sorted(map(tuple, found)) == [(1, "Changed"), (1, "Unchanged"), (1, "Unchanged")]


def test_merges_keep_later_visits_and_are_idempotent(spark):
    folder = data_dir("odd")
    sessions = Tables(spark, folder).sessions
    backend = Tables(spark, folder).backend_orders
    table_dir = tempfile.mkdtemp(prefix="summary-", dir="/tmp") + "/table"
    # Batches split by start time, merged newest first, so older visits arrive late.
    cut = sessions.approxQuantile("visitStartTime", [0.5], 0.0)[0]
    newer = sessions.where(F.col("visitStartTime") > cut)
    older = sessions.where(F.col("visitStartTime") <= cut)
    merge.merge_batch(spark, newer, table_dir, 0)
    merge.merge_batch(spark, older, table_dir, 1)
    # Re-running batch 1 (as after a crash before its commit was recorded) adds nothing.
    merge.merge_batch(spark, older, table_dir, 1)
    want = duck_rows(duck_for(folder), visitors_sql.VISITOR_SUMMARY)
    assert_same_rows(spark_rows(merge.summaries(spark, table_dir, backend)), want)


def test_ingest_quarantines_rows_without_id_and_reruns_identically(spark):
    out = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    raw_dir = tempfile.mkdtemp(prefix="raw-", dir="/tmp")
    base = spark.read.schema(BACKEND_ORDERS_SCHEMA).parquet(table_path(data_dir("sf0.001"), "backend_orders"))
    # A copy of every row and one row without an id, made up for the test.
    no_id = base.limit(1).withColumn("backendOrderId", F.lit(None).cast("bigint"))
    base.unionByName(base).unionByName(no_id).write.parquet(f"{raw_dir}/orders")
    first = ingest.ingest_backend_orders(spark, f"{raw_dir}/orders", out)
    second = ingest.ingest_backend_orders(spark, f"{raw_dir}/orders", out)
    a = spark_rows(ingest.read_ingested_orders(spark, first))
    b = spark_rows(ingest.read_ingested_orders(spark, second))
    assert a == b
    assert len(a) == base.select("backendOrderId").distinct().count()
    assert spark.read.parquet(f"{first}/quarantine").count() == 1


@pytest.mark.parametrize("name", ["ingest_sessions", "visitor_address_history"])
def test_late_and_repeated_session_files_change_nothing_twice(spark, name):
    job, sql = FINAL_EQUALS_BATCH[name]
    folder = data_dir("odd")
    staging, landing, work = (tempfile.mkdtemp(prefix="sessions-", dir="/tmp") for _ in range(3))
    files = land_in_files(table_path(folder, "app_sessions"), staging, 4)
    os.mkdir(f"{landing}/app_sessions.parquet")
    for arrived in ([files[3], files[0]], [files[2], files[1], files[3]]):  # the last file arrives first, and again
        for path in arrived:
            number = len(os.listdir(f"{landing}/app_sessions.parquet"))
            shutil.copyfile(path, f"{landing}/app_sessions.parquet/arrival-{number}.parquet")
        rows = spark_rows(job(spark, landing, work))
    assert_same_rows(rows, duck_rows(duck_for(folder), sql))


@pytest.mark.parametrize("name", ["ingest_sessions", "upsert_visitor_summaries", "visitor_address_history"])
def test_small_session_files_are_merged_together(spark, name):
    job, sql = FINAL_EQUALS_BATCH[name]
    landing = tempfile.mkdtemp(prefix="sessions-", dir="/tmp")
    os.mkdir(f"{landing}/app_sessions.parquet")
    land_in_files(table_path(data_dir("odd"), "app_sessions"), f"{landing}/app_sessions.parquet", 3)
    shutil.copyfile(table_path(data_dir("odd"), "backend_orders"), f"{landing}/backend_orders.parquet")
    want = duck_rows(duck_for(data_dir("odd")), sql)
    for options, merges in (({}, 1), ({"merge_bytes": 1}, 3)):
        work = tempfile.mkdtemp(prefix="work-", dir="/tmp")
        assert_same_rows(spark_rows(job(spark, landing, work, **options)), want)
        commits = [name for name in os.listdir(f"{work}/checkpoint/commits") if name.isdigit()]
        assert len(commits) == merges


def test_address_periods_worked_out_by_hand(spark):
    hour = 3_600_000
    home, work = (5.0, 52.0), (4.0, 51.0)
    moments = [("a", 0, *home), ("a", 10, *home), ("a", 3 * hour, *home), ("a", 3 * hour + 5, *work), ("a", 9 * hour, *home)]
    moments += [("b", 7, *home), ("b", 7, *work)]  # two points at one moment: the smaller longitude comes first
    found = address_history.address_periods(spark.createDataFrame(moments, address_history.POINTS_SCHEMA))
    rows = found.select("fullvisitorid", "period", "locationLon", F.unix_millis("valid_from"), F.unix_millis("valid_to"))
    assert sorted(map(tuple, rows.collect())) == [
        ("a", 1, 5.0, 0, 3 * hour + 5),
        ("a", 2, 4.0, 3 * hour + 5, 9 * hour),
        ("a", 3, 5.0, 9 * hour, None),
        ("b", 1, 4.0, 7, 7),
        ("b", 2, 5.0, 7, None),
    ]
    asked = spark.createDataFrame([("a", 3 * hour + 4), ("a", 3 * hour + 5), ("a", 10 * hour), ("b", 6)], "fullvisitorid string, ms long")
    asked = asked.withColumn("at", F.timestamp_millis("ms"))
    points = address_history.location_at(found, asked).select("fullvisitorid", "ms", "locationLon").collect()
    assert sorted(map(tuple, points)) == [("a", 3 * hour + 4, 5.0), ("a", 3 * hour + 5, 4.0), ("a", 10 * hour, 5.0), ("b", 6, None)]


def test_a_repeated_load_reads_only_its_days_and_adds_nothing(spark):
    table = tempfile.mkdtemp(prefix="hits-", dir="/tmp")
    sessions = Tables(spark, data_dir("odd")).sessions
    for batch in (0, 1, 1):
        hits_table.load_batch(spark, sessions, table, batch)
    hits = hits_table.read_hits(spark, table)
    assert hits.count() == hits_table.clean_visits(sessions).select(F.explode("hits")).count()
    day = hits.agg(F.min("day")).first()[0]
    files = {r[0] for r in hits.where(F.col("day") == day).select(F.input_file_name()).distinct().collect()}
    assert files and all(f"day={day}" in f for f in files)
