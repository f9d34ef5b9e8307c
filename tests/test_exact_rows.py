"""Expected rows written by hand: identical copies, numbers in text, restarts and the newer analyses.

All visitors, orders and times are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from hitpath import jobs
from hitpath.functions.dimensions import parse_coordinate
from hitpath.plans import orders, visits
from hitpath.sources.tables import BACKEND_ORDERS_SCHEMA, ORDER_DROPOFFS_SCHEMA, SESSIONS_SCHEMA, CatalogTables, Tables
from hitpath.streaming import merge
from hitpath.streaming.batches import BATCH, complete_batches
from hitpath.streaming.changelog import Changelog

from conftest import assert_same_rows, data_dir, spark_rows
from test_semantics import  hit, session, sessions_df


def labelled(category=None, action=None):
    """A hit whose text stands in one of two neighbouring fields."""
    row = list(hit(5))
    row[9], row[10] = category, action
    return tuple(row)


@pytest.mark.parametrize(
    ("one", "two"),
    [
        (session(hits=None), session(hits=[])),
        (session(hits=[hit(5, dims_null=True)]), session(hits=[(*hit(5)[:-1], [])])),
        (session(hits=[labelled(category="x")]), session(hits=[labelled(action="x")])),
        (session(hits=[hit(1), hit(2)]), session(hits=[hit(2), hit(1)])),
    ],
)
def test_rows_that_differ_are_not_copies(spark, one, two):
    got = visits.duplicate_session_rows(sessions_df(spark, [one, two])).collect()
    assert [(r.row_count, r.distinct_rows) for r in got] == [(2, 2)]
    copies = visits.duplicate_session_rows(sessions_df(spark, [one, one, two])).collect()
    assert [(r.row_count, r.distinct_rows) for r in copies] == [(3, 2)]


def test_only_decimal_numbers_are_coordinates(spark):
    texts = {" 45.1": 45.1, "-3": -3.0, ".5": 0.5, "1e2": 100.0, "NaN": None, "Infinity": None, "1.5d": None, "2f": None, "NA": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_coordinate("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == texts


def test_a_half_written_batch_is_ignored_and_written_anew(spark):
    path = tempfile.mkdtemp(prefix="log-", dir="/tmp")
    log = Changelog(path, spark.range(1).schema)
    write = log.writer()
    write(spark.range(4).repartition(2), 0)
    # an attempt at batch 1 that stopped before it was complete
    half = os.path.join(path, f"{BATCH}=1", "_attempt=0")
    shutil.copytree(complete_batches(spark, path)[0].removeprefix("file:"), half, ignore=shutil.ignore_patterns("_SUCCESS*"))
    assert sorted(r.id for r in log.read_all(spark).collect()) == [0, 1, 2, 3]
    write(spark.range(10, 12), 1)
    write(spark.range(10, 12), 1)
    assert sorted(r.id for r in log.read_all(spark).collect()) == [0, 1, 2, 3, 10, 11]


STREAMS = ["sessions_per_visitor", "daily_sessions", "order_status", "address_change_alerts", "location_changes", "visitor_summary"]


@pytest.mark.parametrize("name", [*(f"stream_{s}" for s in STREAMS), "upsert_visitor_summaries"])
def test_jobs_resume_from_their_folder(spark, name):
    out = tempfile.mkdtemp(prefix="resume-", dir="/tmp")
    job = getattr(jobs, name)
    first = spark_rows(job(spark, data_dir("sf0.001"), out))
    assert_same_rows(spark_rows(job(spark, data_dir("sf0.001"), out)), first)
    assert first


def test_compaction_keeps_the_latest_visits(spark):
    table = tempfile.mkdtemp(prefix="summary-", dir="/tmp")
    starts = [5, 9, 1, 7, 3]
    for i, start in enumerate(starts):
        rows = [session("v1", start, start), session(f"w{i}", 1, 1)]
        merge.merge_batch(spark, sessions_df(spark, rows), table, i, compact_every=2)
    assert sorted(complete_batches(spark, f"{table}/merged")) == [1, 3]
    got = {r.fullvisitorid: r.visitStartTime for r in merge.snapshot(spark, table).collect()}
    assert got == {"v1": 9, **{f"w{i}": 1 for i in range(5)}}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_cross_visit_sums_equal_the_paired_rows(spark, name):
    sums = jobs.cross_visit_change_counts(spark, data_dir(name)).agg(F.sum("changed"), F.sum("unchanged")).first()
    pairs = jobs.location_changes_visitor_scope(spark, data_dir(name)).groupBy("change_flag").count().collect()
    counts = {r.change_flag: r["count"] for r in pairs}
    assert tuple(sums) == (counts.get("Changed", 0), counts.get("Unchanged", 0))


def test_screen_transitions_follow_time_and_end_in_an_exit(spark):
    visit = session("v1", 1, 10, [hit(5, "cart", number=2), hit(1, "home", number=1), hit(7, number=3), hit(9, "cart", number=4)])
    rows = [visit, visit, session("v2", 1, 10, [hit(1, "home"), hit(2, "cart")], os_name=None)]
    got = visits.screen_transitions(sessions_df(spark, rows)).collect()
    assert sorted((str(r.operatingSystem), r.from_screen, str(r.to_screen), r.transitions, r.visits, r.share) for r in got) == [
        ("None", "cart", "None", 1, 1, 1.0),
        ("None", "home", "cart", 1, 1, 1.0),
        ("iOS", "cart", "None", 1, 1, 0.5),
        ("iOS", "cart", "cart", 1, 1, 0.5),
        ("iOS", "home", "cart", 1, 1, 1.0),
    ]


def test_delivery_takes_the_first_scan(spark):
    noon = dt.datetime(2026, 3, 1, 12)
    attempts = [(1, "a", None, None, None, noon)] * 2 + [(2, None, None, None, None, noon), (3, "c", None, None, None, noon)]
    late, soon = noon + dt.timedelta(hours=2), noon + dt.timedelta(seconds=90.5)
    scans = [(1, late), (1, soon), (1, soon), (2, noon - dt.timedelta(seconds=5)), (3, None), (9, noon)]
    got = orders.order_delivery_duration(
        spark.createDataFrame(attempts, BACKEND_ORDERS_SCHEMA), spark.createDataFrame(scans, ORDER_DROPOFFS_SCHEMA)
    )
    assert sorted((r.backendOrderId, r.frontendOrderId, r.duration_seconds) for r in got.collect()) == [(1, "a", 90.5), (2, None, -5.0)]


def test_repeat_orders_count_each_order_once(spark):
    order = lambda time, key: hit(time, "order_confirmation", order=key)
    day = 86_400
    rows = [
        session("v1", 1, 0, [order(500, "a"), order(900, "a"), order(2000, "NA"), order(2000, None)]),
        session("v1", 2, 3 * day, [order(0, "b"), order(None, "c"), order(250, "a")]),
        session("v2", 3, 50, [order(0, "a")]),
    ]
    got = orders.repeat_order_interval(sessions_df(spark, [*rows, rows[0]])).orderBy("order_number").collect()
    assert [(r.fullvisitorid, r.order_number, r.interval_seconds) for r in got] == [("v1", 2, 1.5), ("v1", 3, 3 * day - 2.0)]


def test_jobs_read_catalog_tables(spark):
    folder = data_dir("sf0.001")
    Tables(spark, folder).sessions.createOrReplaceTempView("app_sessions")
    assert_same_rows(spark_rows(jobs.session_count(spark, CatalogTables(spark))), spark_rows(jobs.session_count(spark, folder)))
