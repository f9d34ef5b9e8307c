"""Hand-worked and restart cases of path analyses, order links, overdue orders and day sketches. All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from hitpath import jobs
from hitpath.operators.journey import step_pairs, user_journey
from hitpath.plans import paths, visits
from hitpath.sources.tables import BACKEND_ORDERS_SCHEMA, SESSIONS_SCHEMA, Tables
from hitpath.streaming import day_sketches


def visit(visitor, start, *hits):
    """A session row; hits are (time, screen, lon, lat, order id)."""
    rows = []
    for number, (time, *values) in enumerate(hits):
        dims = [{"index": i, "value": v} for i, v in zip((11, 18, 19, 36), values) if v is not None]
        rows.append({"hitNumber": number, "time": time, "customDimensions": dims})
    return {"fullvisitorid": visitor, "visitId": start, "visitNumber": 1, "visitStartTime": start, "operatingSystem": "iOS", "hit": rows}


def order(number, app_id, created, customer=None, dropoff=None, code=None):
    at = dt.datetime.fromtimestamp(created, dt.timezone.utc)
    return (number, app_id, code, customer, dropoff, at)


def test_large_visitors_make_the_same_pairs_in_blocks(spark):
    journey = user_journey(Tables(spark, data_dir("odd")).sessions)
    want = step_pairs(journey, "visitor", block_rows=10**9)
    got = step_pairs(journey, "visitor", block_rows=7).select(*want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_pairs_of_one_large_visitor_spread_over_keys(spark):
    visits = [visit("v", s, (0, "home", str(s), "1"), (5, "checkout", str(s), "1")) for s in range(1, 61)]
    journey = user_journey(spark.createDataFrame(visits, SESSIONS_SCHEMA))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        parts = step_pairs(journey, "visitor", block_rows=6).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r["count"] for r in parts) == 3600 and max(r["count"] for r in parts) < 1000


def test_pairs_of_one_large_visitor_are_made_by_many_tasks(spark):
    visits = [visit("v", s, (0, "home", str(s), "1"), (5, "checkout", str(s), "1")) for s in range(1, 61)]
    journey = user_journey(spark.createDataFrame(visits, SESSIONS_SCHEMA))
    parts = step_pairs(journey, "visitor", block_rows=6).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 3600 and max(r["count"] for r in parts) < 500


def test_visits_are_cut_only_at_longer_pauses(spark):
    confirmed = (1_800_000, "order_confirmation", None, None, None)
    rows = [visit("v", 1000, (0, "home", None, None, None), confirmed, (None, "home", None, None, None))] * 2
    rows += [visit("v", 2801, (1_799_000, "home", None, None, None)), visit("v", 4600, (1_800_001, "home", None, None, None))]
    got = visits.rebuild_visits(spark.createDataFrame(rows, SESSIONS_SCHEMA), pause_s=1800).orderBy("visit_number")
    assert [(r.visit_number, r.hits, r.stored_visits, r.confirmed) for r in got.collect()] == [(1, 3, 2, True), (2, 1, 1, False)]


def test_overdue_orders_stand_once_after_late_files(spark, tmp_path):
    source, out = tmp_path / "in", str(tmp_path / "out")
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{source}/{name}.parquet")
    first = visit("v", 1000, (0, "order_confirmation", None, None, "a"), (1000, "order_confirmation", None, None, "b"))
    write([first], SESSIONS_SCHEMA, "app_sessions")
    write([order(1, "b", 1005), order(2, None, 1020)], BACKEND_ORDERS_SCHEMA, "backend_orders")
    ids = lambda: sorted(r.transactionid for r in jobs.stream_overdue_orders(spark, str(source), out).collect())
    assert ids() == []  # a's time runs out when the clock is past it, not at it
    write([order(3, None, 1021), order(4, "a", 1500)], BACKEND_ORDERS_SCHEMA, "backend_orders")
    assert ids() == ["a"] == ids()
    write([first, visit("w", 900, (0, "home", None, None, "c"))], SESSIONS_SCHEMA, "app_sessions")
    write([order(5, "a", 1019)], BACKEND_ORDERS_SCHEMA, "backend_orders")
    assert ids() == ["c"]


def test_order_chance_solves_a_small_case(spark, tmp_path):
    # h -> c 1/2, h -> exit 1/2; c -> h 1/4, c -> order_confirmation 3/4; d never orders
    moves = [("h", "c", 2), ("h", None, 2), ("c", "h", 1), ("c", "order_confirmation", 3), ("d", "d", 9), ("d", None, 1)]
    moves += [("order_confirmation", "h", 5), ("order_confirmation", None, 1)]
    found = paths.order_chance(spark.createDataFrame(moves, "screen string, to string, moves long"), str(tmp_path))
    got = {r.screen: (r.moves, r.order_chance) for r in found.collect()}
    assert got == {"h": (4, pytest.approx(3 / 7)), "c": (4, pytest.approx(6 / 7)), "d": (10, 0.0), "order_confirmation": (6, 1.0)}


def test_frequent_sequences_match_all_subsequences(spark):
    found_in = ["abcab", "aab", "ca", "cb", "bbb", "abc"]
    support = {}
    for path in found_in:
        for s in {s for n in range(1, 6) for s in itertools.combinations(path, n)}:
            support[s] = support.get(s, 0) + 1
    got = paths.frequent_sequences(spark.createDataFrame([(list(p),) for p in found_in], "path array<string>"), 0.3)
    assert {tuple(r.sequence): r.visits for r in got.collect()} == {s: n for s, n in support.items() if n >= 0.3 * 6}
    assert paths.frequent_sequences(spark.createDataFrame([], "path array<string>")).count() == 0


def test_survival_curve_counts_unfinished_visits(spark):
    minute, done = 60_000, "order_confirmation"
    ends = [(1, done), (1, done), (2, "home"), (3, done), (3, "cart"), (5, done)]
    visits = [visit(str(i), 1, (0, "home"), (m * minute, screen)) for i, (m, screen) in enumerate(ends)]
    rows = paths.time_to_confirmation_curve(spark.createDataFrame(visits, SESSIONS_SCHEMA)).orderBy("minute").collect()
    assert [tuple(r)[:3] for r in rows] == [(1, 6, 2), (3, 3, 1), (5, 1, 1)]
    assert [r.unconfirmed_share for r in rows] == [pytest.approx(x) for x in (2 / 3, 4 / 9, 0)]


def test_day_sketches_answer_ranges_without_the_sessions(spark, tmp_path):
    sessions = Tables(spark, data_dir("sf0.1")).sessions.select("fullvisitorid", "visitStartTime")
    folder, late = str(tmp_path / "sketches"), F.col("visitStartTime") % 3 == 0
    for batch, part in enumerate((sessions.where(~late), sessions.where(late), sessions.where(late))):
        day_sketches.write_batch(day_sketches.visitor_sketches(part), folder, min(batch, 1))
    found = {(r.last_day, r.range_days): r.visitors for r in day_sketches.visitors_over_ranges(spark, folder, (1, 7, 28)).collect()}
    seen = {}
    for r in sessions.select("fullvisitorid", F.floor(F.col("visitStartTime") / 86400).alias("day")).distinct().collect():
        seen.setdefault(dt.date(1970, 1, 1) + dt.timedelta(r.day), set()).add(r.fullvisitorid)
    assert {*found} == {(day, n) for day in seen for n in (1, 7, 28)}
    for (last, n), visitors in found.items():
        exact = len(set().union(*(v for day, v in seen.items() if 0 <= (last - day).days < n)))
        assert abs(visitors - exact) <= 0.02 * exact
