"""Sketch-based queries against exact answers, the open-ended report against its parts, and plan shapes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hitpath import jobs
from hitpath.plans import conversion_sql, orders, visits_sql
from hitpath.sources.tables import Tables

from conftest import data_dir, duck_for

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_session_count_within_two_percent(spark, dataset):
    folder = data_dir(dataset)
    exact = duck_for(folder).execute(visits_sql.SESSION_COUNT).fetchone()[0]
    approx = jobs.approx_session_count(spark, folder).collect()[0]["sessions"]
    assert abs(approx - exact) <= 0.02 * exact


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_visitors_per_day_within_three_percent(spark, dataset):
    folder = data_dir(dataset)
    exact = dict(
        duck_for(folder)
        .execute(
            "SELECT CAST(DATE '1970-01-01' + CAST(visitStartTime // 86400 AS INTEGER) AS DATE), "
            "count(DISTINCT fullvisitorid) FROM app_sessions GROUP BY 1"
        )
        .fetchall()
    )
    approx = {r["day"]: r["visitors"] for r in jobs.approx_visitors_per_day(spark, folder).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.03 * n


@pytest.mark.parametrize("dataset", DATASETS)
def test_confirmation_quantiles_within_one_percent_of_rank(spark, dataset):
    folder = data_dir(dataset)
    minutes = sorted(
        t / 60000 for (_, _, _, t) in duck_for(folder).execute(conversion_sql.FIRST_CONFIRMATION_HIT).fetchall()
    )
    n = len(minutes)
    row = jobs.approx_confirmation_time_quantiles(spark, folder).collect()[0]
    for q, value in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
        lo = max(0, int((q - 0.01) * n) - 1)
        hi = min(n - 1, int((q + 0.01) * n) + 1)
        assert minutes[lo] <= value <= minutes[hi]


def test_deviation_report_accounts_for_every_pair(spark):
    folder = data_dir("sf0.001")
    report = jobs.location_deviation_report(spark, folder)
    totals = report.agg(F.sum("pairs"), F.sum("complete_pairs"), F.sum("moved_pairs")).collect()[0]
    pairs = jobs.step_pairs(spark, folder)
    moves = jobs.location_move_distance(spark, folder)
    changed = jobs.location_changes(spark, folder).where(F.col("change_flag") == "Changed").count()
    assert totals[0] == pairs.count()
    assert totals[1] == moves.count()
    assert totals[2] == changed
    worst = report.agg(F.max("max_move_m")).collect()[0][0]
    assert worst == pytest.approx(moves.agg(F.max("distance_m")).collect()[0][0])


BATCH_JOBS = [
    name
    for name in dir(jobs)
    if not name.startswith("_")
    and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == "hitpath.jobs"
    and not name.startswith(("stream_", "upsert_", "ingest_", "validate_", "work_dir"))
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_stay_in_the_jvm_without_nested_loops(spark, name):
    plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


@pytest.mark.parametrize("name", ["hit_dimensions", "location_changes", "session_details", "visitor_summary"])
def test_scans_read_only_the_hit_fields_they_use(spark, name):
    plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "eventLabel" not in plan
    assert "landingScreenName" not in plan


@pytest.mark.parametrize("scope", ["session", "visitor"])
def test_changed_address_outcomes_read_the_sessions_once(spark, scope):
    t = Tables(spark, data_dir("sf0.001"))
    result = orders.changed_address_outcomes(t.sessions, t.backend_orders, scope)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 2, plan  # sessions and backend orders
