"""A small made-up export with the result of each analysis worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from hitpath.operators.hits import dimension_pivot, explode_hits, flatten_hits, hit_dimensions, located_hits
from hitpath.operators.journey import user_journey
from hitpath.plans import conversion, orders, quality, visitors, visits
from hitpath.sources.tables import BACKEND_ORDERS_SCHEMA, LOOKUP_REQUESTS_SCHEMA, SCREEN_STAGES_SCHEMA

from conftest import assert_same_rows, normalise, sort_key, spark_rows
from test_semantics import P, Q, hit, session, sessions_df

DAY1, DAY2 = dt.date(1970, 1, 1), dt.date(1970, 1, 2)

MOVED = session(
    "a",
    1,
    1000,
    [
        hit(0, "home", P, number=1),
        hit(60_000, "checkout", P, extra=[(25, "card")], number=2),
        hit(150_000, "order_confirmation", Q, "o1", number=3),
    ],
)
NEXT_DAY = session("a", 2, 90_000, [hit(30_000, "order_confirmation", None, "o2", number=1)], number=2)
UNSORTED = session(
    "b",
    3,
    2000,
    [
        hit(50, "search", ("NA", " 0 "), number=2),
        hit(20, "home", number=1),
        hit(20, "checkout", extra=[(25, "card"), (25, "cash")], number=3),
    ],
    os_name=None,
)
CONTINUED = session("b", 3, 2500, [hit(7, extra=[(16, "Amersfoort"), (18, "null"), (18, "")], number=1)], os_name=None)
NO_HITS = session("c", 4, 3000, None)
#: The first visit was loaded twice.
SESSIONS = [MOVED, MOVED, NEXT_DAY, UNSORTED, CONTINUED, NO_HITS]

NOON = dt.datetime(2026, 3, 1, 12)
LATER = lambda seconds: NOON + dt.timedelta(seconds=seconds)
DOOR = (5.0, 52.0)
BACKEND = [
    (1, "o1", "late", None, None, NOON),
    (1, "o1", "late", None, None, NOON),
    (2, "o1", None, DOOR, DOOR, LATER(60)),
    (3, "x", "full", None, None, NOON),
    (4, None, None, DOOR, (5.0, 52.001), LATER(86_400)),
    (5, "x", "", None, None, LATER(10)),
]
STAGES = [("home", "Home"), ("shop_list", "Home"), ("checkout", "Checkout"), ("order_confirmation", "Done"), ("map", "Map")]

FROM_SESSIONS = {
    visits.session_screen_paths: [
        ("a", 1, 1000, ("home", "checkout", "order_confirmation")),
        ("a", 2, 90_000, ("order_confirmation",)),
        ("b", 3, 2000, ("home", "checkout", "search")),
        ("b", 3, 2500, ()),
    ],
    visits.session_durations: [
        ("a", 1, 1000, 3, 150_000), ("a", 2, 90_000, 1, 0), ("b", 3, 2000, 3, 30), ("b", 3, 2500, 1, 0), ("c", 4, 3000, 0, None),
    ],
    visits.daily_sessions: [(DAY1, 3, 3, 7), (DAY2, 1, 1, 1)],
    visits.split_visits: [("b", 3, 2, 2000, 2500)],
    visits.visitor_activity_span: [("a", 1000, 90_000, 2, 2), ("b", 2000, 2500, 1, 1), ("c", 3000, 3000, 1, 1)],
    visits.top_visitors_by_sessions: [(1, "a", 2), (2, "b", 1), (3, "c", 1)],
    visitors.visitor_cities: [("a", ("Utrecht",), 1), ("b", ("Amersfoort", "Utrecht"), 2)],
    visitors.address_change_rate_by_os: [("iOS", 4, 2, 0.5), (None, 2, 0, 0.0)],
    conversion.first_confirmation_hit: [("a", 1, 1000, 150_000), ("a", 2, 90_000, 30_000)],
    conversion.minutes_to_confirmation_by_os: [("iOS", 2, 2.0)],  # 1.5 minutes
    conversion.conversion_rate_by_os: [("iOS", 3, 2, 2 / 3), (None, 2, 0, 0.0)],
    conversion.checkout_abandonment_by_day: [(DAY1, 2, 1, 0.5)],
    conversion.payment_provider_conversion: [("card", 2, 1, 0.5), ("cash", 1, 0, 0.0)],
    quality.coordinate_quality: [(18, 3, 6, 1, 2, 0, 3), (19, 4, 4, 0, 0, 1, 3)],
    quality.hits_out_of_order: [("b", 3, 2000, 3, 1)],
    quality.hourly_hits_by_screen: [
        (9, "home", 2, 2), (9, "checkout", 2, 2), (9, "order_confirmation", 2, 2), (9, "search", 1, 1), (9, None, 1, 1),
    ],
    orders.repeat_orderers: [("a", 2, 2)],
}

FROM_BACKEND = {
    orders.retried_orders: [("o1", 2, 1, False, NOON, LATER(60)), ("x", 2, 2, True, NOON, LATER(10))],
    orders.declined_then_delivered: [("o1", "late", 60.0)],
    orders.decline_reason_counts: [("late", 1, 1), ("full", 1, 1), ("", 1, 1), (None, 2, 1)],
    orders.orders_per_day: [(NOON.date(), 4, 3, 1, 2), (LATER(86_400).date(), 1, 0, 1, 0)],
    orders.customer_dropoff_mismatch: [(2, "o1", True, 0.0), (4, None, False, 111.195080)],
}

FROM_BOTH = {
    orders.orders_missing_in_backend: [("a", "o2", 90_000)],
    orders.visitor_order_outcomes: [("a", 2, 1, 1)],
    orders.order_to_backend_lag: [
        ("o1", dt.datetime(1970, 1, 1, 0, 19, 10), NOON, (NOON - dt.datetime(1970, 1, 1, 0, 19, 10)).total_seconds())
    ],
}


def backend(spark):
    return spark.createDataFrame(BACKEND, BACKEND_ORDERS_SCHEMA)


def expect(df, rows):
    """Compare whole rows in any order; times as UTC."""
    times = [f"cast(date_format({c}, 'yyyy-MM-dd HH:mm:ss') as string) {c}" if t == "timestamp" else c for c, t in df.dtypes]
    want = [tuple(str(v) if isinstance(v, dt.datetime) else normalise(v) for v in row) for row in rows]
    assert_same_rows(spark_rows(df.selectExpr(*times)), sorted(want, key=sort_key))


@pytest.mark.parametrize("analysis", FROM_SESSIONS, ids=lambda f: f.__name__)
def test_session_analyses(spark, analysis):
    expect(analysis(sessions_df(spark, SESSIONS)), FROM_SESSIONS[analysis])


@pytest.mark.parametrize("analysis", FROM_BACKEND, ids=lambda f: f.__name__)
def test_backend_analyses(spark, analysis):
    expect(analysis(backend(spark)), FROM_BACKEND[analysis])


@pytest.mark.parametrize("analysis", FROM_BOTH, ids=lambda f: f.__name__)
def test_analyses_of_orders_on_both_sides(spark, analysis):
    expect(analysis(sessions_df(spark, SESSIONS), backend(spark)), FROM_BOTH[analysis])


def test_backend_orders_that_no_visit_names(spark):
    got = orders.backend_orders_without_session(backend(spark), sessions_df(spark, SESSIONS))
    expect(got, [(3, "x", NOON), (4, None, LATER(86_400)), (5, "x", LATER(10))])


def test_an_order_is_declined_when_all_attempts_are(spark):
    got = orders.one_row_per_order(backend(spark))
    expect(got.drop("declinereason_code"), [("o1", 2, False), ("x", 2, True)])
    codes = {r.frontendOrderId: r.declinereason_code for r in got.collect()}
    assert codes["o1"] is None and codes["x"] in ("full", "")


def test_stages_without_visits_are_listed(spark):
    lookup = spark.createDataFrame(STAGES, SCREEN_STAGES_SCHEMA)
    got = conversion.funnel_stage_reach(sessions_df(spark, SESSIONS), lookup)
    expect(got, [("Home", 2), ("Checkout", 2), ("Done", 2), ("Map", 0)])


def test_lookup_requests_are_never_repaired(spark):
    asked = [(1, None, NOON), (2, "a", NOON), (3, " a", NOON), (4, "A", NOON), (2, "a", NOON)]
    got = visitors.classify_lookup_requests(
        spark.createDataFrame(asked, LOOKUP_REQUESTS_SCHEMA), sessions_df(spark, SESSIONS)
    )
    status = [(1, None, "null_id"), (2, "a", "ok"), (2, "a", "ok"), (3, " a", "unknown"), (4, "A", "unknown")]
    expect(got.select("request_id", "fullvisitorid", "status"), status)


def test_platforms_count_latest_visits(spark):
    summary = visitors.visitor_summary(sessions_df(spark, [MOVED, UNSORTED, NO_HITS]), backend(spark))
    expect(visitors.application_type_counts(summary), [("iOS", 2, 1, 1, 1), (None, 1, 0, 0, 0)])


def test_hits_and_their_dimensions(spark):
    rows = sessions_df(spark, [CONTINUED, CONTINUED, NO_HITS, NEXT_DAY])
    expect(
        dimension_pivot(rows, [(16, "city"), (18, "longitude"), (36, "order_id")]),
        [("b", 3, 2500, 1, "Utrecht", "null", None)] * 2 + [("a", 2, 90_000, 1, "Utrecht", None, "o2")],
    )
    expect(hit_dimensions(rows).select("screen", "locationLon"), [(None, None)] * 2 + [("order_confirmation", None)])
    expect(explode_hits(rows, ["time"], ["visitId"]).select("visitId", "time"), [(3, 7)] * 2 + [(2, 30_000)])


def test_order_ids_of_hit_and_dimension_are_compared(spark):
    def named(field, dimension):
        return (*hit(0)[:13], field, [(36, dimension)] if dimension else None)

    pairs = {("o", "o"): "both_equal", ("o", "O"): "both_differ", (None, "o"): "dimension_only", ("o", None): "field_only"}
    rows = sessions_df(spark, [session(hits=[*(named(*pair) for pair in pairs), named(None, None)])])
    got = orders.order_id_source_mismatch(rows).collect()
    assert {(r.transactionId, r.dim_order_id): r.agreement for r in got} == pairs and len(got) == 4


def test_flat_and_located_hits(spark):
    rows = sessions_df(spark, [UNSORTED, NO_HITS])
    flat = flatten_hits(rows).select("fullvisitorid", "visitNumber", "operatingSystem", "hitNumber", "time", "hour", "type")
    expect(flat, [("b", 1, None, n, at, 9, "EVENT") for n, at in ((2, 50), (1, 20), (3, 20))])
    expect(located_hits(hit_dimensions(rows)), [("b", 3, 2000, 50, "search", None, 0.0, None)])


def test_drop_offs_within_a_radius(spark):
    near = (float(Q[0]), float(Q[1]) + 0.0001)
    attempts = [(1, "o1", "late", None, None, NOON), (2, "o1", None, None, near, NOON), (3, "o1", None, None, DOOR, NOON)]
    found = orders.dropoff_distance_match(
        sessions_df(spark, [MOVED, NEXT_DAY, UNSORTED]), spark.createDataFrame(attempts, BACKEND_ORDERS_SCHEMA)
    )
    got = {r.backendOrderId: (r.transactionid, r.distance_m and round(r.distance_m), r.within_radius) for r in found.collect()}
    assert got[1] == ("o1", None, None) and got[2] == ("o1", 11, True)
    assert got[3][1] > 10_000 and got[3][2] is False and len(got) == 3
