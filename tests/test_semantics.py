"""Hand-built sessions for the rules that are easy to get wrong.

All ids, points and order numbers below are made up for the tests. Points
P and Q are about 0.2 m apart and written as text, as the app sends them.
"""

from __future__ import annotations

import datetime as dt

from hitpath.operators.hits import hit_dimensions
from hitpath.operators.journey import changed_step_keys, flagged_pairs, step_pairs, user_journey
from hitpath.operators.sessions import session_details
from hitpath.plans import conversion, orders, visitors, visits
from hitpath.plans.quality import top_search_terms
from hitpath.sources.tables import BACKEND_ORDERS_SCHEMA, SESSIONS_SCHEMA, Tables

from conftest import data_dir

P = ("5.1214201", "52.0907374")
Q = ("5.1214215", "52.0907388")


def hit(time, screen=None, point=None, order=None, extra=(), dims_null=False, number=None):
    dims = None
    if not dims_null:
        dims = []
        if point is not None:
            lon, lat = point
            if lon is not None:
                dims.append((18, lon))
            if lat is not None:
                dims.append((19, lat))
        dims += [(16, "Utrecht"), (15, "NL")]
        if screen is not None:
            dims.append((11, screen))
        if order is not None:
            dims.append((36, order))
        dims += list(extra)
    return (number, time, 9, True, None, None, "EVENT", None, None, None, None, None, None, None, dims)


def session(visitor="v1", visit_id=100, start=1000, hits=(), os_name="iOS", number=1):
    return (visitor, visit_id, number, start, os_name, list(hits) if hits is not None else None)


def sessions_df(spark, rows):
    return spark.createDataFrame(rows, SESSIONS_SCHEMA)


def backend_df(spark, rows):
    # rows: (backendOrderId, frontendOrderId, declinereason_code, dropoff (lon, lat) or None)
    full = [
        (b, f, code, None, (d[0], d[1]) if d else None, dt.datetime(2026, 3, 1, 12, 0, i))
        for i, (b, f, code, d) in enumerate(rows)
    ]
    return spark.createDataFrame(full, BACKEND_ORDERS_SCHEMA)


def details(spark, hits):
    row = session_details(sessions_df(spark, [session(hits=hits)])).collect()[0]
    return row["address_changed"], row["transactionid"]


# --- sessions with and without a move and an order, and their order status ---------


def test_same_point_with_order(spark):
    assert details(spark, [hit(1, point=P), hit(2, "company_content", P, "o1")]) == (False, "o1")


def test_moved_with_order(spark):
    assert details(spark, [hit(1, point=P), hit(2, "company_content", Q, "o1")]) == (True, "o1")


def test_moved_without_order(spark):
    assert details(spark, [hit(1, point=P), hit(2, "company_content", Q)]) == (True, None)


def test_same_point_without_order(spark):
    assert details(spark, [hit(1, point=P), hit(2, "company_content", P)]) == (False, None)


def test_order_status_null_unknown_and_known(spark):
    ids = spark.createDataFrame([(None,), ("unknown",), ("o1",)], "transactionid string")
    backend = backend_df(spark, [(1, "o1", None, None)])
    got = {r[0]: (r[1], r[2]) for r in orders.attach_order_status(ids, backend).collect()}
    assert got == {None: (False, False), "unknown": (False, False), "o1": (True, True)}


def test_visitor_summary_and_lookup(spark):
    s = sessions_df(spark, [session("v1", hits=[hit(1, point=P), hit(2, "company_content", Q, "o1")])])
    backend = backend_df(spark, [(1, "o1", None, None)])
    summary = visitors.visitor_summary(s, backend)
    assert [tuple(r) for r in summary.collect()] == [("v1", True, True, True, "iOS")]
    # Made-up requests: a NULL id, an unknown id, a padded id and the known one.
    requests = spark.createDataFrame(
        [(1, None), (2, "nobody"), (3, " v1"), (4, "v1")], "request_id bigint, fullvisitorid string"
    )
    found = {r["request_id"]: r["found"] for r in visitors.visitor_lookup(requests, summary).collect()}
    assert found == {1: False, 2: False, 3: False, 4: True}
    assert visitors.for_visitors(s, [None]).count() == 0
    assert visitors.for_visitors(s, ["v1"]).count() == 1


# --- decisions on ties, gaps, NULLs and text -----------------------------------------


def test_pair_key_parts_are_not_concatenated(spark):
    s = sessions_df(
        spark, [session("1", 23), session("12", 3), session("1", None)]
    )
    assert visits.session_count(s).collect()[0]["sessions"] == 2


def test_sentinels_and_text_comparison_of_coordinates(spark):
    sentinel_hits = [hit(0, point=P)] + [hit(i, point=(v, v)) for i, v in enumerate(["NA", "N", "A", ""], 1)]
    sentinel_hits.append(hit(9, point=(None, None)))
    assert details(spark, sentinel_hits)[0] is False
    assert details(spark, [hit(0, point=("-73.5", "45.5")), hit(1, point=("-73.5", "45.50"))])[0] is True


def test_smallest_order_id_is_chosen(spark):
    assert details(spark, [hit(0, order="o2"), hit(1, order="o1")])[1] == "o1"


def test_declined_retry_counts_as_delivered_in_status_but_fans_out_in_reconcile(spark):
    backend = backend_df(spark, [(1, "o1", "DECLINED", None), (2, "o1", None, (1.0, 2.0))])
    ids = spark.createDataFrame([("o1",)], "transactionid string")
    assert [tuple(r) for r in orders.attach_order_status(ids, backend).collect()] == [("o1", True, True)]
    located = spark.createDataFrame(
        [("v1", "o1", 2.0, 1.0)],
        "fullvisitorid string, transactionid string, locationLat double, locationLon double",
    )
    rec = orders.reconcile_orders(located, backend).collect()
    assert sorted((r["backendOrderId"], r["location_matched"]) for r in rec) == [(1, None), (2, True)]


def test_latest_session_breaks_start_ties_by_visit_id(spark):
    s = sessions_df(spark, [session(visit_id=5, start=100, os_name="Android"), session(visit_id=7, start=100)])
    assert [tuple(r) for r in visitors.latest_session(s).collect()] == [("v1", 7, 100)]
    assert visitors.visitor_summary(s, backend_df(spark, [])).collect()[0]["application_type"] == "iOS"


def test_repeated_index_takes_first_entry(spark):
    h = hit(0, "home", P, extra=[(11, "checkout")])
    row = hit_dimensions(sessions_df(spark, [session(hits=[h])])).collect()[0]
    assert row["screen"] == "home"


def test_empty_and_null_hit_arrays(spark):
    s = sessions_df(spark, [session(visit_id=1, hits=None), session(visit_id=2, hits=[])])
    assert visits.session_count(s).collect()[0]["sessions"] == 2
    assert hit_dimensions(s).count() == 0
    assert [(r["address_changed"], r["transactionid"]) for r in session_details(s).collect()] == [
        (False, None),
        (False, None),
    ]


def test_null_dimension_list_between_points(spark):
    assert details(spark, [hit(0, point=P), hit(1, dims_null=True), hit(2, point=Q)])[0] is True


def test_average_minutes_round_half_up(spark):
    s = sessions_df(
        spark,
        [
            session(visit_id=1, hits=[hit(120000, "order_confirmation"), hit(600000, "order_confirmation")]),
            session(visit_id=2, hits=[hit(180000, "order_confirmation")]),
            session(visit_id=3, hits=[hit(1, "home")]),
        ],
    )
    assert conversion.avg_minutes_to_confirmation(s).collect()[0]["avg_time_mins"] == 3.0


def test_changed_visitor_outcomes(spark):
    s = sessions_df(
        spark,
        [
            session("v1", hits=[hit(0, "home", P), hit(5, "checkout", Q, "o1")]),
            session("v2", hits=[hit(0, "home", P), hit(5, "checkout", Q, "o9")]),
            session("v3", hits=[hit(0, "home", P), hit(5, "checkout", Q)]),
        ],
    )
    backend = backend_df(spark, [(1, "o1", None, None)])
    got = sorted(tuple(r) for r in orders.changed_address_outcomes(s, backend).collect())
    assert got == [("v1", True, False, None), ("v2", False, False, None)]


def test_time_between_visits_spans_buckets(spark):
    starts = [0, 10, 3600 * 5, 3600 * 5 + 1]
    s = sessions_df(spark, [session(visit_id=i, start=t) for i, t in enumerate(starts)])
    row = visits.time_between_visits(s, bucket_s=60).collect()[0]
    assert (row["gaps"], row["min_gap_s"], row["max_gap_s"]) == (3, 1, 3600 * 5 - 10)
    assert abs(row["mean_gap_s"] - (3600 * 5 + 1) / 3) < 1e-9


def search_hit(time, text):
    return (None, time, 1, True, None, None, "EVENT", None, None, None, None, None, text, None, [(11, "search")])


def test_search_terms_ignore_case_and_blanks(spark):
    # Made-up search texts: the same term typed twice, and a blank search.
    hits = [search_hit(0, "  Pizza  Margherita "), search_hit(1, "pizza margherita"), search_hit(2, "  ")]
    rows = [tuple(r) for r in top_search_terms(sessions_df(spark, [session(hits=hits)])).collect()]
    assert rows == [(1, "pizza margherita", 2, 1)]


# --- changed visitors from step ranges against the materialised pairs ----------------

R = ("-73.6", "45.6")


def pairwise_changed(journey, scope):
    pairs = flagged_pairs(step_pairs(journey, scope=scope))
    return {r["fullvisitorid"] for r in pairs.where("changed").select("fullvisitorid").distinct().collect()}


def assert_changed_keys_match_pairs(journey):
    for scope in ("session", "visitor"):
        fast = {r["fullvisitorid"] for r in changed_step_keys(journey, scope).collect()}
        assert fast == pairwise_changed(journey, scope), scope


def test_changed_keys_match_pairs_on_ties_gaps_and_missing_starts(spark):
    s = sessions_df(
        spark,
        [
            # Ties at 10: step 2 holds P and Q, step 3 is skipped, so step 2 pairs with nothing.
            session("tie", 1, 10, [hit(0, "home", P), hit(10, "home", P), hit(10, "checkout", Q), hit(20, "home", Q)]),
            # One point repeated in every step: unchanged in both scopes.
            session("same", 1, 10, [hit(0, "home", P), hit(5, "checkout", P), hit(5, "checkout", P)]),
            session("same", 2, 20, [hit(0, "home", P), hit(5, "checkout", P)]),
            # The second visit has no start time: its rows never follow a step in visitor scope.
            session("nostart", 1, 10, [hit(0, "home", P), hit(5, "checkout", P)]),
            session("nostart", 2, None, [hit(0, "home", Q), hit(5, "checkout", R)]),
            # Half points and a NULL dimension list between two equal points.
            session("half", 1, 10, [hit(0, "home", P), hit(5, "checkout", (None, Q[1])), hit(9, "home", P)]),
            session("gap", 1, 10, [hit(0, "home", P), hit(3, dims_null=True), hit(7, "checkout", Q)]),
            # Steps differ only across visits: changed in visitor scope alone.
            session("across", 1, 10, [hit(0, "home", P), hit(5, "checkout", P)]),
            session("across", 2, 20, [hit(0, "home", Q), hit(5, "checkout", Q)]),
        ],
    )
    journey = user_journey(s)
    assert_changed_keys_match_pairs(journey)
    assert {r["fullvisitorid"] for r in changed_step_keys(journey, "visitor").collect()} >= {"across", "tie"}
    assert "across" not in {r["fullvisitorid"] for r in changed_step_keys(journey, "session").collect()}


def test_changed_keys_match_pairs_on_copies_and_null_times(spark):
    moved = [hit(0, "home", P), hit(5, "checkout", Q)]
    s = sessions_df(
        spark,
        [
            # A visit loaded twice: steps 1, 1, 3, 3, so no step follows another.
            session("copies", 1, 10, moved),
            session("copies", 1, 10, moved),
            # One visit split over two rows: steps 1 and 2, changed.
            session("split", 1, 10, [hit(0, "home", P)], number=1),
            session("split", 1, 10, [hit(5, "checkout", Q)], number=2),
            # A hit without a time ranks first and ties with the other timeless hit.
            session("notime", 1, 10, [hit(None, "home", P), hit(None, "home", P), hit(1, "checkout", Q)]),
            session("notime1", 1, 10, [hit(None, "home", P), hit(1, "checkout", Q)]),
        ],
    )
    journey = user_journey(s)
    assert_changed_keys_match_pairs(journey)
    assert {r["fullvisitorid"] for r in changed_step_keys(journey, "session").collect()} == {"split", "notime1"}


def test_changed_keys_match_pairs_on_random_visits(spark):
    import random

    rng = random.Random(7)
    points = [P, Q, R, (None, P[1]), (P[0], None), None]
    rows = []
    for v in range(40):
        visitor = f"v{v % 12}"
        start = rng.choice([10, 20, 30, None])
        hits = [
            hit(rng.choice([None, 0, 1, 2, 3, 4]), rng.choice(["home", "checkout", "search"]), rng.choice(points))
            for _ in range(rng.randint(0, 5))
        ]
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            rows.append(session(visitor, v % 5, start, hits))
    journey = user_journey(sessions_df(spark, rows))
    assert_changed_keys_match_pairs(journey)
    for scope in ("session", "visitor"):
        assert 0 < changed_step_keys(journey, scope).count() < 12, scope


def test_changed_keys_match_pairs_on_odd_tables(spark):
    assert_changed_keys_match_pairs(user_journey(Tables(spark, data_dir("odd")).sessions))


def test_session_pairs_equal_the_step_join(spark):
    s = sessions_df(
        spark,
        [
            session("tie", 1, 10, [hit(0, "home", P), hit(10, "home", P), hit(10, "checkout", Q), hit(20, "home", R)]),
            session("run", 1, 10, [hit(0, "home", P), hit(5, "checkout", Q), hit(7, "checkout", R), hit(7, "home", P)]),
            session("nostart", 2, None, [hit(0, "home", Q), hit(5, "checkout", R)]),
        ],
    )
    journey = user_journey(s)
    key = ["fullvisitorid", "visitId", "visitStartTime", "step"]
    nxt = journey.selectExpr(
        "fullvisitorid",
        "visitId",
        "visitStartTime",
        "step - 1 AS step",
        "time AS next_time",
        "locationLon AS next_locationLon",
        "locationLat AS next_locationLat",
    )
    for how in ("inner", "left"):
        expected = journey.join(nxt, key, how)
        got = step_pairs(journey, how=how)
        assert got.columns == expected.columns
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr), how


# --- ordered funnel and weekly cohorts ---------------------------------------------


def test_funnel_order_reach_needs_time_order(spark):
    day1 = 1_772_323_200  # 2026-03-01 00:00 UTC
    s = sessions_df(
        spark,
        [
            # In order, with the checkout at the same millisecond as the home hit.
            session("a", 1, day1, [hit(0, "home"), hit(0, "checkout"), hit(9, "order_confirmation")]),
            # Confirmation before the checkout: home and checkout only.
            session("b", 1, day1, [hit(0, "home"), hit(5, "order_confirmation"), hit(7, "checkout")]),
            # Checkout only before home: home only.
            session("c", 1, day1, [hit(0, "checkout"), hit(5, "home"), hit(9, "order_confirmation")]),
            # One visit split over two rows: home in the first, the rest in the second.
            session("d", 1, day1, [hit(0, "home")], number=1),
            session("d", 1, day1, [hit(4, "checkout"), hit(6, "order_confirmation")], number=2),
            # A visit without hits still counts as a visit.
            session("e", 1, day1, None),
        ],
    )
    rows = conversion.funnel_order_reach(s).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["visits"], r["reached_home"], r["reached_checkout"], r["reached_confirmation"]) == (5, 4, 3, 2)


def test_weekly_retention_counts_later_weeks_per_cohort(spark):
    sunday = 1_772_323_200  # 2026-03-01 is a Sunday
    monday = sunday + 86_400
    s = sessions_df(
        spark,
        [
            session("x", 1, sunday),
            session("x", 2, monday),  # next week already
            session("x", 3, monday + 14 * 86_400),
            session("y", 1, monday + 3600),
            session("y", 2, monday + 7200),  # same week twice
            session(None, 9, monday),  # no visitor id: left out
            session("z", 1, None),  # no start time: left out
        ],
    )
    got = sorted(
        (str(r["cohort_week"]), r["weeks_since"], r["visitors"], r["cohort_visitors"])
        for r in visits.visitor_weekly_retention(s).collect()
    )
    assert got == [
        ("2026-02-23", 0, 1, 1),
        ("2026-02-23", 1, 1, 1),
        ("2026-02-23", 3, 1, 1),
        ("2026-03-02", 0, 1, 1),
    ]


# --- location changes per city ---------------------------------------------------


def _in_city(h, city):
    """The same hit with its city dimension (index 16) set to ``city``, ahead of the default one."""
    return (*h[:-1], [(16, city), *h[-1]])
