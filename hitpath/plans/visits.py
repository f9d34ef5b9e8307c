"""Visit counts and visit-level profiles of the session export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitpath.functions import dimensions as dim
from hitpath.functions.funnel import CONFIRMATION_SCREEN
from hitpath.functions.timeparts import utc_day_of_epoch_seconds
from hitpath.operators.hits import SESSION_KEY, VISIT_KEY
from hitpath.operators.sessions import distinct_rows, hit_count, hit_view
from hitpath.functions.rows import with_fingerprint

# Relative standard deviation asked of HyperLogLog++ sketches (3 sigma is 1.5%).
APPROX_DISTINCT_RSD = 0.005


def session_count(sessions: DataFrame) -> DataFrame:
    """Number of distinct (visitor, visit id) pairs; pairs with a NULL part are not counted."""
    return sessions.agg(F.count_distinct("fullvisitorid", "visitId").alias("sessions"))


def sessions_per_visitor(sessions: DataFrame) -> DataFrame:
    """Distinct non-NULL visit ids per visitor (exact visitor text)."""
    return sessions.groupBy("fullvisitorid").agg(F.count_distinct("visitId").alias("total_session"))


def top_visitors_by_sessions(sessions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` visitors with most distinct visits, ties by visitor id; ranked 1..k."""
    top = sessions_per_visitor(sessions).orderBy(F.desc("total_session"), F.asc("fullvisitorid")).limit(k)
    ranked = Window.orderBy(F.desc("total_session"), F.asc("fullvisitorid"))
    return top.select(
        F.row_number().over(ranked).cast("bigint").alias("rank"), "fullvisitorid", "total_session"
    )


def approx_session_count(sessions: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of the distinct (visitor, visit id) pairs."""
    pairs = sessions.where(F.col("fullvisitorid").isNotNull() & F.col("visitId").isNotNull())
    return pairs.agg(
        F.approx_count_distinct(F.struct("fullvisitorid", "visitId"), rsd).cast("bigint").alias("sessions")
    )


def approx_visitors_per_day(sessions: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per UTC start day."""
    return (
        sessions.groupBy(utc_day_of_epoch_seconds(F.col("visitStartTime")).alias("day"))
        .agg(F.approx_count_distinct("fullvisitorid", rsd).cast("bigint").alias("visitors"))
    )


def daily_sessions(sessions: DataFrame) -> DataFrame:
    """Visits, visitors and hits (over distinct rows) per UTC start day.

    Three levels of grouping replace three distinct aggregates, so nothing
    is expanded and every level combines map-side before its shuffle.
    """
    rows = distinct_rows(sessions, [hit_count().alias("hits")]).withColumn(
        "day", utc_day_of_epoch_seconds(F.col("visitStartTime"))
    )
    per_visit = rows.groupBy("day", *VISIT_KEY).agg(F.sum("hits").alias("hits"))
    per_visitor = per_visit.groupBy("day", "fullvisitorid").agg(
        F.count("visitId").alias("sessions"), F.sum("hits").alias("hits")
    )
    return per_visitor.groupBy("day").agg(
        F.sum(F.when(F.col("fullvisitorid").isNotNull(), F.col("sessions")).otherwise(0))
        .cast("bigint")
        .alias("sessions"),
        F.count("fullvisitorid").alias("visitors"),
        F.sum("hits").cast("bigint").alias("hits"),
    )


def session_durations(sessions: DataFrame) -> DataFrame:
    """Hit count and first-to-last hit span per session key, over distinct rows."""
    times = F.col("hit.time")
    rows = distinct_rows(
        sessions,
        [
            hit_count().alias("hits"),
            F.array_min(times).alias("t0"),
            F.array_max(times).alias("t1"),
        ],
    )
    return rows.groupBy(*SESSION_KEY).agg(
        F.sum("hits").cast("bigint").alias("hits"),
        (F.max("t1") - F.min("t0")).alias("duration_ms"),
    )


def session_screen_paths(sessions: DataFrame) -> DataFrame:
    """Screens of each visit in hit-time order, over distinct rows with at least one hit.

    Each row's hits are reduced to (time, hitNumber, screen) in the row
    itself; the per-visit shuffle carries those small arrays and sorts them.
    """
    hits = hit_view(["time", "hitNumber", "customDimensions"])
    steps = F.transform(
        hits,
        lambda h: F.struct(
            h["time"].alias("time"),
            h["hitNumber"].alias("hitNumber"),
            dim.first_dimension(h["customDimensions"], dim.SCREEN).alias("screen"),
        ),
    )
    rows = (
        with_fingerprint(sessions)
        .where(F.size("hit") > 0)
        .select(*SESSION_KEY, F.struct("_fp", steps.alias("steps")).alias("row"))
    )
    per_visit = rows.groupBy(*SESSION_KEY).agg(F.collect_set("row").alias("rows"))
    ordered = F.array_sort(F.flatten(F.transform("rows", lambda r: r["steps"])))
    path = F.transform(F.filter(ordered, lambda s: s["screen"].isNotNull()), lambda s: s["screen"])
    return per_visit.select(*SESSION_KEY, path.alias("path"))


def visitor_activity_span(sessions: DataFrame) -> DataFrame:
    """First and last start, distinct visits and largest visit number per visitor."""
    return sessions.groupBy("fullvisitorid").agg(
        F.min("visitStartTime").alias("first_start"),
        F.max("visitStartTime").alias("last_start"),
        F.count_distinct("visitId").alias("visits"),
        F.max("visitNumber").alias("max_visit_number"),
    )


def split_visits(sessions: DataFrame) -> DataFrame:
    """(visitor, visit id) pairs stored under at least two start times."""
    return (
        sessions.groupBy(*VISIT_KEY)
        .agg(
            F.count_distinct("visitStartTime").alias("start_times"),
            F.min("visitStartTime").alias("first_start"),
            F.max("visitStartTime").alias("last_start"),
        )
        .where(F.col("start_times") >= 2)
    )


def duplicate_session_rows(sessions: DataFrame) -> DataFrame:
    """Session keys held by two or more rows, with how many of those rows differ."""
    return (
        with_fingerprint(sessions)
        .groupBy(*SESSION_KEY)
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("_fp").alias("distinct_rows"))
        .where(F.col("row_count") >= 2)
    )


def time_between_visits(sessions: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Count, mean, smallest and largest gap between a visitor's consecutive start times.

    Skew-safe: distinct start times are bucketed per visitor into
    ``bucket_s``-second buckets, so a window partition never holds more than
    ``bucket_s`` values however many visits one visitor has. Gaps inside a
    bucket come from a window per (visitor, bucket); gaps across buckets from
    a window over the per-bucket summaries, one row per active bucket.
    """
    starts = (
        sessions.where(F.col("visitStartTime").isNotNull())
        .select("fullvisitorid", "visitStartTime")
        .distinct()
        .withColumn("bucket", F.floor(F.col("visitStartTime") / F.lit(bucket_s)))
    )
    in_bucket = Window.partitionBy("fullvisitorid", "bucket").orderBy("visitStartTime")
    gaps = starts.withColumn("gap", F.col("visitStartTime") - F.lag("visitStartTime").over(in_bucket))
    buckets = gaps.groupBy("fullvisitorid", "bucket").agg(
        F.min("visitStartTime").alias("lo"),
        F.max("visitStartTime").alias("hi"),
        F.count("gap").alias("n_gaps"),
        F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"),
    )
    across = Window.partitionBy("fullvisitorid").orderBy("bucket")
    buckets = buckets.withColumn("cross_gap", F.col("lo") - F.lag("hi").over(across))
    per_visitor = buckets.groupBy("fullvisitorid").agg(
        (F.sum("n_gaps") + F.count("cross_gap")).alias("gaps"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.least(F.min("min_gap"), F.min("cross_gap")).alias("min_gap_s"),
        F.greatest(F.max("max_gap"), F.max("cross_gap")).alias("max_gap_s"),
    )
    return per_visitor.where(F.col("gaps") >= 1).select(
        "fullvisitorid",
        F.col("gaps").cast("bigint").alias("gaps"),
        ((F.col("hi") - F.col("lo")) / F.col("gaps")).cast("double").alias("mean_gap_s"),
        F.col("min_gap_s").cast("bigint").alias("min_gap_s"),
        F.col("max_gap_s").cast("bigint").alias("max_gap_s"),
    )


def rebuild_visits(sessions: DataFrame, pause_s: int = 1800) -> DataFrame:
    """Visits cut anew from each visitor's hits: one begins at every hit more than ``pause_s`` seconds after the last.

    Hits of one stretch of ``pause_s`` seconds always belong together, so they are summed per visitor and stretch
    first, and only stretches are put in order, however many hits or stored visits a visitor has. Hits without a time
    and rows without a visitor are left out; copies of a row count once.
    """
    pause = pause_s * 1000
    known = F.filter(hit_view(["time", "customDimensions"]), lambda h: h["time"].isNotNull())
    confirms = lambda h: F.coalesce(
        dim.first_dimension(h["customDimensions"], dim.SCREEN) == F.lit(CONFIRMATION_SCREEN), F.lit(False)
    )
    times = F.transform(known, lambda h: F.struct(h["time"].alias("time"), confirms(h).alias("confirmed")))
    rows = distinct_rows(sessions.where(F.col("fullvisitorid").isNotNull()), [times.alias("times")])
    hits = rows.select(*SESSION_KEY, F.inline("times")).withColumn("at", F.col("visitStartTime") * 1000 + F.col("time"))
    parts = (
        hits.groupBy(*SESSION_KEY, F.floor(F.col("at") / max(pause, 1)).alias("stretch"))
        .agg(F.min("at").alias("lo"), F.max("at").alias("hi"), F.count("*").alias("n"), F.bool_or("confirmed").alias("confirmed"))
    )
    in_order = Window.partitionBy("fullvisitorid").orderBy("stretch")
    begins = F.coalesce(F.col("lo") - F.lag("hi").over(in_order) > pause, F.lit(True))
    numbers = (
        parts.groupBy("fullvisitorid", "stretch")
        .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        .withColumn("begins", begins.cast("bigint"))
        .select("fullvisitorid", "stretch", F.sum("begins").over(in_order).alias("visit_number"))
    )
    return (
        parts.join(numbers, ["fullvisitorid", "stretch"])
        .groupBy("fullvisitorid", "visit_number")
        .agg(
            F.timestamp_millis(F.min("lo")).alias("started_at"),
            F.timestamp_millis(F.max("hi")).alias("ended_at"),
            F.sum("n").alias("hits"),
            F.count_distinct(F.struct("visitId", "visitStartTime")).alias("stored_visits"),
            F.bool_or("confirmed").alias("confirmed"),
        )
    )


def utc_week_start(day: Column) -> Column:
    """Monday that starts the week of a date (computed on the date, so the time zone does not matter)."""
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)))


def visitor_weekly_retention(sessions: DataFrame) -> DataFrame:
    """Weekly cohorts: visitors whose first visit starts in a week, and how many visit again k weeks later.

    Weeks are UTC weeks starting on Monday, taken from ``visitStartTime``;
    rows without a visitor id or start time are left out. Per visitor, the
    set of weeks with a visit is built with a map-side combined
    ``collect_set``: its size is bounded by the number of weeks the data
    spans, not by the visitor's rows, so a visitor holding a large share of
    all rows costs no more than others. ``weeks_since`` 0 is the cohort
    itself, so its ``visitors`` equals ``cohort_visitors``.
    """
    week = utc_week_start(utc_day_of_epoch_seconds(F.col("visitStartTime")))
    known = sessions.where(F.col("fullvisitorid").isNotNull() & F.col("visitStartTime").isNotNull())
    weeks = known.groupBy("fullvisitorid").agg(F.collect_set(week).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = active.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / F.lit(7)).cast("int").alias("weeks_since")
    ).agg(F.count(F.lit(1)).alias("visitors"))
    # Tiny per-cohort frame (weeks squared rows at most): the cohort size is its week-0 count.
    cohort = Window.partitionBy("cohort_week")
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("visitors"))).over(cohort)
    return counts.select(
        "cohort_week",
        "weeks_since",
        "visitors",
        size.alias("cohort_visitors"),
        (F.col("visitors") / size).alias("retention"),
    )


def screen_transitions(sessions: DataFrame) -> DataFrame:
    """Steps between the screens of a visit's hits in time order, per platform, with exits to NULL.

    Each visit is ordered on its own; counts are combined per visit before they meet per pair of screens.
    """
    fields = F.transform(
        hit_view(["time", "hitNumber", "customDimensions"]),
        lambda h: F.struct(
            h["time"].alias("time"),
            h["hitNumber"].alias("hitNumber"),
            dim.first_dimension(h["customDimensions"], dim.SCREEN).alias("screen"),
        ),
    )
    visit = ["operatingSystem", *SESSION_KEY]
    rows = distinct_rows(sessions, ["operatingSystem", fields.alias("steps")])
    steps = rows.select(*visit, F.inline("steps")).where(F.col("screen").isNotNull())
    order = Window.partitionBy(*visit).orderBy("time", "hitNumber", "screen")
    pairs = steps.select(*visit, F.col("screen").alias("from_screen"), F.lead("screen").over(order).alias("to_screen"))
    per_visit = pairs.groupBy(*visit, "from_screen", "to_screen").agg(F.count(F.lit(1)).alias("n"))
    counts = per_visit.groupBy("operatingSystem", "from_screen", "to_screen").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("visits")
    )
    total = F.sum("transitions").over(Window.partitionBy("operatingSystem", "from_screen"))
    return counts.withColumn("share", F.col("transitions") / total)
