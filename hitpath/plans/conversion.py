"""Funnel reach, conversion and time to the order confirmation screen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitpath.functions import dimensions as dim
from hitpath.functions.funnel import CHECKOUT_SCREEN, CONFIRMATION_SCREEN, HOME_SCREEN
from hitpath.functions.timeparts import utc_day_of_epoch_seconds
from hitpath.operators.hits import SESSION_KEY
from hitpath.operators.sessions import first_screen_time_per_row, has_screen, hit_view

MS_PER_MINUTE = 60000


def first_screen_hit(sessions: DataFrame, screen: str = CONFIRMATION_SCREEN) -> DataFrame:
    """Per session key, the smallest time of a hit on ``screen`` over all rows of that key.

    Each row is reduced to its own earliest matching time in place, then a
    grouped minimum (combined map-side) merges the rows of a key. Keys
    without such a hit give no row.
    """
    per_row = sessions.select(*SESSION_KEY, first_screen_time_per_row(screen).alias("time"))
    return per_row.where(F.col("time").isNotNull()).groupBy(*SESSION_KEY).agg(F.min("time").alias("time"))


def first_confirmation_hit(sessions: DataFrame) -> DataFrame:
    """Time of each visit's first order confirmation hit."""
    return first_screen_hit(sessions, CONFIRMATION_SCREEN)


def avg_minutes_to_screen(sessions: DataFrame, screen: str = CONFIRMATION_SCREEN) -> DataFrame:
    """Mean minutes to the first hit on ``screen`` over visits that reach it, rounded half up.

    One row; NULL when no visit reaches the screen.
    """
    firsts = first_screen_hit(sessions, screen)
    return firsts.agg(F.round(F.avg("time") / F.lit(MS_PER_MINUTE), 0).alias("avg_time_mins"))


def avg_minutes_to_confirmation(sessions: DataFrame) -> DataFrame:
    return avg_minutes_to_screen(sessions, CONFIRMATION_SCREEN)


def minutes_to_confirmation_by_os(sessions: DataFrame) -> DataFrame:
    """Per operating system: visits reaching confirmation and their mean minutes to it."""
    per_row = sessions.select(
        "operatingSystem", *SESSION_KEY, first_screen_time_per_row(CONFIRMATION_SCREEN).alias("time")
    )
    per_visit = (
        per_row.where(F.col("time").isNotNull())
        .groupBy("operatingSystem", *SESSION_KEY)
        .agg(F.min("time").alias("time"))
    )
    return per_visit.groupBy("operatingSystem").agg(
        F.count(F.lit(1)).alias("visits"),
        F.round(F.avg("time") / F.lit(MS_PER_MINUTE), 0).alias("avg_time_mins"),
    )


def approx_confirmation_time_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of minutes to the first confirmation (rank error 1/accuracy)."""
    minutes = first_confirmation_hit(sessions).select((F.col("time") / F.lit(MS_PER_MINUTE)).alias("m"))
    q = F.percentile_approx("m", [0.5, 0.9, 0.99], accuracy)
    return minutes.agg(q.alias("q")).select(
        F.get("q", 0).cast("double").alias("p50"),
        F.get("q", 1).cast("double").alias("p90"),
        F.get("q", 2).cast("double").alias("p99"),
    )


def conversion_rate_by_os(sessions: DataFrame) -> DataFrame:
    """Share of visits per operating system with an order confirmation hit."""
    per_visit = sessions.groupBy("operatingSystem", *SESSION_KEY).agg(
        F.bool_or(has_screen(CONFIRMATION_SCREEN)).alias("converted")
    )
    return per_visit.groupBy("operatingSystem").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("converted").alias("converted"),
    ).withColumn("conversion_rate", F.col("converted") / F.col("sessions"))


def funnel_stage_reach(sessions: DataFrame, screen_stages: DataFrame) -> DataFrame:
    """Visits reaching each stage of the ``screen_stages`` lookup; 0 for stages never reached.

    Each row contributes its distinct screens.
    """
    screens = F.array_distinct(
        F.transform(
            F.col("hit.customDimensions"), lambda dims: dim.first_dimension(dims, dim.SCREEN)
        )
    )
    seen = sessions.select(*SESSION_KEY, F.explode(screens).alias("screen")).where(
        F.col("screen").isNotNull()
    )
    reached = seen.join(screen_stages.select("screen", "stage"), "screen").select("stage", *SESSION_KEY).distinct()
    counts = reached.groupBy("stage").agg(F.count(F.lit(1)).alias("sessions"))
    stages = screen_stages.select("stage").distinct()
    return stages.join(counts, "stage", "left").select(
        "stage", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions")
    )


def checkout_abandonment_by_day(sessions: DataFrame) -> DataFrame:
    """Per UTC start day: visits reaching checkout and those that never confirmed."""
    per_visit = sessions.groupBy(*SESSION_KEY).agg(
        F.bool_or(has_screen(CHECKOUT_SCREEN)).alias("checkout"),
        F.bool_or(has_screen(CONFIRMATION_SCREEN)).alias("confirmed"),
    )
    return (
        per_visit.where("checkout")
        .groupBy(utc_day_of_epoch_seconds(F.col("visitStartTime")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("checkout_visits"),
            F.count_if(~F.col("confirmed")).alias("abandoned"),
        )
        .withColumn("abandonment_rate", F.col("abandoned") / F.col("checkout_visits"))
    )


def payment_provider_conversion(sessions: DataFrame) -> DataFrame:
    """Per payment provider chosen on a checkout hit: visits and how many confirmed an order."""
    hits = hit_view(["customDimensions"])
    checkout_hits = F.filter(
        hits,
        lambda h: dim.first_dimension(h["customDimensions"], dim.SCREEN) == F.lit(CHECKOUT_SCREEN),
    )
    providers = F.array_distinct(
        F.flatten(
            F.transform(
                checkout_hits,
                lambda h: F.coalesce(
                    dim.dimension_values(h["customDimensions"], [dim.PAYMENT_PROVIDER]),
                    F.array().cast("array<string>"),
                ),
            )
        )
    )
    per_row = sessions.select(
        *SESSION_KEY,
        F.array_sort(F.filter(providers, lambda p: p.isNotNull())).alias("providers"),
        has_screen(CONFIRMATION_SCREEN).alias("converted"),
    )
    # A set of sorted per-row arrays: copies of a row collapse in the map-side buffer.
    per_visit = per_row.groupBy(*SESSION_KEY).agg(
        F.array_distinct(F.flatten(F.collect_set("providers"))).alias("providers"),
        F.bool_or("converted").alias("converted"),
    )
    return (
        per_visit.select(F.explode("providers").alias("provider"), "converted")
        .groupBy("provider")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_if("converted").alias("converted"))
        .withColumn("conversion_rate", F.col("converted") / F.col("visits"))
    )


def _screen_times(screen: str) -> Column:
    """Times of the row's hits whose screen is exactly ``screen`` (an array, in hit order)."""
    hits = hit_view(["time", "customDimensions"])
    on_screen = F.filter(
        hits, lambda h: dim.first_dimension(h["customDimensions"], dim.SCREEN) == F.lit(screen)
    )
    return F.transform(on_screen, lambda h: h["time"])


def funnel_order_reach(sessions: DataFrame) -> DataFrame:
    """Per UTC start day and platform: visits, and those passing home, checkout and confirmation in order.

    A visit is a platform and session key, pooled over all its rows.
    ``reached_home``: it has a home hit. ``reached_checkout``: some checkout
    hit is at or after its first home hit. ``reached_confirmation``: some
    order confirmation hit is at or after such a checkout hit, that is, a
    checkout hit lies between the first home hit and the last confirmation
    hit. Equal times count as in order.

    Each row is reduced in place to its first home time, last confirmation
    time and distinct checkout times. One grouping pools them per visit, where
    copies of a row add nothing, so hit arrays never cross the network.
    """
    checkouts = F.array_sort(F.array_distinct(_screen_times(CHECKOUT_SCREEN)))
    per_row = sessions.select(
        "operatingSystem",
        *SESSION_KEY,
        F.array_min(_screen_times(HOME_SCREEN)).alias("home"),
        F.when(F.size(checkouts) > 0, checkouts).alias("checkouts"),
        F.array_max(_screen_times(CONFIRMATION_SCREEN)).alias("confirmation"),
    )
    visits = per_row.groupBy("operatingSystem", *SESSION_KEY).agg(
        F.min("home").alias("home"),
        F.flatten(F.collect_set("checkouts")).alias("checkouts"),
        F.max("confirmation").alias("confirmation"),
    )
    return visits.groupBy(utc_day_of_epoch_seconds(F.col("visitStartTime")).alias("day"), "operatingSystem").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count("home").alias("reached_home"),
        F.count_if(F.exists("checkouts", lambda t: t >= F.col("home"))).alias("reached_checkout"),
        F.count_if(F.exists("checkouts", lambda t: t.between(F.col("home"), F.col("confirmation")))).alias(
            "reached_confirmation"
        ),
    )
