"""What users do between screens: chances of ordering, typical ways to abandon a checkout, time to confirm."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitpath.functions import dimensions as dim
from hitpath.functions.funnel import CONFIRMATION_SCREEN
from hitpath.operators.hits import SESSION_KEY, hit_screens
from hitpath.operators.sessions import distinct_rows, hit_view

CHECKOUT_SCREEN = "checkout"


def visit_screens(sessions: DataFrame) -> DataFrame:
    """(visit, ``time``, ``hitNumber``, ``screen``) of every hit with a screen; copies of a session row count once."""
    steps = F.transform(
        hit_view(["time", "hitNumber", "customDimensions"]),
        lambda h: F.struct(
            h["time"].alias("time"),
            h["hitNumber"].alias("hitNumber"),
            dim.first_dimension(h["customDimensions"], dim.SCREEN).alias("screen"),
        ),
    )
    rows = distinct_rows(sessions, [steps.alias("steps")])
    return rows.select(*SESSION_KEY, F.inline("steps")).where(F.col("screen").isNotNull())


# --- chance of ordering -------------------------------------------------------------


def screen_moves(sessions: DataFrame) -> DataFrame:
    """How often users move from ``screen`` to ``to``; NULL is where visits end."""
    order = Window.partitionBy(*SESSION_KEY).orderBy("time", "hitNumber", "screen")
    pairs = visit_screens(sessions).select("screen", F.lead("screen").over(order).alias("to"))
    return pairs.groupBy("screen", "to").agg(F.count("*").alias("moves"))


def order_chance(moves: DataFrame, folder: str, goal: str = CONFIRMATION_SCREEN, tolerance: float = 1e-6) -> DataFrame:
    """Per screen, all moves from it and the chance to reach ``goal`` before the visit ends.

    Moves are taken to depend on the current screen alone. The table of chances to be on a screen after ``n`` moves
    is joined with itself, which gives those after ``2 n``, until hardly any visit is still under way: the chance of
    that is at most ``tolerance`` times the chance found. Tables hold a row for each pair of screens and are written to
    ``folder``, so that plans stay short.
    """
    spark = moves.sparkSession
    total = F.sum("moves").over(Window.partitionBy("screen"))
    moves.withColumn("total", total).write.parquet(f"{folder}/moves")
    moves = spark.read.parquet(f"{folder}/moves")
    screens = moves.groupBy("screen").agg(F.first("total").alias("moves"))
    steps = moves.where(F.col("to").isNotNull() & (F.col("screen") != goal))
    steps = steps.select("screen", "to", (F.col("moves") / F.col("total")).alias("chance"))
    arrived = F.col("to") == goal
    turn, under_way = 0, True
    while under_way:
        steps.write.parquet(f"{folder}/steps-{turn}")
        steps = spark.read.parquet(f"{folder}/steps-{turn}")
        chances = steps.groupBy("screen").agg(
            F.coalesce(F.sum(F.when(arrived, F.col("chance"))), F.lit(0.0)).alias("order_chance"),
            F.coalesce(F.sum(F.when(~arrived, F.col("chance"))), F.lit(0.0)).alias("open"),
        )
        # screens that never lead to the goal are done once the open chance is next to nothing
        unsettled = F.col("open") > F.greatest(F.col("order_chance"), F.lit(1e-12)) * tolerance
        under_way = not chances.where(unsettled).isEmpty()
        further = steps.select(F.col("screen").alias("to"), F.col("to").alias("next"), F.col("chance").alias("then"))
        moved = steps.join(further, "to").select("screen", F.col("next").alias("to"), (F.col("chance") * F.col("then")).alias("chance"))
        steps = moved.unionAll(steps.where(arrived)).groupBy("screen", "to").agg(F.sum("chance").alias("chance"))
        turn += 1
    found = F.when(F.col("screen") == goal, 1.0).otherwise(F.coalesce("order_chance", F.lit(0.0)))
    return screens.join(chances, "screen", "left").select("screen", "moves", found.alias("order_chance"))


# --- abandoned checkouts -------------------------------------------------------------


def abandoned_paths(sessions: DataFrame) -> DataFrame:
    """``path``, the screens in time order, of every visit that reaches checkout and never confirms an order."""
    hits = F.sort_array(F.collect_list(F.struct("time", "hitNumber", "screen")))
    paths = visit_screens(sessions).groupBy(*SESSION_KEY).agg(hits["screen"].alias("path"))
    abandoned = F.array_contains("path", CHECKOUT_SCREEN) & ~F.array_contains("path", CONFIRMATION_SCREEN)
    return paths.where(abandoned).select("path")


def frequent_sequences(paths: DataFrame, min_share: float = 0.125) -> DataFrame:
    """Screen sequences that at least ``min_share`` of the paths contain, in order but not necessarily next to each other.

    ``paths`` is read more than once, so pass a stored table.
    """
    total = paths.count()
    schema = "sequence array<string>, length bigint, visits bigint, share double"
    if not total:
        return paths.sparkSession.createDataFrame([], schema)
    sets = paths.select(F.transform("path", lambda screen: F.array(screen)).alias("sequence"))
    miner = PrefixSpan(minSupport=min_share, maxPatternLength=2**31 - 1, sequenceCol="sequence")
    sequence = F.flatten("sequence")
    return miner.findFrequentSequentialPatterns(sets).select(
        sequence.alias("sequence"),
        F.size(sequence).cast("bigint").alias("length"),
        F.col("freq").alias("visits"),
        (F.col("freq") / total).alias("share"),
    )


# --- time to confirmation --------------------------------------------------------------


def time_to_confirmation_curve(sessions: DataFrame) -> DataFrame:
    """Share of visits still without a confirmation after each minute in which one confirms.

    Visits that end unconfirmed count as at risk until their last hit. Visits shrink to a minute and a flag before they
    meet, and the running sums go over one row per minute.
    """
    confirmed_at = F.when(F.col("screen") == CONFIRMATION_SCREEN, F.col("time"))
    visits = (
        hit_screens(sessions)
        .where(F.col("time").isNotNull())
        .groupBy(*SESSION_KEY)
        .agg(F.min(confirmed_at).alias("first"), F.max("time").alias("last"))
    )
    minute = F.floor(F.coalesce("first", "last") / 60_000).alias("minute")
    minutes = visits.groupBy(minute).agg(F.count("*").alias("visits"), F.count("first").alias("confirmed"))
    later = Window.partitionBy().orderBy(F.desc("minute"))
    minutes = minutes.withColumn("at_risk", F.sum("visits").over(later)).where("confirmed > 0")
    left = F.product(1 - F.col("confirmed") / F.col("at_risk")).over(Window.partitionBy().orderBy("minute"))
    return minutes.select("minute", "at_risk", "confirmed", left.alias("unconfirmed_share"))
