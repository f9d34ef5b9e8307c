"""The located funnel journey of each visit and its consecutive-step pairs.

A journey row is a hit on a funnel screen that carries at least one
coordinate. Steps are numbered per session key (visitor, visit id, start
time) with ``rank`` over hit time, so equal times share a step and leave a
gap: times 0, 10, 10, 20 give steps 1, 2, 2, 4. Step ``n`` pairs with every
row of step ``n + 1``; with that example step 1 pairs twice and the two
step-2 rows not at all, which is why pairing is an equi-join on
``step + 1`` and not ``lead``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitpath.functions.funnel import FUNNEL_STAGES, points_differ, stage_of
from hitpath.operators.hits import SESSION_KEY, hit_dimensions, located_hits

JOURNEY_COLUMNS = [
    *SESSION_KEY,
    "time",
    "screen",
    "locationLon",
    "locationLat",
    "transactionid",
    "step",
]

PAIR_COLUMNS = [
    *SESSION_KEY,
    "step",
    "time",
    "locationLon",
    "locationLat",
    "next_time",
    "next_locationLon",
    "next_locationLat",
]

SCOPES = ("session", "visitor")

#: Rows of one visitor and step that stay together when the pairs of a large visitor are made.
BLOCK_ROWS = 1000
#: Tasks that make the pairs. Spark would choose their number by the rows it moves, of which the pairs are many times more.
PAIR_TASKS = 200


def funnel_hits(hit_dims: DataFrame, stages: Mapping[str, str] = FUNNEL_STAGES) -> DataFrame:
    """Located hits on a funnel screen (raw screen tested before any ranking)."""
    return located_hits(hit_dims).where(F.col("screen").isin(*stages.keys()))


def user_journey(sessions: DataFrame, stages: Mapping[str, str] = FUNNEL_STAGES) -> DataFrame:
    """Journey rows with ``screen`` replaced by the funnel stage and a per-session ``step``.

    Copies of a session row add journey rows to the same key, so they also
    count when steps are numbered.
    """
    rows = funnel_hits(hit_dimensions(sessions), stages)
    by_session = Window.partitionBy(*SESSION_KEY).orderBy("time")
    return rows.select(
        *SESSION_KEY,
        "time",
        stage_of(F.col("screen"), stages).alias("screen"),
        "locationLon",
        "locationLat",
        "transactionid",
        F.rank().over(by_session).cast("bigint").alias("step"),
    )


def _successors(journey: DataFrame, scope: str, *more: Column) -> DataFrame:
    """Journey rows renamed as the ``next_*`` side, keyed by the step they follow, with ``more`` columns of theirs."""
    key = SESSION_KEY if scope == "session" else ["fullvisitorid"]
    succ = journey
    if scope == "visitor":
        succ = succ.where(F.col("visitStartTime").isNotNull())
    return succ.select(
        *key,
        (F.col("step") - 1).alias("step"),
        F.col("time").alias("next_time"),
        F.col("locationLon").alias("next_locationLon"),
        F.col("locationLat").alias("next_locationLat"),
        *more,
    )


def _session_step_pairs(journey: DataFrame, how: str) -> DataFrame:
    """Session-scope pairs from one pass over the journey.

    The rows of step ``n + 1`` are gathered with a range frame over ``step``
    in the session's own window partition, which the step numbering has
    already shuffled, and exploded into pairs. No second copy of the journey
    and no join shuffle are needed, and the output is the equi-join's: a row
    pairs with every row of the next step, and a NULL key part never pairs.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    following_step = Window.partitionBy(*SESSION_KEY).orderBy("step").rangeBetween(1, 1)
    successor = F.struct(
        F.col("time").alias("next_time"),
        F.col("locationLon").alias("next_locationLon"),
        F.col("locationLat").alias("next_locationLat"),
    )
    keyed = F.lit(True)
    for part in SESSION_KEY:
        keyed = keyed & F.col(part).isNotNull()
    rows = journey if how == "left" else journey.where(keyed)
    nexts = F.when(keyed, F.collect_list(successor).over(following_step))
    explode = F.explode_outer if how == "left" else F.explode
    others = [c for c in journey.columns if c not in (*SESSION_KEY, "step")]
    gathered = rows.select(*SESSION_KEY, "step", *others, nexts.alias("_nexts"))
    return gathered.select(*SESSION_KEY, "step", *others, explode("_nexts").alias("_next")).select(
        *SESSION_KEY, "step", *others, "_next.*"
    )


def _visitor_step_pairs(journey: DataFrame, block_rows: int) -> DataFrame:
    """Visitor-scope pairs, with the pairs of a large (visitor, step) spread over many tasks.

    The rows on both sides of such a key are dealt into blocks of about ``block_rows``. Every block of one side meets
    every block of the other under a key of its own, so no key makes many more than ``block_rows`` squared pairs, and each
    row is repeated once for each block of the other side. Most keys have one block a side. The later rows of a block
    are gathered in one array, so that a pair costs a step through it and not a joined row.
    """
    key = ["fullvisitorid", "step"]
    whole_row = F.xxhash64("visitId", "visitStartTime", "time", "locationLon", "locationLat", "transactionid")
    following = _successors(journey, "visitor", whole_row.alias("_row"))
    rows = journey.groupBy(*key).agg(F.count("*").alias("n"), F.lit(0).cast("bigint").alias("m"))
    nexts = following.groupBy(*key).agg(F.lit(0).cast("bigint").alias("n"), F.count("*").alias("m"))
    blocks = lambda name: F.ceil(F.sum(name) / block_rows).alias(name)
    large = rows.unionAll(nexts).groupBy(*key).agg(blocks("n"), blocks("m")).where("n > 0 and m > 0 and n + m > 2")

    def dealt(side: DataFrame, own: str, other: str, row: Column) -> DataFrame:
        """``side`` with a block number of its own and one for each block of the other side."""
        cut = side.join(large, key, "left")
        own_block = F.pmod(row, F.coalesce(own, F.lit(1)))
        all_others = F.sequence(F.lit(0).cast("bigint"), F.coalesce(other, F.lit(1)) - 1)
        return cut.withColumn(f"_{own}", own_block).withColumn(f"_{other}", F.explode(all_others)).drop("n", "m")

    left = dealt(journey, "n", "m", whole_row)
    right = dealt(following, "m", "n", F.col("_row"))
    met = [*key, "_n", "_m"]
    later = F.struct("next_time", "next_locationLon", "next_locationLat")
    gathered = right.repartition(PAIR_TASKS, *met).groupBy(*met).agg(F.collect_list(later).alias("_nexts"))
    joined = left.repartition(PAIR_TASKS, *met).join(gathered, met)
    others = [c for c in journey.columns if c not in key]
    return joined.select(*key, *others, F.explode("_nexts").alias("_next")).select(*key, *others, "_next.*")


def step_pairs(journey: DataFrame, scope: str = "session", how: str = "inner", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pair each journey row with every row of the next step.

    ``scope="session"`` pairs within one session key. ``scope="visitor"``
    takes the successor from any session of the same visitor (a cross-visit
    pairing whose size grows with the square of a visitor's sessions;
    :func:`successor_changes` counts the same pairs in linear size). ``how="left"``
    keeps rows without a successor, with NULL ``next_*`` columns.
    """
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}")
    if scope == "session":
        return _session_step_pairs(journey, how)
    if how == "inner":
        return _visitor_step_pairs(journey, block_rows)
    return journey.join(_successors(journey, scope), ["fullvisitorid", "step"], how)


def successor_changes(journey: DataFrame) -> DataFrame:
    """Each journey row with its numbers of ``changed`` and ``unchanged`` successors in any of the visitor's visits.

    Successors are the visitor's rows of the next step, in visits with a start time. They are counted per (visitor,
    step) and per (visitor, step, point) first, so the work grows with the rows and not with their pairs.
    """
    point = ["locationLon", "locationLat"]
    complete = F.col("locationLon").isNotNull() & F.col("locationLat").isNotNull()
    following = journey.where(F.col("visitStartTime").isNotNull()).withColumn("step", F.col("step") - 1)
    per_point = following.groupBy("fullvisitorid", "step", *point).agg(F.count(F.lit(1)).alias("_same"))
    per_step = per_point.groupBy("fullvisitorid", "step").agg(
        F.sum("_same").alias("_all"), F.coalesce(F.sum(F.when(complete, F.col("_same"))), F.lit(0)).alias("_complete")
    )
    rows = journey.join(per_step, ["fullvisitorid", "step"], "left").join(
        per_point.where(complete), ["fullvisitorid", "step", *point], "left"
    )
    changed = F.when(complete, F.col("_complete") - F.coalesce("_same", F.lit(0)))
    return (
        rows.withColumn("changed", F.coalesce(changed, F.lit(0)))
        .withColumn("unchanged", F.coalesce("_all", F.lit(0)) - F.col("changed"))
        .drop("_all", "_complete", "_same")
    )


def distinct_journey_points(journey: DataFrame) -> DataFrame:
    """Distinct (visit, time, order id, point) of journey rows, with ``rows``, the number of rows each stands for.

    All columns are made to depend on the count. Filters on them then stay above the grouping, so that
    several results derived from it share one scan and one shuffle.
    """
    keys = [*SESSION_KEY, "time", "transactionid", "locationLon", "locationLat"]
    counted = journey.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(*(F.when(F.col("rows") > 0, F.col(key)).alias(key) for key in keys), "rows")


def _changed_steps(journey: DataFrame, scope: str) -> DataFrame:
    """Per-step rows (scope key and ``step``) whose pair with step ``n + 1`` holds a ``Changed`` pair.

    Linear alternative to materialising the pairs: per (scope key, step)
    keep the smallest and largest latitude and longitude of its complete
    points. Some pair of steps ``n`` and ``n + 1`` has two different complete
    points unless both steps hold exactly one and the same point, which is
    when all four ranges collapse onto the same values.

    Only the journey's session key, ``time`` and coordinates are used; the
    step is numbered here, so its row-level window is never run. Journey
    rows are first combined map-side into one row per (session key, time)
    holding the row count and the point ranges, so copies of a visit and
    rows sharing a time collapse before any shuffle. Each such row is one
    step: its number is one plus the rows at earlier times (what ``rank``
    over time gives), a running sum whose window only sees the visit's
    distinct times. A hot visit or a visit loaded many times therefore
    costs no more than its distinct hit times. Step ``n + 1`` is then found
    with ``lead`` over the per-step rows of the key (the next step with a
    complete point, kept only when it is ``n + 1``). In visitor scope the
    per-session steps are combined per (visitor, step), and the successor
    side only counts visits with a start time. As in the pair join, rows
    with a NULL key part never pair. ``journey`` may also be the result of
    :func:`distinct_journey_points`.
    """
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}")
    key = SESSION_KEY if scope == "session" else ["fullvisitorid"]
    lat, lon = F.col("locationLat"), F.col("locationLon")
    complete = lat.isNotNull() & lon.isNotNull()
    per_time = journey.groupBy(*SESSION_KEY, "time").agg(
        (F.sum("rows") if "rows" in journey.columns else F.count(F.lit(1))).alias("rows"),
        F.min(F.when(complete, lat)).alias("lat_lo"),
        F.max(F.when(complete, lat)).alias("lat_hi"),
        F.min(F.when(complete, lon)).alias("lon_lo"),
        F.max(F.when(complete, lon)).alias("lon_hi"),
    )
    ranges = ["lat_lo", "lat_hi", "lon_lo", "lon_hi"]
    earlier = Window.partitionBy(*SESSION_KEY).orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    step = (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) + F.lit(1)).cast("bigint")
    stepped = per_time.select(*SESSION_KEY, step.alias("step"), *ranges)
    # Steps pair on equal keys, so a NULL key part never pairs.
    stepped = stepped.where(F.col("lat_lo").isNotNull())
    for part in key:
        stepped = stepped.where(F.col(part).isNotNull())
    if scope == "session":
        successor = {name: name for name in ranges}
        per_step = stepped
    else:
        starts = F.col("visitStartTime").isNotNull()
        successor = {name: f"succ_{name}" for name in ranges}
        per_step = stepped.groupBy(*key, "step").agg(
            F.min("lat_lo").alias("lat_lo"),
            F.max("lat_hi").alias("lat_hi"),
            F.min("lon_lo").alias("lon_lo"),
            F.max("lon_hi").alias("lon_hi"),
            F.min(F.when(starts, F.col("lat_lo"))).alias("succ_lat_lo"),
            F.max(F.when(starts, F.col("lat_hi"))).alias("succ_lat_hi"),
            F.min(F.when(starts, F.col("lon_lo"))).alias("succ_lon_lo"),
            F.max(F.when(starts, F.col("lon_hi"))).alias("succ_lon_hi"),
        )
    following = Window.partitionBy(*key).orderBy("step")
    paired = per_step.select(
        *key,
        "step",
        *ranges,
        F.lead("step").over(following).alias("next_step"),
        *[F.lead(src).over(following).alias(f"next_{name}") for name, src in successor.items()],
    ).where((F.col("next_step") == F.col("step") + 1) & F.col("next_lat_lo").isNotNull())
    # The complete points of both steps are one and the same point.
    one_point = (
        (F.col("lat_lo") == F.col("lat_hi"))
        & (F.col("lon_lo") == F.col("lon_hi"))
        & (F.col("next_lat_lo") == F.col("next_lat_hi"))
        & (F.col("next_lon_lo") == F.col("next_lon_hi"))
        & (F.col("lat_lo") == F.col("next_lat_lo"))
        & (F.col("lon_lo") == F.col("next_lon_lo"))
    )
    return paired.where(~one_point).select(*key, "step")


def changed_step_keys(journey: DataFrame, scope: str = "session") -> DataFrame:
    """Distinct visitors with at least one ``Changed`` consecutive-step pair (see ``_changed_steps``)."""
    return _changed_steps(journey, scope).select("fullvisitorid").distinct()


def changed_sessions(journey: DataFrame) -> DataFrame:
    """Distinct session keys with at least one ``Changed`` consecutive-step pair within the session."""
    return _changed_steps(journey, "session").select(*SESSION_KEY).distinct()


def flagged_pairs(pairs: DataFrame) -> DataFrame:
    """Add ``changed`` (boolean) to step pairs: complete points that differ."""
    return pairs.withColumn(
        "changed",
        points_differ(
            F.col("locationLon"), F.col("locationLat"), F.col("next_locationLon"), F.col("next_locationLat")
        ),
    )
