"""Data-quality profiles of the session export and free-text search terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitpath.functions import dimensions as dim
from hitpath.functions.rows import with_fingerprint
from hitpath.functions.text import normalise_search_term
from hitpath.functions.funnel import SEARCH_SCREEN
from hitpath.operators.hits import SESSION_KEY
from hitpath.operators.sessions import distinct_rows, hit_count, hit_view


def _size(arr):
    return F.coalesce(F.size(arr), F.lit(0)).cast("bigint")


def _coordinate_profile(index: int) -> list:
    """Per-row counts describing the entries of one coordinate index."""
    lists = F.col("hit.customDimensions")
    entries = dim.dimension_values(dim.session_dimensions(lists), [index])
    parsed = F.transform(entries, lambda v: dim.parse_coordinate(v))
    without = F.size(
        F.filter(
            lists,
            lambda d: ~F.coalesce(F.exists(d, lambda e: e["index"] == F.lit(index)), F.lit(False)),
        )
    )
    na = _size(F.filter(entries, lambda v: v == F.lit("NA")))
    unparsable = _size(
        F.filter(
            F.arrays_zip(entries.alias("v"), parsed.alias("p")),
            lambda z: F.coalesce(z["v"] != F.lit("NA"), F.lit(True)) & z["p"].isNull(),
        )
    )
    zero = _size(F.filter(parsed, lambda p: p == F.lit(0.0)))
    total = _size(entries)
    return [
        F.coalesce(without, F.lit(0)).cast("bigint").alias(f"without_{index}"),
        total.alias(f"entries_{index}"),
        na.alias(f"na_{index}"),
        unparsable.alias(f"unparsable_{index}"),
        zero.alias(f"zero_{index}"),
    ]


def coordinate_quality(sessions: DataFrame) -> DataFrame:
    """Per coordinate index (18, 19), over hits of distinct rows: hits without it and entry classes.

    Each row is profiled in place; only the small per-row counts are
    de-duplicated and summed.
    """
    cols = []
    for index in (dim.LONGITUDE, dim.LATITUDE):
        cols += _coordinate_profile(index)
    rows = distinct_rows(sessions, cols)
    sums = rows.agg(*[F.sum(c).cast("bigint").alias(c) for c in rows.columns if c not in SESSION_KEY])
    per_index = [
        F.struct(
            F.lit(i).cast("bigint").alias("dim_index"),
            F.coalesce(F.col(f"without_{i}"), F.lit(0)).alias("hits_without"),
            F.coalesce(F.col(f"entries_{i}"), F.lit(0)).alias("entries"),
            F.coalesce(F.col(f"na_{i}"), F.lit(0)).alias("na"),
            F.coalesce(F.col(f"unparsable_{i}"), F.lit(0)).alias("unparsable"),
            F.coalesce(F.col(f"zero_{i}"), F.lit(0)).alias("zero"),
        )
        for i in (dim.LONGITUDE, dim.LATITUDE)
    ]
    out = sums.select(F.inline(F.array(*per_index)))
    return out.withColumn(
        "valid", F.col("entries") - F.col("na") - F.col("unparsable") - F.col("zero")
    )


def hits_out_of_order(sessions: DataFrame) -> DataFrame:
    """Distinct rows whose hit array has a time smaller than the element before it."""
    times = F.col("hit.time")
    n = F.size(times)
    decreases = F.zip_with(
        F.slice(times, 2, F.greatest(n - 1, F.lit(0))),
        F.slice(times, 1, F.greatest(n - 1, F.lit(0))),
        lambda later, earlier: F.coalesce(later < earlier, F.lit(False)),
    )
    inversions = F.size(F.filter(decreases, lambda d: d)).cast("bigint")
    rows = distinct_rows(
        sessions.where(F.size("hit") > 1),
        [hit_count().alias("hits"), inversions.alias("inversions")],
    )
    return rows.where(F.col("inversions") > 0).select(*SESSION_KEY, "hits", "inversions")


def hourly_hits_by_screen(sessions: DataFrame) -> DataFrame:
    """Hits and distinct visits per (hour of day, screen), over hits of distinct rows."""
    hits = hit_view(["hour", "customDimensions"])
    pairs = F.transform(
        hits,
        lambda h: F.struct(
            h["hour"].alias("hour"), dim.first_dimension(h["customDimensions"], dim.SCREEN).alias("screen")
        ),
    )
    rows = distinct_rows(sessions, [pairs.alias("pairs")])
    exploded = rows.select(*SESSION_KEY, F.inline("pairs"))
    return exploded.groupBy("hour", "screen").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct(F.struct(*SESSION_KEY)).alias("sessions"),
    )


def top_search_terms(sessions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent normalised search texts, with hits and distinct visitors."""
    hits = hit_view(["eventLabel", "customDimensions"])
    searches = F.filter(
        hits,
        lambda h: (dim.first_dimension(h["customDimensions"], dim.SCREEN) == F.lit(SEARCH_SCREEN))
        & h["eventLabel"].isNotNull(),
    )
    labels = F.transform(searches, lambda h: h["eventLabel"])
    fp = with_fingerprint(sessions)
    per_row = fp.select(*SESSION_KEY, "_fp", labels.alias("labels")).where(F.size("labels") > 0)
    rows = per_row.distinct()
    terms = rows.select("fullvisitorid", F.explode("labels").alias("label")).select(
        "fullvisitorid", normalise_search_term(F.col("label")).alias("term")
    ).where(F.col("term") != "")
    counts = terms.groupBy("term").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("fullvisitorid").alias("visitors")
    )
    top = counts.orderBy(F.desc("hits"), F.asc("term")).limit(k)
    ranked = Window.orderBy(F.desc("hits"), F.asc("term"))
    return top.select(F.row_number().over(ranked).cast("bigint").alias("rank"), "term", "hits", "visitors")
