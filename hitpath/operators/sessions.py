"""Session-row operators: per-row hit views, distinct rows and per-row details."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitpath.functions import dimensions as dim
from hitpath.functions.rows import with_fingerprint
from hitpath.operators.hits import SESSION_KEY


def hit_view(fields: Sequence[str]) -> Column:
    """The row's hit array restricted to ``fields`` (an array of structs).

    Built with ``arrays_zip`` of the field arrays, so a scan feeding it only
    reads those hit fields.
    """
    return F.arrays_zip(*[F.col(f"hit.{f}").alias(f) for f in fields])


def with_hit_fields(sessions: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Session rows whose hits have only ``fields``.

    A stream hands whole micro-batches to ``foreachBatch``, so what they don't need must be left out before.
    """
    return sessions.withColumn("hit", hit_view(fields))


def hit_count(hits: Column | str = "hit") -> Column:
    """Number of hits of a row; 0 when the array is NULL."""
    c = F.col(hits) if isinstance(hits, str) else hits
    return F.coalesce(F.size(c), F.lit(0)).cast("bigint")


def distinct_rows(sessions: DataFrame, keep: Sequence[Column | str]) -> DataFrame:
    """One row per distinct session row (identical copies once), reduced to ``keep``.

    The fingerprint is taken over every stored column, then only the session
    key, the fingerprint and the ``keep`` expressions are de-duplicated, so
    heavy hit fields that ``keep`` does not use never enter the shuffle.
    """
    fp = with_fingerprint(sessions)
    return fp.select(*SESSION_KEY, "_fp", *keep).distinct().drop("_fp")


def first_screen_time_per_row(screen: str) -> Column:
    """Smallest hit time of the row among hits whose screen is exactly ``screen``; NULL if none."""
    hits = hit_view(["time", "customDimensions"])
    on_screen = F.filter(
        hits, lambda h: dim.first_dimension(h["customDimensions"], dim.SCREEN) == F.lit(screen)
    )
    return F.array_min(F.transform(on_screen, lambda h: h["time"]))


def has_screen(screen: str) -> Column:
    """Whether some hit of the row is on ``screen`` (exact text)."""
    return F.coalesce(
        F.exists(
            F.col("hit.customDimensions"),
            lambda dims: dim.first_dimension(dims, dim.SCREEN) == F.lit(screen),
        ),
        F.lit(False),
    )


def session_details(sessions: DataFrame) -> DataFrame:
    """Per session row: whether the address changed and the order id it carries.

    ``address_changed`` pools every longitude and latitude string of every
    hit (all entries, repeated indexes included), drops NULL and the
    sentinels ``''``, ``'N'``, ``'A'``, ``'NA'``, and is true when more than
    two distinct strings remain. ``transactionid`` is the smallest order-id
    value of the row. Row-local: no shuffle.
    """
    dims = dim.session_dimensions()
    return sessions.select(
        "fullvisitorid",
        "visitId",
        "visitStartTime",
        "operatingSystem",
        dim.address_changed(dims).alias("address_changed"),
        dim.smallest_order_id(dims).alias("transactionid"),
    )
