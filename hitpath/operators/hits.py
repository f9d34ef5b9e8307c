"""Unnesting the hit arrays of the session export.

Hits are unnested with ``inline(arrays_zip(hit.a, hit.b, ...))`` rather
than ``explode(hit)``: extracting each wanted field as an array before the
generator lets Parquet nested-schema pruning read only those hit fields
(free-text fields such as ``eventLabel`` can be kilobytes long).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitpath.functions import dimensions as dim

SESSION_KEY = ["fullvisitorid", "visitId", "visitStartTime"]
VISIT_KEY = ["fullvisitorid", "visitId"]

FLAT_SESSION_COLUMNS = ["fullvisitorid", "visitId", "visitNumber", "visitStartTime", "operatingSystem"]
FLAT_HIT_FIELDS = [
    "hitNumber",
    "time",
    "hour",
    "type",
    "eventCategory",
    "eventAction",
    "eventLabel",
    "transactionId",
]


def explode_hits(
    sessions: DataFrame,
    hit_fields: Sequence[str],
    session_columns: Sequence[str] = SESSION_KEY,
) -> DataFrame:
    """One row per hit with the chosen session columns and hit fields.

    A NULL or empty hit array yields no rows; a repeated session row repeats
    its hits. Only the listed hit fields are read from storage.
    """
    zipped = F.arrays_zip(*[F.col(f"hit.{f}").alias(f) for f in hit_fields])
    return sessions.select(*session_columns, F.inline(zipped))


def flatten_hits(sessions: DataFrame) -> DataFrame:
    """Flat hit rows with the visit's columns and the hit's scalar fields, unchanged."""
    return explode_hits(sessions, FLAT_HIT_FIELDS, FLAT_SESSION_COLUMNS)


def hit_dimensions(
    sessions: DataFrame,
    session_columns: Sequence[str] = SESSION_KEY,
    extra_hit_fields: Sequence[str] = (),
) -> DataFrame:
    """Typed screen, coordinates and order id of every hit.

    Each value is the first custom-dimension entry of its index in list
    order; coordinates are parsed leniently into doubles.
    """
    hits = explode_hits(sessions, ["time", *extra_hit_fields, "customDimensions"], session_columns)
    cd = F.col("customDimensions")
    return hits.select(
        *session_columns,
        "time",
        *extra_hit_fields,
        dim.first_dimension(cd, dim.SCREEN).alias("screen"),
        dim.parse_coordinate(dim.first_dimension(cd, dim.LONGITUDE)).alias("locationLon"),
        dim.parse_coordinate(dim.first_dimension(cd, dim.LATITUDE)).alias("locationLat"),
        dim.first_dimension(cd, dim.ORDER_ID).alias("transactionid"),
    )


def located_hits(hit_dims: DataFrame) -> DataFrame:
    """Hits with a latitude or a longitude; half points are kept."""
    return hit_dims.where(F.col("locationLat").isNotNull() | F.col("locationLon").isNotNull())


def hit_screens(
    sessions: DataFrame,
    session_columns: Sequence[str] = SESSION_KEY,
    extra_hit_fields: Sequence[str] = ("time",),
) -> DataFrame:
    """Every hit with its screen (first index-11 entry) and the chosen hit fields."""
    hits = explode_hits(sessions, [*extra_hit_fields, "customDimensions"], session_columns)
    return hits.select(
        *session_columns,
        *extra_hit_fields,
        dim.first_dimension("customDimensions", dim.SCREEN).alias("screen"),
    )


def dimension_pivot(sessions: DataFrame, names_by_index: Sequence[tuple[int, str]]) -> DataFrame:
    """One row per hit with a text column per (index, name) holding the first entry's value."""
    hits = explode_hits(sessions, ["hitNumber", "customDimensions"], SESSION_KEY)
    return hits.select(
        *SESSION_KEY,
        "hitNumber",
        *[dim.first_dimension("customDimensions", i).alias(n) for i, n in names_by_index],
    )


def session_order_ids(sessions: DataFrame, session_columns: Sequence[str] = SESSION_KEY) -> DataFrame:
    """One row per non-NULL order-id entry (index 36) of any hit, repeats included."""
    ids = dim.dimension_values(dim.session_dimensions(), [dim.ORDER_ID])
    return (
        sessions.select(*session_columns, F.explode(ids).alias("transactionid"))
        .where(F.col("transactionid").isNotNull())
    )
