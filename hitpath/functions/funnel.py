"""Funnel stages and location-change flags."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Funnel screens and the stage each one belongs to.
FUNNEL_STAGES: Mapping[str, str] = {
    "home": "Home",
    "shop_list": "Home",
    "checkout": "Checkout",
    "order_confirmation": "Order Confirmation",
}

HOME_SCREEN = "home"
CONFIRMATION_SCREEN = "order_confirmation"
CHECKOUT_SCREEN = "checkout"
SEARCH_SCREEN = "search"

CHANGED = "Changed"
UNCHANGED = "Unchanged"


def stage_of(screen: Column, stages: Mapping[str, str] = FUNNEL_STAGES) -> Column:
    """The funnel stage of a raw screen name (exact text); NULL for other screens."""
    by_stage: dict[str, list[str]] = {}
    for name, stage in stages.items():
        by_stage.setdefault(stage, []).append(name)
    expr = None
    for stage, names in by_stage.items():
        cond = screen.isin(*names)
        expr = F.when(cond, F.lit(stage)) if expr is None else expr.when(cond, F.lit(stage))
    return expr


def full_point(lon: Column, lat: Column) -> Column:
    return lon.isNotNull() & lat.isNotNull()


def points_differ(lon: Column, lat: Column, next_lon: Column, next_lat: Column) -> Column:
    """True only when all four coordinates are present and one differs numerically."""
    return (
        full_point(lon, lat)
        & full_point(next_lon, next_lat)
        & ((lon != next_lon) | (lat != next_lat))
    )


def change_flag(lon: Column, lat: Column, next_lon: Column, next_lat: Column) -> Column:
    """``Changed`` when the two points are complete and differ, else ``Unchanged``.

    A missing coordinate on either side gives ``Unchanged`` even when the
    other axis moved.
    """
    return F.when(points_differ(lon, lat, next_lon, next_lat), F.lit(CHANGED)).otherwise(
        F.lit(UNCHANGED)
    )
