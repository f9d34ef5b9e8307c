"""Calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
MICROS_PER_DAY = 86_400_000_000


def utc_day_of_epoch_seconds(seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_day_of_timestamp(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever ``spark.sql.session.timeZone`` is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Signed difference of two timestamps in seconds, with fractions."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
