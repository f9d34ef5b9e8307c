"""Column expressions over a hit's custom dimensions.

A hit carries its custom dimensions as an unordered list of
``struct<index: bigint, value: string>``; an index may be absent or occur
more than once. All helpers are built-in higher-order functions, so they
run in the JVM next to the scan and need no Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indexes of the custom dimensions the analyses read.
SCREEN = 11
COUNTRY = 15
CITY = 16
LONGITUDE = 18
LATITUDE = 19
PAYMENT_PROVIDER = 25
ORDER_ID = 36

# Coordinate texts that mean "no value" when coordinate strings are pooled per visit.
COORDINATE_SENTINELS = ("", "N", "A", "NA")


#: A decimal number with an optional sign and exponent, and nothing else.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_dimension(dims: Column | str, index: int) -> Column:
    """Value of the first entry with ``index`` in list order; NULL if none or the list is NULL.

    Uses the list's ``index`` and ``value`` field arrays with
    ``array_position``, which stays inside generated code (no lambda).
    """
    d = _col(dims)
    position = F.array_position(d["index"], F.lit(index))
    return F.get(d["value"], (position - 1).cast("int"))


def dimension_values(dims: Column | str, indexes: Iterable[int]) -> Column:
    """All values (repeats included, list order) of entries whose index is in ``indexes``."""
    wanted = [F.lit(i) for i in indexes]
    return F.transform(
        F.filter(_col(dims), lambda d: d["index"].isin(*wanted)),
        lambda d: d["value"],
    )


def parse_coordinate(text: Column | str) -> Column:
    """Read a coordinate text as a double.

    Surrounding blanks are ignored; text that is not a decimal number (``NA``, ``null``, ``NaN``, ``1.5d``,
    empty) becomes NULL instead of failing the job.
    """
    number = F.trim(_col(text))
    return F.when(number.rlike(DECIMAL_NUMBER), number.try_cast("double"))


def session_dimensions(dim_lists: Column | str = "hit.customDimensions") -> Column:
    """Every custom-dimension entry of every hit of a session row, pooled in one list.

    ``dim_lists`` is the array of per-hit lists (``hit.customDimensions``),
    which lets the scan read only that hit field. Hits whose list is NULL are
    skipped; a NULL hit array gives NULL, which callers treat as "no entries".
    """
    return F.flatten(F.filter(_col(dim_lists), lambda dims: dims.isNotNull()))


def pooled_coordinate_strings(dims: Column) -> Column:
    """Distinct longitude and latitude strings of a pooled entry list, without sentinels.

    Values are compared as text, so ``45.5`` and ``45.50`` are two strings.
    """
    sentinels = [F.lit(s) for s in COORDINATE_SENTINELS]
    kept = F.filter(
        dims,
        lambda d: d["index"].isin(F.lit(LONGITUDE), F.lit(LATITUDE))
        & d["value"].isNotNull()
        & ~d["value"].isin(*sentinels),
    )
    return F.array_distinct(F.transform(kept, lambda d: d["value"]))


def address_changed(dims: Column) -> Column:
    """True when a session's pooled coordinate strings number more than two."""
    return F.coalesce(F.size(pooled_coordinate_strings(dims)) > 2, F.lit(False))


def smallest_order_id(dims: Column) -> Column:
    """The smallest (code-point order) non-NULL order-id value of a pooled entry list."""
    return F.array_min(
        F.filter(dimension_values(dims, [ORDER_ID]), lambda v: v.isNotNull())
    )
