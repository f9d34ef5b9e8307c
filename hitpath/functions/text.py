"""Text normalisation for free-text hit fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_search_term(text: Column) -> Column:
    """Trim, collapse inner white-space runs to one space and lower-case.

    Accents and other characters are kept; an all-blank text becomes ``''``.
    """
    collapsed = F.regexp_replace(text, r"\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))
