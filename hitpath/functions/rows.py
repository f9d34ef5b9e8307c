"""Row identity for de-duplicating loaded-twice rows without shuffling them whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_fingerprint(columns: Sequence[str]) -> Column:
    """SHA-256 of the given columns written as JSON, nested values and NULLs included.

    JSON keeps field names, array bounds and NULLs apart from empty values, so only
    identical rows share a fingerprint. Rows are de-duplicated on their natural key plus
    the fingerprint, which travels through the shuffle instead of the hit array.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return F.sha2(F.to_json(row, {"ignoreNullFields": "false"}), 256)


def with_fingerprint(df: DataFrame, name: str = "_fp") -> DataFrame:
    """Add the fingerprint of all current columns as ``name``."""
    return df.withColumn(name, row_fingerprint(df.columns))
