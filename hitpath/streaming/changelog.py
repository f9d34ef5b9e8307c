"""Append-only change logs for micro-batch output, read back as "latest row per key".

A streaming query in update mode emits, per micro-batch, the new value of every key it touched. The log keeps each
micro-batch as a batch of its own, so a stop during a write or a replay after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitpath.streaming.batches import BATCH, read_batches, write_batch


class Changelog:
    """A folder of micro-batch outputs keyed by batch id."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def writer(self) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that stores each micro-batch."""
        path = self.path

        def write(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch, path, batch_id)

        return write

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Every stored row with its ``_batch`` column, each batch once."""
        return read_batches(spark, self.path, self.schema)

    def read_latest(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame:
        """Per key, the rows written by the highest batch that wrote that key.

        For update-mode aggregates this is the key's current value; for
        outputs that replace a key's whole row set it is the current set.
        """
        rows = self.read_all(spark).alias("r")
        latest = rows.groupBy(*keys).agg(F.max(BATCH).alias("_top")).alias("l")
        cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"l.{k}")) for k in keys]
        cond.append(F.col(f"r.{BATCH}") == F.col("l._top"))
        return rows.join(latest, cond, "left_semi").drop(BATCH)
