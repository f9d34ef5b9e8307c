"""Loading raw files into clean tables, with a quarantine for rows that cannot be keyed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.sources.tables import BACKEND_ORDERS_SCHEMA, read_parquet


def split_backend_orders(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one row per backend order id, and the rows without an id.

    Rows equal in ``backendOrderId`` are identical copies, so whichever copy
    survives is the same row.
    """
    clean = raw.where(F.col("backendOrderId").isNotNull()).dropDuplicates(["backendOrderId"])
    quarantine = raw.where(F.col("backendOrderId").isNull())
    return clean, quarantine


def ingest_backend_orders(spark: SparkSession, source: str, out_dir: str) -> str:
    """Read backend order files with the declared schema and write the clean table and quarantine.

    Each run writes a new ``run=<id>`` folder under ``out_dir`` (holding
    ``orders`` and ``quarantine``) and returns its path; re-running over the
    same files writes the same rows again and never touches earlier runs.
    """
    raw = read_parquet(spark, source, BACKEND_ORDERS_SCHEMA)
    clean, quarantine = split_backend_orders(raw)
    run_dir = f"{out_dir.rstrip('/')}/run={uuid.uuid4().hex}"
    clean.write.mode("errorifexists").parquet(f"{run_dir}/orders")
    quarantine.write.mode("errorifexists").parquet(f"{run_dir}/quarantine")
    return run_dir


def read_ingested_orders(spark: SparkSession, run_dir: str) -> DataFrame:
    return read_parquet(spark, f"{run_dir}/orders", BACKEND_ORDERS_SCHEMA)
