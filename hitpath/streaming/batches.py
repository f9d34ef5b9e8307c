"""Micro-batch outputs that survive a stop at any moment.

Every attempt to write a batch gets a folder of its own, ``_batch=<id>/_attempt=<uuid>``. Spark adds a
``_SUCCESS`` file once all of an attempt's files are in place, and readers only take attempts that have one, a single
attempt per batch. A half-written attempt is ignored, and the batch that follows a restart is written anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH = "_batch"
ATTEMPT = "_attempt"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found))


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as one attempt at batch ``batch_id``, in folders by the values of ``partition_by`` if given."""
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(f"{path}/{BATCH}={batch_id}/{ATTEMPT}={uuid.uuid4().hex}")


def complete_batches(spark: SparkSession, path: str) -> dict[int, str]:
    """Batch id -> folder of one complete attempt, on any file system that Spark reads."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{BATCH}=*/{ATTEMPT}=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = sorted(status.getPath().getParent().toString() for status in found or [])
    return {int(folder.split(f"{BATCH}=")[1].split("/")[0]): folder for folder in folders}


def read_batches(spark: SparkSession, path: str, schema: T.StructType, after: int = -1) -> DataFrame:
    """The rows of all complete batches with an id above ``after``, with their ``_batch`` column."""
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    folders = [folder for batch, folder in complete_batches(spark, path).items() if batch > after]
    if not folders:
        return spark.createDataFrame([], full)
    stored = T.StructType([*full.fields, T.StructField(ATTEMPT, T.StringType())])
    return spark.read.schema(stored).option("basePath", path).parquet(*folders).drop(ATTEMPT)
