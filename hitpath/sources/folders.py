"""Where jobs may write intermediate tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), which all executors share.

    A session that runs in one local process gets a temporary folder if none is set; a cluster needs the setting.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="hitpath-"))
    return context.getCheckpointDir().rstrip("/")
