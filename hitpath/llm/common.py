"""Shared helpers: word splitting, row-wise Arrow maps and tables in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hitpath.sources.folders import checkpoint_root

#: Folders named so far for the result that ``saved_alone`` is making.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)
#: Bits of the maps that keep unneeded rows from being moved.
FILTER_BITS = 1 << 26
#: How tables are saved: shuffle files go at once, not when the driver collects its garbage, and Python workers get
#: few texts at a time, as both sides hold a whole batch of them in memory.
_SAVING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}

#: ASCII letters in lower case, digits and all bytes of other scripts stay; the rest separates words.
_ALNUM = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def space_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(_ALNUM).split()


def map_rows(
    df: DataFrame,
    function: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch: int = 2000,
    batch_bytes: int = 4 << 20,
) -> DataFrame:
    """Apply ``function`` to the rows of each partition, as tuples in the order of ``df``'s columns.

    Rows are read lazily. Results leave in batches of at most ``batch`` rows, and a batch that has reached
    ``batch_bytes`` leaves at once, so a worker holds one row more than that at most, however long texts are.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for received in batches:
            for start in range(0, received.num_rows, 500):
                part = received.slice(start, 500)
                yield from zip(*(column.to_pylist() for column in part.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        held = 0
        for row in function(rows(batches)):
            out.append(row)
            held += sum(map(_size, row))
            if len(out) == batch or held >= batch_bytes:
                yield _batch(out, arrow)
                out, held = [], 0
        if out:
            yield _batch(out, arrow)

    return df.mapInArrow(run, schema)


def _size(value: object) -> int:
    """About the bytes that a result value takes."""
    if isinstance(value, np.ndarray):
        return value.nbytes
    if isinstance(value, (str, bytes)):
        return len(value)
    return 8 * len(value) if isinstance(value, list) else 8


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, type=field.type) for values, field in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def shared_folder(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job`` below the checkpoint folder all executors share."""
    path = f"{checkpoint_root(spark)}/llm/{job}-{uuid.uuid4().hex}"
    if (made := _made.get()) is not None:
        made.append(path)
    return path


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which also cuts its lineage."""
    spark = df.sparkSession
    path = shared_folder(spark, job)
    before = {key: spark.conf.get(key) for key in _SAVING}
    try:
        for key, value in _SAVING.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def saved_alone(make: Callable[[], DataFrame], job: str) -> DataFrame:
    """Save the table that ``make`` returns and remove the folders that were made on the way to it.

    Calls may be nested: a table made by an inner call goes when the outer one's is saved.
    """
    outer, made = _made.get(), []
    token = _made.set(made)
    try:
        df = make()
        _made.set(outer)
        return saved(df, job)
    finally:
        _made.reset(token)
        if made:
            spark = SparkSession.active()
            for path in made:
                folder = spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def bit_map_parts(values: DataFrame, number: Column | str) -> DataFrame:
    """A bit map of at most ``FILTER_BITS`` bits that marks the given numbers, in rows of ``part`` and ``bits``."""
    marks = values.select((F.pmod(number, F.lit(FILTER_BITS)) + 1).alias("bit")).distinct()
    return marks.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )


def with_mark(rows: DataFrame, number: Column, parts: DataFrame) -> DataFrame:
    """``rows`` with a boolean ``marked``: whether the bit map has the row's number, or one that shares its bit."""
    bit = F.pmod(number, F.lit(FILTER_BITS)) + 1
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    found = rows.join(F.broadcast(parts), F.bitmap_bucket_number(bit) == F.col("part"), "left")
    return found.select(*rows.columns, marked.alias("marked"))


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path (file:, hdfs:, s3: ...) and the path within it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)
