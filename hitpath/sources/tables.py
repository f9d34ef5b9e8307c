"""Readers for the app-session export, the backend orders and their lookups.

Every reader is lazy: it declares a Parquet scan (or a catalog table) and
returns a DataFrame, so that Catalyst can prune nested hit fields and push
filters into the scan of whatever job consumes it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUSTOM_DIMENSION = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

HIT = T.StructType(
    [
        T.StructField("hitNumber", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("hour", T.LongType()),
        T.StructField("isInteraction", T.BooleanType()),
        T.StructField("isEntrance", T.BooleanType()),
        T.StructField("isExit", T.BooleanType()),
        T.StructField("type", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("landingScreenName", T.StringType()),
        T.StructField("screenName", T.StringType()),
        T.StructField("eventCategory", T.StringType()),
        T.StructField("eventAction", T.StringType()),
        T.StructField("eventLabel", T.StringType()),
        T.StructField("transactionId", T.StringType()),
        T.StructField("customDimensions", T.ArrayType(CUSTOM_DIMENSION)),
    ]
)

SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("fullvisitorid", T.StringType()),
        T.StructField("visitId", T.LongType()),
        T.StructField("visitNumber", T.LongType()),
        T.StructField("visitStartTime", T.LongType()),
        T.StructField("operatingSystem", T.StringType()),
        T.StructField("hit", T.ArrayType(HIT)),
    ]
)

POINT = T.StructType(
    [
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]
)

BACKEND_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("backendOrderId", T.LongType()),
        T.StructField("frontendOrderId", T.StringType()),
        T.StructField("declinereason_code", T.StringType()),
        T.StructField("geopointCustomer", POINT),
        T.StructField("geopointDropoff", POINT),
        T.StructField("createdAt", T.TimestampType()),
    ]
)

LOOKUP_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("fullvisitorid", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

ORDER_DROPOFFS_SCHEMA = T.StructType(
    [
        T.StructField("backendOrderId", T.LongType()),
        T.StructField("droppedOffAt", T.TimestampType()),
    ]
)

SCREEN_STAGES_SCHEMA = T.StructType(
    [
        T.StructField("screen", T.StringType()),
        T.StructField("stage", T.StringType()),
    ]
)

DIMENSION_INDEXES_SCHEMA = T.StructType(
    [
        T.StructField("dim_index", T.LongType()),
        T.StructField("dim_name", T.StringType()),
    ]
)

SCHEMAS = {
    "app_sessions": SESSIONS_SCHEMA,
    "backend_orders": BACKEND_ORDERS_SCHEMA,
    "order_dropoffs": ORDER_DROPOFFS_SCHEMA,
    "lookup_requests": LOOKUP_REQUESTS_SCHEMA,
    "screen_stages": SCREEN_STAGES_SCHEMA,
    "dimension_indexes": DIMENSION_INDEXES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder laid out as ``<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a Parquet file, folder or glob.

    With a schema the files are read with the declared types and no footer
    inference; columns the files lack come back as NULL.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one of the known tables stored under ``base_dir``."""
    return read_parquet(spark, table_path(base_dir, name), SCHEMAS.get(name))


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog (a metastore table or a view)."""
    return spark.table(name)


class Tables:
    """The tables of one export, read lazily from ``<base_dir>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def sessions(self) -> DataFrame:
        return self._read("app_sessions")

    @property
    def backend_orders(self) -> DataFrame:
        return self._read("backend_orders")

    @property
    def order_dropoffs(self) -> DataFrame:
        return self._read("order_dropoffs")

    @property
    def lookup_requests(self) -> DataFrame:
        return self._read("lookup_requests")

    @property
    def screen_stages(self) -> DataFrame:
        return self._read("screen_stages")

    @property
    def dimension_indexes(self) -> DataFrame:
        return self._read("dimension_indexes")


class CatalogTables(Tables):
    """The same tables registered in the session catalog, in database ``database`` or the current one."""

    def __init__(self, spark: SparkSession, database: str | None = None):
        super().__init__(spark, database or "")

    def qualified(self, name: str) -> str:
        """``name`` as the catalog knows it."""
        return f"{self.base_dir}.{name}" if self.base_dir else name

    def _read(self, name: str) -> DataFrame:
        return read_catalog_table(self.spark, self.qualified(name))


def register_tables(spark: SparkSession, base_dir: str, names: Sequence[str], database: str) -> CatalogTables:
    """Register tables of a folder in a new catalog database, without copying their files."""
    spark.sql(f"CREATE DATABASE {database}")
    for name in names:
        spark.catalog.createTable(
            f"{database}.{name}", path=table_path(base_dir, name), source="parquet", schema=SCHEMAS[name]
        )
    return CatalogTables(spark, database)
