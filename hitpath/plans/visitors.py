"""Per-visitor summaries of the latest visit, and answering summary requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitpath.functions import dimensions as dim
from hitpath.operators.joins import left_join_nonnull_keys
from hitpath.operators.sessions import session_details
from hitpath.plans.orders import attach_order_status

SUMMARY_COLUMNS = [
    "full_visitor_id",
    "address_changed",
    "is_order_placed",
    "is_order_delivered",
    "application_type",
]


def latest_session(sessions: DataFrame) -> DataFrame:
    """Each visitor's latest visit key: largest start time, then largest visit id.

    A grouped maximum of (visitStartTime, visitId) instead of a window, so
    a visitor with a huge number of visits is combined map-side rather than
    sorted in a single task.
    """
    return (
        sessions.groupBy("fullvisitorid")
        .agg(F.max(F.struct("visitStartTime", "visitId")).alias("k"))
        .select("fullvisitorid", F.col("k.visitId").alias("visitId"), F.col("k.visitStartTime").alias("visitStartTime"))
    )


def latest_session_details(sessions: DataFrame) -> DataFrame:
    """Session details of each visitor's latest row (start time, then visit id).

    Details are computed row by row before the shuffle, so hit arrays never
    leave the scan; the pick is a grouped maximum over small structs. When
    rows still tie, the largest remaining fields win, which is the same row
    whenever the tied rows agree.
    """
    details = session_details(sessions)
    latest = details.groupBy("fullvisitorid").agg(
        F.max(
            F.struct(
                "visitStartTime",
                "visitId",
                "address_changed",
                "transactionid",
                "operatingSystem",
            )
        ).alias("s")
    )
    return latest.select("fullvisitorid", "s.*")


def visitor_summary(sessions: DataFrame, backend_orders: DataFrame) -> DataFrame:
    """One summary per visitor of the latest visit: address change, order placed and delivered, platform."""
    latest = latest_session_details(sessions)
    with_status = attach_order_status(latest, backend_orders)
    return with_status.select(
        F.col("fullvisitorid").alias("full_visitor_id"),
        "address_changed",
        "is_order_placed",
        "is_order_delivered",
        F.col("operatingSystem").alias("application_type"),
    )


def for_visitors(df: DataFrame, visitor_ids: list[str], column: str = "fullvisitorid") -> DataFrame:
    """Rows of the given visitors; non-text and NULL ids match nothing. Pushed to the scan."""
    ids = [v for v in visitor_ids if isinstance(v, str)]
    if not ids:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(ids))


def visitor_lookup(requests: DataFrame, summary: DataFrame) -> DataFrame:
    """Answer each request with the summary of the exact visitor id asked for.

    Unknown, NULL, padded or mangled ids give ``found = false`` and NULL
    summary columns. NULL ids bypass the join, and a visitor asked for many
    times is only a hot key on the request side.
    """
    answers = left_join_nonnull_keys(
        requests.select("request_id", "fullvisitorid"),
        summary,
        "fullvisitorid",
        "full_visitor_id",
    )
    return answers.select(
        "request_id",
        "fullvisitorid",
        F.col("full_visitor_id").isNotNull().alias("found"),
        "address_changed",
        "is_order_placed",
        "is_order_delivered",
        "application_type",
    )


def classify_lookup_requests(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """``null_id``, ``unknown`` (no exact match in the sessions) or ``ok`` for every request."""
    known = sessions.select(F.col("fullvisitorid").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    joined = left_join_nonnull_keys(requests.select("request_id", "fullvisitorid"), known, "fullvisitorid", "_known")
    status = (
        F.when(F.col("fullvisitorid").isNull(), "null_id")
        .when(F.col("_known").isNull(), "unknown")
        .otherwise("ok")
    )
    return joined.select("request_id", "fullvisitorid", status.alias("status"))


def application_type_counts(summary: DataFrame) -> DataFrame:
    """Per platform of the latest visit: visitors and how many changed address, placed, delivered."""
    return summary.groupBy("application_type").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if("address_changed").alias("address_changed"),
        F.count_if("is_order_placed").alias("placed"),
        F.count_if("is_order_delivered").alias("delivered"),
    )


def address_change_rate_by_os(sessions: DataFrame) -> DataFrame:
    """Per operating system: session rows, rows with a changed address, and the share."""
    return session_details(sessions).groupBy("operatingSystem").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("address_changed").alias("changed"),
    ).withColumn("change_rate", F.col("changed") / F.col("rows"))


def visitor_cities(sessions: DataFrame) -> DataFrame:
    """Sorted distinct city values (index 16, all entries) per visitor."""
    cities = F.filter(
        dim.dimension_values(dim.session_dimensions(), [dim.CITY]), lambda v: v.isNotNull()
    )
    per_row = sessions.select("fullvisitorid", F.explode(F.array_distinct(cities)).alias("city"))
    per_visitor = per_row.groupBy("fullvisitorid").agg(F.array_sort(F.collect_set("city")).alias("cities"))
    return per_visitor.withColumn("city_count", F.size("cities").cast("bigint"))
