"""App orders against the backend: placement, delivery, drop-off point and attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitpath.functions import dimensions as dim
from hitpath.functions.funnel import CONFIRMATION_SCREEN
from hitpath.functions.geo import haversine_m, points_equal
from hitpath.functions.timeparts import seconds_between, utc_day_of_timestamp
from hitpath.operators.hits import SESSION_KEY, explode_hits, hit_dimensions, session_order_ids
from hitpath.operators.joins import left_join_nonnull_keys
from hitpath.operators.journey import changed_step_keys, distinct_journey_points, user_journey

ORDER_LOCATION_COLUMNS = ["fullvisitorid", "transactionid", "locationLat", "locationLon"]


# --- backend attempts -------------------------------------------------------


def distinct_attempts(backend_orders: DataFrame) -> DataFrame:
    """One row per backend order id; rows equal in ``backendOrderId`` are identical copies.

    Rows with a NULL id are not attempts and are left out.
    """
    return backend_orders.where(F.col("backendOrderId").isNotNull()).dropDuplicates(["backendOrderId"])


def backend_order_status(backend_orders: DataFrame) -> DataFrame:
    """Per app order id: placed (always true here) and delivered (some attempt has no decline code).

    One row per distinct non-NULL ``frontendOrderId``; copies and retries
    are combined map-side, so a retried or hot id never fans out a join.
    """
    return (
        backend_orders.where(F.col("frontendOrderId").isNotNull())
        .groupBy("frontendOrderId")
        .agg(F.bool_or(F.col("declinereason_code").isNull()).alias("_not_declined"))
        .select(
            F.col("frontendOrderId").alias("_order_id"),
            F.lit(True).alias("_placed"),
            F.col("_not_declined"),
        )
    )


def attach_order_status(
    df: DataFrame,
    backend_orders: DataFrame,
    id_column: str = "transactionid",
    ids_may_be_null: bool = True,
) -> DataFrame:
    """Add ``is_order_placed`` and ``is_order_delivered`` for the order id in ``id_column``.

    Placed: the id is a backend ``frontendOrderId`` (exact text). Delivered:
    placed and some matching attempt has a NULL decline code. A NULL or
    unknown id gives (false, false). Keeps the input's row count.
    """
    status = backend_order_status(backend_orders)
    joined = left_join_nonnull_keys(df, status, id_column, "_order_id", left_key_may_be_null=ids_may_be_null)
    return joined.withColumn("is_order_placed", F.coalesce(F.col("_placed"), F.lit(False))).withColumn(
        "is_order_delivered", F.coalesce(F.col("_placed") & F.col("_not_declined"), F.lit(False))
    ).drop("_order_id", "_placed", "_not_declined")


def one_row_per_order(backend_orders: DataFrame) -> DataFrame:
    """One status per app order id: attempts, whether every attempt was declined, and a code."""
    attempts = backend_orders.where(F.col("frontendOrderId").isNotNull())
    agg = attempts.groupBy("frontendOrderId").agg(
        F.count_distinct("backendOrderId").alias("attempts"),
        (~F.bool_or(F.col("declinereason_code").isNull())).alias("is_declined"),
        F.min("declinereason_code").alias("code"),
    )
    return agg.select(
        "frontendOrderId",
        "attempts",
        "is_declined",
        F.when(F.col("is_declined"), F.col("code")).alias("declinereason_code"),
    )


def orders_per_day(backend_orders: DataFrame) -> DataFrame:
    """Per UTC day of ``createdAt``: attempts, declined, delivered and distinct app order ids."""
    rows = distinct_attempts(backend_orders).select(
        utc_day_of_timestamp(F.col("createdAt")).alias("day"),
        "frontendOrderId",
        F.col("declinereason_code").isNotNull().alias("declined"),
        F.col("geopointDropoff").isNotNull().alias("delivered"),
    )
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("declined").alias("declined"),
        F.count_if("delivered").alias("delivered"),
        F.count_distinct("frontendOrderId").alias("app_orders"),
    )


def decline_reason_counts(backend_orders: DataFrame) -> DataFrame:
    """Attempts and distinct app orders per decline code as stored (NULL is its own row)."""
    return distinct_attempts(backend_orders).groupBy("declinereason_code").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("frontendOrderId").alias("orders"),
    )


def retried_orders(backend_orders: DataFrame) -> DataFrame:
    """App orders with two or more attempts: counts, whether the last attempt was declined, span."""
    rows = distinct_attempts(backend_orders).where(F.col("frontendOrderId").isNotNull())
    order = F.struct("createdAt", "backendOrderId")
    return (
        rows.groupBy("frontendOrderId")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("declinereason_code").isNotNull()).alias("declined_attempts"),
            F.max_by(F.col("declinereason_code").isNotNull(), order).alias("final_declined"),
            F.min("createdAt").alias("first_created"),
            F.max("createdAt").alias("last_created"),
        )
        .where(F.col("attempts") >= 2)
    )


def declined_then_delivered(backend_orders: DataFrame) -> DataFrame:
    """App orders whose first attempt was declined and a later attempt delivered.

    One grouped pass: the earliest attempt is the minimum of
    (createdAt, backendOrderId, code); the first delivered attempt is the
    minimum over attempts with no code and a drop-off. Because the first
    attempt carries a code, any delivered attempt is a later one.
    """
    rows = distinct_attempts(backend_orders).where(F.col("frontendOrderId").isNotNull())
    delivered = F.col("declinereason_code").isNull() & F.col("geopointDropoff").isNotNull()
    agg = rows.groupBy("frontendOrderId").agg(
        F.min(F.struct("createdAt", "backendOrderId", "declinereason_code")).alias("first"),
        F.min(F.when(delivered, F.struct("createdAt", "backendOrderId"))).alias("recovered"),
    )
    return agg.where(
        F.col("first.declinereason_code").isNotNull() & F.col("recovered").isNotNull()
    ).select(
        "frontendOrderId",
        F.col("first.declinereason_code").alias("first_code"),
        seconds_between(F.col("recovered.createdAt"), F.col("first.createdAt")).alias("recovery_seconds"),
    )


def customer_dropoff_mismatch(backend_orders: DataFrame) -> DataFrame:
    """Per attempt with both points: whether the drop-off is the customer's point, and how far."""
    rows = distinct_attempts(backend_orders).where(
        F.col("geopointCustomer").isNotNull() & F.col("geopointDropoff").isNotNull()
    )
    c, d = F.col("geopointCustomer"), F.col("geopointDropoff")
    return rows.select(
        "backendOrderId",
        "frontendOrderId",
        ((c["lon"] == d["lon"]) & (c["lat"] == d["lat"])).alias("exact_match"),
        haversine_m(c["lon"], c["lat"], d["lon"], d["lat"]).alias("distance_m"),
    )


# --- app order ids ----------------------------------------------------------


def app_order_ids(sessions: DataFrame) -> DataFrame:
    """Distinct non-NULL order ids (index 36, any entry of any hit), ``NA`` included."""
    return session_order_ids(sessions, []).distinct()


def order_status(sessions: DataFrame, backend_orders: DataFrame) -> DataFrame:
    """Per distinct app order id: placed in the backend, and placed with a non-declined attempt."""
    return attach_order_status(app_order_ids(sessions), backend_orders, ids_may_be_null=False)


def visitor_order_outcomes(sessions: DataFrame, backend_orders: DataFrame) -> DataFrame:
    """Per visitor with order ids: how many, how many placed and how many delivered."""
    ids = session_order_ids(sessions, ["fullvisitorid"]).distinct()
    status = attach_order_status(ids, backend_orders, ids_may_be_null=False)
    return status.groupBy("fullvisitorid").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("is_order_placed").alias("placed"),
        F.count_if("is_order_delivered").alias("delivered"),
    )


def orders_missing_in_backend(sessions: DataFrame, backend_orders: DataFrame) -> DataFrame:
    """(visitor, order id) pairs whose id no backend row carries, with the first start seen."""
    seen = session_order_ids(sessions, ["fullvisitorid", "visitStartTime"]).groupBy(
        "fullvisitorid", "transactionid"
    ).agg(F.min("visitStartTime").alias("first_seen"))
    backend_ids = backend_orders.where(F.col("frontendOrderId").isNotNull()).select(
        F.col("frontendOrderId").alias("transactionid")
    )
    return seen.join(backend_ids, "transactionid", "left_anti").select(
        "fullvisitorid", "transactionid", "first_seen"
    )


def backend_orders_without_session(backend_orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Backend attempts whose app order id is NULL or appears in no session."""
    ids = app_order_ids(sessions).select(F.col("transactionid").alias("frontendOrderId"))
    rows = distinct_attempts(backend_orders).select("backendOrderId", "frontendOrderId", "createdAt")
    # rows without an id can't match and would all meet in one task of the join
    known = rows.where(F.col("frontendOrderId").isNotNull()).join(ids, "frontendOrderId", "left_anti")
    return known.select(*rows.columns).unionAll(rows.where(F.col("frontendOrderId").isNull()))


def repeat_orderers(sessions: DataFrame) -> DataFrame:
    """Visitors with real order ids (not ``NA``) in two or more visits."""
    ids = session_order_ids(sessions, ["fullvisitorid", "visitId"]).where(F.col("transactionid") != "NA")
    return (
        ids.groupBy("fullvisitorid")
        .agg(
            F.count_distinct("visitId").alias("order_visits"),
            F.count_distinct("transactionid").alias("order_ids"),
        )
        .where(F.col("order_visits") >= 2)
    )


def order_id_source_mismatch(sessions: DataFrame) -> DataFrame:
    """Hits where the order-id dimension or the hit's own transaction id is set, and whether they agree."""
    hits = explode_hits(sessions, ["hitNumber", "transactionId", "customDimensions"], SESSION_KEY)
    dim_id = dim.first_dimension("customDimensions", dim.ORDER_ID)
    field = F.col("transactionId")
    rows = hits.select(*SESSION_KEY, "hitNumber", "transactionId", dim_id.alias("dim_order_id"))
    rows = rows.where(F.col("transactionId").isNotNull() | F.col("dim_order_id").isNotNull())
    d = F.col("dim_order_id")
    agreement = (
        F.when(field.isNotNull() & d.isNotNull() & (field == d), "both_equal")
        .when(field.isNotNull() & d.isNotNull(), "both_differ")
        .when(d.isNotNull(), "dimension_only")
        .otherwise("field_only")
    )
    return rows.withColumn("agreement", agreement)


def order_to_backend_lag(sessions: DataFrame, backend_orders: DataFrame) -> DataFrame:
    """Per app order id known to the backend: first app confirmation instant, first backend receipt, lag."""
    hits = explode_hits(sessions, ["time", "customDimensions"], ["visitStartTime"])
    app = (
        hits.select(
            dim.first_dimension("customDimensions", dim.ORDER_ID).alias("transactionid"),
            (F.col("visitStartTime") * 1000 + F.col("time")).alias("ms"),
        )
        .where(F.col("transactionid").isNotNull())
        .groupBy("transactionid")
        .agg(F.min("ms").alias("ms"))
    )
    backend = (
        backend_orders.where(F.col("frontendOrderId").isNotNull())
        .groupBy(F.col("frontendOrderId").alias("transactionid"))
        .agg(F.min("createdAt").alias("backend_time"))
    )
    joined = app.join(backend, "transactionid")
    app_time = F.timestamp_micros(F.col("ms") * 1000)
    return joined.select(
        "transactionid",
        app_time.alias("app_time"),
        "backend_time",
        seconds_between(F.col("backend_time"), app_time).alias("lag_seconds"),
    )


# --- order outcomes of visitors whose location changed ----------------------


def order_locations(journey: DataFrame) -> DataFrame:
    """Distinct (visitor, order id, latitude, longitude) of journey rows with an order id."""
    return (
        journey.where(F.col("transactionid").isNotNull()).select(*ORDER_LOCATION_COLUMNS).distinct()
    )


def changed_visitor_orders(journey: DataFrame, scope: str = "session") -> DataFrame:
    """Order locations of visitors with a ``Changed`` consecutive-step pair (in ``scope``).

    Both the order locations and the changed visitors come from one grouping of the journey.
    """
    points = distinct_journey_points(journey)
    return order_locations(points).join(changed_step_keys(points, scope), "fullvisitorid", "left_semi")


def reconcile_orders(changed_orders: DataFrame, backend_orders: DataFrame) -> DataFrame:
    """Attach every matching backend attempt to each order location (copies fan out).

    ``order_placed``: a match exists. ``order_delivered``: the match has a
    drop-off point. ``location_matched``: the app point equals the drop-off
    exactly; NULL when unmatched or a coordinate or the drop-off is missing.
    """
    backend = backend_orders.where(F.col("frontendOrderId").isNotNull()).select(
        F.col("frontendOrderId").alias("_order_id"), "backendOrderId", "geopointDropoff"
    )
    # Order locations always carry an order id, so no NULL key reaches this join.
    joined = changed_orders.join(backend, F.col("transactionid") == F.col("_order_id"), "left")
    return joined.select(
        *ORDER_LOCATION_COLUMNS,
        "backendOrderId",
        F.col("_order_id").isNotNull().alias("order_placed"),
        F.col("geopointDropoff").isNotNull().alias("order_delivered"),
        points_equal(F.col("locationLon"), F.col("locationLat"), F.col("geopointDropoff")).alias(
            "location_matched"
        ),
        "geopointDropoff",
    )


def changed_address_outcomes(
    sessions: DataFrame, backend_orders: DataFrame, scope: str = "session"
) -> DataFrame:
    """For visitors whose location changed: were their orders placed, dropped off, at the app's point."""
    journey = user_journey(sessions)
    rec = reconcile_orders(changed_visitor_orders(journey, scope), backend_orders)
    return rec.select("fullvisitorid", "order_placed", "order_delivered", "location_matched")


def dropoff_distance_match(
    sessions: DataFrame, backend_orders: DataFrame, radius_m: float = 50.0
) -> DataFrame:
    """Reconciled orders of changed visitors with the drop-off distance and a within-radius flag."""
    journey = user_journey(sessions)
    rec = reconcile_orders(changed_visitor_orders(journey), backend_orders)
    d = F.col("geopointDropoff")
    distance = haversine_m(F.col("locationLon"), F.col("locationLat"), d["lon"], d["lat"])
    return rec.select(
        *ORDER_LOCATION_COLUMNS,
        "backendOrderId",
        distance.alias("distance_m"),
    ).withColumn("within_radius", F.col("distance_m") <= F.lit(radius_m))


def order_delivery_duration(backend_orders: DataFrame, order_dropoffs: DataFrame) -> DataFrame:
    """Each backend order with a drop-off scan, its earliest scan, and the seconds between the two."""
    scans = order_dropoffs.groupBy("backendOrderId").agg(F.min("droppedOffAt").alias("dropped_off_at"))
    received = distinct_attempts(backend_orders).select("backendOrderId", "frontendOrderId", "createdAt")
    between = F.unix_micros("dropped_off_at") - F.unix_micros("createdAt")
    joined = received.join(scans.where(F.col("dropped_off_at").isNotNull()), "backendOrderId")
    return joined.withColumn("duration_seconds", between / 1e6)


def repeat_order_interval(sessions: DataFrame) -> DataFrame:
    """Per visitor, each confirmed order from the second on with the time since the order before.

    Orders are numbered within days and days within visitors, so no task orders all orders of one visitor.
    """
    hits = hit_dimensions(sessions).where((F.col("screen") == CONFIRMATION_SCREEN) & F.col("time").isNotNull())
    instant = F.col("visitStartTime") * 1_000_000 + F.col("time") * 1_000
    named = F.col("transactionid").isNotNull() & (F.col("transactionid") != "NA")
    found = hits.select("fullvisitorid", instant.alias("at"), F.when(named, F.col("transactionid")).alias("order"))
    alone = F.when(F.col("order").isNull(), F.col("at")).alias("alone")
    found = found.groupBy("fullvisitorid", "order", alone).agg(F.min("at").alias("at"))
    found = found.withColumn("day", F.floor(F.col("at") / 86_400_000_000))

    days = Window.partitionBy("fullvisitorid").orderBy("day")
    per_day = found.groupBy("fullvisitorid", "day").agg(F.count(F.lit(1)).alias("n"), F.max("at").alias("last"))
    per_day = per_day.select(
        "fullvisitorid",
        "day",
        F.coalesce(F.sum("n").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lag("last").over(days).alias("last_before"),
    )
    within = Window.partitionBy("fullvisitorid", "day").orderBy("at")
    numbered = found.select(
        "fullvisitorid", "day", "at", F.row_number().over(within).alias("number"), F.lag("at").over(within).alias("previous")
    ).join(per_day, ["fullvisitorid", "day"])
    previous = F.coalesce("previous", "last_before")
    return numbered.where(previous.isNotNull()).select(
        "fullvisitorid",
        (F.col("before") + F.col("number")).cast("bigint").alias("order_number"),
        F.timestamp_micros(previous).alias("previous_at"),
        F.timestamp_micros("at").alias("ordered_at"),
        ((F.col("at") - previous) / 1e6).alias("interval_seconds"),
    )
