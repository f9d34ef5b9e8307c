"""Every analysis as a job over a folder of tables: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` holds ``app_sessions.parquet``, ``backend_orders.parquet``,
``lookup_requests.parquet``, ``screen_stages.parquet`` and
``dimension_indexes.parquet`` (files or folders). Each job reads the whole
tables lazily and returns the result DataFrame. Instead of a folder, every
batch job also takes :class:`~hitpath.sources.tables.CatalogTables`.
Jobs that must write (ingestion, quarantine, merges, streams) write to the
folder ``out``; streams and merges resume from what it holds. Without one
they use a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitpath.operators import hits as hit_ops
from hitpath.operators.journey import user_journey as _user_journey
from hitpath.operators.sessions import with_hit_fields
from hitpath.plans import conversion, locations, order_links, orders, paths, quality, visitors, visits
from hitpath.sources import ingest
from hitpath.sources.folders import checkpoint_root
from hitpath.sources.tables import SESSIONS_SCHEMA, CatalogTables, Tables, register_tables, table_path
from hitpath.streaming import address_history, day_sketches, hits_table, merge, streams
from hitpath.streaming.changelog import Changelog


def _t(spark: SparkSession, base_dir: str | Tables) -> Tables:
    return base_dir if isinstance(base_dir, Tables) else Tables(spark, base_dir)


# --- visits -------------------------------------------------------------------


def session_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.session_count(_t(spark, base_dir).sessions)


def sessions_per_visitor(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.sessions_per_visitor(_t(spark, base_dir).sessions)


def top_visitors_by_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.top_visitors_by_sessions(_t(spark, base_dir).sessions, k=10)


def approx_session_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.approx_session_count(_t(spark, base_dir).sessions)


def approx_visitors_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.approx_visitors_per_day(_t(spark, base_dir).sessions)


def daily_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.daily_sessions(_t(spark, base_dir).sessions)


def session_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.session_durations(_t(spark, base_dir).sessions)


def session_screen_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.session_screen_paths(_t(spark, base_dir).sessions)


def visitor_activity_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.visitor_activity_span(_t(spark, base_dir).sessions)


def split_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.split_visits(_t(spark, base_dir).sessions)


def duplicate_session_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.duplicate_session_rows(_t(spark, base_dir).sessions)


def time_between_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.time_between_visits(_t(spark, base_dir).sessions)


def rebuild_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits cut anew from each visitor's hits, wherever more than half an hour lies between two."""
    return visits.rebuild_visits(_t(spark, base_dir).sessions, pause_s=1800)


def visitor_weekly_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return visits.visitor_weekly_retention(_t(spark, base_dir).sessions)


# --- hits and journeys ------------------------------------------------------


def flatten_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return hit_ops.flatten_hits(_t(spark, base_dir).sessions)


def hit_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    return hit_ops.hit_dimensions(_t(spark, base_dir).sessions)


def located_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return hit_ops.located_hits(hit_ops.hit_dimensions(_t(spark, base_dir).sessions))


def dimension_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hit dimensions as named columns, names taken from the index lookup table.

    The lookup has one row per index and does not grow with the export; its
    rows become column names, so they are read on the driver.
    """
    t = _t(spark, base_dir)
    lookup = t.dimension_indexes.select("dim_index", "dim_name").collect()
    names = sorted((int(r.dim_index), r.dim_name) for r in lookup)
    return hit_ops.dimension_pivot(t.sessions, names)


def user_journey(spark: SparkSession, base_dir: str) -> DataFrame:
    return _user_journey(_t(spark, base_dir).sessions)


def step_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return locations.step_pairs_report(_t(spark, base_dir).sessions, how="inner")


def step_pairs_left(spark: SparkSession, base_dir: str) -> DataFrame:
    return locations.step_pairs_report(_t(spark, base_dir).sessions, how="left")


def location_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return locations.location_changes(_t(spark, base_dir).sessions, scope="session")


def cross_visit_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per funnel step, how many next steps across all the visitor's visits were at another location."""
    return locations.cross_visit_change_counts(_t(spark, base_dir).sessions)


def screen_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Steps from screen to screen within visits, per platform; a null next screen is where visits end."""
    return visits.screen_transitions(_t(spark, base_dir).sessions)


def order_delivery_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds from the backend receiving an order to its first drop-off scan."""
    t = _t(spark, base_dir)
    return orders.order_delivery_duration(t.backend_orders, t.order_dropoffs)


def repeat_order_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time between a visitor's successive confirmed orders."""
    return orders.repeat_order_interval(_t(spark, base_dir).sessions)


def location_changes_visitor_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    return locations.location_changes(_t(spark, base_dir).sessions, scope="visitor")


def stage_change_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return locations.stage_change_rates(_t(spark, base_dir).sessions)


def location_change_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return locations.location_change_by_city(_t(spark, base_dir).sessions)


def location_move_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    return locations.location_move_distance(_t(spark, base_dir).sessions)


def location_deviation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return locations.location_deviation_report(_t(spark, base_dir).sessions)


# --- conversion ---------------------------------------------------------------


def first_confirmation_hit(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversion.first_confirmation_hit(_t(spark, base_dir).sessions)


def avg_minutes_to_confirmation(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversion.avg_minutes_to_confirmation(_t(spark, base_dir).sessions)


def minutes_to_confirmation_by_os(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversion.minutes_to_confirmation_by_os(_t(spark, base_dir).sessions)


def approx_confirmation_time_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversion.approx_confirmation_time_quantiles(_t(spark, base_dir).sessions)


def conversion_rate_by_os(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversion.conversion_rate_by_os(_t(spark, base_dir).sessions)


def funnel_stage_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return conversion.funnel_stage_reach(t.sessions, t.screen_stages)


def checkout_abandonment_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversion.checkout_abandonment_by_day(_t(spark, base_dir).sessions)


def payment_provider_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversion.payment_provider_conversion(_t(spark, base_dir).sessions)


def funnel_order_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    return conversion.funnel_order_reach(_t(spark, base_dir).sessions)


def time_to_confirmation_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of visits still without a confirmation after each minute, visits that end before included."""
    return paths.time_to_confirmation_curve(_t(spark, base_dir).sessions)


def order_chance_by_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance to reach order confirmation from each screen before the visit ends."""
    moves = paths.screen_moves(_t(spark, base_dir).sessions)
    return paths.order_chance(moves, work_dir(spark, "order_chance_by_screen"))


def abandoned_checkout_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Screen sequences found in at least an eighth of the visits that leave at checkout."""
    out = f"{work_dir(spark, 'abandoned_checkout_sequences')}/paths"
    paths.abandoned_paths(_t(spark, base_dir).sessions).write.parquet(out)
    return paths.frequent_sequences(spark.read.parquet(out), min_share=0.125)


# --- orders ---------------------------------------------------------------------


def order_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.order_locations(_user_journey(_t(spark, base_dir).sessions))


def changed_visitor_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.changed_visitor_orders(_user_journey(_t(spark, base_dir).sessions), scope="session")


def reconcile_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    changed = orders.changed_visitor_orders(_user_journey(t.sessions), scope="session")
    return orders.reconcile_orders(changed, t.backend_orders).drop("geopointDropoff")


def changed_address_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return orders.changed_address_outcomes(t.sessions, t.backend_orders, scope="session")


def changed_address_outcomes_visitor_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return orders.changed_address_outcomes(t.sessions, t.backend_orders, scope="visitor")


def dropoff_distance_match(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return orders.dropoff_distance_match(t.sessions, t.backend_orders, radius_m=50.0)


def order_status(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return orders.order_status(t.sessions, t.backend_orders)


def one_row_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.one_row_per_order(_t(spark, base_dir).backend_orders)


def orders_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.orders_per_day(_t(spark, base_dir).backend_orders)


def decline_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.decline_reason_counts(_t(spark, base_dir).backend_orders)


def retried_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.retried_orders(_t(spark, base_dir).backend_orders)


def declined_then_delivered(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.declined_then_delivered(_t(spark, base_dir).backend_orders)


def customer_dropoff_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.customer_dropoff_mismatch(_t(spark, base_dir).backend_orders)


def visitor_order_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return orders.visitor_order_outcomes(t.sessions, t.backend_orders)


def orders_missing_in_backend(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return orders.orders_missing_in_backend(t.sessions, t.backend_orders)


def backend_orders_without_session(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return orders.backend_orders_without_session(t.backend_orders, t.sessions)


def repeat_orderers(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.repeat_orderers(_t(spark, base_dir).sessions)


def order_id_source_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return orders.order_id_source_mismatch(_t(spark, base_dir).sessions)


def order_to_backend_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return orders.order_to_backend_lag(t.sessions, t.backend_orders)


def link_unmatched_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order confirmations and backend orders without a common id, paired by place and time."""
    t = _t(spark, base_dir)
    return order_links.link_unmatched_orders(t.sessions, t.backend_orders, max_lag_s=60)


def order_address_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the app's point, the customer's address and the drop-off of an order part."""
    t = _t(spark, base_dir)
    return order_links.order_address_trail(t.sessions, t.backend_orders)


def address_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order outcomes of visitors who changed their address within a visit, and of those who did not."""
    t = _t(spark, base_dir)
    return order_links.address_change_impact(t.sessions, t.backend_orders)


def visitor_delivery_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """The places each visitor's orders are delivered to, as groups of drop-offs within 50 m of each other."""
    t = _t(spark, base_dir)
    return order_links.visitor_delivery_places(t.sessions, t.backend_orders, radius_m=50)


# --- visitors -------------------------------------------------------------------


def session_details(spark: SparkSession, base_dir: str) -> DataFrame:
    from hitpath.operators.sessions import session_details as details

    return details(_t(spark, base_dir).sessions)


def latest_session(spark: SparkSession, base_dir: str) -> DataFrame:
    return visitors.latest_session(_t(spark, base_dir).sessions)


def visitor_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return visitors.visitor_summary(t.sessions, t.backend_orders)


def visitor_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return visitors.visitor_lookup(t.lookup_requests, visitors.visitor_summary(t.sessions, t.backend_orders))


def application_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return visitors.application_type_counts(visitors.visitor_summary(t.sessions, t.backend_orders))


def address_change_rate_by_os(spark: SparkSession, base_dir: str) -> DataFrame:
    return visitors.address_change_rate_by_os(_t(spark, base_dir).sessions)


def visitor_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return visitors.visitor_cities(_t(spark, base_dir).sessions)


# --- quality --------------------------------------------------------------------


def coordinate_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.coordinate_quality(_t(spark, base_dir).sessions)


def hits_out_of_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.hits_out_of_order(_t(spark, base_dir).sessions)


def hourly_hits_by_screen(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.hourly_hits_by_screen(_t(spark, base_dir).sessions)


def top_search_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.top_search_terms(_t(spark, base_dir).sessions, k=20)



# --- jobs that write: ingestion, quarantine, merges and streams ---------------

#: Session files merged at once, in bytes: enough to keep many cores busy, and each merge has a fixed price.
MERGE_BYTES = 512 * 1024 * 1024


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's checkpoint folder.

    The checkpoint folder (``spark.checkpoint.dir``) is the shared location
    every executor can reach; each run gets its own sub-folder, so runs never
    overwrite one another.
    """
    return f"{checkpoint_root(spark)}/hitpath/{job}/{uuid.uuid4().hex}"


def app_order_ledger(spark: SparkSession, base_dir: str | CatalogTables) -> DataFrame:
    """Every app order with its visit and backend outcome, written as a catalog table.

    The inputs are read from the catalog too; a folder's tables are registered in a database of their own first.
    """
    tables = base_dir
    if not isinstance(tables, CatalogTables):
        tables = register_tables(spark, base_dir, ["app_sessions", "backend_orders"], f"hitpath_{uuid.uuid4().hex}")
    return order_links.write_order_ledger(tables)


def ingest_backend_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean backend orders table: declared schema, no NULL ids (quarantined), no copies."""
    run_dir = ingest.ingest_backend_orders(spark, table_path(base_dir, "backend_orders"), work_dir(spark, "ingest"))
    return ingest.read_ingested_orders(spark, run_dir)


def validate_lookup_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify every summary request; requests that are not ``ok`` are also written to a quarantine."""
    t = _t(spark, base_dir)
    out = work_dir(spark, "validate_lookup_requests")
    visitors.classify_lookup_requests(t.lookup_requests, t.sessions).write.parquet(f"{out}/classified")
    classified = spark.read.parquet(f"{out}/classified")
    classified.where(F.col("status") != "ok").write.parquet(f"{out}/quarantine")
    return classified


def upsert_visitor_summaries(
    spark: SparkSession, base_dir: str, out: str | None = None, merge_bytes: int = MERGE_BYTES
) -> DataFrame:
    """Merge session files, in arrival order and up to ``merge_bytes`` at once, into the per-visitor summary table."""
    t = _t(spark, base_dir)
    out = out or work_dir(spark, "upsert_visitor_summaries")
    query = merge.merge_stream(
        streams.table_stream(spark, base_dir, "app_sessions", SESSIONS_SCHEMA, merge_bytes),
        f"{out}/table",
        f"{out}/checkpoint",
    )
    query.awaitTermination()
    return merge.summaries(spark, f"{out}/table", t.backend_orders)


def _load_session_files(
    spark: SparkSession, base_dir: str, out: str, load: Callable, merge_bytes: int, hit_fields: list[str] | None = None
) -> str:
    """Pass new session files, in arrival order, to ``load`` with the table's folder, which is returned.

    Only ``hit_fields`` of the hits are read, or all fields.
    """
    files = streams.table_stream(spark, base_dir, "app_sessions", SESSIONS_SCHEMA, merge_bytes)
    files = with_hit_fields(files, hit_fields) if hit_fields else files
    writer = files.writeStream.foreachBatch(lambda batch, batch_id: load(spark, batch, f"{out}/table", batch_id))
    writer.option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return f"{out}/table"


def ingest_sessions(
    spark: SparkSession, base_dir: str, out: str | None = None, merge_bytes: int = MERGE_BYTES
) -> DataFrame:
    """Load session files, up to ``merge_bytes`` at once, into a clean table of hits stored by day."""
    out = out or work_dir(spark, "ingest_sessions")
    return hits_table.read_hits(spark, _load_session_files(spark, base_dir, out, hits_table.load_batch, merge_bytes))


def visitor_address_history(
    spark: SparkSession, base_dir: str, out: str | None = None, merge_bytes: int = MERGE_BYTES
) -> DataFrame:
    """Merge session files, up to ``merge_bytes`` at once, into the history of each visitor's delivery location."""
    out = out or work_dir(spark, "visitor_address_history")
    fields = ["time", "customDimensions"]
    table = _load_session_files(spark, base_dir, out, address_history.merge_batch, merge_bytes, fields)
    return address_history.read_history(spark, table)


def _run_stream(df: DataFrame, out: str, schema, mode: str) -> Changelog:
    log = Changelog(f"{out}/log", schema)
    streams.start(df, log, f"{out}/checkpoint", mode).awaitTermination()
    return log


def stream_sessions_per_visitor(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "stream_sessions_per_visitor")
    df = streams.sessions_per_visitor_stream(streams.session_stream(spark, base_dir))
    log = _run_stream(df, out, streams.SESSIONS_PER_VISITOR_SCHEMA, "update")
    return log.read_latest(spark, ["fullvisitorid"])


def stream_daily_sessions(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "stream_daily_sessions")
    df = streams.daily_sessions_stream(streams.session_stream(spark, base_dir))
    log = _run_stream(df, out, streams.DAILY_SESSIONS_LOG_SCHEMA, "update")
    return streams.read_daily_sessions(spark, log)


def stream_order_status(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "stream_order_status")
    df = streams.order_status_stream(streams.backend_stream(spark, base_dir))
    log = _run_stream(df, out, streams.ORDER_STATUS_SCHEMA, "update")
    return log.read_latest(spark, ["frontendOrderId"])


def stream_address_change_alerts(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "stream_address_change_alerts")
    df = streams.address_change_alert_stream(streams.session_stream(spark, base_dir))
    log = _run_stream(df, out, streams.ALERT_SCHEMA, "append")
    return log.read_all(spark).drop("_batch")


def stream_location_changes(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "stream_location_changes")
    df = streams.location_change_stream(streams.session_stream(spark, base_dir))
    log = _run_stream(df, out, streams.LOCATION_CHANGE_LOG_SCHEMA, "update")
    return streams.read_location_changes(spark, log)


def stream_visitor_summary(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    out = out or work_dir(spark, "stream_visitor_summary")
    latest = _run_stream(
        streams.latest_visit_stream(streams.session_stream(spark, base_dir)),
        f"{out}/latest",
        streams.LATEST_VISIT_SCHEMA,
        "update",
    )
    status = _run_stream(
        streams.backend_status_stream(streams.backend_stream(spark, base_dir)),
        f"{out}/status",
        streams.BACKEND_STATUS_SCHEMA,
        "update",
    )
    return streams.read_visitor_summary(spark, latest, status)


def stream_overdue_orders(spark: SparkSession, base_dir: str, out: str | None = None, wait_s: int = 20) -> DataFrame:
    """App orders that the backend didn't receive within ``wait_s`` seconds."""
    out = out or work_dir(spark, "stream_overdue_orders")
    confirmed = _run_stream(
        streams.confirmed_order_stream(streams.session_stream(spark, base_dir)),
        f"{out}/confirmed",
        streams.CONFIRMED_ORDER_SCHEMA,
        "update",
    )
    received = _run_stream(
        streams.received_order_stream(streams.backend_stream(spark, base_dir)),
        f"{out}/received",
        streams.RECEIVED_ORDER_SCHEMA,
        "update",
    )
    return streams.read_overdue_orders(spark, confirmed, received, wait_s)


def visitors_over_day_ranges(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Distinct visitors of every week and every four weeks, from stored sketches per day."""
    out = out or work_dir(spark, "visitors_over_day_ranges")
    sessions = streams.session_stream(spark, base_dir)
    day_sketches.sketch_stream(sessions, f"{out}/sketches", f"{out}/checkpoint").awaitTermination()
    return day_sketches.visitors_over_ranges(spark, f"{out}/sketches", range_days=(7, 28))
