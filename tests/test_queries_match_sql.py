"""Every analysis with an exact answer, checked row by row against its reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from hitpath import jobs
from hitpath.plans import conversion_sql, locations_sql, order_links_sql, orders_sql, paths_sql, quality_sql, visitors_sql, visits_sql

from conftest import assert_same_rows, data_dir, duck_for, duck_rows, spark_rows

CASES = {
    "session_count": (jobs.session_count, visits_sql.SESSION_COUNT),
    "sessions_per_visitor": (jobs.sessions_per_visitor, visits_sql.SESSIONS_PER_VISITOR),
    "top_visitors_by_sessions": (jobs.top_visitors_by_sessions, visits_sql.TOP_VISITORS_BY_SESSIONS),
    "daily_sessions": (jobs.daily_sessions, visits_sql.DAILY_SESSIONS),
    "session_durations": (jobs.session_durations, visits_sql.SESSION_DURATIONS),
    "session_screen_paths": (jobs.session_screen_paths, visits_sql.SESSION_SCREEN_PATHS),
    "visitor_activity_span": (jobs.visitor_activity_span, visits_sql.VISITOR_ACTIVITY_SPAN),
    "split_visits": (jobs.split_visits, visits_sql.SPLIT_VISITS),
    "duplicate_session_rows": (jobs.duplicate_session_rows, visits_sql.DUPLICATE_SESSION_ROWS),
    "time_between_visits": (jobs.time_between_visits, visits_sql.TIME_BETWEEN_VISITS),
    "visitor_weekly_retention": (jobs.visitor_weekly_retention, visits_sql.VISITOR_WEEKLY_RETENTION),
    "flatten_hits": (jobs.flatten_hits, visits_sql.FLATTEN_HITS),
    "first_confirmation_hit": (jobs.first_confirmation_hit, conversion_sql.FIRST_CONFIRMATION_HIT),
    "avg_minutes_to_confirmation": (jobs.avg_minutes_to_confirmation, conversion_sql.AVG_MINUTES_TO_CONFIRMATION),
    "minutes_to_confirmation_by_os": (
        jobs.minutes_to_confirmation_by_os,
        conversion_sql.MINUTES_TO_CONFIRMATION_BY_OS,
    ),
    "conversion_rate_by_os": (jobs.conversion_rate_by_os, conversion_sql.CONVERSION_RATE_BY_OS),
    "funnel_stage_reach": (jobs.funnel_stage_reach, conversion_sql.FUNNEL_STAGE_REACH),
    "funnel_order_reach": (jobs.funnel_order_reach, conversion_sql.FUNNEL_ORDER_REACH),
    "checkout_abandonment_by_day": (jobs.checkout_abandonment_by_day, conversion_sql.CHECKOUT_ABANDONMENT_BY_DAY),
    "payment_provider_conversion": (jobs.payment_provider_conversion, conversion_sql.PAYMENT_PROVIDER_CONVERSION),
    "hit_dimensions": (jobs.hit_dimensions, locations_sql.HIT_DIMENSIONS_SQL),
    "located_hits": (jobs.located_hits, locations_sql.LOCATED_HITS),
    "user_journey": (jobs.user_journey, locations_sql.USER_JOURNEY),
    "step_pairs": (jobs.step_pairs, locations_sql.STEP_PAIRS),
    "step_pairs_left": (jobs.step_pairs_left, locations_sql.STEP_PAIRS_LEFT),
    "location_changes": (jobs.location_changes, locations_sql.LOCATION_CHANGES),
    "location_changes_visitor_scope": (
        jobs.location_changes_visitor_scope,
        locations_sql.LOCATION_CHANGES_VISITOR_SCOPE,
    ),
    "stage_change_rates": (jobs.stage_change_rates, locations_sql.STAGE_CHANGE_RATES),
    "location_change_by_city": (jobs.location_change_by_city, locations_sql.LOCATION_CHANGE_BY_CITY),
    "location_move_distance": (jobs.location_move_distance, locations_sql.LOCATION_MOVE_DISTANCE),
    "order_locations": (jobs.order_locations, orders_sql.ORDER_LOCATIONS),
    "changed_visitor_orders": (jobs.changed_visitor_orders, orders_sql.CHANGED_VISITOR_ORDERS),
    "reconcile_orders": (jobs.reconcile_orders, orders_sql.RECONCILE_ORDERS),
    "changed_address_outcomes": (jobs.changed_address_outcomes, orders_sql.CHANGED_ADDRESS_OUTCOMES),
    "changed_address_outcomes_visitor_scope": (
        jobs.changed_address_outcomes_visitor_scope,
        orders_sql.CHANGED_ADDRESS_OUTCOMES_VISITOR_SCOPE,
    ),
    "dropoff_distance_match": (jobs.dropoff_distance_match, orders_sql.DROPOFF_DISTANCE_MATCH),
    "order_status": (jobs.order_status, orders_sql.ORDER_STATUS),
    "visitor_order_outcomes": (jobs.visitor_order_outcomes, orders_sql.VISITOR_ORDER_OUTCOMES),
    "orders_missing_in_backend": (jobs.orders_missing_in_backend, orders_sql.ORDERS_MISSING_IN_BACKEND),
    "backend_orders_without_session": (
        jobs.backend_orders_without_session,
        orders_sql.BACKEND_ORDERS_WITHOUT_SESSION,
    ),
    "repeat_orderers": (jobs.repeat_orderers, orders_sql.REPEAT_ORDERERS),
    "one_row_per_order": (jobs.one_row_per_order, orders_sql.ONE_ROW_PER_ORDER),
    "orders_per_day": (jobs.orders_per_day, orders_sql.ORDERS_PER_DAY),
    "decline_reason_counts": (jobs.decline_reason_counts, orders_sql.DECLINE_REASON_COUNTS),
    "retried_orders": (jobs.retried_orders, orders_sql.RETRIED_ORDERS),
    "declined_then_delivered": (jobs.declined_then_delivered, orders_sql.DECLINED_THEN_DELIVERED),
    "customer_dropoff_mismatch": (jobs.customer_dropoff_mismatch, orders_sql.CUSTOMER_DROPOFF_MISMATCH),
    "order_id_source_mismatch": (jobs.order_id_source_mismatch, orders_sql.ORDER_ID_SOURCE_MISMATCH),
    "order_to_backend_lag": (jobs.order_to_backend_lag, orders_sql.ORDER_TO_BACKEND_LAG),
    "app_order_ledger": (jobs.app_order_ledger, order_links_sql.APP_ORDER_LEDGER),
    "link_unmatched_orders": (jobs.link_unmatched_orders, order_links_sql.LINK_UNMATCHED_ORDERS),
    "order_address_trail": (jobs.order_address_trail, order_links_sql.ORDER_ADDRESS_TRAIL),
    "address_change_impact": (jobs.address_change_impact, order_links_sql.ADDRESS_CHANGE_IMPACT),
    "rebuild_visits": (jobs.rebuild_visits, visits_sql.REBUILT_VISITS),
    "visitor_delivery_places": (jobs.visitor_delivery_places, order_links_sql.VISITOR_DELIVERY_PLACES),
    "stream_overdue_orders": (jobs.stream_overdue_orders, order_links_sql.OVERDUE_ORDERS),
    "time_to_confirmation_curve": (jobs.time_to_confirmation_curve, paths_sql.TIME_TO_CONFIRMATION_CURVE),
    "order_chance_by_screen": (jobs.order_chance_by_screen, paths_sql.ORDER_CHANCE_BY_SCREEN),
    "abandoned_checkout_sequences": (jobs.abandoned_checkout_sequences, paths_sql.ABANDONED_CHECKOUT_SEQUENCES),
    "session_details": (jobs.session_details, visitors_sql.SESSION_DETAILS_SQL),
    "latest_session": (jobs.latest_session, visitors_sql.LATEST_SESSION),
    "visitor_summary": (jobs.visitor_summary, visitors_sql.VISITOR_SUMMARY),
    "visitor_lookup": (jobs.visitor_lookup, visitors_sql.VISITOR_LOOKUP),
    "application_type_counts": (jobs.application_type_counts, visitors_sql.APPLICATION_TYPE_COUNTS),
    "address_change_rate_by_os": (jobs.address_change_rate_by_os, visitors_sql.ADDRESS_CHANGE_RATE_BY_OS),
    "visitor_cities": (jobs.visitor_cities, visitors_sql.VISITOR_CITIES),
    "coordinate_quality": (jobs.coordinate_quality, quality_sql.COORDINATE_QUALITY),
    "hits_out_of_order": (jobs.hits_out_of_order, quality_sql.HITS_OUT_OF_ORDER),
    "hourly_hits_by_screen": (jobs.hourly_hits_by_screen, quality_sql.HOURLY_HITS_BY_SCREEN),
    "top_search_terms": (jobs.top_search_terms, quality_sql.TOP_SEARCH_TERMS),
    "dimension_pivot": (jobs.dimension_pivot, quality_sql.DIMENSION_PIVOT),
}

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, dataset):
    job, sql = CASES[name]
    folder = data_dir(dataset)
    got = job(spark, folder)
    want = duck_rows(duck_for(folder), sql)
    assert_same_rows(spark_rows(got), want)
