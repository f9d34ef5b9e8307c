"""Reference DuckDB statements for order outcomes, backend attempts and app order ids."""

from hitpath.plans.shared_sql import (
    BACKEND_STATUS,
    HITS,
    ORDER_IDS,
    SESSION_PAIRS,
    VISITOR_PAIRS,
    with_ctes,
)

_ATTEMPTS = """
attempts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY backendOrderId ORDER BY createdAt) AS rn
        FROM backend_orders WHERE backendOrderId IS NOT NULL)
    WHERE rn = 1
)"""

_ORDER_LOCATIONS = """
order_locations AS (
    SELECT DISTINCT fullvisitorid, transactionid, locationLat, locationLon
    FROM journey WHERE transactionid IS NOT NULL
)"""

_CHANGED_ORDERS = (
    _ORDER_LOCATIONS
    + """,
changed_orders AS (
    SELECT * FROM order_locations
    WHERE fullvisitorid IN (SELECT fullvisitorid FROM pairs WHERE change_flag = 'Changed')
)"""
)

_RECONCILED = (
    _CHANGED_ORDERS
    + """,
reconciled AS (
    SELECT o.fullvisitorid, o.transactionid, o.locationLat, o.locationLon, b.backendOrderId,
           b.frontendOrderId IS NOT NULL AS order_placed,
           b.geopointDropoff IS NOT NULL AS order_delivered,
           CASE WHEN b.frontendOrderId IS NULL OR b.geopointDropoff IS NULL
                  OR o.locationLat IS NULL OR o.locationLon IS NULL
                  OR b.geopointDropoff.lon IS NULL OR b.geopointDropoff.lat IS NULL THEN NULL
                ELSE o.locationLon = b.geopointDropoff.lon AND o.locationLat = b.geopointDropoff.lat
           END AS location_matched,
           b.geopointDropoff AS dropoff
    FROM changed_orders o
    LEFT JOIN backend_orders b ON o.transactionid = b.frontendOrderId
)"""
)

ORDER_LOCATIONS = with_ctes(SESSION_PAIRS, _ORDER_LOCATIONS) + """
SELECT fullvisitorid, transactionid, locationLat, locationLon FROM order_locations
"""

CHANGED_VISITOR_ORDERS = with_ctes(SESSION_PAIRS, _CHANGED_ORDERS) + """
SELECT fullvisitorid, transactionid, locationLat, locationLon FROM changed_orders
"""

RECONCILE_ORDERS = with_ctes(SESSION_PAIRS, _RECONCILED) + """
SELECT fullvisitorid, transactionid, locationLat, locationLon, backendOrderId,
       order_placed, order_delivered, location_matched
FROM reconciled
"""

CHANGED_ADDRESS_OUTCOMES = with_ctes(SESSION_PAIRS, _RECONCILED) + """
SELECT fullvisitorid, order_placed, order_delivered, location_matched FROM reconciled
"""

CHANGED_ADDRESS_OUTCOMES_VISITOR_SCOPE = with_ctes(VISITOR_PAIRS, _RECONCILED) + """
SELECT fullvisitorid, order_placed, order_delivered, location_matched FROM reconciled
"""

DROPOFF_DISTANCE_MATCH = with_ctes(SESSION_PAIRS, _RECONCILED) + """,
measured AS (
    SELECT *,
           CASE WHEN dropoff.lat + dropoff.lon + locationLat + locationLon IS NOT NULL THEN
           2 * 6371008.8 * asin(sqrt(least(1.0, greatest(0.0,
               pow(sin(radians(dropoff.lat - locationLat) / 2), 2)
               + cos(radians(locationLat)) * cos(radians(dropoff.lat))
                 * pow(sin(radians(dropoff.lon - locationLon) / 2), 2))))) END AS distance_m
    FROM reconciled
)
SELECT fullvisitorid, transactionid, locationLat, locationLon, backendOrderId, distance_m,
       distance_m <= 50.0 AS within_radius
FROM measured
"""

ORDER_STATUS = with_ctes(ORDER_IDS, BACKEND_STATUS) + """
SELECT o.transactionid, s.frontendOrderId IS NOT NULL AS is_order_placed,
       coalesce(s.not_declined, false) AS is_order_delivered
FROM (SELECT DISTINCT transactionid FROM order_ids) o
LEFT JOIN backend_status s ON o.transactionid = s.frontendOrderId
"""

VISITOR_ORDER_OUTCOMES = with_ctes(ORDER_IDS, BACKEND_STATUS) + """
SELECT o.fullvisitorid, count(*) AS orders, count(s.frontendOrderId) AS placed,
       count(*) FILTER (WHERE s.not_declined) AS delivered
FROM (SELECT DISTINCT fullvisitorid, transactionid FROM order_ids) o
LEFT JOIN backend_status s ON o.transactionid = s.frontendOrderId
GROUP BY o.fullvisitorid
"""

ORDERS_MISSING_IN_BACKEND = with_ctes(ORDER_IDS) + """
SELECT fullvisitorid, transactionid, min(visitStartTime) AS first_seen
FROM order_ids
WHERE transactionid NOT IN (SELECT frontendOrderId FROM backend_orders WHERE frontendOrderId IS NOT NULL)
GROUP BY fullvisitorid, transactionid
"""

BACKEND_ORDERS_WITHOUT_SESSION = with_ctes(ORDER_IDS, _ATTEMPTS) + """
SELECT backendOrderId, frontendOrderId, createdAt
FROM attempts
WHERE frontendOrderId IS NULL
   OR frontendOrderId NOT IN (SELECT transactionid FROM order_ids)
"""

REPEAT_ORDERERS = with_ctes(ORDER_IDS) + """
SELECT fullvisitorid, count(DISTINCT visitId) AS order_visits, count(DISTINCT transactionid) AS order_ids
FROM order_ids
WHERE transactionid <> 'NA'
GROUP BY fullvisitorid
HAVING count(DISTINCT visitId) >= 2
"""

ONE_ROW_PER_ORDER = """
SELECT frontendOrderId, count(DISTINCT backendOrderId) AS attempts,
       NOT bool_or(declinereason_code IS NULL) AS is_declined,
       CASE WHEN NOT bool_or(declinereason_code IS NULL) THEN min(declinereason_code) END
           AS declinereason_code
FROM backend_orders
WHERE frontendOrderId IS NOT NULL
GROUP BY frontendOrderId
"""

ORDERS_PER_DAY = with_ctes(_ATTEMPTS) + """
SELECT CAST(createdAt AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS attempts,
       count(declinereason_code) AS declined, count(geopointDropoff) AS delivered,
       count(DISTINCT frontendOrderId) AS app_orders
FROM attempts
GROUP BY 1
"""

DECLINE_REASON_COUNTS = with_ctes(_ATTEMPTS) + """
SELECT declinereason_code, count(*) AS attempts, count(DISTINCT frontendOrderId) AS orders
FROM attempts
GROUP BY declinereason_code
"""

RETRIED_ORDERS = with_ctes(_ATTEMPTS) + """
SELECT frontendOrderId, count(*) AS attempts, count(declinereason_code) AS declined_attempts,
       arg_max(declinereason_code IS NOT NULL, (createdAt, backendOrderId)) AS final_declined,
       min(createdAt) AS first_created, max(createdAt) AS last_created
FROM attempts
WHERE frontendOrderId IS NOT NULL
GROUP BY frontendOrderId
HAVING count(*) >= 2
"""

DECLINED_THEN_DELIVERED = with_ctes(_ATTEMPTS) + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY frontendOrderId ORDER BY createdAt, backendOrderId) AS k
    FROM attempts WHERE frontendOrderId IS NOT NULL
),
firsts AS (SELECT * FROM ranked WHERE k = 1 AND declinereason_code IS NOT NULL),
recovered AS (
    SELECT frontendOrderId, min(createdAt) AS t
    FROM ranked WHERE k > 1 AND declinereason_code IS NULL AND geopointDropoff IS NOT NULL
    GROUP BY frontendOrderId
)
SELECT f.frontendOrderId, f.declinereason_code AS first_code,
       (epoch_us(r.t) - epoch_us(f.createdAt)) / 1000000.0 AS recovery_seconds
FROM firsts f JOIN recovered r USING (frontendOrderId)
"""

CUSTOMER_DROPOFF_MISMATCH = with_ctes(_ATTEMPTS) + """
SELECT backendOrderId, frontendOrderId,
       geopointCustomer.lon = geopointDropoff.lon AND geopointCustomer.lat = geopointDropoff.lat AS exact_match,
       CASE WHEN geopointDropoff.lat + geopointDropoff.lon + geopointCustomer.lat + geopointCustomer.lon IS NOT NULL THEN
       2 * 6371008.8 * asin(sqrt(least(1.0, greatest(0.0,
           pow(sin(radians(geopointDropoff.lat - geopointCustomer.lat) / 2), 2)
           + cos(radians(geopointCustomer.lat)) * cos(radians(geopointDropoff.lat))
             * pow(sin(radians(geopointDropoff.lon - geopointCustomer.lon) / 2), 2))))) END AS distance_m
FROM attempts
WHERE geopointCustomer IS NOT NULL AND geopointDropoff IS NOT NULL
"""

ORDER_ID_SOURCE_MISMATCH = with_ctes(HITS) + """,
ids AS (
    SELECT fullvisitorid, visitId, visitStartTime, h.hitNumber AS hitNumber, h.transactionId AS transactionId,
           list_filter(h.customDimensions, lambda d: d.index = 36)[1].value AS dim_order_id
    FROM hits
)
SELECT *, CASE WHEN transactionId IS NOT NULL AND dim_order_id IS NOT NULL AND transactionId = dim_order_id
                    THEN 'both_equal'
               WHEN transactionId IS NOT NULL AND dim_order_id IS NOT NULL THEN 'both_differ'
               WHEN dim_order_id IS NOT NULL THEN 'dimension_only'
               ELSE 'field_only' END AS agreement
FROM ids
WHERE transactionId IS NOT NULL OR dim_order_id IS NOT NULL
"""

ORDER_TO_BACKEND_LAG = with_ctes(HITS) + """,
app AS (
    SELECT list_filter(h.customDimensions, lambda d: d.index = 36)[1].value AS transactionid,
           min(visitStartTime * 1000 + h.time) AS ms
    FROM hits
    GROUP BY 1
    HAVING transactionid IS NOT NULL
),
backend AS (
    SELECT frontendOrderId AS transactionid, min(createdAt) AS backend_time
    FROM backend_orders WHERE frontendOrderId IS NOT NULL GROUP BY 1
)
SELECT transactionid, make_timestamptz(ms * 1000) AS app_time, backend_time,
       (epoch_us(backend_time) - ms * 1000) / 1000000.0 AS lag_seconds
FROM app JOIN backend USING (transactionid)
"""

STREAM_ORDER_STATUS = with_ctes(_ATTEMPTS) + """
SELECT frontendOrderId, count(*) AS attempts, bool_and(declinereason_code IS NOT NULL) AS declined,
       bool_or(geopointDropoff IS NOT NULL) AS delivered, max(createdAt) AS last_created
FROM attempts
WHERE frontendOrderId IS NOT NULL
GROUP BY frontendOrderId
"""

INGESTED_BACKEND_ORDERS = with_ctes(_ATTEMPTS) + """
SELECT backendOrderId, frontendOrderId, declinereason_code, geopointCustomer, geopointDropoff, createdAt
FROM attempts
"""
