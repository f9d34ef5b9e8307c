"""Reference DuckDB statements for the order ledger, recovered links and address comparisons."""

from hitpath.plans.shared_sql import HIT_DIMENSIONS, ORDER_IDS, SESSION_PAIRS, with_ctes


def distance_sql(a: str, b: str) -> str:
    """Great-circle metres between two ``lon``/``lat`` structs; NULL if any part is missing."""
    return f"""CASE WHEN {a}.lat + {a}.lon + {b}.lat + {b}.lon IS NOT NULL THEN 2 * 6371008.8 * asin(sqrt(least(1.0,
        greatest(0.0, pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
            + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))))) END"""


APP_ORDER_LEDGER = with_ctes(ORDER_IDS) + """,
orders AS (
    SELECT fullvisitorid, transactionid, min((visitStartTime, visitId)) AS v
    FROM order_ids GROUP BY ALL
),
visits AS (
    SELECT fullvisitorid, visitId, visitStartTime, min(operatingSystem) AS operatingSystem,
           len(list_distinct(flatten(list(coalesce(list_transform(list_filter(dims,
               lambda d: d.index IN (18, 19) AND d.value NOT IN ('', 'N', 'A', 'NA')), lambda d: d.value), [])))))
               > 2 AS address_changed
    FROM pooled GROUP BY ALL
)
SELECT o.fullvisitorid, o.transactionid, v.visitId, v.visitStartTime, v.operatingSystem, v.address_changed,
       count(DISTINCT b.backendOrderId) AS attempts, count(b.frontendOrderId) > 0 AS is_order_placed,
       coalesce(bool_or(b.frontendOrderId IS NOT NULL AND b.declinereason_code IS NULL), false) AS is_order_delivered,
       coalesce(bool_or(b.geopointDropoff IS NOT NULL), false) AS dropped_off
FROM orders o
JOIN visits v ON v.fullvisitorid = o.fullvisitorid AND (v.visitStartTime, v.visitId) = o.v
LEFT JOIN backend_orders b ON b.frontendOrderId = o.transactionid
GROUP BY ALL
"""

LINK_UNMATCHED_ORDERS = with_ctes(HIT_DIMENSIONS, ORDER_IDS) + """
SELECT DISTINCT h.fullvisitorid, h.visitId, h.visitStartTime, h.time, h.transactionid, b.backendOrderId, b.frontendOrderId,
       (epoch_us(b.createdAt) - h.visitStartTime * 1000000 - h.time * 1000) / 1e6 AS lag_seconds
FROM hit_dims h
JOIN backend_orders b ON b.geopointCustomer.lon = h.locationLon AND b.geopointCustomer.lat = h.locationLat
WHERE h.screen = 'order_confirmation'
  AND NOT EXISTS (SELECT 1 FROM backend_orders x WHERE x.frontendOrderId = h.transactionid)
  AND NOT EXISTS (SELECT 1 FROM order_ids o WHERE o.transactionid = b.frontendOrderId)
  AND epoch_us(b.createdAt) - h.visitStartTime * 1000000 - h.time * 1000 BETWEEN 0 AND 60000000
"""

ORDER_ADDRESS_TRAIL = with_ctes(HIT_DIMENSIONS) + f""",
app AS (
    SELECT DISTINCT fullvisitorid, transactionid, locationLat, locationLon,
           {{'lon': locationLon, 'lat': locationLat}} AS point
    FROM hit_dims WHERE transactionid IS NOT NULL AND locationLat + locationLon IS NOT NULL
),
attempts AS (
    SELECT DISTINCT backendOrderId, frontendOrderId, geopointCustomer AS c, geopointDropoff AS d FROM backend_orders
)
SELECT fullvisitorid, transactionid, locationLat, locationLon, backendOrderId,
       CASE WHEN c.lon + c.lat IS NOT NULL THEN locationLon = c.lon AND locationLat = c.lat END AS customer_matched,
       CASE WHEN c.lon + c.lat + d.lon + d.lat IS NOT NULL THEN c.lon = d.lon AND c.lat = d.lat END AS dropoff_matched,
       {distance_sql("point", "c")} AS app_to_customer_m, {distance_sql("c", "d")} AS customer_to_dropoff_m
FROM app JOIN attempts ON frontendOrderId = transactionid
"""

ADDRESS_CHANGE_IMPACT = with_ctes(SESSION_PAIRS) + """,
orders AS (
    SELECT j.fullvisitorid, j.transactionid, count(b.frontendOrderId) > 0 AS placed,
           coalesce(bool_or(b.geopointDropoff IS NOT NULL), false) AS delivered,
           coalesce(bool_or(b.geopointDropoff.lon = j.locationLon AND b.geopointDropoff.lat = j.locationLat), false) AS matched
    FROM journey j LEFT JOIN backend_orders b ON b.frontendOrderId = j.transactionid
    WHERE j.transactionid IS NOT NULL
    GROUP BY ALL
),
visitors AS (
    SELECT fullvisitorid, fullvisitorid IN (SELECT fullvisitorid FROM pairs WHERE change_flag = 'Changed') AS address_changed
    FROM (SELECT DISTINCT fullvisitorid FROM app_sessions)
)
SELECT address_changed, count(DISTINCT v.fullvisitorid) AS visitors, count(DISTINCT o.fullvisitorid) AS ordering_visitors,
       count(o.transactionid) AS orders, count_if(placed) AS placed, count_if(delivered) AS delivered, count_if(matched) AS matched
FROM visitors v LEFT JOIN orders o USING (fullvisitorid)
GROUP BY address_changed
"""

OVERDUE_ORDERS = with_ctes(HIT_DIMENSIONS) + """,
orders AS (
    SELECT fullvisitorid, transactionid, min(visitStartTime * 1000000 + time * 1000) AS shown
    FROM hit_dims WHERE transactionid IS NOT NULL AND time IS NOT NULL GROUP BY ALL
)
SELECT fullvisitorid, transactionid, make_timestamp(shown) AS confirmed_at, make_timestamp(shown + 20000000) AS due_at
FROM orders o
WHERE shown + 20000000 < (SELECT max(epoch_us(createdAt)) FROM backend_orders)
  AND NOT EXISTS (SELECT 1 FROM backend_orders b
                  WHERE b.frontendOrderId = o.transactionid AND epoch_us(b.createdAt) <= o.shown + 20000000)
"""

VISITOR_DELIVERY_PLACES = with_ctes(ORDER_IDS).replace("WITH", "WITH RECURSIVE", 1) + f""",
deliveries AS (
    SELECT DISTINCT o.fullvisitorid, b.backendOrderId, b.createdAt,
           {{'lon': b.geopointDropoff.lon, 'lat': b.geopointDropoff.lat}} AS p
    FROM order_ids o JOIN backend_orders b ON b.frontendOrderId = o.transactionid
    WHERE b.geopointDropoff.lon + b.geopointDropoff.lat IS NOT NULL
),
points AS (SELECT DISTINCT fullvisitorid, p FROM deliveries),
links AS (
    SELECT a.fullvisitorid, a.p AS a, b.p AS b
    FROM points a JOIN points b ON a.fullvisitorid = b.fullvisitorid AND {distance_sql('a.p', 'b.p')} <= 50
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT r.fullvisitorid, r.a, l.b FROM reached r JOIN links l ON l.fullvisitorid = r.fullvisitorid AND l.a = r.b
),
places AS (SELECT fullvisitorid, a AS p, min(b) AS place FROM reached GROUP BY ALL)
SELECT fullvisitorid, place.lon AS place_lon, place.lat AS place_lat, count(*) AS deliveries,
       min(createdAt) AS first_created, max(createdAt) AS last_created
FROM deliveries JOIN places USING (fullvisitorid, p)
GROUP BY ALL
"""
