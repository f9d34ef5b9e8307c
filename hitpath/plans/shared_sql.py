"""Shared DuckDB SQL fragments for the reference statements of the analyses.

The reference statements restate each analysis in plain SQL over views
named after the tables (``app_sessions``, ``backend_orders``, ...); the
test suite runs them in DuckDB and compares their rows with the Spark
results. These fragments are the common table expressions they share.
"""

# One row per hit, with the visit's columns (NULL or empty hit arrays give no rows).
HITS = """
hits AS (
    SELECT fullvisitorid, visitId, visitNumber, visitStartTime, operatingSystem, unnest(hit) AS h
    FROM app_sessions
)"""

# Typed screen, coordinates and order id of every hit: first entry of each index.
HIT_DIMENSIONS = (
    HITS
    + """,
hit_dims AS (
    SELECT fullvisitorid, visitId, visitStartTime, h.time AS time,
           list_filter(h.customDimensions, lambda d: d.index = 11)[1].value AS screen,
           TRY_CAST(trim(list_filter(h.customDimensions, lambda d: d.index = 18)[1].value) AS DOUBLE)
               AS locationLon,
           TRY_CAST(trim(list_filter(h.customDimensions, lambda d: d.index = 19)[1].value) AS DOUBLE)
               AS locationLat,
           list_filter(h.customDimensions, lambda d: d.index = 36)[1].value AS transactionid
    FROM hits
)"""
)

# Located funnel hits, staged and ranked by time within the session key.
JOURNEY = (
    HIT_DIMENSIONS
    + """,
journey AS (
    SELECT fullvisitorid, visitId, visitStartTime, time,
           CASE WHEN screen IN ('home', 'shop_list') THEN 'Home'
                WHEN screen = 'checkout' THEN 'Checkout'
                ELSE 'Order Confirmation' END AS screen,
           locationLon, locationLat, transactionid,
           CAST(rank() OVER (PARTITION BY fullvisitorid, visitId, visitStartTime
                             ORDER BY time ASC NULLS FIRST) AS BIGINT) AS step
    FROM hit_dims
    WHERE screen IN ('home', 'shop_list', 'checkout', 'order_confirmation')
      AND (locationLat IS NOT NULL OR locationLon IS NOT NULL)
)"""
)

# Consecutive-step pairs within a session key, with the change flag.
SESSION_PAIRS = (
    JOURNEY
    + """,
pairs AS (
    SELECT a.*, b.time AS next_time, b.locationLon AS next_locationLon, b.locationLat AS next_locationLat,
           CASE WHEN a.locationLon IS NOT NULL AND a.locationLat IS NOT NULL
                 AND b.locationLon IS NOT NULL AND b.locationLat IS NOT NULL
                 AND (a.locationLon <> b.locationLon OR a.locationLat <> b.locationLat)
                THEN 'Changed' ELSE 'Unchanged' END AS change_flag
    FROM journey a
    JOIN journey b
      ON a.fullvisitorid = b.fullvisitorid AND a.visitId = b.visitId
     AND a.visitStartTime = b.visitStartTime AND b.step = a.step + 1
)"""
)

# Pairs as the original statement joins them: successor from any visit of the visitor.
VISITOR_PAIRS = (
    JOURNEY
    + """,
pairs AS (
    SELECT a.*,
           CASE WHEN a.locationLon IS NOT NULL AND a.locationLat IS NOT NULL
                 AND b.locationLon IS NOT NULL AND b.locationLat IS NOT NULL
                 AND (a.locationLon <> b.locationLon OR a.locationLat <> b.locationLat)
                THEN 'Changed' ELSE 'Unchanged' END AS change_flag
    FROM journey a
    JOIN journey b
      ON a.fullvisitorid = b.fullvisitorid AND b.visitStartTime IS NOT NULL AND b.step = a.step + 1
)"""
)

# Per session row: pooled custom-dimension entries of all hits.
POOLED = """
pooled AS (
    SELECT *, flatten(list_transform(hit, lambda x: x.customDimensions)) AS dims
    FROM app_sessions
)"""

# Per session row: the address-change flag and smallest order id.
SESSION_DETAILS = (
    POOLED
    + """,
details AS (
    SELECT fullvisitorid, visitId, visitStartTime, operatingSystem,
           coalesce(len(list_distinct(list_transform(
               list_filter(dims, lambda d: d.index IN (18, 19) AND d.value IS NOT NULL
                                       AND d.value NOT IN ('', 'N', 'A', 'NA')),
               lambda d: d.value))) > 2, false) AS address_changed,
           list_min(list_filter(list_transform(list_filter(dims, lambda d: d.index = 36),
                                               lambda d: d.value),
                                lambda v: v IS NOT NULL)) AS transactionid
    FROM pooled
)"""
)

# Per app order id seen by the backend: whether some attempt was not declined.
BACKEND_STATUS = """
backend_status AS (
    SELECT frontendOrderId, bool_or(declinereason_code IS NULL) AS not_declined
    FROM backend_orders
    WHERE frontendOrderId IS NOT NULL
    GROUP BY frontendOrderId
)"""

# Every non-NULL order-id entry of every hit, with the visit's columns.
ORDER_IDS = (
    POOLED
    + """,
order_ids AS (
    SELECT fullvisitorid, visitId, visitStartTime, v AS transactionid
    FROM (SELECT fullvisitorid, visitId, visitStartTime,
                 unnest(list_transform(list_filter(dims, lambda d: d.index = 36), lambda d: d.value)) AS v
          FROM pooled)
    WHERE v IS NOT NULL
)"""
)


def with_ctes(*parts: str) -> str:
    """Join CTE fragments into a ``WITH`` clause."""
    return "WITH " + ",\n".join(p.strip() for p in parts)
