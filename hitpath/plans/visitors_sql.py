"""Reference DuckDB statements for session details, visitor summaries and lookups."""

from hitpath.plans.shared_sql import BACKEND_STATUS, POOLED, SESSION_DETAILS, with_ctes

SESSION_DETAILS_SQL = with_ctes(SESSION_DETAILS) + """
SELECT fullvisitorid, visitId, visitStartTime, operatingSystem, address_changed, transactionid
FROM details
"""

LATEST_SESSION = """
SELECT fullvisitorid, arg_max(visitId, (visitStartTime, visitId)) AS visitId,
       max(visitStartTime) AS visitStartTime
FROM app_sessions
GROUP BY fullvisitorid
"""

_SUMMARY = (
    SESSION_DETAILS
    + ""","""
    + BACKEND_STATUS.strip()
    + """,
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY fullvisitorid
            ORDER BY visitStartTime DESC, visitId DESC, address_changed DESC,
                     transactionid DESC NULLS LAST, operatingSystem DESC NULLS LAST) AS rn
        FROM details)
    WHERE rn = 1
),
summary AS (
    SELECT l.fullvisitorid AS full_visitor_id, l.address_changed,
           s.frontendOrderId IS NOT NULL AS is_order_placed,
           coalesce(s.not_declined, false) AS is_order_delivered,
           l.operatingSystem AS application_type
    FROM latest l
    LEFT JOIN backend_status s ON l.transactionid = s.frontendOrderId
)"""
)

VISITOR_SUMMARY = with_ctes(_SUMMARY) + """
SELECT * FROM summary
"""

VISITOR_LOOKUP = with_ctes(_SUMMARY) + """
SELECT r.request_id, r.fullvisitorid, s.full_visitor_id IS NOT NULL AS found,
       s.address_changed, s.is_order_placed, s.is_order_delivered, s.application_type
FROM lookup_requests r
LEFT JOIN summary s ON r.fullvisitorid = s.full_visitor_id
"""

APPLICATION_TYPE_COUNTS = with_ctes(_SUMMARY) + """
SELECT application_type, count(*) AS visitors,
       count(*) FILTER (WHERE address_changed) AS address_changed,
       count(*) FILTER (WHERE is_order_placed) AS placed,
       count(*) FILTER (WHERE is_order_delivered) AS delivered
FROM summary
GROUP BY application_type
"""

ADDRESS_CHANGE_RATE_BY_OS = with_ctes(SESSION_DETAILS) + """
SELECT operatingSystem, count(*) AS rows, count(*) FILTER (WHERE address_changed) AS changed,
       count(*) FILTER (WHERE address_changed) / count(*) AS change_rate
FROM details
GROUP BY operatingSystem
"""

VALIDATE_LOOKUP_REQUESTS = """
SELECT r.request_id, r.fullvisitorid,
       CASE WHEN r.fullvisitorid IS NULL THEN 'null_id'
            WHEN k.fullvisitorid IS NULL THEN 'unknown'
            ELSE 'ok' END AS status
FROM lookup_requests r
LEFT JOIN (SELECT DISTINCT fullvisitorid FROM app_sessions) k ON r.fullvisitorid = k.fullvisitorid
"""

VISITOR_CITIES = with_ctes(POOLED) + """,
cities AS (
    SELECT DISTINCT fullvisitorid, c
    FROM (SELECT fullvisitorid,
                 unnest(list_transform(list_filter(dims, lambda d: d.index = 16), lambda d: d.value)) AS c
          FROM pooled)
    WHERE c IS NOT NULL
)
SELECT fullvisitorid, list_sort(list(c)) AS cities, CAST(count(*) AS BIGINT) AS city_count
FROM cities
GROUP BY fullvisitorid
"""

ADDRESS_CHANGE_ALERTS = with_ctes(SESSION_DETAILS) + """
SELECT DISTINCT fullvisitorid, visitId, visitStartTime, transactionid
FROM details
WHERE address_changed
"""
