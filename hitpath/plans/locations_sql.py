"""Reference DuckDB statements for hit dimensions, journeys and location changes."""

from hitpath.plans.shared_sql import HIT_DIMENSIONS, JOURNEY, SESSION_PAIRS, VISITOR_PAIRS, with_ctes

HIT_DIMENSIONS_SQL = with_ctes(HIT_DIMENSIONS) + """
SELECT fullvisitorid, visitId, visitStartTime, time, screen, locationLon, locationLat, transactionid
FROM hit_dims
"""

LOCATED_HITS = with_ctes(HIT_DIMENSIONS) + """
SELECT fullvisitorid, visitId, visitStartTime, time, screen, locationLon, locationLat, transactionid
FROM hit_dims
WHERE locationLat IS NOT NULL OR locationLon IS NOT NULL
"""

USER_JOURNEY = with_ctes(JOURNEY) + """
SELECT fullvisitorid, visitId, visitStartTime, time, screen, locationLon, locationLat, transactionid, step
FROM journey
"""

STEP_PAIRS = with_ctes(SESSION_PAIRS) + """
SELECT fullvisitorid, visitId, visitStartTime, step, time, locationLon, locationLat,
       next_time, next_locationLon, next_locationLat
FROM pairs
"""

STEP_PAIRS_LEFT = with_ctes(JOURNEY) + """
SELECT a.fullvisitorid, a.visitId, a.visitStartTime, a.step, a.time, a.locationLon, a.locationLat,
       b.time AS next_time, b.locationLon AS next_locationLon, b.locationLat AS next_locationLat
FROM journey a
LEFT JOIN journey b
  ON a.fullvisitorid = b.fullvisitorid AND a.visitId = b.visitId
 AND a.visitStartTime = b.visitStartTime AND b.step = a.step + 1
"""

LOCATION_CHANGES = with_ctes(SESSION_PAIRS) + """
SELECT fullvisitorid, visitId, screen, visitStartTime, change_flag, transactionid
FROM pairs
"""

LOCATION_CHANGES_VISITOR_SCOPE = with_ctes(VISITOR_PAIRS) + """
SELECT fullvisitorid, visitId, screen, visitStartTime, change_flag, transactionid
FROM pairs
"""

STAGE_CHANGE_RATES = with_ctes(SESSION_PAIRS) + """
SELECT screen, count(*) AS pairs, count(*) FILTER (WHERE change_flag = 'Changed') AS changed,
       count(*) FILTER (WHERE change_flag = 'Changed') / count(*) AS change_rate
FROM pairs
GROUP BY screen
"""

LOCATION_MOVE_DISTANCE = with_ctes(SESSION_PAIRS) + """
SELECT fullvisitorid, visitId, visitStartTime, step, screen,
       2 * 6371008.8 * asin(sqrt(least(1.0, greatest(0.0,
           pow(sin(radians(next_locationLat - locationLat) / 2), 2)
           + cos(radians(locationLat)) * cos(radians(next_locationLat))
             * pow(sin(radians(next_locationLon - locationLon) / 2), 2))))) AS distance_m
FROM pairs
WHERE locationLon IS NOT NULL AND locationLat IS NOT NULL
  AND next_locationLon IS NOT NULL AND next_locationLat IS NOT NULL
"""

# Per city: visits (session keys without NULL parts), those with a Changed pair, and the share.
LOCATION_CHANGE_BY_CITY = with_ctes(SESSION_PAIRS) + """,
visit_city AS (
    SELECT fullvisitorid, visitId, visitStartTime,
           min(CASE WHEN c <> '' THEN c END) AS city
    FROM (
        SELECT fullvisitorid, visitId, visitStartTime,
               list_filter(h.customDimensions, lambda d: d.index = 16)[1].value AS c
        FROM hits
    ) t
    GROUP BY fullvisitorid, visitId, visitStartTime
),
keys AS (
    SELECT DISTINCT fullvisitorid, visitId, visitStartTime
    FROM app_sessions
    WHERE fullvisitorid IS NOT NULL AND visitId IS NOT NULL AND visitStartTime IS NOT NULL
),
changed AS (
    SELECT DISTINCT fullvisitorid, visitId, visitStartTime FROM pairs WHERE change_flag = 'Changed'
),
visits AS (
    SELECT k.fullvisitorid, k.visitId, k.visitStartTime, vc.city, ch.fullvisitorid IS NOT NULL AS changed
    FROM keys k
    LEFT JOIN visit_city vc
      ON k.fullvisitorid = vc.fullvisitorid AND k.visitId = vc.visitId AND k.visitStartTime = vc.visitStartTime
    LEFT JOIN changed ch
      ON k.fullvisitorid = ch.fullvisitorid AND k.visitId = ch.visitId AND k.visitStartTime = ch.visitStartTime
)
SELECT city, count(*) AS visits, count(*) FILTER (WHERE changed) AS changed_visits,
       count(*) FILTER (WHERE changed) / count(*) AS changed_share
FROM visits
GROUP BY city
"""

VISITOR_ADDRESS_HISTORY = with_ctes(
    HIT_DIMENSIONS,
    """
moments AS (
    SELECT DISTINCT fullvisitorid, visitStartTime * 1000 + time AS moment, locationLon, locationLat
    FROM hit_dims
    WHERE fullvisitorid IS NOT NULL AND time IS NOT NULL AND locationLon IS NOT NULL AND locationLat IS NOT NULL
),
seen AS (
    SELECT *, lag(locationLon) OVER w AS lon_before, lag(locationLat) OVER w AS lat_before
    FROM moments
    WINDOW w AS (PARTITION BY fullvisitorid ORDER BY moment, locationLon, locationLat)
)""",
) + """
SELECT fullvisitorid, row_number() OVER w AS period, locationLon, locationLat,
       epoch_ms(moment) AS valid_from, epoch_ms(lead(moment) OVER w) AS valid_to
FROM seen
WHERE lon_before IS NULL OR locationLon <> lon_before OR locationLat <> lat_before
WINDOW w AS (PARTITION BY fullvisitorid ORDER BY moment, locationLon, locationLat)
"""
