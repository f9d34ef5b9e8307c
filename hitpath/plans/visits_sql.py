"""Reference DuckDB statements for the visit counts and visit profiles."""

from hitpath.plans.shared_sql import HITS, with_ctes

SESSION_COUNT = """
SELECT count(*) AS sessions
FROM (SELECT DISTINCT fullvisitorid, visitId FROM app_sessions
      WHERE fullvisitorid IS NOT NULL AND visitId IS NOT NULL)
"""

SESSIONS_PER_VISITOR = """
SELECT fullvisitorid, count(DISTINCT visitId) AS total_session
FROM app_sessions
GROUP BY fullvisitorid
"""

TOP_VISITORS_BY_SESSIONS = """
SELECT CAST(row_number() OVER (ORDER BY total_session DESC, fullvisitorid ASC) AS BIGINT) AS rank,
       fullvisitorid, total_session
FROM (SELECT fullvisitorid, count(DISTINCT visitId) AS total_session
      FROM app_sessions GROUP BY fullvisitorid)
ORDER BY total_session DESC, fullvisitorid ASC
LIMIT 10
"""

DAILY_SESSIONS = """
WITH rows AS (
    SELECT DISTINCT * FROM app_sessions
), dayed AS (
    SELECT CAST(DATE '1970-01-01' + CAST(visitStartTime // 86400 AS INTEGER) AS DATE) AS day, *
    FROM rows
)
SELECT day,
       count(DISTINCT (fullvisitorid, visitId))
           FILTER (WHERE fullvisitorid IS NOT NULL AND visitId IS NOT NULL) AS sessions,
       count(DISTINCT fullvisitorid) AS visitors,
       CAST(sum(coalesce(len(hit), 0)) AS BIGINT) AS hits
FROM dayed
GROUP BY day
"""

SESSION_DURATIONS = (
    """
WITH rows AS (SELECT DISTINCT * FROM app_sessions),
per_row AS (
    SELECT fullvisitorid, visitId, visitStartTime, coalesce(len(hit), 0) AS n,
           list_min(list_transform(hit, lambda x: x.time)) AS t0,
           list_max(list_transform(hit, lambda x: x.time)) AS t1
    FROM rows
)
SELECT fullvisitorid, visitId, visitStartTime, CAST(sum(n) AS BIGINT) AS hits,
       max(t1) - min(t0) AS duration_ms
FROM per_row
GROUP BY fullvisitorid, visitId, visitStartTime
"""
)

SESSION_SCREEN_PATHS = """
WITH rows AS (SELECT DISTINCT * FROM app_sessions WHERE len(hit) > 0),
hits AS (
    SELECT fullvisitorid, visitId, visitStartTime, unnest(hit) AS h FROM rows
),
screens AS (
    SELECT fullvisitorid, visitId, visitStartTime, h.time AS time, h.hitNumber AS hitNumber,
           list_filter(h.customDimensions, lambda d: d.index = 11)[1].value AS screen
    FROM hits
)
SELECT fullvisitorid, visitId, visitStartTime,
       coalesce(list(screen ORDER BY time NULLS FIRST, hitNumber NULLS FIRST, screen)
                FILTER (WHERE screen IS NOT NULL), []::VARCHAR[]) AS path
FROM screens
GROUP BY fullvisitorid, visitId, visitStartTime
"""

VISITOR_ACTIVITY_SPAN = """
SELECT fullvisitorid, min(visitStartTime) AS first_start, max(visitStartTime) AS last_start,
       count(DISTINCT visitId) AS visits, max(visitNumber) AS max_visit_number
FROM app_sessions
GROUP BY fullvisitorid
"""

SPLIT_VISITS = """
SELECT fullvisitorid, visitId, count(DISTINCT visitStartTime) AS start_times,
       min(visitStartTime) AS first_start, max(visitStartTime) AS last_start
FROM app_sessions
GROUP BY fullvisitorid, visitId
HAVING count(DISTINCT visitStartTime) >= 2
"""

DUPLICATE_SESSION_ROWS = """
WITH keyed AS (
    SELECT fullvisitorid, visitId, visitStartTime, count(*) AS c
    FROM app_sessions GROUP BY fullvisitorid, visitId, visitStartTime HAVING count(*) >= 2
),
distinct_rows AS (
    SELECT fullvisitorid, visitId, visitStartTime, count(*) AS d
    FROM (SELECT DISTINCT * FROM app_sessions)
    GROUP BY fullvisitorid, visitId, visitStartTime
)
SELECT k.fullvisitorid, k.visitId, k.visitStartTime, k.c AS row_count, d.d AS distinct_rows
FROM keyed k JOIN distinct_rows d USING (fullvisitorid, visitId, visitStartTime)
"""

TIME_BETWEEN_VISITS = """
WITH starts AS (
    SELECT DISTINCT fullvisitorid, visitStartTime FROM app_sessions WHERE visitStartTime IS NOT NULL
),
gaps AS (
    SELECT fullvisitorid,
           visitStartTime - lag(visitStartTime) OVER (PARTITION BY fullvisitorid ORDER BY visitStartTime) AS gap
    FROM starts
)
SELECT fullvisitorid, count(gap) AS gaps, avg(gap) AS mean_gap_s,
       CAST(min(gap) AS BIGINT) AS min_gap_s, CAST(max(gap) AS BIGINT) AS max_gap_s
FROM gaps
GROUP BY fullvisitorid
HAVING count(gap) >= 1
"""

FLATTEN_HITS = with_ctes(HITS) + """
SELECT fullvisitorid, visitId, visitNumber, visitStartTime, operatingSystem,
       h.hitNumber AS hitNumber, h.time AS time, h.hour AS hour, h.type AS type,
       h.eventCategory AS eventCategory, h.eventAction AS eventAction, h.eventLabel AS eventLabel,
       h.transactionId AS transactionId
FROM hits
"""

VISITOR_WEEKLY_RETENTION = """
WITH weeks AS (
    SELECT DISTINCT fullvisitorid,
           CAST(date_trunc('week', CAST(DATE '1970-01-01' + CAST(floor(visitStartTime / 86400) AS INTEGER) AS DATE))
                AS DATE) AS week
    FROM app_sessions
    WHERE fullvisitorid IS NOT NULL AND visitStartTime IS NOT NULL
), cohorts AS (
    SELECT fullvisitorid, min(week) AS cohort_week FROM weeks GROUP BY fullvisitorid
), counts AS (
    SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS weeks_since, count(*) AS visitors
    FROM weeks w JOIN cohorts c USING (fullvisitorid)
    GROUP BY 1, 2
), sizes AS (
    SELECT cohort_week, count(*) AS cohort_visitors FROM cohorts GROUP BY 1
)
SELECT k.cohort_week, k.weeks_since, k.visitors, s.cohort_visitors, k.visitors / s.cohort_visitors AS retention
FROM counts k JOIN sizes s USING (cohort_week)
"""

REBUILT_VISITS = """
WITH hits AS (
    SELECT fullvisitorid, visitId, visitStartTime, visitStartTime * 1000 + h.time AS instant,
           coalesce(list_filter(h.customDimensions, lambda d: d.index = 11)[1].value = 'order_confirmation', false) AS confirmed
    FROM (SELECT fullvisitorid, visitId, visitStartTime, unnest(hit) AS h FROM (SELECT DISTINCT * FROM app_sessions))
    WHERE h.time IS NOT NULL
),
paused AS (
    SELECT *, instant - lag(instant) OVER (PARTITION BY fullvisitorid ORDER BY instant) > 1800000 AS pause FROM hits
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause) OVER (PARTITION BY fullvisitorid ORDER BY instant) AS visit_number FROM paused
)
SELECT fullvisitorid, visit_number, make_timestamp(min(instant) * 1000) AS started_at, make_timestamp(max(instant) * 1000) AS ended_at,
       count(*) AS hits, count(DISTINCT (visitId, visitStartTime)) AS stored_visits, bool_or(confirmed) AS confirmed
FROM numbered
GROUP BY ALL
"""

INGESTED_HITS = """
WITH hits AS (
    SELECT fullvisitorid, visitId, visitStartTime, operatingSystem, unnest(hit) AS h
    FROM (SELECT DISTINCT * FROM app_sessions)
)
SELECT CAST(DATE '1970-01-01' + CAST(visitStartTime // 86400 AS INTEGER) AS DATE) AS day,
       fullvisitorid, visitId, visitStartTime, operatingSystem, h.hitNumber AS hitNumber, h.time AS time,
       list_filter(h.customDimensions, lambda d: d.index = 11)[1].value AS screen,
       TRY_CAST(trim(list_filter(h.customDimensions, lambda d: d.index = 18)[1].value) AS DOUBLE) AS locationLon,
       TRY_CAST(trim(list_filter(h.customDimensions, lambda d: d.index = 19)[1].value) AS DOUBLE) AS locationLat,
       list_filter(h.customDimensions, lambda d: d.index = 36)[1].value AS transactionid
FROM hits
WHERE h IS NOT NULL
"""
