"""Reference DuckDB statements for funnel reach, conversion and time to confirmation."""

from hitpath.plans.shared_sql import HITS, with_ctes

_SCREENS = with_ctes(HITS) + """,
screens AS (
    SELECT fullvisitorid, visitId, visitStartTime, operatingSystem, h.time AS time,
           list_filter(h.customDimensions, lambda d: d.index = 11)[1].value AS screen
    FROM hits
)"""

FIRST_CONFIRMATION_HIT = _SCREENS + """
SELECT fullvisitorid, visitId, visitStartTime, min(time) AS time
FROM screens
WHERE screen = 'order_confirmation'
GROUP BY fullvisitorid, visitId, visitStartTime
"""

AVG_MINUTES_TO_CONFIRMATION = _SCREENS + """,
firsts AS (
    SELECT fullvisitorid, visitId, visitStartTime, min(time) AS time
    FROM screens WHERE screen = 'order_confirmation'
    GROUP BY fullvisitorid, visitId, visitStartTime
)
SELECT round(avg(time) / 60000.0) AS avg_time_mins FROM firsts
"""

MINUTES_TO_CONFIRMATION_BY_OS = _SCREENS + """,
firsts AS (
    SELECT operatingSystem, fullvisitorid, visitId, visitStartTime, min(time) AS time
    FROM screens WHERE screen = 'order_confirmation'
    GROUP BY operatingSystem, fullvisitorid, visitId, visitStartTime
)
SELECT operatingSystem, count(*) AS visits, round(avg(time) / 60000.0) AS avg_time_mins
FROM firsts
GROUP BY operatingSystem
"""

CONVERSION_RATE_BY_OS = _SCREENS + """,
visits AS (
    SELECT DISTINCT operatingSystem, fullvisitorid, visitId, visitStartTime FROM app_sessions
),
converted AS (
    SELECT DISTINCT operatingSystem, fullvisitorid, visitId, visitStartTime
    FROM screens WHERE screen = 'order_confirmation'
)
SELECT v.operatingSystem, count(*) AS sessions, count(c.fullvisitorid) AS converted,
       count(c.fullvisitorid) / count(*) AS conversion_rate
FROM visits v
LEFT JOIN converted c
  ON v.operatingSystem IS NOT DISTINCT FROM c.operatingSystem AND v.fullvisitorid = c.fullvisitorid
 AND v.visitId = c.visitId AND v.visitStartTime = c.visitStartTime
GROUP BY v.operatingSystem
"""

FUNNEL_STAGE_REACH = _SCREENS + """,
reached AS (
    SELECT st.stage, count(DISTINCT (s.fullvisitorid, s.visitId, s.visitStartTime)) AS sessions
    FROM screens s JOIN screen_stages st ON s.screen = st.screen
    GROUP BY st.stage
)
SELECT st.stage, CAST(coalesce(r.sessions, 0) AS BIGINT) AS sessions
FROM (SELECT DISTINCT stage FROM screen_stages) st
LEFT JOIN reached r ON r.stage = st.stage
"""

CHECKOUT_ABANDONMENT_BY_DAY = _SCREENS + """,
visits AS (
    SELECT fullvisitorid, visitId, visitStartTime,
           bool_or(screen = 'checkout') AS checkout,
           bool_or(screen = 'order_confirmation') AS confirmed
    FROM screens
    GROUP BY fullvisitorid, visitId, visitStartTime
)
SELECT CAST(DATE '1970-01-01' + CAST(visitStartTime // 86400 AS INTEGER) AS DATE) AS day,
       count(*) AS checkout_visits,
       count(*) FILTER (WHERE NOT coalesce(confirmed, false)) AS abandoned,
       count(*) FILTER (WHERE NOT coalesce(confirmed, false)) / count(*) AS abandonment_rate
FROM visits
WHERE checkout
GROUP BY 1
"""

PAYMENT_PROVIDER_CONVERSION = with_ctes(HITS) + """,
providers AS (
    SELECT DISTINCT fullvisitorid, visitId, visitStartTime, p AS provider
    FROM (SELECT fullvisitorid, visitId, visitStartTime,
                 unnest(list_transform(list_filter(h.customDimensions, lambda d: d.index = 25),
                                       lambda d: d.value)) AS p
          FROM hits
          WHERE list_filter(h.customDimensions, lambda d: d.index = 11)[1].value = 'checkout')
    WHERE p IS NOT NULL
),
converted AS (
    SELECT DISTINCT fullvisitorid, visitId, visitStartTime FROM hits
    WHERE list_filter(h.customDimensions, lambda d: d.index = 11)[1].value = 'order_confirmation'
)
SELECT p.provider, count(*) AS visits, count(c.fullvisitorid) AS converted,
       count(c.fullvisitorid) / count(*) AS conversion_rate
FROM providers p
LEFT JOIN converted c USING (fullvisitorid, visitId, visitStartTime)
GROUP BY p.provider
"""

FUNNEL_ORDER_REACH = _SCREENS + """,
visits AS (
    SELECT DISTINCT operatingSystem, fullvisitorid, visitId, visitStartTime FROM app_sessions
),
first_home AS (
    SELECT operatingSystem, fullvisitorid, visitId, visitStartTime, min(time) AS t
    FROM screens WHERE screen = 'home'
    GROUP BY ALL
),
first_checkout AS (
    SELECT s.operatingSystem, s.fullvisitorid, s.visitId, s.visitStartTime, min(s.time) AS t
    FROM screens s JOIN first_home f
      ON s.operatingSystem IS NOT DISTINCT FROM f.operatingSystem
     AND s.fullvisitorid IS NOT DISTINCT FROM f.fullvisitorid
     AND s.visitId IS NOT DISTINCT FROM f.visitId
     AND s.visitStartTime IS NOT DISTINCT FROM f.visitStartTime
    WHERE s.screen = 'checkout' AND s.time >= f.t
    GROUP BY ALL
),
first_confirmation AS (
    SELECT s.operatingSystem, s.fullvisitorid, s.visitId, s.visitStartTime, min(s.time) AS t
    FROM screens s JOIN first_checkout c
      ON s.operatingSystem IS NOT DISTINCT FROM c.operatingSystem
     AND s.fullvisitorid IS NOT DISTINCT FROM c.fullvisitorid
     AND s.visitId IS NOT DISTINCT FROM c.visitId
     AND s.visitStartTime IS NOT DISTINCT FROM c.visitStartTime
    WHERE s.screen = 'order_confirmation' AND s.time >= c.t
    GROUP BY ALL
)
SELECT CAST(DATE '1970-01-01' + CAST(floor(v.visitStartTime / 86400) AS INTEGER) AS DATE) AS day,
       v.operatingSystem,
       count(*) AS visits,
       count(h.t) AS reached_home,
       count(c.t) AS reached_checkout,
       count(x.t) AS reached_confirmation
FROM visits v
LEFT JOIN first_home h
  ON v.operatingSystem IS NOT DISTINCT FROM h.operatingSystem AND v.fullvisitorid IS NOT DISTINCT FROM h.fullvisitorid
 AND v.visitId IS NOT DISTINCT FROM h.visitId AND v.visitStartTime IS NOT DISTINCT FROM h.visitStartTime
LEFT JOIN first_checkout c
  ON v.operatingSystem IS NOT DISTINCT FROM c.operatingSystem AND v.fullvisitorid IS NOT DISTINCT FROM c.fullvisitorid
 AND v.visitId IS NOT DISTINCT FROM c.visitId AND v.visitStartTime IS NOT DISTINCT FROM c.visitStartTime
LEFT JOIN first_confirmation x
  ON v.operatingSystem IS NOT DISTINCT FROM x.operatingSystem AND v.fullvisitorid IS NOT DISTINCT FROM x.fullvisitorid
 AND v.visitId IS NOT DISTINCT FROM x.visitId AND v.visitStartTime IS NOT DISTINCT FROM x.visitStartTime
GROUP BY 1, 2
"""
