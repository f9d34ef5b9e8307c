"""Reference DuckDB statements for chances of ordering, abandoned checkouts and time to confirmation."""

from hitpath.plans.shared_sql import HIT_DIMENSIONS, with_ctes

_VISIT_SCREENS = """
WITH RECURSIVE steps AS (
    SELECT fullvisitorid, visitId, visitStartTime, h.time AS time, h.hitNumber AS number,
           list_filter(h.customDimensions, lambda d: d.index = 11)[1].value AS screen
    FROM (SELECT *, unnest(hit) AS h FROM (SELECT DISTINCT * FROM app_sessions))
    WHERE screen IS NOT NULL
)"""

# Where visits stand after each number of moves, by the screen they start from; 400 moves leave hardly any under way.
ORDER_CHANCE_BY_SCREEN = _VISIT_SCREENS + """,
pairs AS (
    SELECT screen, lead(screen) OVER (PARTITION BY fullvisitorid, visitId, visitStartTime
                                      ORDER BY time NULLS FIRST, number NULLS FIRST, screen) AS next
    FROM steps
),
moves AS (SELECT screen, next, count(*) AS n, sum(count(*)) OVER (PARTITION BY screen) AS total FROM pairs GROUP BY screen, next),
places AS (
    SELECT DISTINCT screen AS start, screen, 0 AS turn, 1.0::DOUBLE AS chance FROM moves
    UNION ALL
    SELECT p.start, m.next, p.turn + 1, sum(p.chance * m.n / m.total)
    FROM places p JOIN moves m ON m.screen = p.screen
    WHERE p.screen <> 'order_confirmation' AND m.next IS NOT NULL AND p.turn < 400
    GROUP BY p.start, m.next, p.turn
)
SELECT start AS screen, (SELECT CAST(sum(n) AS BIGINT) FROM moves m WHERE m.screen = p.start) AS moves,
       coalesce(sum(chance) FILTER (p.screen = 'order_confirmation'), 0.0) AS order_chance
FROM places p GROUP BY start
"""

# Sequences grow by one screen per round; the place of their earliest end in each visit says what can follow.
ABANDONED_CHECKOUT_SEQUENCES = _VISIT_SCREENS + """,
paths AS (
    SELECT row_number() OVER () AS visit, list(screen ORDER BY time NULLS FIRST, number NULLS FIRST, screen) AS path
    FROM steps GROUP BY fullvisitorid, visitId, visitStartTime
    HAVING bool_or(screen = 'checkout') AND NOT bool_or(screen = 'order_confirmation')
),
places AS (SELECT visit, unnest(path) AS screen, generate_subscripts(path, 1) AS place FROM paths),
found AS (
    SELECT visit, [screen] AS sequence, min(place) AS place, count(*) OVER (PARTITION BY [screen]) AS visits
    FROM places GROUP BY visit, screen
    UNION ALL
    SELECT f.visit, list_append(f.sequence, p.screen) AS s, min(p.place), count(*) OVER (PARTITION BY s)
    FROM found f JOIN places p ON p.visit = f.visit AND p.place > f.place
    WHERE f.visits >= 0.125 * (SELECT count(*) FROM paths)
    GROUP BY f.visit, s
)
SELECT sequence, len(sequence) AS length, count(*) AS visits, count(*) / (SELECT count(*) FROM paths) AS share
FROM found GROUP BY sequence HAVING count(*) >= 0.125 * (SELECT count(*) FROM paths)
"""

TIME_TO_CONFIRMATION_CURVE = with_ctes(HIT_DIMENSIONS) + """,
visits AS (
    SELECT min(time) FILTER (screen = 'order_confirmation') AS first, coalesce(first, max(time)) // 60000 AS minute
    FROM hit_dims WHERE time IS NOT NULL GROUP BY fullvisitorid, visitId, visitStartTime
),
minutes AS (
    SELECT minute, (SELECT count(*) FROM visits v WHERE v.minute >= m.minute) AS at_risk, count(first) AS confirmed
    FROM visits m GROUP BY minute HAVING count(first) > 0
)
SELECT minute, at_risk, confirmed, product(1 - confirmed / at_risk) OVER (ORDER BY minute) AS unconfirmed_share FROM minutes
"""
