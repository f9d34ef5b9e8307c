"""Reference DuckDB statements for the data-quality profiles and search terms."""

from hitpath.plans.shared_sql import HITS, with_ctes

COORDINATE_QUALITY = """
WITH rows AS (SELECT DISTINCT * FROM app_sessions),
hits AS (SELECT unnest(hit) AS h FROM rows),
idx AS (SELECT unnest([18, 19]) AS dim_index),
hit_idx AS (
    SELECT idx.dim_index, list_transform(list_filter(h.customDimensions, lambda d: d.index = idx.dim_index),
                                          lambda d: d.value) AS vals
    FROM hits, idx
),
entries AS (
    SELECT dim_index, unnest(vals) AS v FROM hit_idx
)
SELECT i.dim_index,
       (SELECT count(*) FROM hit_idx x WHERE x.dim_index = i.dim_index AND coalesce(len(x.vals), 0) = 0)
           AS hits_without,
       count(e.dim_index) AS entries,
       count(*) FILTER (WHERE e.v = 'NA') AS na,
       count(*) FILTER (WHERE e.dim_index IS NOT NULL AND e.v IS DISTINCT FROM 'NA'
                        AND TRY_CAST(trim(e.v) AS DOUBLE) IS NULL) AS unparsable,
       count(*) FILTER (WHERE TRY_CAST(trim(e.v) AS DOUBLE) = 0) AS zero,
       count(*) FILTER (WHERE TRY_CAST(trim(e.v) AS DOUBLE) <> 0) AS valid
FROM idx i LEFT JOIN entries e ON e.dim_index = i.dim_index
GROUP BY i.dim_index
"""

HITS_OUT_OF_ORDER = """
WITH rows AS (SELECT DISTINCT * FROM app_sessions WHERE len(hit) > 1),
per_row AS (
    SELECT fullvisitorid, visitId, visitStartTime, CAST(len(hit) AS BIGINT) AS hits,
           CAST(len(list_filter(range(2, len(hit) + 1),
                                lambda i: coalesce(hit[i].time < hit[i - 1].time, false))) AS BIGINT)
               AS inversions
    FROM rows
)
SELECT * FROM per_row WHERE inversions > 0
"""

HOURLY_HITS_BY_SCREEN = """
WITH rows AS (SELECT DISTINCT * FROM app_sessions),
hits AS (SELECT fullvisitorid, visitId, visitStartTime, unnest(hit) AS h FROM rows)
SELECT h.hour AS hour, list_filter(h.customDimensions, lambda d: d.index = 11)[1].value AS screen,
       count(*) AS hits, count(DISTINCT (fullvisitorid, visitId, visitStartTime)) AS sessions
FROM hits
GROUP BY 1, 2
"""

TOP_SEARCH_TERMS = """
WITH rows AS (SELECT DISTINCT * FROM app_sessions),
hits AS (SELECT fullvisitorid, unnest(hit) AS h FROM rows),
terms AS (
    SELECT fullvisitorid,
           lower(regexp_replace(regexp_replace(h.eventLabel, '\\s+', ' ', 'g'), '^ | $', '', 'g')) AS term
    FROM hits
    WHERE list_filter(h.customDimensions, lambda d: d.index = 11)[1].value = 'search'
      AND h.eventLabel IS NOT NULL
),
counts AS (
    SELECT term, count(*) AS hits, count(DISTINCT fullvisitorid) AS visitors
    FROM terms WHERE term <> '' GROUP BY term
)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, term ASC) AS BIGINT) AS rank, term, hits, visitors
FROM counts
ORDER BY hits DESC, term ASC
LIMIT 20
"""

DIMENSION_PIVOT = with_ctes(HITS) + """
SELECT fullvisitorid, visitId, visitStartTime, h.hitNumber AS hitNumber,
       list_filter(h.customDimensions, lambda d: d.index = 11)[1].value AS screen,
       list_filter(h.customDimensions, lambda d: d.index = 15)[1].value AS country,
       list_filter(h.customDimensions, lambda d: d.index = 16)[1].value AS city,
       list_filter(h.customDimensions, lambda d: d.index = 18)[1].value AS longitude,
       list_filter(h.customDimensions, lambda d: d.index = 19)[1].value AS latitude,
       list_filter(h.customDimensions, lambda d: d.index = 25)[1].value AS payment_provider,
       list_filter(h.customDimensions, lambda d: d.index = 36)[1].value AS order_id
FROM hits
"""
