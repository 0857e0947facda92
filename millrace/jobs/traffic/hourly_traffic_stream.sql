WITH views AS (
    SELECT *, ts - (ts % 3600 + 3600) % 3600 AS start
    FROM user_behavior
    WHERE behavior = 'pv' AND ts IS NOT NULL
)
SELECT make_timestamp(start * 1000000) AS window_start, count(*) AS page_views,
       count(DISTINCT user_id) AS unique_visitors
FROM views
GROUP BY start
