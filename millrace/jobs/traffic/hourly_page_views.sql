WITH views AS (
    SELECT *, ts - (ts % 3600 + 3600) % 3600 AS start
    FROM user_behavior
    WHERE behavior = 'pv' AND ts IS NOT NULL
)
SELECT make_timestamp(start * 1000000) AS window_start, make_timestamp((start + 3600) * 1000000) AS window_end,
       count(*) AS page_views
FROM views
GROUP BY start
