WITH steps AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) > 1800, true) AS opens
    FROM user_behavior
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY ts, seq) AS session_no FROM steps
)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS event_count,
       count(*) FILTER (behavior = 'pv') AS page_views,
       count(DISTINCT item_id) FILTER (behavior = 'pv') AS items_viewed
FROM numbered
GROUP BY user_id, session_no
