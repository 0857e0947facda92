WITH views AS (
    SELECT *, ts - (ts % 3600 + 3600) % 3600 AS start
    FROM user_behavior
    WHERE behavior = 'pv' AND ts IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
), counts AS (
    SELECT start, category_id, item_id, count(*) AS click_count, count(DISTINCT user_id) AS viewers
    FROM views
    GROUP BY ALL
)
SELECT make_timestamp(start * 1000000) AS window_start, category_id,
       (row_number() OVER (PARTITION BY start, category_id ORDER BY click_count DESC, item_id))::INTEGER AS rank,
       item_id, click_count, viewers
FROM counts
QUALIFY rank <= 3
