WITH placed AS (
    SELECT item_id, ts - (ts % 300 + 300) % 300 + 300 * unnest(range(1, 13)) AS ends
    FROM user_behavior
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
), counts AS (
    SELECT ends, item_id, count(*) AS click_count
    FROM placed
    GROUP BY ALL
)
SELECT make_timestamp(ends * 1000000) AS window_end,
       (row_number() OVER (PARTITION BY ends ORDER BY click_count DESC, item_id))::INTEGER AS rank,
       item_id, click_count
FROM counts
QUALIFY rank <= 3
