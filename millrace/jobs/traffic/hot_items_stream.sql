WITH marked AS (
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
    FROM user_behavior
), placed AS (
    SELECT item_id, watermark, ts - (ts % 300 + 300) % 300 + 300 * unnest(range(1, 13)) AS ends
    FROM marked
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
), counts AS (
    SELECT ends, item_id, count(*) AS click_count
    FROM placed
    WHERE watermark IS NULL OR ends > watermark
    GROUP BY ALL
)
SELECT make_timestamp(ends * 1000000) AS window_end,
       (row_number() OVER (PARTITION BY ends ORDER BY click_count DESC, item_id))::INTEGER AS rank,
       item_id, click_count
FROM counts
QUALIFY rank <= 3
