WITH marked AS (
    SELECT *, ts - (ts % 86400 + 86400) % 86400 AS midnight,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
    FROM ad_click_log
), clicks AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, midnight ORDER BY seq) AS place
    FROM marked
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
), placed AS (
    SELECT user_id, ad_id, watermark, ts - (ts % 300 + 300) % 300 + 300 * unnest(range(1, 13)) AS ends
    FROM clicks
    WHERE place <= 100
)
SELECT make_timestamp(ends * 1000000) AS window_end, user_id, ad_id, count(*) AS click_count
FROM placed
WHERE watermark IS NULL OR ends > watermark
GROUP BY ALL
