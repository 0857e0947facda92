WITH dated AS (
    SELECT *, ts - (ts % 86400 + 86400) % 86400 AS midnight
    FROM ad_click_log
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
), clicks AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, midnight ORDER BY seq) AS place FROM dated
), placed AS (
    SELECT user_id, ad_id, ts - (ts % 300 + 300) % 300 + 300 * unnest(range(1, 13)) AS ends
    FROM clicks
    WHERE place <= 100
)
SELECT make_timestamp(ends * 1000000) AS window_end, user_id, ad_id, count(*) AS click_count FROM placed GROUP BY ALL
