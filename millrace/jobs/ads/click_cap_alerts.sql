WITH dated AS (
    SELECT *, ts - (ts % 86400 + 86400) % 86400 AS midnight
    FROM ad_click_log
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
), clicks AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, midnight ORDER BY seq) AS place FROM dated
)
SELECT user_id, ad_id, make_timestamp(midnight * 1000000)::DATE AS click_day, seq, ts,
       make_timestamp((midnight + 86400) * 1000000) AS resets_at
FROM clicks
WHERE place = 101
