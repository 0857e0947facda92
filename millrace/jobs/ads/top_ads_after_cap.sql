WITH dated AS (
    SELECT *, ts - (ts % 86400 + 86400) % 86400 AS midnight
    FROM ad_click_log
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
), clicks AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, midnight ORDER BY seq) AS place FROM dated
), placed AS (
    SELECT province, ad_id, place, ts - (ts % 300 + 300) % 300 + 300 * unnest(range(1, 13)) AS ends
    FROM clicks
    WHERE province IS NOT NULL
), counts AS (
    SELECT ends, province, ad_id, count(*) FILTER (place <= 100) AS click_count,
           count(*) FILTER (place > 100) AS blocked_count
    FROM placed
    GROUP BY ALL
    HAVING click_count > 0
)
SELECT make_timestamp(ends * 1000000) AS window_end,
       (row_number() OVER (PARTITION BY ends ORDER BY click_count DESC, province, ad_id))::INTEGER AS rank,
       province, ad_id, click_count, blocked_count
FROM counts
QUALIFY rank <= 3
