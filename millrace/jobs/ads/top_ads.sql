WITH placed AS (
    SELECT province, ad_id, ts - (ts % 300 + 300) % 300 + 300 * unnest(range(1, 13)) AS ends
    FROM ad_click_log
    WHERE province IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
), counts AS (
    SELECT ends, province, ad_id, count(*) AS click_count
    FROM placed
    GROUP BY ALL
)
SELECT make_timestamp(ends * 1000000) AS window_end,
       (row_number() OVER (PARTITION BY ends ORDER BY click_count DESC, province, ad_id))::INTEGER AS rank,
       province, ad_id, click_count
FROM counts
QUALIFY rank <= 3
