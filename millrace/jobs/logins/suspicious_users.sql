WITH dated AS (
    SELECT *, ts - (ts % 86400 + 86400) % 86400 AS midnight
    FROM ad_click_log
    WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
), clicks AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, midnight ORDER BY seq) AS place FROM dated
), pairs AS (
    SELECT *, lag(seq) OVER attempts AS previous_seq, lag(ts) OVER attempts AS previous_ts,
           lag(event_type) OVER attempts AS previous_type
    FROM login_log
    WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
    WINDOW attempts AS (PARTITION BY user_id ORDER BY ts, seq)
), by_login AS (
    SELECT user_id, count(*) AS alerts
    FROM pairs
    WHERE event_type = 'fail' AND previous_type = 'fail' AND ts - previous_ts <= 2
    GROUP BY user_id
), by_click AS (
    SELECT user_id, count(*) FILTER (place = 101) AS alerts, count(*) AS blocked
    FROM clicks
    WHERE place > 100
    GROUP BY user_id
)
SELECT user_id, coalesce(by_login.alerts, 0) AS login_alerts, coalesce(by_click.alerts, 0) AS cap_alerts,
       coalesce(blocked, 0) AS blocked_clicks,
       by_login.alerts IS NOT NULL AND by_click.alerts IS NOT NULL AS in_both
FROM by_login FULL JOIN by_click USING (user_id)
