WITH logs AS (
    SELECT 'user_behavior' AS log_name, seq, ts FROM user_behavior
    UNION ALL SELECT 'sensor_readings' AS log_name, seq, ts FROM sensor_readings
    UNION ALL SELECT 'ad_click_log' AS log_name, seq, ts FROM ad_click_log
    UNION ALL SELECT 'login_log' AS log_name, seq, ts FROM login_log
    UNION ALL SELECT 'order_log' AS log_name, seq, ts FROM order_log
    UNION ALL SELECT 'receipt_log' AS log_name, seq, ts FROM receipt_log
), lags AS (
    SELECT log_name, max(ts) OVER (PARTITION BY log_name ORDER BY seq) - ts AS behind FROM logs WHERE ts IS NOT NULL
)
SELECT log_name, count(*) AS row_count, count(*) FILTER (behind > 0) AS out_of_order,
       count(*) FILTER (behind > 3) AS over_3s, count(*) FILTER (behind > 10) AS over_10s,
       count(*) FILTER (behind > 60) AS over_60s, max(behind) AS max_lag_s
FROM lags
GROUP BY log_name
