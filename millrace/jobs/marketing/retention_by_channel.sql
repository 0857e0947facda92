WITH members AS (
    SELECT user_id, channel, make_timestamp(ts_ms * 1000)::DATE AS install_day
    FROM marketing_log
    WHERE behavior = 'INSTALL' AND user_id IS NOT NULL AND channel IS NOT NULL AND ts_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, channel) = 1
), cohorts AS (
    SELECT channel, install_day, count(*) AS cohort_users FROM members GROUP BY ALL
), visits AS (
    SELECT channel, install_day, (make_timestamp(ts * 1000000)::DATE - install_day)::INTEGER AS day_no, user_id
    FROM members JOIN user_behavior USING (user_id)
    UNION
    SELECT channel, install_day, 0, NULL FROM cohorts
)
SELECT channel, install_day, day_no, cohort_users, count(user_id) AS active_users
FROM visits JOIN cohorts USING (channel, install_day)
WHERE day_no >= 0
GROUP BY ALL
