WITH readings AS (
    SELECT *, ts - (ts % 5 + 5) % 5 AS start
    FROM sensor_readings
    WHERE ts IS NOT NULL
)
SELECT make_timestamp(start * 1000000) AS window_start, make_timestamp((start + 5) * 1000000) AS window_end,
       count(*) AS reading_count, sum(vc)::BIGINT AS level_sum
FROM readings
GROUP BY start
