WITH readings AS (
    SELECT *, ts - (ts % 10 + 10) % 10 AS start
    FROM sensor_readings
    WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL
)
SELECT id, make_timestamp(start * 1000000) AS window_start, sum(vc)::BIGINT AS level_sum
FROM readings
GROUP BY id, start
