WITH readings AS (
    SELECT *, ts - (ts % 10 + 10) % 10 AS start
    FROM sensor_readings
    WHERE id IS NOT NULL AND ts IS NOT NULL
)
SELECT id, make_timestamp((start + 10) * 1000000) AS window_end, count(*) AS reading_count,
       sum(vc)::DOUBLE / count(vc) AS mean_level
FROM readings
GROUP BY id, start
