WITH readings AS (
    SELECT *, ts - (ts % 5 + 5) % 5 AS start
    FROM sensor_readings
    WHERE id IS NOT NULL AND ts IS NOT NULL
)
SELECT id, make_timestamp(start * 1000000) AS window_start, make_timestamp((start + 5) * 1000000) AS window_end,
       count(*) AS reading_count
FROM readings
GROUP BY id, start
