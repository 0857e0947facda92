WITH readings AS (
    SELECT id, ts, ts - (ts % 3 + 3) % 3 - unnest([0, 3, 6, 9]) AS start
    FROM sensor_readings
    WHERE id IS NOT NULL AND ts IS NOT NULL
)
SELECT id, make_timestamp(start * 1000000) AS window_start, make_timestamp((start + 10) * 1000000) AS window_end,
       count(*) AS reading_count
FROM readings
WHERE ts < start + 10
GROUP BY id, start
