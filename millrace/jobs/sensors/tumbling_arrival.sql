WITH arrivals AS (
    SELECT id, epoch_us(arrival_ts) AS micros, micros - (micros % 5000000 + 5000000) % 5000000 AS start
    FROM sensor_readings
    WHERE id IS NOT NULL
)
SELECT id, make_timestamp(start) AS window_start, make_timestamp(start + 5000000) AS window_end,
       count(*) AS reading_count
FROM arrivals
GROUP BY id, start
