WITH readings AS (
    SELECT *, ts - (ts % 5 + 5) % 5 AS start,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
    FROM sensor_readings
    WHERE id IS NOT NULL AND ts IS NOT NULL
)
SELECT id, make_timestamp(start * 1000000) AS window_start, count(*) AS reading_count,
       start + 5 > (SELECT max(ts) FROM readings) AS at_end
FROM readings
WHERE watermark IS NULL OR watermark < start + 5
GROUP BY id, start
