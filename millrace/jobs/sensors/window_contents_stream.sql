WITH readings AS (
    SELECT *, ts - (ts % 5 + 5) % 5 AS start,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS watermark
    FROM sensor_readings
    WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL
)
SELECT id, make_timestamp(start * 1000000) AS window_start, make_timestamp((start + 5) * 1000000) AS window_end,
       count(*) AS reading_count, string_agg(vc::VARCHAR, ',' ORDER BY seq) AS levels
FROM readings
WHERE watermark IS NULL OR watermark < start + 5
GROUP BY id, start
