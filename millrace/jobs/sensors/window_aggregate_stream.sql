WITH readings AS (
    SELECT *, ts - (ts % 10 + 10) % 10 + 10 AS ends,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
    FROM sensor_readings
    WHERE id IS NOT NULL AND ts IS NOT NULL
)
SELECT id, make_timestamp(ends * 1000000) AS window_end, count(*) AS reading_count,
       sum(vc)::DOUBLE / count(vc) AS mean_level
FROM readings
WHERE watermark IS NULL OR watermark < ends
GROUP BY id, ends
