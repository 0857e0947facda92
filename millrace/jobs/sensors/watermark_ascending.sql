WITH readings AS (
    SELECT *, ts - (ts % 5 + 5) % 5 AS start,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
    FROM sensor_readings
    WHERE id IS NOT NULL AND ts IS NOT NULL
), counts AS (
    SELECT id, start, start + 5 AS closes_at, count(*) AS reading_count
    FROM readings
    WHERE watermark IS NULL OR watermark < start + 5
    GROUP BY id, start
), records AS (
    SELECT DISTINCT max(ts) OVER (ORDER BY seq) AS ts FROM readings
)
SELECT id, make_timestamp(start * 1000000) AS window_start, reading_count, records.ts * 1000 - 1 AS watermark_ms
FROM counts ASOF LEFT JOIN records ON counts.closes_at <= records.ts
