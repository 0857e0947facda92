WITH readings AS (
    SELECT *, ts - (ts % 5 + 5) % 5 AS start
    FROM sensor_readings
    WHERE id IS NOT NULL AND ts IS NOT NULL
), inputs AS (
    SELECT *, max(ts) FILTER (gateway = 'east') OVER earlier AS east,
           max(ts) FILTER (gateway <> 'east') OVER earlier AS rest
    FROM readings
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), marked AS (
    SELECT *, CASE WHEN east <= rest THEN east WHEN rest < east THEN rest END AS watermark FROM inputs
)
SELECT id, make_timestamp(start * 1000000) AS window_start,
       count(*) FILTER (watermark IS NULL OR watermark < start + 5) AS reading_count,
       count(*) FILTER (watermark >= start + 5) AS dropped_count
FROM marked
GROUP BY id, start
