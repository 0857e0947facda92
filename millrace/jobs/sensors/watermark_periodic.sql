WITH readings AS (
    SELECT *, ts - (ts % 5 + 5) % 5 AS start, epoch_us(arrival_ts) AS micros,
           micros - (micros % 3000000 + 3000000) % 3000000 AS slot
    FROM sensor_readings
    WHERE id IS NOT NULL AND ts IS NOT NULL
), marked AS (
    SELECT *, max(ts) OVER (ORDER BY slot RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark FROM readings
)
SELECT id, make_timestamp(start * 1000000) AS window_start,
       count(*) FILTER (watermark IS NULL OR watermark < start + 5) AS reading_count,
       count(*) FILTER (watermark >= start + 5) AS dropped_count
FROM marked
GROUP BY id, start
