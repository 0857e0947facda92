WITH readings AS (
    SELECT *, ts - (ts % 5 + 5) % 5 AS start,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS watermark
    FROM sensor_readings
    WHERE id IS NOT NULL AND ts IS NOT NULL
)
SELECT seq, id, ts, vc, make_timestamp((start + 5) * 1000000) AS window_end FROM readings WHERE watermark >= start + 7
