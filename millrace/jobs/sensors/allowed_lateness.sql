WITH readings AS (
    SELECT *, ts - (ts % 5 + 5) % 5 AS start,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS watermark
    FROM sensor_readings
    WHERE id IS NOT NULL AND ts IS NOT NULL
), accepted AS (
    SELECT id, start, CASE WHEN watermark >= start + 5 THEN seq END AS late_seq,
           row_number() OVER (PARTITION BY id, start ORDER BY seq) AS so_far
    FROM readings
    WHERE watermark IS NULL OR watermark < start + 7
)
SELECT id, make_timestamp(start * 1000000) AS window_start,
       row_number() OVER (PARTITION BY id, start ORDER BY max(so_far)) AS firing_no,
       late_seq, max(so_far) AS reading_count
FROM accepted
GROUP BY id, start, late_seq
