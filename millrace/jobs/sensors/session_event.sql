WITH steps AS (
    SELECT seq, id, ts, coalesce(ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) > 3, true) AS opens
    FROM sensor_readings
    WHERE id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY id ORDER BY ts, seq) AS session_no FROM steps
)
SELECT id, make_timestamp(min(ts) * 1000000) AS session_start, make_timestamp((max(ts) + 3) * 1000000) AS session_end,
       count(*) AS reading_count
FROM numbered
GROUP BY id, session_no
