WITH readings AS (
    SELECT seq, id, ts, max(ts) OVER (ORDER BY seq) AS reached
    FROM sensor_readings
    WHERE id IS NOT NULL AND ts IS NOT NULL
), timers AS (
    SELECT id, min(seq) AS first_seq, arg_min(ts, seq) + 5 AS deadline_ts FROM readings GROUP BY id
), records AS (
    SELECT reached, min(seq) AS seq FROM readings GROUP BY reached
)
SELECT id, first_seq, deadline_ts, CASE WHEN seq IS NOT NULL THEN greatest(seq, first_seq) END AS fired_seq
FROM timers ASOF LEFT JOIN records ON deadline_ts < reached
