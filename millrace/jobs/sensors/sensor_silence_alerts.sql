WITH readings AS (
    SELECT seq, id, ts, max(ts) OVER () AS final_time,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark,
           max(ts) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS own_latest
    FROM sensor_readings
    WHERE id IS NOT NULL AND ts IS NOT NULL
), timers AS (
    SELECT *, lead(watermark) OVER (PARTITION BY id ORDER BY seq) AS cancelled_at
    FROM readings
    WHERE own_latest IS NULL OR ts > own_latest
)
SELECT seq AS set_seq, id, ts + 5 AS deadline_ts, ts + 5 > final_time AS at_end
FROM timers
WHERE cancelled_at IS NULL OR ts + 5 <= cancelled_at
