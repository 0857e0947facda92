WITH pairs AS (
    SELECT *, lag(seq) OVER attempts AS previous_seq, lag(ts) OVER attempts AS previous_ts,
           lag(event_type) OVER attempts AS previous_type
    FROM login_log
    WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
    WINDOW attempts AS (PARTITION BY user_id ORDER BY ts, seq)
)
SELECT seq, user_id, ip, ts, previous_seq, previous_ts
FROM pairs
WHERE event_type = 'fail' AND previous_type = 'fail' AND ts - previous_ts <= 2
