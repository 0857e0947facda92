WITH failures AS (
    SELECT seq, user_id, ts, first_value(seq) OVER arrivals AS first_seq, first_value(ts) OVER arrivals AS first_ts
    FROM login_log
    WHERE event_type = 'fail' AND user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW arrivals AS (PARTITION BY user_id ORDER BY seq)
)
SELECT * FROM failures WHERE seq <> first_seq AND abs(ts - first_ts) <= 2
