WITH steps AS (
    SELECT *, coalesce(micros - lag(micros) OVER (PARTITION BY line ORDER BY micros, seq) > 3000000, true) AS opens
    FROM (SELECT seq, line, epoch_us(arrival_ts) AS micros FROM text_lines)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY line ORDER BY micros, seq) AS session_no FROM steps
)
SELECT line, make_timestamp(min(micros)) AS session_start, make_timestamp(max(micros) + 3000000) AS session_end,
       count(*) AS line_count
FROM numbered
GROUP BY line, session_no
