WITH arrivals AS (
    SELECT line, epoch_us(arrival_ts) AS micros FROM text_lines
), placed AS (
    SELECT line, micros, micros - (micros % 2000000 + 2000000) % 2000000 - unnest([0, 2000000]) AS start FROM arrivals
)
SELECT line, make_timestamp(start) AS window_start, make_timestamp(start + 3000000) AS window_end,
       count(*) AS line_count
FROM placed
WHERE micros < start + 3000000
GROUP BY line, start
