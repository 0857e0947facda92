WITH numbered AS (
    SELECT *, (row_number() OVER (ORDER BY seq) + 2) // 3 AS window_no FROM sensor_readings WHERE vc IS NOT NULL
)
SELECT window_no, min(seq) AS first_seq, max(seq) AS last_seq, sum(vc)::BIGINT AS level_sum
FROM numbered
GROUP BY window_no
HAVING count(*) = 3
