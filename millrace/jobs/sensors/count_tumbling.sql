WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY id ORDER BY seq) + 2) // 3 AS window_no
    FROM sensor_readings
    WHERE id IS NOT NULL AND vc IS NOT NULL
)
SELECT id, window_no, min(seq) AS first_seq, max(seq) AS last_seq, sum(vc)::BIGINT AS level_sum
FROM numbered
GROUP BY id, window_no
HAVING count(*) = 3
