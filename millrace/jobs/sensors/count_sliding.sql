SELECT seq, id, count(*) OVER recent AS reading_count, (sum(vc) OVER recent)::BIGINT AS level_sum
FROM sensor_readings
WHERE id IS NOT NULL AND vc IS NOT NULL
WINDOW recent AS (PARTITION BY id ORDER BY seq ROWS 2 PRECEDING)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) % 2 = 0
