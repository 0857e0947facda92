SELECT seq, id, min(vc) OVER so_far AS min_level, max(vc) OVER so_far AS max_level
FROM sensor_readings
WHERE id IS NOT NULL AND vc IS NOT NULL
WINDOW so_far AS (PARTITION BY id ORDER BY seq)
