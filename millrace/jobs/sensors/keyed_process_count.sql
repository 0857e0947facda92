SELECT seq, id, ts, vc, row_number() OVER (PARTITION BY id ORDER BY seq) AS reading_no
FROM sensor_readings
WHERE id IS NOT NULL
