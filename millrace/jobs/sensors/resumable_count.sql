SELECT id, count(*) AS reading_count FROM sensor_readings WHERE id IS NOT NULL GROUP BY id
