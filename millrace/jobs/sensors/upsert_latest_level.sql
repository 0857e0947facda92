SELECT id, arg_max(vc, seq)::VARCHAR AS level_text
FROM sensor_readings
WHERE id IS NOT NULL AND vc IS NOT NULL
GROUP BY id
