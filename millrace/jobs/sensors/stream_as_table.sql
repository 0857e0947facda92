SELECT id, count(*) AS reading_count, max(ts) AS last_ts, max(vc) AS max_level
FROM sensor_readings
WHERE id IS NOT NULL
GROUP BY id
