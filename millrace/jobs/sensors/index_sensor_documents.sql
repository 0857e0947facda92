SELECT 'WaterSensor(' || id || ',' || ts || ',' || vc || ')' AS data
FROM sensor_readings
WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL
