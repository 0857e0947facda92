SELECT seq, CASE WHEN vc < 50 THEN 'normal' WHEN vc < 80 THEN 'Warn' ELSE 'alarm' END AS label, id, ts, vc
FROM sensor_readings
WHERE vc IS NOT NULL
