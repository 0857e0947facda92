WITH readings AS (
    SELECT * FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL
)
SELECT seq, 'main' AS route, id, ts, vc, NULL::VARCHAR AS record_text FROM readings WHERE vc <= 5
UNION ALL
SELECT seq, 'alarm', NULL, NULL, NULL, 'WaterSensor(' || id || ',' || ts || ',' || vc || ')' FROM readings WHERE vc > 5
