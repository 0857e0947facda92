WITH readings AS (
    SELECT *, min(seq) FILTER (vc < 80) OVER (PARTITION BY id ORDER BY seq DESC) AS next_low
    FROM sensor_readings
    WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL
)
SELECT seq, 'main' AS route, id, ts, vc, NULL AS reading_count, NULL AS peak_level, NULL AS ended_seq
FROM readings
WHERE vc < 80
UNION ALL
SELECT min(seq), 'alarm', id, NULL, NULL, count(*), max(vc), next_low
FROM readings
WHERE vc >= 80
GROUP BY id, next_low
