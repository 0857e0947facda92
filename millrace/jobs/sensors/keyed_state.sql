WITH readings AS (
    SELECT seq, id, vc, count(*) OVER (PARTITION BY id, vc) AS times,
           row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS age
    FROM sensor_readings
    WHERE id IS NOT NULL AND vc IS NOT NULL
)
SELECT id, arg_max(vc, seq) AS last_level, string_agg(vc::VARCHAR, ',' ORDER BY seq) FILTER (age <= 3) AS recent_levels,
       count(DISTINCT vc) AS distinct_levels, first(vc ORDER BY times DESC, vc) AS common_level,
       max(times) AS common_count
FROM readings
GROUP BY id
