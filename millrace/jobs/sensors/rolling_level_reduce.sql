SELECT seq, id,
       make_timestamp(CASE WHEN row_number() OVER so_far = 1 THEN ts * 1000000 ELSE epoch_us(arrival_ts) END)
           AS stamped_at,
       (sum(vc) OVER so_far)::BIGINT AS level_sum
FROM sensor_readings
WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL
WINDOW so_far AS (PARTITION BY id ORDER BY seq)
