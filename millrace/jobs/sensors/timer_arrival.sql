SELECT id, make_timestamp(epoch_us(arrival_ts) + 5000000) AS fire_at, count(*) AS registrations
FROM sensor_readings
WHERE id IS NOT NULL
GROUP BY ALL
