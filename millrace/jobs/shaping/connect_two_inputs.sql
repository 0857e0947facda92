SELECT 'sensor' AS side, seq, 0 AS element_index, id AS mapped FROM sensor_readings
UNION ALL
SELECT 'number', seq, (generate_subscripts(numbers, 1) - 1)::INTEGER, (unnest(numbers)::BIGINT + 1)::VARCHAR
FROM number_lists
