WITH messages AS (
    SELECT *, try(decode(payload)) AS message FROM (SELECT DISTINCT * FROM sensor_topic)
), split AS (
    SELECT shard, msg_offset, string_split(message, ',') AS f FROM messages
), numbered AS (
    SELECT *,
        list_transform(f, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN try_cast(x AS BIGINT) END) AS n
    FROM split
), readings AS (
    SELECT shard, msg_offset, f[1] AS id, n[2] AS ts, try_cast(n[3] AS INTEGER) AS vc FROM numbered
)
SELECT id, ts, vc, CASE WHEN vc < 50 THEN 'normal' WHEN vc < 80 THEN 'Warn' ELSE 'alarm' END AS band,
       count(*) OVER (PARTITION BY id) AS message_count
FROM readings
WHERE ts IS NOT NULL AND vc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, shard DESC, msg_offset DESC) = 1
