WITH messages AS (
    SELECT *, try(decode(payload)) AS message FROM (SELECT DISTINCT * FROM sensor_topic)
)
SELECT shard, msg_offset, make_timestamp(epoch_us(arrival_ts)) AS arrival_ts,
       CASE WHEN payload IS NULL THEN 'no_payload' WHEN message IS NULL THEN 'not_utf8' ELSE 'ok' END AS status,
       message
FROM messages
