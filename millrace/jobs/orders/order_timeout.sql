WITH times AS (
    SELECT order_id, min(ts) FILTER (event_type = 'create') AS create_ts,
           min(ts) FILTER (event_type <> 'create') AS pay_ts
    FROM order_log
    WHERE order_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
    GROUP BY order_id
)
SELECT order_id,
       CASE WHEN pay_ts IS NULL THEN 'unpaid' WHEN create_ts IS NULL THEN 'pay_without_create'
            WHEN pay_ts::HUGEINT - create_ts <= 900 THEN 'paid' ELSE 'paid_late' END AS status,
       create_ts, pay_ts
FROM times
