WITH p AS (
    SELECT * FROM order_log WHERE tx_id <> '' QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY seq) = 1
), r AS (
    SELECT * FROM receipt_log WHERE tx_id <> '' QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY seq) = 1
)
SELECT tx_id, order_id, p.ts AS pay_ts, pay_channel, r.ts AS receipt_ts FROM p JOIN r USING (tx_id)
