WITH p AS (
    SELECT * FROM order_log WHERE tx_id <> '' QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY seq) = 1
), r AS (
    SELECT * FROM receipt_log WHERE tx_id <> '' QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY seq) = 1
)
SELECT tx_id, 'payment' AS side, order_id, NULL::VARCHAR AS pay_channel, ts FROM p ANTI JOIN r USING (tx_id)
UNION ALL
SELECT tx_id, 'receipt', NULL, pay_channel, ts FROM r ANTI JOIN p USING (tx_id)
