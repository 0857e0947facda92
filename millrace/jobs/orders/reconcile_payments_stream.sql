WITH p AS (
    SELECT * FROM order_log WHERE tx_id <> '' AND ts IS NOT NULL
), r AS (
    SELECT * FROM receipt_log WHERE tx_id <> '' AND ts IS NOT NULL
)
SELECT p.seq AS order_seq, r.seq AS receipt_seq,
       CASE WHEN r.seq IS NULL THEN 'no_receipt' WHEN p.seq IS NULL THEN 'no_payment' ELSE 'matched' END AS status,
       coalesce(p.tx_id, r.tx_id) AS tx_id, order_id, p.ts AS pay_ts, pay_channel, r.ts AS receipt_ts
FROM p FULL JOIN r ON p.tx_id = r.tx_id AND r.ts BETWEEN p.ts - 1800 AND p.ts + 1800
