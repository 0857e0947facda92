WITH split AS (
    SELECT *, string_split(line, ',') AS f FROM feed_lines
), numbered AS (
    SELECT *,
        list_transform(f, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN try_cast(x AS BIGINT) END) AS n
    FROM split
), order_events AS (
    SELECT seq, n[1] AS order_id, f[2] = 'create' AS is_creation, f[3] AS tx_id, n[4] AS ts
    FROM numbered
    WHERE feed = 'order' AND n[1] IS NOT NULL AND n[4] IS NOT NULL
), settled AS (
    SELECT order_id, min(ts) FILTER (is_creation) AS create_ts, min(ts) FILTER (NOT is_creation) AS pay_ts,
           nullif(first(tx_id ORDER BY ts, seq) FILTER (NOT is_creation), '') AS tx_id
    FROM order_events
    GROUP BY order_id
), receipts AS (
    SELECT f[1] AS tx_id, f[2] AS pay_channel, n[3] AS receipt_ts
    FROM numbered
    WHERE feed = 'receipt' AND n[3] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY seq) = 1
)
SELECT order_id,
       CASE WHEN pay_ts IS NULL THEN 'unpaid' WHEN create_ts IS NULL THEN 'pay_without_create'
            WHEN pay_ts::HUGEINT - create_ts <= 900 THEN 'paid' ELSE 'paid_late' END AS status,
       tx_id, pay_channel, receipt_ts
FROM settled LEFT JOIN receipts USING (tx_id)
