-- A row that follows one of its own log always waits. From there the logs alternate, and rows pair off in twos.
WITH merged AS (
    SELECT seq, 0 AS side, tx_id, order_id, NULL::VARCHAR AS pay_channel FROM order_log WHERE tx_id <> ''
    UNION ALL
    SELECT seq, 1, tx_id, NULL, pay_channel FROM receipt_log WHERE tx_id <> ''
), steps AS (
    SELECT *, coalesce(side = lag(side) OVER (PARTITION BY tx_id ORDER BY seq, side), true) AS opens FROM merged
), runs AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY tx_id ORDER BY seq, side) AS run_no FROM steps
), paired AS (
    SELECT *, (row_number() OVER (PARTITION BY tx_id, run_no ORDER BY seq, side) + 1) // 2 AS pair_no FROM runs
)
SELECT max(seq) FILTER (side = 0) AS order_seq, max(seq) FILTER (side = 1) AS receipt_seq, tx_id,
       max(order_id) AS order_id, max(pay_channel) AS pay_channel
FROM paired
GROUP BY tx_id, run_no, pair_no
HAVING count(*) = 2
