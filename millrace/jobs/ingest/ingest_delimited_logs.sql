WITH split AS (
    SELECT *, string_split(line, ',') AS f FROM feed_lines
), numbered AS (
    SELECT *,
        list_transform(f, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN try_cast(x AS BIGINT) END) AS n
    FROM split
), judged AS (
    SELECT *, CASE
        WHEN feed NOT IN ('sensor', 'behavior', 'ad_click', 'login', 'order', 'receipt') THEN 'unknown_feed'
        WHEN len(f) < CASE WHEN feed IN ('sensor', 'receipt') THEN 3 WHEN feed IN ('login', 'order') THEN 4 ELSE 5 END
            THEN 'too_few_fields'
        WHEN CASE feed
            WHEN 'sensor' THEN n[2] IS NULL OR try_cast(n[3] AS INTEGER) IS NULL
            WHEN 'behavior' THEN n[1] IS NULL OR n[2] IS NULL OR try_cast(n[3] AS INTEGER) IS NULL OR n[5] IS NULL
            WHEN 'ad_click' THEN n[1] IS NULL OR n[2] IS NULL OR n[5] IS NULL
            WHEN 'receipt' THEN n[3] IS NULL
            ELSE n[1] IS NULL OR n[4] IS NULL
        END THEN 'bad_number'
        ELSE 'ok'
    END AS status
    FROM numbered
), kinds AS (
    SELECT *, CASE WHEN status = 'ok' THEN feed END AS kind FROM judged
)
SELECT seq, feed, status,
       CASE WHEN kind = 'sensor' THEN f[1] END AS id,
       (CASE WHEN kind = 'sensor' THEN n[3] END)::INTEGER AS vc,
       CASE WHEN kind IN ('behavior', 'ad_click', 'login') THEN n[1] END AS user_id,
       CASE WHEN kind = 'behavior' THEN n[2] END AS item_id,
       (CASE WHEN kind = 'behavior' THEN n[3] END)::INTEGER AS category_id,
       CASE WHEN kind = 'behavior' THEN f[4] END AS behavior,
       CASE WHEN kind = 'ad_click' THEN n[2] END AS ad_id,
       CASE WHEN kind = 'ad_click' THEN f[3] END AS province,
       CASE WHEN kind = 'ad_click' THEN f[4] END AS city,
       CASE WHEN kind = 'login' THEN f[2] END AS ip,
       CASE kind WHEN 'login' THEN f[3] WHEN 'order' THEN f[2] END AS event_type,
       CASE WHEN kind = 'order' THEN n[1] END AS order_id,
       CASE kind WHEN 'order' THEN f[3] WHEN 'receipt' THEN f[1] END AS tx_id,
       CASE WHEN kind = 'receipt' THEN f[2] END AS pay_channel,
       CASE WHEN kind = 'sensor' THEN n[2] WHEN kind = 'receipt' THEN n[3]
            WHEN kind IN ('login', 'order') THEN n[4] WHEN kind IN ('behavior', 'ad_click') THEN n[5] END AS ts
FROM kinds
