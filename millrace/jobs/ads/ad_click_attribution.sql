SELECT b.seq, b.user_id, b.item_id, b.ts, c.seq AS click_seq, c.ad_id, c.ts AS click_ts
FROM user_behavior b
LEFT JOIN ad_click_log c ON c.user_id = b.user_id AND c.ad_id IS NOT NULL AND b.ts - c.ts BETWEEN 0 AND 86400
WHERE b.behavior = 'buy' AND b.user_id IS NOT NULL AND b.ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.ts DESC, c.seq DESC) = 1
