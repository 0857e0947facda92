SELECT 'user_behavior' AS log_name, seq, user_id, behavior AS activity, ts FROM user_behavior
UNION ALL
SELECT 'ad_click_log', seq, user_id, 'ad_click', ts FROM ad_click_log
UNION ALL
SELECT 'login_log', seq, user_id, event_type, ts FROM login_log
