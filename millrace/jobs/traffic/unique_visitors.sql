SELECT count(*) AS page_views, count(DISTINCT user_id) AS unique_visitors FROM user_behavior WHERE behavior = 'pv'
