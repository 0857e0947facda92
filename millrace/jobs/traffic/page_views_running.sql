SELECT seq, row_number() OVER (ORDER BY seq) AS page_views FROM user_behavior WHERE behavior = 'pv'
