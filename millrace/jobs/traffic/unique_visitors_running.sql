WITH views AS (
    SELECT seq, user_id, seq = min(seq) OVER (PARTITION BY user_id) AS is_first
    FROM user_behavior
    WHERE behavior = 'pv' AND user_id IS NOT NULL
)
SELECT seq, user_id, (sum(is_first::INTEGER) OVER (ORDER BY seq))::BIGINT AS unique_visitors FROM views
