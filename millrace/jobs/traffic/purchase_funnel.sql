WITH journeys AS (
    SELECT category_id,
           string_agg(CASE behavior WHEN 'pv' THEN 'v' WHEN 'cart' THEN 'i' WHEN 'fav' THEN 'i' WHEN 'buy' THEN 'b' END,
                      '' ORDER BY ts, seq) AS steps
    FROM user_behavior
    WHERE user_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY category_id, user_id
)
SELECT category_id, count(*) AS viewers, count(*) FILTER (steps LIKE '%v%i%') AS interested,
       count(*) FILTER (steps LIKE '%v%i%b%') AS converted, count(*) FILTER (steps LIKE '%v%b%') AS buyers
FROM journeys
WHERE steps LIKE '%v%'
GROUP BY category_id
