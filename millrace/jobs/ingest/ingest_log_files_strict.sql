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
), placed AS (
    SELECT feed, file_name, status <> 'ok' AS is_bad,
           row_number() OVER (PARTITION BY feed, file_name ORDER BY seq) AS place
    FROM judged
)
SELECT feed, file_name, count(*) AS line_count, count(*) FILTER (is_bad) AS bad_lines,
       min(place) FILTER (is_bad) AS first_bad_line,
       CASE WHEN bool_or(is_bad) THEN 0 ELSE count(*) END AS loaded_rows
FROM placed
GROUP BY feed, file_name
