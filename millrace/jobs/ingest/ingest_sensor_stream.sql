WITH split AS (
    SELECT *, string_split(line, ',') AS f FROM feed_lines
), numbered AS (
    SELECT *,
        list_transform(f, lambda x: CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN try_cast(x AS BIGINT) END) AS n
    FROM split
)
SELECT seq, f[1] AS id, n[2] AS ts, try_cast(n[3] AS INTEGER) AS vc
FROM numbered
WHERE feed = 'sensor' AND n[2] IS NOT NULL AND try_cast(n[3] AS INTEGER) IS NOT NULL
