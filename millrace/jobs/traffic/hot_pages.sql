WITH split AS (
    SELECT seq, string_split(rtrim(line, ' '), ' ') AS f FROM access_lines
), timed AS (
    SELECT seq, f, CASE
        WHEN len(f) >= 7 AND f[4][7:10] <> '0000'
            AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN epoch_ms(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S'))
    END AS ts_ms
    FROM split
), requests AS (
    SELECT f[7] AS url, ts_ms // 1000 AS ts,
           max(ts_ms // 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60 AS watermark
    FROM timed
    WHERE ts_ms IS NOT NULL
), placed AS (
    SELECT url, watermark, ts - (ts % 5 + 5) % 5 + 5 * unnest(range(1, 121)) AS ends FROM requests
), counts AS (
    SELECT ends, url, count(*) AS click_count
    FROM placed
    WHERE watermark IS NULL OR ends > watermark
    GROUP BY ALL
)
SELECT make_timestamp(ends * 1000000) AS window_end,
       (row_number() OVER (PARTITION BY ends ORDER BY click_count DESC, url))::INTEGER AS rank,
       url, click_count
FROM counts
QUALIFY rank <= 3
