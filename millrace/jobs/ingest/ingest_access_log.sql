WITH split AS (
    SELECT seq, string_split(rtrim(line, ' '), ' ') AS f FROM access_lines
), timed AS (
    SELECT seq, f, CASE
        WHEN len(f) >= 7 AND f[4][7:10] <> '0000'
            AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        THEN epoch_ms(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S'))
    END AS ts_ms
    FROM split
)
SELECT seq,
       CASE WHEN len(f) < 7 THEN 'too_few_fields' WHEN ts_ms IS NULL THEN 'bad_time' ELSE 'ok' END AS status,
       CASE WHEN ts_ms IS NOT NULL THEN f[1] END AS ip,
       CASE WHEN ts_ms IS NOT NULL THEN f[2] END AS user_id,
       ts_ms,
       CASE WHEN ts_ms IS NOT NULL THEN f[6] END AS method,
       CASE WHEN ts_ms IS NOT NULL THEN f[7] END AS url
FROM timed
