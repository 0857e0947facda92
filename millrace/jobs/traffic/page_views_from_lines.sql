SELECT count(*) FILTER (string_split(line, ',')[4] = 'pv') AS page_views,
       count(*) FILTER (len(string_split(line, ',')) < 4) AS short_lines
FROM feed_lines
WHERE feed = 'behavior'
