WITH stripped AS (
    SELECT page_id,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(html, '')
            .regexp_replace('(?is)<(?:!--.*?(?:-->|$)|script\b.*?(?:</script\s*>|$)|style\b.*?(?:</style\s*>|$))', '', 'g')
            .regexp_replace('(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|footer|form|'
                || 'h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^<>]*>', chr(10), 'g')
            .regexp_replace('<[A-Za-z/!?][^<>]*>', '', 'g')
            .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#39;', '''')
            .replace('&#x27;', '''').replace('&nbsp;', ' ').replace('&copy;', '©').replace('&middot;', '·')
            .replace('&amp;', '&') AS text
    FROM pages
), texts AS (
    SELECT page_id, host, count(*) OVER (PARTITION BY host) AS host_pages,
        list_filter([trim(line, ' ' || chr(9) || chr(13)) FOR line IN string_split(text, chr(10))], lambda x: x <> '') AS lines
    FROM stripped
), lines AS (
    SELECT page_id, host, host_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts
), boilerplate AS (
    SELECT host, line FROM lines WHERE host <> ''
    GROUP BY host, line, host_pages
    HAVING count(DISTINCT page_id) >= 3 AND count(DISTINCT page_id) / host_pages > 0.01
), kept AS (
    SELECT page_id, string_agg(line, chr(10) ORDER BY place) AS clean_text, count(*) AS n_kept
    FROM lines ANTI JOIN boilerplate USING (host, line)
    GROUP BY page_id
)
SELECT page_id, host, coalesce(clean_text, '') AS clean_text, len(lines) AS n_lines,
    len(lines) - coalesce(n_kept, 0) AS n_dropped
FROM texts LEFT JOIN kept USING (page_id)
