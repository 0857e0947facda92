WITH split AS (
    SELECT seq, string_split(rtrim(line, ' '), ' ') AS pieces
    FROM text_lines
    WHERE line = '' OR rtrim(line, ' ') <> ''
), words AS (
    SELECT seq, generate_subscripts(pieces, 1) - 1 AS word_index, unnest(pieces) AS word FROM split
)
SELECT word, count(*) AS word_count FROM words GROUP BY word
