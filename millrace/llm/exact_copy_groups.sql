WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
), grouped AS (
    SELECT doc_id, text_sha256,
        first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY characters DESC, doc_id NULLS LAST) AS keep_id,
        count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, text_sha256
FROM grouped
