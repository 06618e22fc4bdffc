"""DuckDB equivalents of the queries in `queries` that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH keyed AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY squeezed ORDER BY code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY squeezed) AS group_size,
    doc_id = keep_id AS kept,
    sha256(squeezed) AS text_sha256
FROM keyed"""
