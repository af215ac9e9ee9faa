"""DuckDB versions of the corpus queries that can be expressed in SQL. They read views named after the input tables."""

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER by_precedence AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER by_precedence = 1 AS kept, text_sha256
FROM digests
WINDOW by_precedence AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id NULLS LAST)
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
), judged AS (
    SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM last_id AS is_revisit FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, IF(is_revisit, 'revisit', 'response') AS record_type,
       IF(is_revisit, last_id, NULL) AS refers_to
FROM judged
"""
