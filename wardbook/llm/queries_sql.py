"""DuckDB equivalents of the corpus queries that can be expressed in plain SQL."""

EXACT_COPY_GROUPS = """
WITH folded AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM folded
WINDOW copies AS (PARTITION BY text)
"""

NEAR_COPY_CLASSES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[n:n + 4] FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), linked AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, other_id FROM linked
    UNION
    SELECT r.doc_id, l.other_id FROM reached r JOIN linked l ON l.doc_id = r.other_id
)
SELECT doc_id, class_id, links
FROM (SELECT doc_id, min(other_id) AS class_id FROM reached GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS links FROM linked GROUP BY doc_id) USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(digits, n // 8 * 10 + 1, 10))::BIGINT >> (35 - n % 8 * 5) & 31)
           ] FOR n IN range(32)
       ], '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type,
       nullif(first_id, page_id) AS refers_to, 1 AS n_requests
FROM payloads
"""
