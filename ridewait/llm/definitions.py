"""DuckDB reference queries for results expressible in SQL, over views named after the tables."""

BALANCED_SHARDS = """
WITH sized AS (
    SELECT doc_id, strlen(coalesce(text, '')) + 16 AS size FROM documents
), sharded AS (
    SELECT
        *,
        2 * sum(size) OVER (ORDER BY doc_id) - size AS twice_middle,
        (twice_middle * 40 // (2 * sum(size) OVER ()))::INT AS shard
    FROM sized
)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM sharded
"""

WEB_ARCHIVES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM pages
), compared AS (
    SELECT *, nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(
        [
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[5 * i + 1:5 * i + 5])::INT + 1]
            FOR i IN range(32)
        ],
        ''
    ) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type,
    refers_to,
    NULL::VARCHAR AS error
FROM compared
"""
