"""DuckDB equivalents of the jobs in :mod:`driftscope.llm.queries` that can be expressed in SQL."""

CONTAMINATION_REPORT = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS number, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM worded WHERE is_item AND len(words) > 0
), placed AS (
    SELECT number, is_item, id, len(words) AS total, unnest(range(len(words))) AS start, unnest(words) AS word
    FROM worded
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY number ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS coming
    FROM placed
), windows AS MATERIALIZED (
    SELECT number, is_item, id, n, start, array_to_string(coming[:n], ' ') AS phrase
    FROM ahead JOIN lengths ON n <= len(coming) AND (NOT is_item OR n = least(total, 10))
), hits AS (
    SELECT doc.number, item.id AS item_id, unnest(range(doc.start, doc.start + doc.n)) AS word
    FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item
), found AS (
    SELECT number, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hits GROUP BY number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, found.number IS NOT NULL AS contaminated
FROM worded LEFT JOIN found ON found.number = worded.number WHERE NOT is_item
"""

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), judged AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS newest,
        payload_bytes >= 1000 AND page_id IS DISTINCT FROM newest AS is_revisit
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, newest, NULL) AS refers_to
FROM judged
"""

NEAREST_EMBEDDINGS = """
WITH finite AS MATERIALIZED (
    SELECT * FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS scaled FROM finite
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.scaled, other.scaled)::BIGINT AS score
    FROM vectors query JOIN vectors other ON other.vec_id <> query.vec_id WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""
