"""DuckDB equivalents of the jobs in :mod:`hearthmark.llm.queries` that can be expressed in SQL."""

ARCHIVE_ROUND_TRIP = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
               CASE WHEN payload_bytes >= 1000 THEN max(page_id) OVER (PARTITION BY html) ELSE page_id END AS holder
        FROM pages)
    SELECT page_id, payload_bytes, payload_digest, if(holder = page_id, 'response', 'revisit') AS record_type,
           nullif(holder, page_id) AS refers_to
    FROM payloads"""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS terms
        FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT q.vec_id AS query_id, v.vec_id,
               coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.terms, v.terms)]), 0)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id != v.vec_id)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 5"""
