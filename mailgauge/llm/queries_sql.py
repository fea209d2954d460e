"""Reference SQL for the tests, covering the ``queries`` that can be expressed in DuckDB."""

EMBEDDING_GROUPS = """
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
          AND len([x FOR x IN embedding IF x <> 0]) > 0
    ),
    links AS MATERIALIZED (
        SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
        WHERE a.vec_id <> b.vec_id
          AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) END >= 0.98
    ),
    reached(vec_id, reached_id) AS (
        SELECT vec_id, vec_id FROM embeddings
        UNION
        SELECT other, reached_id FROM reached JOIN links USING (vec_id)
    )
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
           min(reached_id) AS component_id, vec_id = component_id AS kept
    FROM reached GROUP BY vec_id
"""

# Every five hex digits of the digest map to four Base32 characters.
ARCHIVED_PAGES = """
    SELECT page_id, strlen(payload) AS payload_bytes,
           array_to_string([
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
                   (('0x' || substr(sha1, i // 4 * 5 + 1, 5))::INT >> (15 - i % 4 * 5) & 31) + 1
               ] FOR i IN range(32)
           ], '') AS payload_digest,
           if(page_id = response_id, 'response', 'revisit') AS record_type,
           nullif(response_id, page_id) AS refers_to
    FROM (
        SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS sha1,
               max(page_id) OVER (PARTITION BY payload) AS response_id
        FROM pages
    )
"""
