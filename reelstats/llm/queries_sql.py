"""DuckDB SQL equivalents of the queries that can be expressed in SQL."""

ARCHIVED_PAGES = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           CASE WHEN payload_bytes >= 1000 AND page_id <> newest THEN 'revisit'
                ELSE 'response' END AS record_type,
           CASE WHEN record_type = 'revisit' THEN newest END AS refers_to
    FROM (
        SELECT page_id, coalesce(html, '') AS payload,
               max(page_id) OVER (PARTITION BY coalesce(html, '')) AS newest
        FROM pages)"""

NEAR_DUPLICATE_COMPONENTS = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([
            array_to_string(words[start:start + 2], ' ')
            FOR start IN generate_series(1, greatest(len(words) - 2, 1))]) AS shingle
        FROM texts WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other_id FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
    reached(doc_id, origin) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT other_id, origin FROM reached JOIN links USING (doc_id))
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
           min(origin) AS component_id
    FROM reached GROUP BY doc_id"""
