"""DuckDB queries for the corpus reports that can be expressed in plain SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * i + 1, 5))::INT + 1]
           FOR i IN range(32)
       ], '') AS payload_digest,
       if(page_id IS DISTINCT FROM response_id, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM response_id, response_id, NULL) AS refers_to
FROM payloads
"""

REPEATED_PASSAGES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT row_id, doc_id, place, word,
           if(count(*) OVER ahead = 50, sha256(string_agg(word, ' ') OVER ahead), NULL) AS run
    FROM (SELECT row_id, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM texts)
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *,
           run IS NOT NULL
           AND min(doc_id) OVER (PARTITION BY run) IS DISTINCT FROM doc_id AS repeats
    FROM windows
), kept AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (FROM judged
          QUALIFY NOT bool_or(repeats) OVER (PARTITION BY row_id ORDER BY place ROWS 49 PRECEDING))
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_id)
"""
