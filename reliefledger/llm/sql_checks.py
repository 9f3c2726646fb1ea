"""DuckDB SQL reference implementations for testing corpus queries. They read views named after the corpus tables."""

ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
        FROM pages
    ), linked AS (
        SELECT *, CASE WHEN payload_bytes >= 1000
                       THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
        FROM payloads
    )
    SELECT page_id, payload_bytes, payload_digest,
           CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
    FROM linked
"""

# The columns of quality_verdicts that do not depend on the classifier.
QUALITY_RULES_SQL = r"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), places AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
    ), windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER eight AS window_text, count(*) OVER eight AS size
        FROM places
        WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    ), repeated AS (
        SELECT doc_id, place FROM windows WHERE size = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, window_text) > 1
    ), covered AS (
        SELECT doc_id, count(DISTINCT inside) AS n_repeat_words
        FROM (SELECT doc_id, unnest(range(place, place + 8)) AS inside FROM repeated)
        GROUP BY doc_id
    ), lines AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
        FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
        WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
        GROUP BY doc_id
    ), figures AS (
        SELECT doc_id, len(words) AS n_words,
               length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
               len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
               coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words
        FROM texts LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id)
    )
    SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed FROM figures
"""
