WITH raw AS (UNPIVOT ({{conform_columns}}) ON COLUMNS(* EXCLUDE ingest_seq) INTO NAME column_name VALUE raw_text),
cleaned AS (
    UNPIVOT (SELECT ingest_seq, COLUMNS(* EXCLUDE ingest_seq)::VARCHAR FROM ({{clean_feed_records}}))
    ON COLUMNS(* EXCLUDE ingest_seq) INTO NAME column_name VALUE clean_text
),
judged AS (
    SELECT column_name,
           CASE WHEN raw_text IS NULL THEN NULL
                WHEN raw_text IN ('', 'NaT', 'nan', 'None') THEN 'sentinel'
                WHEN clean_text IS NULL THEN 'unreadable'
                WHEN regexp_matches(column_name, '_amount$|_obligated$')
                     AND NOT regexp_full_match(raw_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN 'unreadable'
                WHEN length(raw_text) > width THEN 'too_long'
                ELSE 'accepted'
           END AS verdict
    FROM ({{feed_fields}}) LEFT JOIN raw USING (column_name) LEFT JOIN cleaned USING (ingest_seq, column_name)
)
SELECT column_name,
       (SELECT count(*) FROM feed_records) - count(verdict) AS missing,
       count(*) FILTER (verdict = 'sentinel') AS sentinels,
       count(*) FILTER (verdict = 'unreadable') AS unreadable,
       count(*) FILTER (verdict = 'too_long') AS too_long,
       count(*) FILTER (verdict = 'accepted') AS accepted
FROM judged
GROUP BY column_name
