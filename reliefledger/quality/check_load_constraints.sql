WITH checked AS (
    SELECT ingest_seq,
           disaster_number IS NULL AS null_disaster_number,
           pw_number IS NULL AS null_pw_number,
           length(hash_value) > 64 AS hash_too_long,
           project_amount IS NULL OR federal_share_obligated IS NULL OR total_obligated IS NULL
               OR mitigation_amount IS NULL AS amount_overflow,
           length(damage_category_descrip) > 100 AS description_too_long,
           disaster_number IS NOT NULL AND pw_number IS NOT NULL
               AND row_number() OVER (PARTITION BY disaster_number, pw_number ORDER BY ingest_seq) > 1 AS repeated_key
    FROM ({{clean_feed_records}})
),
breaches AS (SELECT * FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE ingest_seq) INTO NAME rule VALUE broken) WHERE broken),
rules(rule, blocking) AS (
    VALUES ('null_disaster_number', true), ('null_pw_number', true), ('hash_too_long', true),
           ('amount_overflow', true), ('description_too_long', false), ('repeated_key', false)
)
SELECT rule, count(ingest_seq) AS violations, min(ingest_seq) AS first_ingest_seq,
       blocking AND count(ingest_seq) > 0 AS blocks_load
FROM rules LEFT JOIN breaches USING (rule)
GROUP BY rule, blocking
