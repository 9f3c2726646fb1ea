SELECT * EXCLUDE (ingest_seq, is_valid), NULL::TIMESTAMP AS created_at, NULL::TIMESTAMP AS updated_at
FROM ({{clean_feed_records}})
WHERE is_valid
