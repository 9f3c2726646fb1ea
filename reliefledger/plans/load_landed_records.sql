SELECT * EXCLUDE (ingest_seq, is_valid)
FROM (SELECT * FROM stored_projects UNION ALL BY NAME SELECT * FROM ({{clean_feed_records}}) WHERE is_valid)
QUALIFY row_number() OVER (PARTITION BY disaster_number, pw_number ORDER BY ingest_seq DESC NULLS LAST) = 1
