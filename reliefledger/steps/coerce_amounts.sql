SELECT ingest_seq, COLUMNS('_amount$|_obligated$') FROM ({{clean_feed_records}})
