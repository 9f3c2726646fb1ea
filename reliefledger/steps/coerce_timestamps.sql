SELECT ingest_seq, COLUMNS('_date$|^last_refresh$') FROM ({{clean_feed_records}})
