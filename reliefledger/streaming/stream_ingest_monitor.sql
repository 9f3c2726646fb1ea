SELECT date_trunc('hour', received_at) AS hour_start,
       count(*) AS records,
       count(*) FILTER (disaster_number IS NULL OR pw_number IS NULL) AS blank_keys,
       count(*) FILTER (project_amount IS NULL) AS blank_amounts,
       count(*) FILTER (state_abbreviation IS NULL) AS blank_states,
       count(*) FILTER (length(hash_value) > 64) AS long_hashes,
       max(ingest_seq) AS last_ingest_seq
FROM ({{nullify_sentinels}}) JOIN feed_records USING (ingest_seq)
GROUP BY ALL
