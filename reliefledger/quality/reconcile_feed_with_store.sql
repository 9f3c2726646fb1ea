WITH feed AS (
    SELECT * FROM ({{clean_feed_records}}) WHERE is_valid
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY disaster_number, pw_number)
)
SELECT disaster_number,
       count(*) FILTER (store.pw_number IS NULL) AS only_in_feed,
       count(*) FILTER (feed.pw_number IS NULL) AS only_in_store,
       count(*) FILTER (feed.hash_value = store.hash_value) AS same_hash,
       count(*) FILTER (feed.hash_value <> store.hash_value) AS other_hash,
       count(*) FILTER (feed.pw_number = store.pw_number AND (feed.hash_value IS NULL OR store.hash_value IS NULL))
           AS no_hash,
       coalesce(sum(feed.project_amount), 0) - coalesce(sum(store.project_amount) FILTER (is_valid), 0) AS amount_change
FROM feed FULL JOIN stored_projects AS store USING (disaster_number, pw_number)
GROUP BY disaster_number
