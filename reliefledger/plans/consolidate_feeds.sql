WITH arrivals AS (
    SELECT r.*, 'feed_pages' AS feed, fetched_at AS arrived_at, page_id AS number, false AS is_whole
    FROM ({{loaded_page_records}}) r JOIN feed_pages USING (page_id)
    UNION ALL BY NAME
    SELECT r.*, 'feed_records' AS feed, received_at AS arrived_at, ingest_seq AS number, true AS is_whole
    FROM ({{clean_feed_records}}) r JOIN feed_records USING (ingest_seq) WHERE is_valid
    UNION ALL BY NAME
    SELECT *, 'project_updates' AS feed, received_at AS arrived_at, update_id AS number, true AS is_whole
    FROM project_updates
),
turns AS (
    SELECT *, 0 AS turn, true AS is_whole FROM stored_projects
    UNION ALL BY NAME
    SELECT *, row_number() OVER (ORDER BY arrived_at, feed, number, position) AS turn FROM arrivals
)
SELECT {{last_supplied_fields}}, last(feed ORDER BY turn) AS last_feed, max(arrived_at) AS last_arrived_at
FROM turns
GROUP BY disaster_number, pw_number
