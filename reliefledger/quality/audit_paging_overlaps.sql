WITH record_texts AS ({{scan_feed_pages}}),
sightings AS (
    SELECT run_id, count(*) AS copies, count(DISTINCT page_id) AS pages
    FROM ({{cleaned_records}}) JOIN feed_pages USING (page_id)
    WHERE is_valid
    GROUP BY run_id, disaster_number, pw_number
)
SELECT run_id, sum(copies)::BIGINT AS records, count(*) AS projects, count(*) FILTER (pages > 1) AS overlapping_projects
FROM sightings
GROUP BY run_id
