WITH page_sizes AS (SELECT * EXCLUDE (records), len(records) AS size FROM ({{opened_pages}}))
SELECT run_id,
       any_value(fetched) AS pages_fetched,
       count(*) FILTER (is_read) AS pages_read,
       sum(if(is_read, size, 0))::BIGINT AS records_read,
       max(walk.end_reason) AS end_reason,
       max(walk.end_reason) IN ('empty', 'short') AS is_complete,
       if(max(walk.end_reason) IN ('empty', 'short'), NULL, max(page_offset)) AS resume_offset
FROM ({{walked_pages}}) AS walk
JOIN (SELECT run_id, count(*) AS fetched FROM feed_pages GROUP BY run_id) USING (run_id)
GROUP BY run_id
