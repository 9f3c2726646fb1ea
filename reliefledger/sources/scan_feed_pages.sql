WITH page_sizes AS (SELECT * EXCLUDE (records), len(records) AS size FROM ({{opened_pages}}))
SELECT page_id, position, run_id, page_offset + position AS feed_offset,
       * EXCLUDE (page_id, position, run_id, page_offset, record)
FROM ({{page_record_texts}})
WHERE page_id IN (SELECT page_id FROM ({{walked_pages}}) WHERE is_read)
