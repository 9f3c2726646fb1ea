WITH record_texts AS ({{page_record_texts}}),
cleaned AS ({{cleaned_records}}),
page_sizes AS (
    SELECT page_id, run_id, page_offset, len(records) AS size,
           if(page_id IN (SELECT page_id FROM cleaned WHERE NOT is_valid), 'invalid_record', problem) AS problem
    FROM ({{opened_pages}})
),
page_fields AS (SELECT page_id, list_distinct(flatten(list(json_keys(record)))) AS named FROM record_texts GROUP BY 1)
SELECT * FROM cleaned JOIN page_fields USING (page_id)
WHERE page_id IN (SELECT page_id FROM ({{walked_pages}}) WHERE is_read)
