WITH records AS (SELECT page_id, record FROM ({{page_record_texts}})),
named AS (SELECT page_id, record, unnest(list_distinct(json_keys(record))) AS field_name FROM records)
SELECT field_name, column_name AS target_column,
       count(page_id) AS records_with,
       count(*) FILTER (json_type(record, '/' || field_name) = 'NULL') AS records_null,
       count(DISTINCT page_id) AS pages_with,
       (SELECT count(DISTINCT page_id) FROM records) - count(DISTINCT page_id) AS pages_without
FROM named FULL JOIN ({{feed_fields}}) USING (field_name)
GROUP BY field_name, column_name
