WITH record_texts AS ({{page_record_texts}})
SELECT * EXCLUDE (page_id, position, is_valid), page_id
FROM ({{cleaned_records}})
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY disaster_number, pw_number ORDER BY page_id DESC, position DESC) = 1
