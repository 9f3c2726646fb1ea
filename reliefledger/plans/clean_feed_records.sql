WITH record_texts AS ({{conform_columns}})
SELECT * FROM ({{cleaned_records}})
