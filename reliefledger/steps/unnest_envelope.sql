SELECT * EXCLUDE (run_id, page_offset, record) FROM ({{page_record_texts}})
