SELECT ingest_seq,
       CASE WHEN COLUMNS(* EXCLUDE ingest_seq) NOT IN ('', 'NaT', 'nan', 'None') THEN COLUMNS(* EXCLUDE ingest_seq) END
FROM ({{conform_columns}})
