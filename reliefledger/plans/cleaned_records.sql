-- Text records typed, cleaned and validated. Reads a relation called record_texts, with stored names.
WITH typed AS (
    SELECT COLUMNS('^(ingest_seq|page_id|position)$'),
           CASE WHEN regexp_full_match(disaster_number, ' *[+-]?\d+ *')
                THEN TRY_CAST(disaster_number AS BIGINT)
           END AS disaster_number,
           CASE WHEN regexp_full_match(
                    COLUMNS('_date$|^last_refresh$'),
                    ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)? *')
                THEN make_timestamp(epoch_us(TRY_CAST(trim(COLUMNS('_date$|^last_refresh$')) AS TIMESTAMPTZ)))
           END,
           CASE WHEN regexp_full_match(COLUMNS('_amount$|_obligated$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(COLUMNS('_amount$|_obligated$') AS DECIMAL(18, 2))
                ELSE 0
           END,
           CASE WHEN COLUMNS('_(type|title|id|code|descrip|status|step|size|abbreviation|value)$|^(pw_number|county)$')
                     NOT IN ('', 'NaT', 'nan', 'None')
                THEN COLUMNS('_(type|title|id|code|descrip|status|step|size|abbreviation|value)$|^(pw_number|county)$')
           END
    FROM record_texts
)
SELECT COLUMNS('^(ingest_seq|page_id|position)$'),
       disaster_number,
       declaration_date,
       incident_type[:100] AS incident_type,
       pw_number[:50] AS pw_number,
       application_title[:500] AS application_title,
       applicant_id[:50] AS applicant_id,
       damage_category_code[:10] AS damage_category_code,
       damage_category_descrip[:255] AS damage_category_descrip,
       project_status[:50] AS project_status,
       project_process_step[:100] AS project_process_step,
       project_size[:50] AS project_size,
       county[:100] AS county,
       county_code[:10] AS county_code,
       state_abbreviation[:10] AS state_abbreviation,
       state_number_code[:10] AS state_number_code,
       project_amount, federal_share_obligated, total_obligated,
       last_obligation_date, first_obligation_date, mitigation_amount,
       gm_project_id[:50] AS gm_project_id,
       gm_applicant_id[:50] AS gm_applicant_id,
       last_refresh,
       hash_value,
       disaster_number IS NOT NULL AND typed.pw_number IS NOT NULL AND coalesce(length(hash_value), 0) <= 64
           AND project_amount IS NOT NULL AND federal_share_obligated IS NOT NULL
           AND total_obligated IS NOT NULL AND mitigation_amount IS NOT NULL AS is_valid
FROM typed
