-- Every record of every readable page, with its fields as text under their stored names.
SELECT page_id, run_id, page_offset, position::INT AS position, record,
       record ->> 'disasterNumber' AS disaster_number,
       record ->> 'declarationDate' AS declaration_date,
       record ->> 'incidentType' AS incident_type,
       record ->> 'pwNumber' AS pw_number,
       record ->> 'applicationTitle' AS application_title,
       record ->> 'applicantId' AS applicant_id,
       record ->> 'damageCategoryCode' AS damage_category_code,
       record ->> 'damageCategoryDescrip' AS damage_category_descrip,
       record ->> 'projectStatus' AS project_status,
       record ->> 'projectProcessStep' AS project_process_step,
       record ->> 'projectSize' AS project_size,
       record ->> 'county' AS county,
       record ->> 'countyCode' AS county_code,
       record ->> 'stateAbbreviation' AS state_abbreviation,
       record ->> 'stateNumberCode' AS state_number_code,
       record ->> 'projectAmount' AS project_amount,
       record ->> 'federalShareObligated' AS federal_share_obligated,
       record ->> 'totalObligated' AS total_obligated,
       record ->> 'lastObligationDate' AS last_obligation_date,
       record ->> 'firstObligationDate' AS first_obligation_date,
       record ->> 'mitigationAmount' AS mitigation_amount,
       record ->> 'gmProjectId' AS gm_project_id,
       record ->> 'gmApplicantId' AS gm_applicant_id,
       record ->> 'lastRefresh' AS last_refresh,
       record ->> 'hash' AS hash_value
FROM (
    SELECT page_id, run_id, page_offset, unnest(range(len(records))) AS position, unnest(records) AS record
    FROM ({{opened_pages}})
)
