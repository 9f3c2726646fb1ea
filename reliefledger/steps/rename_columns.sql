SELECT * RENAME (
    disasterNumber AS disaster_number, declarationDate AS declaration_date, incidentType AS incident_type,
    pwNumber AS pw_number, applicationTitle AS application_title, applicantId AS applicant_id,
    damageCategoryCode AS damage_category_code, damageCategoryDescrip AS damage_category_descrip,
    projectStatus AS project_status, projectProcessStep AS project_process_step, projectSize AS project_size,
    countyCode AS county_code, stateAbbreviation AS state_abbreviation, stateNumberCode AS state_number_code,
    projectAmount AS project_amount, federalShareObligated AS federal_share_obligated,
    totalObligated AS total_obligated, lastObligationDate AS last_obligation_date,
    firstObligationDate AS first_obligation_date, mitigationAmount AS mitigation_amount,
    gmProjectId AS gm_project_id, gmApplicantId AS gm_applicant_id, lastRefresh AS last_refresh, hash AS hash_value
)
FROM feed_records
