SELECT * REPLACE (
    incident_type[:100] AS incident_type, pw_number[:50] AS pw_number, application_title[:500] AS application_title,
    applicant_id[:50] AS applicant_id, damage_category_code[:10] AS damage_category_code,
    damage_category_descrip[:255] AS damage_category_descrip, project_status[:50] AS project_status,
    project_process_step[:100] AS project_process_step, project_size[:50] AS project_size, county[:100] AS county,
    county_code[:10] AS county_code, state_abbreviation[:10] AS state_abbreviation,
    state_number_code[:10] AS state_number_code, gm_project_id[:50] AS gm_project_id,
    gm_applicant_id[:50] AS gm_applicant_id
)
FROM ({{conform_columns}})
