-- The feed's fields: name in the feed, stored name and, for texts, width.
SELECT * FROM (VALUES
    ('disasterNumber', 'disaster_number', NULL),
    ('declarationDate', 'declaration_date', NULL),
    ('incidentType', 'incident_type', 100),
    ('pwNumber', 'pw_number', 50),
    ('applicationTitle', 'application_title', 500),
    ('applicantId', 'applicant_id', 50),
    ('damageCategoryCode', 'damage_category_code', 10),
    ('damageCategoryDescrip', 'damage_category_descrip', 255),
    ('projectStatus', 'project_status', 50),
    ('projectProcessStep', 'project_process_step', 100),
    ('projectSize', 'project_size', 50),
    ('county', 'county', 100),
    ('countyCode', 'county_code', 10),
    ('stateAbbreviation', 'state_abbreviation', 10),
    ('stateNumberCode', 'state_number_code', 10),
    ('projectAmount', 'project_amount', NULL),
    ('federalShareObligated', 'federal_share_obligated', NULL),
    ('totalObligated', 'total_obligated', NULL),
    ('lastObligationDate', 'last_obligation_date', NULL),
    ('firstObligationDate', 'first_obligation_date', NULL),
    ('mitigationAmount', 'mitigation_amount', NULL),
    ('gmProjectId', 'gm_project_id', 50),
    ('gmApplicantId', 'gm_applicant_id', 50),
    ('lastRefresh', 'last_refresh', NULL),
    ('hash', 'hash_value', 64)
) AS fields(field_name, column_name, width)
