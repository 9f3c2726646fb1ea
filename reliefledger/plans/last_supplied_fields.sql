-- A select list over records that each have a turn, and either are whole or list the fields named on their page.
       disaster_number,
       last(declaration_date ORDER BY turn) FILTER (is_whole OR 'declarationDate' IN named) AS declaration_date,
       last(incident_type ORDER BY turn) FILTER (is_whole OR 'incidentType' IN named) AS incident_type,
       pw_number,
       last(application_title ORDER BY turn) FILTER (is_whole OR 'applicationTitle' IN named) AS application_title,
       last(applicant_id ORDER BY turn) FILTER (is_whole OR 'applicantId' IN named) AS applicant_id,
       last(damage_category_code ORDER BY turn) FILTER (is_whole OR 'damageCategoryCode' IN named)
           AS damage_category_code,
       last(damage_category_descrip ORDER BY turn) FILTER (is_whole OR 'damageCategoryDescrip' IN named)
           AS damage_category_descrip,
       last(project_status ORDER BY turn) FILTER (is_whole OR 'projectStatus' IN named) AS project_status,
       last(project_process_step ORDER BY turn) FILTER (is_whole OR 'projectProcessStep' IN named)
           AS project_process_step,
       last(project_size ORDER BY turn) FILTER (is_whole OR 'projectSize' IN named) AS project_size,
       last(county ORDER BY turn) FILTER (is_whole OR 'county' IN named) AS county,
       last(county_code ORDER BY turn) FILTER (is_whole OR 'countyCode' IN named) AS county_code,
       last(state_abbreviation ORDER BY turn) FILTER (is_whole OR 'stateAbbreviation' IN named) AS state_abbreviation,
       last(state_number_code ORDER BY turn) FILTER (is_whole OR 'stateNumberCode' IN named) AS state_number_code,
       last(project_amount ORDER BY turn) FILTER (is_whole OR 'projectAmount' IN named) AS project_amount,
       last(federal_share_obligated ORDER BY turn) FILTER (is_whole OR 'federalShareObligated' IN named)
           AS federal_share_obligated,
       last(total_obligated ORDER BY turn) FILTER (is_whole OR 'totalObligated' IN named) AS total_obligated,
       last(last_obligation_date ORDER BY turn) FILTER (is_whole OR 'lastObligationDate' IN named)
           AS last_obligation_date,
       last(first_obligation_date ORDER BY turn) FILTER (is_whole OR 'firstObligationDate' IN named)
           AS first_obligation_date,
       last(mitigation_amount ORDER BY turn) FILTER (is_whole OR 'mitigationAmount' IN named) AS mitigation_amount,
       last(gm_project_id ORDER BY turn) FILTER (is_whole OR 'gmProjectId' IN named) AS gm_project_id,
       last(gm_applicant_id ORDER BY turn) FILTER (is_whole OR 'gmApplicantId' IN named) AS gm_applicant_id,
       last(last_refresh ORDER BY turn) FILTER (is_whole OR 'lastRefresh' IN named) AS last_refresh,
       last(hash_value ORDER BY turn) FILTER (is_whole OR 'hash' IN named) AS hash_value,
       last(created_at ORDER BY turn) AS created_at,
       last(updated_at ORDER BY turn) AS updated_at
