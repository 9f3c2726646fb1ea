WITH checked AS (
    SELECT disaster_number, pw_number, state_abbreviation, project_amount,
           project_amount < 0 AS negative_amount,
           project_amount >= 0 AND federal_share_obligated > project_amount AS grant_above_cost,
           first_obligation_date < declaration_date AS obligated_before_declared,
           last_obligation_date < first_obligation_date AS obligations_reversed,
           total_obligated > 0 AND first_obligation_date IS NULL AS obligated_without_date
    FROM stored_projects
)
SELECT disaster_number, pw_number, rule, state_abbreviation, project_amount
FROM (
    UNPIVOT checked ON COLUMNS(* EXCLUDE (disaster_number, pw_number, state_abbreviation, project_amount))
    INTO NAME rule VALUE broken
)
WHERE broken
