WITH types AS (
    SELECT disaster_number, incident_type AS agreed_type FROM stored_projects WHERE incident_type IS NOT NULL
    GROUP BY disaster_number, incident_type
    QUALIFY row_number() OVER (PARTITION BY disaster_number ORDER BY count(*) DESC, incident_type) = 1
),
dates AS (
    SELECT disaster_number, declaration_date AS agreed_date FROM stored_projects WHERE declaration_date IS NOT NULL
    GROUP BY disaster_number, declaration_date
    QUALIFY row_number() OVER (PARTITION BY disaster_number ORDER BY count(*) DESC, declaration_date) = 1
)
SELECT disaster_number, agreed_type AS incident_type, agreed_date AS declaration_date,
       count(*) FILTER (project.incident_type <> agreed_type) AS type_conflicts,
       count(*) FILTER (project.declaration_date <> agreed_date) AS date_conflicts,
       count(*) AS projects,
       count(DISTINCT state_abbreviation) AS states
FROM stored_projects AS project LEFT JOIN types USING (disaster_number) LEFT JOIN dates USING (disaster_number)
GROUP BY disaster_number, agreed_type, agreed_date
