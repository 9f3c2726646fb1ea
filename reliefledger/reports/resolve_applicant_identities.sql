WITH RECURSIVE ids AS (
    SELECT DISTINCT applicant_id, gm_applicant_id FROM stored_projects WHERE applicant_id IS NOT NULL
),
reachable(applicant_id, other_id) AS (
    SELECT applicant_id, applicant_id FROM ids
    UNION
    SELECT reachable.applicant_id, linked.applicant_id
    FROM reachable
    JOIN ids AS own ON own.applicant_id = other_id
    JOIN ids AS linked ON linked.gm_applicant_id = own.gm_applicant_id
),
members AS (SELECT applicant_id, min(other_id) AS entity_id FROM reachable GROUP BY applicant_id)
SELECT * FROM members JOIN (
    SELECT entity_id, count(DISTINCT applicant_id) AS entity_size, count(*) AS entity_projects,
           coalesce(sum(project_amount), 0) AS entity_funding
    FROM stored_projects JOIN members USING (applicant_id)
    GROUP BY entity_id
) USING (entity_id)
