WITH RECURSIVE claimed AS (
    SELECT DISTINCT disaster_number, applicant_id, damage_category_code AS code
    FROM stored_projects WHERE applicant_id IS NOT NULL AND damage_category_code IS NOT NULL
),
subsets(disaster_number, applicant_id, codes) AS (
    SELECT disaster_number, applicant_id, [code] FROM claimed
    UNION ALL
    SELECT disaster_number, applicant_id, list_append(codes, code)
    FROM subsets JOIN claimed USING (disaster_number, applicant_id)
    WHERE code > codes[-1]
),
all_claims AS (SELECT count(DISTINCT (disaster_number, applicant_id)) FROM claimed)
SELECT array_to_string(codes, ',') AS categories, len(codes)::INT AS set_size, count(*) AS claims,
       count(*) / (SELECT * FROM all_claims) AS support
FROM subsets
GROUP BY codes
HAVING count(*) * 50 >= (SELECT * FROM all_claims)
