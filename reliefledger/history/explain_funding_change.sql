WITH merged AS ({{upsert_project_updates}}),
pairs AS (
    SELECT disaster_number, s.pw_number IS NOT NULL AS was_stored,
           s.state_abbreviation AS old_state, m.state_abbreviation AS new_state,
           s.project_amount AS old_amount, m.project_amount AS new_amount,
           s.pw_number IS NOT NULL AND s.state_abbreviation IS DISTINCT FROM m.state_abbreviation AS has_moved
    FROM merged m LEFT JOIN stored_projects s USING (disaster_number, pw_number)
),
sides AS (
    SELECT *, old_state AS state_abbreviation, false AS is_new FROM pairs WHERE was_stored
    UNION ALL
    SELECT *, new_state, true FROM pairs
)
SELECT disaster_number, state_abbreviation,
       coalesce(sum(old_amount) FILTER (NOT is_new), 0) AS opening,
       coalesce(sum(new_amount) FILTER (NOT was_stored), 0) AS added,
       coalesce(sum(old_amount) FILTER (is_new AND has_moved), 0) AS moved_in,
       coalesce(sum(old_amount) FILTER (NOT is_new AND has_moved), 0) AS moved_out,
       coalesce(sum(new_amount) FILTER (is_new AND was_stored AND old_amount IS NULL), 0) AS filled,
       coalesce(sum(-old_amount) FILTER (is_new AND new_amount IS NULL), 0) AS blanked,
       coalesce(sum(new_amount::DECIMAL(20, 2) - old_amount) FILTER (is_new AND new_amount > old_amount), 0) AS raised,
       coalesce(sum(new_amount::DECIMAL(20, 2) - old_amount) FILTER (is_new AND new_amount < old_amount), 0) AS lowered,
       coalesce(sum(new_amount) FILTER (is_new), 0) AS closing
FROM sides
GROUP BY disaster_number, state_abbreviation
