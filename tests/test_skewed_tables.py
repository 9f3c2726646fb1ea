"""Tests for queries that split hot keys, using skewed tables where one key holds a third of the rows."""

import pytest

from reliefledger.catalog import QUERIES
from tests.awkward_tables import TABLES
from tests.comparing import assert_matches_sql, connect

# Each hot key holds a third of its table: one claim (projects), project (updates), run (pages) or process (run log).
SKEWED_TABLE_QUERIES = {
    "stored_projects": """
        SELECT * EXCLUDE (hot) REPLACE (
            if(hot, 1, disaster_number) AS disaster_number,
            if(hot, disaster_number || '-' || pw_number, pw_number) AS pw_number,
            if(hot, 'applicant', applicant_id) AS applicant_id,
            if(hot, 'title', application_title) AS application_title,
            if(hot, NULL, incident_type) AS incident_type,
            if(hot, NULL, damage_category_code) AS damage_category_code,
            if(hot, 5000, project_amount) AS project_amount)
        FROM (SELECT *, hash(disaster_number, pw_number) % 3 = 0 AS hot FROM stored_projects)""",
    "project_updates": """
        SELECT * EXCLUDE (hot) REPLACE (
            if(hot, 1, disaster_number) AS disaster_number,
            if(hot, (SELECT min(disaster_number || '-' || pw_number) FROM stored_projects
                     WHERE hash(disaster_number, pw_number) % 3 = 0), pw_number) AS pw_number,
            if(hot, hash(update_id) % 2, project_amount)::DECIMAL(18, 2) AS project_amount,
            if(hot, NULL, state_abbreviation) AS state_abbreviation)
        FROM (SELECT *, hash(update_id) % 3 = 0 AS hot FROM project_updates)""",
    "run_log": """
        SELECT * EXCLUDE (copy_no) REPLACE (
            (hash(entry_id, copy_no) >> 1)::BIGINT AS entry_id, if(copy_no < 3, 'busy', process_name) AS process_name)
        FROM (SELECT *, unnest(range(9)) AS copy_no FROM run_log)""",
    "feed_pages": """
        SELECT page_id, if(page_id < 6000, 0, page_id) AS run_id, if(page_id < 6000, page_id * 100, 0) AS page_offset,
               TIMESTAMP '2023-11-01' AS fetched_at, if(page_id % 1000 = 900, 500, 200) AS http_status,
               '{"PublicAssistanceFundedProjectsDetails": [' || repeat('{}, ', 99) || '{}]}' AS body
        FROM range(18000) AS pages(page_id)""",
}


@pytest.fixture(scope="module")
def skewed_dir(data_root, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("skewed")
    with connect(data_root / "sf0.1") as connection:
        for name in (table.name for table in TABLES):
            connection.execute(
                f"COPY ({SKEWED_TABLE_QUERIES.get(name, f'FROM {name}')}) TO '{output_dir}/{name}.parquet'"
            )
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "amount_outliers",
        "audit_page_runs",
        "daily_merge_summary",
        "damage_category_mix",
        "duplicate_claims",
        "fingerprint_records",
        "funding_concentration",
        "project_history_versions",
        "rank_projects_by_amount",
        "run_failure_streaks",
        "status_transitions",
        "stream_update_bursts",
        "surrogate_keys",
    ],
)
def test_query_matches_reference_sql(spark, skewed_dir, name):
    assert_matches_sql(name, QUERIES[name](spark, skewed_dir), skewed_dir)
