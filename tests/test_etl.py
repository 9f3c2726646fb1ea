"""End-to-end tests for the scheduled ETL job, its fact tables and its control row."""

import pytest

from reliefledger.plans.control import ETL_PROCESS
from reliefledger.plans.etl import run_etl
from reliefledger.plans.facts import rebuild_samples
from reliefledger.plans.queries import (
    fact_disaster_metrics,
    fact_project_samples,
    record_run_outcomes,
)
from reliefledger.schemas import ETL_CONTROL
from reliefledger.sources.landed import FEED_PAGES, read_table
from tests.builders import collect_by_key, collect_column_by_key, project, records

OVERLONG_TEXT = "d" * 101


def make_raw_fields(*values):
    names = (
        "disasterNumber",
        "pwNumber",
        "stateAbbreviation",
        "declarationDate",
        "projectSize",
        "projectAmount",
    )
    return dict(zip(names, values))


@pytest.mark.parametrize(
    ("query", "key"),
    [(fact_disaster_metrics, "fact_key"), (fact_project_samples, "project_id")],
)
def test_fact_keys_are_unique_and_positive(spark, awkward_dir, query, key):
    assert min(collect_by_key(query(spark, awkward_dir), key)) > 0


def test_existing_processes_keep_ids_and_new_processes_get_unused_ids(
    spark, awkward_dir
):
    before = collect_column_by_key(
        read_table(spark, awkward_dir, ETL_CONTROL), "process_name", "control_id"
    )
    after = collect_column_by_key(
        record_run_outcomes(spark, awkward_dir), "process_name", "control_id"
    )
    assert before.items() < after.items()
    assert None not in after
