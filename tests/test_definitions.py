"""Check that each query with a reference SQL definition returns exactly the same rows as the SQL."""

import pytest

from feedlake import definitions
from feedlake.registry import discover_snapshot_queries
from tests.comparing import assert_matches_definition

QUERIES = {
    name: query
    for name, query in discover_snapshot_queries().items()
    if definitions.exists(name)
}

# Together, these queries cover every table in a snapshot.
SAMPLE_DATA_QUERIES = [
    "daily_run_end_to_end",
    "ingest_route_records",
    "silver_events",
    "page_dump_parse",
    "checkpoint_file_import",
    "quarantine_insert_if_absent",
    "quarantine_replay_corrected",
    "landed_per_run",
    "alert_delivery",
    "daily_run_sla",
    "dataset_contract_checks",
    "composite_key_duplicates",
]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_edge_case_data(spark, at_scale, awkward_folder, name):
    assert_matches_definition(
        QUERIES[name](spark, awkward_folder), name, awkward_folder
    )


@pytest.mark.parametrize("name", SAMPLE_DATA_QUERIES)
def test_query_matches_sql_on_sample_data(spark, test_data, name):
    snapshot_dir = str(test_data / "sf0.001")
    assert_matches_definition(QUERIES[name](spark, snapshot_dir), name, snapshot_dir)
