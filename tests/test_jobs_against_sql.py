"""Compare job output with the reference SQL query, for every job that has one."""

import pytest

from fleetgauge.jobs.catalog import discover_jobs
from fleetgauge.jobs.expected import load_expected_sql, list_jobs_with_sql
from fleetgauge.sources.tables import STEP_BYTES_SETTING
from tests.support import assert_same_rows, query_duckdb, write_tables

JOBS = discover_jobs()


@pytest.mark.parametrize("name", list_jobs_with_sql())
def test_matches_sql_on_exported_tables(spark, small_data, name):
    assert_same_rows(
        JOBS[name](spark, small_data), query_duckdb(small_data, load_expected_sql(name))
    )


@pytest.mark.parametrize("name", list_jobs_with_sql())
def test_matches_sql_on_edge_cases_with_cluster_like_settings(
    spark, settings, awkward_data, name
):
    """Run with multiple out-of-order micro-batches, no automatic broadcast joins and no partition coalescing."""
    settings(
        {
            STEP_BYTES_SETTING: "70000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    expected = query_duckdb(awkward_data, load_expected_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, awkward_data), expected)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, tmp_path, name):
    expected_count = 1 if name == "downtime_losses" else 0
    assert JOBS[name](spark, write_tables(tmp_path)).count() == expected_count
