"""Compare each query that has a SQL equivalent with its reference SQL run in DuckDB."""

from pathlib import Path

import pytest

import carelens
from carelens.cli import JOBS
from carelens.expected import load_expected_sql
from carelens.session import run_concurrently
from tests.comparison import assert_matches_sql

SQL_QUERY_NAMES = {
    path.stem for path in Path(carelens.__file__).parent.glob("*/sql/*.sql")
}
CLINICAL_QUERIES = sorted(SQL_QUERY_NAMES & set(JOBS) - {"supplied_vector_search"})


@pytest.mark.parametrize("name", CLINICAL_QUERIES)
def test_query_matches_reference_sql(spark, small, awkward, empty, name):
    def check_dataset(folder):
        assert_matches_sql(
            JOBS[name](spark.newSession(), folder), folder, load_expected_sql(name)
        )

    run_concurrently(spark, check_dataset, [small, awkward, empty])


@pytest.mark.parametrize(
    "name",
    [
        "cohort_features",
        "lab_quarantine",
        "misfiled_facts",
        "stream_flagged_emergency_alerts",
        "stream_social_flag_state",
        "stream_utilization_features",
    ],
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, awkward, setting, name
):
    setting("spark.carelens.broadcastRows", "0")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(JOBS[name](spark, awkward), awkward, load_expected_sql(name))
