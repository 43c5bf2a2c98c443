"""Shared fixtures for the Spark session and test data directories."""

import os
import re

import pytest

from carelens.session import build_session
from tests.tables import make_edge_case_rows, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that exercises large-table code paths on small tables.

    Partition coalescing is off, the hot key threshold is 40 rows and failed tasks are retried.
    The time zone observes daylight saving time, which must not affect any result.
    """
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.carelens.hotKeyRows": "40",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def stored_plans(spark):
    """Capture the physical plan of each DataFrame when it is checkpointed or written."""
    plans, dataframe_cls = [], type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint
    write = dataframe_cls.write.fget

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls, "checkpoint", lambda df: checkpoint(record_plan(df))
        )
        patch.setattr(
            dataframe_cls, "write", property(lambda df: write(record_plan(df)))
        )
        yield plans


@pytest.fixture(autouse=True)
def no_step_pairs_all_rows_or_calls_python_per_row(stored_plans):
    """Fail if a captured plan has a Cartesian product, nested loop join or per-row Python UDF."""
    stored_plans.clear()
    yield
    for plan in stored_plans:
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of a test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def tiny():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
