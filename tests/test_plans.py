"""Tests for the physical plan properties that determine whether a job scales to large tables."""

import re

import pytest

from carelens.cli import JOBS
from carelens.defaults import SCORING_DATE, TRAINING_DATE
from carelens.operators.joins import Cohort
from carelens.plans import views
from carelens.plans.features import build_features
from carelens.plans.lookback import Lookback
from carelens.sources.records import filter_to_cohort, open_records

REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if re.search(r"\.(plans|notes)\.", job.__module__)
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(spark, tiny, plan_of, name):
    required_args = {
        "sql": ["SELECT * FROM vw_ml_training_data"],
        "patient_summary": ["someone"],
        "stored_note_search": ["shelter"],
    }
    plan = plan_of(JOBS[name](spark, tiny, *required_args.get(name, [])))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_features_scan_each_table_once_and_prune_note_text(spark, tiny, plan_of):
    plan = plan_of(views.patient_features(spark, tiny))
    assert plan.count("ReadSchema") == 11
    assert "note_text" not in plan and "Python" not in plan
    assert "GreaterThanOrEqual(lab_date,2023-05-31)" in plan


@pytest.mark.parametrize("dates", [[TRAINING_DATE], [TRAINING_DATE, SCORING_DATE]])
def test_non_broadcast_feature_joins_reuse_aggregate_partitioning(
    spark, tiny, plan_of, setting, dates
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(build_features(open_records(spark, tiny), Lookback(dates)))
    # One shuffle for the patients table, one per fact table and one more per distinct count.
    assert len(re.findall(r"hashpartitioning\(.*patient_id", plan)) == 1 + 6 + 4


def test_multi_date_features_use_patient_id_as_leading_sort_key(
    spark, tiny, plan_of, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(
        build_features(
            open_records(spark, tiny), Lookback([TRAINING_DATE, SCORING_DATE])
        )
    )
    first_sort_keys = set(re.findall(r"Arguments: \[(\w+)#\d+ ASC", plan))
    assert "patient_id" in first_sort_keys and "as_of" not in first_sort_keys


def test_view_query_scans_only_required_tables(spark, tiny, plan_of):
    views.register_views(spark, tiny)
    plan = plan_of(
        spark.sql("SELECT avg(abnormal_labs_count_12mo) FROM vw_patient_features")
    )
    assert sorted(re.findall(r"(\w+)\.parquet", plan)) == ["labs_vitals", "patients"]


def test_per_patient_search_applies_top_k_before_shuffle(spark, tiny, plan_of):
    plan = plan_of(JOBS["note_search_per_patient"](spark, tiny))
    assert "row_number(), 5, Partial" in plan
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("care_episodes", 1),
        ("notes_load", 0),
        ("flag_evidence_search", 1),
        ("latest_lab_results", 7),
    ],
)
def test_shuffle_count_after_materialization_is_bounded(
    spark, tiny, plan_of, setting, name, shuffles
):
    setting("spark.carelens.hotKeyRows", "25000")
    assert (
        len(re.findall(r"\(\d+\) Exchange", plan_of(JOBS[name](spark, tiny))))
        <= shuffles
    )


def test_cohort_above_broadcast_threshold_still_filters_fact_tables(
    spark, tiny, setting
):
    setting("spark.carelens.broadcastRows", "0")
    labs_df = filter_to_cohort(
        open_records(spark, tiny), Cohort(spark, ["P000000000"])
    )["labs_vitals"]
    assert labs_df.select("patient_id").distinct().collect() == [("P000000000",)]
