"""Test that sketches meet their error bounds and recalibration preserves ordering and totals."""

import numpy as np
import pytest

from carelens.expected import load_expected_sql
from carelens.plans import sketches
from carelens.plans.monitoring import score_recalibration
from tests.comparison import ask, assert_same_rows

EXACT_PATIENTS_SERVED_SQL = """
    WITH visits AS (
        SELECT facility_name, date_trunc('month', admit_date)::DATE AS month, patient_id
        FROM encounters WHERE facility_name IS NOT NULL AND admit_date IS NOT NULL
    )
    SELECT facility_name, m.month, count(*) FILTER (v.month = m.month),
           count(DISTINCT patient_id) FILTER (v.month = m.month), count(DISTINCT patient_id)
    FROM (SELECT DISTINCT facility_name, month FROM visits) m JOIN visits v USING (facility_name)
    WHERE v.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
    GROUP BY facility_name, m.month
"""

SORTED_LAB_VALUES_SQL = """
    SELECT lab_type, lab_unit, is_abnormal, list_sort(list(lab_value))
    FROM labs_vitals WHERE isfinite(lab_value) GROUP BY ALL
"""


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_patients_served_is_within_five_percent(spark, folder):
    exact = {row[:2]: row[2:] for row in ask(folder, EXACT_PATIENTS_SERVED_SQL)}
    served_df = sketches.approx_patients_served(spark, folder)
    estimated = {row[:2]: row[2:] for row in served_df.collect()}
    assert estimated.keys() == exact.keys()
    for key, (row_count, *patient_counts) in exact.items():
        assert estimated[key][0] == row_count
        assert estimated[key][1:] == pytest.approx(patient_counts, rel=0.05, abs=2)


@pytest.mark.parametrize("patients", [500, 2_000, 50_000])
def test_estimates_are_invariant_to_duplicates_and_row_order(spark, patients):
    visits_df = spark.range(0, 2 * patients, numPartitions=1).selectExpr(
        f"string(id % {patients}) AS patient_id",
        "'General' AS facility_name",
        "make_timestamp_ntz(2024, int(id % 3) + 1, 1, 0, 0, 0) AS admit_date",
    )
    baseline, with_duplicates = (
        sketches.estimate_patients_served(df).drop("encounter_rows").collect()
        for df in (visits_df, visits_df.union(visits_df).repartition(5))
    )
    assert max(row.patients_12mo for row in baseline) == pytest.approx(
        patients, rel=0.05
    )
    assert_same_rows(with_duplicates, baseline)


def test_quantiles_stay_accurate_when_many_partitions_are_merged(spark):
    n_rows = 400_000
    labs_df = (
        spark.range(1, n_rows + 1)
        .repartition(60)
        .selectExpr(
            "double(id) AS lab_value",
            "'BP' AS lab_type",
            "'mmHg' AS lab_unit",
            "true AS is_abnormal",
        )
    )
    row = sketches.estimate_lab_quantiles(labs_df).first()
    for name, quantile in sketches.QUANTILES.items():
        assert row[name] == pytest.approx(quantile * n_rows, abs=0.001 * n_rows)


def test_lab_quantiles_are_within_rank_error_bound(spark, folder):
    exact = {row[:3]: row[3] for row in ask(folder, SORTED_LAB_VALUES_SQL)}
    rows = sketches.approx_lab_quantiles(spark, folder).collect()
    assert {row[:3]: row.results for row in rows} == {
        key: len(v) for key, v in exact.items()
    }
    for row in rows:
        for name, quantile in sketches.QUANTILES.items():
            ranks = np.flatnonzero(np.array(exact[row[:3]]) == row[name]) + 1
            assert (
                np.abs(ranks - quantile * row.results).min() <= 0.001 * row.results + 1
            )


def test_recalibration_satisfies_isotonic_regression_optimality_conditions(
    spark, folder
):
    outcomes = ask(folder, load_expected_sql("score_outcomes"))
    rows = score_recalibration(spark, folder).collect()
    assert_same_rows([row[:3] for row in rows], [row[:3] for row in outcomes])
    calibrated = {row.patient_id: row.calibrated_score for row in rows}
    for version in {row.model_version for row in rows}:
        group = sorted(
            (s, calibrated[p], outcome) for p, v, s, outcome in outcomes if v == version
        )
        scores, fitted, observed = np.array(group).T
        is_score_end = np.diff(scores, append=2) > 0
        is_block_end = np.diff(fitted, append=2) > 0
        cum_residuals = np.cumsum(observed - fitted)
        assert (np.diff(fitted) >= 0).all() and (is_block_end <= is_score_end).all()
        assert (cum_residuals[is_score_end] > -1e-9).all() and np.allclose(
            cum_residuals[is_block_end], 0
        )
