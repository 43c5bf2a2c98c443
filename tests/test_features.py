"""Test features and labels against hand-computed values and data-independent invariants."""

from collections import ChainMap
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from carelens.functions import bands
from carelens.functions.dates import month_ends, add_months
from carelens.plans import views
from carelens.plans.features import VISIT_COUNT_COLUMNS, build_features
from carelens.plans.lookback import Lookback
from carelens.plans.quality import abnormal_labs_fanout
from carelens.session import create_literal_df
from carelens.sources.records import open_records
from carelens.sources.schemas import FACT_TABLES
from tests.comparison import assert_same_rows
from tests.tables import NAN, make_rows, write_tables

AS_OF = date(2024, 5, 31)
at = datetime.fromisoformat
on = date.fromisoformat


@pytest.fixture(scope="module")
def clinic(tmp_path_factory):
    """Write four synthetic patients with facts on window boundaries, omitting the score table."""
    folder = tmp_path_factory.mktemp("clinic")
    year_start = on("2024-01-01")
    write_tables(
        folder,
        patients=make_rows(
            "patient_id dob current_zip",
            ("ann", on("1980-12-31"), "10001"),
            ("bo", on("2000-01-01"), "99999"),
            ("cy", None, None),
            ("di", on("1960-05-31"), "10002"),
        ),
        config_risk_zipcodes=make_rows(
            "zipcode risk_weight", ("10001", 0.8), ("10001", 0.1), ("10002", None)
        ),
        config_homeless_facilities=make_rows(
            "facility_name is_shelter",
            ("Shelter", True),
            ("Shelter", True),
            ("Outreach", False),
        ),
        config_highrisk_service_lines=make_rows(
            "service_line risk_flag", ("Psychiatry", True), ("Detox", False)
        ),
        config_highrisk_doc_types=make_rows("doc_type", ("Social Work",)),
        encounters=make_rows(
            "encounter_id patient_id admit_date discharge_date facility_name service_line",
            (
                "v1",
                "ann",
                at("2023-05-31 00:00"),
                at("2023-06-03 00:00"),
                "General",
                "Emergency",
            ),
            (
                "v2",
                "ann",
                at("2024-02-29 23:00"),
                at("2024-03-01 01:00"),
                "Outreach",
                "Detox",
            ),
            ("v3", "ann", at("2023-05-30 23:59"), None, "Shelter", "Psychiatry"),
            ("v4", "bo", at("2024-08-29 00:00"), None, "Shelter", "Emergency"),
            ("v5", "di", at("2024-08-29 00:01"), None, "Shelter", "emergency"),
        ),
        social_flags=make_rows(
            "flag_id patient_id flag_type flag_date severity_score is_active",
            ("flag1", "ann", "homelessness", year_start, 0.9, True),
            ("flag2", "ann", "food_insecurity", year_start, 0.2, False),
        ),
        diagnoses=make_rows(
            "diagnosis_id encounter_id patient_id icd10_code diagnosis_date",
            ("dx1", "v1", "ann", "F10.2", on("2023-05-31")),
            ("dx2", "v2", "ann", "F10.2", on("2024-02-29")),
            ("dx3", "v3", "ann", "Z59.0", on("2023-05-30")),
        ),
        medications=make_rows(
            "medication_id patient_id prescription_date status adherence_flag",
            ("rx1", "ann", year_start, "active", True),
            ("rx2", "ann", year_start, "active", False),
            ("rx3", "ann", year_start, "active", None),
            ("rx4", "ann", year_start, "discontinued", True),
        ),
        labs_vitals=make_rows(
            "lab_id patient_id lab_date is_abnormal",
            ("lab1", "ann", on("2024-01-10"), True),
            ("lab2", "ann", on("2024-01-10"), False),
            ("lab3", "ann", on("2023-05-30"), True),
        ),
        clinical_notes=make_rows(
            "note_id patient_id note_type note_date",
            ("note1", "ann", "Social Work", at("2024-03-01")),
            ("note2", "ann", "Discharge Summary", at("2024-04-01")),
            ("note3", "ann", "Social Work", at("2022-01-01")),
        ),
    )
    (folder / "patient_risk_scores.parquet").unlink()
    return str(folder)


EXPECTED_FEATURES = {
    "age": [44, 24, None, 64],
    "is_high_risk_zip": [1, 0, 0, 1],
    "zip_risk_weight": [0.8, 0, 0, 0],
    "encounters_12mo": [2, 1, 0, 1],
    "encounters_6mo": [1, 1, 0, 1],
    "encounters_3mo": [1, 1, 0, 1],
    "ed_visits_12mo": [1, 1, 0, 0],
    "highrisk_visits_12mo": [1, 0, 0, 0],
    "homeless_facility_visits_12mo": [1, 1, 0, 1],
    "avg_los_days_12mo": [2, None, None, None],
    "days_since_last_encounter": [92, -90, None, -90],
    "has_homelessness_flag": [1, 0, 0, 0],
    "has_food_insecurity_flag": [0, 0, 0, 0],
    "has_housing_unstable_flag": [0, 0, 0, 0],
    "avg_sdoh_severity": [0.9, None, None, None],
    "unique_diagnoses_count": [1, 0, 0, 0],
    "medication_adherence_rate": [0.5, None, None, None],
    "active_medications_count": [3, 0, 0, 0],
    "abnormal_labs_count_12mo": [1, 0, 0, 0],
    "clinical_notes_count_12mo": [2, 0, 0, 0],
    "highrisk_notes_count_12mo": [1, 0, 0, 0],
    "historical_risk_score": [None] * 4,
    "label_homeless_risk_90d": [0, 1, 0, 0],
}


def collect_feature_columns(df):
    return df.orderBy("patient_id").select(*EXPECTED_FEATURES).toArrow().to_pydict()


def test_training_data_matches_hand_computed_values(spark, clinic):
    assert (
        collect_feature_columns(views.training_data(spark, clinic, AS_OF))
        == EXPECTED_FEATURES
    )


def test_point_in_time_excludes_future_visits_from_features_but_not_labels(
    spark, clinic
):
    past_visit_counts = {
        name: [EXPECTED_FEATURES[name][0], 0, 0, 0] for name in VISIT_COUNT_COLUMNS
    }
    expected = (
        EXPECTED_FEATURES
        | past_visit_counts
        | {"days_since_last_encounter": [92, None, None, None]}
    )
    assert (
        collect_feature_columns(views.training_data_point_in_time(spark, clinic, AS_OF))
        == expected
    )


def test_join_fanout_inflates_lab_count(spark, clinic):
    rows = abnormal_labs_fanout(spark, clinic, AS_OF).orderBy("patient_id").collect()
    assert (tuple(rows[0]), tuple(rows[2])) == (
        ("ann", 1, 96.0, 96.0),
        ("cy", 0, 1.0, 0.0),
    )


def test_future_facts_do_not_leak_into_point_in_time_features(spark, awkward):
    records = open_records(spark, awkward)
    past_facts = {
        t.name: records[t.name].filter(F.col(t.dated_by) < AS_OF) for t in FACT_TABLES
    }
    lookback = Lookback([AS_OF], point_in_time=True)
    assert_same_rows(
        build_features(records, lookback),
        build_features(ChainMap(past_facts, records), lookback),
    )


@pytest.mark.parametrize(
    ("cohort", "expected"),
    [([], []), (["bo", "bo", "nobody"], ["bo"]), (["", "ann','bo", "' OR '1'='1"], [])],
)
def test_cohort_ids_are_deduplicated_and_treated_as_literals(
    spark, clinic, cohort, expected
):
    rows = views.cohort_features(spark, clinic, cohort).collect()
    assert [row.patient_id for row in rows] == expected


def test_cohort_above_broadcast_threshold_returns_same_rows(spark, awkward, setting):
    cohort = ["P00", "P07", "O'Neil", ""]
    expected_df = views.patient_features(spark, awkward).filter(
        F.col("patient_id").isin(cohort)
    )
    setting("spark.carelens.broadcastRows", "0")
    assert_same_rows(views.cohort_features(spark, awkward, cohort), expected_df)


def test_registered_views_are_queryable_by_name(spark, clinic):
    views.register_views(spark, clinic, AS_OF)
    assert len(spark.table("vw_patient_features").columns) == 26
    positives_sql = (
        "SELECT patient_id FROM vw_ml_training_data WHERE label_homeless_risk_90d = 1"
    )
    assert_same_rows(spark.sql(positives_sql), [("bo",)])


def test_sql_can_join_views_to_tables(spark, clinic):
    visits_sql = "SELECT encounter_id FROM vw_patient_features JOIN encounters USING (patient_id)"
    assert_same_rows(
        views.sql(spark, clinic, f"{visits_sql} WHERE age > 60"), [("v5",)]
    )


def test_risk_band_rules_differ_only_on_boundary_and_invalid_scores(spark):
    low = bands.LOW_RISK
    medium = bands.MED_RISK
    high = bands.HIGH_RISK
    expected = [
        (-0.1, low, None, None),
        (0.0, low, None, low),
        (0.3, medium, low, low),
        (0.5, medium, medium, medium),
        (0.7, high, medium, medium),
        (1.0, high, high, high),
        (1.2, high, None, None),
        (NAN, high, None, None),
        (None, high, None, None),
    ]
    bands.register_threshold_band(spark)
    scores_df = create_literal_df(spark, [row[:1] for row in expected], "s double")
    score = F.col("s")
    sql_band = F.expr("fn_categorize_risk_score(s)")
    banded_df = scores_df.select(
        score, sql_band, bands.interval_band(score), bands.risk_category(score)
    )
    assert_same_rows(banded_df, expected)


def test_month_arithmetic_preserves_day_or_clamps_to_month_end():
    assert add_months(on("2024-05-31"), -3) == on("2024-02-29")
    assert add_months(on("2024-02-29"), -3) == on("2023-11-29")
    assert month_ends(on("2023-12-05"), on("2024-01-01")) == (
        on("2023-12-31"),
        on("2024-01-31"),
    )
