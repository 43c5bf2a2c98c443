"""Feature and training datasets built from a data folder, also exposed as SQL temp views."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelens.defaults import TRAINING_DATE
from carelens.functions.bands import SQL_FUNCTION, register_threshold_band
from carelens.operators.joins import Cohort
from carelens.plans.features import (
    build_features,
    get_recent_emergency_patients,
    build_training_data,
)
from carelens.plans.lookback import Lookback
from carelens.sources.records import filter_to_cohort, open_records, read_table
from carelens.sources.schemas import TABLES

FEATURE_VIEW = "vw_patient_features"
TRAINING_VIEW = "vw_ml_training_data"

_COVERAGE_REPORT_SQL = f"""
    WITH banded AS (
        SELECT *, {SQL_FUNCTION}(historical_risk_score) AS risk_category FROM {TRAINING_VIEW}
    )
    SELECT insurance_status, risk_category,
           count(*) AS patients,
           sum(label_homeless_risk_90d) AS positives,
           sum(has_homelessness_flag) AS flagged_homeless,
           sum(ed_visits_12mo) AS ed_visits,
           avg(medication_adherence_rate) AS mean_adherence
    FROM banded
    GROUP BY insurance_status, risk_category
"""


def patient_features(
    spark: SparkSession, folder: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """The 26 feature columns of every patient, also offered as ``vw_patient_features``."""
    df = build_features(open_records(spark, folder), Lookback([as_of])).drop("as_of")
    df.createOrReplaceTempView(FEATURE_VIEW)
    return df


def training_data(
    spark: SparkSession, folder: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Features, earlier score and label, also offered as ``vw_ml_training_data``.

    The windows have no end, so they include the visits that make a label 1. Train on
    ``training_data_point_in_time`` instead.
    """
    df = build_training_data(open_records(spark, folder), Lookback([as_of])).drop(
        "as_of"
    )
    df.createOrReplaceTempView(TRAINING_VIEW)
    return df


def training_data_point_in_time(
    spark: SparkSession, folder: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Build training data whose features use only events before ``as_of``."""
    lookback = Lookback([as_of], point_in_time=True)
    return build_training_data(open_records(spark, folder), lookback).drop("as_of")


def cohort_features(
    spark: SparkSession,
    folder: str,
    cohort: DataFrame | Iterable[str] | None = None,
    as_of: date = TRAINING_DATE,
) -> DataFrame:
    """Build features for a patient list or DataFrame (default: last month's emergency patients)."""
    records = open_records(spark, folder)
    if cohort is None:
        cohort = get_recent_emergency_patients(records["encounters"], as_of)
    cohort_records = filter_to_cohort(records, Cohort(spark, cohort))
    return build_features(cohort_records, Lookback([as_of])).drop("as_of")


def register_views(
    spark: SparkSession, folder: str, as_of: date = TRAINING_DATE
) -> None:
    """Register the feature view, the training view and the risk category SQL function."""
    patient_features(spark, folder, as_of)
    training_data(spark, folder, as_of)
    register_threshold_band(spark)


def sql(
    spark: SparkSession, folder: str, statement: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Run ad hoc SQL with all 13 tables, both views and the risk category function registered."""
    for name in TABLES:
        read_table(spark, folder, name).createOrReplaceTempView(name)
    register_views(spark, folder, as_of)
    return spark.sql(statement)


def feature_views_report(
    spark: SparkSession, folder: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Query the training view for patients, outcomes and needs by insurance and risk category."""
    register_views(spark, folder, as_of)
    return spark.sql(_COVERAGE_REPORT_SQL)
