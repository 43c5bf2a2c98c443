"""Outreach worklists and population summaries built from the stored risk scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.defaults import OBSERVED_THROUGH, SCORING_DATE
from carelens.functions.bands import is_high_risk, is_valid_score, risk_category
from carelens.functions.dates import to_day, is_in_prior_year
from carelens.operators.ordered import with_row_index
from carelens.operators.ranking import first_per_group
from carelens.plans.labels import outcome_visits
from carelens.plans.rules import HOMELESSNESS
from carelens.sources.records import Records, open_records

UNSCORED = "UNSCORED"


def build_population_cube(records: Records) -> DataFrame:
    """Build a cube of patient counts and mean scores by risk category, zip and insurance."""
    dimensions = ["risk_category", "current_zip", "insurance_status"]
    score = F.col("risk_score")
    scores_df = records["patient_risk_scores"].filter(is_valid_score(score))
    # The cube expands its input eightfold, so pre-aggregate at the finest grain.
    aggregated_df = (
        records["patients"]
        .join(scores_df.select("patient_id", "risk_score"), "patient_id", "left")
        .withColumn("risk_category", F.coalesce(risk_category(score), F.lit(UNSCORED)))
        .groupBy(dimensions)
        .agg(
            F.count("*").alias("members"),
            F.count(score).alias("scored"),
            F.sum(score).alias("score_sum"),
        )
    )
    grouping_set = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    return (
        aggregated_df.cube(*dimensions)
        .agg(
            F.when(grouping_set == "", "all")
            .otherwise(grouping_set)
            .alias("grouped_by"),
            F.sum("members").alias("patients"),
            F.try_divide(F.sum("score_sum"), F.sum("scored")).alias("mean_score"),
        )
        .select("grouped_by", *dimensions, "patients", "mean_score")
    )


def build_facility_worklists(records: Records, as_of: date) -> DataFrame:
    """Rank all high-risk patients within the facility they last visited before ``as_of``."""
    high_risk_df = (
        records["patient_risk_scores"]
        .filter(is_high_risk(F.col("risk_score")))
        .join(records["patients"], "patient_id", "left_semi")
        .select("patient_id", "risk_score")
    )
    visits_df = (
        records["encounters"]
        .filter((to_day("admit_date") < as_of) & F.col("facility_name").isNotNull())
        .select("patient_id", "facility_name", F.col("admit_date").alias("last_admit"))
    )
    latest_visits_df = first_per_group(
        visits_df, ["patient_id"], [F.desc("last_admit"), "facility_name"]
    )
    social_needs_df = (
        records["social_flags"]
        .filter("is_active")
        .groupBy("patient_id")
        .agg(F.sort_array(F.collect_set("flag_type")).alias("needs"))
    )
    patients_df = high_risk_df.join(latest_visits_df, "patient_id", "left").join(
        social_needs_df, "patient_id", "left"
    )
    return with_row_index(
        patients_df, ["facility_name"], [F.desc("risk_score"), "patient_id"]
    ).select(
        "patient_id",
        "facility_name",
        (F.col("position") + 1).cast("int").alias("rank"),
        "risk_score",
        "last_admit",
        F.coalesce("needs", F.array()).alias("active_flag_types"),
    )


def find_unflagged_patients(records: Records, as_of: date) -> DataFrame:
    """Find patients with a recent outcome visit but no active homelessness flag.

    Only visits in the year before ``as_of`` are considered.
    """
    visit_summary_df = (
        outcome_visits(records)
        .filter(is_in_prior_year("admit_date", as_of))
        .groupBy("patient_id")
        .agg(
            F.count_distinct("encounter_id").alias("visits"),
            F.count_distinct("facility_name").alias("facilities"),
            F.min("admit_date").alias("first_visit"),
            F.max("admit_date").alias("last_visit"),
        )
    )
    flags_df = (
        records["social_flags"]
        .filter(F.col("flag_type") == HOMELESSNESS)
        .groupBy("patient_id")
        .agg(F.count_if("is_active").alias("active_flags"))
    )
    return (
        visit_summary_df.join(records["patients"], "patient_id", "left_semi")
        .join(flags_df, "patient_id", "left")
        .filter(F.zeroifnull("active_flags") == 0)
        .select(
            *visit_summary_df.columns,
            F.col("active_flags").isNotNull().alias("has_inactive_flag")
        )
    )


def risk_population_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count patients by risk category, zip and insurance, with all subtotals, for planning."""
    return build_population_cube(open_records(spark, folder))


def outreach_worklist(
    spark: SparkSession, folder: str, as_of: date = SCORING_DATE
) -> DataFrame:
    """Return each facility's ranked list of high-risk patients with their active social needs."""
    return build_facility_worklists(open_records(spark, folder), as_of)


def unflagged_facility_users(
    spark: SparkSession, folder: str, as_of: date = OBSERVED_THROUGH
) -> DataFrame:
    """Return patients who visited a homeless facility but have no active homelessness flag."""
    return find_unflagged_patients(open_records(spark, folder), as_of)
