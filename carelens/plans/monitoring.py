"""Model monitoring reports that evaluate stored scores against observed 90-day outcomes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.defaults import OBSERVED_THROUGH
from carelens.functions.bands import (
    HIGH_CUT,
    LOW_CUT,
    interval_band,
    risk_category,
    threshold_band,
)
from carelens.functions.dates import to_day
from carelens.operators import metrics
from carelens.operators.isotonic import with_isotonic_fit
from carelens.plans.labels import score_outcomes
from carelens.session import materialize
from carelens.sources.records import open_records, read_table

REPORTED_THRESHOLDS = (LOW_CUT, metrics.DECISION_THRESHOLD, HIGH_CUT)
SUBGROUP_ATTRIBUTES = ("gender", "insurance_status")


def risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Categorize each stored score under both banding rules to show where they disagree."""
    bands_df = read_table(spark, folder, "patient_risk_scores").select(
        "patient_id",
        "risk_score",
        threshold_band("risk_score").alias("threshold_band"),
        interval_band(F.col("risk_score")).alias("interval_band"),
    )
    return bands_df.withColumn(
        "rules_agree", F.equal_null("threshold_band", "interval_band")
    )


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC of each model version's stored scores."""
    outcomes_df = score_outcomes(open_records(spark, folder))
    return metrics.compute_discrimination_metrics(
        outcomes_df, ["model_version"]
    ).select("model_version", "n_samples", "positives", "positive_rate", "auc_score")


def precision_recall(
    spark: SparkSession, folder: str, thresholds: Sequence[float] = REPORTED_THRESHOLDS
) -> DataFrame:
    """Compute confusion counts and rates, by default at the decision and category thresholds."""
    return metrics.compute_confusion_metrics(
        score_outcomes(open_records(spark, folder)), thresholds
    )


def precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rates at every threshold to help choose an operating point for outreach."""
    return metrics.compute_threshold_curve(score_outcomes(open_records(spark, folder)))


def score_calibration_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and observed risk by decile, with outcomes captured per outreach budget."""
    return metrics.compute_calibration_deciles(
        score_outcomes(open_records(spark, folder)), tie_break="patient_id"
    )


def subgroup_performance(
    spark: SparkSession, folder: str, attributes: Sequence[str] = SUBGROUP_ATTRIBUTES
) -> DataFrame:
    """Compare model performance across subgroups, by default gender and insurance status."""
    records = open_records(spark, folder)
    subgroups_df = (
        score_outcomes(records)
        .join(records["patients"], "patient_id")
        .unpivot(
            ["risk_score", "outcome"], list(attributes), "attribute", "group_value"
        )
    )
    return metrics.compute_discrimination_metrics(
        subgroups_df, ["attribute", "group_value"]
    ).select(
        "attribute",
        "group_value",
        F.col("n_samples").alias("patients"),
        "positives",
        "precision",
        "recall",
        "false_positive_rate",
        "auc_score",
    )


def time_to_outcome(
    spark: SparkSession, folder: str, observed_through: date = OBSERVED_THROUGH
) -> DataFrame:
    """Compute a survival curve per risk category: the share of patients outcome-free over time."""
    outcome_date = to_day("first_outcome_at")
    censor_date = F.lit(observed_through)
    follow_up_df = (
        score_outcomes(open_records(spark, folder))
        .filter(F.col("scored_on") <= censor_date)
        .select(
            risk_category(F.col("risk_score")).alias("risk_category"),
            F.datediff(F.least(outcome_date, censor_date), "scored_on").alias("days"),
            F.coalesce(outcome_date <= censor_date, F.lit(False)).alias("event"),
        )
    )
    return metrics.compute_survival_curve(follow_up_df, "risk_category")


def score_recalibration(spark: SparkSession, folder: str) -> DataFrame:
    """Recalibrate each model version's scores with isotonic regression, preserving their order."""
    columns = ["patient_id", "model_version", "risk_score"]
    outcomes_df = materialize(
        score_outcomes(open_records(spark, folder)).select(*columns, "outcome")
    )
    calibrated_df = with_isotonic_fit(
        outcomes_df, "model_version", "patient_id", "calibrated_score"
    )
    return calibrated_df.select(*columns, "calibrated_score")
