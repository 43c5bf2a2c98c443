"""Labels for the prediction target: a visit to a homeless facility within 90 days."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.defaults import SCORING_DATE, TRAINING_DATE
from carelens.functions.bands import is_valid_score
from carelens.functions.dates import to_day, start_of_day, month_ends
from carelens.functions.numbers import indicator
from carelens.plans.lookback import Lookback
from carelens.plans.rules import is_listed
from carelens.session import create_literal_df
from carelens.sources.records import Records, open_records
from carelens.sources.schemas import FACILITY_RULES

LABEL_COLUMN = "label_homeless_risk_90d"
HORIZON_DAYS = 90

PREVALENCE_DATES = month_ends(date(2022, 6, 30), SCORING_DATE)


def is_within_horizon(
    timestamp: Column, first_day: Column, last_day: Column | None = None
) -> Column:
    """Check whether a timestamp is between midnight on ``first_day`` and midnight 90 days later.

    Both bounds are inclusive. If ``last_day`` is given, check whether this holds for any day from
    ``first_day`` through ``last_day``.
    """
    horizon_end = F.date_add(first_day if last_day is None else last_day, HORIZON_DAYS)
    return timestamp.between(start_of_day(first_day), start_of_day(horizon_end))


def outcome_visits(records: Records) -> DataFrame:
    """Return all encounters at listed homeless facilities, without deduplicating versions."""
    return records["encounters"].filter(is_listed(records, FACILITY_RULES))


def with_label(rows: DataFrame, records: Records, lookback: Lookback) -> DataFrame:
    """Add the 0/1 label. Each row must represent one patient at one of the lookback dates."""
    admit_date = F.col("admit_date")
    in_label_range = is_within_horizon(
        admit_date, F.lit(min(lookback.dates)), F.lit(max(lookback.dates))
    )
    positives_df = (
        lookback.attach(outcome_visits(records).filter(in_label_range))
        .filter(is_within_horizon(admit_date, F.col("as_of")))
        .groupBy(lookback.key)
        .agg(F.lit(1).alias(LABEL_COLUMN))
    )
    return rows.join(positives_df, lookback.key, "left").fillna(
        0, subset=[LABEL_COLUMN]
    )


def label_patients(records: Records, as_of: date) -> DataFrame:
    """Return the patients table with each patient's label at ``as_of``."""
    return with_label(records["patients"], records, Lookback([as_of]))


def score_outcomes(records: Records) -> DataFrame:
    """Join valid stored scores that have a prediction date to their observed outcomes.

    ``first_outcome_at`` is the first outcome visit on or after the prediction date, and ``outcome``
    is 1 if it falls within the horizon. Visits are pre-aggregated to one per patient and day to
    bound the number of joined rows per patient.
    """
    scores_df = records["patient_risk_scores"].filter(
        is_valid_score(F.col("risk_score")) & F.col("prediction_date").isNotNull()
    )
    scores_df = scores_df.select(
        "patient_id",
        "model_version",
        "risk_score",
        to_day("prediction_date").alias("scored_on"),
    )
    daily_visits_df = (
        outcome_visits(records)
        .groupBy(
            F.col("patient_id").alias("visitor"),
            to_day("admit_date").alias("visit_day"),
        )
        .agg(F.min("admit_date").alias("admit_date"))
    )
    join_condition = [
        F.col("visitor") == F.col("patient_id"),
        F.col("visit_day") >= F.col("scored_on"),
    ]
    return (
        scores_df.join(daily_visits_df, join_condition, "left")
        .groupBy(scores_df.columns)
        .agg(F.min("admit_date").alias("first_outcome_at"))
        .withColumn(
            "outcome",
            indicator(is_within_horizon(F.col("first_outcome_at"), F.col("scored_on"))),
        )
    )


def with_class_weights(
    rows: DataFrame, n_samples: Column, n_positives: Column
) -> DataFrame:
    """Add ``class_size`` and a ``weight`` that gives each observed class the same total weight."""
    n_classes = indicator(n_positives > 0) + indicator(n_positives < n_samples)
    class_size = (
        F.when(F.col(LABEL_COLUMN) == 1, n_positives)
        .otherwise(n_samples - n_positives)
        .cast("long")
    )
    return rows.withColumns(
        {
            "class_size": class_size,
            "weight": F.try_divide(n_samples, class_size * n_classes),
        }
    )


def compute_prevalence_by_date(records: Records, dates: Sequence[date]) -> DataFrame:
    """Compute the positive count, positive rate and first-time positive count at each date."""
    patients_df = records["patients"]
    admit_date = F.col("admit_date")
    positive_dates = F.filter(
        F.lit(list(dates)), lambda day: is_within_horizon(admit_date, day)
    )
    patient_outcomes_df = (
        outcome_visits(records)
        .withColumn("as_of", F.explode_outer(positive_dates))
        .groupBy("patient_id")
        .agg(
            F.min(to_day("admit_date")).alias("first_day"),
            F.collect_set("as_of").alias("dates"),
        )
        .join(patients_df, "patient_id", "left_semi")
    )
    counts_df = (
        patient_outcomes_df.select("first_day", F.explode("dates").alias("as_of"))
        .groupBy("as_of")
        .agg(
            F.count("*").alias("positives"),
            F.count_if(F.col("first_day") >= F.col("as_of")).alias(
                "first_time_positives"
            ),
        )
    )
    return (
        create_literal_df(patients_df.sparkSession, zip(dates), "as_of date")
        .join(counts_df, "as_of", "left")
        .fillna(0)
        .withColumn("n_samples", patients_df.agg(F.count("*")).scalar())
        .withColumn("positive_rate", F.try_divide("positives", "n_samples"))
        .select(
            "as_of", "n_samples", "positives", "positive_rate", "first_time_positives"
        )
    )


def class_weights(
    spark: SparkSession, folder: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Return each patient's label and balanced class weight for training."""
    labels_df = label_patients(open_records(spark, folder), as_of).select(
        "patient_id", LABEL_COLUMN
    )
    n_samples, n_positives = labels_df.agg(
        F.count("*"), F.count_if(F.col(LABEL_COLUMN) == 1)
    ).first()
    return with_class_weights(labels_df, F.lit(n_samples), F.lit(n_positives))


def label_prevalence(
    spark: SparkSession, folder: str, dates: Sequence[date] = PREVALENCE_DATES
) -> DataFrame:
    """Report label prevalence by date (month ends by default) to help choose a training date."""
    return compute_prevalence_by_date(open_records(spark, folder), dates)
