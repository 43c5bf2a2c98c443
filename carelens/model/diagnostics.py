"""Model input diagnostics: per-label profiles, drift over time and label leakage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.defaults import OBSERVED_THROUGH, TRAINING_DATE
from carelens.functions.numbers import nan_to_null
from carelens.model.inputs import (
    get_input_columns,
    materialize_matrices,
    fill_missing_with_zero,
)
from carelens.operators.metrics import compute_discrimination_metrics
from carelens.operators.ordered import exact_median, with_running_aggregates, total
from carelens.plans.features import build_training_data
from carelens.plans.labels import LABEL_COLUMN
from carelens.plans.lookback import Lookback
from carelens.plans.views import training_data_point_in_time
from carelens.session import materialize
from carelens.sources.records import Records, open_records

# Round before comparing, so floating-point summation order is never reported as drift.
DRIFT_DECIMALS = 9


def profile_inputs(df: DataFrame) -> DataFrame:
    """Compute missing value counts and summary statistics per input and label."""
    input_cols = get_input_columns(df)
    wide_df = df.select(
        F.col(LABEL_COLUMN).alias("label"),
        *(nan_to_null(F.col(c)).alias(c) for c in input_cols)
    )
    long_df = materialize(wide_df).unpivot("label", input_cols, "feature", "value")
    group_cols = ["feature", "label"]
    summary = long_df.groupBy(group_cols).agg(
        F.count("*").alias("patients"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.avg("value").alias("mean_value"),
        F.stddev_pop("value").alias("stddev_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return summary.join(
        exact_median(long_df, group_cols, "value"), group_cols, "left"
    ).select(*summary.columns[:-1], F.col("median").alias("median_value"), "max_value")


def compute_input_drift(training_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compute per-input drift between two feature matrices for the same patients.

    The Kolmogorov-Smirnov distance is exact: each value counts +1 at one date and -1 at the other,
    and the largest absolute running sum gives the maximum gap between the empirical CDFs.
    """
    input_cols = get_input_columns(training_df)
    before = training_df.select("patient_id", F.array(input_cols).alias("before"))
    after = current_df.select("patient_id", F.array(input_cols).alias("after"))
    pairs = (
        before.join(after, "patient_id")
        .withColumn("feature", F.lit(input_cols))
        .select(F.inline(F.arrays_zip("feature", "before", "after")))
    )
    # Pre-aggregate: most inputs are small counts, so distinct pairs are far fewer than patients.
    pairs = materialize(pairs.groupBy(pairs.columns).count())
    old = F.round("before", DRIFT_DECIMALS)
    new = F.round("after", DRIFT_DECIMALS)
    n_patients = F.col("count")

    summary = pairs.groupBy("feature").agg(
        F.sum(n_patients).alias("patients"),
        (F.sum(n_patients * F.col("before")) / F.sum(n_patients)).alias(
            "training_mean"
        ),
        (F.sum(n_patients * F.col("after")) / F.sum(n_patients)).alias("current_mean"),
        F.sum(F.when(old != new, n_patients).otherwise(0)).alias("changed_patients"),
    )
    count_deltas = (
        pairs.filter(old != new)
        .select("feature", F.explode(F.create_map(old, n_patients, new, -n_patients)))
        .toDF("feature", "at", "shift")
        .groupBy("feature", "at")
        .agg(F.sum("shift").alias("shift"))
    )
    max_gaps = (
        with_running_aggregates(
            count_deltas, ["feature"], ["at"], {"gap": total("shift")}
        )
        .groupBy("feature")
        .agg(F.max(F.abs("gap")).alias("gap"))
    )
    ks_distance = (F.zeroifnull("gap") / F.col("patients")).alias("ks_distance")
    return summary.join(max_gaps, "feature", "left").select(
        "feature", "training_mean", "current_mean", ks_distance, "changed_patients"
    )


def compute_input_leakage(records: Records, as_of: date) -> DataFrame:
    """Compute each input's univariate ROC AUC with and without point-in-time filtering."""

    def unpivot_inputs(point_in_time):
        df = fill_missing_with_zero(
            build_training_data(records, Lookback([as_of], point_in_time))
        )
        id_cols = [
            F.col(LABEL_COLUMN).alias("outcome"),
            F.lit(point_in_time).alias("point_in_time"),
        ]
        return df.unpivot(id_cols, get_input_columns(df), "feature", "risk_score")

    def auc(point_in_time):
        return F.max(
            F.when(F.col("point_in_time") == point_in_time, F.col("auc_score"))
        )

    return (
        compute_discrimination_metrics(
            unpivot_inputs(False).union(unpivot_inputs(True)),
            ["feature", "point_in_time"],
        )
        .groupBy("feature")
        .agg(
            auc(False).alias("open_ended_auc"),
            auc(True).alias("point_in_time_auc"),
            (F.abs(auc(False) - 0.5) - F.abs(auc(True) - 0.5)).alias("leaked_auc"),
        )
    )


def feature_profile(
    spark: SparkSession, folder: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Profile every model input by label, including missing value counts before zero imputation."""
    return profile_inputs(training_data_point_in_time(spark, folder, as_of))


def feature_drift(
    spark: SparkSession,
    folder: str,
    training_date: date = TRAINING_DATE,
    current_date: date = OBSERVED_THROUGH,
) -> DataFrame:
    """Measure each input's drift since the training date, to help decide when to retrain."""
    return compute_input_drift(
        *materialize_matrices(open_records(spark, folder), training_date, current_date)
    )


def label_leakage(
    spark: SparkSession, folder: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Measure how much future data in the open-ended training view inflates each input's AUC."""
    return compute_input_leakage(open_records(spark, folder), as_of)
