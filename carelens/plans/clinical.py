"""Medication coverage and lab trend reports that give detail on each patient's features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.defaults import TRAINING_DATE
from carelens.functions.dates import add_months
from carelens.operators.joins import spread_join
from carelens.operators.ranking import latest_versions, top_k_per_group
from carelens.session import materialize
from carelens.sources.records import read_table


def compute_days_covered(medications: DataFrame, as_of: date) -> DataFrame:
    """Compute days covered and longest gap per patient and medication in the year before ``as_of``.

    A supply interval runs from its prescription date up to its refill date. Intervals with the same
    start date are merged first, limiting the window to at most a year of daily rows per group.
    """
    group_by = ["patient_id", "medication"]
    intervals_df = (
        latest_versions(medications, "medication_id")
        .dropna(subset=["medication_name", "prescription_date", "refill_date"])
        .select(
            "patient_id",
            F.lower(F.trim("medication_name")).alias("medication"),
            F.greatest("prescription_date", F.lit(add_months(as_of, -12))).alias(
                "start"
            ),
            F.least("refill_date", F.lit(as_of)).alias("end"),
        )
        .filter(F.col("start") < F.col("end"))
        .groupBy(*group_by, "start")
        .agg(F.max("end").alias("end"))
    )
    window = (
        Window.partitionBy(group_by)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added_days = F.greatest(
        F.datediff("end", F.greatest("start", "supplied_until")), F.lit(0)
    )
    final_gap = F.datediff(F.lit(as_of), F.max("end"))
    return (
        intervals_df.withColumn("supplied_until", F.max("end").over(window))
        .groupBy(group_by)
        .agg(
            F.min("start").alias("first_day"),
            F.sum(added_days).cast("int").alias("covered_days"),
            (F.sum(added_days) / F.datediff(F.lit(as_of), F.min("start"))).alias(
                "coverage"
            ),
            F.greatest(F.max(F.datediff("start", "supplied_until")), final_gap).alias(
                "longest_gap_days"
            ),
        )
    )


def compute_lab_trends(labs: DataFrame, as_of: date) -> DataFrame:
    """Compute the last two results and abnormal streak per patient and test before ``as_of``.

    This avoids sorting a full series: the streak counts the results after the last non-abnormal
    one, and everything else is reduced before the shuffle.
    """
    series_cols = ["patient_id", "lab_type"]
    is_abnormal = F.col("is_abnormal").eqNullSafe(True)
    results_df = materialize(
        latest_versions(labs, "lab_id")
        .filter(F.col("lab_type").isNotNull() & (F.col("lab_date") < as_of))
        .drop("encounter_id", "created_at")
    )
    join_key = F.struct(*series_cols).alias("series")
    sort_key = F.struct("lab_date", "lab_id")
    totals_df = results_df.groupBy(series_cols).agg(
        F.count("*").alias("results"),
        F.max(F.when(~is_abnormal, sort_key)).alias("last_normal"),
    )
    totals_df = materialize(totals_df)
    abnormal_df = results_df.filter(is_abnormal).select(
        join_key, sort_key.alias("place")
    )
    streaks_df = (
        spread_join(
            abnormal_df,
            totals_df.select(join_key, "last_normal"),
            "series",
            "inner",
            salt=["place"],
        )
        .filter(F.isnull("last_normal") | (F.col("place") > F.col("last_normal")))
        .groupBy("series.patient_id", "series.lab_type")
        .agg(F.count("*").alias("abnormal_streak"))
    )

    def get_value_at_rank(rank, column):
        return F.max(F.when(F.col("rank") == rank, F.col(column)))

    last_two_df = top_k_per_group(
        results_df, series_cols, [F.desc("lab_date"), F.desc("lab_id")], 2
    )
    latest_df = last_two_df.groupBy(series_cols).agg(
        get_value_at_rank(1, "lab_date").alias("latest_date"),
        get_value_at_rank(1, "lab_value").alias("latest_value"),
        get_value_at_rank(1, "lab_unit").alias("latest_unit"),
        get_value_at_rank(2, "lab_value").alias("previous_value"),
        get_value_at_rank(2, "lab_unit").alias("previous_unit"),
    )
    trends_df = (
        totals_df.drop("last_normal")
        .join(latest_df, series_cols)
        .join(streaks_df, series_cols, "left")
    )
    return trends_df.fillna(0, subset=["abnormal_streak"])


def medication_days_covered(
    spark: SparkSession, folder: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Measure adherence from supply dates to cross-check the often-missing adherence flag."""
    return compute_days_covered(read_table(spark, folder, "medications"), as_of)


def latest_lab_results(
    spark: SparkSession, folder: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Return each patient's latest result and current abnormal streak per test."""
    return compute_lab_trends(read_table(spark, folder, "labs_vitals"), as_of)
