"""Approximate aggregations that use fixed-size sketches to avoid a full shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.dates import to_day
from carelens.functions.numbers import is_finite
from carelens.sources.records import read_table

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_500
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count. The self-union makes the estimate independent of row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_patients_served(encounters: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct patient counts per facility.

    Monthly sketches are merged to get the 12-month counts, so each encounter is read only once.
    """
    monthly_sketches = (
        encounters.dropna(subset=["facility_name", "admit_date"])
        .groupBy(
            "facility_name", F.trunc(to_day("admit_date"), "month").alias("admit_month")
        )
        .agg(
            F.count("*").alias("encounter_rows"),
            F.hll_sketch_agg("patient_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    month_index = F.year("admit_month") * 12 + F.month("admit_month")
    window_12mo = (
        Window.partitionBy("facility_name").orderBy(month_index).rangeBetween(-11, 0)
    )
    return monthly_sketches.select(
        "facility_name",
        "admit_month",
        "encounter_rows",
        _estimate_distinct_count(F.col("sketch")).alias("patients_month"),
        _estimate_distinct_count(F.hll_union_agg("sketch").over(window_12mo)).alias(
            "patients_12mo"
        ),
    )


def estimate_lab_quantiles(labs: DataFrame) -> DataFrame:
    """Estimate quantiles of finite lab values per lab type, unit and abnormal flag."""
    estimates = F.percentile_approx(
        "lab_value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        labs.filter(is_finite(F.col("lab_value")))
        .groupBy("lab_type", "lab_unit", "is_abnormal")
        .agg(F.count("*").alias("results"), estimates.alias("estimates"))
        .withColumns({name: F.col("estimates")[i] for i, name in enumerate(QUANTILES)})
        .drop("estimates")
    )


def approx_patients_served(spark: SparkSession, folder: str) -> DataFrame:
    """Report approximate distinct patients over the trailing year, by facility and month."""
    return estimate_patients_served(read_table(spark, folder, "encounters"))


def approx_lab_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Report normal and abnormal lab quantiles to validate the flag that the features rely on."""
    return estimate_lab_quantiles(read_table(spark, folder, "labs_vitals"))
