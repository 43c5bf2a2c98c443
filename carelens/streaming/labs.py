"""Streaming ingestion and deduplication of lab results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.session import new_scratch_path
from carelens.sources.schemas import LABS
from carelens.streaming.feeds import Pace, read_feed, run_stream


def deduplicate_labs(labs: DataFrame) -> DataFrame:
    """Deduplicate lab results on all columns except the load time, ``created_at``."""
    # The state store compares keys as bytes, so normalize NaNs and signed zeros first.
    normalized_value = F.nanvl(F.col("lab_value") + 0.0, F.lit(float("nan")))
    dedup_columns = [name for name in LABS.columns if name != "created_at"]
    return labs.withColumn("lab_value", normalized_value).dropDuplicates(dedup_columns)


def aggregate_monthly_volume(labs: DataFrame) -> DataFrame:
    """Count rows, distinct lab ids and patients, and abnormal results per ``lab_date`` month."""
    return labs.groupBy(F.trunc("lab_date", "month").alias("lab_month")).agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("lab_id").alias("lab_ids"),
        F.count_distinct("patient_id").alias("patients"),
        F.count_if("is_abnormal").alias("abnormal_rows"),
    )


def stream_lab_ingest(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append new lab results to a stored table exactly once, and return its monthly volume."""
    output = output or new_scratch_path(spark)
    results_path = f"{output}/lab_results"
    deduplicated_df = deduplicate_labs(read_feed(spark, folder, LABS, pace))
    writer = deduplicated_df.writeStream.format("parquet").option("path", results_path)
    run_stream(spark, writer, f"{results_path}/_progress", pace)
    return aggregate_monthly_volume(spark.read.schema(LABS.ddl).parquet(results_path))
