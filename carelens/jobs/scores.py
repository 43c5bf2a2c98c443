"""Read and write the score table, which holds each patient's latest score."""

import re
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.bands import risk_category
from carelens.functions.dates import timestamp_literal
from carelens.sources.records import read_table
from carelens.sources.schemas import SCORES
from carelens.sources.stored import StoredTable, get_stored_table


def open_score_table(spark: SparkSession, folder: str, output: str) -> StoredTable:
    """Open the score table under ``output``, seeding it from the input scores if it is missing."""
    table = get_stored_table(spark, output, SCORES)
    if not table.exists():
        table.replace(read_table(spark, folder, SCORES.name))
    return table


def scoring_label(job_name: str, model_version: str, scoring_date: date) -> str:
    """Return the label that identifies a job's scoring run in the score table."""
    return f"{job_name}-{model_version}-{scoring_date}"


def read_scores_before(table: StoredTable, cutoff_date: date) -> DataFrame:
    """Read the score table, excluding runs published for ``cutoff_date`` or later."""

    def is_on_or_after_cutoff(label):
        date_match = re.search(r"\d{4}-\d\d-\d\d$", label)
        return bool(date_match) and date.fromisoformat(date_match[0]) >= cutoff_date

    return table.read_without(is_on_or_after_cutoff)


def build_score_rows(
    batch_df: DataFrame, model_version: str, run_time: datetime
) -> DataFrame:
    """Build score table rows from ``patient_id``, ``risk_score`` and optional ``top_factors``."""
    if "top_factors" not in batch_df.columns:
        batch_df = batch_df.withColumn("top_factors", F.lit(None).cast("array<string>"))
    added_columns = {
        "risk_category": risk_category(F.col("risk_score")),
        "prediction_date": timestamp_literal(run_time),
        "model_version": F.lit(model_version),
        "created_at": timestamp_literal(run_time),
    }
    return batch_df.withColumns(added_columns).select(SCORES.columns)


def publish_scores(
    table: StoredTable,
    batch_df: DataFrame,
    model_version: str,
    run_time: datetime,
    label: str | None = None,
) -> None:
    """Overwrite the table with a batch of scores, which may be derived from the same table."""
    table.replace(build_score_rows(batch_df, model_version, run_time), label)


def upsert_scores(
    table: StoredTable,
    batch_df: DataFrame,
    model_version: str,
    run_time: datetime,
    label: str | None = None,
) -> None:
    """Upsert a batch of scores by patient, preserving ``created_at`` for existing patients."""
    existing_df = table.read().select(
        "patient_id", F.struct("created_at").alias("stored")
    )
    created_at = F.coalesce("stored", F.struct("created_at"))["created_at"]
    updates_df = build_score_rows(batch_df, model_version, run_time).join(
        existing_df, "patient_id", "left"
    )
    table.upsert(updates_df.withColumn("created_at", created_at), label)
