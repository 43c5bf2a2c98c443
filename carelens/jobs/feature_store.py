"""Stored feature tables with incremental refresh and backfill."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.defaults import SCORING_DATE, TRAINING_DATE
from carelens.functions.dates import timestamp_literal, month_ends, add_months
from carelens.operators.joins import Cohort
from carelens.plans.features import build_features, build_training_data
from carelens.plans.lookback import Lookback
from carelens.session import new_scratch_path
from carelens.sources.records import Records, filter_to_cohort, open_records
from carelens.sources.schemas import FACT_TABLES
from carelens.sources.stored import DatePartitionedTable, StoredTable

SNAPSHOT_DATES = month_ends(add_months(SCORING_DATE, -11), SCORING_DATE)


def _prepare_features_and_table(
    records: Records, output: str, as_of: date, refreshed: bool
) -> tuple[DataFrame, StoredTable]:
    features_df = build_features(records, Lookback([as_of])).drop("as_of")
    features_df = features_df.withColumn("refreshed", F.lit(refreshed))
    folder = f"{output}/patient_features/{as_of}"
    return features_df, StoredTable(
        features_df.sparkSession, folder, features_df.schema, key=["patient_id"]
    )


def build_feature_table(records: Records, output: str, as_of: date) -> DataFrame:
    """Write features for all patients as of one date, and return the stored table."""
    features_df, table = _prepare_features_and_table(
        records, output, as_of, refreshed=False
    )
    table.replace(features_df)
    return table.read()


def refresh_feature_table(
    records: Records, output: str, as_of: date, loaded_since: datetime
) -> DataFrame:
    """Upsert features for patients with facts loaded at or after ``loaded_since``.

    Their rows are recomputed from all their facts and marked ``refreshed``. No other rows are
    computed or written. Changes to patients or rules require a full ``build_feature_table``.
    """
    is_new = F.col("created_at") >= timestamp_literal(loaded_since)
    patient_id_dfs = (
        records[table.name].filter(is_new).select("patient_id") for table in FACT_TABLES
    )
    affected_ids_df = reduce(DataFrame.union, patient_id_dfs)
    affected_records = filter_to_cohort(
        records, Cohort(affected_ids_df.sparkSession, affected_ids_df)
    )
    features_df, table = _prepare_features_and_table(
        affected_records, output, as_of, refreshed=True
    )
    if not table.exists():
        raise FileNotFoundError(
            f"{output} holds no feature table for {as_of} to refresh"
        )
    table.upsert(features_df)
    return table.read()


def feature_table(
    spark: SparkSession,
    folder: str,
    output: str,
    as_of: date = TRAINING_DATE,
    loaded_since: datetime | None = None,
) -> DataFrame:
    """Build the stored feature table, or refresh it incrementally if ``loaded_since`` is set."""
    records = open_records(spark, folder)
    if loaded_since is None:
        return build_feature_table(records, output, as_of)
    return refresh_feature_table(records, output, as_of, loaded_since)


def monthly_training_snapshots(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    dates: Sequence[date] = SNAPSHOT_DATES,
    redo: Sequence[date] = (),
    dates_per_pass: int = 6,
) -> DataFrame:
    """Backfill point-in-time training data for the given dates, and return the stored table.

    Only date partitions that are missing or listed in ``redo`` are built. Each pass scans the fact
    tables once for ``dates_per_pass`` dates, and an interruption loses at most the current pass.
    """
    records = open_records(spark, folder)
    table = DatePartitionedTable(
        spark, f"{output or new_scratch_path(spark)}/training_snapshots"
    )
    pending_dates = sorted(set(dates) - table.dates() | set(redo))
    for offset in range(0, len(pending_dates), dates_per_pass):
        lookback = Lookback(
            pending_dates[offset : offset + dates_per_pass], point_in_time=True
        )
        table.replace_dates(build_training_data(records, lookback))
    # With no patients, no partitions are written, so the schema must come from the query plan.
    return (
        table.read()
        if table.dates()
        else build_training_data(records, Lookback(dates)).limit(0)
    )
