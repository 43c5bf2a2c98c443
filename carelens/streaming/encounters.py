"""Streaming jobs that update features, demand, outcomes and risk scores from the encounter feed.

Streams do not support distinct counts, and a set of ids per patient would grow without bound.
Instead, ids are deduplicated, using one small state entry each, and the remaining rows are counted.
"""

from collections import ChainMap
from datetime import date
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.defaults import SCORING_DATE, TRAINING_DATE
from carelens.functions.dates import to_day
from carelens.functions.numbers import indicator
from carelens.jobs.risk import load_or_train, get_model_folder
from carelens.model.forest import RiskModel
from carelens.model.inputs import materialize_matrices, fill_missing_with_zero
from carelens.operators.joins import Cohort, KeySet, spread_join
from carelens.plans.features import (
    VISIT_COUNT_COLUMNS,
    build_encounter_indicators,
    utilization_aggregates,
)
from carelens.plans.labels import LABEL_COLUMN, outcome_visits, is_within_horizon
from carelens.plans.lookback import Lookback
from carelens.session import (
    materialize,
    repartition_for_compute,
    new_scratch_path,
    run_concurrently,
)
from carelens.sources.records import Records, open_records
from carelens.sources.schemas import ENCOUNTERS
from carelens.sources.stored import StoredTable
from carelens.streaming.feeds import Pace, process_changes, upsert_stream, read_feed


def _with_encounter_feed(spark: SparkSession, folder: str, pace: Pace) -> Records:
    encounter_stream = read_feed(spark, folder, ENCOUNTERS, pace)
    return ChainMap({ENCOUNTERS.name: encounter_stream}, open_records(spark, folder))


def aggregate_utilization_stream(
    records: Records, as_of: date, point_in_time: bool = False
) -> DataFrame:
    """Aggregate encounter features for every patient seen so far in the ``encounters`` stream."""
    indicators_df = build_encounter_indicators(
        records, Lookback([as_of], point_in_time)
    )
    deduplicated_df = (
        indicators_df.select(
            "patient_id", "encounter_id", F.posexplode(F.array(*VISIT_COUNT_COLUMNS))
        )
        .filter(F.col("col") == 1)
        .dropDuplicates(["patient_id", "encounter_id", "pos"])
        .select(
            "patient_id",
            *(
                indicator(F.col("pos") == i).alias(name)
                for i, name in enumerate(VISIT_COUNT_COLUMNS)
            ),
        )
    )
    metrics_df = indicators_df.select("patient_id", "stay_days", "stays", "days_ago")
    combined_df = deduplicated_df.unionByName(metrics_df, allowMissingColumns=True)
    if point_in_time:
        # Include patients even if the point-in-time filter excludes all their encounters.
        patient_ids = records["encounters"].select("patient_id")
        combined_df = combined_df.unionByName(patient_ids, allowMissingColumns=True)
    return (
        combined_df.fillna(0, subset=VISIT_COUNT_COLUMNS)
        .groupBy("patient_id")
        .agg(*utilization_aggregates())
    )


def aggregate_weekly_demand_stream(records: Records) -> DataFrame:
    """Count distinct visits and patients per homeless facility in 7-day windows sliding daily."""
    id_map = F.create_map(F.lit(True), "encounter_id", F.lit(False), "patient_id")
    return (
        outcome_visits(records)
        .withColumn("window", F.window("admit_date", "7 days", "1 day"))
        .select(
            "facility_name",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.explode(id_map).alias("is_visit", "id"),
        )
        .dropDuplicates()
        .groupBy("facility_name", "window_start", "window_end")
        .agg(
            F.count_if("is_visit").alias("visits"),
            F.count_if(~F.col("is_visit")).alias("patients"),
        )
    )


def add_outcomes(visits: DataFrame, labels: StoredTable, counted: StoredTable) -> None:
    """Update ``labels`` with the batch's homeless-facility visits in each score's outcome horizon.

    ``counted`` tracks the visits already included in the labels. It is written last, so a batch
    replayed between the two writes can use its version to detect that the labels are up to date.
    """
    scores = materialize(labels.matching(Cohort(visits.sparkSession, visits)))
    visit_key = F.to_json(F.array("encounter_id", "patient_id")).alias("visit")
    outcomes = materialize(
        spread_join(visits, scores, "patient_id", "inner", salt=["encounter_id"])
        .filter(is_within_horizon(F.col("admit_date"), to_day("prediction_date")))
        .groupBy("patient_id", visit_key)
        .agg(F.min("admit_date").alias("admit_date"))
    )
    known_visits = counted.matching(KeySet(outcomes.select("visit"))).withColumn(
        "known", F.lit(True)
    )
    outcomes = outcomes.join(known_visits, "visit", "left")
    is_new = F.isnull("known")
    if not labels.has(counted.version()):
        increments = outcomes.groupBy("patient_id").agg(
            F.count_if(is_new).alias("new_visits"),
            F.min("admit_date").alias("earliest"),
        )
        column_updates = {
            LABEL_COLUMN: F.lit(1),
            "outcome_visits": F.col("outcome_visits") + F.col("new_visits"),
            "first_outcome_at": F.least("first_outcome_at", "earliest"),
        }
        labels.upsert(
            scores.join(increments, "patient_id").withColumns(column_updates),
            counted.version(),
        )
    counted.upsert(outcomes.filter(is_new))


def rescore_on_arrival(
    records: Records, features_df: DataFrame, output: str, as_of: date, pace: Pace
) -> DataFrame:
    """Rescore patients as their encounters arrive, using the model saved under ``output``.

    ``features_df`` is the stored matrix for ``as_of``. The stream overrides its encounter features.
    """
    spark = features_df.sparkSession
    model = RiskModel.load(spark, get_model_folder(output))
    feature_stream = aggregate_utilization_stream(records, as_of, point_in_time=True)
    features_df = features_df.drop(*feature_stream.columns[1:])
    static_features = StoredTable(
        spark, f"{output}/live_risk_inputs", features_df.schema, sorted_by="patient_id"
    )
    static_features.replace(features_df.repartitionByRange("patient_id"))
    schema = (
        "patient_id string, encounters_12mo bigint, homeless_facility_visits_12mo bigint, "
        "risk_score double, risk_category string"
    )
    scores_table = StoredTable(
        spark, f"{output}/live_risk_scores", schema, key=["patient_id"]
    )

    def rescore_batch(batch_df):
        model_inputs = static_features.matching(Cohort(spark, batch_df)).join(
            fill_missing_with_zero(batch_df), "patient_id"
        )
        scores_table.upsert(
            model.score(repartition_for_compute(model_inputs, "patient_id"))
        )

    return process_changes(feature_stream, rescore_batch, scores_table, pace)


def stream_utilization_features(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = TRAINING_DATE,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update each patient's encounter features and return the stored table."""
    feature_stream = aggregate_utilization_stream(
        _with_encounter_feed(spark, folder, pace), as_of
    )
    table_path = f"{output or new_scratch_path(spark)}/utilization_features"
    return upsert_stream(feature_stream, table_path, ["patient_id"], pace)


def stream_facility_weekly_visits(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Update each homeless facility's rolling 7-day demand and return the stored table."""
    demand_stream = aggregate_weekly_demand_stream(
        _with_encounter_feed(spark, folder, pace)
    )
    table_path = f"{output or new_scratch_path(spark)}/facility_weekly_visits"
    return upsert_stream(
        demand_stream, table_path, ["facility_name", "window_start"], pace
    )


def stream_score_outcomes(
    spark: SparkSession, folder: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Label scores that have a prediction date as outcomes arrive, and return the stored table."""
    records = _with_encounter_feed(spark, folder, pace)
    scores = records["patient_risk_scores"].filter(F.col("prediction_date").isNotNull())
    initial_labels = scores.select(
        *("patient_id", "risk_score", "prediction_date"),
        F.lit(0).alias(LABEL_COLUMN),
        F.lit(0).cast("long").alias("outcome_visits"),
        F.lit(None).cast("timestamp_ntz").alias("first_outcome_at"),
    )
    table_path = f"{output or new_scratch_path(spark)}/score_outcomes"
    labels_table = StoredTable(
        spark, table_path, initial_labels.schema, ["patient_id"], sorted_by="patient_id"
    )
    counted_visits = StoredTable(
        spark, f"{table_path}_visits", "visit string", ["visit"], sorted_by="visit"
    )
    if not labels_table.exists():
        labels_table.replace(initial_labels.repartitionByRange("patient_id"))
    visit_stream = outcome_visits(records).select(
        "encounter_id", "patient_id", "admit_date"
    )
    process_batch = partial(add_outcomes, labels=labels_table, counted=counted_visits)
    return process_changes(visit_stream, process_batch, labels_table, pace).drop(
        "prediction_date"
    )


def stream_risk_scoring(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    training_date: date = TRAINING_DATE,
    scoring_date: date = SCORING_DATE,
    pace: Pace = Pace(),
) -> DataFrame:
    """Run ``rescore_on_arrival``, first training a model if none exists under ``output``.

    Returns the streaming scores, each joined to the ``batch_score`` it must match.
    """
    output = output or new_scratch_path(spark)
    records = open_records(spark, folder)
    setup_tasks = [
        lambda: load_or_train(records, output, training_date),
        lambda: materialize_matrices(records, scoring_date),
    ]
    model, [features_df] = run_concurrently(spark, call, setup_tasks)
    streaming_records = _with_encounter_feed(spark, folder, pace)
    live_scores = rescore_on_arrival(
        streaming_records, features_df, output, scoring_date, pace
    )
    batch_scores = model.score(features_df).select(
        "patient_id", F.col("risk_score").alias("batch_score")
    )
    return live_scores.join(batch_scores, "patient_id")
