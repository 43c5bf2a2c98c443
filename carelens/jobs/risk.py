"""Jobs for training the risk model, scoring patients and publishing the scores."""

import logging
from collections import ChainMap
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from itertools import dropwhile
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.defaults import (
    MODEL_VERSION,
    OBSERVED_THROUGH,
    SCORING_DATE,
    TRAINING_DATE,
    get_current_time,
)
from carelens.functions.dates import month_ends, noon
from carelens.jobs.scores import (
    upsert_scores,
    open_score_table,
    publish_scores,
    read_scores_before,
    scoring_label,
)
from carelens.model.forest import TOP_FEATURES, RiskModel
from carelens.model.inputs import (
    build_matrix_rows,
    materialize_matrices,
    fill_missing_with_zero,
)
from carelens.model.validation import compute_training_metrics
from carelens.operators.joins import Cohort
from carelens.plans.features import build_features, with_historical_score
from carelens.plans.lookback import Lookback
from carelens.session import (
    materialize,
    repartition_for_compute,
    new_scratch_path,
    run_concurrently,
)
from carelens.sources.records import Records, filter_to_cohort, open_records
from carelens.sources.schemas import SCORES
from carelens.sources.stored import DatePartitionedTable

RESCORING_DATES = month_ends(SCORING_DATE, OBSERVED_THROUGH)

log = logging.getLogger(__name__)


def get_model_folder(output: str) -> str:
    """Return the path of the saved risk model under an output folder."""
    return f"{output}/risk_model"


def model_job_label(model_version: str, training_date: date, scoring_date: date) -> str:
    """Return the label for the scores published by ``risk_model_job``."""
    return scoring_label(f"trained-{training_date}", model_version, scoring_date)


def load_or_train(
    records: Records,
    output: str,
    training_date: date,
    model_version: str = MODEL_VERSION,
) -> RiskModel:
    """Load the model under ``output`` if its training date matches, or train and save a new one."""
    spark = records["patients"].sparkSession
    if RiskModel.is_saved(spark, get_model_folder(output)):
        saved_model = RiskModel.load(spark, get_model_folder(output))
        if saved_model.training_date == training_date:
            return saved_model
    model = RiskModel(version=model_version, training_date=training_date)
    model.fit(*materialize_matrices(records, training_date)).save(
        spark, get_model_folder(output)
    )
    return model


def score_patients(
    model: RiskModel,
    records: Records,
    as_of: date,
    cohort: DataFrame | Iterable[str] | None = None,
) -> DataFrame:
    """Return risk scores and categories for a cohort. Only ``None`` selects all patients."""
    if cohort is not None:
        records = filter_to_cohort(
            records, Cohort(records["patients"].sparkSession, cohort)
        )
    scored_df = model.score(
        repartition_for_compute(build_matrix_rows(records, [as_of]), "patient_id")
    )
    return scored_df.select("patient_id", "risk_score", "risk_category")


def risk_model_training(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = TRAINING_DATE,
) -> DataFrame:
    """Fit the risk model, save it under ``output`` and return its training metrics."""
    [training_df] = materialize_matrices(open_records(spark, folder), as_of)
    model = RiskModel(training_date=as_of).fit(training_df)
    model.save(spark, get_model_folder(output or new_scratch_path(spark)))
    return compute_training_metrics(model, training_df)


def risk_model_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    training_date: date = TRAINING_DATE,
    scoring_date: date = SCORING_DATE,
    model_version: str = MODEL_VERSION,
) -> DataFrame:
    """Train, evaluate and save the model, then publish and return new scores for all patients.

    Prior scores are a model input. Publishing is the last step, so an interrupted run leaves them
    intact, and a rerun starts from the same prior scores.
    """
    output = output or new_scratch_path(spark)
    score_table = open_score_table(spark, folder, output)
    overrides = {SCORES.name: read_scores_before(score_table, scoring_date)}
    records = ChainMap(overrides, open_records(spark, folder))
    training_df, scoring_df = materialize_matrices(records, training_date, scoring_date)

    model = RiskModel(version=model_version, training_date=training_date).fit(
        training_df
    )

    def log_training_report():
        log.info(
            "training metrics: %s",
            compute_training_metrics(model, training_df).first().asDict(),
        )
        log.info(
            "most important inputs: %s",
            list(model.importances().items())[:TOP_FEATURES],
        )

    run_concurrently(
        spark,
        call,
        [log_training_report, lambda: model.save(spark, get_model_folder(output))],
    )
    scores_df = model.score(scoring_df).withColumn(
        "top_factors", model.top_factors()["feature"]
    )
    label = model_job_label(model_version, training_date, scoring_date)
    publish_scores(score_table, scores_df, model_version, noon(scoring_date), label)
    return score_table.read().select(
        "patient_id", "risk_score", "risk_category", "model_version", "prediction_date"
    )


def saved_model_cohort_scoring(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cohort: DataFrame | Iterable[str] | None = None,
    training_date: date = TRAINING_DATE,
    scoring_date: date = SCORING_DATE,
) -> DataFrame:
    """Train, save and reload a model, then score a cohort with it as a release check.

    Each score is joined to the original model's score from a run over all patients. The cohort
    defaults to patients with an active social flag.
    """
    records = open_records(spark, folder)
    model_folder = get_model_folder(output or new_scratch_path(spark))
    training_df, scoring_df = materialize_matrices(records, training_date, scoring_date)
    original_model = RiskModel(training_date=training_date).fit(training_df)
    original_model.save(spark, model_folder)

    if cohort is None:
        cohort = records["social_flags"].filter("is_active")
    original_scores_df = original_model.score(scoring_df).select(
        "patient_id", F.col("risk_score").alias("score_before_saving")
    )
    reloaded_scores_df = score_patients(
        RiskModel.load(spark, model_folder), records, scoring_date, cohort
    )
    return reloaded_scores_df.join(original_scores_df, "patient_id")


def cohort_rescoring(
    spark: SparkSession,
    folder: str,
    output: str,
    cohort: DataFrame | Iterable[str],
    run_time: datetime | None = None,
    model_version: str | None = None,
) -> DataFrame:
    """Score a cohort with the model saved under ``output`` and upsert into the score table.

    The model is not retrained. ``run_time`` defaults to now and ``model_version`` to the saved
    model's version. Returns the full table, with registered cohort members flagged as ``rescored``.
    """
    run_time = run_time or get_current_time(spark)
    model = RiskModel.load(spark, get_model_folder(output))
    scoring_date = run_time.date()
    model_version = model_version or model.version
    score_table = open_score_table(spark, folder, output)
    records = ChainMap(
        {SCORES.name: read_scores_before(score_table, scoring_date)},
        open_records(spark, folder),
    )
    batch_df = materialize(score_patients(model, records, scoring_date, cohort))
    if not batch_df.isEmpty():
        label = scoring_label("cohort", model_version, scoring_date)
        upsert_scores(score_table, batch_df, model_version, run_time, label)
    return (
        Cohort(spark, batch_df)
        .mark(score_table.read(), "rescored")
        .fillna(False, "rescored")
    )


def monthly_rescoring(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    training_date: date = TRAINING_DATE,
    dates: Sequence[date] = RESCORING_DATES,
    model_version: str = MODEL_VERSION,
) -> DataFrame:
    """Score all patients for each date in order with one model, and return the score history.

    Each run reads its prior scores from the score table and then overwrites it. A date is complete
    once this job has written it to both the history and the score table, and a restart resumes
    from the first incomplete date.
    """
    output = output or new_scratch_path(spark)
    records = open_records(spark, folder)
    score_table = open_score_table(spark, folder, output)
    history_table = DatePartitionedTable(spark, f"{output}/score_history")
    labels = {
        day: scoring_label(f"monthly-{training_date}", model_version, day)
        for day in sorted(dates)
    }
    history_dates = history_table.dates()
    pending_dates = list(
        dropwhile(
            lambda day: day in history_dates and score_table.has(labels[day]), labels
        )
    )
    if not pending_dates:
        return history_table.read()

    lookback = Lookback(pending_dates, point_in_time=True)
    setup_tasks = [
        lambda: load_or_train(records, output, training_date, model_version),
        lambda: materialize(build_features(records, lookback)),
    ]
    model, features_df = run_concurrently(spark, call, setup_tasks)
    for day in pending_dates:
        prior_scores_df = read_scores_before(score_table, day)
        scoring_df = with_historical_score(
            features_df.filter(F.col("as_of") == day), prior_scores_df, lookback
        )
        has_prior_run = F.lit(any(run_date < day for run_date in history_table.dates()))
        history_table.replace_dates(
            model.score(fill_missing_with_zero(scoring_df)).select(
                "patient_id",
                "as_of",
                "historical_risk_score",
                "risk_score",
                "risk_category",
                F.when(has_prior_run, F.col("historical_risk_category")).alias(
                    "previous_category"
                ),
            )
        )
        publish_scores(
            score_table,
            history_table.read([day]),
            model_version,
            noon(day),
            labels[day],
        )
    return history_table.read()
