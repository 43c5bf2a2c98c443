"""Model retraining that promotes the candidate only if it performs better on out-of-time data."""

from collections import ChainMap
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.dates import noon
from carelens.jobs.risk import get_model_folder
from carelens.jobs.scores import (
    open_score_table,
    publish_scores,
    read_scores_before,
    scoring_label,
)
from carelens.model.forest import RiskModel
from carelens.model.inputs import materialize_matrices
from carelens.operators.metrics import compute_discrimination_metrics
from carelens.plans.labels import HORIZON_DAYS, LABEL_COLUMN
from carelens.session import create_literal_df, materialize
from carelens.sources.records import open_records
from carelens.sources.schemas import SCORES
from carelens.sources.stored import StoredTable

ROLES = ("incumbent", "candidate")


def get_version_folder(output: str, model_version: str) -> str:
    """Return the archive folder for a model version that took part in a comparison."""
    return f"{output}/risk_model_versions/{model_version}"


def open_promotion_log(spark: SparkSession, output: str) -> StoredTable:
    """Open the log with one row per comparison: both versions, their AUCs and the one selected."""
    schema = (
        "comparison_date date, incumbent_version string, incumbent_auc double, "
        "candidate_version string, candidate_auc double, serving_version string"
    )
    return StoredTable(spark, f"{output}/model_promotions", schema)


def model_promotion_job(
    spark: SparkSession,
    folder: str,
    output: str,
    model_version: str,
    training_date: date,
    comparison_date: date,
    scoring_date: date,
) -> DataFrame:
    """Train a candidate, promote it if its AUC exceeds the serving model's, and publish scores.

    Returns each patient's holdout outcome, both models' scores for it and the published score. The
    decision is logged before anything is replaced, and a rerun applies the logged decision.
    """
    promotion_log = open_promotion_log(spark, output)
    score_table = open_score_table(spark, folder, output)
    decision = (
        promotion_log.read().filter(F.col("candidate_version") == model_version).first()
    )
    incumbent_folder = (
        get_version_folder(output, decision.incumbent_version)
        if decision
        else get_model_folder(output)
    )
    incumbent = RiskModel.load(spark, incumbent_folder)
    if model_version == incumbent.version:
        raise ValueError(
            f"{model_version} is already serving; give the candidate a new version"
        )
    labels_end = max(training_date, incumbent.training_date or date.min) + timedelta(
        HORIZON_DAYS
    )
    if comparison_date <= labels_end:
        raise ValueError(
            f"the models learn from outcomes up to {labels_end}; compare after that"
        )

    prior_scores = {SCORES.name: read_scores_before(score_table, scoring_date)}
    records = ChainMap(prior_scores, open_records(spark, folder))
    training_df, holdout_df, scoring_df = materialize_matrices(
        records, training_date, comparison_date, scoring_date
    )
    if decision:
        candidate = RiskModel.load(spark, get_version_folder(output, model_version))
        if (candidate.training_date, decision.comparison_date) != (
            training_date,
            comparison_date,
        ):
            raise ValueError(f"{model_version} was already compared, with other dates")
    else:
        candidate = RiskModel(incumbent.settings, model_version, training_date).fit(
            training_df
        )
    comparison_df = materialize(
        _score_with_both_models(holdout_df, incumbent, candidate)
    )
    if not decision:
        for model in (incumbent, candidate):
            model.save(spark, get_version_folder(output, model.version))
        incumbent_auc, candidate_auc = _compute_aucs(comparison_df)
        best_model = (
            candidate
            if incumbent_auc is not None and candidate_auc > incumbent_auc
            else incumbent
        )
        entry = (
            comparison_date,
            incumbent.version,
            incumbent_auc,
            model_version,
            candidate_auc,
            best_model.version,
        )
        promotion_log.append(create_literal_df(spark, [entry], promotion_log.schema))
    else:
        best_model = (
            candidate if decision.serving_version == model_version else incumbent
        )

    label = scoring_label("promotion", model_version, scoring_date)
    if not score_table.has(label):
        if best_model is candidate:
            best_model.save(spark, get_model_folder(output))
        scores_df = best_model.score(scoring_df).withColumn(
            "top_factors", best_model.top_factors()["feature"]
        )
        publish_scores(
            score_table, scores_df, best_model.version, noon(scoring_date), label
        )
    published_columns = [
        "patient_id",
        "model_version",
        "risk_score",
        "risk_category",
        "prediction_date",
    ]
    return comparison_df.join(
        score_table.read_after(label).select(published_columns), "patient_id"
    )


def _score_with_both_models(df: DataFrame, *models: RiskModel) -> DataFrame:
    for role, model in zip(ROLES, models):
        df = model.score(df).withColumnRenamed("risk_score", f"{role}_score")
    return df.select("patient_id", LABEL_COLUMN, *(f"{role}_score" for role in ROLES))


def _compute_aucs(comparison_df: DataFrame) -> list[float | None]:
    """Return the exact AUC for each role, or None for each if the outcomes have only one class."""
    score_columns = [f"{role}_score" for role in ROLES]
    scores_df = comparison_df.unpivot(
        F.col(LABEL_COLUMN).alias("outcome"), score_columns, "role", "risk_score"
    )
    auc_by_column = dict(
        compute_discrimination_metrics(scores_df, ["role"])
        .select("role", "auc_score")
        .collect()
    )
    return [auc_by_column.get(column) for column in score_columns]
