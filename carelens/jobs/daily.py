"""Daily job that scores patients with the saved model and generates a new batch of summaries."""

from datetime import datetime
from operator import call

from pyspark.sql import DataFrame, SparkSession

from carelens.defaults import get_current_time
from carelens.jobs.risk import get_model_folder
from carelens.jobs.scores import open_score_table, publish_scores, scoring_label
from carelens.jobs.summaries import SummaryRun, note_summary_job
from carelens.model.forest import RiskModel
from carelens.model.inputs import fill_missing_with_zero
from carelens.notes.encoders import DEFAULT_ENCODER, Encoder
from carelens.notes.summarizers import Summarizer, key_sentences
from carelens.plans.features import build_features, with_historical_score
from carelens.plans.lookback import Lookback
from carelens.session import materialize, run_concurrently
from carelens.sources.records import open_records


def daily_run_job(
    spark: SparkSession,
    folder: str,
    output: str,
    run_time: datetime | None = None,
    summarizer: Summarizer = key_sentences,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Score all patients as of today with the model saved under ``output``, and append summaries.

    Features, scores and summaries share one ``run_time``, which defaults to the current time.
    No model is trained. Returns the results this run stored for each patient.
    """
    run_time = run_time or get_current_time(spark)
    model = RiskModel.load(spark, get_model_folder(output))
    score_table = open_score_table(spark, folder, output)
    lookback = Lookback([run_time.date()], True)

    def score_patients():
        df = build_features(open_records(spark, folder), lookback)
        df = materialize(with_historical_score(df, score_table.read(), lookback))
        factors = model.top_factors()["feature"]
        scores_df = model.score(fill_missing_with_zero(df)).withColumn(
            "top_factors", factors
        )
        label = scoring_label("daily", model.version, run_time.date())
        publish_scores(score_table, scores_df, model.version, run_time, label)
        return df.select("patient_id", "as_of", "age", "days_since_last_encounter")

    def summarize_notes():
        options = {
            "model_version": model.version,
            "summarizer": summarizer,
            "encoder": encoder,
        }
        note_summary_job(spark, folder, output, run_time, **options)
        saved_df = SummaryRun(spark, output, run_time, model.version).saved()
        return saved_df.select("patient_id", "source_note_ids", "generated_at")

    features_df, summaries_df = run_concurrently(
        spark, call, [score_patients, summarize_notes]
    )
    scores_df = score_table.read().select(
        "patient_id", "risk_score", "risk_category", "prediction_date"
    )
    return features_df.join(scores_df, "patient_id").join(
        summaries_df, "patient_id", "left"
    )
