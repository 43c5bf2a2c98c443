"""Risk assessment job that joins each patient's risk score with their cited note summary."""

from datetime import date, datetime
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.defaults import MODEL_VERSION, SCORING_DATE, TRAINING_DATE
from carelens.functions.dates import noon
from carelens.jobs.risk import model_job_label, risk_model_job
from carelens.jobs.summaries import SummaryRun
from carelens.notes.encoders import DEFAULT_ENCODER, Encoder
from carelens.notes.index import NoteIndex
from carelens.notes.patient_summaries import NO_NOTES_MESSAGE
from carelens.notes.summarizers import Summarizer, key_sentences
from carelens.session import new_scratch_path, run_concurrently
from carelens.sources.records import open_records
from carelens.sources.schemas import SCORES
from carelens.sources.stored import StoredTable, get_stored_table

ASSESSMENT_SCHEMA = (
    "patient_id string, risk_score double, risk_category string, summary_text string, "
    "source_note_ids array<string>"
)


class SummariesFailedError(RuntimeError):
    """Raised when assessments can't be published because some summaries failed."""


def risk_assessment_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    training_date: date = TRAINING_DATE,
    scoring_date: date = SCORING_DATE,
    run_time: datetime | None = None,
    model_version: str = MODEL_VERSION,
    summarizer: Summarizer = key_sentences,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Write scores, model, note index, summaries and one assessment per registered patient.

    Scoring and summarization share no tables, so they run concurrently. A rerun with the same
    arguments skips completed stages and requests only the missing summaries. ``run_time`` defaults
    to noon on the scoring date.
    """
    output, run_time = output or new_scratch_path(spark), run_time or noon(scoring_date)
    records = open_records(spark, folder)
    score_table = get_stored_table(spark, output, SCORES)
    summary_run = SummaryRun(spark, output, run_time, model_version)
    assessment_table = StoredTable(
        spark, f"{output}/risk_assessments", ASSESSMENT_SCHEMA
    )
    score_label = model_job_label(model_version, training_date, scoring_date)
    run_label = f"{score_label}-{run_time.isoformat()}"
    if assessment_table.has(run_label):
        return assessment_table.read()

    def score_patients():
        if not score_table.has(score_label):
            risk_model_job(
                spark, folder, output, training_date, scoring_date, model_version
            )

    def summarize_notes():
        index = NoteIndex(spark, output, encoder)
        notes_df = records["clinical_notes"]
        if not index.table.has(run_label):
            index.add(notes_df, run_label)
        if num_failures := summary_run.summarize(index, notes_df, summarizer):
            raise SummariesFailedError(
                f"{num_failures} summaries failed; run again to retry them"
            )

    run_concurrently(spark, call, [score_patients, summarize_notes])
    summaries_df = summary_run.saved().drop("model_version")
    joined_df = score_table.read_after(score_label).join(
        summaries_df, "patient_id", "left"
    )
    joined_df = joined_df.withColumn(
        "source_note_ids", F.coalesce("source_note_ids", F.array())
    )
    assessment_table.replace(
        joined_df.fillna(NO_NOTES_MESSAGE, subset=["summary_text"]), run_label
    )
    return assessment_table.read()
