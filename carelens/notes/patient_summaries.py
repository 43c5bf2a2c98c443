"""Generate patient summaries with citations as DataFrames. ``jobs.summaries`` persists them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.notes.citations import cited_notes
from carelens.notes.encoders import DEFAULT_ENCODER, Encoder
from carelens.notes.index import NoteIndex
from carelens.notes.summarizers import Summarizer, key_sentences
from carelens.session import create_literal_df, repartition_for_compute

# Fallback summary for a patient with no indexed notes.
NO_NOTES_MESSAGE = "No clinical notes available for this patient."
# Minimum requests per task, to avoid small tasks and files, unless that would leave cores idle.
REQUESTS_PER_TASK = 10_000


def build_summary_requests(
    index_df: DataFrame, patients: DataFrame, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Left-join the already distinct ``patients`` to their cited ``notes`` (null if none)."""
    # Spark underestimates the size of rows with arrays and would otherwise broadcast the note text.
    requests_df = patients.join(
        cited_notes(index_df, encoder).hint("merge"), "patient_id", "left"
    )
    return requests_df.withColumn(
        "source_note_ids", F.coalesce("source_note_ids", F.array())
    )


def generate_summaries(
    requests_df: DataFrame,
    summarizer: Summarizer = key_sentences,
    size: int | None = None,
) -> DataFrame:
    """Return a ``summary_text`` or ``error`` per request. Every Spark action calls the model again.

    ``size`` is the approximate request count, used to avoid over-partitioning small inputs.
    """
    response = summarizer(F.col("notes"))
    num_partitions = None if size is None else size // REQUESTS_PER_TASK
    responses_df = repartition_for_compute(
        requests_df, "patient_id", num_partitions
    ).withColumn("answer", response)
    summary_text = F.when(F.col("notes").isNull(), NO_NOTES_MESSAGE).otherwise(
        F.col("answer.summary_text")
    )
    return responses_df.select(
        "patient_id",
        summary_text.alias("summary_text"),
        "source_note_ids",
        "answer.error",
    )


def patient_summary(
    spark: SparkSession,
    folder: str,
    patient_id: str,
    summarizer: Summarizer = key_sentences,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Summarize one patient from the index persisted in ``folder``, without saving the result."""
    notes_df = (
        NoteIndex(spark, folder, encoder)
        .read()
        .filter(F.col("patient_id") == patient_id)
    )
    patient_df = create_literal_df(spark, [(patient_id,)], "patient_id string")
    return generate_summaries(
        build_summary_requests(notes_df, patient_df, encoder), summarizer
    )
