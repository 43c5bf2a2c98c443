"""Jobs that summarize each patient's notes into the append-only summary table."""

import logging
import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.defaults import MODEL_VERSION, resolve_run_time
from carelens.functions.bands import is_high_risk
from carelens.functions.dates import timestamp_literal
from carelens.notes.encoders import DEFAULT_ENCODER, Encoder
from carelens.notes.index import NoteIndex
from carelens.notes.patient_summaries import generate_summaries, build_summary_requests
from carelens.notes.summarizers import Summarizer, key_sentences
from carelens.operators.joins import Cohort
from carelens.operators.ranking import first_versions
from carelens.session import materialize, new_scratch_path, get_int_setting
from carelens.sources.files import temporary_folder
from carelens.sources.records import read_table
from carelens.sources.schemas import NOTES, SCORES, SUMMARIES
from carelens.sources.stored import StoredTable, get_stored_table

# Summaries are saved after each slice of this many patients, or 1% of patients if that is larger.
SLICE_PATIENTS_SETTING = "spark.carelens.summarySlicePatients"
SLICE_PATIENTS = 50_000

log = logging.getLogger(__name__)


def with_is_latest(summaries_df: DataFrame) -> DataFrame:
    """Flag each patient's latest summary. A patient has one row per run, so the window is small."""
    recency_window = Window.partitionBy("patient_id").orderBy(
        F.desc("generated_at"), F.desc("model_version")
    )
    return summaries_df.withColumn(
        "is_latest", F.row_number().over(recency_window) == 1
    )


@dataclass(frozen=True)
class SummaryRun:
    """A batch of summaries, identified by its run time and model version.

    Rerunning a batch processes only patients with no saved summary in it, so failures are retried
    and saved summaries are never requested or appended twice.
    """

    spark: SparkSession
    output: str
    run_time: datetime
    model_version: str = MODEL_VERSION

    @property
    def summaries(self) -> StoredTable:
        """The table of summaries from all runs."""
        return get_stored_table(self.spark, self.output, SUMMARIES)

    @property
    def failures(self) -> StoredTable:
        """The table of failed requests from all runs, with their error messages."""
        schema = "patient_id string, error string, generated_at timestamp_ntz, model_version string"
        return StoredTable(self.spark, f"{self.output}/summary_failures", schema)

    def saved(self) -> DataFrame:
        """Return the summaries saved by this run."""
        return self.summaries.read().filter(
            (F.col("generated_at") == timestamp_literal(self.run_time))
            & (F.col("model_version") == self.model_version)
        )

    def summarize(
        self,
        index: NoteIndex,
        patients: Cohort | DataFrame,
        summarizer: Summarizer = key_sentences,
        only_changed: bool = False,
    ) -> int:
        """Append a summary for each patient without one in this run, and return the failure count.

        A ``Cohort`` restricts the search to its members' notes; a DataFrame of ``patient_id`` suits
        runs over nearly all patients. ``only_changed`` also skips patients whose latest summary has
        the same citations in the same order.
        """
        notes = index.read()
        if isinstance(patients, Cohort):
            notes = patients.restrict(notes)
            patients = patients.ids
        patient_ids_df = patients.select("patient_id").distinct()
        pending_df = materialize(
            patient_ids_df.join(self.saved(), "patient_id", "left_anti")
        )
        requests_df = build_summary_requests(notes, pending_df, index.encoder)
        if only_changed:
            latest_df = with_is_latest(self.summaries.read()).filter("is_latest")
            latest_df = latest_df.select(
                "patient_id", F.col("source_note_ids").alias("cited_before")
            )
            is_unchanged = F.equal_null("source_note_ids", "cited_before")
            requests_df = requests_df.join(latest_df, "patient_id", "left").filter(
                ~is_unchanged
            )

        patients_per_slice = get_int_setting(
            requests_df, SLICE_PATIENTS_SETTING, SLICE_PATIENTS
        )
        n_pending = pending_df.count()
        n_slices = min(math.ceil(n_pending / patients_per_slice), 100)
        if n_slices <= 1:
            return self._ask_and_save(requests_df, summarizer, n_pending)
        # Partition the files by slice so that the requests are read only once across all slices.
        requests_df = requests_df.withColumn(
            "slice", F.pmod(F.xxhash64("patient_id"), n_slices)
        )
        with temporary_folder(self.spark) as folder:
            requests_df.hint("rebalance", "slice").write.partitionBy("slice").parquet(
                f"{folder}/due"
            )
            requests_df = self.spark.read.schema(requests_df.schema).parquet(
                f"{folder}/due"
            )
            slices = (
                requests_df.filter(F.col("slice") == slice_id)
                for slice_id in range(n_slices)
            )
            return sum(
                self._ask_and_save(slice_df, summarizer, n_pending // n_slices)
                for slice_df in slices
            )

    def _ask_and_save(
        self, requests_df: DataFrame, summarizer: Summarizer, size: int
    ) -> int:
        # Materialize before splitting successes from failures, so each request is sent only once.
        results_df = materialize(
            generate_summaries(requests_df, summarizer, size)
        ).withColumns(self._stamps())
        failed_df = results_df.filter(F.col("error").isNotNull())
        if n_failures := failed_df.count():
            self.failures.append(failed_df)
        self.summaries.append(results_df.filter(F.col("error").isNull()))
        return n_failures

    def _stamps(self) -> dict[str, Column]:
        run_prefix = F.lit(f"{self.run_time.isoformat()}|{self.model_version}|")
        return {
            "summary_id": F.sha2(F.concat(run_prefix, "patient_id"), 256),
            "generated_at": timestamp_literal(self.run_time),
            "model_version": F.lit(self.model_version),
        }


def summarize_notes(
    notes: DataFrame,
    run: SummaryRun,
    cohort: DataFrame | Iterable[str] | None = None,
    summarizer: Summarizer = key_sentences,
    encoder: Encoder = DEFAULT_ENCODER,
    only_changed: bool = False,
) -> int:
    """Index new notes, then summarize a cohort or, by default, every patient in the notes.

    Returns the number of failed requests; rerunning the same ``run`` retries only those.
    """
    index = NoteIndex(run.spark, run.output, encoder)
    index.add(notes)
    patients = notes if cohort is None else Cohort(run.spark, cohort)
    return run.summarize(index, patients, summarizer, only_changed)


def note_summary_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime | None = None,
    cohort: DataFrame | Iterable[str] | None = None,
    model_version: str = MODEL_VERSION,
    only_changed: bool = False,
    summarizer: Summarizer = key_sentences,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Index a folder's notes, append summaries with citations and return the full summary table.

    Each run against an ``output`` creates a new batch timestamped with the current time. To resume
    a batch that was interrupted or had failures, pass its ``run_time``.
    """
    run_time = resolve_run_time(spark, run_time, output)
    log.info("summarizing with the run time %s", run_time.isoformat())
    run = SummaryRun(spark, output or new_scratch_path(spark), run_time, model_version)
    notes = read_table(spark, folder, NOTES.name)
    if n_failures := summarize_notes(
        notes, run, cohort, summarizer, encoder, only_changed
    ):
        log.warning(
            "%d summaries failed; see %s and run again", n_failures, run.failures.folder
        )
    return run.summaries.read()


def cohort_summaries(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime | None = None,
    cohort: DataFrame | Iterable[str] | None = None,
) -> DataFrame:
    """Summarize a cohort (high-risk patients by default) and join in its stored scores.

    Only the cohort members' notes are added to the index.
    """
    scores_df = read_table(spark, folder, SCORES.name).select(
        "patient_id", "risk_score"
    )
    if cohort is None:
        cohort = scores_df.filter(is_high_risk(F.col("risk_score")))
    members = Cohort(spark, cohort)
    run = SummaryRun(
        spark,
        output or new_scratch_path(spark),
        resolve_run_time(spark, run_time, output),
    )
    index = NoteIndex(spark, run.output)
    # Deduplicate note versions before the cohort filter, as an addendum may name another patient.
    index.add(
        members.restrict(
            first_versions(read_table(spark, folder, NOTES.name), "note_id")
        )
    )
    run.summarize(index, members)
    return (
        members.restrict(run.saved())
        .join(scores_df, "patient_id", "left")
        .select(
            "patient_id",
            "risk_score",
            F.col("summary_text").alias("summary"),
            "source_note_ids",
            (F.size("source_note_ids") > 0).alias("has_notes"),
        )
    )
