"""Tests for summary runs: citations, model requests and recovery. All notes are synthetic."""

import time
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from carelens.jobs.summaries import (
    SummaryRun,
    cohort_summaries,
    note_summary_job,
    summarize_notes,
    with_is_latest,
)
from carelens.notes.index import NoteIndex
from carelens.notes.patient_summaries import NO_NOTES_MESSAGE, patient_summary
from carelens.notes.summarizers import (
    NO_TEXT_MESSAGE,
    key_sentences,
    make_model_summarizer,
)
from carelens.session import create_literal_df
from carelens.sources import files
from carelens.sources.schemas import NOTES
from tests import brute_force
from tests.comparison import ask, assert_same_rows

MONDAY = datetime(2025, 1, 6, 12)
TUESDAY = datetime(2025, 1, 7, 12)


@pytest.fixture
def notes(spark):
    """Return a factory that builds notes from IDs such as ``ann-1`` (for patient ``ann``)."""

    def build_notes_df(*note_ids):
        rows = [
            (note_id, note_id.split("-")[0], *[None] * 4, f"<{note_id}>", None)
            for note_id in note_ids
        ]
        return create_literal_df(spark, rows, NOTES.ddl)

    return build_notes_df


class RecordingModel:
    """Fake LLM that records each request's patient ID and raises for patients in ``failing``."""

    def __init__(self, folder, failing=()):
        self.log = log_dir = folder / uuid.uuid4().hex
        log_dir.mkdir()

        def complete(prompt):
            patient_id = prompt.split("<")[1].split("-")[0]
            (log_dir / f"{patient_id}.{uuid.uuid4().hex}").touch()
            if patient_id in failing:
                raise TimeoutError("no answer")
            return f"about {patient_id}"

        self.summarizer = make_model_summarizer(
            lambda: complete, attempts=2, pause_seconds=0
        )

    def asked(self):
        return sorted(path.stem for path in self.log.iterdir())


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_summaries_quote_only_cited_notes(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    rows = note_summary_job(spark, input_dir, run_time=MONDAY).collect()
    citations = brute_force.expected_citations(input_dir)
    indexed_notes = brute_force.get_indexed_notes(input_dir)
    patients = ask(input_dir, "SELECT DISTINCT patient_id FROM clinical_notes")
    assert sorted((row.patient_id,) for row in rows) == sorted(patients)
    assert len({row.summary_id for row in rows} - {None}) == len(rows)
    for row in rows:
        assert (row.generated_at, row.model_version) == (MONDAY, "v1.0")
        assert row.source_note_ids == citations.get(row.patient_id, [])
        assert (row.summary_text == NO_NOTES_MESSAGE) == (not row.source_note_ids)
        if row.summary_text not in (NO_NOTES_MESSAGE, NO_TEXT_MESSAGE):
            texts = [indexed_notes[note_id][1] or "" for note_id in row.source_note_ids]
            for quote in row.summary_text.split("\n"):
                assert quote and any(quote in text for text in texts)


def test_default_summarizer_finds_key_sentence_anywhere_in_note(spark):
    long_note = "Pulse is normal. " * 5_000 + "Evicted and now in a shelter.\nHas food."
    cases = {
        (
            long_note,
            None,
            "First. Second.",
            "First.",
        ): "Evicted and now in a shelter.\nFirst.",
        (None, "", " ?! "): NO_TEXT_MESSAGE,
    }
    rows = [([{"note_text": text} for text in texts],) for texts in cases]
    notes_df = create_literal_df(spark, rows, "notes array<struct<note_text string>>")
    summaries_df = notes_df.select(key_sentences(F.col("notes"))["summary_text"])
    assert_same_rows(summaries_df, zip(cases.values()))


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_high_risk_cohort_citations_match_full_run(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    citations = brute_force.expected_citations(input_dir)
    high_risk_filter = "risk_score > 0.7::DOUBLE AND risk_score <= 1"
    scores_sql = "SELECT patient_id, risk_score FROM patient_risk_scores"
    cohort = ask(input_dir, f"{scores_sql} WHERE {high_risk_filter}")
    actual_df = cohort_summaries(spark, input_dir).withColumn(
        "summary", F.col("summary") != NO_NOTES_MESSAGE
    )
    assert_same_rows(
        actual_df,
        [
            (p, s, p in citations, citations.get(p, []), p in citations)
            for p, s in cohort
        ],
    )


def test_model_is_called_only_for_cohort_members_with_notes(
    spark, notes, tmp_path, output
):
    run = SummaryRun(spark, output, MONDAY)
    model = RecordingModel(tmp_path)
    summarize_notes(notes("ann-1", "bo-1"), run, [], model.summarizer)
    assert run.saved().isEmpty()
    summarize_notes(notes("ann-1", "bo-1"), run, ["ann", "ann", ""], model.summarizer)
    saved_df = run.saved().select("patient_id", "summary_text", "source_note_ids")
    assert_same_rows(
        saved_df, [("ann", "about ann", ["ann-1"]), ("", NO_NOTES_MESSAGE, [])]
    )
    assert model.asked() == ["ann"]


def test_patient_summary_reads_from_stored_index(spark, notes, output):
    NoteIndex(spark, output).add(notes("ann-1", "bo-1"))
    assert_same_rows(
        patient_summary(spark, output, "bo"), [("bo", "<bo-1>", ["bo-1"], None)]
    )
    assert_same_rows(
        patient_summary(spark, output, ""), [("", NO_NOTES_MESSAGE, [], None)]
    )
    assert not SummaryRun(spark, output, MONDAY).summaries.exists()


def test_restart_retries_only_failed_patients(spark, notes, tmp_path, output):
    run = SummaryRun(spark, output, MONDAY)
    notes_df = notes("ann-1", "bo-1", "cy-1")
    flaky_model = RecordingModel(tmp_path, failing=["bo"])
    healthy_model = RecordingModel(tmp_path)
    assert summarize_notes(notes_df, run, summarizer=flaky_model.summarizer) == 1
    assert flaky_model.asked() == ["ann", "bo", "bo", "cy"]
    assert_same_rows(run.saved().select("patient_id"), zip(["ann", "cy"]))

    for _ in range(2):
        assert summarize_notes(notes_df, run, summarizer=healthy_model.summarizer) == 0
    assert healthy_model.asked() == ["bo"]
    assert_same_rows(run.saved().select("patient_id"), zip(["ann", "bo", "cy"]))
    assert_same_rows(
        run.failures.read(), [("bo", "TimeoutError: no answer", MONDAY, "v1.0")]
    )


def test_blank_response_counts_as_failure(spark, notes, output):
    summarizer = make_model_summarizer(lambda: lambda prompt: " ", attempts=1)
    assert (
        summarize_notes(
            notes("ann-1"), SummaryRun(spark, output, MONDAY), None, summarizer
        )
        == 1
    )


def test_invalid_unicode_and_timeouts_fail_only_affected_patients(spark, notes, output):
    # The unpaired surrogate (a truncated emoji) is synthetic test data.
    def complete(prompt):
        if "<hung-" in prompt:
            time.sleep(60)
        if "<raising-" in prompt:
            raise ValueError("cut at \ud83d")
        return "cut at \ud83d" if "<cut-" in prompt else "fine"

    run = SummaryRun(spark, output, MONDAY)
    summarizer = make_model_summarizer(lambda: complete, attempts=1, timeout_seconds=2)
    assert (
        summarize_notes(
            notes("ann-1", "cut-1", "hung-1", "raising-1"), run, None, summarizer
        )
        == 3
    )
    assert_same_rows(run.saved().select("patient_id"), [("ann",)])
    timeout_failure = run.failures.read().filter("patient_id = 'hung'").first()
    assert timeout_failure.error == "no answer within 2 seconds"


def test_restart_skips_patients_in_saved_slices(
    spark, notes, tmp_path, output, setting, monkeypatch
):
    def fail_after_first_slice(run, *args):
        if run.summaries.exists():
            raise InterruptedError
        return original_method(run, *args)

    setting("spark.carelens.summarySlicePatients", "10")
    patients = sorted(f"p{n}" for n in range(30))
    original_method = SummaryRun._ask_and_save
    run = SummaryRun(spark, output, MONDAY)
    notes_df = notes(*(f"{p}-1" for p in patients))
    first_model = RecordingModel(tmp_path)
    retry_model = RecordingModel(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SummaryRun, "_ask_and_save", fail_after_first_slice)
        summarize_notes(notes_df, run, summarizer=first_model.summarizer)
    summarize_notes(notes_df, run, summarizer=retry_model.summarizer)
    assert (
        first_model.asked()
        and retry_model.asked()
        and sorted(first_model.asked() + retry_model.asked()) == patients
    )
    assert_same_rows(run.saved().select("patient_id"), zip(patients))


def test_each_slice_reads_only_its_own_requests(
    spark, notes, output, setting, monkeypatch
):
    def record_input_files(run, pending_df, *args):
        slice_files.append(
            {path for [path] in pending_df.select(F.input_file_name()).collect()}
        )
        return original_method(run, pending_df, *args)

    setting("spark.carelens.summarySlicePatients", "10")
    slice_files = []
    original_method = SummaryRun._ask_and_save
    monkeypatch.setattr(SummaryRun, "_ask_and_save", record_input_files)
    run = SummaryRun(spark, output, MONDAY)
    summarize_notes(notes(*(f"p{n}-1" for n in range(30))), run)
    assert len(slice_files) == 3 and len(set.union(*slice_files)) == sum(
        map(len, slice_files)
    )
    assert not any(files.exists(spark, path) for path in set.union(*slice_files))
    saved_df = run.saved().select("patient_id", "summary_text", "source_note_ids")
    assert_same_rows(saved_df, [(f"p{n}", f"<p{n}-1>", [f"p{n}-1"]) for n in range(30)])

    refresh_run = SummaryRun(spark, output, TUESDAY)
    assert (
        refresh_run.summarize(NoteIndex(spark, output), saved_df, only_changed=True)
        == 0
    )
    assert refresh_run.saved().isEmpty()


def test_runs_without_run_time_append_separate_batches(spark, tiny, output):
    first_count = note_summary_job(spark, tiny, output).count()
    batches = (
        note_summary_job(spark, tiny, output).groupBy("generated_at").count().collect()
    )
    assert [size for _, size in batches] == [first_count, first_count]
    assert all(
        abs(generated_at - datetime.now()).days == 0 for generated_at, _ in batches
    )


def test_refresh_summarizes_only_patients_with_changed_citations(
    spark, notes, tmp_path, output
):
    summarize_notes(notes("ann-1", "bo-1"), SummaryRun(spark, output, MONDAY))
    run = SummaryRun(spark, output, TUESDAY)
    model = RecordingModel(tmp_path)
    for _ in range(2):
        notes_df = notes("ann-1", "bo-1", "bo-2", "cy-1")
        summarize_notes(notes_df, run, summarizer=model.summarizer, only_changed=True)
    assert model.asked() == ["bo", "cy"]
    history_df = with_is_latest(run.summaries.read()).select(
        "patient_id", "generated_at", "is_latest"
    )
    assert_same_rows(
        history_df,
        [
            ("ann", MONDAY, True),
            ("bo", MONDAY, False),
            ("bo", TUESDAY, True),
            ("cy", TUESDAY, True),
        ],
    )
