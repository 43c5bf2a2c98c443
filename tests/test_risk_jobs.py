"""Tests for the risk scoring jobs: persisted output and recovery after interruption."""

import logging
from datetime import date, datetime
from pathlib import Path

import pytest

from carelens.defaults import (
    OBSERVED_THROUGH,
    SCORING_DATE,
    TRAINING_DATE,
    get_current_time,
)
from carelens.jobs import assessment, daily, promotion, risk
from carelens.jobs.scores import upsert_scores, publish_scores
from carelens.model.forest import NotTrainedError, RiskModel
from carelens.model.inputs import feature_matrix, get_input_columns
from carelens.notes.patient_summaries import NO_NOTES_MESSAGE
from carelens.notes.summarizers import make_model_summarizer
from carelens.plans.labels import LABEL_COLUMN
from carelens.session import create_literal_df
from carelens.sources.records import open_records, read_table
from carelens.sources.schemas import SCORES
from carelens.sources.stored import get_stored_table
from tests import brute_force
from tests.comparison import ask, assert_same_rows

THEN = datetime(2024, 1, 1)
NOW = datetime(2024, 8, 31, 12)


def stop(*_):
    raise InterruptedError


def test_publish_overwrites_table_and_upsert_updates_only_batch(spark, output):
    existing = [
        (name, 0.9, "by hand", THEN, "v0", ["age"], THEN) for name in ("kept", "known")
    ]
    existing.append(("unstamped", *[None] * 6))
    table = get_stored_table(spark, output, SCORES)
    table.replace(create_literal_df(spark, existing, SCORES.ddl))
    scores = [("known", 0.0), ("unstamped", 0.7), ("new", 0.71)]
    batch_df = create_literal_df(spark, scores, "patient_id string, risk_score double")
    expected = [
        (*score, category, NOW, "v1", None)
        for score, category in zip(scores, ("LOW_RISK", "MED_RISK", "HIGH_RISK"))
    ]
    for _ in range(2):
        upsert_scores(table, batch_df, "v1", NOW)
        upserted = [
            (*row, created_at) for row, created_at in zip(expected, (THEN, None, NOW))
        ]
        assert_same_rows(table.read(), [existing[0], *upserted])
    publish_scores(table, batch_df, "v1", NOW)
    assert_same_rows(table.read(), [(*row, NOW) for row in expected])


def test_training_meets_best_single_feature_auc_and_saves_model(spark, small, output):
    metrics = risk.risk_model_training(spark, small, output).first()
    features_df = feature_matrix(spark, small)
    pdf = features_df.toPandas()
    assert metrics[1:] == (len(pdf), 22, pytest.approx(pdf[LABEL_COLUMN].mean()))
    best_feature_auc = max(
        brute_force.auc(pdf[name], pdf[LABEL_COLUMN])
        for name in get_input_columns(features_df)
    )
    assert best_feature_auc <= metrics.auc_score <= 1
    assert RiskModel.is_saved(spark, risk.get_model_folder(output))


def test_model_job_logs_metrics_publishes_scores_and_saves_model(
    spark, small, output, caplog
):
    with caplog.at_level(logging.INFO, logger="carelens"):
        published_df = risk.risk_model_job(spark, small, output)
    assert "auc_score" in caplog.text and "most important inputs" in caplog.text
    features_df = feature_matrix(spark, small, SCORING_DATE)
    pdf = features_df.join(published_df, "patient_id", "full").toPandas()
    assert pdf.risk_score.between(0, 1).all() and pdf[LABEL_COLUMN].notna().all()
    assert set(zip(pdf.model_version, pdf.prediction_date)) == {("v1.0", NOW)}
    baseline_auc = brute_force.auc(pdf.homeless_facility_visits_12mo, pdf[LABEL_COLUMN])
    assert brute_force.auc(pdf.risk_score, pdf[LABEL_COLUMN]) >= baseline_auc - 0.02
    assert {
        len(row.top_factors) for row in read_table(spark, output, SCORES.name).collect()
    } == {3}

    cohort = list(pdf.patient_id[:3])
    rescoring_time = datetime(2024, 9, 30, 12)
    scores_df = risk.cohort_rescoring(
        spark, small, output, [*cohort, "?"], rescoring_time, "v1.1"
    )
    assert scores_df.count() == len(pdf)
    assert_same_rows(
        scores_df.where("model_version = 'v1.1'").select("patient_id"), zip(cohort)
    )


def test_scores_are_unaffected_by_model_persistence_or_cohort(spark, awkward):
    rows = risk.saved_model_cohort_scoring(spark, awkward).collect()
    flagged_sql = "SELECT patient_id FROM social_flags WHERE is_active"
    cohort = ask(awkward, f"{flagged_sql} INTERSECT SELECT patient_id FROM patients")
    assert_same_rows([row[:1] for row in rows], cohort)
    assert all(0 <= row.risk_score == row.score_before_saving <= 1 for row in rows)


def test_monthly_rescoring_uses_prior_scores_and_is_resumable(
    spark, tiny, output, monkeypatch
):
    dates = risk.RESCORING_DATES
    completed_files = risk.monthly_rescoring(
        spark, tiny, output, dates=dates[:2]
    ).inputFiles()
    monkeypatch.setattr(RiskModel, "fit", stop)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(risk, "publish_scores", stop)
        risk.monthly_rescoring(spark, tiny, output)
    history_df = risk.monthly_rescoring(spark, tiny, output)
    assert set(completed_files) < set(history_df.inputFiles())

    initial_df = feature_matrix(spark, tiny, dates[0])[
        "patient_id", "historical_risk_score"
    ]
    prior_scores = {
        patient_id: (score, None) for patient_id, score in initial_df.collect()
    }
    rows = history_df.orderBy("as_of").collect()
    assert len(rows) == len(dates) * len(prior_scores)
    for row in rows:
        assert (row.historical_risk_score, row.previous_category) == prior_scores[
            row.patient_id
        ]
        prior_scores[row.patient_id] = row.risk_score, row.risk_category
    latest_scores = read_table(spark, output, SCORES.name).collect()
    assert {row.patient_id: row[1:3] for row in latest_scores} == prior_scores


def test_assessment_skips_completed_stages_on_resume(
    spark, awkward, output, monkeypatch
):
    def flaky_complete(prompt):
        return "" if len(prompt) % 2 else "a summary"

    with pytest.raises(assessment.SummariesFailedError):
        summarizer = make_model_summarizer(lambda: flaky_complete, attempts=1)
        assessment.risk_assessment_job(spark, awkward, output, summarizer=summarizer)
    monkeypatch.setattr(RiskModel, "fit", stop)
    monkeypatch.setattr(assessment.NoteIndex, "add", stop)
    rows = assessment.risk_assessment_job(spark, awkward, output).collect()

    citations = brute_force.expected_citations(awkward)
    scores = read_table(spark, output, SCORES.name).collect()
    assert_same_rows(
        [row[:1] for row in rows], ask(awkward, "SELECT patient_id FROM patients")
    )
    assert_same_rows([row[:3] for row in rows], [row[:3] for row in scores])
    for row in rows:
        assert row.source_note_ids == citations.get(row.patient_id, [])
        assert row.summary_text and (row.summary_text == NO_NOTES_MESSAGE) == (
            not row.source_note_ids
        )
    summarized_df = read_table(spark, output, "rag_summaries").select("patient_id")
    assert_same_rows(
        summarized_df, ask(awkward, "SELECT DISTINCT patient_id FROM clinical_notes")
    )

    paths_before_rerun = set(Path(output).rglob("*"))
    assert_same_rows(assessment.risk_assessment_job(spark, awkward, output), rows)
    assert set(Path(output).rglob("*")) == paths_before_rerun


def test_jobs_sharing_output_dir_keep_scoring_dates_isolated(spark, tiny, output):
    august_scores = (
        risk.risk_model_job(spark, tiny, output)
        .select("patient_id", "risk_score")
        .collect()
    )
    history_df = risk.monthly_rescoring(spark, tiny, output)
    counts_df = history_df.groupBy("as_of").agg({"previous_category": "count"})
    assert_same_rows(
        counts_df,
        [
            (day, len(august_scores) * (day > SCORING_DATE))
            for day in risk.RESCORING_DATES
        ],
    )
    assert_same_rows(
        history_df.where(history_df.as_of == SCORING_DATE)["patient_id", "risk_score"],
        august_scores,
    )
    assessment_df = assessment.risk_assessment_job(spark, tiny, output)
    assert_same_rows(assessment_df.select("patient_id", "risk_score"), august_scores)


def test_cohort_rescoring_never_trains_and_preserves_other_scores(
    spark, tiny, output, monkeypatch
):
    with pytest.raises(NotTrainedError):
        risk.cohort_rescoring(spark, tiny, output, [])
    records = open_records(spark, tiny)
    model = risk.load_or_train(records, output, TRAINING_DATE)
    expected = risk.score_patients(model, records, NOW.date()).collect()[:30]
    cohort = [row.patient_id for row in expected]
    original_df = records[SCORES.name]
    monkeypatch.setattr(RiskModel, "fit", stop)
    assert_same_rows(
        risk.cohort_rescoring(spark, tiny, output, []).drop("rescored"), original_df
    )
    for _ in range(2):
        scores_df = risk.cohort_rescoring(
            spark, tiny, output, [*cohort, "unknown"], NOW
        )
        assert_same_rows(
            scores_df.where("rescored").select(SCORES.columns[:3]), expected
        )
    non_cohort_df = original_df.where(~original_df.patient_id.isin(cohort))
    assert_same_rows(scores_df.where("not rescored").drop("rescored"), non_cohort_df)
    with pytest.raises(InterruptedError):
        risk.load_or_train(records, output, date(2024, 2, 29))


def test_daily_run_defaults_to_single_current_timestamp(
    spark, tiny, output, monkeypatch
):
    risk.load_or_train(open_records(spark, tiny), output, TRAINING_DATE)
    monkeypatch.setattr(RiskModel, "fit", stop)
    fixed_time_df = daily.daily_run_job(spark, tiny, output, NOW)
    start_time = get_current_time(spark)
    rows = daily.daily_run_job(spark, tiny, output).collect()
    [run_time] = {row.prediction_date for row in rows}
    assert start_time < run_time < get_current_time(spark)
    assert {(row.as_of, row.generated_at) for row in rows if row.generated_at} == {
        (run_time.date(), run_time)
    }
    assert_same_rows(
        fixed_time_df.select("as_of", "prediction_date").distinct(), [(NOW.date(), NOW)]
    )
    assert (
        read_table(spark, output, SCORES.name).count()
        == len(rows)
        == fixed_time_df.count()
    )
    run_times_df = (
        read_table(spark, output, "rag_summaries").select("generated_at").distinct()
    )
    assert_same_rows(run_times_df, zip([NOW, run_time]))


def test_promotion_serves_best_model_after_interruption(
    spark, small, output, monkeypatch
):
    risk.load_or_train(open_records(spark, small), output, date(2024, 2, 29))
    job_args = [spark, small, output, "v1.1", TRAINING_DATE]
    with pytest.raises(ValueError, match="up to 2024-08-29"):
        promotion.model_promotion_job(*job_args, date(2024, 8, 29), OBSERVED_THROUGH)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(promotion, "publish_scores", stop)
        promotion.model_promotion_job(*job_args, SCORING_DATE, OBSERVED_THROUGH)
    assert_same_rows(
        read_table(spark, output, SCORES.name), read_table(spark, small, SCORES.name)
    )

    monkeypatch.setattr(RiskModel, "fit", stop)
    pdf = promotion.model_promotion_job(
        *job_args, SCORING_DATE, OBSERVED_THROUGH
    ).toPandas()
    old_auc, new_auc = (
        brute_force.auc(pdf[f"{role}_score"], pdf[LABEL_COLUMN])
        for role in promotion.ROLES
    )
    best_version = "v1.1" if new_auc > old_auc else "v1.0"
    log_df = promotion.open_promotion_log(spark, output).read()
    assert_same_rows(
        log_df,
        [(SCORING_DATE, "v1.0", float(old_auc), "v1.1", float(new_auc), best_version)],
    )
    assert set(pdf.model_version) == {best_version}
    assert RiskModel.load(spark, risk.get_model_folder(output)).version == best_version
    assert all(
        RiskModel.is_saved(spark, promotion.get_version_folder(output, v))
        for v in ("v1.0", "v1.1")
    )
