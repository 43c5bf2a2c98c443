"""Tests for the command-line interface."""

from datetime import date, datetime

import pytest

from carelens import cli
from carelens.plans.views import training_data_point_in_time
from carelens.streaming.feeds import Pace
from tests.comparison import assert_same_rows


def parse_options(command_line):
    options = vars(cli.build_parser().parse_args(command_line.split()))
    return {
        name: options[name] for name in options.keys() - {"job", "folder", "save_to"}
    }


def test_options_are_parsed_as_job_parameter_types():
    summary_command = (
        "note_summary_job in --run-time 2025-01-02T03:04 --cohort a b --only-changed"
    )
    assert parse_options(summary_command) == {
        "run_time": datetime(2025, 1, 2, 3, 4),
        "cohort": ["a", "b"],
        "only_changed": True,
    }
    assert parse_options("label_prevalence in --dates 2024-05-31") == {
        "dates": [date(2024, 5, 31)]
    }
    assert parse_options("stream_lab_ingest in --pace 1minute") == {
        "pace": Pace("1minute")
    }
    assert parse_options("cohort_features in --as-of today --cohort") == {
        "as_of": date.today(),
        "cohort": [],
    }
    assert parse_options("daily_run_job in --output out") == {"output": "out"}


@pytest.mark.parametrize(
    "line",
    [
        "encounter_load in",
        "patient_features in --as-of soon",
        "risk_model_job in",
        "label_prevalence in",
    ],
)
def test_rejects_missing_and_malformed_options(line):
    with pytest.raises(SystemExit):
        parse_options(line)


def test_runs_job_and_saves_result(spark, tiny, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "training_data_point_in_time",
            tiny,
            "--as-of",
            "2024-02-29",
            "--save-to",
            output,
        ]
    )
    expected_df = training_data_point_in_time(spark, tiny, date(2024, 2, 29))
    assert_same_rows(spark.read.parquet(output), expected_df)
