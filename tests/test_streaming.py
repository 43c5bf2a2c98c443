"""Tests that streams match batch results across out-of-order data, micro-batches and restarts."""

import itertools
import os
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from carelens.cli import JOBS
from carelens.defaults import SCORING_DATE
from carelens.expected import load_expected_sql
from carelens.plans.views import training_data_point_in_time
from carelens.sources.stored import StoredTable
from carelens.streaming.encounters import stream_risk_scoring
from carelens.streaming.feeds import STATE_STORE_SETTINGS, Pace
from tests.comparison import ask, assert_matches_sql, assert_same_rows
from tests.tables import make_arrow_table, make_edge_case_rows

ONE_FILE_PER_BATCH = Pace(batch_bytes=1)
FEEDS = ("encounters", "labs_vitals", "social_flags", "clinical_notes")
NUM_PARTS = 4


@pytest.fixture
def deliver(tmp_path):
    """Write the static tables and return a function that adds quarters of the shuffled feeds."""
    input_dir = tmp_path / "feeds"
    tables = make_edge_case_rows(seed=1)
    input_dir.mkdir()
    for name in tables.keys() - FEEDS:
        pq.write_table(
            make_arrow_table(name, tables[name]), input_dir / f"{name}.parquet"
        )

    def write_parts(*parts, feeds=FEEDS):
        for name, part in itertools.product(feeds, parts):
            feed_dir = input_dir / f"{name}.parquet"
            staged_file = tmp_path / f"{part}.parquet"
            feed_dir.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, tables[name][part::NUM_PARTS]), staged_file
            )
            # Backdate each file's mtime to months before the previous one, to mimic copied archives.
            os.utime(staged_file, (1.6e9 - part * 1e7,) * 2)
            staged_file.rename(feed_dir / staged_file.name)
        return str(input_dir)

    return write_parts


def delete_last_commit(output):
    """Delete the last checkpoint commit to simulate a crash just after the final table write."""
    last_commit = max(output.glob("*/_progress/commits/[0-9]*"))
    last_commit.unlink()
    for checksum in last_commit.parent.glob(f"*{last_commit.name}.*"):
        checksum.unlink()


@pytest.mark.parametrize(
    "name",
    sorted(
        {name for name in JOBS if name.startswith("stream_")} - {"stream_risk_scoring"}
    ),
)
def test_stream_matches_batch_result_after_replay_and_late_files(
    spark, deliver, tmp_path, name
):
    output = tmp_path / "output"
    input_dir = deliver(0, 1)
    initial_df = JOBS[name](spark, input_dir, str(output), pace=ONE_FILE_PER_BATCH)
    assert_matches_sql(initial_df, input_dir, load_expected_sql(name))
    delete_last_commit(output)
    final_df = JOBS[name](spark, deliver(2, 3), str(output), pace=ONE_FILE_PER_BATCH)
    assert_matches_sql(final_df, input_dir, load_expected_sql(name))
    assert not final_df.isEmpty()
    assert all(
        spark.conf.get(setting, None) is None for setting in STATE_STORE_SETTINGS
    )


@pytest.mark.parametrize(
    ("name", "second_table"),
    [
        ("stream_social_flag_state", "current_flags"),
        ("stream_social_flag_state", "social_needs"),
        ("stream_note_retrieval", "note_index"),
        ("stream_score_outcomes", "score_outcomes_visits"),
        ("stream_flagged_emergency_alerts", "emergency_alerts"),
    ],
)
def test_failure_between_table_writes_causes_no_data_loss(
    spark, deliver, output, monkeypatch, name, second_table
):
    original_upsert = StoredTable.upsert

    def failing_upsert(table, *args):
        if table.folder.endswith(second_table):
            raise InterruptedError
        original_upsert(table, *args)

    JOBS[name](spark, deliver(0, 1), output)
    input_dir = deliver(2, 3)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "upsert", failing_upsert)
        JOBS[name](spark, input_dir, output)
    assert_matches_sql(
        JOBS[name](spark, input_dir, output), input_dir, load_expected_sql(name)
    )


def test_stream_with_processing_time_trigger_runs_until_stopped(spark, deliver, output):
    name = "stream_facility_weekly_visits"
    input_dir = deliver(0)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(JOBS[name], spark, input_dir, output, Pace("1 second"))
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            deliver(1, 2, 3)
            # The first call may return based on a file listing taken before the new files arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), input_dir, load_expected_sql(name))


def test_streaming_scores_converge_to_batch_scores(spark, deliver, output):
    deliver(2, 3, feeds=set(FEEDS) - {"encounters"})
    stream_risk_scoring(spark, deliver(0, 1), output, pace=ONE_FILE_PER_BATCH)
    input_dir = deliver(2, 3, feeds=["encounters"])
    rows = stream_risk_scoring(
        spark, input_dir, output, pace=ONE_FILE_PER_BATCH
    ).collect()
    assert all(0 <= row.risk_score == row.batch_score <= 1 for row in rows)

    seen_ids = set(ask(input_dir, "SELECT patient_id FROM encounters"))
    features_df = training_data_point_in_time(spark, input_dir, SCORING_DATE).select(
        "patient_id", "encounters_12mo", "homeless_facility_visits_12mo"
    )
    assert_same_rows(
        [row[:3] for row in rows],
        [r for r in features_df.collect() if r[:1] in seen_ids],
    )
