"""Tests for patient erasure on a store with the edge-case tables, note index and summaries."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from carelens.defaults import RUN_TIME
from carelens.jobs.erasure import (
    erasure_receipts,
    patient_erasure_job,
    get_patient_tables,
)
from carelens.jobs.loading import load_tables
from carelens.jobs.summaries import note_summary_job
from carelens.sources.records import read_table
from carelens.sources.schemas import FACT_TABLES, PATIENTS, SCORES
from carelens.sources.stored import StoredTable
from tests.comparison import assert_same_rows


def collect_patient_tables(spark, store):
    return {
        name: table.read().collect()
        for name, table in get_patient_tables(spark, store).items()
    }


@pytest.fixture(scope="module")
def filled(spark, awkward, tmp_path_factory):
    store = str(tmp_path_factory.mktemp("store"))
    tables = (PATIENTS, *FACT_TABLES, SCORES)
    load_tables(
        {t.name: read_table(spark, awkward, t.name) for t in tables}, store, RUN_TIME
    )
    note_summary_job(spark, awkward, store, RUN_TIME)
    scores_table = get_patient_tables(spark, store)[SCORES.name]
    scores_table.upsert(scores_table.read().filter("risk_score > 0.5"))
    return store


@pytest.fixture(scope="module")
def before(spark, filled):
    return collect_patient_tables(spark, filled)


@pytest.fixture
def store(filled, output):
    return shutil.copytree(filled, output)


@pytest.fixture
def listed(before):
    indexed_ids = sorted({row.patient_id for row in before["note_index"]})
    return [*indexed_ids[::2], indexed_ids[0], f"{indexed_ids[1]} ", "nobody"]


def assert_erased(spark, store, before, patient_ids, receipt_df):
    expected = []
    for name, rows in collect_patient_tables(spark, store).items():
        erased_ids = [
            row.patient_id for row in before[name] if row.patient_id in patient_ids
        ]
        remaining_rows = [
            row for row in before[name] if row.patient_id not in patient_ids
        ]
        assert sorted(map(repr, rows)) == sorted(map(repr, remaining_rows))
        remaining_ids = {row.patient_id for row in remaining_rows}
        expected.append(
            (
                name,
                len(erased_ids),
                len(set(erased_ids)),
                len(remaining_rows),
                len(remaining_ids),
            )
        )
    assert_same_rows(receipt_df.drop("erasure", "folders_to_delete"), expected)


def test_erased_rows_remain_only_in_folders_to_delete(spark, store, before, listed):
    receipt_df = patient_erasure_job(spark, store, listed)
    assert_erased(spark, store, before, listed, receipt_df)
    assert not any(
        repr(patient_id) in repr(receipt_df.collect()) for patient_id in listed
    )

    stale_folders = {
        Path(folder) for row in receipt_df.collect() for folder in row.folders_to_delete
    }
    files = (file for name in before for file in Path(store, name).rglob("*.parquet"))
    for file in (file for file in files if file.parent not in stale_folders):
        assert set(listed).isdisjoint(pq.read_table(file)["patient_id"].to_pylist())
    for table in get_patient_tables(spark, store).values():
        assert not any(
            str(folder) in file
            for file in table.read().inputFiles()
            for folder in stale_folders
        )

    after = collect_patient_tables(spark, store)
    cited_note_ids = {
        note_id for row in after["rag_summaries"] for note_id in row.source_note_ids
    }
    assert cited_note_ids and cited_note_ids <= {
        row.note_id for row in after["note_index"]
    }
    assert_erased(
        spark, store, after, listed, patient_erasure_job(spark, store, listed)
    )


def test_retry_completes_and_counts_both_attempts(
    spark, store, before, listed, monkeypatch
):
    original_replace = StoredTable.replace

    def fail_on_note_index(table, df, label):
        if table.folder.endswith("note_index"):
            raise InterruptedError
        original_replace(table, df, label)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "replace", fail_on_note_index)
        patient_erasure_job(spark, store, listed)
    assert (
        all(collect_patient_tables(spark, store).values())
        and not erasure_receipts(spark, store).exists()
    )
    assert_erased(
        spark, store, before, listed, patient_erasure_job(spark, store, listed)
    )


def test_empty_patient_list_does_not_rewrite_tables(spark, store, before):
    assert_erased(spark, store, before, [], patient_erasure_job(spark, store, []))
    assert not list(Path(store).glob("*/*erasure*"))


def test_rejects_raw_input_folder(spark, awkward):
    with pytest.raises(FileNotFoundError):
        patient_erasure_job(spark, awkward, ["nobody"])
