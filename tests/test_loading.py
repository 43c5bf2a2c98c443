"""Tests for the jobs that ingest feeds and maintain feature tables."""

import random
from collections import ChainMap
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carelens.expected import load_expected_sql
from carelens.jobs import feature_store, loading
from carelens.plans.views import patient_features
from carelens.sources.extracts import get_rejects_table
from carelens.sources.records import open_records, read_table
from carelens.sources.schemas import ENCOUNTERS, LABS, SOCIAL_FLAGS
from carelens.sources.stored import StoredTable
from tests.comparison import ask, assert_matches_sql, assert_same_rows
from tests.tables import (
    NAN,
    make_arrow_table,
    make_edge_case_rows,
    make_rows,
    write_tables,
)

LOAD_TIME = datetime(2025, 1, 2, 3, 4)
MAY, JUNE = date(2024, 5, 31), date(2024, 6, 30)


def test_load_is_idempotent_and_output_is_usable_as_input(spark, awkward, output):
    first_result = loading.clinical_tables_load(spark, awkward, output).collect()
    assert_same_rows(loading.clinical_tables_load(spark, awkward, output), first_result)
    assert_matches_sql(
        patient_features(spark, output), awkward, load_expected_sql("patient_features")
    )


def test_missing_columns_get_defaults_and_explicit_nulls_are_preserved(
    spark, tmp_path, output
):
    folder = write_tables(
        tmp_path, labs_vitals=make_rows("lab_id patient_id", ("lab", "P"))
    )
    minimal_flags = pa.table({"patient_id": ["P"], "flag_id": ["f"]})
    pq.write_table(minimal_flags, f"{folder}/social_flags.parquet")
    loading.clinical_tables_load(spark, folder, output, LOAD_TIME)
    expected_flag = ("f", "P", None, None, None, None, True, LOAD_TIME)
    assert_same_rows(read_table(spark, output, "social_flags"), [expected_flag])
    assert_same_rows(
        read_table(spark, output, "labs_vitals"), [("lab", "P", *[None] * 7)]
    )


@pytest.mark.parametrize(
    ("flags", "complaint"),
    [
        ({"flag_id": ["f"], "patient_id": [7]}, "patient_id is bigint, not string"),
        (
            {"flag_id": ["f", "g"], "patient_id": ["P", None]},
            "null in social_flags.patient_id",
        ),
        ({"patient_id": ["P"]}, "null in social_flags.flag_id"),
    ],
)
def test_schema_violation_fails_before_any_write(spark, tmp_path, flags, complaint):
    folder = write_tables(tmp_path / "in")
    pq.write_table(pa.table(flags), f"{folder}/social_flags.parquet")
    with pytest.raises(loading.SchemaError, match=complaint):
        loading.clinical_tables_load(spark, folder, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_extract_is_split_into_typed_rows_and_rejected_lines(spark, tmp_path, output):
    # The malformed lines are synthetic test data.
    ids = '"flag_id": "f", "patient_id": "P"'
    accepted = {
        f"{{{ids}}}": (None, None, True, LOAD_TIME),
        f'{{{ids}, "is_active": null, "created_at": null}}': (None, None, None, None),
        f'{{{ids}, "flag_date": "2024-05-31", "severity_score": 1}}': (
            MAY,
            1.0,
            True,
            LOAD_TIME,
        ),
        f'{{{ids}, "severity_score": "NaN", "extra": [1]}}': (
            None,
            NAN,
            True,
            LOAD_TIME,
        ),
    }
    rejected = {
        '{"flag_id": "f"}': "patient_id is missing",
        '{"flag_id": null, "patient_id": "P"}': "flag_id is missing",
        f'{{"flag_date": "2024-02-30", {ids}}}': "flag_date is not a date",
        f'{{{ids}, "flag_date": "2024"}}': "flag_date is not a date",
        f'{{{ids}, "is_active": "yes"}}': "is_active is not a boolean",
        f'{{{ids}, "severity_score": "high"}}': "severity_score is not a double",
        f'{{{ids}, "created_at": "noon"}}': "created_at is not a timestamp_ntz",
        f'{{{ids}, "created_at": "2024"}}': "created_at is not a timestamp_ntz",
        '{"flag_id": {"a": 1}, "patient_id": [1, 2]}': "flag_id is not a string",
        '{"flag_id": "f", "patient_id": true}': "patient_id is not a string",
        '{"flag_id": "f", "patient_id": 7}': "patient_id is not a string",
        f"{{{ids}": "not a JSON object",
        "[1, 2]": "not a JSON object",
    }
    (tmp_path / "flags.jsonl").write_text("\n".join([*accepted, *rejected]))
    extract_path = str(tmp_path / "flags.jsonl")
    loaded_df = loading.extract_load(
        spark, extract_path, output, "social_flags", LOAD_TIME
    )
    typed_df = loaded_df.select(
        "flag_date", "severity_score", "is_active", "created_at"
    )
    assert_same_rows(
        get_rejects_table(spark, output, SOCIAL_FLAGS).read(), rejected.items()
    )
    assert_same_rows(typed_df, accepted.values())


def test_each_distinct_lab_row_is_either_valid_or_quarantined(spark, awkward, output):
    loading.lab_quarantine(spark, awkward, output)
    quarantined_df = loading.lab_quarantine(spark, awkward, output).select(LABS.columns)
    valid_df = StoredTable(spark, f"{output}/labs_valid", LABS.ddl).read()
    assert_matches_sql(
        valid_df.union(quarantined_df), awkward, "SELECT DISTINCT * FROM labs_vitals"
    )
    assert valid_df.count() == valid_df.select("lab_id").distinct().count() > 0


def test_encounter_merge_is_independent_of_batch_boundaries(spark, awkward, output):
    rows = make_edge_case_rows(seed=1)["encounters"]
    random.Random(0).shuffle(rows)
    batches = [rows[:50], rows[50:400], [], rows[300:], rows[:400]]
    for batch in batches:
        batch_df = spark.createDataFrame(
            make_arrow_table("encounters", batch), ENCOUNTERS.schema
        )
        merged_df = loading.merge_encounters(batch_df, output)
    assert_matches_sql(merged_df, awkward, load_expected_sql("current_encounters"))
    assert loading.current_encounters(spark, output).batches()[-1].isEmpty()


def test_current_encounters_are_stored_separately_from_loaded_versions(
    spark, awkward, output
):
    loading.clinical_tables_load(spark, awkward, output)
    merged_df = loading.encounter_load(spark, awkward, output)
    assert_matches_sql(merged_df, awkward, load_expected_sql("current_encounters"))
    assert_matches_sql(
        read_table(spark, output, "encounters"), awkward, "FROM encounters"
    )


def test_incremental_refresh_rebuilds_only_patients_with_new_facts(spark, tiny, output):
    since = datetime(2024, 11, 1)
    is_old = "created_at IS NULL OR created_at < DATE '2024-11-01'"
    records = open_records(spark, tiny)
    fact_tables = [table.name for table in feature_store.FACT_TABLES]
    with pytest.raises(FileNotFoundError):
        feature_store.feature_table(spark, tiny, output, MAY, since)

    old_records = ChainMap(
        {name: records[name].filter(is_old) for name in fact_tables}, records
    )
    feature_store.build_feature_table(old_records, output, MAY)
    changed_ids_sql = " UNION ".join(
        f"SELECT patient_id FROM {t} WHERE NOT ({is_old})" for t in fact_tables
    )
    features_sql = load_expected_sql("patient_features")
    expected_sql = f"SELECT *, patient_id IN ({changed_ids_sql}) AS refreshed FROM ({features_sql})"
    for _ in range(2):
        refreshed_df = feature_store.feature_table(spark, tiny, output, MAY, since)
        assert_matches_sql(refreshed_df, tiny, expected_sql)


def test_backfill_builds_only_missing_and_redo_dates(spark, tiny, awkward, output):
    def backfill_and_count(folder, **options):
        snapshots_df = feature_store.monthly_training_snapshots(
            spark, folder, output, **options
        )
        return dict(snapshots_df.groupBy("as_of").count().collect())

    [(n_awkward,)], [(n_tiny,)] = (
        ask(f, "SELECT count(*) FROM patients") for f in (awkward, tiny)
    )
    assert backfill_and_count(tiny, dates=[MAY]) == {MAY: n_tiny}
    assert backfill_and_count(awkward, dates=[MAY, JUNE]) == {
        MAY: n_tiny,
        JUNE: n_awkward,
    }
    assert backfill_and_count(awkward, dates=[MAY, JUNE], redo=[MAY]) == {
        MAY: n_awkward,
        JUNE: n_awkward,
    }
