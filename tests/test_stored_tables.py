"""Tests for stored table atomicity and idempotency, and checkpoint directory resolution."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from carelens.operators.joins import KeySet
from carelens.session import create_literal_df, new_scratch_path, get_checkpoint_dir
from carelens.sources import stored
from carelens.sources.records import read_table
from carelens.sources.stored import DatePartitionedTable, StoredTable
from tests.comparison import assert_same_rows

SCHEMA = "id int, value string"


@pytest.fixture
def table(spark, output):
    return StoredTable(spark, output, SCHEMA, key=["id"])


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, SCHEMA)


def test_missing_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().dtypes == [("id", "int"), ("value", "string")]
    assert table.read().isEmpty()


def test_table_can_be_overwritten_from_its_own_snapshot(table, rows):
    table.replace(rows((1, "a"), (2, "b")))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id = 2"))
    assert_same_rows(table.read(), [(2, "b")])
    assert snapshot_df.count() == 2


def test_rerunning_step_from_its_input_snapshot_is_idempotent(table, rows):
    table.replace(rows((1, "a")))
    for _ in range(3):
        table.replace(
            table.read_without("add".__eq__).withColumn("id", F.col("id") + 1), "add"
        )
        assert_same_rows(table.read(), [(2, "a")])
    table.replace(rows((9, "z")))
    assert_same_rows(table.read_after("add"), [(2, "a")])


def test_small_lookup_on_sorted_table_avoids_full_scan(spark, output):
    table = StoredTable(spark, output, SCHEMA, key=["id"], sorted_by="id")
    table.replace(
        spark.range(2_000_000).withColumn("value", F.lit("old")).repartition(2)
    )
    table.upsert(create_literal_df(spark, [(7, "new"), (8, "new")], SCHEMA))
    keys = KeySet(create_literal_df(spark, zip([7, 1_500_000, -1]), "id int"))
    assert_same_rows(table.matching(keys), [(7, "new"), (1_500_000, "old")])

    filtered_df = table.batches()[0].filter(keys.enclosing_ranges())
    filtered_df.collect()
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 100_000


def test_compaction_preserves_rows(table, rows):
    for n in range(3):
        table.append(rows((n, "a")))
        table.compact(max_writes=2)
    assert len(table.batches()) == 1
    assert_same_rows(table.read().select("id"), zip(range(3)))


@pytest.mark.parametrize("write", ["replace", "append", "upsert"])
def test_failed_write_commits_nothing_and_can_be_retried(spark, table, rows, write):
    table.replace(rows((-1, "a")))
    failing_col = F.when(F.col("id") == 7, F.raise_error("stopped")).otherwise("x")
    with pytest.raises(Exception, match="stopped"):
        getattr(table, write)(spark.range(8).withColumn("value", failing_col), "step 1")
    assert_same_rows(table.read(), [(-1, "a")])
    assert not table.has("step 1")

    getattr(table, write)(rows((2, "b")), "step 1")
    assert table.has("step 1")
    assert_same_rows(table.read().filter("id > 0"), [(2, "b")])


def test_upserts_apply_in_order_across_compaction(table, rows, monkeypatch):
    monkeypatch.setattr(stored, "MAX_PENDING_UPSERTS", 2)
    expected = {}
    for step in range(6):
        changes = {0: str(step), step % 3 + 1: None if step == 4 else str(step)}
        table.upsert(rows(*changes.items()))
        expected |= changes
        assert_same_rows(table.read(), expected.items())
        assert len(table.batches()) <= 3


def test_small_upserts_do_not_rewrite_base_files(table, rows, monkeypatch):
    monkeypatch.setattr(stored, "MAX_PENDING_UPSERTS", 2)
    expected = dict.fromkeys(range(100), "old")
    table.replace(rows(*expected.items()))
    base_files = table.read().inputFiles()
    for step in range(6):
        changes = {0: str(step), 98 + step: "new"}
        table.upsert(rows(*changes.items()))
        expected |= changes
    assert_same_rows(table.read(), expected.items())
    assert len(table.batches()) <= 3 and table.batches()[0].inputFiles() == base_files


def test_replace_dates_overwrites_only_matching_partitions(spark, output):
    may, june = date(2024, 5, 31), date(2024, 6, 30)
    table = DatePartitionedTable(spark, output)
    table.replace_dates(
        create_literal_df(spark, [(may, 1), (june, 2), (june, 3)], "as_of date, n int")
    )
    table.replace_dates(create_literal_df(spark, [(june, 4)], "as_of date, n int"))
    assert table.dates() == {may, june}
    assert_same_rows(table.read(), [(may, 1), (june, 4)])
    assert_same_rows(table.read([may]), [(may, 1)])


def test_only_output_tables_may_be_missing(spark, output):
    assert read_table(spark, output, "patient_risk_scores").isEmpty()
    with pytest.raises(FileNotFoundError):
        read_table(spark, output, "encounters")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark)
    second_path = new_scratch_path(spark)
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
