"""Readers that load the clinical tables with their declared schemas."""

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from carelens.operators.joins import Cohort
from carelens.sources import files
from carelens.sources.schemas import FACT_TABLES, PATIENTS, SCORES, SUMMARIES, TABLES
from carelens.sources.stored import get_stored_table

# Maps table names to DataFrames. A plain dict works, so the data can come from any Spark source.
Records = Mapping[str, DataFrame]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a folder, falling back to its stored table ``<name>``.

    Scores and summaries do not exist before the first run, so they read as empty when missing.
    """
    table = TABLES[name]
    path = f"{folder}/{name}.parquet"
    if files.exists(spark, path):
        return spark.read.schema(table.ddl).parquet(path)
    stored_table = get_stored_table(spark, folder, table)
    if table not in (SCORES, SUMMARIES) and not stored_table.exists():
        raise FileNotFoundError(f"{folder} holds no table named {name}")
    return stored_table.read()


class _LazyRecords(dict):
    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self._spark, self._folder = spark, folder

    def __missing__(self, name: str) -> DataFrame:
        self[name] = read_table(self._spark, self._folder, name)
        return self[name]


def open_records(spark: SparkSession, folder: str) -> Records:
    """Return a mapping of the folder's tables, each loaded lazily on first access."""
    return _LazyRecords(spark, folder)


def filter_to_cohort(records: Records, cohort: Cohort) -> Records:
    """Filter the patient and fact tables to the cohort, leaving other tables unchanged."""
    facts = {table.name: cohort.restrict(records[table.name]) for table in FACT_TABLES}
    return ChainMap(
        {PATIENTS.name: cohort.restrict(records[PATIENTS.name])}, facts, records
    )
