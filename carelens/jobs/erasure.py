"""Patient erasure from the stored records, note index, scores and summaries.

Erasure has two steps. First, this job rewrites the tables so readers no longer see the patients.
Their rows remain in earlier table versions, which the library never deletes. The receipt lists
those folders, and the data owner must then delete them to complete the erasure.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.notes.index import INDEX_TABLE, open_index_table
from carelens.operators.joins import Cohort
from carelens.session import create_literal_df, run_concurrently
from carelens.sources import files
from carelens.sources.schemas import FACT_TABLES, PATIENTS, SCORES, SUMMARIES
from carelens.sources.stored import StoredTable, get_stored_table

RECEIPTS_TABLE = "erasure_receipts"
RECEIPT_SCHEMA = (
    "erasure int, table_name string, rows_removed long, patients_removed long, rows_left long, "
    "patients_left long, folders_to_delete array<string>"
)

log = logging.getLogger(__name__)


def get_patient_tables(spark: SparkSession, store: str) -> dict[str, StoredTable]:
    """Return the ten tables covered by an erasure, keyed by name."""
    table_defs = (PATIENTS, *FACT_TABLES, SCORES, SUMMARIES)
    tables = {table.name: get_stored_table(spark, store, table) for table in table_defs}
    return {**tables, INDEX_TABLE: open_index_table(spark, store)}


def erasure_receipts(spark: SparkSession, store: str) -> StoredTable:
    """Return the receipt table for finished erasures, numbered from 1. It has no patient IDs."""
    return StoredTable(spark, f"{store}/{RECEIPTS_TABLE}", RECEIPT_SCHEMA)


def patient_erasure_job(
    spark: SparkSession, folder: str, patients: DataFrame | Iterable[str]
) -> DataFrame:
    """Remove the given patients from a store's tables, and list the old folders to delete.

    A row is removed if and only if its own ``patient_id`` is in ``patients``. Tables with no
    matching rows are not rewritten. Returns a receipt with each table's removed and remaining row
    and patient counts, and its ``folders_to_delete``, which may still contain removed rows.

    If the job is interrupted, rerun it before deleting anything; the receipt then covers both
    attempts. Other outputs in the store, such as features and streaming state, are logged and must
    be rebuilt.
    """
    tables = get_patient_tables(spark, folder)
    receipt_table = erasure_receipts(spark, folder)
    if not any(table.exists() for table in tables.values()):
        raise FileNotFoundError(
            f"{folder} holds no stored table; input files are never changed"
        )
    cohort = Cohort(spark, patients)
    erasure_id = len(receipt_table.batches()) + 1

    def erase_from_table(name):
        counts = _erase_patients(tables[name], cohort, f"erasure-{erasure_id}")
        return erasure_id, name, *counts, tables[name].superseded_folders()

    receipt_df = create_literal_df(
        spark, run_concurrently(spark, erase_from_table, tables), RECEIPT_SCHEMA
    )
    receipt_table.append(receipt_df)
    if num_superseded := sum(
        len(table.superseded_folders()) for table in tables.values()
    ):
        log.warning(
            "erasure %d is not complete until %d old folders are deleted",
            erasure_id,
            num_superseded,
        )
    if other_outputs := sorted(
        set(files.list_folder(spark, folder)) - {*tables, RECEIPTS_TABLE}
    ):
        log.warning(
            "erasure %d does not cover %s", erasure_id, ", ".join(other_outputs)
        )
    return receipt_table.batches()[-1]


def _erase_patients(
    table: StoredTable, cohort: Cohort, label: str
) -> tuple[int, int, int, int]:
    """Remove a cohort's rows from a table.

    Returns (rows removed, patients removed, rows remaining, patients remaining). The removed counts
    cover all writes with this label.
    """
    if not cohort.restrict(table.read().select("patient_id")).isEmpty():
        table.replace(cohort.exclude(table.read()), label)
    after = _size(table.read())
    before = (
        _size(table.read_without(lambda other: other == label))
        if table.has(label)
        else after
    )
    return before[0] - after[0], before[1] - after[1], *after


def _size(rows: DataFrame) -> tuple[int, int]:
    return tuple(rows.agg(F.count("*"), F.count_distinct("patient_id")).first())
