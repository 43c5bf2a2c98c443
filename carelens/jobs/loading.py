"""Jobs that ingest the source feeds into stored tables."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.defaults import resolve_run_time
from carelens.operators.joins import KeySet
from carelens.operators.ranking import latest_versions, superseding_versions
from carelens.session import (
    create_literal_df,
    materialize,
    new_scratch_path,
    run_concurrently,
)
from carelens.sources import files
from carelens.sources.extracts import load_extract
from carelens.sources.records import Records, open_records, read_table
from carelens.sources.schemas import (
    ENCOUNTERS,
    INPUT_TABLES,
    LABS,
    SCORES,
    SUMMARIES,
    TABLES,
    Table,
    default_value,
)
from carelens.sources.stored import StoredTable, get_stored_table


class SchemaError(ValueError):
    """Raised when an input does not match its table's declared schema."""


def conform_to_schema(rows: DataFrame, table: Table, load_time: datetime) -> DataFrame:
    """Select the table's columns, using defaults for missing ones. Types are checked, not cast."""
    input_types = dict(rows.dtypes)
    columns = []
    for field in table.schema:
        name = field.name
        expected_type = field.dataType.simpleString()
        if input_types.get(name, expected_type) != expected_type:
            raise SchemaError(
                f"{table.name}.{name} is {input_types[name]}, not {expected_type}"
            )
        value = F.col(name) if name in input_types else default_value(field, load_time)
        columns.append(value.alias(name))
    return rows.select(columns)


def load_tables(inputs: Records, output: str, load_time: datetime) -> None:
    """Validate all inputs, then overwrite the stored tables with the same names."""
    conformed_dfs = {
        name: conform_to_schema(df, TABLES[name], load_time)
        for name, df in inputs.items()
    }
    # Pushing down the null filter lets Parquet skip row groups whose statistics show no nulls.
    null_checks = (
        df.filter(F.col(column).isNull()).select(F.lit(f"{name}.{column}"))
        for name, df in conformed_dfs.items()
        for column in TABLES[name].required
    )
    violations_df = reduce(DataFrame.union, null_checks).distinct()
    if null_columns := sorted(column for [column] in violations_df.collect()):
        raise SchemaError(f"required values are null in {', '.join(null_columns)}")

    spark = violations_df.sparkSession
    run_concurrently(
        spark,
        lambda n: get_stored_table(spark, output, TABLES[n]).replace(conformed_dfs[n]),
        conformed_dfs,
    )


def compute_table_statistics(records: Records) -> DataFrame:
    """Count the rows, distinct keys and null values in each of the thirteen tables."""

    def compute_row_stats(table):
        null_count = sum(
            F.col(column).isNull().cast("long") for column in table.columns
        )
        return records[table.name].select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("key"),
            null_count.alias("nulls"),
        )

    stats_df = (
        reduce(DataFrame.union, map(compute_row_stats, TABLES.values()))
        .groupBy("table_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("key").alias("distinct_keys"),
            F.sum("nulls").alias("null_cells"),
        )
    )
    table_names_df = create_literal_df(
        stats_df.sparkSession, zip(TABLES), "table_name string"
    )
    return table_names_df.join(stats_df, "table_name", "left").fillna(0)


def validate_labs(records: Records) -> DataFrame:
    """Deduplicate lab rows, adding a ``copies`` count and the first key violation, if any."""
    raw_df = records[LABS.name]
    labs_df = materialize(
        raw_df.groupBy(LABS.columns).agg(F.count("*").alias("copies"))
    )

    def find_orphan_keys(key, parent_table):
        parent_keys_df = records[parent_table].select(key).distinct()
        return (
            raw_df.select(key)
            .dropna()
            .distinct()
            .join(parent_keys_df, key, "left_anti")
        )

    # Invalid keys are few, so join the rows to them rather than to the parent tables.
    invalid_keys = {
        "unknown_patient": find_orphan_keys("patient_id", "patients"),
        "unknown_encounter": find_orphan_keys("encounter_id", "encounters"),
        "conflicting_key": labs_df.groupBy("lab_id")
        .count()
        .filter("count > 1")
        .drop("count"),
    }
    for reason, keys in zip(
        invalid_keys,
        run_concurrently(labs_df.sparkSession, KeySet, invalid_keys.values()),
    ):
        labs_df = keys.mark(labs_df, reason)
    first_reason = F.coalesce(
        *(F.when(F.col(reason), reason) for reason in invalid_keys)
    )
    return labs_df.select(*LABS.columns, first_reason.alias("reason"), "copies")


def current_encounters(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of each encounter's latest version. ``encounters`` keeps all versions."""
    key = ENCOUNTERS.key
    return StoredTable(
        spark, f"{output}/current_encounters", ENCOUNTERS.ddl, [key], sorted_by=key
    )


def merge_encounters(batch_df: DataFrame, output: str) -> DataFrame:
    """Upsert a batch into the current encounters table, and return that table.

    Only rows that are new or newer than the stored version are written, so the merge is idempotent
    and batches can arrive in any order.
    """
    table = current_encounters(batch_df.sparkSession, output)
    key = ENCOUNTERS.key
    existing_df = (
        table.matching(KeySet(batch_df.select(key).distinct()))
        if table.exists()
        else table.read()
    )
    incoming_df = batch_df.select(ENCOUNTERS.columns)
    table.upsert(superseding_versions(incoming_df, existing_df, key, latest_versions))
    return table.read()


def clinical_tables_load(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Create the thirteen tables under ``output`` from a folder's inputs, and return statistics.

    Other jobs can then use ``output`` as their input folder. Existing summaries are preserved.
    """
    run_time = resolve_run_time(spark, run_time, output)
    output = output or new_scratch_path(spark)

    def read_input(table):
        path = f"{folder}/{table.name}.parquet"
        if table is SCORES and not files.exists(spark, path):
            return table.name, create_literal_df(spark, [], table.ddl)
        return table.name, spark.read.parquet(path)

    load_tables(
        dict(run_concurrently(spark, read_input, INPUT_TABLES)), output, run_time
    )
    summary_table = get_stored_table(spark, output, SUMMARIES)
    if not summary_table.exists():
        summary_table.replace(summary_table.read())
    return compute_table_statistics(open_records(spark, output))


def lab_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Split the lab feed into valid and quarantine tables, and return the quarantined rows."""
    output = output or new_scratch_path(spark)
    validated_df = validate_labs(open_records(spark, folder))
    schema = f"{LABS.ddl}, reason string, copies bigint"
    quarantine_table = StoredTable(spark, f"{output}/labs_quarantine", schema)
    quarantine_table.replace(validated_df.filter(F.col("reason").isNotNull()))
    valid_table = StoredTable(spark, f"{output}/labs_valid", LABS.ddl)
    valid_table.replace(validated_df.filter(F.col("reason").isNull()))
    return quarantine_table.read()


def encounter_load(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Upsert a folder's encounters into the current encounters table under ``output``."""
    return merge_encounters(read_table(spark, folder, ENCOUNTERS.name), output)


def extract_load(
    spark: SparkSession,
    folder: str,
    output: str,
    table: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load a folder of JSON Lines files into the named table, quarantining invalid records."""
    return load_extract(
        spark, folder, TABLES[table], output, resolve_run_time(spark, run_time, output)
    )
