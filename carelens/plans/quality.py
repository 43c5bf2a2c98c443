"""Data quality checks on the source tables: key violations, late-arriving data and join fan-out."""

import math
from collections import defaultdict
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.defaults import TRAINING_DATE
from carelens.functions.dates import to_day, is_in_prior_year, add_months
from carelens.operators.joins import KeySet, spread_join
from carelens.session import create_literal_df
from carelens.sources import schemas
from carelens.sources.records import Records, open_records


def list_constraints() -> list[tuple[str, str, str]]:
    """Return all input table constraints as (table name, constraint type, column name) tuples."""
    tables = schemas.INPUT_TABLES
    return [
        *((table.name, "primary_key", table.key) for table in tables),
        *(
            (table.name, "not_null", column)
            for table in tables
            for column in table.not_null
        ),
        *(
            (child.name, "foreign_key", parent.key)
            for parent, children in schemas.CHILD_TABLES.items()
            for child in children
        ),
    ]


def _audit_column(
    records: Records, column: str, checks: list[tuple[str, str]]
) -> DataFrame:
    """Run all constraint checks on one key column using per-table value counts."""
    tables = list(dict.fromkeys(table for table, _ in checks))
    value_dfs = (
        records[name].select(column, F.lit(i).alias("source"))
        for i, name in enumerate(tables)
    )
    counts = (
        reduce(DataFrame.union, value_dfs)
        .groupBy(column)
        .agg(
            *(
                F.count_if(F.col("source") == i).alias(name)
                for i, name in enumerate(tables)
            )
        )
    )
    parent = next(
        (table.name for table in schemas.CHILD_TABLES if table.key == column), None
    )

    def build_check_sql(table, kind):
        violation_exprs = {
            "primary_key": f"if({column} IS NULL, {table}, greatest({table} - 1, 0))",
            "not_null": f"if({column} IS NULL, {table}, 0)",
            "foreign_key": f"if({column} IS NOT NULL AND {parent} = 0, {table}, 0)",
        }
        return f"('{table}', '{kind}', '{column}', sum({table}), sum({violation_exprs[kind]}))"

    results = F.array(*(F.expr(build_check_sql(*check)) for check in checks))
    return counts.agg(results.alias("results")).select(F.inline("results"))


def count_constraint_violations(records: Records) -> DataFrame:
    """Count the violations of each declared constraint.

    Each key column is pre-aggregated and shuffled once, with no child-to-parent joins.
    """
    checks_by_column = defaultdict(list)
    for table, kind, column in list_constraints():
        checks_by_column[column].append((table, kind))
    audits = (
        _audit_column(records, column, checks)
        for column, checks in checks_by_column.items()
    )
    output_cols = (
        "table_name",
        "constraint_type",
        "column_name",
        "checked_rows",
        "violations",
    )
    return reduce(DataFrame.union, audits).toDF(*output_cols).fillna(0)


def find_patient_mismatches(records: Records) -> DataFrame:
    """Return facts whose encounter exists but has no version matching the fact's patient."""
    join_keys = ["encounter_id", "patient_id"]
    encounter_keys = records["encounters"].select(join_keys).distinct()
    facts = reduce(
        DataFrame.union,
        (
            records[table.name].select(
                F.col(table.key).alias("fact_id"),
                F.lit(table.name).alias("table_name"),
                *join_keys,
            )
            for table in schemas.CHILD_TABLES[schemas.ENCOUNTERS]
        ),
    ).dropna()
    unmatched_keys = (
        facts.select(join_keys).distinct().join(encounter_keys, join_keys, "left_anti")
    )
    candidates = KeySet(
        unmatched_keys.select(F.struct(join_keys).alias("visit"))
    ).restrict(facts.withColumn("visit", F.struct(join_keys)))
    patient_lookup = encounter_keys.groupBy("encounter_id").agg(
        F.min("patient_id").alias("encounter_patient_id")
    )
    mismatches = spread_join(
        candidates.distinct(), patient_lookup, "encounter_id", "inner", salt=["fact_id"]
    )
    return mismatches.select(
        "table_name", "fact_id", *join_keys, "encounter_patient_id"
    )


def count_late_arrivals(records: Records, as_of: date) -> DataFrame:
    """Count each fact table's prior-year records that were loaded on or after ``as_of``."""

    def flag_late_arrivals(table):
        return (
            records[table.name]
            .filter(is_in_prior_year(table.dated_by, as_of))
            .select(
                F.lit(table.name).alias("table_name"),
                F.col(table.key).alias("fact_id"),
                "patient_id",
                (to_day("created_at") >= as_of).alias("late"),
                F.datediff(to_day("created_at"), to_day(table.dated_by)).alias("delay"),
            )
        )

    facts = reduce(DataFrame.union, map(flag_late_arrivals, schemas.FACT_TABLES))
    fact_stats = facts.groupBy("table_name", "fact_id").agg(
        F.count("*").alias("rows"),
        F.count_if("late").alias("late"),
        F.count_if(F.col("late").isNull()).alias("unstamped"),
        F.max("delay").alias("delay"),
    )
    table_stats = fact_stats.groupBy("table_name").agg(
        F.sum("rows").alias("window_rows"),
        F.sum("late").alias("late_rows"),
        F.sum("unstamped").alias("unstamped_rows"),
        F.count_if(F.col("late") == F.col("rows")).alias("missing_ids"),
        F.max("delay").alias("max_delay_days"),
    )
    late_patients = (
        facts.filter("late")
        .groupBy("table_name")
        .agg(F.count_distinct("patient_id").alias("late_patients"))
    )
    table_names = [(table.name,) for table in schemas.FACT_TABLES]
    count_cols = [
        "window_rows",
        "late_rows",
        "late_patients",
        "unstamped_rows",
        "missing_ids",
    ]
    return (
        create_literal_df(facts.sparkSession, table_names, "table_name string")
        .join(table_stats, "table_name", "left")
        .join(late_patients, "table_name", "left")
        .select("table_name", *count_cols, "max_delay_days")
        .fillna(0, subset=count_cols)
    )


def compute_lab_count_inflation(records: Records, as_of: date) -> DataFrame:
    """Compare each patient's true abnormal lab count with the count inflated by join fan-out.

    Joining all facts before grouping repeats each lab once per combination of the patient's other
    facts. The multiplier is a product of row counts, so that join never has to run.
    """

    def filter_recent(table):
        return records[table.name].filter(
            to_day(table.dated_by) >= add_months(as_of, -12)
        )

    fanout_dfs = {
        "encounters": records["encounters"],
        "flags": records["social_flags"],
        "diagnoses": filter_recent(schemas.DIAGNOSES),
        "medications": records["medications"],
        "notes": filter_recent(schemas.NOTES),
    }
    source_dfs = {
        **fanout_dfs,
        "true_count": filter_recent(schemas.LABS).filter("is_abnormal"),
    }
    tagged_dfs = (
        df.select("patient_id", F.lit(name).alias("kind"))
        for name, df in source_dfs.items()
    )
    counts = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("patient_id")
        .agg(*(F.count_if(F.col("kind") == name).alias(name) for name in source_dfs))
    )
    multiplier = math.prod(
        F.greatest(F.col(name).cast("double"), F.lit(1.0)) for name in fanout_dfs
    )
    return (
        records["patients"]
        .join(counts, "patient_id", "left")
        .select("patient_id", "true_count", multiplier.alias("multiplier"))
        .fillna(0, subset=["true_count"])
        .withColumn("inflated_count", F.col("true_count") * F.col("multiplier"))
    )


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit primary key, foreign key and not-null constraints, few of which the source enforces."""
    return count_constraint_violations(open_records(spark, folder))


def misfiled_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return diagnoses, labs and notes that reference another patient's encounter.

    These pass every key check but may end up in the wrong patient's features and summary.
    """
    return find_patient_mismatches(open_records(spark, folder))


def late_arrival_impact(
    spark: SparkSession, folder: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Report the late-arriving data that a scoring run on ``as_of`` would have missed."""
    return count_late_arrivals(open_records(spark, folder), as_of)


def abnormal_labs_fanout(
    spark: SparkSession, folder: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Report true and join-inflated abnormal lab counts to reconcile older feature extracts."""
    return compute_lab_count_inflation(open_records(spark, folder), as_of)
