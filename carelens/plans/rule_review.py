"""Coverage and impact reports for rule table maintainers."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.defaults import TRAINING_DATE
from carelens.functions.dates import to_day, is_in_prior_year
from carelens.plans.labels import LABEL_COLUMN, label_patients, is_within_horizon
from carelens.plans.rules import RULE_TARGETS, is_listed, with_zip_risk
from carelens.sources.records import Records, open_records
from carelens.sources.schemas import FACILITY_RULES


def count_rule_matches(records: Records) -> DataFrame:
    """Count matched rows, matched patients and near misses (case or padding) per rule key."""

    def select_rule_keys(rule_table, df, column, *extra_cols):
        table_name = F.lit(rule_table.name).alias("rule_table")
        return df.select(table_name, F.col(column).alias("rule_key"), *extra_cols)

    rule_dfs = (
        select_rule_keys(table, records[table.name], table.key)
        for table in RULE_TARGETS
    )
    target_dfs = (
        select_rule_keys(table, records[target.name], column, "patient_id")
        for table, (target, column) in RULE_TARGETS.items()
    )
    keys = ["rule_table", "rule_key"]
    rule_counts = (
        reduce(DataFrame.union, rule_dfs)
        .groupBy(keys)
        .agg(F.count("*").alias("rule_rows"))
    )
    value_counts = (
        reduce(DataFrame.union, target_dfs)
        .dropna(subset="rule_key")
        .groupBy(keys)
        .agg(
            F.count("*").alias("matched_rows"),
            F.count_distinct("patient_id").alias("matched_patients"),
        )
    )
    normalized_key_window = Window.partitionBy(
        "rule_table", F.lower(F.trim("rule_key"))
    )
    return (
        rule_counts.join(value_counts, keys, "full")
        .fillna(0)
        .withColumn(
            "near_miss_rows",
            F.sum("matched_rows").over(normalized_key_window) - F.col("matched_rows"),
        )
        .filter(F.col("rule_rows") > 0)
    )


def count_label_flips(records: Records, as_of: date) -> DataFrame:
    """Count, per facility, the labels that would flip if only it were listed or delisted."""
    encounters = records["encounters"].dropna(subset="facility_name")
    is_listed_facility = is_listed(records, FACILITY_RULES)
    patient_facilities = (
        encounters.filter(is_within_horizon(F.col("admit_date"), F.lit(as_of)))
        .select("patient_id", "facility_name")
        .distinct()
        .withColumn("is_listed", is_listed_facility)
        .join(records["patients"], "patient_id", "left_semi")
    )
    # Listing or delisting flips a label exactly when the patient visited no other listed facility.
    listed_count = F.count_if("is_listed").over(Window.partitionBy("patient_id"))
    impact = (
        patient_facilities.withColumn(
            "flips", listed_count == F.col("is_listed").cast("long")
        )
        .groupBy("facility_name")
        .agg(
            F.count("*").alias("window_patients"),
            F.count_if("flips").alias("labels_flipped"),
        )
    )
    return (
        encounters.select("facility_name")
        .union(records[FACILITY_RULES.name].select("facility_name"))
        .distinct()
        .withColumn("is_listed", is_listed_facility)
        .join(impact, "facility_name", "left")
        .fillna(0)
    )


def _compute_outcome_rates(
    rows: DataFrame, group_col: str, population: DataFrame
) -> DataFrame:
    """Compute each group's patient count, positives, outcome rate and lift over ``population``."""
    return (
        rows.groupBy(group_col)
        .agg(
            F.count("*").alias("patients"),
            F.sum(LABEL_COLUMN).alias("positives"),
            F.avg(LABEL_COLUMN).alias("outcome_rate"),
        )
        .withColumn(
            "lift",
            F.try_divide("outcome_rate", population.agg(F.avg(LABEL_COLUMN)).scalar()),
        )
    )


def compute_outcomes_by_zip(records: Records, as_of: date) -> DataFrame:
    """Compute outcome rate and lift per ZIP code, alongside its configured risk flag and weight."""
    labels = label_patients(records, as_of)
    rates = _compute_outcome_rates(labels, "current_zip", labels)
    return with_zip_risk(rates, records["config_risk_zipcodes"]).select(
        "current_zip", "is_high_risk_zip", "zip_risk_weight", *rates.columns[1:]
    )


def compute_outcomes_by_diagnosis(records: Records, as_of: date) -> DataFrame:
    """Compute the patient outcome rate and lift per three-character ICD-10 category."""
    labels = label_patients(records, as_of)
    category = F.substring(F.upper(F.trim("icd10_code")), 1, 3)
    patient_categories = (
        records["diagnoses"]
        .filter(is_in_prior_year("diagnosis_date", as_of))
        .select("patient_id", category.alias("category"))
        .filter(F.col("category") != "")
        .distinct()
    )
    return _compute_outcome_rates(
        patient_categories.join(labels, "patient_id"), "category", labels
    )


def _is_effective_on(day: Column) -> Column:
    return F.col("effective_date").isNull() | (F.col("effective_date") <= day)


def build_effective_rule_features(records: Records, as_of: date) -> DataFrame:
    """Build rule-based features, applying each rule's effective date, flag and weight."""

    def get_effective_dates(rule_table, key, flag_col):
        start = F.min(F.coalesce("effective_date", F.lit("0001-01-01").cast("date")))
        return (
            records[rule_table]
            .filter(flag_col)
            .groupBy(key)
            .agg(start.alias(f"{flag_col}_from"))
        )

    service_lines = get_effective_dates(
        "config_highrisk_service_lines", "service_line", "risk_flag"
    )
    shelters = get_effective_dates(
        "config_homeless_facilities", "facility_name", "is_shelter"
    )
    visit_counts = (
        records["encounters"]
        .filter(is_in_prior_year("admit_date", as_of))
        .join(service_lines, "service_line", "left")
        .join(shelters, "facility_name", "left")
        .select(
            "patient_id",
            "encounter_id",
            (to_day("admit_date") >= F.col("risk_flag_from")).alias("risky"),
            (to_day("admit_date") >= F.col("is_shelter_from")).alias("shelter"),
        )
        .filter(F.col("risky") | F.col("shelter"))
        .groupBy("patient_id", "encounter_id")
        .agg(F.bool_or("risky").alias("risky"), F.bool_or("shelter").alias("shelter"))
        .groupBy("patient_id")
        .agg(
            F.count_if("risky").alias("highrisk_visits_12mo"),
            F.count_if("shelter").alias("shelter_visits_12mo"),
        )
    )
    join_condition = (F.col("note_type") == F.col("doc_type")) & _is_effective_on(
        to_day("note_date")
    )
    note_weights = (
        records["clinical_notes"]
        .filter(is_in_prior_year("note_date", as_of))
        .join(records["config_highrisk_doc_types"], join_condition)
        .groupBy("patient_id", "note_id")
        .agg(F.max("risk_weight").alias("risk_weight"))
        .groupBy("patient_id")
        .agg(F.sum("risk_weight").alias("note_risk_weight_12mo"))
    )
    zip_rules = records["config_risk_zipcodes"].filter(_is_effective_on(F.lit(as_of)))
    feature_cols = [
        "zip_risk_weight",
        *visit_counts.columns[1:],
        *note_weights.columns[1:],
    ]
    return (
        with_zip_risk(records["patients"], zip_rules)
        .join(visit_counts, "patient_id", "left")
        .join(note_weights, "patient_id", "left")
        .select(
            "patient_id", *(F.zeroifnull(name).alias(name) for name in feature_cols)
        )
    )


def rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report match counts per rule, including unused rules and misses due to case or padding."""
    return count_rule_matches(open_records(spark, folder))


def facility_rule_impact(
    spark: SparkSession, folder: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Report how listing or delisting each facility would change the training labels."""
    return count_label_flips(open_records(spark, folder), as_of)


def zip_outcome_rates(
    spark: SparkSession, folder: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Report observed outcomes by ZIP code to identify rules to add, reweight or remove."""
    return compute_outcomes_by_zip(open_records(spark, folder), as_of)


def diagnosis_outcome_lift(
    spark: SparkSession, folder: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Report outcome lift by prior diagnosis category to identify candidate rules and features."""
    return compute_outcomes_by_diagnosis(open_records(spark, folder), as_of)


def effective_rule_features(
    spark: SparkSession, folder: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Return features based on the full rule definitions; the standard features use keys only."""
    return build_effective_rule_features(open_records(spark, folder), as_of)
