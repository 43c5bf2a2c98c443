"""Patient-level features and the training data built from them.

Each fact table is aggregated to one row per patient before joining to avoid fan-out. The cost per
patient is therefore the sum of their fact counts rather than the product, and hot patient keys are
aggregated map-side. Distinct counts group by the counted ID first to spread hot keys across tasks.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.dates import to_day
from carelens.functions.numbers import indicator
from carelens.plans import rules
from carelens.plans.labels import with_label
from carelens.plans.lookback import WINDOW_MONTHS, Lookback
from carelens.sources.records import Records
from carelens.sources.schemas import DOCUMENT_RULES, FACILITY_RULES, SERVICE_LINE_RULES

VISIT_COUNT_COLUMNS = (
    *(f"encounters_{months}mo" for months in WINDOW_MONTHS),
    "ed_visits_12mo",
    "highrisk_visits_12mo",
    "homeless_facility_visits_12mo",
)
SOCIAL_NEED_FLAGS = {
    f"has_{need}_flag": need
    for need in (rules.HOMELESSNESS, rules.FOOD_INSECURITY, rules.HOUSING_UNSTABLE)
}
# These default to 0 for patients with no fact rows; averages and recency stay null.
ZERO_FILL_COLUMNS = (
    *VISIT_COUNT_COLUMNS,
    *SOCIAL_NEED_FLAGS,
    "unique_diagnoses_count",
    "active_medications_count",
    "abnormal_labs_count_12mo",
    "clinical_notes_count_12mo",
    "highrisk_notes_count_12mo",
)


def visit_type_conditions(records: Records) -> dict[str, Column]:
    """Map each visit type's 12-month count column to its filter condition."""
    return {
        "ed_visits_12mo": rules.is_emergency(),
        "highrisk_visits_12mo": rules.is_listed(records, SERVICE_LINE_RULES),
        "homeless_facility_visits_12mo": rules.is_listed(records, FACILITY_RULES),
    }


def build_encounter_indicators(records: Records, lookback: Lookback) -> DataFrame:
    """Return encounter rows with a 0/1 indicator per visit count, length of stay and recency."""
    admit_date = to_day("admit_date")
    discharge_date = to_day("discharge_date")
    window_conditions = {
        f"encounters_{n}mo": admit_date >= F.col(f"start_{n}mo") for n in WINDOW_MONTHS
    }
    is_recent = window_conditions["encounters_12mo"]
    conditions = window_conditions | {
        name: is_recent & condition
        for name, condition in visit_type_conditions(records).items()
    }
    stay_days = F.when(
        is_recent & lookback.has_happened(discharge_date),
        F.datediff(discharge_date, admit_date),
    )
    return lookback.history(records["encounters"], "admit_date").select(
        *lookback.key,
        # Older encounters only affect recency, so null their IDs to combine them map-side.
        F.when(is_recent, F.col("encounter_id")).alias("encounter_id"),
        *(indicator(condition).alias(name) for name, condition in conditions.items()),
        stay_days.alias("stay_days"),
        indicator(stay_days.isNotNull()).alias("stays"),
        F.datediff("as_of", admit_date).alias("days_ago"),
    )


def utilization_aggregates() -> list[Column]:
    """Return the encounter feature aggregates. Input indicators must count each visit only once."""
    return [
        *(F.sum(name).alias(name) for name in VISIT_COUNT_COLUMNS),
        F.try_divide(F.sum("stay_days"), F.sum("stays")).alias("avg_los_days_12mo"),
        F.min("days_ago").alias("days_since_last_encounter"),
    ]


def social_need_aggregates() -> list[Column]:
    """Return the social need feature aggregates, which consider only active flags."""
    is_active = F.col("is_active")
    return [
        *(
            F.max(indicator(is_active & (F.col("flag_type") == need))).alias(name)
            for name, need in SOCIAL_NEED_FLAGS.items()
        ),
        F.avg(F.when(is_active, F.col("severity_score"))).alias("avg_sdoh_severity"),
    ]


def utilization_features(records: Records, lookback: Lookback) -> DataFrame:
    """Compute distinct visits by window and type, mean length of stay and days since last visit."""
    visits_df = (
        build_encounter_indicators(records, lookback)
        .groupBy(*lookback.key, "encounter_id")
        .agg(
            *(F.max(name).alias(name) for name in VISIT_COUNT_COLUMNS),
            F.sum("stay_days").alias("stay_days"),
            F.sum("stays").alias("stays"),
            F.min("days_ago").alias("days_ago"),
        )
    )
    return visits_df.groupBy(lookback.key).agg(*utilization_aggregates())


def social_features(records: Records, lookback: Lookback) -> DataFrame:
    """Compute indicators for active social needs and the mean severity of all active flags."""
    flags_df = lookback.history(
        records["social_flags"].filter("is_active"), "flag_date"
    )
    return flags_df.groupBy(lookback.key).agg(*social_need_aggregates())


def diagnosis_features(records: Records, lookback: Lookback) -> DataFrame:
    """Count distinct diagnosis codes in the 12-month window."""
    diagnoses_df = lookback.last_year(records["diagnoses"], "diagnosis_date")
    code_count = F.count_distinct("icd10_code")
    return diagnoses_df.groupBy(lookback.key).agg(
        code_count.alias("unique_diagnoses_count")
    )


def medication_features(records: Records, lookback: Lookback) -> DataFrame:
    """Compute the adherence rate and count of active prescriptions."""
    active_df = records["medications"].filter(F.col("status") == rules.ACTIVE_STATUS)
    return (
        lookback.history(active_df, "prescription_date")
        .groupBy(lookback.key)
        .agg(
            F.avg(F.col("adherence_flag").cast("int")).alias(
                "medication_adherence_rate"
            ),
            F.count_distinct("medication_id").alias("active_medications_count"),
        )
    )


def lab_features(records: Records, lookback: Lookback) -> DataFrame:
    """Count abnormal lab results in the 12-month window."""
    abnormal_df = lookback.last_year(
        records["labs_vitals"].filter("is_abnormal"), "lab_date"
    )
    return abnormal_df.groupBy(lookback.key).agg(
        F.count("*").alias("abnormal_labs_count_12mo")
    )


def note_features(records: Records, lookback: Lookback) -> DataFrame:
    """Count distinct notes in the 12-month window, in total and for high-risk document types."""
    notes_df = (
        lookback.last_year(records["clinical_notes"], "note_date")
        .withColumn("listed", rules.is_listed(records, DOCUMENT_RULES))
        .groupBy(*lookback.key, "note_id")
        .agg(F.bool_or("listed").alias("listed"))
    )
    return notes_df.groupBy(lookback.key).agg(
        F.count("*").alias("clinical_notes_count_12mo"),
        F.count_if("listed").alias("highrisk_notes_count_12mo"),
    )


FEATURE_GROUPS = (
    utilization_features,
    social_features,
    diagnosis_features,
    medication_features,
    lab_features,
    note_features,
)


def build_features(records: Records, lookback: Lookback) -> DataFrame:
    """Build one row per patient and date, with ``as_of`` and the 26 feature columns."""
    # Age is the difference in calendar years, so it is one too high before the birthday.
    age = F.year("as_of") - F.year("dob")
    demographics_df = lookback.attach(records["patients"]).select(
        "as_of",
        "patient_id",
        "dob",
        age.alias("age"),
        "gender",
        "current_zip",
        "insurance_status",
    )
    features_df = rules.with_zip_risk(demographics_df, records["config_risk_zipcodes"])
    for build_feature_group in FEATURE_GROUPS:
        features_df = features_df.join(
            build_feature_group(records, lookback), lookback.key, "left"
        )
    return features_df.fillna(0, subset=ZERO_FILL_COLUMNS)


def with_historical_score(
    df: DataFrame, scores_df: DataFrame, lookback: Lookback
) -> DataFrame:
    """Add the patient's stored score and category, or nulls if none is visible at ``as_of``."""
    historical_df = scores_df.select(
        "patient_id", "risk_score", "risk_category", "prediction_date"
    )
    is_visible = lookback.has_happened(to_day("prediction_date"))
    return df.join(historical_df, "patient_id", "left").select(
        *df.columns,
        F.when(is_visible, F.col("risk_score")).alias("historical_risk_score"),
        F.when(is_visible, F.col("risk_category")).alias("historical_risk_category"),
    )


def build_training_data(records: Records, lookback: Lookback) -> DataFrame:
    """Return ``as_of`` and the 29 training columns: features, historical score and label."""
    df = build_features(records, lookback)
    df = with_historical_score(df, records["patient_risk_scores"], lookback)
    df = with_label(df, records, lookback)
    return df.select("as_of", *(name for name in df.columns if name != "as_of"))


def get_recent_emergency_patients(
    encounters_df: DataFrame, as_of: date, days: int = 30
) -> DataFrame:
    """Return the patient ID of each emergency admission in the ``days`` days before ``as_of``."""
    is_recent = to_day("admit_date").between(
        as_of - timedelta(days), as_of - timedelta(1)
    )
    return encounters_df.filter(rules.is_emergency() & is_recent).select("patient_id")
