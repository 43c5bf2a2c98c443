"""Table-driven rules: a rule fires when a value exactly matches a key in its rule table.

Rule tables are maintained by hand and may contain duplicate keys, which never cause join fan-out.
No broadcast hints are used: Spark auto-broadcasts the tables based on their size statistics.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.numbers import indicator
from carelens.sources.records import Records
from carelens.sources.schemas import (
    DOCUMENT_RULES,
    ENCOUNTERS,
    FACILITY_RULES,
    NOTES,
    PATIENTS,
    SERVICE_LINE_RULES,
    ZIP_RULES,
    Table,
)

# Maps each rule table to the table and column its key is matched against.
RULE_TARGETS = {
    ZIP_RULES: (PATIENTS, "current_zip"),
    FACILITY_RULES: (ENCOUNTERS, "facility_name"),
    SERVICE_LINE_RULES: (ENCOUNTERS, "service_line"),
    DOCUMENT_RULES: (NOTES, "note_type"),
}

# Source system values with special meaning.
EMERGENCY = "Emergency"
ACTIVE_STATUS = "active"
HOMELESSNESS = "homelessness"
FOOD_INSECURITY = "food_insecurity"
HOUSING_UNSTABLE = "housing_unstable"


def is_emergency() -> Column:
    """Return whether an encounter took place in the emergency department."""
    return F.col("service_line") == EMERGENCY


def is_listed(records: Records, rule_table: Table) -> Column:
    """Return whether the row's value appears in the rule table. The result is never null."""
    _, target_col = RULE_TARGETS[rule_table]
    is_match = F.col(target_col).isin(records[rule_table.name].select(rule_table.key))
    return F.coalesce(is_match, F.lit(False))


def with_zip_risk(df: DataFrame, zip_rules: DataFrame) -> DataFrame:
    """Add a high-risk flag and the maximum risk weight (default 0) for ``current_zip``."""
    weights = zip_rules.groupBy("zipcode").agg(
        F.max("risk_weight").alias("listed_weight")
    )
    return df.join(weights, F.col("current_zip") == F.col("zipcode"), "left").select(
        *df.columns,
        indicator(F.col("zipcode").isNotNull()).alias("is_high_risk_zip"),
        F.coalesce("listed_weight", F.lit(0.0)).alias("zip_risk_weight"),
    )
