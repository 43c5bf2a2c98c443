"""Rules for mapping a risk score to a category.

Two rules are in use. They differ for scores that are exactly on a threshold, missing or out of
range. Published scores use ``risk_category``.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Risk categories and the score thresholds between them.
LOW_RISK = "LOW_RISK"
MED_RISK = "MED_RISK"
HIGH_RISK = "HIGH_RISK"
LOW_CUT, HIGH_CUT = 0.3, 0.7

SQL_FUNCTION = "fn_categorize_risk_score"


def is_valid_score(score: Column) -> Column:
    """Check whether a score is in [0, 1]. Null and NaN are not valid."""
    return score.between(0.0, 1.0)


def is_high_risk(score: Column) -> Column:
    """Check whether a score is valid and in the high-risk category."""
    return (score > HIGH_CUT) & (score <= 1.0)


def risk_category(score: Column) -> Column:
    """Return the published category (inclusive upper bounds), or null for an invalid score."""
    band = (
        F.when(score <= LOW_CUT, LOW_RISK)
        .when(score <= HIGH_CUT, MED_RISK)
        .otherwise(HIGH_RISK)
    )
    return F.when(is_valid_score(score), band)


def interval_band(score: Column) -> Column:
    """Return the published category using left-open intervals, so a score of 0 maps to null."""
    return F.when(score > 0.0, risk_category(score))


def _threshold_band_sql(score_expr: str) -> str:
    return (
        f"if({score_expr} < {LOW_CUT}D, '{LOW_RISK}', "
        f"if({score_expr} < {HIGH_CUT}D, '{MED_RISK}', '{HIGH_RISK}'))"
    )


def threshold_band(column: str) -> Column:
    """Apply the analysts' rule: lower bounds are inclusive, and a missing score is high risk."""
    return F.expr(_threshold_band_sql(f"`{column}`"))


def register_threshold_band(spark: SparkSession) -> None:
    """Register ``threshold_band`` as the SQL function ``fn_categorize_risk_score(score)``."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {SQL_FUNCTION}(score DOUBLE) "
        f"RETURNS STRING RETURN {_threshold_band_sql('score')}"
    )
