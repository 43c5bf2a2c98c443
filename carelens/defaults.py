"""Defaults for the baseline reporting period, and run time helpers.

In the Python API, as-of dates default to the baseline period, which is used to compare results
across releases. The CLI has no such defaults. A job that writes to an output folder uses the
current time unless it is given a run time.
"""

from datetime import date, datetime

from pyspark.sql import SparkSession

TRAINING_DATE = date(2024, 5, 31)
SCORING_DATE = date(2024, 8, 31)
OBSERVED_THROUGH = date(2024, 11, 30)
RUN_TIME = datetime(2025, 4, 1, 12)
MODEL_VERSION = "v1.0"


def get_current_time(spark: SparkSession) -> datetime:
    """Return the current time in the session time zone."""
    return spark.sql("SELECT localtimestamp()").first()[0]


def resolve_run_time(
    spark: SparkSession, run_time: datetime | None, output: str | None
) -> datetime:
    """Return ``run_time``, defaulting to now, or to ``RUN_TIME`` for a trial run with no output."""
    return run_time or (get_current_time(spark) if output else RUN_TIME)
