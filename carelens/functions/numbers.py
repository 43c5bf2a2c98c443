"""Null-aware arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def nan_to_null(value: Column) -> Column:
    """Cast a value to double and replace NaN with null."""
    return F.nanvl(value.cast("double"), F.lit(None))


def signed_log(value: Column) -> Column:
    """Compute ``sign(x) * ln(1 + |x|)`` to compress extreme values."""
    return F.signum(value) * F.log1p(F.abs(value))
