"""Build and standardize the numeric model inputs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import compress

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.defaults import SCORING_DATE, TRAINING_DATE
from carelens.plans.features import build_training_data
from carelens.plans.labels import LABEL_COLUMN
from carelens.plans.lookback import Lookback
from carelens.session import materialize, repartition_for_compute
from carelens.sources.records import Records, open_records

# Any training column not listed below is a model input, so new features are used automatically.
DESCRIPTIVE_COLUMNS = (
    "dob",
    "gender",
    "current_zip",
    "insurance_status",
    "historical_risk_category",
)
NON_INPUTS = ("as_of", "patient_id", *DESCRIPTIVE_COLUMNS, LABEL_COLUMN)


def get_input_columns(rows: DataFrame) -> list[str]:
    """Return the names of the model input columns, in schema order."""
    return [name for name in rows.columns if name not in NON_INPUTS]


def fill_missing_with_zero(rows: DataFrame) -> DataFrame:
    """Cast every input column to double and replace null or NaN with 0."""
    fill_exprs = {
        c: f"coalesce(nanvl(double(`{c}`), NULL), 0D) AS `{c}`"
        for c in get_input_columns(rows)
    }
    return rows.selectExpr(*(fill_exprs.get(name, name) for name in rows.columns))


def build_matrix_rows(records: Records, dates: Sequence[date]) -> DataFrame:
    """Return ``as_of``, ``patient_id``, the point-in-time inputs and the label for every date."""
    df = build_training_data(records, Lookback(dates, point_in_time=True))
    return fill_missing_with_zero(df.drop(*DESCRIPTIVE_COLUMNS))


def materialize_matrices(records: Records, *dates: date) -> list[DataFrame]:
    """Return one feature matrix per date, computed in a single pass and materialized for reuse."""
    df = materialize(
        repartition_for_compute(build_matrix_rows(records, dates), "patient_id")
    )
    return [df.filter(F.col("as_of") == as_of) for as_of in dates]


@dataclass(frozen=True)
class Scaling:
    """Input names in model order, with their training means and standard deviations."""

    names: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, matrix: DataFrame) -> "Scaling":
        """Compute population statistics. Constant inputs are centred exactly and left unscaled."""
        names = get_input_columns(matrix)
        if matrix.isEmpty():
            return cls(tuple(names), (0.0,) * len(names), (1.0,) * len(names))
        summarizer = Summarizer.metrics("count", "min", "max", "mean", "variance")
        summary = summarizer.summary(array_to_vector(F.array(names)))
        [(count, *vectors)] = matrix.select(summary).first()
        minimum, maximum, mean, variance = (vector.toArray() for vector in vectors)
        if infinite := list(compress(names, ~np.isfinite(mean + variance))):
            raise ValueError(
                f"inputs with infinite values cannot be scaled: {', '.join(infinite)}"
            )
        means = np.where(minimum == maximum, minimum, mean)
        stddevs = np.where(
            minimum == maximum, 1.0, np.sqrt(variance * (count - 1) / count)
        )
        return cls(tuple(names), tuple(means.tolist()), tuple(stddevs.tolist()))

    def z_values(self) -> dict[str, Column]:
        """Return a z-score expression for each input."""
        return {
            name: F.expr(f"(`{name}` - {mean!r}D) / {stddev!r}D")
            for name, mean, stddev in zip(self.names, self.means, self.deviations)
        }

    def array(self, precision: str = "float") -> Column:
        """Return the standardized inputs as an array column.

        The low-order bits of a mean depend on summation order. Casting to single precision drops
        them, so they cannot send the same patient down different branches of a tree.
        """
        return F.array(*self.z_values().values()).cast(f"array<{precision}>")

    def vector(self, precision: str = "float") -> Column:
        """Return ``array`` as an MLlib vector column."""
        return array_to_vector(self.array(precision))


def feature_matrix(
    spark: SparkSession, folder: str, as_of: date = TRAINING_DATE
) -> DataFrame:
    """Return each patient's 22 model inputs and label, with missing values set to 0."""
    return build_matrix_rows(open_records(spark, folder), [as_of]).drop("as_of")


def standardized_features(
    spark: SparkSession,
    folder: str,
    training_date: date = TRAINING_DATE,
    scoring_date: date = SCORING_DATE,
) -> DataFrame:
    """Standardize the inputs for both dates using statistics from the training date."""
    df = materialize(
        build_matrix_rows(open_records(spark, folder), [training_date, scoring_date])
    )
    scaling = Scaling.fit(df.filter(F.col("as_of") == training_date))
    return df.withColumns(scaling.z_values()).select(
        "patient_id", "as_of", *scaling.names
    )
