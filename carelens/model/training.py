"""Prepare a feature matrix for MLlib training."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.model.inputs import Scaling
from carelens.plans.labels import LABEL_COLUMN, with_class_weights
from carelens.session import materialize


def count_labels(df: DataFrame) -> tuple[int, int]:
    """Return the total and positive row counts. Raise ``ValueError`` if a class is missing."""
    n_samples, n_positives = df.agg(
        F.count("*"), F.count_if(F.col(LABEL_COLUMN) == 1)
    ).first()
    if n_positives in (0, n_samples):
        raise ValueError(
            f"training needs both classes, but {n_positives} of {n_samples} labels are positive; "
            "choose a training date at least 90 days before the last recorded encounter"
        )
    return n_samples, n_positives


def partition_for_training(
    df: DataFrame, n_samples: int, min_task_rows: int
) -> DataFrame:
    """Materialize rows in a deterministic order so seeded fits are reproducible on any cluster.

    Each training task also sends a fixed-size summary, so beyond a few partitions the optimal
    partition count grows with the square root of the row count.
    """
    num_partitions = min(
        n_samples // min_task_rows + 1,
        8 * math.ceil(math.sqrt((n_samples + 1) / 100_000)),
    )
    return materialize(
        df.repartition(num_partitions, "patient_id").sortWithinPartitions("patient_id")
    )


@dataclass(frozen=True)
class BalancedExamples:
    """Training data with standardized ``features``, a ``label`` and a class-balancing ``weight``."""

    rows: DataFrame
    size: int
    scaling: Scaling

    @classmethod
    def of(cls, matrix: DataFrame, min_task_rows: int) -> "BalancedExamples":
        """Build training examples. Materialize ``matrix`` first, as it is read several times."""
        n_samples, n_positives = count_labels(matrix)
        scaling = Scaling.fit(matrix)
        weighted_df = with_class_weights(
            matrix, F.lit(n_samples), F.lit(n_positives)
        ).select(
            "patient_id",
            scaling.vector().alias("features"),
            F.col(LABEL_COLUMN).alias("label"),
            "weight",
        )
        return cls(
            partition_for_training(weighted_df, n_samples, min_task_rows),
            n_samples,
            scaling,
        )
