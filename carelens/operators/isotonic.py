"""Exact isotonic regression of an outcome on a score, for any number of groups at once."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators.metrics import count_labels_by_score
from carelens.operators.ordered import running_max, with_running_aggregates


def _pool_violators(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run the pool adjacent violators algorithm (PAVA) on a sorted partition.

    Adjacent blocks in a group are merged until their outcome rates are strictly increasing. Each
    block is ``(group, min score, positives, negatives)``. Rates are compared as exact fractions.
    """
    blocks, schema = [], None
    for batch in batches:
        schema = batch.schema
        for group, score, positives, negatives in zip(*batch.to_pydict().values()):
            while blocks:
                prev_group, prev_score, prev_positives, prev_negatives = blocks[-1]
                if (
                    prev_group != group
                    or prev_positives * negatives < positives * prev_negatives
                ):
                    break
                blocks.pop()
                score = prev_score
                positives = positives + prev_positives
                negatives = negatives + prev_negatives
            blocks.append((group, score, positives, negatives))
    if blocks:
        yield pa.record_batch(list(zip(*blocks)), schema=schema)


def with_isotonic_fit(
    df: DataFrame, group_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Add the non-decreasing least-squares fit of ``outcome`` on ``risk_score`` per ``group_col``.

    Adjacent violators can be pooled in any order, so each score range is pooled independently and
    only a group's remaining blocks are shuffled to a single task. Their rates are distinct
    fractions, so ``n`` rows yield at most about ``n ** (2 / 3)`` blocks, and far fewer when
    outcomes are noisy.
    """
    counts_df = count_labels_by_score(df, [group_col])

    def pool_partitions(partitioned_df):
        sorted_df = partitioned_df.sortWithinPartitions(group_col, "risk_score")
        return sorted_df.mapInArrow(_pool_violators, counts_df.schema)

    blocks_df = pool_partitions(
        pool_partitions(
            counts_df.repartitionByRange(group_col, "risk_score")
        ).repartition(group_col)
    )
    rate = F.col("positives") / (F.col("positives") + F.col("negatives"))
    steps_df = blocks_df.select(group_col, "risk_score", rate.alias("_step"))

    # The step function is increasing, so a row's fitted value is the maximum of the preceding steps.
    combined_df = df.unionByName(steps_df, allowMissingColumns=True)
    order_by = ["risk_score", F.asc_nulls_last("_step"), id_col]
    fitted_df = with_running_aggregates(
        combined_df, [group_col], order_by, {output_col: running_max("_step")}
    )
    return fitted_df.filter(F.col("_step").isNull()).drop("_step")
