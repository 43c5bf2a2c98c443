"""Skew-tolerant running aggregates over ordered groups.

A standard window sends an entire group to one task. Here, large groups are range-partitioned into
equal-sized ranges. Each range evaluates its own window and merges the result with a small summary
of the preceding ranges. Only the first group in a range can start in an earlier range, so there is
at most one summary per range, regardless of the number of groups.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from carelens.operators.joins import (
    HOT_KEY_ROWS,
    HOT_KEY_ROWS_SETTING,
    KeySet,
    spread_join,
)
from carelens.operators.ranking import top_k_per_group
from carelens.session import materialize, get_int_setting, get_shuffle_partitions

_RANGE_COLUMN = "_range"


class RunningAggregate(NamedTuple):
    """An input value, its aggregate function and a function to merge two partial aggregates."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Define a running sum over the preceding rows, which is 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum over the preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum over the preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    *passes: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add aggregates over the preceding rows in each group, excluding the current row.

    ``order_by`` should be unique within a group. Each pass maps new column names to aggregates and
    may reference columns from earlier passes. Groups are counted first to detect hot keys; all
    other groups use a standard window, with a single shuffle for all passes.
    """
    if not group_by:
        return _with_running_aggregates_by_range(df, group_by, order_by, passes)
    df = materialize(df).withColumn("_key", F.struct(*group_by))
    is_hot_key = F.col("count") > get_int_setting(
        df, HOT_KEY_ROWS_SETTING, HOT_KEY_ROWS
    )
    hot_keys = KeySet(
        df.groupBy(*group_by)
        .count()
        .filter(is_hot_key)
        .select(F.struct(*group_by).alias("_key"))
    )
    unskewed_df = (
        hot_keys.exclude(df).drop("_key") if hot_keys.size else df.drop("_key")
    )
    window = _preceding_rows_frame(Window.partitionBy(*group_by).orderBy(*order_by))
    for aggs in passes:
        exprs = {
            name: agg.aggregate(agg.value).over(window) for name, agg in aggs.items()
        }
        unskewed_df = unskewed_df.withColumns(
            {n: agg.merge(exprs[n], F.lit(None)) for n, agg in aggs.items()}
        )
    if not hot_keys.size:
        return unskewed_df
    return unskewed_df.unionByName(
        _with_running_aggregates_by_range(
            hot_keys.restrict(df).drop("_key"), group_by, order_by, passes
        )
    )


def _with_running_aggregates_by_range(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    passes: Sequence[Mapping[str, RunningAggregate]],
) -> DataFrame:
    df = _assign_ranges(df, group_by, order_by)
    local_window = _preceding_rows_frame(
        Window.partitionBy(*group_by, _RANGE_COLUMN).orderBy(*order_by)
    )
    carryover_window = _preceding_rows_frame(
        Window.partitionBy(*group_by).orderBy(_RANGE_COLUMN)
    )
    for pass_index, aggs in enumerate(passes):
        range_aggs_df = df.groupBy(_RANGE_COLUMN, *group_by).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
        )
        carryover_df = range_aggs_df.withColumn(
            "_carried",
            F.struct(
                *(
                    agg.aggregate(n).over(carryover_window).alias(n)
                    for n, agg in aggs.items()
                )
            ),
        )
        local_df = (df if pass_index else _repartition_by_range_id(df)).withColumns(
            {
                name: agg.aggregate(agg.value).over(local_window)
                for name, agg in aggs.items()
            }
        )
        merged_cols = {
            name: agg.merge(F.col(name), F.col("_carried")[name])
            for name, agg in aggs.items()
        }
        df = (
            _with_carryover(local_df, carryover_df, group_by)
            .withColumns(merged_cols)
            .drop("_carried")
        )
    return df.drop(_RANGE_COLUMN)


def with_row_index(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "position",
) -> DataFrame:
    """Add each row's zero-based index within its group."""
    return with_running_aggregates(
        df, group_by, order_by, {output_col: total(F.lit(1))}
    )


def with_global_rank(
    df: DataFrame, order_by: Mapping[str, Callable[[str], Column]], output_col: str
) -> DataFrame:
    """Sort all rows and add a global rank: 1 plus the number of rows that sort strictly earlier.

    ``order_by`` maps column names to sort directions. Rows are shuffled once, regardless of their
    width, and tied rows are distributed across ranges by input partition ID.
    """

    @F.arrow_udf("long")
    def rank_within_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        offset, last_key, last_rank = 0, None, 0
        for keys in batches:
            is_new_key = np.append(
                keys[0].as_py() != last_key, pc.not_equal(keys[1:], keys[:-1])
            )
            row_indices = offset + np.arange(len(keys))
            ranks = np.maximum.accumulate(np.where(is_new_key, row_indices, last_rank))
            offset = offset + len(keys)
            last_key = keys[-1].as_py()
            last_rank = ranks[-1]
            yield pa.array(ranks)

    sort_cols = [direction(column) for column, direction in order_by.items()]
    rank_key = F.to_json(
        F.array(*(F.col(column).cast("string") for column in order_by))
    )
    ranked_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_cols, "_origin")
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                "_key": rank_key,
                "_before": rank_within_partition.asNondeterministic()(rank_key),
            }
        )
        .withColumn(_RANGE_COLUMN, F.spark_partition_id())
    )
    # One row per range. A tie that starts in an earlier range has the previous range's last key.
    range_window = Window.orderBy(_RANGE_COLUMN)
    tie_window = Window.partitionBy("last._key")
    offsets_df = (
        ranked_df.groupBy(_RANGE_COLUMN)
        .agg(
            F.count("*").alias("size"), F.max(F.struct("_before", "_key")).alias("last")
        )
        .withColumn(
            "_offset",
            F.zeroifnull(F.sum("size").over(_preceding_rows_frame(range_window))),
        )
        .withColumn(
            "start", F.min(F.col("_offset") + F.col("last._before")).over(tie_window)
        )
        .withColumn("_tie", F.lag(F.struct("last._key", "start")).over(range_window))
        .select(_RANGE_COLUMN, "_offset", "_tie")
    )
    tie_start = F.when(F.col("_key") == F.col("_tie._key"), F.col("_tie.start"))
    rank = 1 + F.coalesce(tie_start, F.col("_offset") + F.col("_before"))
    ranked_df = ranked_df.join(F.broadcast(materialize(offsets_df)), _RANGE_COLUMN)
    return ranked_df.select(*df.columns, rank.alias(output_col))


def with_running_k_smallest(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    k: int,
) -> DataFrame:
    """Add the sorted ``k`` smallest preceding values as ``smallest``.

    Also add ``seen``, the count of all preceding values. Rows with a null ``value_col`` contribute
    to neither column, so they can be used to query the running state without changing it.
    """
    df = _assign_ranges(df, group_by, order_by, get_shuffle_partitions(df))
    partition_cols = [*group_by, _RANGE_COLUMN]

    # Only the last group in a range can continue into the next, so this is one row per range.
    last_groups_df = (
        df.groupBy(_RANGE_COLUMN)
        .agg(F.max(F.struct(*group_by)).alias("_last"))
        .select("_last")
    )
    boundary_df = df.join(
        F.broadcast(last_groups_df), F.struct(*group_by) == F.col("_last"), "left_semi"
    )
    # Summarize that group per range as a null-valued count row followed by its k smallest values.
    counts_df = boundary_df.groupBy(*partition_cols).agg(
        F.count(value_col).alias("_values")
    )
    smallest_df = top_k_per_group(
        boundary_df.select(*partition_cols, value_col).dropna(subset=value_col),
        partition_cols,
        [value_col],
        k,
    )
    summary_df = counts_df.unionByName(
        smallest_df.drop("rank"), allowMissingColumns=True
    )
    carryover_window = Window.partitionBy(*group_by).orderBy(
        _RANGE_COLUMN, F.asc_nulls_first(value_col)
    )
    carryover_df = (
        _with_k_smallest(summary_df, carryover_window, value_col, k)
        .withColumn(
            "seen", F.sum("_values").over(_preceding_rows_frame(carryover_window))
        )
        .filter(F.col(value_col).isNull())
        .withColumn("_carried", F.struct("smallest", "seen"))
    )

    local_window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    local_df = _with_k_smallest(
        _repartition_by_range_id(df), local_window, value_col, k
    ).withColumn("seen", F.count(value_col).over(_preceding_rows_frame(local_window)))
    merged_smallest = F.slice(
        F.sort_array(F.concat("smallest", "_carried.smallest")), 1, k
    )
    merged_cols = {
        "smallest": F.coalesce(merged_smallest, "smallest"),
        "seen": F.col("seen") + F.zeroifnull("_carried.seen"),
    }
    return (
        _with_carryover(local_df, carryover_df, group_by)
        .withColumns(merged_cols)
        .drop("_carried", _RANGE_COLUMN)
    )


def exact_median(df: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's exact ``median`` from counts per distinct value, ignoring nulls."""
    counts_df = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    )
    cumulative_df = with_running_aggregates(
        counts_df, group_by, [value_col], {"below": total("count")}
    )
    cumulative_df = cumulative_df.select(
        F.struct(*group_by).alias("group"), value_col, "count", "below"
    )
    midpoints_df = cumulative_df.groupBy("group").agg(
        (F.sum("count") / 2).alias("half")
    )
    spans_midpoint = F.col("half").between(
        F.col("below"), F.col("below") + F.col("count")
    )
    middle_values_df = spread_join(
        cumulative_df, midpoints_df, "group", "inner", salt=[value_col]
    ).filter(spans_midpoint)
    return (
        middle_values_df.groupBy("group")
        .agg(F.avg(value_col).alias("median"))
        .select("group.*", "median")
    )


def _assign_ranges(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    num_ranges: int | None = None,
) -> DataFrame:
    """Assign range IDs, materializing the result so later steps share the same sampled bounds."""
    keys = [*group_by, *order_by]
    partitioned_df = (
        df.repartitionByRange(num_ranges, *keys)
        if num_ranges
        else df.repartitionByRange(*keys)
    )
    return materialize(partitioned_df.withColumn(_RANGE_COLUMN, F.spark_partition_id()))


def _repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Repartition directly by range ID, since hashing would spread ranges unevenly across tasks."""
    return df.repartitionById(get_shuffle_partitions(df), _RANGE_COLUMN)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_carryover(
    df: DataFrame, carryover_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Add ``_carried`` by range and group for groups that start in an earlier range."""
    group_key = F.struct(*group_by) if group_by else F.lit(0)
    continuing_groups_df = (
        carryover_df.withColumn(
            "_previous",
            F.lag(_RANGE_COLUMN).over(
                Window.partitionBy(*group_by).orderBy(_RANGE_COLUMN)
            ),
        )
        .filter(F.col("_previous").isNotNull())
        .select(_RANGE_COLUMN, group_key.alias("_group"), "_carried")
    )
    joined_df = df.join(
        F.broadcast(materialize(continuing_groups_df)), _RANGE_COLUMN, "left"
    )
    group_carryover = F.when(group_key == F.col("_group"), F.col("_carried"))
    return joined_df.select(*df.columns, group_carryover.alias("_carried"))


def _with_k_smallest(
    df: DataFrame, window: WindowSpec, value_col: str, k: int
) -> DataFrame:
    """Add the ``k`` smallest preceding values by chaining ``k`` running minimums over one sort.

    Each value is compared with the current running minimum, and the larger of the two feeds the
    next running minimum. Memory use is ``k`` values per row, regardless of group size.
    """
    min_cols = [f"_place_{n}" for n in range(k)]
    candidate = F.col(value_col)
    for min_col in min_cols:
        df = df.withColumn(
            min_col, F.min(candidate).over(_preceding_rows_frame(window))
        )
        both_non_null = F.col(value_col).isNotNull() & F.col(min_col).isNotNull()
        candidate = F.when(both_non_null, F.greatest(value_col, min_col))
    return df.withColumn("smallest", F.array_compact(F.array(*min_cols))).drop(
        *min_cols
    )
