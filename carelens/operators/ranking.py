"""Top-k selection per group and deduplication of record versions by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    rows: DataFrame,
    group_by: Sequence[str | Column],
    order_by: Sequence[str | Column],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark applies the limit both before and after the shuffle, so even the largest group shuffles
    only ``k`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= k)


def first_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(rows, group_by, order_by, 1, rank="_rank").drop("_rank")


def _deduplicate_by_key(
    rows: DataFrame, key: str, direction: Callable[[str], Column]
) -> DataFrame:
    """Keep one row per key by load time, then content, so the result ignores arrival order."""
    content_cols = [name for name in rows.columns if name not in (key, "created_at")]
    order_by = [direction(name) for name in ("created_at", *content_cols)]
    # IDs often share a prefix, so sorting by their hash first is much faster.
    hashed_df = rows.withColumn("_hash", F.hash(key))
    return first_per_group(hashed_df, ["_hash", key], order_by).drop("_hash")


def latest_versions(rows: DataFrame, key: str) -> DataFrame:
    """Return the latest record for each key, with all columns unchanged. Nulls sort last."""
    return _deduplicate_by_key(rows, key, F.desc_nulls_last)


def first_versions(rows: DataFrame, key: str) -> DataFrame:
    """Return the earliest record for each key, with all columns unchanged. Nulls sort last."""
    return _deduplicate_by_key(rows, key, F.asc_nulls_last)


def superseding_versions(
    arrivals: DataFrame,
    rivals: DataFrame,
    key: str,
    choose: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Return the incoming rows to upsert: new keys and rows ``choose`` prefers to the stored row.

    ``rivals`` holds the stored rows whose keys appear in ``arrivals``. Exact duplicates of stored
    rows are excluded, so replaying a load returns no rows.
    """
    # _stored is the last column, so it only breaks ties between identical rows. Nulls sort last.
    rivals = rivals.select(*arrivals.columns, F.lit(True).alias("_stored"))
    deduplicated_df = choose(
        arrivals.unionByName(rivals, allowMissingColumns=True), key
    )
    return deduplicated_df.filter(F.col("_stored").isNull()).drop("_stored")
