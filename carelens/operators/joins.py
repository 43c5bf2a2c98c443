"""Joins that handle key skew on the large side."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.bloom import build_bloom_filter, split_by_filter
from carelens.session import create_literal_df, materialize, get_int_setting

# Keys with more rows than this are salted across multiple tasks.
HOT_KEY_ROWS_SETTING = "spark.carelens.hotKeyRows"
HOT_KEY_ROWS = 25_000
# Key sets larger than this are shuffled rather than broadcast.
BROADCAST_ROWS_SETTING = "spark.carelens.broadcastRows"
BROADCAST_ROWS = 500_000

# Only the most frequent keys are salted; any key beyond this limit has under 0.01% of the rows.
MAX_HOT_KEYS = 10_000
MAX_PIECES = 10_000


def spread_join(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    how: str,
    *,
    salt: Iterable[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``other``, which has few rows per key, salting the hot keys of ``rows``.

    A hot key's rows are bucketed by a hash of the ``salt`` columns, and only the matching rows of
    ``other`` are replicated, once per bucket. ``how`` must be an inner, left, semi or anti join.
    Keys are counted in ``rows``, or in ``like``, an optional cheaper DataFrame with the same keys.
    """
    rows_per_bucket = get_int_setting(rows, HOT_KEY_ROWS_SETTING, HOT_KEY_ROWS)
    hot_keys_df = (
        (rows if like is None else like)
        .groupBy(F.col(key).alias("_hot_key"))
        .agg(
            F.least(F.ceil(F.count("*") / rows_per_bucket), F.lit(MAX_PIECES)).alias(
                "_pieces"
            )
        )
        .filter(F.col("_pieces") > 1)
        .orderBy(F.desc("_pieces"), "_hot_key")
        .limit(MAX_HOT_KEYS)
    )
    num_buckets = F.coalesce("_pieces", F.lit(1))

    def with_salt_bucket(df, bucket):
        joined_df = df.join(
            F.broadcast(hot_keys_df), F.col(key).eqNullSafe(F.col("_hot_key")), "left"
        )
        return joined_df.select(*df.columns, bucket.alias("_piece"))

    salted_df = with_salt_bucket(rows, F.pmod(F.xxhash64(*salt), num_buckets))
    replicated_df = with_salt_bucket(
        other, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    # Force a sort-merge join: Spark underestimates rows with arrays and could broadcast either side.
    return salted_df.join(replicated_df.hint("merge"), [key, "_piece"], how).drop(
        "_piece"
    )


class LookupTable:
    """A lookup table that is counted once and broadcast in joins only if it is small.

    For a larger table, a Bloom filter is broadcast instead and only possible matches are shuffled.
    For wide rows, set ``row_weight`` to count each as that many rows toward the broadcast limit.
    """

    def __init__(self, table: DataFrame, key: str, row_weight: int = 1):
        self.table, self.key = materialize(table), key
        self.size = self.table.count()
        broadcast_limit = get_int_setting(table, BROADCAST_ROWS_SETTING, BROADCAST_ROWS)
        self._is_small = self.size * row_weight <= broadcast_limit

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table, which should have few rows per key."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a lookup is an inner, left, left_semi or left_anti join, not {how}"
            )
        return self._join(rows, self.table, how)

    def _join(self, rows: DataFrame, table: DataFrame, how: str) -> DataFrame:
        if self._is_small:
            return rows.join(F.broadcast(table), self.key, how)
        salt_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
        if dict(rows.dtypes)[self.key] != dict(table.dtypes)[self.key]:
            return spread_join(rows, table, self.key, how, salt=salt_cols)
        candidates_df, unmatched_df = split_by_filter(rows, self.key, self._filter)
        joined_df = spread_join(candidates_df, table, self.key, how, salt=salt_cols)
        if how in ("inner", "left_semi"):
            return joined_df
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)

    @cached_property
    def _filter(self) -> DataFrame:
        return materialize(build_bloom_filter(self.table, self.key))


class KeySet(LookupTable):
    """A set of distinct join keys. Its size affects the join strategy but never the result."""

    def __init__(self, ids: DataFrame):
        [key] = ids.columns
        super().__init__(ids, key)
        self.ids = self.table

    def restrict(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return self.join(rows, "left_semi").select(rows.columns)

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        return self.join(rows, "left_anti").select(rows.columns)

    def enclosing_ranges(self, max_ranges: int = 16) -> Column:
        """Return a range predicate covering all keys, for Parquet data skipping on sorted tables."""
        if not self._is_small:
            return F.lit(True)

        def build_predicate(keys, num_ranges):
            mid = len(keys) // 2
            if num_ranges < 2 or not mid:
                return F.col(self.key).between(keys[0].as_py(), keys[-1].as_py())
            return build_predicate(keys[:mid], num_ranges // 2) | build_predicate(
                keys[mid:], num_ranges // 2
            )

        keys = self.ids.dropna().toArrow()[self.key].sort()
        return build_predicate(keys, max_ranges) if len(keys) else F.lit(False)

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a flag column ``name`` that is true if the key is in the set and null otherwise."""
        flagged_ids = self.ids.withColumn(name, F.lit(True))
        return self._join(rows, flagged_ids, "left").select(*rows.columns, name)


class Cohort(KeySet):
    """A set of patients, given as IDs or as a DataFrame with a ``patient_id`` column.

    IDs are deduplicated and treated as literals, even if they contain special characters. An empty
    cohort matches no patients.
    """

    def __init__(self, spark: SparkSession, members: DataFrame | Iterable[str]):
        if isinstance(members, str):
            raise TypeError("a cohort is a list or table of ids, not one id")
        if not isinstance(members, DataFrame):
            members = create_literal_df(spark, zip(members), "patient_id string")
        super().__init__(members.select("patient_id").dropna().distinct())
