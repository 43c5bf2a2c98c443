"""Tests for joins against lookup tables that are too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from carelens.operators import bloom, joins
from carelens.operators.joins import LookupTable
from carelens.session import create_literal_df
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("key_type", ["long", "int"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_matches_plain_join(spark, setting, how, key_type, monkeypatch):
    setting("spark.carelens.broadcastRows", 0)
    # Shrink the Bloom filter to force many false positives.
    monkeypatch.setattr(bloom, "BLOCK_BITS", 1)
    keys = [*range(-50, 900), *[3] * 200, *[4] * 200, None, None]
    left_df = create_literal_df(spark, enumerate(keys), "id int, key long")
    lookup_rows = [
        *((n, str(n)) for n in range(0, 600, 3)),
        (3, "again"),
        (None, "null"),
    ]
    lookup_df = create_literal_df(spark, lookup_rows, f"key {key_type}, value string")
    actual_df = LookupTable(lookup_df, "key").join(left_df, how)
    expected_df = left_df.join(lookup_df, "key", how)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df.collect())


@pytest.mark.parametrize(
    "how, n_rows", [("left_semi", 600_000), ("left_anti", 2_400_000)]
)
def test_bloom_filter_prunes_most_unmatched_rows_before_shuffle(
    spark, monkeypatch, how, n_rows
):
    shuffled_row_counts = []
    original_spread_join = joins.spread_join

    def spread_join_spy(df, *args, **kwargs):
        shuffled_row_counts.append(df.count())
        return original_spread_join(df, *args, **kwargs)

    monkeypatch.setattr(joins, "spread_join", spread_join_spy)
    df = spark.range(3_000_000)
    assert (
        LookupTable(df.filter(F.col("id") % 5 == 0), "id").join(df, how).count()
        == n_rows
    )
    assert 600_000 <= shuffled_row_counts[0] < 601_000


def test_bloom_filter_with_ten_million_keys_has_bounded_size_and_few_false_positives(
    spark,
):
    blocks_df = bloom.build_bloom_filter(spark.range(10_000_000), "id")
    false_positives_df, _ = bloom.split_by_filter(
        spark.range(-100_000, 0), "id", blocks_df
    )
    assert (
        blocks_df.count() <= 2 ** bloom.BLOCK_BITS and false_positives_df.count() < 1000
    )
