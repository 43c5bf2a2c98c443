"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998) using count table joins.

A byte n-gram is packed into one integer with its first byte least significant. The low bytes are
therefore its context, and a right shift by one byte gives the next lower-order n-gram. A context
has at most 256 continuations and an n-gram at most 256 left extensions, so no window or join in
this module can have a hot key.
"""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.session import materialize

ALPHABET_SIZE = 256

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or regular to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def estimate_discounts(count_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate an order's three discounts from how many n-grams occur 1, 2, 3 and 4 times."""
    if not all(count_of_counts.get(count) for count in (1, 2, 3, 4)):
        return FALLBACK_DISCOUNTS
    y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    estimates = tuple(
        k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k] for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def probabilities(counts: DataFrame, queries: DataFrame, order: int) -> DataFrame:
    """Return the ``probability`` of the last byte of each queried ``gram``, given its context.

    ``counts`` holds ``gram`` and ``count`` for the highest order. Lower orders use continuation
    counts (the number of distinct preceding bytes). Empty ``counts`` give a uniform distribution.
    """
    query_counts = queries.select(
        "gram", F.lit(0).alias("count"), F.lit(True).alias("wanted")
    )
    combined = counts.withColumn("wanted", F.lit(False)).unionByName(query_counts)
    is_queried = F.max("wanted").alias("wanted")
    tables = {
        order: combined.groupBy("gram").agg(F.sum("count").alias("count"), is_queried)
    }
    for n in range(order - 1, 0, -1):
        by_suffix = tables[n + 1].groupBy(F.shiftright("gram", 8).alias("gram"))
        tables[n] = by_suffix.agg(
            F.count_if(F.col("count") > 0).alias("count"), is_queried
        )
    tables_with_order = (table.withColumn("n", F.lit(n)) for n, table in tables.items())
    ngrams = materialize(functools.reduce(DataFrame.union, tables_with_order))

    histogram = (
        ngrams.filter(F.col("count").between(1, 4))
        .groupBy("n", "count")
        .count()
        .collect()
    )
    smoothed = None
    for n in range(1, order + 1):
        count_of_counts = {
            count: frequency
            for ngram_order, count, frequency in histogram
            if ngram_order == n
        }
        smoothed = _interpolate_order(
            ngrams.filter(F.col("n") == n),
            n,
            estimate_discounts(count_of_counts),
            smoothed,
        )
    return smoothed


def _interpolate_order(
    ngrams: DataFrame,
    n: int,
    discounts: tuple[float, ...],
    lower_order_probs: DataFrame | None,
) -> DataFrame:
    """Discount one order's counts and redistribute that mass using the next lower order."""
    context_window = Window.partitionBy(
        F.col("gram").bitwiseAND(ALPHABET_SIZE ** (n - 1) - 1)
    )
    discount = F.lit([0.0, *discounts])[F.least("count", F.lit(3)).cast("int")]
    ngrams = ngrams.select(
        "gram",
        F.shiftright("gram", 8).alias("suffix"),
        (F.col("count") - discount).alias("kept"),
        F.sum(discount).over(context_window).alias("freed"),
        F.sum("count").over(context_window).alias("total"),
        "wanted",
    ).filter("wanted")
    if lower_order_probs is None:
        ngrams = ngrams.withColumn("lower", F.lit(1 / ALPHABET_SIZE))
    else:
        suffix_probs = lower_order_probs.toDF("suffix", "lower")
        # Unigrams and bigrams are safe to broadcast: there are at most 65,536 byte bigrams.
        ngrams = ngrams.join(
            F.broadcast(suffix_probs) if n - 1 <= 2 else suffix_probs, "suffix"
        )
    interpolated = F.try_divide(
        F.col("kept") + F.col("freed") * F.col("lower"), "total"
    )
    return ngrams.select("gram", F.coalesce(interpolated, "lower").alias("probability"))
