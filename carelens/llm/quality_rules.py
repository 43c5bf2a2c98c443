"""Quality rules: two fixed thresholds and an isolation forest over per-document statistics.

Hand-tuned thresholds on every statistic do not generalise across corpora. Instead, the forest is
trained on documents labelled good, and its anomaly threshold is calibrated on all labelled ones.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.arrays import (
    GOLDEN_GAMMA,
    interval_mask,
    offsets_to_row_indices,
    row_sums,
)
from carelens.llm.batches import map_texts
from carelens.llm.isolation_forest import IsolationForest
from carelens.llm.words import Words, sequence_hashes, split_words
from carelens.operators.joins import LookupTable
from carelens.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

# The characters counted as symbols, capitals and exclamations.
COUNTED_CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_exclamations": b"!?",
}
STATISTICS = ["n_words", "word_chars", "n_lines", "n_dup_lines", "n_repeat_words"]

TREES, ROWS_PER_TREE = 100, 256

# Number of score bins used for calibration, which bounds the data collected to the driver.
SCORE_STEPS = 1000


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Count the words, lines, repeats and special characters per text; a null text gives zeros.

    Words are split on ASCII whitespace and ``word_chars`` counts their code points. Blank lines are
    ignored, and ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words`` counts the
    words in trigrams that occur more than once in the text. ``base_failed`` flags texts with fewer
    than fifty words, or in which more than half of the words are repeats.
    """
    schema = ", ".join(f"{name} long" for name in [*STATISTICS, *COUNTED_CHARACTERS])
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    return map_texts(docs, _compute_text_statistics, schema).withColumn(
        "base_failed", base_failed
    )


def evaluate_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    n_trees: int = TREES,
    rows_per_tree: int = ROWS_PER_TREE,
    seed: int = 0,
) -> DataFrame:
    """Return the ``compute_rule_statistics`` columns plus ``anomaly``, ``threshold`` and ``kept``.

    ``labels`` holds ``doc_id`` and ``quality``, 1 for good and 0 for bad. Null labels are ignored,
    and conflicts resolve to the lowest label. The forest is trained on at most ``n_trees`` times
    ``rows_per_tree`` good documents that pass the fixed rules; with fewer than two, every anomaly
    score is 0. The threshold minimises misclassifications over all labelled documents that pass
    those rules. Documents exactly at the threshold are kept.
    """
    statistics = materialize(compute_rule_statistics(docs))
    resolved_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good")).dropna()
    )
    labelled = LookupTable(resolved_labels, "doc_id").join(
        statistics.filter(~F.col("base_failed"))
    )

    shuffled = labelled.filter("good").orderBy(
        F.xxhash64("doc_id", F.lit(seed)), _features()
    )
    sample = (
        shuffled.select(_features()).limit(n_trees * rows_per_tree).toArrow().column(0)
    )
    anomaly_score = F.lit(0.0)
    if len(sample) > 1:
        forest = IsolationForest.grow(
            _to_feature_matrix(sample.combine_chunks()), n_trees, rows_per_tree, seed
        )

        @F.arrow_udf("double")
        def score_anomalies(features: pa.Array) -> pa.Array:
            return pa.array(forest.scores(_to_feature_matrix(features)))

        anomaly_score = score_anomalies(_features())

    threshold = _find_best_threshold(
        labelled.select(anomaly_score.alias("anomaly"), "good")
    )
    scored_docs = statistics.withColumns(
        {"anomaly": anomaly_score, "threshold": F.lit(threshold)}
    )
    return scored_docs.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly") <= threshold)
    )


def _features() -> Column:
    """Build the feature vector from ratios that are independent of text length."""
    ratios = [
        ("word_chars", "n_words"),
        ("n_repeat_words", "n_words"),
        ("n_dup_lines", "n_lines"),
        *((name, "word_chars") for name in COUNTED_CHARACTERS),
    ]
    return F.array(*(F.zeroifnull(F.try_divide(num, denom)) for num, denom in ratios))


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def _find_best_threshold(scored_docs: DataFrame) -> float:
    """Return the median of the minimum-error thresholds, or 1 if no document is labelled bad."""
    histogram = np.zeros((2, SCORE_STEPS + 1), np.int64)
    score_bin = F.ceil(F.col("anomaly") * SCORE_STEPS)
    for is_good, bin_index, count in (
        scored_docs.groupBy("good", score_bin).count().collect()
    ):
        histogram[int(is_good), bin_index] = count
    bad_accepted, good_accepted = histogram.cumsum(axis=1)
    if not bad_accepted[-1]:
        return 1.0
    errors = bad_accepted + good_accepted[-1] - good_accepted
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / SCORE_STEPS)


def _compute_text_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    raw_bytes = words.data.tobytes()

    def count_bytes(byte_values):
        mask = raw_bytes.translate(bytes(value in byte_values for value in range(256)))
        positions = np.flatnonzero(np.frombuffer(mask, bool))
        return np.diff(np.searchsorted(positions, words.text_offsets))

    continuation_bytes = count_bytes(range(0x80, 0xC0))
    word_chars = row_sums(words.ends - words.starts, words.offsets) - continuation_bytes
    char_counts = map(count_bytes, COUNTED_CHARACTERS.values())
    return [
        words.counts,
        word_chars,
        *_count_lines(texts, words),
        _count_repeated_words(words),
        *char_counts,
    ]


def _count_lines(texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    lines = split_words(texts, rb"\n")
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    row_indices = offsets_to_row_indices(lines.offsets)[has_words]
    _, first_indices = np.unique(
        lines.hashes()[has_words] + row_indices.view(np.uint64) * GOLDEN_GAMMA,
        return_index=True,
    )
    n_lines = np.bincount(row_indices, minlength=len(texts))
    return n_lines, n_lines - np.bincount(
        row_indices[first_indices], minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.windows(REPEAT_WINDOW)
    row_indices = offsets_to_row_indices(words.offsets)[starts].view(np.uint64)
    keys = (
        sequence_hashes(words.hashes(), starts, REPEAT_WINDOW)
        + row_indices * GOLDEN_GAMMA
    )
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeat_starts = starts[counts[inverse] > 1]
    return row_sums(
        interval_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.starts)),
        words.offsets,
    )
