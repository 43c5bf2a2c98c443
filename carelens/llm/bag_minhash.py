"""BagMinHash (Ertl, 2018): signatures that estimate the weighted Jaccard similarity of bags.

Weights are integer counts, and each unit of an element's weight is a level with its own Poisson
point process. Each point is assigned to a random signature slot, which keeps the minimum arrival
time. The probability that the earliest point in the union of two bags belongs to both equals their
weighted Jaccard similarity.

Levels form a binary tree: the ranges 1, 2, 3-4, 5-8 and so on are each simulated as one process at
their combined rate. Random bits select a point's level within the range, and the point is accepted
if that level does not exceed the weight. The number of processes is thus logarithmic in the weight.
A process stops once it passes the signature's maximum value, usually after a single point.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carelens.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
)
from carelens.llm.words import sequence_hashes, split_words

# Times are integer ticks, so their sums do not depend on how many points are drawn per batch.
TICKS_PER_UNIT = 2.0**46
EMPTY_SIGNATURE_VALUE = np.iinfo(np.int64).max
POINTS_PER_BATCH = 1 << 16


class ShingleBags(NamedTuple):
    """The distinct shingle hashes of each text, in ascending order, with their counts."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Hash and count lowercased word n-grams. Texts under ``shingle_size`` words form one shingle."""
    words = split_words(pc.utf8_lower(texts))
    shingle_counts = np.maximum(
        words.counts - shingle_size + 1, np.minimum(words.counts, 1)
    )
    lengths = np.repeat(np.minimum(words.counts, shingle_size), shingle_counts)
    shingles = sequence_hashes(
        words.hashes(), concat_ranges(words.offsets[:-1], shingle_counts), lengths
    )
    ends = np.cumsum(shingle_counts)
    for text_shingles in np.split(shingles, ends[:-1]):
        text_shingles.sort()
    is_run_start = run_start_mask(shingles)
    is_run_start[ends[ends < len(shingles)]] = True
    run_starts = np.flatnonzero(is_run_start)
    offsets = np.searchsorted(run_starts, np.append(0, ends))
    return ShingleBags(
        shingles[run_starts], np.diff(run_starts, append=len(shingles)), offsets
    )


def compute_signatures(bags: ShingleBags, signature_size: int) -> np.ndarray:
    """Return one signature row per bag, filled with ``EMPTY_SIGNATURE_VALUE`` for an empty bag."""
    signatures = np.full((len(bags.offsets) - 1, signature_size), EMPTY_SIGNATURE_VALUE)
    n_subtrees = np.frexp(bags.weights - 1)[1] + 1
    level_offsets = (1 << concat_ranges(0, n_subtrees)) >> 1
    rows = np.repeat(offsets_to_row_indices(bags.offsets), n_subtrees)
    seeds = mix64(np.repeat(bags.elements, n_subtrees) + level_offsets.view(np.uint64))
    rates = np.maximum(level_offsets, 1)
    residual_weights = np.repeat(bags.weights, n_subtrees) - level_offsets
    last_times = np.zeros(len(rows), np.int64)
    n_drawn = 0

    while len(rows):
        n_points = max(1, min(n_drawn, POINTS_PER_BATCH // len(rows)))
        steps = np.arange(n_drawn + 1, n_drawn + n_points + 1, dtype=np.uint64)[:, None]
        random_bits = mix64(seeds + steps * GOLDEN_GAMMA)
        uniform = ((random_bits >> 11).view(np.int64) + 1) * 2.0**-53
        interarrivals = (np.log(uniform) * (-TICKS_PER_UNIT / rates)).astype(np.int64)
        times = last_times + (
            interarrivals.cumsum(axis=0) if n_points > 1 else interarrivals
        )
        random_bits = mix64(random_bits)
        slots = rows * signature_size + (
            (random_bits >> 32) * signature_size >> 32
        ).view(np.int64)
        is_accepted = (random_bits.view(np.int64) & (rates - 1)) < residual_weights
        np.minimum.at(
            signatures.ravel(),
            slots.ravel(),
            np.where(is_accepted, times, EMPTY_SIGNATURE_VALUE).ravel(),
        )

        active = np.flatnonzero(times[-1] < signatures.max(axis=1)[rows])
        rows = rows[active]
        seeds = seeds[active]
        rates = rates[active]
        residual_weights = residual_weights[active]
        last_times = times[-1][active]
        n_drawn = n_drawn + n_points
    return signatures


def compute_parity_bitmaps(bags: ShingleBags, n_words: int) -> np.ndarray:
    """Build a bitmap of ``n_words`` 64-bit words per bag, flipping one bit per unit of weight.

    Shared units cancel, so the Hamming distance between two bitmaps is a lower bound on the number
    of units in which their bags differ (Sandes, Teodoro and Melo, 2020).
    """
    unit_hashes = mix64(
        np.repeat(bags.elements, bags.weights)
        + concat_ranges(0, bags.weights).view(np.uint64)
    )
    rows = np.repeat(offsets_to_row_indices(bags.offsets), bags.weights)
    bitmaps = np.zeros((len(bags.offsets) - 1, n_words), np.uint64)
    word_indices = rows * n_words + ((unit_hashes >> 6) % n_words).view(np.int64)
    np.bitwise_xor.at(bitmaps.ravel(), word_indices, 1 << (unit_hashes & 63))
    return bitmaps


def weighted_jaccard(
    bags: ShingleBags, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact similarity of each pair of bags: sum(min weights) / sum(max weights)."""
    totals = row_sums(bags.weights, bags.offsets)
    intersection = np.zeros(len(left))
    elements = np.split(bags.elements, bags.offsets[1:-1])
    weights = np.split(bags.weights, bags.offsets[1:-1])
    for i, (a, b) in enumerate(zip(left, right)):
        if totals[a] and totals[b]:
            indices = np.searchsorted(elements[a][:-1], elements[b])
            in_both = elements[a][indices] == elements[b]
            intersection[i] = np.minimum(weights[a][indices], weights[b]) @ in_both
    union = totals[left] + totals[right] - intersection
    return np.divide(intersection, union, np.ones(len(left)), where=union > 0)
