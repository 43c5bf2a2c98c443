"""A suffix array over word ids, with vectorised search for many patterns at once.

Negative ids are sentinels that terminate a suffix and match nothing. Every sequence must end with
one, and a pattern's sentinel must be less than that of the searched text.
"""

import numpy as np

from carelens.llm.arrays import run_start_mask

TEXT_END, PATTERN_END = -1, -2

# Limit on the number of word pairs held in memory per comparison step.
COMPARISON_BATCH_SIZE = 1 << 20


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the positions of all words, sorted by the suffix starting at each.

    Uses prefix doubling (Larsson and Sadakane, 2007): each pass sorts only the suffixes still tied.
    """
    size = len(symbols)
    ranks = np.arange(size)
    suffixes = np.flatnonzero(symbols >= 0)
    slots = np.arange(len(suffixes))
    keys = symbols[suffixes]
    prefix_length = 1
    while len(slots):
        order = np.argsort(keys)
        tied_suffixes = suffixes[slots] = suffixes[slots][order]
        is_group_start = run_start_mask(keys[order])
        ranks[tied_suffixes] = size + np.maximum.accumulate(
            np.where(is_group_start, slots, 0)
        )
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        slots = slots[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        keys = ranks[tied_suffixes] * (2 * size) + ranks[tied_suffixes + prefix_length]
        prefix_length *= 2
    return suffixes


class SuffixArray:
    """The sorted suffixes of a text, and the sequence that holds the search patterns."""

    def __init__(self, text: np.ndarray, patterns: np.ndarray):
        self.text, self.patterns = text, patterns
        self.suffixes = sort_suffixes(text)

    def common_words(
        self, starts: np.ndarray, ranks: np.ndarray, min_lcp=0
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pattern and the suffix at its rank.

        The first ``min_lcp`` words are assumed to match and are skipped.
        """
        suffix_starts = self.suffixes[ranks]
        lengths = np.zeros(len(starts), np.int64) + min_lcp
        active, width = np.arange(len(starts)), 1
        while len(active):
            offsets = lengths[active, None] + np.arange(width)
            pattern_words = self.patterns.take(
                starts[active, None] + offsets, mode="clip"
            )
            mismatches = pattern_words != self.text.take(
                suffix_starts[active, None] + offsets, mode="clip"
            )
            has_mismatch = mismatches.any(axis=1)
            lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
            active = active[~has_mismatch]
            width = max(1, min(2 * width, COMPARISON_BATCH_SIZE // max(len(active), 1)))
        return lengths

    def search(
        self, starts: np.ndarray, max_words=np.inf, after: bool = False
    ) -> np.ndarray:
        """Binary search for the insertion rank of the first ``max_words`` words of each pattern.

        Returns the lower bound of the suffixes with that prefix, or the upper bound if ``after``.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.suffixes))
        lcp_low = np.zeros_like(low)
        lcp_high = np.zeros_like(low)
        max_words = np.broadcast_to(max_words, len(starts))
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            min_lcp = np.minimum(lcp_low[active], lcp_high[active])
            lcp = self.common_words(starts[active], mid, min_lcp)
            suffix_words = self.text[self.suffixes[mid] + lcp]
            go_right = np.where(
                lcp >= max_words[active],
                after,
                suffix_words < self.patterns[starts[active] + lcp],
            )
            low[active[go_right]], lcp_low[active[go_right]] = (
                mid[go_right] + 1,
                lcp[go_right],
            )
            high[active[~go_right]], lcp_high[active[~go_right]] = (
                mid[~go_right],
                lcp[~go_right],
            )
        return low

    def longest(self, starts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the length of each pattern's longest match, given its insertion rank."""
        if not len(self.suffixes):
            return np.zeros(len(starts), np.int64)
        neighbours = np.clip([ranks - 1, ranks], 0, len(self.suffixes) - 1)
        return np.maximum(
            *(self.common_words(starts, neighbour) for neighbour in neighbours)
        )
