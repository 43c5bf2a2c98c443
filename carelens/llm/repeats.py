"""Exact passage deduplication across a corpus, using difference-cover anchors.

A difference cover is a set of residues whose differences take every value modulo a period. Any two
copies of a passage therefore reach a cover position at the same relative offset within one
period (Burkhardt and Kärkkäinen, 2003). It suffices to hash a short *anchor* at those positions,
about a quarter of the total. Only duplicate anchors are extended left and right into the full
windows that contain them, and those windows are compared by 128-bit fingerprints.

Occurrences are counted rather than compared pairwise, so a passage that appears in a third of all
documents costs no more than any other text.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelens.llm.arrays import (
    MIX_MULTIPLIERS,
    to_binary_array,
    interval_mask,
    concat_ranges,
    row_sums,
    find_true_runs,
)
from carelens.llm.batches import transform_preserving_columns
from carelens.llm.blocks import (
    RESPONSE_SCHEMA,
    DocumentBlocks,
    decode_request_keys,
    distinct_keys,
    decode_response_values,
    build_responses,
)
from carelens.llm.words import SPANS_TYPE, Words, sequence_hashes, split_words

WINDOW_WORDS = 35
BLOCK_BYTES = 4 << 20

# Perfect difference sets keyed by period: each non-zero difference occurs exactly once.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}


class Anchoring(NamedTuple):
    """A window length and the difference-cover period used to find duplicate windows."""

    window: int
    period: int

    @classmethod
    def of(cls, window: int) -> "Anchoring":
        """Pick the sparsest cover with anchors of at least 1/3 window, to limit chance matches."""
        if window < 1:
            raise ValueError("a window has at least one word")
        max_period = window - math.ceil(window / 3) + 1
        return cls(
            window, max(period for period in DIFFERENCE_COVERS if period <= max_period)
        )

    def anchors(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word indices and hash keys of the anchors."""
        anchor_length = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        n_positions = np.where(
            words.counts >= self.window, words.counts - anchor_length + 1, 0
        )
        starts = concat_ranges(words.offsets[:-1], n_positions)[
            in_cover[concat_ranges(0, n_positions) % self.period]
        ]
        return starts, sequence_hashes(hashes, starts, anchor_length)[:, None]

    def extensions(
        self, words: Words, hashes: np.ndarray, responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word indices and hash keys of windows with a duplicate anchor."""
        anchor_starts = _find_repeated_starts(*self.anchors(words, hashes), responses)
        is_candidate = interval_mask(
            np.maximum(anchor_starts - self.period + 1, 0),
            anchor_starts + 1,
            len(hashes),
        )
        starts = words.windows(self.window)
        starts = starts[is_candidate[starts]]
        hash_parts = [
            sequence_hashes(hashes, starts, self.window, base)
            for base in MIX_MULTIPLIERS
        ]
        return starts, np.column_stack(hash_parts)


def cut_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the ``removed`` word
    spans. Words are split on ASCII whitespace and compared exactly. All occurrences are removed,
    including the first, and repeats within a document or across duplicate rows count too. Each span
    is removed with its trailing whitespace; all other bytes are preserved, and null text stays null.
    """
    return _cut_repeats(
        docs.select("doc_id", "text"), Anchoring.of(window), block_bytes
    )


def deduplicate_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove passages as in ``cut_repeated_passages`` and drop documents that lose every word."""

    def deduplicate(df):
        should_keep = (F.col("n_removed") == 0) | (
            F.col("n_removed") < F.col("n_words")
        )
        return _cut_repeats(df, Anchoring.of(window), BLOCK_BYTES).filter(should_keep)

    return transform_preserving_columns(docs, ["doc_id", "text"], deduplicate)


def _cut_repeats(docs: DataFrame, anchoring: Anchoring, block_bytes: int) -> DataFrame:
    def get_anchor_keys(block):
        words = split_words(block["text"])
        return anchoring.anchors(words, words.hashes())[1]

    def get_window_keys(block, responses):
        words = split_words(block["text"])
        return anchoring.extensions(words, words.hashes(), responses)[1]

    def deduplicate_block(block, responses):
        words = split_words(block["text"])
        starts = _find_repeated_starts(
            *anchoring.extensions(words, words.hashes(), responses), responses
        )
        remove_mask = interval_mask(
            starts, starts + anchoring.window, len(words.starts)
        )
        remaining_text = _remove_words(words, remove_mask).cast(block["text"].type)
        return pa.table(
            {
                **dict(zip(block.column_names, block.columns)),
                "text": pc.if_else(block["text"].is_null(), None, remaining_text),
                "n_words": words.counts,
                "n_removed": row_sums(remove_mask, words.offsets),
                "removed": words.spans(remove_mask),
            }
        )

    blocks = DocumentBlocks(docs, block_bytes)
    anchor_responses = _find_cross_block_duplicates(
        blocks.ask(get_anchor_keys), width=1
    )
    window_responses = _find_cross_block_duplicates(
        blocks.ask(get_window_keys, anchor_responses), width=2
    )
    added_fields = StructType.fromDDL(
        f"n_words long, n_removed long, removed {SPANS_TYPE}"
    )
    return blocks.apply(
        deduplicate_block,
        anchor_responses.union(window_responses),
        StructType([*docs.schema, *added_fields]),
    )


def _find_cross_block_duplicates(
    grouped_requests: GroupedData, width: int
) -> DataFrame:
    """Return responses that flag which of each block's keys also occur in another block."""

    def flag_duplicates(requests):
        _, inverse = distinct_keys(decode_request_keys(requests, width))
        return build_responses(requests, np.bincount(inverse)[inverse] > 1, width)

    return grouped_requests.applyInArrow(flag_duplicates, RESPONSE_SCHEMA).withColumn(
        "width", F.lit(width)
    )


def _find_repeated_starts(
    starts: np.ndarray, keys: np.ndarray, responses: pa.Table
) -> np.ndarray:
    """Return the start indices whose key is duplicated within this block or across blocks."""
    _, inverse = distinct_keys(keys)
    in_other_block = decode_response_values(
        responses.filter(pc.equal(responses["width"], keys.shape[1])), bool
    )
    return starts[(in_other_block | (np.bincount(inverse) > 1))[inverse]]


def _remove_words(words: Words, remove_mask: np.ndarray) -> pa.Array:
    run_starts, run_ends = find_true_runs(remove_mask, words.offsets)
    text_ends = words.text_offsets[
        np.searchsorted(words.offsets, run_starts, side="right")
    ]
    byte_starts = words.starts[run_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[run_ends], text_ends
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep_byte_mask = np.repeat(
        np.arange(len(segment_lengths)) % 2 == 0, segment_lengths
    )
    offset_shifts = np.append(0, np.cumsum(byte_ends - byte_starts))[
        np.searchsorted(byte_starts, words.text_offsets)
    ]
    return to_binary_array(
        words.data[keep_byte_mask], words.text_offsets - offset_shifts
    )
