"""Vectorized word splitting and hashing for text batches, without a Python object per word."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from carelens.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sliding_uint64,
    to_byte_buffers,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    find_true_runs,
)

WHITE_SPACE = rb"[\x20\x09-\x0D]"

# Schema of ``Words.spans``: runs of consecutive words, zero-indexed within each text.
SPANS_TYPE = "array<struct<first_word: long, n_words: long>>"


class Words(NamedTuple):
    """Words as byte ranges of ``data``. ``offsets[n]`` is the index of text ``n``'s first word."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        with_separators = to_binary_array(self.data, bounds).view(pa.large_string())
        return with_separators.take(np.arange(0, len(with_separators), 2))

    def hashes(self) -> np.ndarray:
        """Hash each word to 64 bits by summing position-dependent hashes of its 8-byte chunks."""
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) >> 3
        chunk_starts = np.repeat(self.starts, n_chunks) + 8 * concat_ranges(0, n_chunks)
        remaining = (np.repeat(self.ends, n_chunks) - chunk_starts).view(np.uint64)
        chunks = sliding_uint64(self.data)[chunk_starts] << 8 * (
            8 - np.minimum(remaining, 8)
        )
        return row_sums(
            mix64(mix64(chunks) + remaining * GOLDEN_GAMMA),
            lengths_to_offsets(n_chunks),
            np.uint64,
        )

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``size`` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's runs of consecutive words where ``mask`` is true."""
        starts, ends = find_true_runs(mask, self.offsets)
        offsets = np.searchsorted(starts, self.offsets)
        fields = [starts - self.offsets[offsets_to_row_indices(offsets)], ends - starts]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["first_word", "n_words"]), offsets
        )


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts on the ASCII characters in a regex character class. A null text has no words."""
    data, offsets = to_byte_buffers(texts)
    separator_bytes = b"".join(re.findall(separators, bytes(range(128))))
    is_word_byte = bytes(value not in separator_bytes for value in range(256))
    starts, ends = find_true_runs(
        np.frombuffer(data.tobytes().translate(is_word_byte), bool), offsets
    )
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def sequence_hashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    base: np.uint64 = GOLDEN_GAMMA,
) -> np.ndarray:
    """Compute polynomial rolling hashes of word sequences, in O(1) each. ``base`` must be odd."""
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(np.full(len(hashes), base)), out=prefix_sums[1:])
    inverse_powers = np.cumprod(np.full(len(hashes), inverse))
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )
