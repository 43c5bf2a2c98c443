"""A per-word tokenization cache, for tokenizers whose tokens never cross word boundaries."""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_BYTES = 48 << 20
# Bytes of text per lookup. Every lookup scans the whole cache, so avoid making this much smaller.
LOOKUP_BYTES = 4 << 20
WORDS_PER_CALL = 2048

IDS_TYPE = pa.list_(pa.int32())


def read_tokenizer_file(filename: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], filename).read_bytes()


class WordCache:
    """An LFU cache of ``encode`` results per word, limited to about ``capacity`` bytes."""

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[list[int]]],
        capacity: int = CACHE_BYTES,
    ):
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], IDS_TYPE)
        self._uses = np.zeros(0, np.int32)

    def tokens(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs, and ``offsets`` converted from word to token offsets."""
        dict_array = words.dictionary_encode()
        cache_indices = self._places(dict_array.dictionary)
        token_ids = self._ids.take(cache_indices).take(dict_array.indices)
        self._uses[cache_indices] += 1
        while self._words.nbytes + self._ids.nbytes > self._capacity and len(
            self._words
        ):
            self._forget_rarest_half()
        # Growing the cache copies it, and Arrow's allocator would otherwise retain the old buffers.
        pa.default_memory_pool().release_unused()
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[
            offsets
        ].astype(np.int64)

    def _places(self, unique_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and inserting any cache misses."""
        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = unique_words.take(misses)
        batches = (
            new_words.slice(i, WORDS_PER_CALL)
            for i in range(0, len(new_words), WORDS_PER_CALL)
        )
        encoded = (
            self._encode(batch.to_numpy(zero_copy_only=False).tolist())
            for batch in batches
        )
        self._ids = pa.concat_arrays(
            [self._ids, *(pa.array(ids, IDS_TYPE) for ids in encoded)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.append(self._uses, np.zeros(len(new_words), np.int32))
        return cache_indices

    def _forget_rarest_half(self) -> None:
        top_indices = np.argsort(-self._uses)[: len(self._uses) // 2]
        self._words, self._ids = self._words.take(top_indices), self._ids.take(
            top_indices
        )
        self._uses = (self._uses[top_indices] + 1) // 2
