"""SentencePiece encoding with each piece's byte offsets in the original text.

This module normalises the texts and records the alignment. SentencePiece then only tokenizes the
normalised words, and the alignment maps the piece boundaries back to the original text.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from carelens.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    to_list_array,
    lengths_to_offsets,
)
from carelens.llm.batches import map_texts, slice_bounds
from carelens.llm.character_map import (
    COMPILED_MAP,
    NORMALIZER,
    SPACE,
    SPACE_MARK,
    TRAINER,
    CharacterMap,
    parse_model_section,
    remove_normalizer,
)
from carelens.llm.word_cache import WordCache
from carelens.session import cache_per_worker

# Field numbers in the trainer section of a model file, and the model type of byte-pair encoding.
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
USER_SYMBOLS = 31
BPE_MODEL_TYPE = 2

SLICE_BYTES = 2 << 20
DECODE_BATCH_SIZE = 1 << 17


def encode_pieces(
    docs: DataFrame,
    model: bytes,
    keep: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Encode each document and return its ``keep`` columns, piece ``ids`` and byte ``bounds``.

    The ids match SentencePiece's ``encode``, without BOS or EOS. Piece ``n`` covers the UTF-8 bytes
    from ``bounds[n]`` up to ``bounds[n + 1]``. If one character maps to several pieces, its bytes
    are assigned to the last one. Leading and trailing bytes dropped by normalisation belong to no
    piece. A null or empty text has no ids and one bound. ``round_trip`` adds a ``decoded`` column
    with the text decoded from the ids.
    """
    trainer_spec = parse_model_section(model, TRAINER)
    has_char_map = parse_model_section(model, NORMALIZER).get(COMPILED_MAP)
    if trainer_spec.get(SPACE_AS_SUFFIX) or (
        has_char_map and USER_SYMBOLS in trainer_spec
    ):
        raise ValueError(
            "spaces as suffixes, and symbols exempt from the map, are not supported"
        )
    get_codec = cache_per_worker(docs.sparkSession, _Codec, model)

    def encode_batch(texts):
        ids, bounds = get_codec().encode(texts)
        return [ids, bounds, get_codec().decode(ids)] if round_trip else [ids, bounds]

    schema = "ids array<int>, bounds array<int>" + ", decoded string" * round_trip
    return map_texts(docs, encode_batch, schema, keep=keep, limit=SLICE_BYTES)


def decode_pieces(encoded_docs: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``; null ids give an empty text."""
    get_codec = cache_per_worker(encoded_docs.sparkSession, _Codec, model)

    def decode_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": get_codec().decode(batch["ids"])}
            )

    schema = StructType([encoded_docs.schema["doc_id"]]).add("text", "string")
    return encoded_docs.select("doc_id", "ids").mapInArrow(decode_batches, schema)


class _Codec:
    """Per-worker encoder and decoder for one SentencePiece model."""

    def __init__(self, model: bytes):
        self._map = CharacterMap(model)
        self._library = SentencePieceProcessor(model_proto=model)
        self._cutter = SentencePieceProcessor(model_proto=remove_normalizer(model))
        self._cache = WordCache(self._cut)
        ids = list(range(self._library.get_piece_size()))
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in self._library.id_to_piece(ids)
        ]
        byte_lengths = [len(piece.encode()) for piece in pieces]
        self._widths = np.where(self._library.is_byte(ids), 1, byte_lengths).astype(
            np.int32
        )
        # BPE merges cannot cross word boundaries unless some piece has a space after a non-space.
        self._by_word = (
            parse_model_section(model, TRAINER).get(MODEL_TYPE) == BPE_MODEL_TYPE
            and " " in pieces
            and not any(" " in piece.lstrip(" ") for piece in pieces)
        )

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        source, source_offsets = to_byte_buffers(texts)
        normalized = self._map.normalize(source, source_offsets)
        is_boundary = np.zeros(len(normalized.data) + 1, bool)
        if self._by_word:
            is_boundary[1:-1] = (normalized.data[1:] == SPACE) & (
                normalized.data[:-1] != SPACE
            )
        is_boundary[normalized.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(normalized.data, word_offsets).view(pa.large_string())
        ids, offsets = self._cache.tokens(
            words, np.searchsorted(word_offsets, normalized.offsets)
        )

        byte_lengths = np.where(ids < 0, -ids, self._widths.take(ids, mode="clip"))
        starts = normalized.sources[lengths_to_offsets(byte_lengths)[:-1]].astype(
            np.int64
        )
        mid_char_indices = np.flatnonzero(
            (source.take(starts, mode="clip") & 0xC0) == 0x80
        )
        while len(mid_char_indices):
            starts[mid_char_indices] -= 1
            mid_char_indices = mid_char_indices[
                (source[starts[mid_char_indices]] & 0xC0) == 0x80
            ]
        bounds = np.insert(starts, offsets[1:], normalized.source_ends)
        bounds -= np.repeat(source_offsets[:-1], np.diff(offsets) + 1)
        return (
            to_list_array(np.where(ids < 0, self._library.unk_id(), ids), offsets),
            to_list_array(bounds.astype(np.int32), offsets + np.arange(len(offsets))),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        values = ids.flatten().to_numpy()
        offsets = lengths_to_offsets(lengths)
        texts = []
        for start_row, end_row in slice_bounds(lengths, DECODE_BATCH_SIZE):
            rows = [
                values[a:b].tolist()
                for a, b in pairwise(offsets[start_row : end_row + 1])
            ]
            texts += self._library.decode(rows, num_threads=1)
        return pa.array(texts, pa.string())

    def _cut(self, words: list[str]) -> list[list[int]]:
        """Encode each word. Unknown pieces vary in size, so their id is the negated byte length."""
        unk_id = self._cutter.unk_id()
        ids_per_word = self._cutter.encode(words, num_threads=1)
        for word, ids in zip(words, ids_per_word):
            if unk_id in ids:
                pieces = zip(ids, self._cutter.encode_as_pieces(word))
                ids[:] = [
                    -len(piece.encode()) if piece_id == unk_id else piece_id
                    for piece_id, piece in pieces
                ]
        return ids_per_word
