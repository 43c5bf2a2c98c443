"""SentencePiece text normalization that tracks the source position of every output byte.

A model file is a protocol buffer. Its normalizer spec holds a compiled character map (a
double-array trie from byte strings to their replacements) and a few whitespace flags.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from carelens.llm.arrays import lengths_to_offsets, concat_ranges, find_true_runs

# Protobuf field numbers in the model file and in its normalizer spec.
TRAINER, NORMALIZER = 2, 3
COMPILED_MAP, ADD_DUMMY_PREFIX, REMOVE_EXTRA_SPACES = 2, 3, 4

SPACE = ord(" ")
# SentencePiece's marker for a space in tokens. It is also treated as a space in input text.
SPACE_MARK = "▁"


class Aligned(NamedTuple):
    """Texts as flat bytes, with the source position of each byte and of each text's end."""

    data: np.ndarray
    offsets: np.ndarray
    sources: np.ndarray
    source_ends: np.ndarray

    def without(self, positions: np.ndarray) -> "Aligned":
        """Return the texts without the bytes at ``positions``, which must be in ascending order."""
        if not len(positions):
            return self
        return self._replace(
            data=np.delete(self.data, positions),
            offsets=self.offsets - np.searchsorted(positions, self.offsets),
            sources=np.delete(self.sources, positions),
        )


class CharacterMap:
    """Text normalizer loaded from a serialized SentencePiece model."""

    def __init__(self, model: bytes):
        spec = parse_model_section(model, NORMALIZER)
        compiled_map = spec.get(COMPILED_MAP, b"")
        trie_end = 4 + int.from_bytes(compiled_map[:4], "little")
        self._units = np.frombuffer(compiled_map[4:trie_end], "<u4").astype(np.int64)
        self._replacements = np.frombuffer(compiled_map[trie_end:], np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)
        self._adds_prefix = spec.get(ADD_DUMMY_PREFIX, True)
        self._trims_spaces = spec.get(REMOVE_EXTRA_SPACES, True)

    def normalize(self, data: np.ndarray, offsets: np.ndarray) -> Aligned:
        """Normalize UTF-8 texts. Spaces in the output are not yet escaped as ``SPACE_MARK``."""
        texts = Aligned(
            data, offsets, np.arange(len(data), dtype=np.uint32), offsets[1:]
        )
        if len(self._units):
            texts = self._replaced(texts)
        if self._trims_spaces:
            texts = _remove_leading_and_repeated_spaces(texts)
        has_text = np.diff(texts.offsets if self._trims_spaces else offsets) > 0
        texts = _replace_marks_with_spaces(texts)
        if self._adds_prefix:
            texts = _add_leading_space(texts, has_text)
        return _remove_trailing_spaces(texts) if self._trims_spaces else texts

    def _replaced(self, texts: Aligned) -> Aligned:
        starts, lengths, replacement_starts = self._longest_prefixes(
            texts.data, texts.offsets
        )
        sizes = (
            self._terminators[np.searchsorted(self._terminators, replacement_starts)]
            - replacement_starts
        )
        output_lengths = np.ones(len(texts.data), np.int64)
        output_lengths[concat_ranges(starts, lengths)] = 0
        output_lengths[starts] = sizes
        sources = np.repeat(texts.sources, output_lengths)
        output_offsets = lengths_to_offsets(output_lengths)
        data = texts.data[sources]
        data[concat_ranges(output_offsets[starts], sizes)] = self._replacements[
            concat_ranges(replacement_starts, sizes)
        ]
        return texts._replace(
            data=data, offsets=output_offsets[texts.offsets], sources=sources
        )

    def _longest_prefixes(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Match longest prefixes at all characters; return starts, lengths and replacement offsets."""

        def child_offsets(units):
            return (units >> 10) << ((units & 0x200) >> 6)

        starts = np.flatnonzero(((data & 0xC0) != 0x80) & (data != 0))
        remaining_bytes = (
            offsets[np.searchsorted(offsets, starts, side="right")] - starts
        )
        lengths, values = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), child_offsets(self._units[0]))
        depth = 0
        while len(active):
            labels = data[starts[active] + depth]
            nodes, depth = nodes ^ labels, depth + 1
            units = self._units[nodes]
            is_match = (units & 0x800000FF) == labels
            active, nodes, units = (
                active[is_match],
                (nodes ^ child_offsets(units))[is_match],
                units[is_match],
            )
            has_leaf = (units & 0x100) > 0
            lengths[active[has_leaf]] = depth
            values[active[has_leaf]] = self._units[nodes[has_leaf]] & 0x7FFFFFFF
            has_more_bytes = remaining_bytes[active] > depth
            active = active[has_more_bytes]
            nodes = nodes[has_more_bytes]

        starts, lengths, values = (
            column[lengths > 0] for column in (starts, lengths, values)
        )
        # Matches apply left to right, so skip any that start inside an already selected match.
        is_selected = np.ones(len(starts), bool)
        next_match = np.searchsorted(starts, starts + lengths)
        for i in np.flatnonzero(next_match > np.arange(len(starts)) + 1):
            if is_selected[i]:
                is_selected[i + 1 : next_match[i]] = False
        return starts[is_selected], lengths[is_selected], values[is_selected]


def parse_model_section(model: bytes, field_number: int) -> dict[int, int | bytes]:
    """Parse the fields of one section of a model file. Later values override earlier ones."""
    return dict(
        _parse_protobuf_fields(
            b"".join(
                value
                for field, value in _parse_protobuf_fields(model)
                if field == field_number
            )
        )
    )


def remove_normalizer(model: bytes) -> bytes:
    """Disable the model's character map and both whitespace flags, for already normalized text."""
    spec = bytes(
        [
            COMPILED_MAP << 3 | 2,
            0,
            ADD_DUMMY_PREFIX << 3,
            0,
            REMOVE_EXTRA_SPACES << 3,
            0,
        ]
    )
    return model + bytes([NORMALIZER << 3 | 2, len(spec)]) + spec


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0

    def read_varint():
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[pos : pos + size]
            pos += size


def _remove_leading_and_repeated_spaces(texts: Aligned) -> Aligned:
    starts, ends = find_true_runs(texts.data == SPACE, texts.offsets)
    starts = starts + ~np.isin(starts, texts.offsets)
    return texts.without(concat_ranges(starts, ends - starts))


def _replace_marks_with_spaces(texts: Aligned) -> Aligned:
    first_byte, second_byte, third_byte = SPACE_MARK.encode()
    starts = np.flatnonzero(texts.data[:-2] == first_byte)
    starts = starts[
        (texts.data[starts + 1] == second_byte) & (texts.data[starts + 2] == third_byte)
    ]
    data = texts.data.copy()
    data[starts] = SPACE
    return texts._replace(data=data).without(
        np.column_stack([starts + 1, starts + 2]).ravel()
    )


def _add_leading_space(texts: Aligned, needs_prefix: np.ndarray) -> Aligned:
    starts = texts.offsets[:-1]
    is_nonempty = np.diff(texts.offsets) > 0
    sources = texts.source_ends.copy()
    sources[is_nonempty] = texts.sources[starts[is_nonempty]]
    return texts._replace(
        data=np.insert(texts.data, starts[needs_prefix], SPACE),
        offsets=texts.offsets + lengths_to_offsets(needs_prefix),
        sources=np.insert(texts.sources, starts[needs_prefix], sources[needs_prefix]),
    )


def _remove_trailing_spaces(texts: Aligned) -> Aligned:
    starts, ends = find_true_runs(texts.data == SPACE, texts.offsets)
    is_trailing = np.isin(ends, texts.offsets)
    starts = starts[is_trailing]
    ends = ends[is_trailing]
    source_ends = texts.source_ends.copy()
    source_ends[np.searchsorted(texts.offsets, ends) - 1] = texts.sources[starts]
    return texts._replace(source_ends=source_ends).without(
        concat_ranges(starts, ends - starts)
    )
