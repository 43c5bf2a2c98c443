"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams. The filters share their hash functions and
are stored slot by slot, one bit per language, so a few lookups and a bitwise AND find all languages
that contain an n-gram. The predicted language is the one that matches the largest fraction of a
text's n-grams, after correcting for its filter's false positive rate.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffers,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from carelens.llm.batches import map_texts, slice_text_batches
from carelens.operators.joins import LookupTable
from carelens.session import materialize, cache_per_worker

UNDETERMINED = "und"

GRAM_SIZES = (3, 5)
# Minimum relative frequency for an n-gram to be added to a language's filter. This excludes noise
# from other languages and caps the filter at 100,000 entries regardless of corpus size.
MIN_SHARE = 1e-5
SLOT_BITS, PROBES = 19, 3
# Capped because the model is broadcast and takes 64 KiB per language.
MAX_LANGUAGES = 2048

SPACE = ord(" ")


class LanguageFilters(NamedTuple):
    """Bit-sliced Bloom filters: language ``n`` is bit ``n % 8`` of the slots in ``masks[n // 8]``.

    ``false_positives`` holds each filter's false positive rate.
    """

    languages: list[str]
    masks: np.ndarray
    false_positives: np.ndarray


def train_filters(
    docs: DataFrame, min_share: float = MIN_SHARE, slot_bits: int = SLOT_BITS
) -> LanguageFilters:
    """Train a Bloom filter per language, ignoring rows with a null ``text`` or ``lang``.

    Languages are sorted by descending n-gram count, then by name. This order breaks prediction ties.
    """
    if not 3 <= slot_bits <= 64 // PROBES:
        raise ValueError(f"slot_bits must be from 3 to {64 // PROBES}")
    load_lowercase_table = cache_per_worker(docs.sparkSession, _build_lowercase_table)

    def count_ngrams(batches):
        for batch in batches:
            for language in batch["lang"].unique():
                for chunk in slice_text_batches(
                    [batch.filter(pc.equal(batch["lang"], language))]
                ):
                    hashes = np.concatenate(
                        [
                            ngrams
                            for ngrams, _ in _hash_ngrams(
                                chunk["text"], load_lowercase_table()
                            )
                        ]
                    )
                    ngrams, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                    yield pa.record_batch(columns, ["lang", "gram", "count"])

    def build_language_filter(frequent_ngrams):
        bits = np.zeros(1 << slot_bits, bool)
        for slots in _hash_to_slots(
            frequent_ngrams["gram"].to_numpy().view(np.uint64), slot_bits
        ):
            bits[slots] = True
        language_row = frequent_ngrams.select(["lang", "total"]).slice(0, 1)
        return language_row.append_column(
            "bits", pa.array([np.packbits(bits).tobytes()])
        )

    partial_counts = docs.select("lang", "text").dropna()
    partial_counts = partial_counts.mapInArrow(
        count_ngrams, "lang string, gram long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    totals = LookupTable(
        counts.groupBy("lang").agg(F.sum("count").alias("total")), "lang"
    )
    if totals.size > MAX_LANGUAGES:
        raise ValueError(
            f"{totals.size} languages are more than the {MAX_LANGUAGES} supported"
        )
    frequent_ngrams = totals.join(counts).filter(
        F.col("count") >= F.col("total") * min_share
    )
    filters_df = frequent_ngrams.groupBy("lang").applyInArrow(
        build_language_filter, "lang string, total long, bits binary"
    )
    rows = sorted(filters_df.collect(), key=lambda row: (-row.total, row.lang))

    masks = np.zeros(((len(rows) + 7) // 8, 1 << slot_bits), np.uint8)
    fill_ratios = np.zeros(len(rows))
    for n, row in enumerate(rows):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        masks[n // 8] |= bits << n % 8
        fill_ratios[n] = bits.mean()
    return LanguageFilters([row.lang for row in rows], masks, fill_ratios**PROBES)


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's ``keep`` columns, predicted language ``lang_pred`` and ``score``.

    The score, from 0 to 1, is the fraction of the text's n-grams found in the language's filter,
    corrected for false positives. Null texts and texts without letters get ``und`` with score 0,
    as do all texts if the model has no languages.
    """
    spark = docs.sparkSession
    load_filters = cache_per_worker(spark, LanguageFilters, *filters)
    load_lowercase_table = cache_per_worker(spark, _build_lowercase_table)

    def predict_languages(texts):
        languages, masks, false_positives = load_filters()
        if not languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        hits = np.zeros((len(texts), 8 * len(masks)))
        totals = np.zeros(len(texts))
        for ngrams, row_indices in _hash_ngrams(texts, load_lowercase_table()):
            hits += _popcounts(masks, ngrams, row_indices, len(texts))
            totals += np.diff(np.searchsorted(row_indices, np.arange(len(texts) + 1)))
        hit_rates = hits[:, : len(languages)] / np.maximum(totals, 1)[:, None]
        corrected = (hit_rates - false_positives) / np.maximum(
            1 - false_positives, 1e-9
        )
        scores = corrected.clip(0, 1)
        predictions = np.where(totals > 0, scores.argmax(axis=1), len(languages))
        return [
            pa.array([*languages, UNDETERMINED]).take(predictions),
            scores.max(axis=1),
        ]

    return map_texts(
        docs,
        predict_languages,
        "lang_pred string, score double",
        keep=keep,
        limit=1 << 18,
    )


def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that lower-cases letters and maps non-letters to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else SPACE for c in characters), np.uint32
    )


def _hash_ngrams(
    texts: pa.Array, lowercase_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and row indices of the normalized, space-padded texts for each size."""
    padded = pc.binary_join_element_wise(
        " ", texts.cast(pa.string()).fill_null(""), " ", ""
    )
    code_points = np.frombuffer(
        to_byte_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    normalized = lowercase_table.take(code_points)
    keep_mask = (normalized != SPACE) | np.append(True, normalized[:-1] != SPACE)
    keep_mask[offsets[:-1]] = True
    normalized = normalized[keep_mask].astype(np.uint64)
    row_indices = offsets_to_row_indices(offsets)[keep_mask]
    hashes = normalized
    for size in range(2, max(GRAM_SIZES) + 1):
        hashes = hashes[:-1] * GOLDEN_GAMMA + normalized[size - 1 :]
        if size in GRAM_SIZES:
            in_same_row = row_indices[size - 1 :] == row_indices[: len(hashes)]
            yield hashes[in_same_row], row_indices[size - 1 :][in_same_row]


def _hash_to_slots(ngrams: np.ndarray, slot_bits: int) -> list[np.ndarray]:
    hashes = mix64(ngrams).view(np.int64)
    return [
        (hashes >> probe * slot_bits) & ((1 << slot_bits) - 1)
        for probe in range(PROBES)
    ]


def _popcounts(
    masks: np.ndarray, ngrams: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> np.ndarray:
    """Count Bloom filter hits per row and language, processing eight languages at a time."""
    slots = _hash_to_slots(ngrams, masks.shape[1].bit_length() - 1)
    bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    counts = []
    for plane in masks:
        language_bits = np.bitwise_and.reduce(
            [plane.take(probe_slots) for probe_slots in slots]
        )
        histogram = np.bincount(
            row_indices * 256 + language_bits, minlength=256 * n_rows
        )
        counts.append(histogram.reshape(n_rows, 256) @ bits)
    return np.hstack(counts)
