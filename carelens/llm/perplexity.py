"""Perplexity filtering of documents with a Kneser-Ney model trained on trusted text.

The model is byte-level, so it needs no vocabulary and works for any writing system. Its counts stay
in a distributed table: each document block requests only the n-grams it contains from the shards.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelens.llm.arrays import (
    sliding_uint64,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
)
from carelens.llm.batches import transform_preserving_columns, slice_text_batches
from carelens.llm.blocks import (
    RESPONSE_SCHEMA,
    DocumentBlocks,
    decode_request_keys,
    distinct_keys,
    decode_response_values,
    build_responses,
    assign_shards,
)
from carelens.llm.kneser_ney import probabilities
from carelens.llm.words import split_words
from carelens.operators.joins import KeySet, LookupTable
from carelens.session import materialize

ORDER = 5
BLOCK_BYTES = 16 << 20

# A document is rejected above TOLERANCE times this quantile of its language's perplexities.
QUANTILE, TOLERANCE = 0.5, 2.0

# Log perplexities are quantised to this many bins per unit to bound the quantile aggregation state.
GRID = 1000

# Sentinel bytes that never occur in UTF-8. A short context cannot detect that a whole word is
# repeated, so consecutive repeats are replaced by the DITTO marker.
DITTO, END, BEGIN = 0xFD, 0xFE, 0xFF


class NgramCounts(NamedTuple):
    """A trained model: ``table`` holds each ``gram`` of ``order`` bytes with its ``count``."""

    table: DataFrame
    order: int


def count_ngrams(trusted_docs: DataFrame, order: int = ORDER) -> NgramCounts:
    """Count the byte n-grams in the trusted texts. The resulting table can be saved and reused."""
    if not 1 <= order <= 7:
        raise ValueError("the order must be from 1 to 7")

    def count_batch_ngrams(batches):
        for batch in slice_text_batches(batches, 4 << 20):
            ngrams, counts = np.unique(
                _extract_ngrams(batch["text"], order)[0], return_counts=True
            )
            yield pa.record_batch({"gram": ngrams.view(np.int64), "count": counts})

    partial_counts = trusted_docs.select("text").mapInArrow(
        count_batch_ngrams, "gram long, count long"
    )
    return NgramCounts(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count")), order
    )


def compute_perplexities(
    docs: DataFrame,
    model: NgramCounts,
    keep: Sequence[str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns, ``n_symbols`` and ``perplexity`` for each document.

    The end-of-text marker counts as a symbol, so an empty or null text has one symbol.
    """
    blocks = DocumentBlocks(
        docs.select(*dict.fromkeys([*keep, "doc_id", "text"])), block_bytes
    )
    order, n_shards = model.order, blocks.count

    def get_distinct_ngrams(block):
        batches = slice_text_batches(block.to_batches())
        batch_ngrams = [
            _sorted_unique(_extract_ngrams(batch["text"], order)[0])
            for batch in batches
        ]
        return _sorted_unique(np.concatenate(batch_ngrams))[:, None]

    def emit_ngrams(batches):
        for batch in batches:
            yield pa.record_batch(
                {"gram": get_distinct_ngrams(pa.table(batch)).ravel().view(np.int64)}
            )

    @F.arrow_udf("int")
    def get_shard_ids(ngrams: pa.Array) -> pa.Array:
        return pa.array(assign_shards(ngrams.to_numpy().view(np.uint64), n_shards))

    def lookup_surprisals(requests, shard):
        requested_ngrams = decode_request_keys(requests).ravel().view(np.int64)
        indices = pd.Index(shard["gram"].to_numpy()).get_indexer(requested_ngrams)
        return build_responses(requests, shard["surprise"].to_numpy()[indices])

    def score_block(block, responses):
        ngram_index = pd.Index(distinct_keys(get_distinct_ngrams(block))[0].ravel())
        surprisals = decode_response_values(responses, np.float32)
        lengths, totals = [], []
        for batch in slice_text_batches(block.to_batches()):
            ngrams, offsets = _extract_ngrams(batch["text"], order)
            lengths.append(np.diff(offsets))
            totals.append(
                row_sums(
                    surprisals[ngram_index.get_indexer(ngrams)], offsets, np.float64
                )
            )
        lengths = np.concatenate(lengths)
        totals = np.concatenate(totals)
        passthrough = {name: block[name] for name in keep}
        return pa.table(
            {
                **passthrough,
                "n_symbols": lengths,
                "perplexity": np.exp(totals / lengths),
            }
        )

    corpus_ngrams = docs.select("text").mapInArrow(emit_ngrams, "gram long").distinct()
    surprisal = (-F.log("probability")).cast("float").alias("surprise")
    shards = probabilities(model.table, corpus_ngrams, order).select(
        get_shard_ids("gram").alias("shard"), "gram", surprisal
    )
    cogrouped = blocks.ask(get_distinct_ngrams).cogroup(blocks.grouped(shards, "shard"))
    responses = cogrouped.applyInArrow(lookup_surprisals, RESPONSE_SCHEMA)
    added_fields = StructType.fromDDL("n_symbols long, perplexity double")
    return blocks.apply(
        score_block, responses, StructType([*docs.select(*keep).schema, *added_fields])
    )


def evaluate_perplexity_filter(
    docs: DataFrame,
    model: NgramCounts,
    quantile: float = QUANTILE,
    tolerance: float = TOLERANCE,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's ``lang``, ``n_symbols``, ``perplexity``, ``threshold`` and ``kept``.

    The threshold is ``tolerance`` times the per-language perplexity ``quantile``. Null is treated
    as its own language, and duplicates count once so that they cannot dominate the threshold. A
    tolerance of 1 rejects a fixed fraction; the default rejects nothing from a clean corpus.
    Documents exactly at the threshold are kept, as are all documents if the model is empty.
    """
    scores = materialize(compute_perplexities(docs, model, [*keep, "lang"]))
    scores = scores.withColumn("_language", F.struct("lang"))
    score_bin = F.ceil(F.log("perplexity") * GRID)
    threshold = F.exp(F.percentile(score_bin, quantile) / GRID) * tolerance
    distinct_scores = scores.select("_language", "perplexity").distinct()
    thresholds = distinct_scores.groupBy("_language").agg(threshold.alias("threshold"))
    with_thresholds = (
        LookupTable(thresholds, "_language").join(scores).drop("_language")
    )
    return with_thresholds.withColumn("kept", F.col("perplexity") <= F.col("threshold"))


def remove_high_perplexity_documents(
    docs: DataFrame,
    model: NgramCounts,
    quantile: float = QUANTILE,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return the documents that pass ``evaluate_perplexity_filter``, unchanged."""

    def apply_filter(df):
        keyed_docs = df.withColumn(
            "_row", F.struct("doc_id", F.xxhash64("lang", "text").alias("hash"))
        )
        results = evaluate_perplexity_filter(
            keyed_docs, model, quantile, tolerance, keep=["_row"]
        )
        return KeySet(results.where(~F.col("kept")).select("_row").distinct()).exclude(
            keyed_docs
        )

    return transform_preserving_columns(docs, ["doc_id", "text", "lang"], apply_filter)


def _sorted_unique(ngrams: np.ndarray) -> np.ndarray:
    """Sort in place and deduplicate; several times faster here than hash-based ``np.unique``."""
    ngrams.sort()
    return ngrams[run_start_mask(ngrams)]


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol of each text, and the per-text offsets."""
    symbols, offsets = _collapse_repeats(texts)
    markers = np.tile(np.array([END] + [BEGIN] * (order - 1), np.uint8), len(offsets))
    padded = np.insert(symbols, np.repeat(offsets, order), markers)[1:]
    targets = padded[order - 1 :]
    ngrams = sliding_uint64(padded)[: len(targets)] & ((1 << 8 * order) - 1)
    return ngrams[targets != BEGIN], offsets + np.arange(len(offsets))


def _collapse_repeats(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    repeat_indices = np.flatnonzero(
        ~(
            run_start_mask(words.hashes())
            | run_start_mask(offsets_to_row_indices(words.offsets))
        )
    )
    marker_positions = words.ends[repeat_indices - 1]
    symbols = words.data.copy()
    symbols[marker_positions] = DITTO
    drop_positions = concat_ranges(
        marker_positions + 1, words.ends[repeat_indices] - marker_positions - 1
    )
    offsets = words.text_offsets
    return np.delete(symbols, drop_positions), offsets - np.searchsorted(
        drop_positions, offsets
    )
