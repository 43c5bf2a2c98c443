"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a suffix array per shard and binary-searches it
for every benchmark suffix. The corpus is never shuffled. The benchmark is broadcast in parts of
bounded size, with one pass over the corpus per part.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
They are compared exactly, without hashing.
"""

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.arrays import (
    interval_mask,
    to_list_array,
    concat_ranges,
    run_start_mask,
)
from carelens.llm.batches import (
    transform_preserving_columns,
    map_texts,
    slice_text_batches,
)
from carelens.llm.suffix_arrays import PATTERN_END, TEXT_END, SuffixArray, sort_suffixes
from carelens.llm.words import SPANS_TYPE, Words, split_words
from carelens.session import materialize, cache_per_worker

WINDOW_WORDS = 10
SHARD_BYTES = 4 << 20
BENCHMARK_PART_BYTES = 8 << 20

SEPARATORS = rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Report where each document matches ``window`` consecutive words of a benchmark item.

    Items shorter than ``window`` must match in full, and items without words match nothing. Items
    that share an ID count as one, and a null ``item_id`` is reported like any other.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (matched word count), ``hits`` (matched spans), the
    sorted ``item_ids`` and the ``longest`` exact match. ``longest`` holds the match length, item ID
    and starting word index in both texts, and is null for uncontaminated documents.
    """
    return _with_benchmark_matches(
        docs.select("doc_id", "text"), benchmark, window, part_bytes, ["doc_id"]
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents in which ``detect_contamination`` finds no match, unchanged."""

    def filter_uncontaminated(df):
        matches = _with_benchmark_matches(
            df, benchmark, window, BENCHMARK_PART_BYTES, df.columns
        )
        return matches.filter(F.col("n_hit") == 0)

    return transform_preserving_columns(docs, ["doc_id", "text"], filter_uncontaminated)


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, part_bytes: int = BENCHMARK_PART_BYTES
) -> DataFrame:
    """Find the longest exact match in the corpus for every suffix of every benchmark item.

    Returns ``item_id``, ``item_word``, ``n_words`` and one location of the match (``doc_id`` and
    ``doc_word``). Suffixes whose first word does not occur in the corpus are omitted.
    """
    id_types = dict(benchmark.dtypes)["item_id"], dict(docs.dtypes)["doc_id"]
    schema = (
        "item_id {}, item_word long, n_words long, doc_id {}, doc_word long".format(
            *id_types
        )
    )

    def find_longer_matches(load_part, batches):
        items = load_part()
        max_lengths = np.zeros(len(items.suffixes), np.int64)
        for batch in slice_text_batches(batches, SHARD_BYTES):
            shard = _Shard(batch["text"], items)
            improved = np.flatnonzero(shard.longest > max_lengths)
            starts, max_lengths[improved] = (
                items.suffixes[improved],
                shard.longest[improved],
            )
            positions = shard.index.suffixes[
                shard.index.search(starts, max_lengths[improved])
            ]
            (item, item_word), (doc, doc_word) = items.locate(starts), shard.locate(
                positions
            )
            ids = items.ids.take(item), batch["doc_id"].take(doc)
            names = ["item_id", "item_word", "n_words", "doc_id", "doc_word"]
            yield pa.record_batch(
                [ids[0], item_word, max_lengths[improved], ids[1], doc_word], names
            )

    part_matches = (
        docs.select("doc_id", "text").mapInArrow(
            functools.partial(find_longer_matches, load_part), schema
        )
        for load_part in _broadcast_benchmark_parts(benchmark, part_bytes)
    )
    return (
        functools.reduce(DataFrame.union, part_matches)
        .groupBy("item_id", "item_word")
        .agg(F.max(F.struct("n_words", "doc_id", "doc_word")).alias("match"))
        .select("item_id", "item_word", "match.*")
    )


class _WordSequence:
    """Texts concatenated into one sequence of word IDs, with a sentinel after each text."""

    def __init__(self, words: Words, word_ids: np.ndarray, sentinel: int):
        self.words = words
        self.symbols = np.insert(word_ids, words.offsets[1:], sentinel)
        self.offsets = words.offsets + np.arange(len(words.offsets))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert sequence positions to text indices and word indices within those texts."""
        text_indices = np.searchsorted(self.offsets, positions, side="right") - 1
        return text_indices, positions - self.offsets[text_indices]


class _BenchmarkPart(_WordSequence):
    """One part of the benchmark, whose words define the search vocabulary."""

    def __init__(self, items: pa.Table):
        words = split_words(pc.ascii_lower(items["text"]), SEPARATORS)
        encoded = words.strings().dictionary_encode()
        super().__init__(words, encoded.indices.to_numpy(), PATTERN_END)
        self.ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        self.suffixes = sort_suffixes(self.symbols)


class _Shard(_WordSequence):
    """An indexed document shard, with each benchmark suffix's rank and longest match length."""

    def __init__(self, texts: pa.Array, items: _BenchmarkPart):
        words = split_words(pc.ascii_lower(texts), SEPARATORS)
        # An out-of-vocabulary word terminates any match, so encode it as the end of a text.
        word_ids = pc.index_in(words.strings(), items.vocabulary).fill_null(TEXT_END)
        super().__init__(words, word_ids.to_numpy(), TEXT_END)
        self.items, self.index = items, SuffixArray(self.symbols, items.symbols)
        self.ranks = self.index.search(items.suffixes)
        self.longest = self.index.longest(items.suffixes, self.ranks)

    def quotes(self, window: int) -> list:
        """Compute the ``n_words``, ``hits``, ``item_ids`` and ``longest`` columns for the shard."""
        item, _ = self.items.locate(self.items.suffixes)
        min_lengths = np.minimum(self.items.words.counts[item], window)
        is_match = self.longest >= min_lengths
        starts, item, min_lengths = (
            self.items.suffixes[is_match],
            item[is_match],
            min_lengths[is_match],
        )
        bounds = [
            self.index.search(starts, min_lengths, after) for after in (False, True)
        ]

        # Identical windows share a suffix range, so deduplicate to scan each range only once.
        unique_ranges, inverse = np.unique(
            np.column_stack([*bounds, min_lengths]), axis=0, return_inverse=True
        )
        low, high, lengths = unique_ranges.T
        ranks = concat_ranges(low, high - low)
        range_ids = np.repeat(np.arange(len(low)), high - low)
        positions = self.index.suffixes[ranks]
        doc, _ = self.locate(positions)
        hit_mask = interval_mask(
            positions - doc,
            positions - doc + lengths[range_ids],
            len(self.words.starts),
        )

        doc_ranges = _distinct_pairs(doc, range_ids)
        range_items = _distinct_pairs(inverse, item)
        first, last = (
            np.searchsorted(range_items[0], doc_ranges[1], side)
            for side in ("left", "right")
        )
        docs, items = _distinct_pairs(
            np.repeat(doc_ranges[0], last - first),
            range_items[1][concat_ranges(first, last - first)],
        )
        offsets = np.searchsorted(docs, np.arange(len(self.offsets)))
        item_ids = to_list_array(self.items.ids.take(items), offsets)
        return [
            self.words.counts,
            self.words.spans(hit_mask),
            item_ids,
            self._longest_per_text(ranks),
        ]

    def _longest_per_text(self, ranks: np.ndarray) -> pa.Array:
        """Return each text's longest benchmark match among the suffixes at ``ranks``.

        A suffix's longest match is with one of the two adjacent benchmark suffixes in sort order.
        """
        successors = np.searchsorted(self.ranks, ranks, side="right")
        starts = self.items.suffixes.take(
            np.append(successors - 1, successors), mode="clip"
        )
        ranks = np.tile(ranks, 2)
        lengths = self.index.common_words(starts, ranks)
        doc, doc_word = self.locate(self.index.suffixes[ranks])
        order = np.lexsort([doc_word, -lengths, doc])
        best = order[run_start_mask(doc[order])]
        item, item_word = self.items.locate(starts[best])
        fields = [lengths[best], doc_word[best], self.items.ids.take(item), item_word]
        names = ["n_words", "doc_word", "item_id", "item_word"]
        match_indices = pc.index_in(
            np.arange(len(self.words.counts)), pa.array(doc[best])
        )
        return pa.StructArray.from_arrays(fields, names).take(match_indices)


def _distinct_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.unique(np.column_stack([left, right]), axis=0).T


def _broadcast_benchmark_parts(
    benchmark: DataFrame, part_bytes: int
) -> Iterator[Callable[[], _BenchmarkPart]]:
    """Broadcast items in one or more parts of about ``part_bytes``, yielding a loader for each."""
    items = materialize(
        benchmark.select("item_id", "text").dropna(subset="text").distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_parts = math.ceil(total_bytes / part_bytes)
    for part in range(n_parts):
        part_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_parts) == part
        ).toArrow()
        sorted_items = part_items.sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
        yield cache_per_worker(benchmark.sparkSession, _BenchmarkPart, sorted_items)


def _with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, part_bytes: int, keep: list[str]
) -> DataFrame:
    item_id_type = dict(benchmark.dtypes)["item_id"]
    longest_type = f"struct<n_words: long, doc_word: long, item_id: {item_id_type}, item_word: long>"
    schema = f"n_words long, hits {SPANS_TYPE}, item_ids array<{item_id_type}>, longest {longest_type}"
    keyed = docs.withColumn(
        "_row", F.struct("doc_id", F.xxhash64("text").alias("hash"))
    )

    def search_part(load_part, passthrough_cols):
        def find_matches(texts):
            return _Shard(texts, load_part()).quotes(window)

        return map_texts(
            keyed,
            find_matches,
            schema,
            keep=["_row", *passthrough_cols],
            limit=SHARD_BYTES,
        )

    first_loader, *other_loaders = _broadcast_benchmark_parts(benchmark, part_bytes)
    matches = search_part(first_loader, keep)
    if other_loaders:
        other_matches = functools.reduce(
            DataFrame.union, (search_part(load_part, []) for load_part in other_loaders)
        )
        matches = _merge_benchmark_matches(
            matches, other_matches.filter(F.size("hits") > 0).distinct()
        )
    n_hit = F.aggregate(
        "hits", F.lit(0).cast("long"), lambda acc, hit: acc + hit["n_words"]
    )
    item_ids = F.sort_array(F.array_distinct("item_ids")).alias("item_ids")
    return matches.select(
        *keep, "n_words", n_hit.alias("n_hit"), "hits", item_ids, "longest"
    )


def _merge_benchmark_matches(matches: DataFrame, other_matches: DataFrame) -> DataFrame:
    """Add matches from the other benchmark parts, merging overlapping or adjacent spans."""

    def merge_span(spans, span):
        last = F.try_element_at(spans, F.lit(-1))
        extended_length = span["first_word"] + span["n_words"] - last["first_word"]
        merged = last.withField("n_words", F.greatest(last["n_words"], extended_length))
        can_merge = span["first_word"] <= last["first_word"] + last["n_words"]
        preceding = F.slice(spans, 1, F.size(spans) - 1)
        return F.when(can_merge, F.array_append(preceding, merged)).otherwise(
            F.array_append(spans, span)
        )

    aggregated = other_matches.groupBy("_row").agg(
        F.flatten(F.collect_list("hits")).alias("more_hits"),
        F.flatten(F.collect_list("item_ids")).alias("more_ids"),
        F.max("longest").alias("more_longest"),
    )
    hits = F.sort_array(F.concat("hits", "more_hits"))
    return matches.join(aggregated.hint("merge"), "_row", "left").withColumns(
        {
            "hits": F.coalesce(
                F.aggregate(hits, F.array().cast(SPANS_TYPE), merge_span), "hits"
            ),
            "item_ids": F.coalesce(F.concat("item_ids", "more_ids"), "item_ids"),
            "longest": F.greatest("longest", "more_longest"),
        }
    )
