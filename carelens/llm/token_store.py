"""Token ids stored as Parquet list columns, laid out for selective reads during training.

A store has two tables. ``tokens`` is range-partitioned and sorted by ``doc_id``, one file per
range, with small row groups and pages whose indexes let a reader skip to individual documents.
``shards`` records each file's start offset in the global token stream. It is written last, so its
presence marks the store as complete.
"""

import zlib
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from carelens.llm.arrays import to_list_array
from carelens.llm.batches import slice_text_batches
from carelens.llm.word_cache import IDS_TYPE, LOOKUP_BYTES, WordCache
from carelens.llm.words import split_words
from carelens.operators.joins import LookupTable
from carelens.operators.ordered import with_running_aggregates, total
from carelens.session import cache_per_worker

ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES, PAGE_ROWS = 256 << 10, 1024

# A tokenizer can encode word by word only if splitting this text on whitespace gives the same ids.
_WORD_PROBE = " It's  one,\ttwo 3 4\r\n\x0b\x0cÉté . . of the ́x "


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: bytes,
    eos_id: int,
    *,
    by_word: bool = False,
    encoding: str = "dictionary",
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> None:
    """Tokenize every text, append ``eos_id`` and write a new store sorted by ascending ``doc_id``.

    ``tokenizer`` is the content of a Hugging Face tokenizers file. ``by_word`` is several times
    faster and suits tokenizers that discard whitespace. Token ids use ``dictionary`` or ``delta``
    encoding; the other columns are mostly increasing and always delta-encoded. A null text yields
    only ``eos_id``. Null ``doc_id`` values sort first, and ties are broken by text.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError("the encoding is either dictionary or delta")
    probe = pa.array([_WORD_PROBE])
    if by_word and not np.array_equal(
        *(_build_encoder(tokenizer, mode)(probe)[0] for mode in (0, 1))
    ):
        raise ValueError(
            "this tokenizer encodes white space, so it cannot work word by word"
        )
    get_encoder = cache_per_worker(
        docs.sparkSession, _build_encoder, tokenizer, by_word
    )

    def encode_batches(batches):
        tokens_written = 0
        for batch in slice_text_batches(
            batches, LOOKUP_BYTES if by_word else LOOKUP_BYTES // 16
        ):
            ids, offsets = get_encoder()(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            columns = {
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **columns,
                    "ids": to_list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)

    added_fields = StructType.fromDDL("offset long, n_tokens long, ids array<int>")
    write_options = {
        "compression": "zstd",
        "parquet.writer.version": "v2",
        "parquet.block.size": row_group_bytes,
        "parquet.page.size": PAGE_BYTES,
        "parquet.page.row.count.limit": PAGE_ROWS,
        "parquet.enable.dictionary": False,
        "parquet.enable.dictionary#ids.list.element": encoding == "dictionary",
    }
    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode_batches, StructType([docs.schema["doc_id"], *added_fields]))
        .withColumn("shard", F.spark_partition_id())
        .write.options(**write_options)
        .parquet(f"{folder}/tokens")
    )
    tokens = docs.sparkSession.read.parquet(f"{folder}/tokens")
    shard_sizes = tokens.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    shards = with_running_aggregates(
        shard_sizes, [], ["shard"], {"shard_start": total("shard_tokens")}
    )
    shards.write.parquet(f"{folder}/shards")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` prune files, row groups and pages, and ids are read only if selected.
    """
    return _with_global_offsets(
        spark.read.parquet(f"{folder}/tokens"), spark.read.parquet(f"{folder}/shards")
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Return the ``read_tokens`` rows that overlap ``[start, end)``, trimmed to that range."""
    shards = spark.read.parquet(f"{folder}/shards")
    shard_end = F.col("shard_start") + F.col("shard_tokens")
    shards = shards.filter(
        F.greatest("shard_start", F.lit(start)) < F.least(shard_end, F.lit(end))
    )
    shard_info = F.struct("shard", "shard_start")
    first, last = shards.agg(F.min(shard_info), F.max(shard_info)).first()
    if first is None:
        return read_tokens(spark, folder).limit(0)

    # Use simple predicates on stored columns so that they can be pushed down to the page indexes.
    tokens = spark.read.parquet(f"{folder}/tokens")
    shard = F.col("shard")
    offset = F.col("offset")
    start_candidates = tokens.filter(
        (shard == first.shard) & (offset <= start - first.shard_start)
    )
    first_offset = start_candidates.agg(F.max(offset)).first()[0]
    tokens = tokens.filter(
        shard.between(first.shard, last.shard)
        & ((shard > first.shard) | (offset >= first_offset))
        & ((shard < last.shard) | (offset < end - last.shard_start))
    )
    slice_start = F.greatest("start", F.lit(start))
    slice_length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
    ids = F.slice(
        "ids", (slice_start - F.col("start") + 1).cast("int"), slice_length.cast("int")
    )
    return _with_global_offsets(tokens, shards).withColumns(
        {"start": slice_start, "n_tokens": slice_length, "ids": ids}
    )


def ids_crc32(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of a list of ids encoded as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(id_lists.offsets.to_numpy())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    return checksums(ids)


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    start = (F.col("shard_start") + F.col("offset")).alias("start")
    return (
        LookupTable(shards, "shard")
        .join(tokens)
        .select("doc_id", start, "n_tokens", "ids")
    )


def _build_encoder(
    file: bytes, by_word: bool
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return a function that encodes texts into flat token ids and per-text offsets."""
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts):
        return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    def encode_by_word(texts):
        words = split_words(texts)
        return cache.tokens(words.strings(), words.offsets)

    def encode_by_document(texts):
        ids = pa.array(encode(texts.fill_null("").to_pylist()), IDS_TYPE)
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    cache = WordCache(encode)
    return encode_by_word if by_word else encode_by_document
