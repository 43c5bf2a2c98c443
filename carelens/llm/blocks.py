"""Join on corpus keys, roughly one per word, without creating a row per key.

Documents are hash-partitioned into blocks of bounded size. A block sends each shard of the key
space one *request*, a packed array of its distinct keys in that shard, and receives one *response*,
a packed array of values in the same order. Neither ids nor positions are shuffled with the keys,
and even a hot key is sent to its shard only once per block.

Block assignment depends only on the row, and key order only on the keys, so a retried task
produces identical requests.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelens.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_byte_buffers,
    run_start_mask,
)
from carelens.llm.batches import ROW_BYTES, text_or_empty
from carelens.session import get_shuffle_partitions

REQUEST_SCHEMA = "block int, shard int, keys binary"
RESPONSE_SCHEMA = "block int, shard int, values binary"


class DocumentBlocks:
    """Documents in blocks of about ``block_bytes`` of text, compressed and shuffled once."""

    def __init__(self, docs: DataFrame, block_bytes: int):
        total_bytes = (
            docs.agg(F.sum(F.octet_length(text_or_empty()) + F.lit(ROW_BYTES))).first()[
                0
            ]
            or 0
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        target_blocks = max(math.ceil(total_bytes / block_bytes), parallelism)
        self._tasks = min(target_blocks, get_shuffle_partitions(docs))
        self.count = self._tasks * round(target_blocks / self._tasks)
        block_id = F.pmod(F.xxhash64("doc_id", "text"), self.count).cast("int")
        payloads_df = docs.withColumn("_block", block_id).mapInArrow(
            _serialize_blocks, "block int, rows binary"
        )
        self._parcels = self.grouped(payloads_df, "block")

    def grouped(self, df: DataFrame, id_column: str) -> GroupedData:
        """Group rows by block or shard id, with the same number of groups per partition."""
        return df.repartitionById(self._tasks, id_column).groupBy(id_column)

    def apply(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        responses_df: DataFrame,
        schema: StructType,
    ) -> DataFrame:
        """Apply ``func`` to each block's documents and the responses for that block."""
        arrow_schema = to_arrow_schema(schema)

        def apply_to_block(payloads, responses):
            return func(_deserialize_block(payloads), responses).cast(arrow_schema)

        return self._parcels.cogroup(self.grouped(responses_df, "block")).applyInArrow(
            apply_to_block, schema
        )

    def ask(
        self,
        extract_keys: Callable[..., np.ndarray],
        responses_df: DataFrame | None = None,
    ) -> GroupedData:
        """Build the requests for all blocks, grouped by shard.

        ``extract_keys`` receives a block's documents, plus its earlier responses if
        ``responses_df`` is given. It returns one row of uint64 values per key, in any order and
        with duplicates allowed.
        """
        n_shards = self.count

        def build_requests(payloads, *responses):
            keys, _ = distinct_keys(
                extract_keys(_deserialize_block(payloads), *responses)
            )
            shard_ids = assign_shards(keys[:, 0], n_shards)
            starts = np.flatnonzero(run_start_mask(shard_ids))
            packed_keys = to_binary_array(keys, np.append(starts, len(keys))).cast(
                pa.binary()
            )
            block_ids = pa.repeat(payloads["block"][0], len(starts))
            return pa.table(
                {"block": block_ids, "shard": shard_ids[starts], "keys": packed_keys}
            )

        if responses_df is None:
            requests_df = self._parcels.applyInArrow(
                lambda payloads: build_requests(payloads), REQUEST_SCHEMA
            )
        else:
            cogrouped = self._parcels.cogroup(self.grouped(responses_df, "block"))
            requests_df = cogrouped.applyInArrow(
                lambda payloads, responses: build_requests(payloads, responses),
                REQUEST_SCHEMA,
            )
        return self.grouped(requests_df, "shard")


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Hash each key's first component to a shard id. The shard count equals the block count."""
    return ((keys * GOLDEN_GAMMA >> 32) * n_shards >> 32).astype(np.int32)


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of ``keys`` in shard order, and each input row's index into them."""
    order = np.lexsort([*keys.T[1:], keys[:, 0] * GOLDEN_GAMMA])
    is_run_start = np.any([run_start_mask(column[order]) for column in keys.T], axis=0)
    inverse_indices = np.empty(len(keys), np.int64)
    inverse_indices[order] = np.cumsum(is_run_start) - 1
    return keys[order[is_run_start]], inverse_indices


def decode_request_keys(requests: pa.Table, key_width: int = 1) -> np.ndarray:
    """Decode all keys in a shard's requests into rows of ``key_width`` uint64 values."""
    return to_byte_buffers(requests["keys"])[0].view(np.uint64).reshape(-1, key_width)


def build_responses(
    requests: pa.Table, values: np.ndarray, key_width: int = 1
) -> pa.Table:
    """Build a shard's responses, given one value per key from ``decode_request_keys``."""
    offsets = to_byte_buffers(requests["keys"])[1] // (8 * key_width)
    packed_values = to_binary_array(values, offsets).cast(pa.binary())
    return requests.select(["block", "shard"]).append_column("values", packed_values)


def decode_response_values(responses: pa.Table, dtype) -> np.ndarray:
    """Decode a block's responses into one value per key, in ``distinct_keys`` order."""
    return to_byte_buffers(responses.sort_by("shard")["values"])[0].view(dtype)


def _serialize_blocks(batches):
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for batch in batches:
        block_ids = batch["_block"].to_numpy()
        rows = batch.drop_columns("_block")
        order = np.argsort(block_ids, kind="stable")
        starts = np.flatnonzero(run_start_mask(block_ids[order]))
        payloads = []
        for row_indices in np.split(order, starts)[1:]:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                writer.write_batch(rows.take(row_indices))
            payloads.append(sink.getvalue().to_pybytes())
        yield pa.record_batch(
            {"block": block_ids[order[starts]], "rows": pa.array(payloads, "binary")}
        )


def _deserialize_block(payloads: pa.Table) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(payload.as_py(), options=options)
        for payload in payloads["rows"]
    )
    return pa.concat_tables(stream.read_all() for stream in streams).combine_chunks()
