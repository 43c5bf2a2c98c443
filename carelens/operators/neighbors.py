"""K-nearest neighbor search by cosine distance for a DataFrame of queries.

Queries have the columns ``query_id`` and ``vector``. Items have ``item_id`` and ``vector``, and any
other columns are passed through to the hits. The cross join is never materialized: each task
multiplies a block of queries by a block of items and emits only the top ``k`` per query, and Spark
merges these partial results. Ties in distance are broken by ascending ``item_id``.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.matrices import (
    split_matrix,
    slice_batches,
    row_norms,
    to_matrix,
)
from carelens.functions.vectors import DISTANCE_DECIMALS
from carelens.operators.joins import LookupTable
from carelens.operators.parcels import (
    downcast_vectors,
    serialize_table,
    deserialize_table,
)
from carelens.operators.ranking import top_k_per_group
from carelens.session import materialize, get_int_setting

# Maximum number of vectors per side that a task compares at once; also the broadcast limit.
BLOCK_ROWS_SETTING = "spark.carelens.vectorBlockRows"
BLOCK_ROWS = 8_192
# Approximate bytes of serialized items that a task keeps in memory while streaming queries.
SHARD_BYTES_SETTING = "spark.carelens.vectorShardBytes"
SHARD_BYTES = 64 * 2**20

# Pruning tolerance, well above both float32 cosine error and distance rounding error.
_SCREEN_MARGIN = 1e-5


def find_nearest_neighbors(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Return the exact ``k`` nearest items for each query, with ``distance`` and ``rank``.

    If the queries fit in one block, they are broadcast and the items are scanned once without a
    shuffle. Otherwise, both sides are serialized into blocks and shuffled.
    """
    queries = materialize(queries.withColumn("_cells", F.array(F.lit(0))))
    items = items.withColumn("_cell", F.lit(0))
    if not 0 < queries.count() <= block_rows(queries):
        items = materialize(items)
    return search_cells(queries, items, k)


def limit_duplicate_vectors(items: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` smallest item IDs per distinct vector, since no others can reach the top ``k``.

    In a self-join, where the items are also the queries, this avoids an all-pairs comparison within
    a large group of duplicates.
    """
    hash_cols = {"_digest": F.xxhash64("vector"), "_check": F.hash("vector")}
    limited_df = top_k_per_group(
        items.withColumns(hash_cols), list(hash_cols), ["item_id"], k, rank="_copy"
    )
    return limited_df.select(items.columns)


def block_rows(df: DataFrame) -> int:
    """Return the number of vectors per block configured in the DataFrame's Spark session."""
    return get_int_setting(df, BLOCK_ROWS_SETTING, BLOCK_ROWS)


def _build_hit_schema(queries: DataFrame, items: DataFrame) -> str:
    columns = [*queries.select("query_id").dtypes, *items.drop("vector").dtypes]
    return ", ".join(
        f"{name} {dtype}" for name, dtype in [*columns, ("distance", "double")]
    )


def _first_k_mask(groups: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the first ``k`` occurrences of each value in a sorted array."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups) < k


def _find_top_k_in_block(
    query_matrix: np.ndarray, query_indices: np.ndarray, items: pa.Table, k: int
) -> pa.Table:
    """Find a block's ``k`` nearest items for each of ``query_indices``, returned as ``_query``."""
    id_order = np.asarray(pc.sort_indices(items["item_id"]))
    item_matrix = to_matrix(items["vector"], dtype=None)[id_order]
    item_norms = row_norms(item_matrix)
    k = min(k, len(item_matrix))
    query_norms = row_norms(query_matrix[query_indices])
    # Integer dot products are exact in float32 as long as no sum can reach 2**24.
    is_integer = query_matrix.dtype.kind == item_matrix.dtype.kind == "i"
    fits_float32 = is_integer and query_norms.max() * item_norms.max() < 2**24
    item_matrix = item_matrix.astype(np.float32 if fits_float32 else np.float64)
    inverse_norms = (1 / item_norms).astype(item_matrix.dtype)
    scale = 10.0**DISTANCE_DECIMALS
    chunk_hits = []
    for chunk, chunk_norms in zip(
        split_matrix(query_indices), split_matrix(query_norms)
    ):
        dot_products = query_matrix[chunk].astype(item_matrix.dtype) @ item_matrix.T
        # Prune most items: the smallest of k segment maxima is a lower bound on the top k scores.
        approx_scores = dot_products * inverse_norms
        segment_maxima = np.maximum.reduceat(
            approx_scores, np.arange(k) * len(item_matrix) // k, axis=1
        )
        lower_bounds = (
            segment_maxima.min(axis=1) - _SCREEN_MARGIN * chunk_norms
        ).astype(item_matrix.dtype)
        rows, item_indices = np.divmod(
            np.flatnonzero(approx_scores >= lower_bounds[:, None]), len(item_matrix)
        )
        cosines = dot_products[rows, item_indices] / (
            chunk_norms[rows] * item_norms[item_indices]
        )
        distances = np.floor((1 - cosines) * scale + 0.5) / scale
        top_k = np.lexsort((distances, rows))[_first_k_mask(rows, k)]
        chunk_hits.append(
            (chunk[rows[top_k]], id_order[item_indices[top_k]], distances[top_k])
        )
    hit_query_indices, item_indices, distances = map(np.concatenate, zip(*chunk_hits))
    hits = items.drop_columns("vector").take(item_indices)
    return hits.add_column(0, "_query", [hit_query_indices]).append_column(
        "distance", [distances]
    )


def _search_blocks(
    queries: list[pa.Table], blocks: Iterable[tuple[int, pa.Table]], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest items across the blocks whose cell is in its ``_cells``."""
    query_matrix = np.concatenate(
        [to_matrix(table["vector"], dtype=None) for table in queries]
    )
    query_ids, probes = pa.concat_tables(
        table.select(["query_id", "_cells"]) for table in queries
    )
    cells = np.asarray(pc.list_flatten(probes))
    probe_query_indices = np.asarray(pc.list_parent_indices(probes))

    def merge_hits(partial_hits):
        sort_keys = [(name, "ascending") for name in ("_query", "distance", "item_id")]
        hits = pa.concat_tables(partial_hits).combine_chunks().sort_by(sort_keys)
        return hits.filter(_first_k_mask(np.asarray(hits["_query"]), k))

    partial_hits = []
    for cell, items in blocks:
        if len(query_indices := probe_query_indices[cells == cell]):
            partial_hits.append(
                _find_top_k_in_block(query_matrix, query_indices, items, k)
            )
        if sum(map(len, partial_hits)) > 8 * k * len(query_matrix):
            partial_hits = [merge_hits(partial_hits)]
    if partial_hits:
        hits = merge_hits(partial_hits)
        yield from hits.set_column(
            0, "query_id", query_ids.take(hits["_query"])
        ).to_batches()


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(hits, ["query_id"], ["distance", "item_id"], k)


def _split_batches_by_cell(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    """Split item batches into small single-cell tables, yielding ``(cell, table)`` pairs."""
    for batch in batches:
        cells = np.asarray(batch["_cell"])
        items = batch.drop_columns("_cell")
        for cell in np.unique(cells):
            for item_indices in slice_batches(
                [pa.array(np.flatnonzero(cells == cell))]
            ):
                yield cell, pa.table(items.take(item_indices))


def _search_with_broadcast(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Broadcast one block of queries and search their probed cells without shuffling the items."""
    query_block = (
        queries.select("query_id", "vector", "_cells").toArrow().combine_chunks()
    )
    broadcast_queries = items.sparkSession.sparkContext.broadcast(query_block)

    def search(batches):
        return _search_blocks(
            [broadcast_queries.value], _split_batches_by_cell(batches), k
        )

    return _merge_top_k(
        items.mapInArrow(search, _build_hit_schema(queries, items.drop("_cell"))), k
    )


def search_cells(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Find each query's ``k`` nearest items whose ``_cell`` is in its ``_cells``, block by block.

    The queries are scanned multiple times, as are the items unless the queries fit in one block.
    """
    if 0 < queries.count() <= block_rows(queries):
        return _search_with_broadcast(queries, items, k)
    return _search_in_tiles(queries, items, k)


def _search_in_tiles(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Shard the item blocks and bucket the queries, then search one (shard, bucket) tile per task.

    A query is sent to a shard once, however many cells it probes there, and each item is replicated
    once per query bucket. Cluster parallelism determines both counts; more shards are used only if
    a shard would be too large for a task.
    """
    num_blocks = F.ceil(F.count("*") / block_rows(items)).alias("_blocks")
    layout = LookupTable(
        items.groupBy("_cell").agg(num_blocks, F.count("*").alias("_items")), "_cell"
    )
    # Only about sqrt(n) cells are collected. Round-robin assignment by size balances the shards.
    cells = layout.table.toArrow().sort_by(
        [("_items", "descending"), ("_cell", "ascending")]
    )
    block_counts = np.asarray(cells["_blocks"])
    cells = cells.append_column(
        "_first", [np.cumsum(block_counts) - block_counts]
    ).sort_by("_cell")

    item_blocks = materialize(_pack_item_blocks(items, layout, cells))
    [total_bytes] = item_blocks.agg(F.sum(F.length("parcel"))).first()
    num_buckets = math.ceil(
        math.sqrt(3 * items.sparkSession.sparkContext.defaultParallelism)
    )
    num_shards = max(
        num_buckets,
        math.ceil(
            (total_bytes or 0)
            / get_int_setting(items, SHARD_BYTES_SETTING, SHARD_BYTES)
        ),
    )
    first_tile = F.col("block") % num_shards * num_buckets
    item_blocks = item_blocks.withColumn(
        "tile", F.explode(F.sequence(first_tile, first_tile + num_buckets - 1))
    )
    query_blocks = _pack_query_blocks(queries, cells, num_shards, num_buckets)
    block_size = block_rows(queries)

    def search_tile(tile_rows):
        def search_shard(query_buffer):
            probed_cells = {
                cell
                for table in query_buffer
                for cell in np.unique(pc.list_flatten(table["_cells"]))
            }
            probed_blocks = (
                (cell, deserialize_table(payload))
                for cell, payload in shard
                if cell in probed_cells
            )
            return _search_blocks(query_buffer, probed_blocks, k)

        shard, query_buffer = [], []
        for _, cell, payload in tile_rows:
            if cell is not None:
                shard.append((cell, payload))
                continue
            query_buffer.append(deserialize_table(payload))
            if sum(map(len, query_buffer)) >= block_size:
                yield from search_shard(query_buffer)
                query_buffer = []
        if query_buffer:
            yield from search_shard(query_buffer)

    def search(batches):
        rows = (
            [value.as_py() for value in row] for batch in batches for row in zip(*batch)
        )
        for _, tile_rows in groupby(rows, itemgetter(0)):
            yield from search_tile(tile_rows)

    tiles = (
        item_blocks.unionByName(query_blocks, allowMissingColumns=True)
        .select(F.col("tile").cast("int"), "_cell", "parcel")
        .repartitionById(num_shards * num_buckets, "tile")
        .sortWithinPartitions("tile", F.asc_nulls_last("_cell"))
    )
    return _merge_top_k(
        tiles.mapInArrow(search, _build_hit_schema(queries, items.drop("_cell"))), k
    )


def _pack_item_blocks(
    items: DataFrame, layout: LookupTable, cells: pa.Table
) -> DataFrame:
    """Serialize each cell's items into one ``parcel`` per ``block``, numbered from ``_first``."""
    columns = items.drop("_cell").columns

    def serialize_block(block_items):
        cell = block_items["_cell"][0].as_py()
        block_offset = block_items["_piece"][0].as_py()
        first_block = cells["_first"][np.searchsorted(cells["_cell"], cell)].as_py()
        payload = serialize_table(downcast_vectors(block_items.select(columns)))
        return pa.table(
            {
                "_cell": [cell],
                "block": [first_block + block_offset],
                "parcel": [payload],
            }
        )

    block_offset = F.pmod(F.xxhash64("item_id"), F.col("_blocks")).alias("_piece")
    grouped_items = (
        layout.join(items)
        .select(*items.columns, block_offset)
        .groupBy("_cell", "_piece")
    )
    return grouped_items.applyInArrow(
        serialize_block, "_cell long, block long, parcel binary"
    )


def _pack_query_blocks(
    queries: DataFrame, cells: pa.Table, num_shards: int, num_buckets: int
) -> DataFrame:
    """Serialize queries by ``tile``, routing each to its hash bucket in every shard it probes."""

    def serialize_batches(batches):
        first_blocks = np.asarray(cells["_first"])
        block_counts = np.asarray(cells["_blocks"])
        for batch in filter(len, batches):
            bucket_ids = np.asarray(batch["_lane"])
            query_table = downcast_vectors(pa.table(batch.drop_columns("_lane")))
            cell_indices = pc.index_in(pc.list_flatten(batch["_cells"]), cells["_cell"])
            probe_query_indices = np.asarray(
                pc.list_parent_indices(batch["_cells"]).filter(cell_indices.is_valid())
            )
            cell_indices = np.asarray(cell_indices.drop_null())
            for shard in range(num_shards):
                query_indices = np.unique(
                    probe_query_indices[
                        ((shard - first_blocks) % num_shards < block_counts)[
                            cell_indices
                        ]
                    ]
                )
                for bucket in np.unique(bucket_ids[query_indices]):
                    payload = serialize_table(
                        query_table.take(
                            query_indices[bucket_ids[query_indices] == bucket]
                        )
                    )
                    yield pa.record_batch(
                        {"tile": [shard * num_buckets + bucket], "parcel": [payload]}
                    )

    bucket = F.pmod(F.xxhash64("query_id"), F.lit(num_buckets)).alias("_lane")
    bucketed_df = queries.select("query_id", "vector", "_cells", bucket)
    return bucketed_df.mapInArrow(serialize_batches, "tile long, parcel binary")
