"""Approximate nearest neighbor search with an inverted file (IVF) index.

Items are clustered into about ``sqrt(n)`` cells, and each query exhaustively searches only its
nearest cells. The centroids are stored as a DataFrame and fitted deterministically on all items.
See ``neighbors`` for the query and item schemas.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.matrices import split_matrix, row_norms, to_arrays, to_matrix
from carelens.functions.vectors import DISTANCE_DECIMALS, vector_sum
from carelens.operators.joins import KeySet
from carelens.operators.neighbors import (
    block_rows,
    find_nearest_neighbors,
    search_cells,
)
from carelens.session import materialize

CENTROID_PASSES = 2
# Unit vectors are quantized to integer multiples of this step so their sum is order-independent.
DIRECTION_STEP = 2.0**-10


@dataclass(frozen=True)
class CellIndex:
    """An IVF index: items with their ``_cell``, and each non-empty ``_cell`` with its ``vector``.

    The index is built once, can be persisted as two tables, and is reusable across searches.
    """

    items: DataFrame
    centroids: DataFrame

    @classmethod
    def build(cls, items: DataFrame) -> "CellIndex":
        """Build the index with a few spherical k-means iterations, each one Spark aggregation."""
        items = materialize(items)
        seeds = items.orderBy(F.xxhash64("item_id"), "item_id").limit(
            math.isqrt(items.count())
        )
        centroids = materialize(
            seeds.select(F.xxhash64("item_id").alias("_cell"), "vector")
        )
        for _ in range(CENTROID_PASSES):
            centroids = materialize(_compute_centroids(_assign_cells(items, centroids)))
        assigned_df = materialize(_assign_cells(items, centroids))
        return cls(
            assigned_df,
            materialize(
                centroids.join(assigned_df.select("_cell").distinct(), "_cell")
            ),
        )

    def search(self, queries: DataFrame, k: int, effort: float) -> DataFrame:
        """Return each query's ``k`` nearest items within its nearest cells, with exact distances.

        Each query probes ``effort`` times the square root of the number of cells, and at least
        ``k`` cells so that it gets enough results. Unprobed cells are pruned from the scan.
        """
        num_probes = max(math.ceil(effort * math.sqrt(self.centroids.count())), k)
        queries = materialize(
            _with_nearest_cells(queries, "query_id", self.centroids, num_probes)
        )
        probed_cells = KeySet(
            queries.select(F.explode("_cells").alias("_cell")).distinct()
        )
        items = probed_cells.restrict(
            self.items.filter(probed_cells.enclosing_ranges())
        )
        return search_cells(queries, items, k)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = to_matrix(vectors)
    return matrix / row_norms(matrix)[:, None]


def _with_nearest_cells(
    df: DataFrame, key: str, centroids: DataFrame, num_cells: int
) -> DataFrame:
    """Add the ``num_cells`` nearest ``_cells``. Centroids are broadcast if they fit in one block."""
    num_centroids = centroids.count()
    if not 0 < num_centroids <= block_rows(df):
        queries = df.select(F.col(key).alias("query_id"), "vector")
        hits = find_nearest_neighbors(
            queries, centroids.withColumnRenamed("_cell", "item_id"), num_cells
        )
        cells = (
            hits.groupBy("query_id").agg(F.collect_list("item_id")).toDF(key, "_cells")
        )
        return df.join(cells.hint("merge"), key)

    centroid_table = centroids.toArrow().sort_by("_cell")
    centroid_block = (
        centroid_table["_cell"].to_numpy(),
        _normalize_vectors(centroid_table["vector"]).T,
    )
    broadcast_centroids = df.sparkSession.sparkContext.broadcast(centroid_block)

    def get_nearest_indices(cosines):
        cosines = cosines.round(DISTANCE_DECIMALS)
        if num_cells == 1:
            return cosines.argmax(axis=1, keepdims=True)
        return np.argsort(-cosines, kind="stable")[:, :num_cells]

    @F.arrow_udf("array<long>")
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        cell_ids, centroid_matrix = broadcast_centroids.value
        cosine_chunks = (
            chunk @ centroid_matrix
            for chunk in split_matrix(_normalize_vectors(vectors))
        )
        return to_arrays(
            np.concatenate(
                [cell_ids[get_nearest_indices(cosines)] for cosines in cosine_chunks]
            )
        )

    return df.withColumn("_cells", nearest_cells("vector"))


def _assign_cells(items: DataFrame, centroids: DataFrame) -> DataFrame:
    cell = F.col("_cells")[0].alias("_cell")
    return _with_nearest_cells(items, "item_id", centroids, 1).select(
        *items.columns, cell
    )


def _compute_centroids(assigned_df: DataFrame) -> DataFrame:
    def sum_by_cell(batches):
        for batch in filter(len, batches):
            batch = batch.sort_by("_cell")
            cell_ids, offsets = np.unique(batch["_cell"], return_index=True)
            sums = np.add.reduceat(
                np.rint(_normalize_vectors(batch["vector"]) / DIRECTION_STEP), offsets
            )
            yield pa.record_batch({"_cell": cell_ids, "vector": to_arrays(sums)})

    vectors_df = assigned_df.select("_cell", "vector")
    partial_sums = vectors_df.mapInArrow(
        sum_by_cell, "_cell long, vector array<double>"
    )
    total = F.transform(vector_sum(F.col("vector")), lambda value: F.rint(value))
    return partial_sums.groupBy("_cell").agg(total.alias("vector"))
