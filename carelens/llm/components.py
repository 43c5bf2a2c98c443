"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators.joins import spread_join
from carelens.session import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to the smallest node in its component, its ``root``.

    Root nodes have no output row. The number of iterations is logarithmic in the component size,
    and a node's edges are never collected in a single task.
    """
    src, dst = pairs.columns
    directed = pairs.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialize(directed.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_stars(materialize(_large_stars(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a smaller node has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("edges") > 1)).count() == 0


def _large_stars(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = spread_join(edges, min_neighbours, "root", "left", salt=["node"])
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_stars(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = spread_join(edges, min_neighbours, "node", "inner", salt=["root"])
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()
