"""Sums and cosine distances of array columns, evaluated in the JVM."""

import json
from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F

# Round distances to this precision so floating-point error doesn't affect ranking.
DISTANCE_DECIMALS = 9


def squared_norm(vector: Column) -> Column:
    """Compute a vector's squared L2 norm in double precision."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def vector_sum(vector: Column) -> Column:
    """Sum a group's vectors element-wise, with map-side partial aggregation.

    MLlib derives the sum from a running mean, which introduces floating-point error. Rounding to
    a multiple of 2**-20 (about 1e-6) removes it, so integer sums are exact and order-independent.
    """
    scale = float(2**20)
    summed = vector_to_array(Summarizer.sum(array_to_vector(vector)))
    return F.transform(summed, lambda x: F.rint(x * scale) / scale + 0.0)


def to_sparse_query(vector: Column) -> Column:
    """Return a vector's non-zero terms and L2 norm, so a short query reads only a few indices."""
    terms = F.transform(
        vector,
        lambda x, index: F.struct(
            index.alias("slot"), x.cast("double").alias("weight")
        ),
    )
    return F.struct(
        F.filter(terms, lambda term: term["weight"] != 0).alias("terms"),
        F.sqrt(squared_norm(vector)).alias("norm"),
    )


def query_literal(vector: Iterable[float]) -> Column:
    """Convert a Python vector to a constant column in the ``to_sparse_query`` format."""
    terms = [{"slot": index, "weight": float(x)} for index, x in enumerate(vector) if x]
    query = {"terms": terms, "norm": sum(term["weight"] ** 2 for term in terms) ** 0.5}
    schema = "terms array<struct<slot int, weight double>>, norm double"
    return F.from_json(F.lit(json.dumps(query)), schema)


def cosine_distance(vector: Column, norm: Column, query: Column) -> Column:
    """Compute the cosine distance between a vector with L2 norm ``norm`` and a sparse query.

    Returns 1 if either is a zero vector.
    """
    dot_product = F.aggregate(
        query["terms"],
        F.lit(0.0),
        lambda acc, term: acc + term["weight"] * F.get(vector, term["slot"]),
    )
    similarity = F.coalesce(F.try_divide(dot_product, norm * query["norm"]), F.lit(0.0))
    return F.round(1 - similarity, DISTANCE_DECIMALS)
