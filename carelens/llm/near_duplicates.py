"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

Identical texts map to one node. Nodes whose BagMinHash signatures match in a band share an LSH
bucket, and every edge is verified on the full shingle bags. To avoid all-pairs comparison:

1. Each member is compared only with the bucket's most connected member, its pivot. This links most
   members of any duplicate group.
2. Members still outside the pivot's group may match another member. Where there are many, as with
   pages generated from one template, those with too much unique text are pruned individually.
3. The remaining members are compared with members of other groups, unless a summary of a few
   hundred bytes per text already rules out a match.

The resulting groups match an all-pairs comparison within every bucket, with no cap on bucket size.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.arrays import to_list_array, mix64, row_sums
from carelens.llm.bag_minhash import (
    compute_parity_bitmaps,
    build_shingle_bags,
    compute_signatures,
    weighted_jaccard,
)
from carelens.llm.batches import (
    SLICE_BYTES,
    transform_preserving_columns,
    map_texts,
    slice_bounds,
    text_or_empty,
)
from carelens.llm.components import connected_components
from carelens.llm.overlap_bounds import compute_shared_weights, filter_by_overlap_bound
from carelens.operators.joins import LookupTable, spread_join
from carelens.operators.ranking import top_k_per_group
from carelens.session import materialize

PARITY_WORDS = 32

# Buckets with more members than this outside the pivot's group are pruned first. No match is lost.
FEW_OUTSIDERS = 64


class SimilarityConfig(NamedTuple):
    """Similarity and LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares a band with probability 0.99994, and
    a pair with similarity 0.85 has a false negative rate of one in four million.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 6

    @property
    def size(self) -> int:
        """The number of values in a signature."""
        return self.bands * self.rows_per_band


def find_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the ``doc_id``, ``class_id`` and ``class_size`` of each document.

    A class is a connected component of near duplicates. Its ID is its smallest ``doc_id``, null
    only if all are null. Words are split on whitespace and lower-cased. Texts shorter than one
    shingle match if all their words do, and all texts without words form a single class.
    """
    digests = materialize(docs.select("doc_id", _digest()))
    members = materialize(
        _with_group(digests, _cluster_candidate_texts(docs, likeness))
    )
    classes = members.groupBy("_group").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    joined = spread_join(members, classes, "_group", "inner", salt=["doc_id"])
    return joined.select("doc_id", "class_id", "class_size")


def remove_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping one unchanged row per class from ``find_duplicate_classes``.

    Keeps the row with the smallest ``doc_id`` (nulls last), breaking ties by text digest.
    """

    def deduplicate(rows):
        keyed = _with_group(
            rows.select("*", _digest()), _cluster_candidate_texts(rows, likeness)
        )
        sizes = keyed.groupBy("_group").agg(F.count("*").alias("_size"))
        with_sizes = LookupTable(sizes.filter(F.col("_size") > 1), "_group").join(
            keyed, "left"
        )
        order = [F.asc_nulls_last("doc_id"), "_digest"]
        representatives = top_k_per_group(
            with_sizes.filter(F.col("_size") > 1), ["_group"], order, 1
        )
        return with_sizes.filter(F.isnull("_size")).unionByName(
            representatives.drop("rank")
        )

    return transform_preserving_columns(docs, ["doc_id", "text"], deduplicate)


def _digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("_digest")


def _with_group(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = LookupTable(clusters, "_digest").join(rows, "left")
    return joined.withColumn(
        "_group", F.coalesce(F.unhex(F.hex("_root")), "_digest")
    ).drop("_root")


def _cluster_candidate_texts(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the ``_digest`` and group ``_root`` node of each text that shares a bucket."""
    hashed_texts = docs.select(_digest(), text_or_empty().alias("text"))
    signatures = _compute_buckets_and_sketches(hashed_texts, likeness).dropDuplicates(
        ["_digest"]
    )
    nodes = materialize(signatures.withColumn("node", F.monotonically_increasing_id()))

    members = _bucket_members(nodes)
    candidate_nodes = nodes.drop("buckets").join(
        members.select("node").distinct(), "node"
    )
    texts = materialize(
        LookupTable(candidate_nodes, "_digest")
        .join(hashed_texts)
        .dropDuplicates(["node"])
    )

    pivot_pairs = members.filter(F.col("node") != F.col("pivot")).select(
        "node", "pivot"
    )
    pivot_pairs = materialize(_with_similarity(pivot_pairs, texts, likeness))
    is_match = F.col("similarity") >= likeness.threshold
    edges = pivot_pairs.filter(is_match).select("node", "pivot")
    groups = _with_roots(_compute_profiles(texts, likeness), "node", edges)

    unresolved = _prune_large_buckets(
        _find_unresolved_members(members, pivot_pairs, groups), texts, likeness
    )
    candidate_pairs = _doubtful_pairs(unresolved, likeness)
    group_edges = (
        _with_similarity(candidate_pairs, texts, likeness)
        .filter(is_match)
        .select("group", "other_group")
    )
    groups = _with_roots(
        groups.select("_digest", "node", "group"), "group", group_edges
    )
    return groups.select("_digest", F.col("group").alias("_root"))


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """List each ``node`` per shared ``bucket``, with the bucket's most connected node as ``pivot``."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = LookupTable(
        entries.groupBy("bucket").count().filter(F.col("count") > 1), "bucket"
    )
    degree = F.sum("count").over(Window.partitionBy("node"))
    members = materialize(
        shared_buckets.join(entries).select("bucket", "node", degree.alias("mates"))
    )
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("mates", "node"))["node"].alias("pivot")
    )
    return LookupTable(pivots, "bucket").join(members.drop("mates"))


def _with_roots(rows: DataFrame, join_key: str, edges: DataFrame) -> DataFrame:
    """Set ``group`` to the smallest value in the connected component of each row's ``join_key``."""
    roots = connected_components(edges).toDF(join_key, "root")
    joined = spread_join(rows, roots, join_key, "left", salt=["node"])
    return materialize(
        joined.withColumn("group", F.coalesce("root", join_key)).drop("root")
    )


def _compute_buckets_and_sketches(
    texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Compute each text's LSH ``buckets`` and a ``sketch`` of two bits per signature value."""

    def hash_batch(batch):
        signatures = compute_signatures(
            build_shingle_bags(batch, likeness.shingle_words), likeness.size
        )
        hashes = mix64(
            mix64(signatures.view(np.uint64))
            + np.arange(likeness.size, dtype=np.uint64)
        )
        buckets = hashes.reshape(len(batch), likeness.bands, -1).sum(axis=2)
        padded = np.pad(hashes & 3, [(0, 0), (0, -likeness.size % 32)])
        bit_pairs = padded.reshape(len(batch), -1, 32) << np.arange(
            0, 64, 2, dtype=np.uint64
        )
        return [
            _matrix_to_list_array(buckets),
            _matrix_to_list_array(bit_pairs.sum(axis=2)),
        ]

    return map_texts(
        texts, hash_batch, "buckets array<long>, sketch array<long>", keep=["_digest"]
    )


def _compute_profiles(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Replace ``text`` with the total ``weight`` and ``parity`` bitmap of its shingle bag."""

    def profile_batch(batch):
        bags = build_shingle_bags(batch, likeness.shingle_words)
        return [
            row_sums(bags.weights, bags.offsets),
            _matrix_to_list_array(compute_parity_bitmaps(bags, PARITY_WORDS)),
        ]

    passthrough_cols = texts.drop("text").columns
    return map_texts(
        texts, profile_batch, "weight long, parity array<long>", keep=passthrough_cols
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(
        matrix.ravel().view(np.int64), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _find_unresolved_members(
    members: DataFrame, pivot_pairs: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return non-pivot member profiles for buckets with any member ``outside`` the pivot's group."""
    pivots = groups.select(
        F.col("node").alias("pivot"), F.col("group").alias("pivot_group")
    )
    assignments = spread_join(pivot_pairs, pivots, "pivot", "inner", salt=["node"])
    assignments = assignments.join(groups.select("node", "group"), "node")
    assignments = assignments.withColumn(
        "outside", F.col("group") != F.col("pivot_group")
    )
    assignments = materialize(
        members.join(assignments, ["node", "pivot"]).drop("pivot", "pivot_group")
    )
    outside_counts = (
        assignments.filter("outside")
        .groupBy("bucket")
        .agg(F.count("*").alias("n_outside"))
    )
    unresolved = LookupTable(outside_counts, "bucket").join(assignments)
    return materialize(
        unresolved.join(groups.drop("_digest", "group").hint("merge"), "node")
    )


def _prune_large_buckets(
    unsettled: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Drop members of large buckets whose overlap bound rules out any match in that bucket."""
    is_large_bucket = F.col("n_outside") > FEW_OUTSIDERS
    large_bucket_members = unsettled.filter(is_large_bucket)
    nodes = LookupTable(large_bucket_members.select("node", "group").distinct(), "node")
    if not nodes.size:
        return unsettled
    shared_weights = compute_shared_weights(
        nodes.join(texts.select("node", "text")), likeness.shingle_words
    )
    return unsettled.filter(~is_large_bucket).union(
        filter_by_overlap_bound(
            large_bucket_members, shared_weights, likeness.threshold
        )
    )


def _doubtful_pairs(unsettled: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return candidate near-duplicate pairs that share a bucket but belong to different groups."""
    renames = {name: f"other_{name}" for name in unsettled.columns if name != "bucket"}
    outside_members = unsettled.filter("outside").withColumnsRenamed(renames)
    is_canonical_order = ~F.col("outside") | (F.col("group") < F.col("other_group"))
    pairs = spread_join(unsettled, outside_members, "bucket", "inner", salt=["node"])
    return pairs.filter(is_canonical_order & _is_candidate_pair(likeness))[
        "node", "other_node", "group", "other_group"
    ]


def _is_candidate_pair(likeness: SimilarityConfig) -> Column:
    """Build a prefilter of triangle inequality, sketch and parity checks, cheapest first."""

    def xor_elements(name, length):
        return (
            F.col(name)[n].bitwiseXOR(F.col(f"other_{name}")[n]) for n in range(length)
        )

    # Jaccard distance is a metric, so near duplicates have similar distances to the pivot.
    max_distance = 1 - likeness.threshold
    epsilon = 1e-9
    passes_triangle = (
        F.abs(F.col("similarity") - F.col("other_similarity")) <= max_distance + epsilon
    )

    # Allow sketch mismatches up to five standard deviations above the mean at the threshold.
    expected_mismatches = likeness.size * 0.75 * max_distance
    mismatches = sum(
        F.bit_count(
            bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(0x5555555555555555)
        )
        for bits in xor_elements("sketch", math.ceil(likeness.size / 32))
    )
    passes_sketch = mismatches <= expected_mismatches + 5 * math.sqrt(
        expected_mismatches * (1 - 0.75 * max_distance)
    )

    max_symmetric_diff = (F.col("weight") + F.col("other_weight")) * (
        max_distance / (2 - max_distance) + epsilon
    )
    parity_diffs = F.zip_with(
        "parity", "other_parity", lambda a, b: F.bit_count(a.bitwiseXOR(b))
    )
    return (
        passes_triangle
        & passes_sketch
        & (
            F.aggregate(parity_diffs, F.lit(0), lambda acc, x: acc + x)
            <= max_symmetric_diff
        )
    )


def _with_similarity(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Deduplicate ``pairs`` and add the exact ``similarity`` of the nodes in the first two columns."""
    pairs = materialize(pairs.distinct())
    columns = pairs.columns
    schema = pairs.withColumn("similarity", F.lit(0.0)).schema

    def compute_similarities(batches):
        for batch in batches:
            sizes = sum(
                pc.binary_length(batch[side]).to_numpy() for side in ("left", "right")
            )
            for start, end in slice_bounds(sizes, 2 * SLICE_BYTES):
                chunk = batch.slice(start, end - start)
                encoded = pa.concat_arrays(
                    [chunk["left"], chunk["right"]]
                ).dictionary_encode()
                bags = build_shingle_bags(encoded.dictionary, likeness.shingle_words)
                similarity = weighted_jaccard(
                    bags, *encoded.indices.to_numpy().reshape(2, -1)
                )
                yield chunk.select(columns).append_column(
                    "similarity", pa.array(similarity)
                )

    (left_key, right_key), texts = columns[:2], texts.select("node", "text")
    joined = spread_join(
        pairs, texts.toDF(right_key, "right"), right_key, "left", salt=[left_key]
    )
    joined = spread_join(
        joined,
        texts.toDF(left_key, "left"),
        left_key,
        "left",
        salt=[right_key],
        like=pairs,
    )
    return joined.mapInArrow(compute_similarities, schema)
