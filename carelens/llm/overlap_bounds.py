"""Prune near-duplicate candidates per text in buckets too large for pairwise comparison.

Pages generated from one template share buckets without being near duplicates. They differ in
shingles that no other text has, which one aggregation by shingle identifies. A text's remaining
shingles bound its overlap with any other text, which gives its ``reach``: the maximum weight that
a near duplicate of it can have. Two texts can match only if neither's weight exceeds the other's
``reach``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.arrays import to_list_array
from carelens.llm.bag_minhash import build_shingle_bags
from carelens.llm.batches import map_texts
from carelens.operators.joins import KeySet, LookupTable
from carelens.session import materialize


def compute_shared_weights(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles of each ``node`` that also occur in a ``text`` from another ``group``.

    Nodes with no shared shingles are omitted.
    """

    def extract_shingles(batch):
        bags = build_shingle_bags(batch, shingle_words)
        fields = [bags.elements.view(np.int64), bags.weights]
        return [
            to_list_array(
                pa.StructArray.from_arrays(fields, ["shingle", "count"]), bags.offsets
            )
        ]

    bag_schema = "bag array<struct<shingle: long, count: long>>"
    bags = map_texts(texts, extract_shingles, bag_schema, keep=["node", "group"])
    shingles = bags.select("node", "group", F.inline("bag"))
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("several")
    )
    shared_shingles = KeySet(
        shingle_flags.filter("several").select("shingle")
    ).restrict(shingles)
    return shared_shingles.groupBy("node").agg(F.sum("count").alias("shareable"))


def filter_by_overlap_bound(
    members: DataFrame, shared_weights: DataFrame, threshold: float
) -> DataFrame:
    """Keep ``members`` that may be in a near-duplicate pair where at least one side is ``outside``.

    ``members`` also needs ``bucket``, ``node`` and ``weight`` columns. There are no false negatives.
    """
    max_partner_weight = F.ceil(F.col("shareable") * (1 + 1 / threshold)) - F.col(
        "weight"
    )
    with_bounds = materialize(
        members.join(shared_weights, "node").withColumn("reach", max_partner_weight)
    )
    outside_members = _filter_by_partner_bounds(
        with_bounds.filter("outside"), with_bounds
    )
    inside_members = _filter_by_partner_bounds(
        with_bounds.filter(~F.col("outside")), outside_members
    )
    return outside_members.union(inside_members).select(members.columns)


def _filter_by_partner_bounds(members: DataFrame, partners: DataFrame) -> DataFrame:
    bucket_bounds = partners.groupBy("bucket").agg(
        F.min("weight").alias("lightest"), F.max("reach").alias("farthest")
    )
    is_within_bounds = (F.col("lightest") <= F.col("reach")) & (
        F.col("weight") <= F.col("farthest")
    )
    return (
        LookupTable(bucket_bounds, "bucket")
        .join(members)
        .filter(is_within_bounds)
        .select(members.columns)
    )
