"""Tests comparing the skew-safe operators with plain Python references on data with a hot key."""

import random
import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carelens.functions.matrices import to_arrays
from carelens.functions.vectors import vector_sum
from carelens.operators import metrics, neighbors
from carelens.operators.cells import CellIndex
from carelens.operators.isotonic import with_isotonic_fit
from carelens.operators.joins import Cohort, spread_join
from carelens.operators.ordered import (
    exact_median,
    running_max,
    running_min,
    with_row_index,
    with_global_rank,
    with_running_aggregates,
    with_running_k_smallest,
    total,
)
from carelens.session import create_literal_df
from tests import brute_force
from tests.comparison import assert_same_rows

SCHEMA = "key string, id int, value int"


def make_skewed_rows(count=600, seed=0):
    rng = random.Random(seed)
    keys = ["hot"] * 12 + [None] * 5 + list("abcxyz")
    return [(rng.choice(keys), n, rng.choice([None, *range(30)])) for n in range(count)]


def get_preceding_values(rows, row):
    return [v for key, n, v in rows if key == row[0] and n > row[1] and v is not None]


def max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_running_aggregates_accumulate_across_range_partitions(spark):
    rows = make_skewed_rows()
    aggregates = {
        "sum": total("value"),
        "max": running_max("value"),
        "min": running_min("value"),
    }
    actual_df = with_running_aggregates(
        create_literal_df(spark, rows, SCHEMA), ["key"], [F.desc("id")], aggregates
    )
    preceding_values = [get_preceding_values(rows, row) for row in rows]
    expected = [
        (sum(v), max(v, default=None), min(v, default=None)) for v in preceding_values
    ]
    assert_same_rows(
        actual_df, [row + agg_values for row, agg_values in zip(rows, expected)]
    )


@pytest.mark.parametrize("trend", [0, 1, -1], ids=["random", "improving", "worsening"])
def test_running_k_smallest_is_correct_for_any_trend(spark, trend):
    rows = [
        (key, n, v if v is None else v + trend * n) for key, n, v in make_skewed_rows()
    ]
    df = create_literal_df(spark, rows, SCHEMA)
    actual_df = with_running_k_smallest(df, ["key"], [F.desc("id")], "value", 4)
    preceding_values = [get_preceding_values(rows, row) for row in rows]
    assert_same_rows(
        actual_df,
        [(*row, sorted(v)[:4], len(v)) for row, v in zip(rows, preceding_values)],
    )


def test_row_index_distributes_hot_key_across_partitions(spark):
    indexed_df = with_row_index(
        spark.range(20_000).withColumn("key", F.lit("hot")), ["key"], ["id"]
    )
    assert max_partition_size(indexed_df.filter("position = id")) < 20_000 / 2
    assert indexed_df.filter("position <> id").isEmpty()


def test_exact_median(spark):
    rows = make_skewed_rows() + [
        ("even", 0, 1),
        ("even", 1, 4),
        ("single", 0, 7),
        ("none", 0, None),
    ]
    groups = {key: get_preceding_values(rows, (key, -1)) for key, _, _ in rows}
    expected = [
        (key, float(np.median(values))) for key, values in groups.items() if values
    ]
    assert_same_rows(
        exact_median(create_literal_df(spark, rows, SCHEMA), ["key"], "value"), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_matches_unsalted_join(spark, how):
    left_df = create_literal_df(spark, make_skewed_rows(), SCHEMA)
    right_df = create_literal_df(
        spark, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, n int"
    )
    joined_df = spread_join(left_df, right_df, "key", how, salt=["id"])
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))


def test_spread_join_distributes_hot_key_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(8_000).withColumn("key", F.least("id", F.lit(5)))
    joined_df = spread_join(
        skewed_df, spark.range(6).toDF("key"), "key", "inner", salt=["id"]
    )
    assert max_partition_size(joined_df) < 8_000 / 4


def test_cohort_rejects_bare_string_id(spark):
    with pytest.raises(TypeError):
        Cohort(spark, "P1")


def test_vector_sum_is_exact_for_integer_values(spark):
    rows = [(key, [n - 300.0, 2.0**24]) for key, n, _ in make_skewed_rows()]
    rows += [("cancels", [x, 0.0]) for x in (1.0, 1.0, 2.0, 3.0, -7.0)]
    expected = {
        key: np.sum([v for k, v in rows if k == key], axis=0).tolist()
        for key, _ in rows
    }
    df = create_literal_df(spark, rows, "key string, v array<float>")
    assert dict(df.groupBy("key").agg(vector_sum(F.col("v"))).collect()) == expected


def test_discrimination_metrics_match_known_values(spark):
    rows = [(0.1, 0), (0.4, 0), (0.6, 0), (0.6, 1), (0.9, 1)]
    df = create_literal_df(spark, rows, "risk_score double, outcome int")
    assert_same_rows(
        metrics.compute_discrimination_metrics(df),
        [(5, 2, 0.4, 11 / 12, 2 / 3, 1.0, 1 / 3)],
    )
    assert (
        metrics.compute_discrimination_metrics(df.filter("outcome = 0"))
        .first()
        .auc_score
        is None
    )


def test_isotonic_fit_matches_max_min_formula(spark):
    rng = random.Random(3)
    scored_rows = [(key, n, (value or 0) / 30) for key, n, value in make_skewed_rows()]
    rows = [(*row, int(rng.random() < 0.75 * row[2])) for row in scored_rows]

    def compute_expected_fit(key, score):
        group = [(s, outcome) for k, _, s, outcome in rows if k == key]
        scores = {s for s, _ in group}

        def mean(low, high):
            outcomes = [outcome for s, outcome in group if low <= s <= high]
            return Fraction(sum(outcomes), len(outcomes))

        lower_bounds = [s for s in scores if s <= score]
        upper_bounds = [s for s in scores if s >= score]
        return float(
            max(min(mean(low, high) for high in upper_bounds) for low in lower_bounds)
        )

    expected_fits = {
        pair: compute_expected_fit(*pair)
        for pair in {(key, score) for key, _, score, _ in rows}
    }
    df = create_literal_df(
        spark, rows, "key string, id int, risk_score double, outcome int"
    )
    actual_df = with_isotonic_fit(df, "key", "id", "fit")
    assert_same_rows(actual_df, [(*row, expected_fits[row[0], row[2]]) for row in rows])


@pytest.fixture(scope="module")
def vectors():
    """Return query and item vectors with many ties: a third of items are duplicates, some are zero."""
    rng = np.random.default_rng(0)
    items = rng.integers(-2, 3, (300, 6)).astype(float)
    items[::3], items[1::50] = items[0], 0
    return np.vstack([items[:12], rng.normal(size=(28, 6))]), items


def make_vector_dfs(spark, queries, items):
    return (
        create_literal_df(
            spark, enumerate(matrix.tolist()), f"{id_col} int, vector array<double>"
        )
        for id_col, matrix in (("query_id", queries), ("item_id", items))
    )


@pytest.mark.parametrize("block_rows", [1_000, 16], ids=["broadcast", "shuffled"])
def test_exact_neighbors(spark, setting, vectors, block_rows):
    setting("spark.carelens.vectorBlockRows", str(block_rows))
    expected = [
        (query_id, int(item_id), float(distances[item_id]), rank)
        for query_id, distances in enumerate(brute_force.cosine_distances(*vectors))
        for rank, item_id in enumerate(distances.argsort(kind="stable")[:5], start=1)
    ]
    queries_df, items_df = make_vector_dfs(spark, *vectors)
    for candidates_df in (items_df, neighbors.limit_duplicate_vectors(items_df, 5)):
        assert_same_rows(
            neighbors.find_nearest_neighbors(queries_df, candidates_df, 5), expected
        )


def test_search_task_peak_memory_is_bounded_for_large_batches(spark, monkeypatch):
    def spy_map_in_arrow(df, func, schema):
        captured_funcs.append(func)
        return map_in_arrow(df, func, schema)

    item_vectors = np.random.default_rng(0).normal(size=(40_000, 64))
    queries_df, items_df = make_vector_dfs(spark, item_vectors[:100], item_vectors[:1])
    captured_funcs = []
    map_in_arrow = type(items_df).mapInArrow
    monkeypatch.setattr(type(items_df), "mapInArrow", spy_map_in_arrow)
    neighbors.find_nearest_neighbors(queries_df, items_df, 1)

    ids = np.arange(len(item_vectors))
    batch = pa.record_batch(
        {"item_id": ids, "vector": to_arrays(item_vectors), "_cell": 0 * ids}
    )
    tracemalloc.start()
    hits = pa.Table.from_batches(captured_funcs[0]([batch]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < item_vectors.nbytes / 2
    exact_matches = [
        (hit["query_id"], hit["item_id"])
        for hit in hits.to_pylist()
        if not hit["distance"]
    ]
    assert exact_matches == [(n, n) for n in range(100)]


@pytest.mark.parametrize("items", [300, 3, 0])
def test_approximate_search_returns_k_hits_with_correct_distances(
    spark, setting, vectors, items
):
    setting("spark.carelens.vectorBlockRows", "16")
    queries_df, items_df = make_vector_dfs(spark, vectors[0], vectors[1][:items])
    hits = CellIndex.build(items_df).search(queries_df, 5, effort=1).collect()
    exact_distances = brute_force.cosine_distances(vectors[0], vectors[1][:items])
    assert len(hits) == len({hit[:2] for hit in hits}) == 40 * min(5, items)
    assert all(
        hit.distance == pytest.approx(exact_distances[hit[:2]], abs=1e-12)
        for hit in hits
    )
    is_relevant = [
        exact_distances[hit[:2]] <= np.sort(exact_distances[hit.query_id])[:5].max()
        for hit in hits
    ]
    assert sum(is_relevant) >= 0.9 * len(hits)


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_shuffle_size_does_not_scale_with_probe_count(spark, setting):
    setting("spark.carelens.vectorBlockRows", "100")
    points = np.random.default_rng(0).integers(-9, 10, (400, 256)).astype(float)
    queries_df, items_df = make_vector_dfs(spark, points, points)
    items_df = items_df.withColumn("_cell", F.col("item_id") % 200)

    def measure_shuffle_bytes(num_probes):
        bytes_before = get_shuffle_write_bytes(spark)
        probes_df = queries_df.withColumn(
            "_cells", F.sequence(F.lit(0), F.lit(num_probes - 1))
        )
        assert len(neighbors.search_cells(probes_df, items_df, 1).collect()) == len(
            points
        )
        return get_shuffle_write_bytes(spark) - bytes_before

    assert measure_shuffle_bytes(200) < 1.5 * measure_shuffle_bytes(50)


@pytest.mark.parametrize("largest", [3, 30_000, 2**24 + 1])
def test_packed_integer_vectors_give_exact_neighbors_across_shards(
    spark, setting, largest
):
    setting("spark.carelens.vectorBlockRows", "16")
    setting("spark.carelens.vectorShardBytes", "2000")
    points = (
        np.random.default_rng(0).integers(-largest, largest, (300, 6)).astype(float)
    )
    points[0, 0] = largest
    expected = [
        (query_id, int(item_id), float(distances[item_id]), rank)
        for query_id, distances in enumerate(
            brute_force.cosine_distances(points[:100], points)
        )
        for rank, item_id in enumerate(distances.argsort(kind="stable")[:3], start=1)
    ]
    assert_same_rows(
        neighbors.find_nearest_neighbors(
            *make_vector_dfs(spark, points[:100], points), 3
        ),
        expected,
    )


def test_index_is_reusable_and_exact_when_all_cells_are_probed(spark, vectors):
    queries_df, items_df = make_vector_dfs(spark, *vectors)
    index = CellIndex.build(items_df)
    for batch_df in (
        queries_df.filter("query_id < 20"),
        queries_df.filter("query_id >= 20"),
    ):
        hits_df = index.search(batch_df, 3, effort=100)
        assert_same_rows(
            hits_df, neighbors.find_nearest_neighbors(batch_df, items_df, 3)
        )


def test_index_is_independent_of_partitioning_and_block_size(spark, setting, vectors):
    queries_df, items_df = make_vector_dfs(spark, *vectors)
    expected = CellIndex.build(items_df).search(queries_df, 3, effort=0.1).collect()
    setting("spark.carelens.vectorBlockRows", "10")
    assert_same_rows(
        CellIndex.build(items_df.repartition(5)).search(queries_df, 3, effort=0.1),
        expected,
    )


def test_global_rank_handles_ties_across_range_partitions(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    values = [None] * 5 + [3] * 300 + [n // 2 for n in range(100)]
    df = create_literal_df(spark, zip(values), "value int").repartition(12)
    sorted_values = sorted(values, key=lambda value: (value is not None, value))
    actual = with_global_rank(df, {"value": F.asc_nulls_first}, "rank").collect()
    assert actual == [
        (value, sorted_values.index(value) + 1) for value in sorted_values
    ]
