import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from carelens.llm import near_duplicates
from carelens.llm.bag_minhash import (
    ShingleBags,
    compute_parity_bitmaps,
    build_shingle_bags,
    compute_signatures,
    weighted_jaccard,
)
from carelens.llm.components import connected_components
from carelens.llm.near_duplicates import (
    SimilarityConfig,
    find_duplicate_classes,
    remove_near_duplicates,
)
from carelens.llm.queries import near_duplicate_classes
from carelens.session import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)


def bag_of(text):
    words = tuple(split_words((text or "").lower()))
    return Counter(words[n : n + 5] for n in range(max(len(words) - 4, bool(words))))


def jaccard_similarity(a, b):
    intersection = sum(min(a[key], b[key]) for key in a.keys() & b.keys())
    return (
        intersection / (a.total() + b.total() - intersection)
        if intersection
        else float(not a and not b)
    )


def expected_clusters(rows):
    """Yield each document's ID, cluster ID and cluster size using all-pairs comparison."""
    bags = [bag_of(text) for _, text in rows]
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (
            clusters[a] is not clusters[b]
            and jaccard_similarity(bags[a], bags[b]) >= 0.8
        ):
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    for (doc_id, _), cluster in zip(rows, clusters):
        yield doc_id, min({rows[n][0] for n in cluster} - {None}, default=None), len(
            cluster
        )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "left, right",
    [
        ([1], [3]),
        ([5, 1, 9], [7, 1, 2]),
        ([1000, 3], [900, 400]),
        ([1] * 900, [2] * 900),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(left, right):
    trials, size = 200, len(left)
    elements = (
        np.random.default_rng(0).integers(0, 1 << 63, (trials, size)).astype(np.uint64)
    )
    weights = np.tile(left + right, trials)
    signatures = compute_signatures(
        ShingleBags(np.tile(elements, 2).ravel(), weights, np.arange(401) * size), 128
    )
    exact_jaccard = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        exact_jaccard, abs=0.012
    )


def test_signatures_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, make_random_text(1, 90_000)]
    batch_signatures = compute_signatures(build_shingle_bags(pa.array(texts), 5), 64)
    for text, expected in zip(texts, batch_signatures):
        assert (
            compute_signatures(build_shingle_bags(pa.array([text], pa.string()), 5), 64)
            == expected
        ).all()


def test_weighted_jaccard_counts_repeated_shingles():
    texts = [make_random_text(n, n, 2) for n in range(0, 200, 7)] + [
        "a b",
        "A  b",
        None,
    ]
    left, right = np.array(list(combinations(range(len(texts)), 2))).T
    expected = [
        jaccard_similarity(bag_of(texts[a]), bag_of(texts[b]))
        for a, b in zip(left, right)
    ]
    assert (
        weighted_jaccard(build_shingle_bags(pa.array(texts), 5), left, right).tolist()
        == expected
    )


def test_parity_bitmaps_give_lower_bound_on_symmetric_difference():
    texts = [make_random_text(0, n, 2) for n in range(0, 300, 11)]
    bitmaps = compute_parity_bitmaps(build_shingle_bags(pa.array(texts), 5), 32)
    bags = list(map(bag_of, texts))
    for a, b in combinations(range(len(texts)), 2):
        difference_size = (bags[a] - bags[b]).total() + (bags[b] - bags[a]).total()
        assert (
            difference_size / 2
            < np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum()
            <= difference_size
        )


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(100, 300)),
        (5, 5),
        (7000, 7000),
    ]
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 300), 999]
    ]
    assert_same_rows(
        connected_components(create_literal_df(spark, edges, "a long, b long")),
        expected,
    )


@pytest.mark.parametrize("few_outsiders", [near_duplicates.FEW_OUTSIDERS, 0])
@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(), SimilarityConfig(bands=8, rows_per_band=1)]
)
def test_duplicate_classes_match_brute_force(
    spark, likeness, few_outsiders, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "FEW_OUTSIDERS", few_outsiders)
    base = make_random_text("base", 200)
    passage = make_random_text("passage", 100)
    texts = [apply_random_edits(base, n, n % 8) for n in range(80)] + [base] * 50
    texts += [f"{passage} {make_random_text(n, 10 + n)}" for n in range(30)]
    for step in range(12):
        texts.append(apply_random_edits(texts[-1], f"drift{step}", 2))
    texts += ["ring the bell " * 100, "ring the bell " * 85, "ring the bell " * 40]
    rows = list(enumerate(texts)) + make_edge_case_rows()
    assert_same_rows(
        find_duplicate_classes(make_documents_df(spark, rows), likeness),
        expected_clusters(rows),
    )


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    template = make_random_text("template", 150)
    n_pages = 3000
    texts = [f"{template} page{n} {make_random_text(n, 25)}" for n in range(n_pages)]
    texts += [f"{text} again" for text in texts[:10]]
    pair_counts = []
    find_candidate_pairs = near_duplicates._doubtful_pairs

    def spy_on_candidate_pairs(unresolved_df, config):
        unmatched_df = unresolved_df.filter("outside").select("bucket")
        pair_counts.append(unresolved_df.join(unmatched_df, "bucket").count())
        return find_candidate_pairs(unresolved_df, config)

    monkeypatch.setattr(near_duplicates, "_doubtful_pairs", spy_on_candidate_pairs)
    expected = [(n, n % n_pages, 1 + (n % n_pages < 10)) for n in range(len(texts))]
    assert_same_rows(
        find_duplicate_classes(make_documents_df(spark, enumerate(texts))), expected
    )
    assert pair_counts[0] < 10 * n_pages


def test_deduplication_keeps_one_row_per_class(spark):
    base = make_random_text("base", 200)
    other = make_random_text("other", 50)
    rows = [
        (2, apply_random_edits(base, 0, 1)),
        (5, other),
        (5, other),
        (3, base),
        (None, base),
        (None, "lone"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    expected = [(*row, *docs_df.columns[2:]) for row in (rows[0], rows[1], rows[-1])]
    assert_same_rows(remove_near_duplicates(docs_df), expected)


def test_empty_table(spark):
    assert find_duplicate_classes(make_documents_df(spark, [])).count() == 0


def test_report_on_sample_corpus_without_broadcasts(spark, tiny, setting):
    setting("spark.carelens.broadcastRows", 0)
    expected = expected_clusters(read_stored_rows(tiny, "documents", "doc_id", "text"))
    assert_same_rows(
        near_duplicate_classes(spark, tiny),
        [(*row, row[0] == row[1]) for row in expected],
    )
