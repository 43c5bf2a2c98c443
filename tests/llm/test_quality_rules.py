from collections import Counter

import numpy as np

from carelens.llm.isolation_forest import IsolationForest
from carelens.llm.queries import read_corpus_table, quality_rule_report
from carelens.llm.quality_rules import compute_rule_statistics, evaluate_quality_rules
from carelens.session import create_literal_df
from tests.llm.corpora import (
    assert_same_rows,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_statistics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    word_chars = sum(map(len, words))
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, quality int")


def test_statistics_match_brute_force(spark):
    rows = [
        (n, make_random_text(n, n, 5).replace("w0 ", "\n").replace("w1", "<é>"))
        for n in range(120)
    ]
    rows += make_edge_case_rows()
    statistics_df = compute_rule_statistics(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).select(BASE_COLUMNS)
    assert_same_rows(statistics_df, [expected_statistics(*row) for row in rows])


def test_anomaly_score_increases_with_distance_from_training_data():
    training_data = np.column_stack(
        [np.random.default_rng(0).normal(size=2000), np.zeros(2000)]
    )
    forest = IsolationForest.grow(training_data, trees=50, rows_per_tree=256, seed=0)
    scores = forest.scores(np.array([[0, 0], [2, 0], [5, 0], [50, 0], [0, 1.0]]))
    assert 0 < scores[0] < scores[1] < scores[2] < scores[3] < 1
    assert scores[4] > scores[2]


def test_verdicts_generalize_to_held_out_labels(spark, large):
    docs_df, labels_df = (
        read_corpus_table(spark, large, name) for name in ("documents", "labels")
    )
    verdicts_df = evaluate_quality_rules(
        docs_df, labels_df.filter("doc_id % 2 = 0")
    ).filter("not base_failed")
    held_out_df = verdicts_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    pass_rates = dict(
        held_out_df.selectExpr("quality", "int(kept) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_falls_back_to_fixed_thresholds_without_usable_labels(spark):
    rows = make_edge_case_rows()
    labels_df = make_labels_df(spark, [(9101, None), (None, 1), (9102, 1), (9102, 0)])
    verdicts_df = evaluate_quality_rules(
        make_documents_df(spark, rows), labels_df
    ).select("doc_id", "kept")
    assert_same_rows(
        verdicts_df, [(row[0], not expected_statistics(*row)[-1]) for row in rows]
    )


def test_documents_with_tied_scores_get_same_verdict(spark):
    docs_df = make_documents_df(spark, [(n, make_random_text(0, 60)) for n in range(6)])
    labels_df = make_labels_df(spark, [(n, int(n > 0)) for n in range(6)])
    assert_same_rows(
        evaluate_quality_rules(docs_df, labels_df).select("kept").distinct(), [(True,)]
    )


def test_empty_tables(spark):
    assert (
        evaluate_quality_rules(
            make_documents_df(spark, []), make_labels_df(spark, [])
        ).count()
        == 0
    )


def test_report_on_sample_corpus(spark, small):
    report_df = quality_rule_report(spark, small)
    rows = read_stored_rows(small, "documents", "doc_id", "text")
    assert_same_rows(
        report_df.select(BASE_COLUMNS), [expected_statistics(*row) for row in rows]
    )
    assert report_df.filter("kept and base_failed").count() == 0
