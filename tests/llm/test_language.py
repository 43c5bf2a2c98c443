import numpy as np
from pyspark.sql import functions as F

from carelens.llm.language import identify_languages, train_filters
from carelens.llm.queries import read_corpus_table, language_predictions
from carelens.session import create_literal_df
from tests.llm.corpora import (
    assert_same_rows,
    make_documents_df,
    make_synthetic_language_text,
    make_edge_case_rows,
    with_conflicting_columns,
)


def make_labelled_df(spark, rows):
    return create_literal_df(
        spark, rows, "doc_id long, text string, lang string"
    ).repartition(3)


def test_supports_more_than_eight_languages(spark):
    alphabets = [
        "abc",
        "def",
        "ghi",
        "jkl",
        "mno",
        "pqr",
        "stu",
        "vwx",
        "αβγ",
        "абв",
        "漢字語",
    ]
    rows = [
        (n, make_synthetic_language_text(n, alphabet, 80), alphabet)
        for n, alphabet in enumerate(alphabets * 2)
    ]
    filters = train_filters(
        make_labelled_df(spark, [*rows[:11], (98, None, "none"), (99, "abc", None)])
    )
    assert sorted(filters.languages) == sorted(alphabets)
    uppercase_df = make_labelled_df(spark, rows[11:]).withColumn(
        "text", F.upper("text")
    )
    predictions = identify_languages(uppercase_df, filters, keep=["lang"]).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_prediction_corrects_for_filter_false_positives(spark):
    syllables = [a + b for a in "fglmnprstvz" for b in "eiuy"]
    rows = [
        (1, make_synthetic_language_text(1, syllables, 250), "rich"),
        (2, "ab ba abba", "poor"),
    ]
    filters = train_filters(make_labelled_df(spark, rows), slot_bits=12)
    assert filters.false_positives[0] > 0.3
    unseen_language_text = make_synthetic_language_text(
        2, "αβγδεζηθικλμνξοπρστυφχψω", 3000
    )
    docs_df = make_documents_df(
        spark, [(1, "ab ba abba " * 200 + unseen_language_text)]
    )
    [row] = identify_languages(docs_df, filters).collect()
    assert row.lang_pred == "poor" and row.score < filters.false_positives[0]


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_first_language(
    spark,
):
    rows = make_edge_case_rows()
    filters = train_filters(
        make_labelled_df(spark, [(1, "same", "b"), (1, "same", "a")])
    )
    predictions_df = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows)), filters
    )
    expected = [
        (doc_id, "a" if any(map(str.isalpha, text or "")) else "und")
        for doc_id, text in rows
    ]
    assert_same_rows(
        predictions_df.filter("score between 0 and 1").select("doc_id", "lang_pred"),
        expected,
    )


def test_empty_tables(spark):
    filters = train_filters(make_labelled_df(spark, []))
    assert_same_rows(
        identify_languages(make_documents_df(spark, [(1, "text")]), filters),
        [(1, "und", 0.0)],
    )
    assert identify_languages(make_documents_df(spark, []), filters).count() == 0


def test_held_out_accuracy_on_sample_corpus(spark, small):
    predictions_df = language_predictions(spark, small).join(
        read_corpus_table(spark, small, "documents"), "doc_id"
    )
    held_out = predictions_df.filter("held_out").select("lang", "lang_pred").collect()
    assert 280 < len(held_out) < 390
    assert np.mean([lang == predicted for lang, predicted in held_out]) > 0.97
