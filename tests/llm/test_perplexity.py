import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carelens.llm.kneser_ney import probabilities
from carelens.llm.perplexity import (
    count_ngrams,
    compute_perplexities,
    evaluate_perplexity_filter,
    remove_high_perplexity_documents,
)
from carelens.llm.queries import (
    read_corpus_table,
    perplexity_report,
    select_trusted_texts,
)
from tests.llm.corpora import (
    assert_same_rows,
    make_documents_df,
    make_synthetic_language_text,
    make_edge_case_rows,
    read_stored_rows,
    with_conflicting_columns,
)


def ngrams(text, order):
    def encode_repeats(match):
        return match[1] + b"\xfd" * (len(match[0].split()) - 1)

    encoded = re.sub(
        rb"(?<!\S)(\S+)(?:\s+\1(?!\S))+", encode_repeats, (text or "").encode()
    )
    padded = b"\xff" * (order - 1) + encoded + b"\xfe"
    return [padded[n : n + order] for n in range(len(padded) - order + 1)]


def build_reference_model(texts, order):
    """Return a pure-Python modified Kneser-Ney probability function (Chen and Goodman)."""
    counts = {order: Counter(gram for text in texts for gram in ngrams(text, order))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
    discounts = {}
    counts_by_context = defaultdict(list)
    for n, ngram_counts in counts.items():
        n1, n2, n3, n4 = (list(ngram_counts.values()).count(k) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2) if n1 * n2 * n3 * n4 else None
        estimates = y and (
            1 - 2 * y * n2 / n1,
            2 - 3 * y * n3 / n2,
            3 - 4 * y * n4 / n3,
        )
        discounts[n] = (
            0,
            *(estimates if estimates and min(estimates) > 0 else (0.5, 1, 1.5)),
        )
        for gram, count in ngram_counts.items():
            counts_by_context[gram[:-1]].append(count)

    def probability(gram):
        if not gram:
            return 1 / 256
        lower_order_prob = probability(gram[1:])
        context_counts = counts_by_context[gram[:-1]]
        order_discounts = discounts[len(gram)]
        count = counts[len(gram)][gram]
        discounted_mass = sum(order_discounts[min(c, 3)] for c in context_counts)
        return (
            (
                count
                - order_discounts[min(count, 3)]
                + discounted_mass * lower_order_prob
            )
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    return probability


@pytest.mark.parametrize("order", [1, 3, 5])
def test_perplexities_match_reference_model(spark, tiny, order):
    sample = read_stored_rows(tiny, "documents", "doc_id", "text")
    training_rows = [*sample[:30], (None, None)]
    rows = sample[25:40] + make_edge_case_rows()
    probability = build_reference_model([text for _, text in training_rows], order)
    model = count_ngrams(make_documents_df(spark, training_rows), order)
    actual = compute_perplexities(
        make_documents_df(spark, rows), model, ["doc_id", "text"], 100_000
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for row in actual:
        ngram_counts = Counter(ngrams(row.text, order))
        neg_log_likelihood = -sum(
            count * math.log(probability(gram)) for gram, count in ngram_counts.items()
        )
        assert row.n_symbols == ngram_counts.total()
        assert row.perplexity == pytest.approx(
            math.exp(neg_log_likelihood / ngram_counts.total()), rel=1e-5
        )


def test_conditional_probabilities_sum_to_one(spark, tiny):
    model = count_ngrams(read_corpus_table(spark, tiny, "documents"), 3)
    contexts = [
        int.from_bytes(context, "little") for context in (b"th", b"\x01e", b"\x01\x02")
    ]
    ngrams_df = spark.range(256).select(
        "id", F.explode(F.lit(contexts)).alias("context")
    )
    ngrams_df = ngrams_df.withColumn("gram", F.col("context") + F.col("id") * 65536)
    probabilities_df = ngrams_df.join(probabilities(model.table, ngrams_df, 3), "gram")
    totals = [
        total
        for _, total in probabilities_df.groupBy("context").sum("probability").collect()
    ]
    assert totals == pytest.approx([1, 1, 1])


def test_threshold_is_computed_per_language(spark):
    few_syllables = ["ba", "do", "ki"]
    many_syllables = [a + b for a in "fglmnprstvz" for b in "aeiouy"]
    rows = [
        (
            n,
            make_synthetic_language_text(
                n, many_syllables if n % 2 else few_syllables, 150
            ),
        )
        for n in range(60)
    ]
    language = F.when((F.col("doc_id") % 2 == 0) | (F.col("doc_id") == 59), "plain")
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows).withColumn("lang", language)
    )
    model = count_ngrams(docs_df.filter("doc_id < 20"))
    verdicts_df = evaluate_perplexity_filter(docs_df, model)
    assert_same_rows(verdicts_df.filter("not kept").select("doc_id"), [(59,)])
    assert_same_rows(
        remove_high_perplexity_documents(docs_df, model),
        docs_df.filter("doc_id != 59").collect(),
    )
    assert (
        28
        <= evaluate_perplexity_filter(docs_df, model, 0.5, 1).filter("kept").count()
        <= 34
    )


def test_heavy_duplication_does_not_filter_out_clean_documents(spark):
    syllables = [a + b for a in "bdklmnst" for b in "aeiou"]
    rows = [
        (n, make_synthetic_language_text(min(n, 40), syllables, 150))
        for n in range(200)
    ]
    docs_df = make_documents_df(spark, rows).withColumn("lang", F.lit("xx"))
    labels_df = docs_df.filter("doc_id >= 20").selectExpr(
        "doc_id", "1 AS quality", "0 AS toxic"
    )
    verdicts_df = evaluate_perplexity_filter(
        docs_df, count_ngrams(select_trusted_texts(docs_df, labels_df))
    )
    assert verdicts_df.filter("kept").count() == len(rows)


def test_verdicts_generalize_to_held_out_labels(spark, small):
    docs_df, labels_df = (
        read_corpus_table(spark, small, name) for name in ("documents", "labels")
    )
    model = count_ngrams(
        select_trusted_texts(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out_df = evaluate_perplexity_filter(docs_df, model).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates = dict(
        held_out_df.selectExpr("quality", "int(kept) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.25


def test_empty_model_keeps_all_rows_and_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows()).withColumn(
        "lang", F.lit(None).cast("string")
    )
    model = count_ngrams(docs_df.limit(0))
    assert_same_rows(
        remove_high_perplexity_documents(docs_df, model), docs_df.collect()
    )
    assert evaluate_perplexity_filter(docs_df.limit(0), model).count() == 0


def test_report_includes_every_document(spark, tiny):
    assert_same_rows(
        perplexity_report(spark, tiny).select("doc_id"),
        read_stored_rows(tiny, "documents", "doc_id"),
    )
