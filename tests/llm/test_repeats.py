import hashlib
import random
from collections import Counter

import pytest

from carelens.expected import load_expected_sql
from carelens.llm.queries import repeated_passage_report
from carelens.llm.repeats import (
    DIFFERENCE_COVERS,
    cut_repeated_passages,
    deduplicate_passages,
)
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    assert_same_rows,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)


def expected_deduplicated_rows(rows, window):
    """Yield (doc_id, n_words, n_removed, remaining text) per row by brute-force n-gram counting."""
    tokenized_docs = [tuple(split_words(text)) for _, text in rows]
    counts = Counter(
        w[n : n + window] for w in tokenized_docs for n in range(len(w) - window + 1)
    )
    for (doc_id, _), words in zip(rows, tokenized_docs):
        starts = [
            n
            for n in range(len(words) - window + 1)
            if counts[words[n : n + window]] > 1
        ]
        removed_positions = {n + offset for n in starts for offset in range(window)}
        remaining_words = [
            word for n, word in enumerate(words) if n not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(remaining_words)


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 8, 35, 50])
def test_passages_match_brute_force(spark, window):
    rng = random.Random(window)
    source_words = make_random_text("source", 4000).split()

    def random_excerpt():
        start = rng.randrange(len(source_words))
        return " ".join(source_words[start : start + rng.randint(1, 2 * window)])

    rows = [
        (n, f"{make_random_text(n, n % 23)} {random_excerpt()}\n{random_excerpt()}")
        for n in range(120)
    ] + make_edge_case_rows()
    result_rows = cut_repeated_passages(
        make_documents_df(spark, rows), window, block_bytes=100_000
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        expected_deduplicated_rows(rows, window), key=repr
    )


def test_detects_window_length_passage_at_all_offset_pairs(spark):
    rows = []
    for n in range(21 * 21 * 2):
        passage = make_random_text(f"passage{n}", 35 - n % 2)
        for side, offset in enumerate(divmod(n // 2, 21)):
            rows.append(
                (n, " ".join([*(f"{n}-{side}-{k}" for k in range(offset)), passage]))
            )
    result_df = cut_repeated_passages(make_documents_df(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert_same_rows(result_df, [(n, 0 if n % 2 else 35) for n, _ in rows])


def test_deduplication_preserves_whitespace_and_columns_and_drops_emptied_rows(spark):
    passage = make_random_text("passage", 40)
    rows = [
        (1, f"A  b\n{passage}\n\nc\td "),
        (2, f"e {passage} "),
        (3, passage),
        (4, None),
        (5, " "),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    expected = [(1, "A  b\nc\td "), (2, "e "), (4, None), (5, " ")]
    assert_same_rows(
        deduplicate_passages(docs_df),
        [(*row, *docs_df.columns[2:]) for row in expected],
    )
    assert cut_repeated_passages(docs_df).filter("doc_id = 1").first().removed == [
        (2, 40)
    ]


def test_deduplication_handles_blocks_recomputed_in_different_order(spark, setting):
    def randomize_row_order(batches):
        for batch in batches:
            for row_index in random.SystemRandom().sample(
                range(len(batch)), len(batch)
            ):
                yield batch.slice(row_index, 1)

    # Disable exchange reuse so each pass recomputes its blocks, as it would after executor loss.
    setting("spark.sql.exchange.reuse", "false")
    rows = [
        (n, f"{make_random_text(n, n % 50)} {make_random_text(f'shared{n % 70}', 40)}")
        for n in range(100)
    ]
    docs_df = make_documents_df(spark, rows)
    result_df = cut_repeated_passages(
        docs_df.mapInArrow(randomize_row_order, docs_df.schema)
    )
    assert_same_rows(
        result_df["doc_id", "n_words", "n_removed"],
        [row[:3] for row in expected_deduplicated_rows(rows, 35)],
    )


def test_columns_of_any_type_pass_through(spark):
    extra_columns = [
        "timestamp_seconds(9) AS seen",
        "map('a', 1.5) AS scores",
        "NULL AS nothing",
    ]
    docs_df = make_documents_df(spark, [(1, "some text")]).selectExpr(
        "*", *extra_columns
    )
    assert_same_rows(deduplicate_passages(docs_df), docs_df.collect())


def test_empty_table(spark):
    assert cut_repeated_passages(make_documents_df(spark, [])).count() == 0


def test_report_on_sample_corpus(spark, small):
    rows = read_stored_rows(small, "documents", "doc_id", "text")
    expected = [
        (*row, hashlib.sha256(text.encode()).hexdigest())
        for *row, text in expected_deduplicated_rows(rows, 35)
    ]
    assert_same_rows(repeated_passage_report(spark, small), expected)


def test_report_matches_reference_sql(spark, tiny):
    expected_sql = load_expected_sql("repeated_passage_report")
    assert_matches_sql(repeated_passage_report(spark, tiny), tiny, expected_sql)
