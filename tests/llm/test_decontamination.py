import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from carelens.llm.decontamination import (
    detect_contamination,
    find_longest_matches,
    remove_contaminated,
)
from carelens.llm.queries import benchmark_contamination
from carelens.llm.suffix_arrays import sort_suffixes
from carelens.session import create_literal_df
from tests.llm.corpora import (
    assert_same_rows,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    read_stored_rows,
    with_conflicting_columns,
)


def split_words(text):
    lowered = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def quotes(rows, items, window=10):
    """Yield each document's ID, word count, matched word count and item IDs by n-gram lookup."""
    ngram_index = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            ngram_index.setdefault(words[start : start + size], set()).add(item_id)
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        matched_positions, matched_item_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_item_ids, key=lambda id: (id is not None, id)
        )


def common_prefix_length(a, b):
    return next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )


def make_items_df(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


@given(st.lists(st.integers(-1, 2), max_size=60))
def test_suffixes_are_sorted(values):
    symbols = [*values, -1]
    suffix_array = sort_suffixes(np.array(symbols)).tolist()
    assert sorted(suffix_array) == [n for n, value in enumerate(symbols) if value >= 0]
    suffixes = [symbols[n : symbols.index(-1, n)] for n in suffix_array]
    assert suffixes == sorted(suffixes)


@pytest.mark.parametrize("part_bytes", [1 << 20, 400])
def test_contamination_matches_brute_force(spark, part_bytes):
    rng = random.Random(1)
    items = [
        (n, make_random_text(f"item{n}", rng.randint(6, 30), 2)) for n in range(20)
    ]
    items += [
        (20, None),
        (21, " ... "),
        (22, "AGAIN, again"),
        (None, "çödé 漢字"),
        (3, "a"),
        items[0],
    ]
    rows = [
        (n, make_random_text(n, rng.randint(0, 60), 2)) for n in range(150)
    ] + make_edge_case_rows()
    result_df = detect_contamination(
        make_documents_df(spark, rows),
        make_items_df(spark, items),
        part_bytes=part_bytes,
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), quotes(rows, items)
    )


def test_longest_match_lengths_and_offsets(spark):
    items = {n: split_words(make_random_text(f"item{n}", 25, 3)) for n in range(4)}
    texts = {n: split_words(make_random_text(n, 70, 3)) for n in range(20)} | {
        20: ("x", *items[2][3:20], "y")
    }
    docs_df = make_documents_df(
        spark, [(n, " ".join(words)) for n, words in texts.items()]
    )
    benchmark_df = make_items_df(
        spark, [(n, " ".join(words)) for n, words in items.items()]
    )

    def list_suffixes(sequences):
        return [words[n:] for words in sequences for n in range(len(words))]

    matches = find_longest_matches(docs_df, benchmark_df).collect()
    assert len(matches) == 100
    for match in matches:
        item_suffix = items[match.item_id][match.item_word :]
        assert match.n_words == max(
            common_prefix_length(item_suffix, doc_suffix)
            for doc_suffix in list_suffixes(texts.values())
        )
        assert match.n_words == common_prefix_length(
            item_suffix, texts[match.doc_id][match.doc_word :]
        )
    for row in detect_contamination(docs_df, benchmark_df, window=4).collect():
        doc_words, longest = texts[row.doc_id], row.longest
        max_length = max(
            common_prefix_length(a, b)
            for a in list_suffixes([doc_words])
            for b in list_suffixes(items.values())
        )
        assert longest.n_words == max_length
        assert max_length == common_prefix_length(
            doc_words[longest.doc_word :], items[longest.item_id][longest.item_word :]
        )


def test_removal_keeps_clean_rows_and_all_columns(spark):
    item = make_random_text("item", 12)
    rows = [(1, f"Quote: {item.upper()}!"), (1, "clean"), (None, item), (None, None)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    clean_df = remove_contaminated(docs_df, make_items_df(spark, [(7, item)]))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df, [(*row, *docs_df.columns[2:]) for row in rows[1::2]])


def test_empty_tables(spark):
    assert (
        detect_contamination(
            make_documents_df(spark, []), make_items_df(spark, [(1, "a")])
        ).count()
        == 0
    )
    result_df = detect_contamination(
        make_documents_df(spark, [(1, "a b")]), make_items_df(spark, [])
    )
    assert_same_rows(result_df, [(1, 2, 0, [], [], None)])


def test_report_on_sample_corpus(spark, small):
    rows = read_stored_rows(small, "documents", "doc_id", "text")
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
        )
        for *counts, ids in quotes(
            rows, read_stored_rows(small, "benchmark", "item_id", "text")
        )
    ]
    report_df = benchmark_contamination(spark, small)
    assert_same_rows(report_df.select(report_df.columns[:5]), expected)
    assert (
        report_df.filter("contaminated").count()
        == sum(row[2] > 0 for row in expected)
        > 0
    )
