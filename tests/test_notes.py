"""Tests for encoders, the note index and searches with no SQL equivalent. All notes are synthetic."""

import itertools
import os
import tracemalloc
from collections import defaultdict
from datetime import datetime
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from carelens.expected import load_expected_sql
from carelens.notes import citations, encoders, search
from carelens.notes.encoders import (
    DEFAULT_ENCODER,
    SentenceModelEncoder,
    WordHashEncoder,
    with_embedding,
)
from carelens.notes.index import NoteIndex, note_index_job, notes_load
from carelens.session import create_literal_df
from carelens.sources.records import read_table
from tests import brute_force
from tests.comparison import ask, assert_matches_sql, assert_same_rows
from tests.tables import NAN, make_rows, write_tables

ASSIGNED_CHARACTERS = st.characters(exclude_categories=["Cs", "Cn"]) | st.sampled_from(
    " \n_'.Σİß"
)


def fake_semantic_encoder(dimension=2, **options):
    """Return a fake encoder that embeds text as [housing word count, other word count]."""

    def embed(text):
        housing_count = sum(
            word in ("evicted", "shelter", "homeless") for word in text.split()
        )
        return [housing_count, len(text.split()) - housing_count]

    def load_model():
        return SimpleNamespace(encode=lambda texts: [embed(text) for text in texts])

    return SentenceModelEncoder("meaning", dimension, load_model, **options)


def write_notes(data_dir, *notes):
    return write_tables(
        data_dir, clinical_notes=make_rows("note_id patient_id note_text", *notes)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text(ASSIGNED_CHARACTERS), max_size=4))
def test_batch_encoder_matches_per_word_hashing(texts):
    vectors = DEFAULT_ENCODER.start()(pa.array(["skipped", *texts], pa.string())[1:])
    assert vectors.tolist() == [brute_force.embed_text(text).tolist() for text in texts]


@pytest.mark.parametrize("separator", [" ", ","])
def test_encoder_peak_memory_is_bounded_for_long_notes(monkeypatch, separator):
    monkeypatch.setattr(encoders, "SLICE_BYTES", 4_096)
    encode = DEFAULT_ENCODER.start()
    phrase = f"Rent{separator}dû{separator}"
    peak_bytes = []
    for repeats in (1_000, 10_000):
        note = pa.array([phrase * repeats + "shelter"])
        tracemalloc.start()
        [vector] = encode(note)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        expected = repeats * brute_force.embed_text(phrase) + brute_force.embed_text(
            "shelter"
        )
        assert vector.tolist() == expected.tolist()
    assert peak_bytes[1] < 1.5 * peak_bytes[0]


@pytest.mark.parametrize("slice_bytes", [1, 2, 5])
def test_slicing_long_notes_preserves_tokenization(monkeypatch, slice_bytes):
    monkeypatch.setattr(encoders, "SLICE_BYTES", slice_bytes)
    encode = DEFAULT_ENCODER.start()
    for separator in [*map(chr, range(128)), "", "·", "。", "\u0301"]:
        text = separator.join(["ΑΣ", "Α", "Σ", "İß7", "住", ""])
        assert encode(pa.array([text])).tolist() == [
            brute_force.embed_text(text).tolist()
        ]


def test_sentence_encoder_does_not_truncate_text():
    encode = fake_semantic_encoder(passage_words=3).start()
    vectors = encode(pa.array(["a b c shelter", " ", "evicted"]))
    assert vectors.tolist() == [[0.25, 2.25], [0, 0], [1, 0]]


def test_custom_encoder_supports_semantic_search(spark, tmp_path, output):
    data_dir = write_notes(
        tmp_path, ("a", "P", "not homeless, has a cough"), ("b", "P", "evicted")
    )
    encoder = fake_semantic_encoder()
    note_index_job(spark, data_dir, output, encoder)
    hits_df = search.search(
        NoteIndex(spark, output, encoder).read(), "homeless", 1, encoder=encoder
    )
    assert hits_df.first().note_id == "b"
    assert search.note_search(spark, data_dir, "homeless", 1).first().note_id == "a"


@pytest.mark.parametrize("broadcast_rows", ["100", "0"])
def test_index_appends_only_new_notes(spark, tmp_path, output, setting, broadcast_rows):
    setting("spark.carelens.broadcastRows", broadcast_rows)
    first_dir = write_notes(tmp_path / "1", ("a", "P", "original"))
    second_dir = write_notes(tmp_path / "2", ("a", "Q", "addendum"), ("b", "Q", None))
    for data_dir in (first_dir, second_dir, second_dir):
        indexed_df = note_index_job(spark, data_dir, output)
    assert_same_rows(
        indexed_df.select("note_id", "note_text"), [("a", "original"), ("b", None)]
    )
    assert [
        batch_df.count() for batch_df in NoteIndex(spark, output).table.batches()
    ] == [1, 1, 0]
    hits_df = search.stored_note_search(spark, output, "original", patient_id="Q")
    assert_same_rows(hits_df.select("note_id", "distance"), [("b", 1.0)])


def test_stored_index_serves_batch_queries_without_reembedding_notes(
    spark, tmp_path, output
):
    notes = [
        ("a", "P", "evicted"),
        ("b", "P", "a cough"),
        ("c", "", "shelter bed"),
        ("d", "Q", None),
    ]
    encoder = fake_semantic_encoder()
    assert search.stored_note_search(
        spark, output, "homeless", encoder=encoder
    ).isEmpty()
    note_index_job(spark, write_notes(tmp_path, *notes), output, encoder)

    def start():
        def encode_queries_only(texts):
            assert set(texts.to_pylist()) <= {"homeless"}
            return encoder.start()(texts)

        return encode_queries_only

    query_only_encoder = SimpleNamespace(name=encoder.name, dimension=2, start=start)
    requests = [
        ("homeless", None, 2),
        ("homeless", "", None),
        ("homeless", "P", 1),
        (None, "P", 1),
    ]
    requests_df = create_literal_df(
        spark, requests * 2, "query_text string, patient_id string, n_results int"
    )
    expected = [
        (None, 1, "evicted"),
        (None, 2, "shelter bed"),
        ("", 1, "shelter bed"),
        ("P", 1, "evicted"),
    ]
    for effort in (None, 9):
        hits_df = search.stored_note_search(
            spark, output, requests_df, effort=effort, encoder=query_only_encoder
        )
        assert_same_rows(
            hits_df.select("filter_patient_id", "rank", "note_text"), expected
        )
    with pytest.raises(ValueError, match="the index holds meaning/2"):
        search.stored_note_search(spark, output, "homeless")


def test_cell_index_is_reused_until_note_index_changes(spark, tmp_path, output):
    note_index_job(spark, write_notes(tmp_path / "1", ("a", "P", "one")), output)
    files = NoteIndex(spark, output).cells().items.inputFiles()
    assert NoteIndex(spark, output).cells().items.inputFiles() == files
    note_index_job(spark, write_notes(tmp_path / "2", ("b", "P", "two")), output)
    assert (
        search.stored_note_search(spark, output, "two", 1, effort=1).first().note_id
        == "b"
    )


def test_model_is_loaded_once_per_worker(spark, tmp_path):
    def start():
        with (tmp_path / str(os.getpid())).open("a") as log:
            log.write("x")
        return DEFAULT_ENCODER.start()

    texts_df = spark.range(0, 64, numPartitions=64).selectExpr("string(id) AS text")
    with_embedding(
        texts_df, "text", SimpleNamespace(name="logged", dimension=384, start=start)
    ).collect()
    assert {log.read_text() for log in tmp_path.iterdir()} == {"x"}


def test_indexing_encodes_full_notes_in_bounded_batches(spark, tmp_path, setting):
    def start():
        encode = DEFAULT_ENCODER.start()

        def encode_with_size_check(texts):
            total_chars = sum(map(len, texts.to_pylist()))
            assert len(texts) == 1 or (len(texts) < 2_000 and total_chars < 500_000)
            return encode(texts)

        return encode_with_size_check

    setting("spark.sql.shuffle.partitions", "1")
    word_counts = [200_000] + [10_000] * 30 + [1] * 5_000
    notes = [(f"n{n}", "P", "rent " * count) for n, count in enumerate(word_counts)]
    encoder = SimpleNamespace(name="bounded", dimension=384, start=start)
    index = NoteIndex(spark, str(tmp_path / "store"), encoder)
    index.add(
        read_table(spark, write_notes(tmp_path / "input", *notes), "clinical_notes")
    )
    expected = [(f"n{n}", float(count)) for n, count in enumerate(word_counts)]
    assert_same_rows(index.read().select("note_id", "norm"), expected)


def test_task_retries_do_not_duplicate_notes(spark, awkward, setting):
    def start():
        encode = DEFAULT_ENCODER.start()
        batch_counter = itertools.count()

        def encode_or_fail(texts):
            if next(batch_counter) == 2 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("the executor is gone")
            return encode(texts)

        return encode_or_fail

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    flaky_encoder = SimpleNamespace(name="unlucky", dimension=384, start=start)
    indexed_df = note_index_job(spark, awkward, encoder=flaky_encoder)
    assert_matches_sql(indexed_df, awkward, load_expected_sql("note_index_job"))


def test_index_rejects_incompatible_embeddings(spark, tmp_path, output):
    data_dir = write_notes(tmp_path, ("a", "P", "text"))
    with pytest.raises(Exception, match="3 finite values"):
        note_index_job(spark, data_dir, output, fake_semantic_encoder(dimension=3))
    assert note_index_job(spark, data_dir, output).count() == 1
    for mismatched_encoder in (
        WordHashEncoder(dimension=64),
        WordHashEncoder(name="other"),
    ):
        with pytest.raises(ValueError, match="the index holds word-hash/384"):
            note_index_job(spark, data_dir, output, mismatched_encoder)


@pytest.mark.parametrize("patient", ["", "O'Neil", "' OR '1'='1"])
def test_empty_or_quoted_id_does_not_bypass_patient_filter(spark, awkward, patient):
    all_ids = [
        row.patient_id for row in read_table(spark, awkward, "clinical_notes").collect()
    ]
    loaded_ids = [
        row.patient_id for row in notes_load(spark, awkward, patient).collect()
    ]
    assert loaded_ids == [patient] * all_ids.count(patient)
    hits = search.note_search(spark, awkward, patient_id=patient).collect()
    assert {hit.metadata.patient_id for hit in hits} <= {patient}


def test_notes_are_sorted_by_date_descending(spark, awkward):
    dates = [
        row.note_date or datetime.max for row in notes_load(spark, awkward).collect()
    ]
    assert dates == sorted(dates, reverse=True)


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_prompts_include_full_text_of_cited_notes(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    prompts_df = citations.summary_prompts(spark, data_dir)
    expected_sql = f"SELECT patient_id, source_note_ids, context FROM ({load_expected_sql('cited_notes')})"
    assert_matches_sql(prompts_df.drop("prompt"), data_dir, expected_sql)
    templates = {tuple(row.prompt.split(row.context)) for row in prompts_df.collect()}
    assert templates == {(citations.PROMPT_PREFIX, citations.PROMPT_SUFFIX)}


def test_supplied_vector_search_matches_sql(spark, small, tmp_path):
    expected_sql = load_expected_sql("supplied_vector_search")
    assert_matches_sql(search.supplied_vector_search(spark, small), small, expected_sql)

    padding = [1.0] * 63
    vectors = [
        None,
        padding,
        [NAN, *padding],
        [None, *padding],
        [3.0, *padding],
        [0.0] * 64,
        [2.0] * 64,
    ]
    edge_cases = {
        "vec_id": range(7),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "label": pa.array([1, 1, 1, 1, None, None, 2], pa.int32()),
    }
    pq.write_table(pa.table(edge_cases), tmp_path / "embeddings.parquet")
    assert_matches_sql(
        search.supplied_vector_search(spark, str(tmp_path)), tmp_path, expected_sql
    )


def check_hits_and_compute_recall(hits_df, queries, items, slack=1.0):
    """Assert that each query has five sorted hits with correct distances, and return recall@5.

    A hit counts if its distance is at most `slack` times that of the true fifth-nearest item.
    """
    exact_distances = brute_force.cosine_distances(
        list(queries.values()), list(items.values())
    )
    if queries is items:
        np.fill_diagonal(exact_distances, np.inf)
    item_to_index = {item: i for i, item in enumerate(items)}
    hits_by_query = defaultdict(list)
    for query, _, item, distance in sorted(hits_df.collect()):
        hits_by_query[query].append((distance, item))
    assert hits_by_query.keys() == queries.keys()

    is_relevant = []
    for query, distances in zip(queries, exact_distances):
        assert (
            hits_by_query[query] == sorted(set(hits_by_query[query]))
            and len(hits_by_query[query]) == 5
        )
        expected = [distances[item_to_index[item]] for _, item in hits_by_query[query]]
        assert [distance for distance, _ in hits_by_query[query]] == pytest.approx(
            expected, abs=1e-12
        )
        is_relevant.extend(expected <= slack * np.sort(distances)[4])
    return np.mean(is_relevant)


@pytest.mark.parametrize("tables", ["large", "small", "awkward"])
def test_approximate_search_recall_is_at_least_90_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    notes = brute_force.get_indexed_notes(data_dir)
    texts = ask(data_dir, "SELECT DISTINCT diagnosis_description FROM diagnoses")
    queries = {
        text: brute_force.embed_text(text) for [text] in texts if text is not None
    }
    items = {
        note_id: brute_force.embed_text(text) for note_id, (_, text) in notes.items()
    }
    assert (
        check_hits_and_compute_recall(
            search.note_search_approx(spark, data_dir), queries, items
        )
        >= 0.9
    )


@pytest.mark.parametrize("tables", ["large", "small", "awkward"])
def test_similar_patients_match_exact_neighbors_within_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    embedding_sums = defaultdict(int)
    for patient_id, text in brute_force.get_indexed_notes(data_dir).values():
        embedding_sums[patient_id] += brute_force.embed_text(text)
    patient_vectors = {
        patient_id: vector
        for patient_id, vector in embedding_sums.items()
        if vector.any()
    }
    hits_df = search.similar_patients_approx(spark, data_dir)
    assert (
        check_hits_and_compute_recall(
            hits_df, patient_vectors, patient_vectors, slack=1.1
        )
        >= 0.9
    )
