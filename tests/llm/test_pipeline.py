import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from carelens.llm.queries import PIECE_MODEL
from carelens.llm.word_cache import read_tokenizer_file
from carelens.session import create_literal_df
from tests.llm.corpora import (
    assert_same_rows,
    make_synthetic_language_text,
    make_edge_case_rows,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text(seed, n_words):
    return make_synthetic_language_text(
        seed, [a + b for a in "bdklmnst" for b in "aeiou"], n_words
    )


def write_corpus(spark, data_dir, docs, labels=(), benchmark=()):
    tables = {
        "documents": with_conflicting_columns(
            create_literal_df(spark, docs, DOCUMENTS_SCHEMA)
        ),
        "labels": create_literal_df(
            spark, labels, "doc_id long, quality int, toxic int"
        ),
        "benchmark": create_literal_df(spark, benchmark, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_each_stage_removes_its_injected_bad_data(
    spark, tmp_path, output, monkeypatch, setting, broadcast_rows
):
    setting("spark.carelens.broadcastRows", broadcast_rows)
    clean_texts = {n: text(n, 200) for n in range(40)}
    passage = text("passage", 60)
    item = text("item", 20)
    injected_texts = {
        100: text(100, 200).upper().replace(" ", "!! "),
        101: clean_texts[1],
        102: f"{clean_texts[2]} bada",
        103: f"{text(103, 150)}\n{passage}",
        104: f"{passage}\n{text(104, 150)}",
        105: f"{text(105, 150)} {item}",
    }
    docs = [
        (n, doc_text, "xx", "web", len(doc_text))
        for n, doc_text in (clean_texts | injected_texts).items()
    ]
    labels = [(n, 1, 0) for n in range(25)] + [(100, 0, 0)]
    data_dir = write_corpus(spark, tmp_path, docs, labels, [(0, item)])
    encoded_df = corpus_pipeline.run(spark, data_dir, output)

    remaining_ids = set(clean_texts | injected_texts)
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [{100}, {101, 102}, set(), {105}]
    ):
        remaining_ids -= removed_ids
        stage_df = spark.read.parquet(f"{output}/{name}/attempt-1")
        assert_same_rows(
            stage_df.filter("n_chars = length(text)").select("doc_id"),
            zip(remaining_ids),
        )
    expected_texts = clean_texts | {103: f"{text(103, 150)}\n", 104: text(104, 150)}
    reference_tokenizer = SentencePieceProcessor(
        model_proto=read_tokenizer_file(PIECE_MODEL)
    )
    assert_same_rows(
        encoded_df["doc_id", "ids"],
        [
            (n, reference_tokenizer.encode(doc_text))
            for n, doc_text in expected_texts.items()
        ],
    )

    failing_stages = [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert_same_rows(corpus_pipeline.run(spark, data_dir, output), encoded_df.collect())


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_preserves_schema_for_edge_case_and_empty_tables(spark, tmp_path, output, rows):
    docs = [(*row, None, None, None) for row in rows]
    data_dir = write_corpus(spark, tmp_path, docs, [(None, None, None)], [(None, None)])
    encoded_df = corpus_pipeline.run(spark, data_dir, output)
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert (
            spark.read.parquet(f"{output}/{name}/attempt-1").schema == input_df.schema
        )
    # The pipeline drops all but the first null/blank text, the repeated-word text and the duplicate row.
    expected_ids = (
        [9000, *range(9004, 9011), 9012, 9013, None, 9101, 9101, 9102] if rows else []
    )
    assert_same_rows(encoded_df.select("doc_id"), zip(expected_ids))
