"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table folder. All
stages except the last preserve their input columns. Null text is treated as empty, rows with null
or duplicate ids are evaluated on their own text, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.decontamination import remove_contaminated
from carelens.llm.near_duplicates import remove_near_duplicates
from carelens.llm.perplexity import count_ngrams, remove_high_perplexity_documents
from carelens.llm.pieces import encode_pieces
from carelens.llm.queries import PIECE_MODEL, read_corpus_table, select_trusted_texts
from carelens.llm.repeats import deduplicate_passages
from carelens.llm.word_cache import read_tokenizer_file
from carelens.session import new_scratch_path
from carelens.sources import files


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity under an n-gram model trained on trusted documents.

    If there are no trusted documents, nothing is dropped.
    """
    model = count_ngrams(
        select_trusted_texts(docs, read_corpus_table(spark, sf_dir, "labels"))
    )
    return remove_high_perplexity_documents(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, recompute ``n_chars`` and drop documents left empty."""
    deduplicated_df = deduplicate_passages(docs)
    if "n_chars" not in deduplicated_df.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(deduplicated_df.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ``ids``, token count and text offsets (``bounds``)."""
    encoded_df = encode_pieces(docs, read_tokenizer_file(PIECE_MODEL))
    return encoded_df.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "bounds"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result under its stage name in ``output``.

    Rerunning with the same ``output`` resumes after the last completed stage.
    """
    output = output or new_scratch_path(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{output}/{name}"
        attempts = [
            f"{stage_dir}/{entry}" for entry in files.list_folder(spark, stage_dir)
        ]
        committed_paths = [
            path for path in attempts if files.exists(spark, f"{path}/_SUCCESS")
        ]
        path = (
            committed_paths[0]
            if committed_paths
            else f"{stage_dir}/attempt-{len(attempts) + 1}"
        )
        if not committed_paths:
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
