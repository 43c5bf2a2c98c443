"""Queries that run each corpus operator with its production settings on a folder of tables.

The folder holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as Parquet. Each query
returns a report with one row per document or page, with long outputs replaced by digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.batches import text_or_empty
from carelens.llm.decontamination import detect_contamination
from carelens.llm.language import identify_languages, train_filters
from carelens.llm.near_duplicates import find_duplicate_classes
from carelens.llm.perplexity import count_ngrams, evaluate_perplexity_filter
from carelens.llm.pieces import encode_pieces
from carelens.llm.quality_rules import evaluate_quality_rules
from carelens.llm.repeats import cut_repeated_passages
from carelens.llm.token_store import ids_crc32, read_tokens, write_tokens
from carelens.llm.url_rules import evaluate_url_rules
from carelens.llm.warc import read_archives, resolve_revisits, write_archives
from carelens.llm.word_cache import read_tokenizer_file
from carelens.operators.joins import KeySet
from carelens.session import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Default URL rules: per-site allow/block rules, and patterns for gambling, adult, drug, spam and
# tracking sites, which are blocked when no site rule matches.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
BLOCKED_PATTERNS = (
    "^casino^",
    "^poker^",
    "^bets^",
    "^adult-",
    "^porn^",
    "^xxx^",
    "^cheap^*^pills^",
    "^viagra^",
    "^spam^*^farm^",
    "^link^*^farm^",
    "^ads^*^track",
    "^adserver^",
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def select_trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the texts that are labelled as good quality and not as toxic.

    Texts are deduplicated so that a model does not memorise a heavily duplicated one.
    """
    good_labels = labels.filter((F.col("quality") == 1) & (F.zeroifnull("toxic") == 0))
    texts = docs.select("doc_id", "text")
    text_hashes = texts.select("doc_id", F.xxhash64("text").alias("hash"))
    trusted_hashes = KeySet(good_labels.select("doc_id").distinct()).restrict(
        text_hashes
    )
    deduplicated = trusted_hashes.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
    return KeySet(deduplicated.select("doc_id").distinct()).restrict(texts)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return detect_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.zeroifnull("longest.n_words").alias("longest_match_words"),
        F.col("longest.doc_word").alias("longest_match_at"),
    )


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's statistics, anomaly score and whether it passes the quality rules."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_quality_rules(docs, labels).select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly"
    )


def perplexity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the perplexity filter on each document, using a model trained on trusted texts."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    return evaluate_perplexity_filter(
        docs, count_ngrams(select_trusted_texts(docs, labels))
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, and list the records read back."""
    output = output or new_scratch_path(spark)
    write_archives(read_corpus_table(spark, folder, "pages"), output)
    records = resolve_revisits(read_archives(spark, output))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's count of words removed as repeats and a digest of the remainder."""
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return cut_repeated_passages(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its URL, and report the matching site ``rule`` or ``pattern``."""
    site_rules = [(rule, "site", verdict) for rule, verdict in SITE_RULES.items()]
    pattern_rules = [(rule, "pattern", "block") for rule in BLOCKED_PATTERNS]
    rule_array = F.array(
        *(F.struct(*map(F.lit, rule)) for rule in site_rules + pattern_rules)
    )
    rules = spark.range(1).select(F.inline(rule_array)).toDF("rule", "kind", "verdict")
    return evaluate_url_rules(read_corpus_table(spark, folder, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        F.when(F.col("kind") == "site", F.col("rule")).alias("rule"),
        "verdict",
        F.when(F.col("kind") == "pattern", F.col("rule")).alias("pattern"),
    )


def piece_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document into SentencePiece ids, decode them, and return digests of both."""
    docs = read_corpus_table(spark, folder, "documents")
    model = read_tokenizer_file(PIECE_MODEL, tokenizers)
    return encode_pieces(docs, model, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.array_max("bounds") - F.array_min("bounds"))
        .cast("long")
        .alias("bytes_covered"),
    )


def stored_tokens(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read it back to report offsets and checksums."""
    output = output or new_scratch_path(spark)
    docs = read_corpus_table(spark, folder, "documents")
    tokenizer = read_tokenizer_file(WORD_TOKENIZER, tokenizers)
    write_tokens(docs, output, tokenizer, END_OF_DOCUMENT, by_word=True)
    checksum = ids_crc32("ids").alias("ids_crc32")
    return read_tokens(spark, output).select("doc_id", "start", "n_tokens", checksum)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate class, and mark the first of each class as kept."""
    classes = find_duplicate_classes(read_corpus_table(spark, folder, "documents"))
    return classes.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out one third."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_corpus_table(spark, folder, "documents").withColumn(
        "held_out", held_out
    )
    filters = train_filters(docs.filter(~F.col("held_out")))
    return identify_languages(docs, filters, keep=["doc_id", "held_out"])
