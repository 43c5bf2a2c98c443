"""Small test corpora. All text is synthetic, including the strings that look corrupted."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from carelens.session import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "12 34 !!",
    "Ünï çödé 漢字 かな 🙂🙂 e\u0301 no\u00a0break line\u2028break İ ΟΔΟΣ",
    "nul\x00inside and \x1f separators \x7f",
    "  two  spaces\n\n\nand trailing  ",
    "▁marked ▁ <s> </s> <unk> <0x41> <|endoftext|> �",
    "x" * 3000,
    "again " * 400,
    "same line\nsame line\n\n \nsame line \nsame line",
]


def make_random_text(seed, n_words, vocab_size=5000):
    """Generate text by sampling words uniformly from a synthetic vocabulary."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def make_synthetic_language_text(seed, syllables, n_words):
    """Generate random words, each made of one to three of the given syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_rows():
    """Return rows with edge-case texts, a very long text, null IDs, and duplicate IDs and rows."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, make_random_text("long", 250_000)], start=9000)
    )
    duplicate_row = (9102, make_random_text("twice", 60))
    id_edge_cases = [
        (None, make_random_text("n1", 60)),
        (None, None),
        (9101, make_random_text("a", 60)),
        (9101, make_random_text("b", 70)),
    ]
    return [*rows, *id_edge_cases, duplicate_row, duplicate_row]


def make_documents_df(spark, rows, num_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    names = "n_words n_hit hits kept node rank count _row _block _digest _group _column_0 a.b"
    return df.select("*", *(F.lit(name).alias(name) for name in names.split()))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_stored_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def assert_same_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(
        map(tuple, expected), key=repr
    )
