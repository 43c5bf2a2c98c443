import glob
import hashlib
import re
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer

from carelens.llm.arrays import to_byte_buffers
from carelens.llm.character_map import CharacterMap
from carelens.llm.pieces import decode_pieces, encode_pieces
from carelens.llm.queries import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    piece_round_trip,
    stored_tokens,
)
from carelens.llm.token_store import read_token_range, read_tokens, write_tokens
from carelens.llm.word_cache import WordCache, read_tokenizer_file
from tests.llm.corpora import (
    assert_same_rows,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    read_stored_rows,
    with_conflicting_columns,
)

NORMALIZATION_ROWS = [
    (1, "  Ｆｕｌｌ　ｗｉｄｔｈ ﬁne ① ㍿ ｶﾞｷﾞ e\u0301\u0323 ¨ \x01 end\u200b  "),
    (2, "\x01"),
    (3, "▁"),
]


def with_compatibility_map(model):
    """Return the model with SentencePiece's NFKC map, dummy prefix and whitespace trimming."""
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    spec = normalizer.serialized_normalizer_spec()
    length_varint = bytes(
        [len(spec) & 127 | 128, len(spec) >> 7 & 127 | 128, len(spec) >> 14]
    )
    return model + b"\x1a" + length_varint + spec


@pytest.fixture(scope="module", params=[bytes, with_compatibility_map])
def model(request):
    return request.param(read_tokenizer_file(PIECE_MODEL))


def test_normalization_matches_sentencepiece(model):
    processor = SentencePieceProcessor(model_proto=model)
    character_map = CharacterMap(model)
    edge_chars = st.sampled_from("  \t\n▁e\u0301\u0323ｶﾞ¨\x00\x01ﬁ각\u1100\u1161\u11a8")

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.text(edge_chars | st.characters(codec="utf-8"), max_size=12), min_size=1
        )
    )
    def assert_normalization_matches(texts):
        normalized = character_map.normalize(*to_byte_buffers(pa.array(texts)))
        actual = [
            normalized.data[a:b].tobytes().decode()
            for a, b in pairwise(normalized.offsets)
        ]
        assert actual == [processor.normalize(text).replace("▁", " ") for text in texts]

    assert_normalization_matches()


def test_ids_spans_and_decoding_match_sentencepiece(spark, model):
    processor = SentencePieceProcessor(model_proto=model)
    rows = make_edge_case_rows() + NORMALIZATION_ROWS
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    encoded_df = encode_pieces(docs_df, model, keep=["doc_id", "text"], round_trip=True)
    for row in encoded_df.collect():
        expected = processor.encode_as_offset_mapping((row.text or "").encode())
        assert row.ids == processor.encode(row.text or "")
        assert list(pairwise(row.bounds)) == list(map(tuple, expected["offsets"]))
        assert row.decoded == processor.decode(row.ids)
    expected = [
        (doc_id, processor.decode(processor.encode(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows(decode_pieces(encoded_df, model), expected)


def test_unknown_character_spans_are_preserved_without_byte_fallback(spark):
    byte_piece_pattern = rb"\n\x0f\n\x06<0x[0-9A-F]{2}>\x15\x00{4}\x18\x06"
    byte_fallback_off = b"\x12\x03\x98\x02\x00"
    model = (
        re.sub(byte_piece_pattern, b"", read_tokenizer_file(PIECE_MODEL))
        + byte_fallback_off
    )
    text = "an \U000f0000\U000f0001 odd\nword\U000f0000"
    expected = SentencePieceProcessor(model_proto=model).encode_as_offset_mapping(
        text.encode()
    )
    [row] = encode_pieces(make_documents_df(spark, [(1, text)]), model).collect()
    assert row.ids == expected["ids"] and row.ids.count(0) == 3
    assert list(pairwise(row.bounds)) == list(map(tuple, expected["offsets"]))


def test_empty_input_and_null_text_produce_no_pieces(spark, model):
    assert encode_pieces(make_documents_df(spark, []), model).count() == 0
    encoded_df = encode_pieces(
        make_documents_df(spark, [(1, None)]), model, round_trip=True
    )
    assert_same_rows(encoded_df, [(1, [], [0], "")])


def test_piece_report_on_sample_corpus(spark, small):
    processor = SentencePieceProcessor(model_proto=read_tokenizer_file(PIECE_MODEL))
    expected = []
    for doc_id, text in read_stored_rows(small, "documents", "doc_id", "text"):
        ids = processor.encode(text)
        hash_inputs = ",".join(map(str, ids)), processor.decode(ids)
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.append((doc_id, len(ids), *digests, len(text.encode())))
    assert_same_rows(piece_round_trip(spark, small), expected)


def test_word_cache_returns_correct_ids_after_eviction():
    cache = WordCache(
        lambda words: [list(word.encode()) for word in words], capacity=2000
    )
    for seed in range(20):
        words = make_random_text(seed, 200, 300).split()
        ids, offsets = cache.tokens(
            pa.array(words, pa.large_string()), np.array([0, 200])
        )
        assert bytes(ids.tolist()) == "".join(words).encode() and offsets[-1] == len(
            ids
        )


def expected_token_rows(rows, tokenizer_name, eos_id):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(tokenizer_name))
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    ids_per_doc = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for _, text in rows
    ]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, ids_per_doc)
    ]


@pytest.mark.parametrize(
    "name, by_word, encoding, stored_as",
    [
        (WORD_TOKENIZER, True, "dictionary", "RLE_DICTIONARY"),
        ("byte_bpe_50k.json", False, "delta", "DELTA_BINARY_PACKED"),
    ],
)
def test_store_round_trip_and_parquet_layout(
    spark, output, name, by_word, encoding, stored_as
):
    rows = [(n, make_random_text(n, 100)) for n in range(2000)] + make_edge_case_rows()
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    write_options = {
        "by_word": by_word,
        "encoding": encoding,
        "row_group_bytes": 20_000,
    }
    write_tokens(docs_df, output, read_tokenizer_file(name), 1, **write_options)
    expected = expected_token_rows(rows, name, 1)
    assert_same_rows(read_tokens(spark, output), expected)

    files = [
        pq.ParquetFile(path) for path in sorted(glob.glob(f"{output}/tokens/*.parquet"))
    ]
    stored_doc_ids = [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ]
    assert stored_doc_ids == [row[0] for row in expected]
    assert files[0].num_row_groups > 1
    doc_id_chunk, ids_chunk = (files[0].metadata.row_group(0).column(n) for n in (0, 3))
    assert (
        stored_as in ids_chunk.encodings
        and "DELTA_BINARY_PACKED" in doc_id_chunk.encodings
    )
    assert doc_id_chunk.has_column_index and ids_chunk.has_offset_index

    token_stream = [token_id for *_, token_ids in expected for token_id in token_ids]
    for start, end in [
        (0, 1),
        (777, 200_000),
        (5, 5),
        (len(token_stream) - 3, len(token_stream) + 9),
    ]:
        range_rows = (
            read_token_range(spark, output, start, end).orderBy("start").collect()
        )
        assert [token_id for row in range_rows for token_id in row.ids] == token_stream[
            start:end
        ]
    assert_same_rows(
        read_tokens(spark, output).filter("doc_id = 1234"), [expected[1236]]
    )


def test_by_word_rejects_incompatible_tokenizer(spark, output):
    with pytest.raises(ValueError, match="word by word"):
        write_tokens(
            make_documents_df(spark, []),
            output,
            read_tokenizer_file("byte_bpe_50k.json"),
            1,
            by_word=True,
        )


def test_empty_store(spark, output):
    write_tokens(
        make_documents_df(spark, []), output, read_tokenizer_file(WORD_TOKENIZER), 1
    )
    assert (
        read_tokens(spark, output).count()
        == read_token_range(spark, output, 0, 9).count()
        == 0
    )


def test_store_report_on_sample_corpus(spark, small):
    rows = expected_token_rows(
        read_stored_rows(small, "documents", "doc_id", "text"), WORD_TOKENIZER, 1
    )
    expected = [(*row, zlib.crc32(np.array(ids, "<u4"))) for *row, ids in rows]
    assert_same_rows(stored_tokens(spark, small), expected)
