"""Embed full texts with the default offline encoder or a user-supplied model."""

import functools
import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.functions.matrices import slice_batches, to_arrays
from carelens.functions.vectors import query_literal
from carelens.session import cache_per_worker

BatchEncoder = Callable[[pa.Array], np.ndarray]

# A word is a maximal run of Unicode letters and numbers.
_WORD = re.compile(r"[^\W_]+")
# Safe split points: these bytes never occur in a word, and the context-sensitive lowercasing of
# Greek sigma never looks past them.
_WORD_SEPARATOR = re.compile(rb"[^0-9A-Za-z'.:^`\x80-\xff]")

# Target bytes per encoder batch, since encoding uses many times the input size in memory.
SLICE_BYTES = 256 * 1024
# Limits of the per-worker token hash cache: maximum entries and maximum token length.
_KNOWN_PIECES, _KNOWN_LENGTH = 16_384, 40


class Encoder(Protocol):
    """A named text encoder. Vectors from encoders with different names are never compared."""

    name: str
    dimension: int

    def start(self) -> BatchEncoder:
        """Return a function mapping non-null texts to one vector each. Called once per worker."""


@dataclass(frozen=True)
class WordHashEncoder:
    """Signed feature hashing (Weinberger et al., 2009). Matching is lexical, not semantic.

    Each lowercased word adds 1 or -1 to one bucket. The first eight hex digits of its MD5 select
    the bucket and the parity of the ninth sets the sign. Integer values keep dot products exact.
    """

    name: str = "word-hash"
    dimension: int = 384

    def start(self) -> BatchEncoder:
        cached_hash = functools.lru_cache(_KNOWN_PIECES)(self._signed_slots)

        def hash_token(token):
            return (
                cached_hash(token)
                if len(token) <= _KNOWN_LENGTH
                else self._signed_slots(token)
            )

        def encode(texts):
            if len(texts) == 1 and texts.nbytes > SLICE_BYTES:
                # Word counts are additive, so encode a long text in chunks to limit memory use.
                return sum(
                    self._encode(hash_token, chunk) for chunk in _chunk_text(texts[0])
                )
            return self._encode(hash_token, texts)

        return encode

    def _signed_slots(self, token: str) -> list[int]:
        """Hash each word in a token to ``2 * bucket + sign_bit``, where a set bit means negative."""
        words = _WORD.findall(token.lower())
        digests = (
            hashlib.md5(word.encode(), usedforsecurity=False).hexdigest()
            for word in words
        )
        return [
            int(md5[:8], 16) % self.dimension * 2 + int(md5[8], 16) % 2
            for md5 in digests
        ]

    def _encode(
        self, hash_token: Callable[[str], list[int]], texts: pa.Array
    ) -> np.ndarray:
        # Python hashes each distinct whitespace-delimited token once; Arrow does the per-word work.
        tokens = pc.ascii_split_whitespace(texts)
        dict_encoded = tokens.flatten().dictionary_encode()
        token_hashes = map(hash_token, dict_encoded.dictionary.to_pylist())
        word_hashes = pa.array(token_hashes, pa.list_(pa.int32())).take(
            dict_encoded.indices
        )
        row_indices = np.asarray(
            tokens.value_parent_indices().take(word_hashes.value_parent_indices())
        )
        buckets, sign_bits = np.divmod(np.asarray(word_hashes.flatten()), 2)
        output_size = len(texts) * self.dimension
        sums = np.bincount(
            row_indices * self.dimension + buckets,
            1 - 2 * sign_bits,
            minlength=output_size,
        )
        return sums.reshape(len(texts), self.dimension)


@dataclass(frozen=True)
class SentenceModelEncoder:
    """Adapter for a pretrained model: ``load()`` returns an object with ``encode(list of texts)``.

    These models truncate long input, so each text is split into passages of ``passage_words`` words
    and embedded as their length-weighted mean. A blank text produces a zero vector.
    """

    name: str
    dimension: int
    load: Callable[[], Any]
    passage_words: int = 150

    def start(self) -> BatchEncoder:
        model = self.load()

        def encode(texts):
            row_indices, weights, passages = [], [], []
            for row_index, text in enumerate(texts.to_pylist()):
                words = text.split()
                for offset in range(0, len(words), self.passage_words):
                    passage = words[offset : offset + self.passage_words]
                    row_indices.append(row_index)
                    weights.append([len(passage) / len(words)])
                    passages.append(" ".join(passage))
            vectors = np.zeros((len(texts), self.dimension))
            if passages:
                passage_vectors = _validate_vectors(
                    model.encode(passages), len(passages), self
                )
                np.add.at(vectors, row_indices, passage_vectors * np.array(weights))
            return vectors

        return encode


DEFAULT_ENCODER = WordHashEncoder()


def _validate_vectors(
    vectors: np.ndarray, n_texts: int, encoder: Encoder
) -> np.ndarray:
    vectors = np.asarray(vectors, dtype=np.float32)
    if vectors.shape != (n_texts, encoder.dimension) or not np.isfinite(vectors).all():
        raise ValueError(
            f"{encoder.name} must give {encoder.dimension} finite values per text"
        )
    return vectors


def _batch_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield whole texts in order, in batches of about ``SLICE_BYTES``.

    An oversized text gets its own batch.
    """
    for texts in slice_batches(batches):
        texts = texts.fill_null("")
        while len(texts):
            cumulative_bytes = np.cumsum(pc.binary_length(texts))
            batch_size = max(
                np.searchsorted(cumulative_bytes, SLICE_BYTES, side="right"), 1
            )
            yield texts[:batch_size]
            texts = texts[batch_size:]


def _chunk_text(text: pa.Scalar) -> Iterator[pa.Array]:
    """Split a text at word boundaries into chunks of about ``SLICE_BYTES``."""
    utf8, start = text.as_buffer(), 0
    while separator := _WORD_SEPARATOR.search(utf8, start + SLICE_BYTES):
        yield pa.array([utf8[start : separator.end()].to_pybytes()], pa.string())
        start = separator.end()
    yield pa.array([utf8[start:].to_pybytes()], pa.string())


def with_embedding(
    rows: DataFrame, text: str, encoder: Encoder = DEFAULT_ENCODER
) -> DataFrame:
    """Add a text column's ``embedding`` and its L2 ``norm``. Null text is treated as empty."""
    get_batch_encoder = cache_per_worker(rows.sparkSession, encoder.start)

    @F.arrow_udf("embedding array<float>, norm double")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = get_batch_encoder()
        for texts in _batch_texts(batches):
            vectors = _validate_vectors(encode(texts), len(texts), encoder)
            norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))
            yield pa.StructArray.from_arrays(
                [to_arrays(vectors), norms], ["embedding", "norm"]
            )

    return rows.withColumn("_embedded", embed(text)).select(
        *rows.columns, "_embedded.*"
    )


def encode_query(text: str, encoder: Encoder = DEFAULT_ENCODER) -> Column:
    """Encode a search query as a literal column for ``cosine_distance``."""
    [vector] = _validate_vectors(encoder.start()(pa.array([text])), 1, encoder)
    return query_literal(vector)
