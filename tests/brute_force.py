"""Brute-force reference implementations for verifying the library's optimized code."""

import hashlib

import numpy as np
import regex

from carelens.expected import expand_sql, load_expected_sql
from tests.comparison import ask


def embed_text(text: str | None) -> np.ndarray:
    vector = np.zeros(384)
    for word in regex.findall(r"[\p{L}\p{N}]+", (text or "").lower()):
        digest = hashlib.md5(word.encode()).hexdigest()
        vector[int(digest[:8], 16) % 384] += -1 if int(digest[8], 16) % 2 else 1
    return vector


def cosine_distances(queries, items) -> np.ndarray:
    queries = np.array(queries, dtype=float)
    items = np.array(items, dtype=float)
    norm_products = np.outer(
        np.linalg.norm(queries, axis=1), np.linalg.norm(items, axis=1)
    )
    return np.round(
        1 - queries @ items.T / np.where(norm_products == 0, 1, norm_products), 9
    )


def auc(scores, labels) -> float:
    scores = np.array(scores, dtype=float)
    labels = np.array(labels)
    pairwise_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(pairwise_diffs).mean() + 1) / 2)


def get_indexed_notes(folder: str) -> dict[str, tuple[str, str | None]]:
    """Map each note id to the patient id and text of its indexed version."""
    query = (
        "WITH ${indexed_notes} SELECT note_id, patient_id, note_text FROM kept_notes"
    )
    return {
        note_id: (patient_id, text)
        for note_id, patient_id, text in ask(folder, expand_sql(query))
    }


def expected_citations(folder: str) -> dict[str, list[str]]:
    """Map each patient id to the note ids that the patient's summary must cite."""
    query = (
        f"SELECT patient_id, source_note_ids FROM ({load_expected_sql('cited_notes')})"
    )
    return dict(ask(folder, query))
