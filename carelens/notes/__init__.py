"""Embedding, indexing, searching and summarizing clinical notes."""
