"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Documents are rows with ``doc_id`` and ``text``; pages are rows with ``page_id``, ``url`` and
``html``. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- every input row produces one output row, even if its id is null or duplicated;
- an empty input produces an empty result with the usual schema;
- reports contain only the id and the operator's output columns, so other input columns cannot
  collide with them, while the ``without_...`` functions preserve input columns of any name.
"""
