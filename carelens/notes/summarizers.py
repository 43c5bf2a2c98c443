"""Summarizers that turn a patient's cited notes into a summary.

A summarizer maps the column of cited notes to a struct of ``summary_text`` and ``error``, exactly
one of which is null. Failures are recorded per row, so they do not affect other patients.
If the notes are null, no request is made and both fields are null.
"""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from threading import Thread
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from carelens.notes.citations import format_context, build_prompt

Summarizer = Callable[[Column], Column]

NO_TEXT_MESSAGE = "The cited notes hold no text."

# Word prefixes that mark a sentence as relevant to one of the summary topics.
TOPIC_KEYWORDS = (
    "hous homeless shelter evict rent food transport utilit benefit psychiat mood substance "
    "alcohol opioid withdrawal emergency discharge follow"
).split()

_SENTENCE_BREAK = r"(?<=[.!?])\s+|\R"


def key_sentences(notes: Column) -> Column:
    """Extract the sentence with the most topic keywords from each note (the offline default).

    Notes are read in full, ties go to the earliest sentence, and excerpts are deduplicated.
    """
    keyword_pattern = F.lit(rf"(?i)\b(?:{'|'.join(TOPIC_KEYWORDS)})")

    def extract_key_sentence(text):
        sentences = F.filter(
            F.split(text, _SENTENCE_BREAK), lambda s: s.rlike(r"[\p{L}\p{N}]")
        )
        ranked = F.transform(
            sentences,
            lambda s, i: F.struct(
                -F.regexp_count(s, keyword_pattern), i, s.alias("text")
            ),
        )
        return F.trim(F.array_min(ranked)["text"])

    excerpts = F.array_join(
        F.array_distinct(F.transform(notes["note_text"], extract_key_sentence)), "\n"
    )
    text = F.regexp_replace(excerpts, r"\A\z", NO_TEXT_MESSAGE)
    return F.struct(
        text.alias("summary_text"), F.lit(None).cast("string").alias("error")
    )


def standard_prompt(notes: Column) -> Column:
    """Build the default LLM prompt from the full text of all cited notes and the topics to cover."""
    return build_prompt(format_context(notes))


def _request_completion(
    client: Callable, request: Any, timeout_seconds: float
) -> tuple[str | None, str | None]:
    """Send one request and return ``(text, None)`` or ``(None, error)``, always as valid Unicode."""
    results = [(None, f"no answer within {timeout_seconds:g} seconds")]

    def send_request():
        try:
            text = client(request)
            is_valid_text = isinstance(text, str) and text.strip().encode()
            results.append(
                (text, None) if is_valid_text else (None, "the model returned no text")
            )
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            results.append((None, error.encode(errors="backslashreplace").decode()))

    # Use a daemon thread so that a hung request can be abandoned without blocking worker shutdown.
    thread = Thread(target=send_request, daemon=True)
    thread.start()
    thread.join(timeout_seconds)
    return results[-1]


def make_model_summarizer(
    client_factory: Callable[[], Callable[[Any], str]],
    build_request: Callable[[Column], Column] = standard_prompt,
    concurrency: int = 4,
    attempts: int = 3,
    pause_seconds: float = 1.0,
    timeout_seconds: float = 300.0,
) -> Summarizer:
    """Create a summarizer that sends one request per patient to a caller-supplied model.

    ``client_factory`` runs once per task and returns a thread-safe function that maps a request to
    its summary. Each task keeps ``concurrency`` requests in flight. A request that raises, exceeds
    ``timeout_seconds`` or returns blank or invalid text is tried up to ``attempts`` times with
    exponential backoff, then reported as an error.
    """
    if attempts < 1:
        raise ValueError("a request needs at least one attempt")

    def request_with_retries(client, request):
        if request is None:
            return None, None
        for attempt in range(attempts):
            if attempt:
                time.sleep(pause_seconds * 2 ** (attempt - 1))
            text, error = _request_completion(client, request, timeout_seconds)
            if error is None:
                return text, None
        return None, error

    @F.arrow_udf("summary_text string, error string")
    def summarize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        client = client_factory()
        result_type = pa.struct({"summary_text": pa.string(), "error": pa.string()})
        with ThreadPoolExecutor(concurrency) as pool:
            for requests in batches:
                results = pool.map(
                    lambda request: request_with_retries(client, request),
                    requests.to_pylist(),
                )
                yield pa.array(list(results), result_type)

    # Mark the UDF as non-deterministic so that the optimizer never duplicates a paid call.
    summarize_udf = summarize.asNondeterministic()
    return lambda notes: summarize_udf(F.when(notes.isNotNull(), build_request(notes)))
