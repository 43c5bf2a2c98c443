"""Read and write WARC 1.1 archives, deduplicating payloads with revisit records.

Only headers are shuffled by payload digest; payloads go straight from the scan to the archive.
Spark handles the file I/O, so it works on any file system and tolerates task failures.
"""

import gzip
import io
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelens.operators.joins import KeySet, spread_join
from carelens.session import materialize
from carelens.sources import files

# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 100
# A task reads one file at a time and holds it in memory, compressed.
RECORDS_PER_FILE = 2000
BATCH_BYTES = 4 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Custom header for the page ID; WARC allows extension fields.
PAGE_ID_FIELD = "X-Page-ID"
NO_URL = "about:blank"

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, captured_at string, "
    "stated_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write one record per page to ``.warc.gz`` files in a new folder, generating new headers.

    The payload is ``html``, UTF-8 encoded if it is text and empty if it is null. Duplicate payloads
    of at least ``min_revisit_bytes`` are deduplicated: the row with the lowest ``page_id`` (nulls
    last, ties broken by URL) becomes the response and the rest become revisits. Exact duplicates
    of that row remain responses. Whitespace and non-ASCII characters in URLs are percent-encoded,
    and a null URL becomes ``about:blank``. ``captured_at`` defaults to the current time.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit(NO_URL)).alias("url"),
        F.sha2(payload, 256).alias("digest"),
        F.length(payload).alias("length"),
        payload.alias("payload"),
    )
    key_json = F.to_json(F.struct("page_id", "url", "digest", F.lit(date)))
    captures = captures.withColumn("record_key", F.md5(key_json))

    headers = materialize(
        captures.drop("payload").where(F.col("length") >= min_revisit_bytes)
    )
    sort_key = F.struct(
        F.isnull("page_id").alias("has_no_id"), "page_id", "url", "record_key"
    )
    originals = headers.groupBy("digest").agg(
        F.min(sort_key).alias("original"), F.count("*").alias("n")
    )
    duplicate_digests = originals.where(F.col("n") > 1).drop("n")
    revisits = spread_join(
        headers, duplicate_digests, "digest", "inner", salt=["record_key"]
    )
    revisits = materialize(
        revisits.where(F.col("record_key") != F.col("original.record_key"))
    )
    responses = KeySet(revisits.select("record_key").distinct()).exclude(captures)

    def serialize_batches(batches):
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256).to_pylist()
                yield pa.record_batch(
                    {
                        "line": [
                            _to_gzip_line(_serialize_record(date, **row))
                            for row in rows
                        ]
                    }
                )

    (
        responses.unionByName(revisits, allowMissingColumns=True)
        .mapInArrow(serialize_batches, "line binary")
        .select(F.col("line").cast("string"))
        .write.options(maxRecordsPerFile=records_per_file)
        .text(folder, compression="none", lineSep="\0")
    )
    files.change_extension(pages.sparkSession, folder, ".txt", ".warc.gz")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from all ``.warc`` and ``.warc.gz`` files in a folder.

    ``payload`` is the HTTP body for a response and null for a revisit. ``page_id`` is null in
    archives written by other tools. A corrupt file fails the job rather than dropping records.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_batches(batches):
        rows, buffered_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for row in _parse_records(content.as_py()):
                rows.append(row)
                buffered_bytes += 512 + len(row["payload"] or b"")
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return (
        reader.load(folder).select("content").mapInArrow(parse_batches, RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, with_payloads: bool = False) -> DataFrame:
    """Join each revisit record from ``read_archives`` to the response with the same digest.

    Returns ``page_id``, ``url``, ``record_type``, the ``payload_bytes`` and SHA-256
    ``payload_digest`` of the full payload as read, and for revisits ``refers_to``, the lowest
    ``page_id`` among matching responses. The last three are null for an unmatched revisit.
    ``with_payloads`` also includes ``payload``, for example to rewrite the records.
    """
    payload_cols = ["payload_bytes", "payload_digest", *["payload"] * with_payloads]
    base_cols = ["page_id", "url", "record_type"]
    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = materialize(
        records.withColumns(payload_stats).select(
            *base_cols, "stated_digest", *payload_cols
        )
    )
    responses = records.where(F.col("record_type") == "response")
    revisits = records.where(F.col("record_type") == "revisit").drop(*payload_cols)

    sort_key = F.struct(
        F.isnull("page_id"), F.col("page_id").alias("refers_to"), *payload_cols
    )
    revisited = KeySet(revisits.select("stated_digest").distinct()).restrict(responses)
    originals = revisited.groupBy("stated_digest").agg(
        F.min(sort_key).alias("original")
    )
    resolved = spread_join(
        revisits, originals, "stated_digest", "left", salt=["page_id", "url"]
    )
    resolved = resolved.select(
        *base_cols, *(f"original.{name}" for name in [*payload_cols, "refers_to"])
    )
    return resolved.unionByName(
        responses.select(*base_cols, *payload_cols), allowMissingColumns=True
    )


def _serialize_record(
    date, page_id, url, digest, length, payload, record_key, original
) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}"
    block = f"{http}\r\n\r\n".encode() + (payload or b"")
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(record_key),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["record_key"]),
            "WARC-Refers-To-Target-URI": quote(
                original["url"], safe=string.punctuation
            ),
            "WARC-Refers-To-Date": date,
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _record_id(key: str) -> str:
    return f"<{uuid.UUID(key, version=3).urn}>"


def _to_gzip_line(record: bytes) -> bytes:
    """Compress a record as a gzip member, dropping the final zero byte the text writer restores.

    A member ends with the high byte of its uncompressed length. For records of 16 MiB or more that
    byte is nonzero, so an empty member is appended.
    """
    member = gzip.compress(record, compresslevel=4, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _parse_records(content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(
            pa.CompressedInputStream(pa.BufferReader(content), "gzip")
        )
    while version := stream.readline():
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot begin with {version[:40]!r}")
        fields = {}
        while line := stream.readline().decode(errors="replace").strip():
            name, _, value = line.partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields["content-length"])
        if len(block := stream.read(length)) < length:
            raise ValueError(
                f"the WARC record {fields.get('warc-record-id')} is cut short"
            )
        if fields.get("content-type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        record_type = fields["warc-type"]
        page_id = fields.get(PAGE_ID_FIELD.lower())
        if record_type in ("response", "revisit"):
            yield {
                "page_id": int(page_id) if page_id else None,
                "url": fields.get("warc-target-uri"),
                "record_type": record_type,
                "record_id": fields.get("warc-record-id"),
                "captured_at": fields.get("warc-date"),
                "stated_digest": fields.get("warc-payload-digest"),
                "payload": block if record_type == "response" else None,
            }
