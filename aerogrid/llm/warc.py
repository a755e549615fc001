"""Read and write web pages as Zstandard-compressed WARC archives."""

import hashlib
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aerogrid.llm.batching import batch_by_size
from aerogrid.llm.warc_format import (
    WarcRecord,
    decode_archive,
    encode_archive,
    encode_record,
)
from aerogrid.llm.words import encode_utf8
from aerogrid.operators.joins import hint_by_size
from aerogrid.session import materialize
from aerogrid.sources.files import open_file, save_files

_SUFFIX = ".warc.zst"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

# Maps output columns to the WARC headers they are read from.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64()}
    | dict.fromkeys(_HEADER_COLUMNS, pa.string())
    | {
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_BATCH_BYTES, _BUFFER_BYTES = 8 << 20, 1 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 64 << 20,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to archives in a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes the response record and the rest become revisit records. The id is stored in the
    ``WARC-Page-ID`` header. Each archive holds about ``archive_bytes`` of records. Returns the
    ``file_name`` and ``n_records`` of each archive.

    Null html becomes an empty payload, and long html is never truncated. A null url becomes
    ``about:blank``; spaces, control characters and non-ASCII characters are percent-encoded. Null
    ids sort last. Rows that tie for the lowest id, such as duplicate rows, are all responses.
    Other columns are ignored regardless of their names, and empty input produces no archives.
    """
    captures = pages.select("page_id", "url", encode_utf8("html").alias("payload"))
    captures = captures.withColumn("digest", F.sha2("payload", 256))
    captures = captures.withColumn("record_id", _record_id("page_id", "url", "digest"))
    first_capture = F.min(
        F.struct(F.isnull("page_id"), "page_id", "record_id", "url")
    ).alias("original")
    originals = materialize(
        captures.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_capture, F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    is_revisit = F.isnotnull("original") & ~F.col("original.page_id").eqNullSafe(
        F.col("page_id")
    )
    records = captures.join(hint_by_size(originals), "digest", "left").select(
        "page_id",
        "url",
        "record_id",
        "digest",
        F.when(~is_revisit, F.col("payload")).alias("payload"),
        F.when(is_revisit, F.col("original.record_id")).alias("original_id"),
        F.col("original.url").alias("original_url"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    # Sort deterministically so that a retried task writes the same files under the same names.
    archives = records.sortWithinPartitions("page_id", "record_id").mapInArrow(
        partial(_build_archives, date, archive_bytes),
        "file_name string, n_records bigint, content binary",
    )
    return materialize(save_files(archives, folder))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the ``.warc.zst`` files at ``path``. Tasks stream files of any size.

    Returns the file ``path``, the ``offset`` of the record's frame, its ``record_id``,
    ``record_type``, ``url`` and ``refers_to``, all ``headers`` keyed by lowercase name, and the
    ``payload`` without HTTP headers. A corrupt record has a null payload and an ``error``:
    ``bad_frame``, ``truncated``, ``bad_header``, ``missing_header``, ``bad_length`` or
    ``bad_digest``. Subsequent records are still read. An empty file or folder produces no rows.
    """
    files = spark.read.format("binaryFile").load(path, pathGlobFilter=f"*{_SUFFIX}")
    return files.select("path").mapInArrow(
        _read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Build a page index from :func:`read_archives` output, resolving revisits to their responses.

    Returns one row per record: ``page_id``, ``payload_bytes``, the SHA-256 ``payload_digest``,
    ``record_type``, the page id that a revisit ``refers_to``, and the record's ``error``. A revisit
    whose response is missing has the error ``no_original``.
    """
    index = materialize(
        records.select(
            F.try_element_at("headers", F.lit("warc-page-id"))
            .try_cast("bigint")
            .alias("page_id"),
            F.octet_length("payload").cast("bigint").alias("bytes"),
            F.sha2("payload", 256).alias("digest"),
            "record_type",
            F.coalesce("refers_to", "record_id").alias("response_id"),
            "error",
        )
    )
    responses = materialize(
        index.where("record_type = 'response' AND error IS NULL")
        .groupBy("response_id")
        .agg(F.min(F.struct("page_id", "bytes", "digest")).alias("response"))
    )
    is_revisit = F.col("record_type") == "revisit"
    is_orphan = is_revisit & F.isnull("response")

    def resolve_payload_field(name: str) -> Column:
        value = F.when(is_revisit, F.col("response")[name]).otherwise(F.col(name))
        return value.alias(f"payload_{name}")

    return index.join(responses, "response_id", "left").select(
        "page_id",
        resolve_payload_field("bytes"),
        resolve_payload_field("digest"),
        "record_type",
        F.when(is_revisit, F.col("response.page_id")).alias("refers_to"),
        F.coalesce("error", F.when(is_orphan, "no_original")).alias("error"),
    )


def _record_id(*columns: str) -> Column:
    """Build a name-based UUID so that record ids are deterministic across writes."""
    hex_digest = F.md5(F.to_json(F.struct(*columns)))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_archives(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, 64)
        for batch in batches
        for start in range(0, len(batch), 64)
    )
    records = (
        _encode_page(date, page) for chunk in chunks for page in chunk.to_pylist()
    )
    sized_records = ((len(record), record) for record in records)
    for archive_idx, archive_records in enumerate(
        batch_by_size(archive_bytes, sized_records)
    ):
        name = f"pages-{TaskContext.get().partitionId():05d}-{archive_idx:05d}{_SUFFIX}"
        content = b"".join(encode_archive(archive_records))
        yield pa.record_batch(
            {
                "file_name": [name],
                "n_records": [len(archive_records)],
                "content": [content],
            }
        )


def _encode_page(date: str, page: dict) -> bytes:
    block = _HTTP_HEADER + (page["payload"] or b"")
    headers = {
        "WARC-Type": "revisit" if page["original_id"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original_id"]:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": page["original_id"],
            "WARC-Refers-To-Target-URI": _encode_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
        }
    return encode_record(headers, block)


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path, _BUFFER_BYTES) as file:
            # Counting header overhead also bounds the batch size when records have no payload.
            sized_records = (
                (len(record.payload or b"") + 1024, record)
                for record in decode_archive(file)
            )
            for records in batch_by_size(_BATCH_BYTES, sized_records):
                rows = [_record_to_row(path, record) for record in records]
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(path: str, record: WarcRecord) -> dict:
    header_values = {
        column: (record.headers or {}).get(name)
        for column, name in _HEADER_COLUMNS.items()
    }
    return {"path": path, **header_values, **record._asdict()}
