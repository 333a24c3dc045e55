"""Read and write WARC archives on any file system that Spark is configured for."""

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dishledger.llm.warc_format import (
    Record,
    format_digest,
    parse_digest,
    read_records,
    write_record,
)
from dishledger.llm.workers import CHUNK_BYTES, split_batches, ship_library
from dishledger.operators.lookup import lookup
from dishledger.storage.scratch import materialize

_RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, refers_to_record string, page_id long, "
    "url string, payload binary, payload_digest string, error string"
)
# Standard WARC profile for a revisit record whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    level: int = 4,
) -> None:
    """Write one record per row to gzipped WARC files in a new directory, with the UTF-8 HTML as the payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest ID
    becomes a response record and the others become revisit records that refer to it. Null HTML is
    written as an empty payload, and a row without an ID is always a response. Duplicate rows produce
    duplicate records. Whitespace and control characters in URLs are percent-encoded, and a null URL
    is written as `about:blank`.
    """
    ship_library(pages.sparkSession)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr(
        "CAST(page_id AS bigint)",
        "url",
        "CAST(coalesce(html, '') AS binary) AS payload",
    )
    is_dedup_candidate = (F.length("payload") >= min_revisit_bytes) & F.col(
        "page_id"
    ).isNotNull()
    pages = pages.withColumn(
        "content", F.when(is_dedup_candidate, F.unhex(F.sha2("payload", 256)))
    )
    groups = pages.groupBy("content").agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    )
    originals = materialize(groups.where("IF(content IS NULL, 0, n) > 1").drop("n"))

    def compress_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "payload"):
            members = [
                _strip_trailing_zero_byte(
                    _build_page_record(**page, date=date, level=level)
                )
                for page in batch.to_pylist()
            ]
            yield pa.record_batch({"member": members})

    members = (
        pages.join(originals, "content", "left")
        .drop("content")
        .mapInArrow(compress_pages, "member binary")
    )
    # Spark's text writer passes bytes through unchanged and commits each file once, even if its task is retried.
    members.selectExpr("CAST(member AS string)").write.text(
        output_dir, compression="none", lineSep="\0"
    )


def _strip_trailing_zero_byte(member: bytes) -> bytes:
    """Strip the trailing zero byte, which the text writer adds back as the line separator.

    A gzip member under 16 MiB uncompressed always ends in a zero byte. A larger one that does not
    is first padded with an empty member, which gzip readers skip.
    """
    return (member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0))[
        :-1
    ]


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
    level: int,
) -> bytes:
    digest = format_digest(payload)

    def build_record_id(page_id: int | None, url: str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_id, url, date, digest))).urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _as_uri(url),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers["Page-ID"] = str(page_id)
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original is None or original["page_id"] == page_id:
        return write_record(headers, http_header + payload, level)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": build_record_id(**original),
        "WARC-Refers-To-Target-URI": _as_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return write_record(headers | revisit_headers, http_header, level)


def _as_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def read_archives(
    spark: SparkSession, path: str, stream_files: bool = False
) -> DataFrame:
    """Read the gzipped WARC files at a path or glob, returning one row per record.

    Each file is read sequentially by a single task. `payload_digest` is the payload's hex SHA-1; for
    revisit records it comes from the header. Lengths and digests are verified, and each invalid
    record or corrupt byte range produces a row with `error` set.

    By default, Spark loads each compressed file fully into memory. For gigabyte-sized archives, set
    `stream_files` to stream them through Arrow's file systems, making memory use independent of file size.
    """
    ship_library(spark)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for index, file in enumerate(batch["path"].to_pylist()):
                with (
                    _open(file)
                    if stream_files
                    else pa.BufferReader(batch["content"][index].as_buffer())
                ) as stream:
                    for record in read_records(stream):
                        rows.append(_record_to_row(file, record))
                        buffered_bytes += len(record.payload or b"") + 256
                        if buffered_bytes >= CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path)
    return files.select(["path"] if stream_files else ["path", "content"]).mapInArrow(
        read_files, _RECORD_SCHEMA
    )


def _open(uri: str) -> BinaryIO:
    file_system, path = pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@")
    )
    return io.BufferedReader(file_system.open_input_file(path), 2**22)


def _record_to_row(file: str, record: Record) -> dict:
    headers = record.headers
    if headers.get("warc-type") == "revisit":
        algorithm, digest = parse_digest(headers.get("warc-payload-digest", ""))
        payload = None
        digest = digest.hex() if algorithm == "sha1" else None
    else:
        payload = record.payload
        digest = (
            None if record.payload is None else hashlib.sha1(record.payload).hexdigest()
        )
    page_id = headers.get("page-id", "")
    return {
        "file": file,
        "offset": record.offset,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "page_id": int(page_id) if re.fullmatch("-?[0-9]{1,19}", page_id) else None,
        "url": headers.get("warc-target-uri"),
        "payload": payload,
        "payload_digest": digest,
        "error": record.error,
    }


def list_pages(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per response or revisit.

    A revisit takes its payload size from the original response, whose page ID is in `refers_to`.
    Evaluating the result fails if a record is corrupt, or if a revisit's response is missing or has
    a different digest.
    """
    validated_type = "IF(error IS NULL, record_type, raise_error(format_string('%s at byte %d of %s', error, offset, file)))"
    metadata = records.withColumns(
        {
            "payload_bytes": F.length("payload").cast("long"),
            "record_type": F.expr(validated_type),
        }
    )
    metadata = materialize(metadata.drop("payload", "file", "offset", "url", "error"))
    responses = (
        metadata.where("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to_record"), "payload_digest")
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("original_bytes"),
        )
    )
    pages = metadata.where("record_type IN ('response', 'revisit')")
    return lookup(pages, responses, ["refers_to_record", "payload_digest"]).selectExpr(
        "page_id",
        "coalesce(payload_bytes, original_bytes, raise_error('no response for ' || record_id)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
