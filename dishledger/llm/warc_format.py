"""Serialize and parse WARC records (ISO 28500), each compressed as a separate gzip member."""

import base64
import binascii
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**14


class Record(NamedTuple):
    """A parsed WARC record with lowercase header names.

    `offset` is the byte offset of its gzip member in the file. `payload` is the content block without
    any HTTP header. `error` describes the failure, or is None for a valid record.
    """

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    error: str | None


def format_digest(content: bytes) -> str:
    """Return the SHA-1 digest of `content` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_digest(digest_header: str) -> tuple[str, bytes]:
    """Parse a base32 or hex digest into its algorithm and value. The value is empty if it cannot be decoded."""
    algorithm, _, value = digest_header.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except (ValueError, binascii.Error):
        return algorithm, b""


def write_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize one record as a gzip member, adding the block's length and digest to the headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        level,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield a file's records in order, holding one gzip member in memory at a time.

    A corrupt byte range yields a single error record, and reading resumes at the next valid member.
    """
    for offset, content in _iter_gzip_members(stream):
        if content is None:
            yield Record(offset, {}, None, "damaged or truncated gzip member")
        else:
            yield from _parse_member_records(offset, content)


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    offset, buffer, in_corrupt_range = 0, b"", False
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        consumed_bytes = 0
        try:
            while buffer and not decompressor.eof:
                parts.append(decompressor.decompress(buffer))
                consumed_bytes += len(buffer) - len(decompressor.unused_data)
                buffer = (
                    decompressor.unused_data
                    if decompressor.eof
                    else stream.read(_READ_BYTES)
                )
            is_complete = decompressor.eof
        except zlib.error:
            is_complete = False
        if is_complete:
            yield offset, b"".join(parts)
            offset += consumed_bytes
        else:
            if not in_corrupt_range:
                yield offset, None
            offset = _seek_member(stream, offset + 1)
            buffer = b""
        in_corrupt_range = not is_complete


def _seek_member(stream: BinaryIO, position: int) -> int:
    """Seek to the next gzip magic number, or to EOF if there is none, and return the new offset."""
    while True:
        stream.seek(position)
        chunk = stream.read(_READ_BYTES)
        if (magic_index := chunk.find(_GZIP_MAGIC)) >= 0:
            return stream.seek(position + magic_index)
        if len(chunk) < len(_GZIP_MAGIC):
            return position + len(chunk)
        position += len(chunk) - len(_GZIP_MAGIC) + 1


def _parse_member_records(offset: int, content: bytes) -> Iterator[Record]:
    """Split a decompressed member into records by Content-Length, regardless of what their blocks contain."""
    position = 0
    while position < len(content):
        header_end = content.find(_BLANK_LINE, position)
        if header_end < 0 or not content.startswith(b"WARC/", position):
            yield Record(offset, {}, None, "no record header")
            return
        header_text = re.sub(
            r"\r\n[ \t]+", " ", content[position:header_end].decode(errors="replace")
        )
        fields = (line.partition(":") for line in header_text.split("\r\n")[1:])
        headers = {
            name.strip().lower(): value.strip(" \t") for name, _, value in fields
        }
        length = headers.get("content-length", "")
        start = header_end + len(_BLANK_LINE)
        if not re.fullmatch("[0-9]{1,18}", length) or not content.startswith(
            _BLANK_LINE, start + int(length)
        ):
            yield Record(offset, headers, None, "wrong content length")
            return
        block = content[start : start + int(length)]
        position = start + int(length) + len(_BLANK_LINE)
        is_http = headers.get("content-type", "").lower().startswith("application/http")
        payload = block.partition(_BLANK_LINE)[2] if is_http else block
        yield Record(offset, headers, payload, _digest_error(headers, block, payload))


def _digest_error(
    headers: Mapping[str, str], block: bytes, payload: bytes
) -> str | None:
    # Revisit and truncated records lack the full payload, so their payload digest cannot be verified.
    has_full_payload = (
        headers.get("warc-type") != "revisit" and "warc-truncated" not in headers
    )
    for part, content in {
        "block": block,
        "payload": payload if has_full_payload else None,
    }.items():
        if content is not None and (
            digest_header := headers.get(f"warc-{part}-digest")
        ):
            algorithm, expected_digest = parse_digest(digest_header)
            if (
                not expected_digest
                or hashlib.new(algorithm, content).digest() != expected_digest
            ):
                return f"wrong {part} digest"
    return None
