"""Tests for lossless WARC round trips and for reading synthetic, deliberately corrupted records."""

import gzip
import hashlib
import io
import random
from collections import Counter

import pytest

from dishledger.llm.warc import list_pages, read_archives, write_archives
from dishledger.llm.warc_format import read_records, write_record
from tests.llm.corpus import with_conflicting_columns

RANDOM_PAYLOAD = random.Random(0).randbytes(100_000)
PAYLOAD_WITH_MARKERS = b"\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x1f\x8b\x08\x00"


def member(block: bytes) -> bytes:
    return write_record({"WARC-Type": "resource"}, block, level=6)


def make_modified_member(old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member(b"hello")).replace(old, new))


def test_reader_frames_records_by_length_and_reports_offsets():
    blocks = [b"", PAYLOAD_WITH_MARKERS, RANDOM_PAYLOAD, b"last"]
    members = list(map(member, blocks))
    records = [
        (record.offset, record.payload, record.error)
        for record in read_records(io.BytesIO(b"".join(members)))
    ]
    assert records == [
        (sum(map(len, members[:i])), block, None) for i, block in enumerate(blocks)
    ]


@pytest.mark.parametrize(
    ("middle", "error"),
    [
        (make_modified_member(b"hello", b"jello"), "wrong block digest"),
        (make_modified_member(b"Length: 5", b"Length: 4"), "wrong content length"),
        (make_modified_member(b"WARC/1.1", b"HTML/1.1"), "no record header"),
        (
            write_record({"WARC-Payload-Digest": "sha1:" + "0" * 40}, b"x", 6),
            "wrong payload digest",
        ),
        (
            write_record(
                {"WARC-Payload-Digest": "sha256:" + hashlib.sha256(b"x").hexdigest()},
                b"x",
                6,
            ),
            None,
        ),
        (
            member(RANDOM_PAYLOAD + PAYLOAD_WITH_MARKERS)[:-50],
            "damaged or truncated gzip member",
        ),
        (member(b"hello")[:-8] + bytes(8), "damaged or truncated gzip member"),
        (b"stray bytes", "damaged or truncated gzip member"),
    ],
    ids=range(8),
)
def test_reader_reports_corrupt_records_and_continues(middle, error):
    records = list(
        read_records(io.BytesIO(member(b"first") + middle + member(b"last")))
    )
    assert [record.error for record in records] == [None, error, None]
    assert records[-1].payload == b"last"


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "<p>long</p>" * 1_600_000
    cases = [
        (1, "http://a.example/1", large_html, 9),
        (1, "http://a.example/1", large_html, 9),
        (9, "http://a.example/ 9\r\nWARC-Type: revisit", large_html, None),
        (5, None, large_html, 9),
        (None, "http://a.example/", large_html, None),
        (2, "http://a.example/2", small_html, None),
        (3, "http://a.example/3", small_html, None),
        (6, "http://a.example/6", None, None),
        (7, "http://a.example/7", "", None),
        (8, "http://a.example/8", PAYLOAD_WITH_MARKERS.decode("latin-1"), None),
        (10, "http://a.example/10", huge_html, None),
    ]
    pages_df = spark.createDataFrame(
        [case[:3] for case in cases], "page_id long, url string, html string"
    )
    archive_dir = tmp_path / "web archives"
    write_archives(with_conflicting_columns(pages_df), str(archive_dir))

    payloads = [
        (page_id, (html or "").encode(), original_id)
        for page_id, _, html, original_id in cases
    ]
    assert Counter(
        list_pages(read_archives(spark, str(archive_dir))).collect()
    ) == Counter(
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, payload, original_id in payloads
    )
    streamed_rows = (
        read_archives(spark, str(archive_dir), stream_files=True)
        .select("page_id", "payload")
        .collect()
    )
    expected = [
        (page_id, None if original_id else payload)
        for page_id, payload, original_id in payloads
    ]
    assert Counter(streamed_rows) == Counter(expected)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("part-*")
    )
    assert decompressed.count(b"WARC-Record-ID") == len(cases)


@pytest.mark.parametrize(
    ("content", "message"),
    [
        (make_modified_member(b"hello", b"jello"), "wrong block digest at byte 0"),
        (
            write_record({"WARC-Type": "revisit", "WARC-Record-ID": "<a>"}, b"", 6),
            "no response",
        ),
    ],
    ids=range(2),
)
def test_list_pages_raises_on_invalid_archive(spark, tmp_path, content, message):
    (tmp_path / "pages.warc.gz").write_bytes(content)
    with pytest.raises(Exception, match=message):
        list_pages(read_archives(spark, str(tmp_path))).collect()
