"""Tests for WARC round trips and for byte-range reads matching a sequential read."""

import gzip
import re
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from callgauge.llm import warc
from callgauge.llm.warc import archive_pages, find_damage, read_archives, write_archives

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block, length=None):
    """Build a synthetic WARC record. Pass `length` to declare an incorrect content length."""
    length = len(block) if length is None else length
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length:\r\n %d\r\n\r\n%b\r\n\r\n"
        % (length, block)
    )


def reference_index(pages):
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        yield page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref


@pytest.mark.parametrize("broadcast_digests", [0, 1000])
def test_index_matches_reference_with_edge_case_pages(
    spark, corpus_dir, tmp_path, monkeypatch, broadcast_digests
):
    monkeypatch.setattr(warc, "_MAX_BROADCAST_DIGESTS", broadcast_digests)
    pages = [
        tuple(page.values())
        for page in pq.read_table(f"{corpus_dir}/pages.parquet").to_pylist()
    ]
    payloads = [
        None,
        "",
        "é" * 50,
        "x" * 99,
        "\r\n\r\n" + record(b"quoted").decode() * 3,
        "\x00\n" * 1_000_000,
    ]
    pages += [(-1 - i, None, html) for i, html in enumerate(payloads * 3)]
    pages += [
        (None, "a\r\n\r\nWARC/1.1", "é" * 50),
        (None, "u" * 100_000, "y" * 100),
        pages[-2],
        pages[-8],
    ]
    extra_cols = {
        name: F.lit("x") for name in ("digest", "size", "original", "block", "uri")
    }
    spark.createDataFrame(pages, PAGES_SCHEMA).withColumns(extra_cols).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    index_df = archive_pages(spark, str(tmp_path), out_dir=f"{tmp_path}/with space%20")
    assert Counter(map(tuple, index_df.collect())) == Counter(reference_index(pages))


def test_record_format_follows_warc_spec(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "http://a.example/", "é"), (2, "http://b.example/", "é")], PAGES_SCHEMA
    )
    write_archives(
        pages_df.coalesce(1),
        f"{tmp_path}/out",
        min_revisit_bytes=1,
        date=datetime(2025, 3, 1, tzinfo=UTC),
    )
    output = b"".join(
        path.read_bytes() for path in (tmp_path / "out").glob("part-*")
    ).decode()
    response_id, revisit_id, refers_to_id = re.findall(
        "<urn:uuid:[0-9a-f]{8}-[0-9a-f]{4}-3[0-9a-f]{3}-8[0-9a-f-]{16}>", output
    )
    digest = sha256("é".encode()).hexdigest()
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\n"
    assert refers_to_id == response_id != revisit_id
    assert output.startswith(
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {response_id}\r\nWARC-Date: 2025-03-01T00:00:00Z\r\n"
        f"WARC-Target-URI: http://a.example/\r\nWARC-Payload-Digest: sha256:{digest}\r\nPage-ID: 1\r\n"
        f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(http_header) + 2}\r\n\r\n{http_header}é\r\n\r\n"
        "WARC/1.1\r\nWARC-Type: revisit\r\n"
    )
    assert output.endswith(
        f"Content-Length: {len(http_header)}\r\n\r\n{http_header}\r\n\r\n"
    )


@pytest.mark.parametrize("range_bytes", [61, 290, 10_000])
def test_ignores_records_nested_in_payloads(spark, tmp_path, range_bytes):
    blocks = [
        b"four",
        b"\r\n\r\n" + record(b"a whole archive") * 5,
        # This nested record ends exactly where the outer one does, so a real record follows it.
        b"\r\n\r\n" + record(b"inner").removesuffix(b"\r\n\r\n"),
        b"",
        b"\r\n\r\n" + record(b"", length=10**9) + b"WARC/1.0\r\n\r\nWARC/",
        record(b"\r\n\r\n" + record(bytes(range(256)))),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "empty.warc").touch()
    rows = read_archives(spark, str(tmp_path), range_bytes).orderBy("offset").collect()
    assert [row.payload for row in rows] == blocks
    assert [row.offset for row in rows] == [
        sum(len(record(block)) for block in blocks[:n]) for n in range(len(blocks))
    ]


def test_corrupt_file_raises_if_strict_and_is_partially_read_otherwise(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        record(b"good") + record(b"too long", length=3) + record(b"lost")
    )
    with pytest.raises(
        PythonException,
        match=f"cut.warc has no whole record at offset {len(record(b'good'))}",
    ):
        read_archives(spark, str(tmp_path), 100).collect()
    assert [
        row.payload
        for row in read_archives(spark, str(tmp_path), 100, strict=False).collect()
    ] == [b"good"]


def test_reads_gzip_archives_by_member_and_reports_corruption(spark, tmp_path):
    # At compression level 0, gzip members nested in a payload appear verbatim in the file.
    blocks = [
        b"first",
        gzip.compress(record(b"quoted")) * 9,
        b"",
        bytes(range(256)) * 300,
    ]
    members = [
        gzip.compress(record(block), level)
        for block, level in zip(blocks, (9, 0, 9, 9))
    ]
    # The last three files are deliberately corrupt.
    files = {
        "members.warc.gz": b"".join(members),
        "whole.warc.gz": gzip.compress(b"".join(map(record, blocks))),
        "cut.warc.gz": members[0] + members[3][:-20],
        "checksum.warc.gz": members[0] + members[2][:-8] + bytes(8),
        "notes.txt": b"no archive",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)

    rows = sorted(
        read_archives(spark, str(tmp_path), 600, strict=False).collect(),
        key=lambda row: row[:2],
    )
    assert [row.payload for row in rows] == [b"first"] * 2 + blocks * 2
    assert [row.offset for row in rows[2:6]] == [
        len(b"".join(members[:count])) for count in range(4)
    ]
    corrupt_offsets = {
        "cut.warc.gz": len(members[0]),
        "checksum.warc.gz": len(members[0]),
        "notes.txt": 0,
    }
    corrupt_ranges = {
        row.file.rpartition("/")[2]: row[1:]
        for row in find_damage(spark, str(tmp_path)).collect()
    }
    assert corrupt_ranges == {
        name: (offset, len(files[name]) - offset)
        for name, offset in corrupt_offsets.items()
    }


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archive_pages(spark, str(tmp_path)).collect() == []
