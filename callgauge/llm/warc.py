"""Write web pages as WARC archives (ISO 28500), and read them in parallel by byte range.

A task that starts mid-file cannot distinguish a real record from WARC content embedded in a payload. However, each
record declares its length, so the real records form a linked list from the start of the file to its end.

1. Each task scans its range for *candidates* (anything that parses as a record) and computes the next offset of each
   one. It follows these links to the end of its range.
2. Pointer jumping, implemented as self-joins that double the span of every link, finds the offsets reachable from
   the start of the file. The number of iterations is logarithmic in the number of ranges in the largest file.
3. Each task reads records from the verified offset in its range. Candidates inside payloads are never reached.

Crawls usually compress each record as a separate gzip member. In that case a candidate is a member that decompresses
with a valid checksum, and its next offset is the end of the member. A single-member file is streamed by one task.

Archives are written uncompressed. Tasks open them through PyArrow, on a shared mount, HDFS, S3 or GCS.
"""

import io
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.sources.folders import ensure_checkpoint_dir, new_version_path

# Standard WARC profile URI for a revisit record with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORD_END = b"\r\n\r\n"
_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_BOUNDARY_PATTERN = re.compile(rb"\r\n\r\nWARC/")
# Magic bytes at the start of a gzip member (RFC 1952).
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 14
_BATCH_BYTES = 16 << 20

# This many digests, each with the ID of its original record, take about 50 MB.
_MAX_BROADCAST_DIGESTS = 250_000


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
) -> None:
    """Write one WARC record per row to the new directory `path`, with one archive per task.

    The payload is `html` encoded as UTF-8. Identical payloads of at least `min_revisit_bytes` are deduplicated: the
    page with the smallest `page_id` is a `response`, and the others are `revisit` records that reference it and have
    no payload. The ID is stored in the `Page-ID` header. All records use `date`, which defaults to the current time.

    Null HTML becomes an empty payload, and payloads are never truncated. A null URL becomes `about:blank`, and line
    breaks in URLs are percent-encoded. A null ID is omitted from the record and sorts last. Ties on ID are broken by
    a hash of the URL, and duplicate rows produce identical records. Other columns are ignored, and an empty
    DataFrame produces a directory with no records.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    escaped_url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    # Use a name-based UUID so that task retries write the same records.
    record_hash = F.md5(F.to_json(F.struct("page_id", "uri", "digest")))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    captures = (
        pages.select(
            "page_id",
            F.coalesce(escaped_url, F.lit("about:blank")).alias("uri"),
            "html",
        )
        .fillna({"html": ""})
        .withColumns({"size": F.octet_length("html"), "digest": F.sha2("html", 256)})
        .withColumn("record_id", record_id)
    )

    first_record = F.min(F.struct(F.col("page_id").isNull(), "page_id", "record_id"))
    originals = (
        captures.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_record["record_id"].alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .checkpoint()
    )
    if originals.count() <= _MAX_BROADCAST_DIGESTS:
        originals = F.broadcast(originals)

    is_revisit = F.col("original") != F.col("record_id")
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    block = F.concat_ws(
        "",
        F.format_string(http_header, "size"),
        F.when(is_revisit, "").otherwise(F.col("html")),
    )
    # Header fields with null values are omitted.
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(
            (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        ),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original")),
        "Page-ID": F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    header_lines = [
        F.concat(F.lit(f"{field}: "), value) for field, value in fields.items()
    ]
    records = (
        captures.join(originals, "digest", "left")
        .withColumn("block", block)
        .select(
            F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines, F.lit(""), "block")
        )
    )
    records.write.text(path, compression="none", lineSep=_RECORD_END.decode())


def _open_archive(path: str) -> io.BufferedReader:
    """Open a file given its path from a Spark file listing."""
    filesystem, fs_path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    )
    return io.BufferedReader(filesystem.open_input_file(fs_path), 1 << 20)


class _GzipMemberReader(io.RawIOBase):
    """Decompress the gzip member at an offset. Once fully read, `end` is the offset just past the member."""

    def __init__(self, archive: io.BufferedReader, offset: int):
        self.archive = archive
        self.end = archive.seek(offset)
        self.inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self.inflater.eof:
            compressed = self.inflater.unconsumed_tail or self.archive.read(_READ_BYTES)
            if not compressed:
                raise zlib.error("the member is cut off")
            content = self.inflater.decompress(compressed, len(buffer))
            self.end = self.archive.tell() - len(self.inflater.unused_data)
        buffer[: len(content)] = content
        return len(content)


def _read_header(archive: io.BufferedReader) -> dict[str, str] | None:
    """Parse the next record's header fields, or return None if no valid header starts here."""
    if archive.read(len(_VERSIONS[0])) not in _VERSIONS:
        return None
    fields, name = {}, None
    while (line := archive.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
            continue
        name, colon, value = line.partition(":")
        if not colon or not value.endswith("\r\n"):
            return None
        name = name.lower()
        fields[name] = value.strip(" \t\r\n")
    return (
        fields
        if re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
        else None
    )


def _read_record(archive: io.BufferedReader) -> tuple[dict[str, str], bytes] | None:
    """Return the next record's header fields and payload, or None if it is malformed or truncated."""
    if (fields := _read_header(archive)) is None:
        return None
    # Content-Length is untrusted, so read in chunks instead of preallocating a buffer.
    chunks = []
    remaining = int(fields["content-length"])
    while chunk := archive.read(min(remaining, _BATCH_BYTES)):
        chunks.append(chunk)
        remaining -= len(chunk)
    if archive.read(len(_RECORD_END)) != _RECORD_END:
        return None
    block = b"".join(chunks)
    has_http_header = fields.get("content-type", "").startswith("application/http")
    return fields, block.partition(b"\r\n\r\n")[2] if has_http_header else block


def _scan_record_offsets(
    archive: io.BufferedReader, start: int, end: int, size: int
) -> Iterator[tuple[int, int]]:
    """Yield (offset, next offset) for each candidate record that starts in a byte range."""
    scan_start = archive.seek(max(start - len(_RECORD_END), 0))
    data = archive.read(end + len("WARC") - scan_start)
    offsets = [
        scan_start + match.start() + len(_RECORD_END)
        for match in _RECORD_BOUNDARY_PATTERN.finditer(data)
    ]
    for offset in [0] * (start == 0) + offsets:
        archive.seek(offset)
        if fields := _read_header(archive):
            next_offset = (
                archive.tell() + int(fields["content-length"]) + len(_RECORD_END)
            )
            if next_offset <= size:
                yield offset, next_offset


def _scan_member_offsets(
    archive: io.BufferedReader, start: int, end: int
) -> Iterator[tuple[int, int]]:
    """Yield (offset, next offset) for each valid gzip member that starts in a byte range."""
    archive.seek(start)
    for match in re.finditer(
        _GZIP_MAGIC, archive.read(end - start + len(_GZIP_MAGIC) - 1)
    ):
        member = _GzipMemberReader(archive, start + match.start())
        try:
            while member.read(_READ_BYTES):
                continue
        except zlib.error:
            continue
        yield start + match.start(), member.end


def _iter_records(
    archive: io.BufferedReader, offset: int, end: int
) -> Iterator[tuple[int, dict | None, bytes]]:
    """Yield (offset, fields, payload) per record up to `end`. On corruption, yield `fields=None` and stop."""
    is_compressed = archive.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    with suppress(zlib.error):
        while offset < end:
            archive.seek(offset)
            stream = (
                io.BufferedReader(_GzipMemberReader(archive, offset))
                if is_compressed
                else archive
            )
            while not is_compressed or stream.peek(1):
                if (record := _read_record(stream)) is None:
                    yield offset, None, b""
                    return
                # Peek ahead so that the member's checksum is verified before its last record is yielded.
                has_more = is_compressed and stream.peek(1)
                yield offset, *record
                if not has_more:
                    break
            offset = stream.raw.end if is_compressed else archive.tell()
    if offset < end:
        yield offset, None, b""


def _scan_archives(
    spark: SparkSession, path: str, range_bytes: int, strict: bool
) -> DataFrame:
    """Read all archives at `path`. Unless `strict`, a corrupt file ends with a row whose `fields` is null."""
    ensure_checkpoint_dir(spark)
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files = listing.select(
        F.col("path").alias("file"), F.col("length").alias("size")
    ).filter(F.col("size") > 0)
    range_count = F.ceil(F.col("size") / range_bytes)
    total_ranges, max_ranges = (
        count or 1
        for count in files.agg(F.sum(range_count), F.max(range_count)).first()
    )

    def link_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, size, start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with _open_archive(file) as archive:
                span, is_compressed = (start, start + range_bytes), archive.read(
                    len(_GZIP_MAGIC)
                ) == _GZIP_MAGIC
                targets = dict(
                    _scan_member_offsets(archive, *span)
                    if is_compressed
                    else _scan_record_offsets(archive, *span, size)
                )
            for offset in reversed(targets):
                targets[offset] = targets.get(targets[offset], targets[offset])
            if targets:
                yield pa.record_batch(
                    {
                        "file": [file] * len(targets),
                        "offset": [*targets],
                        "target": [*targets.values()],
                    }
                )

    links = (
        files.withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))),
        )
        .repartition(total_ranges)
        .mapInArrow(link_candidates, "file string, offset long, target long")
    )

    # Pointer jumping: after n iterations a link spans 2^n ranges, and each file's first 2^n offsets are known.
    reachable = files.withColumn("offset", F.lit(0).cast("long"))
    for _ in range(max_ranges.bit_length()):
        links = links.checkpoint()
        frontier = reachable.join(links, ["file", "offset"]).select(
            "file", "size", F.col("target").alias("offset")
        )
        reachable = reachable.unionByName(frontier).checkpoint()
        next_hops = links.select("file", F.col("offset").alias("via"), "target")
        links = (
            links.withColumnRenamed("target", "via")
            .join(next_hops, ["file", "via"])
            .drop("via")
        )

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {
            "file": pa.string(),
            "offset": pa.int64(),
            "fields": pa.map_(pa.string(), pa.string()),
        }
        record_type = pa.struct(types | {"payload": pa.binary(), "size": pa.int64()})
        for file, size, start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            records = []
            buffered_bytes = 0
            end = min(start - start % range_bytes + range_bytes, size)
            with _open_archive(file) as archive:
                for offset, fields, payload in _iter_records(archive, start, end):
                    if fields is None and strict:
                        raise ValueError(
                            f"{file} has no whole record at offset {offset}"
                        )
                    records.append((file, offset, fields, payload, size))
                    # Add a fixed per-record overhead for the header fields.
                    buffered_bytes += len(payload) + 512
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_struct_array(
                            pa.array(records, record_type)
                        )
                        records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_struct_array(pa.array(records, record_type))

    return (
        reachable.filter(F.col("offset") < F.col("size"))
        .repartition(total_ranges)
        .mapInArrow(
            read_ranges,
            "file string, offset long, fields map<string, string>, payload binary, size long",
        )
    )


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = 16 << 20, strict: bool = True
) -> DataFrame:
    """Read the archives at `path` into one row per record: `file`, `offset`, `fields` (lowercase keys) and `payload`.

    The payload is the record's content block with any HTTP header removed. Compression is detected from the magic
    bytes, and a compressed record has the offset of its gzip member. Records may be larger than `range_bytes`, which
    does not affect the result. A corrupt or truncated file fails the job with the file and offset. With `strict=False`,
    the records before that offset are returned, and `find_damage` reports what was skipped. Empty files yield no rows.
    """
    return (
        _scan_archives(spark, path, range_bytes, strict)
        .filter(F.col("fields").isNotNull())
        .drop("size")
    )


def find_damage(
    spark: SparkSession, path: str, range_bytes: int = 16 << 20
) -> DataFrame:
    """List each corrupt or truncated `file` at `path`, with the `offset` of the failure and its `unread_bytes`."""
    corrupt_files = _scan_archives(spark, path, range_bytes, strict=False).filter(
        F.col("fields").isNull()
    )
    return corrupt_files.select(
        "file", "offset", (F.col("size") - F.col("offset")).alias("unread_bytes")
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages under `out_dir` with payload deduplication, and return an index of the records read back.

    Sizes and digests are computed from the archived payloads; a revisit inherits them from the response it references.
    """
    archive_dir = f"{new_version_path(spark, out_dir)}/archives"
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), archive_dir)

    fields = F.col("fields")
    records = (
        read_archives(spark, archive_dir)
        .select(
            fields["page-id"].cast("long").alias("page_id"),
            fields["warc-type"].alias("record_type"),
            F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response"
            ),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        )
        .checkpoint()
    )
    responses = records.filter(F.col("record_type") == "response")
    originals = responses.select(
        "response",
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    revisits = (
        records.filter(F.col("record_type") == "revisit")
        .select("page_id", "record_type", "response")
        .join(originals.distinct(), "response", "left")
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
