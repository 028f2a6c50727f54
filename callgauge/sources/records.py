"""Parallel readers for large JSON arrays and CSV files with multiline fields.

Spark reads such files in a single task, because an input split may start inside a string or nested value, where
record boundaries are ambiguous. These readers find the boundaries with prefix sums:

1. Spark's text source splits the file as usual, and the fragments of each split are combined into *chunks*.
2. Each chunk is scanned to count its quotes. Its brackets and outermost delimiters are counted twice: once assuming
   it starts outside a string and once assuming it starts inside one.
3. The parity of the preceding quotes selects the correct scan. The preceding brackets then give the chunk's depth, and
   the preceding delimiters the position of its first record. These prefix sums run over one narrow row per chunk.
4. Each chunk is split into records. Only the partial records at its two ends are shuffled for reassembly.

The rows and their positions are therefore independent of the input splits. Files must be UTF-8 encoded.
"""

import codecs
import secrets
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from callgauge.functions.expressions import extract_full_match
from callgauge.functions.json_values import ALLOW_DUPLICATE_KEYS, parse_json_strict
from callgauge.operators.ranking import groups_fit_in_task, with_running_total
from callgauge.sources.folders import ensure_checkpoint_dir

CHUNK_BYTES = 1 << 20

# Randomized per process so that it does not collide with a real field value.
_NULL_SENTINEL = f"null{secrets.token_hex(8)}"


class _RecordSyntax(NamedTuple):
    """Records are separated by `delimiter` at bracket nesting `depth`. An input split may end at any `split_mark`."""

    split_mark: bytes
    delimiter: bytes
    depth: int
    openers: bytes = b""
    closers: bytes = b""
    escapes: tuple[bytes, ...] = ()


# A doubled quote in CSV closes and reopens the string, so it needs no escape rule.
_JSON_ARRAY_SYNTAX = _RecordSyntax(b"}", b",", 1, b"[{", b"]}", (b"\\\\", b'\\"'))
_CSV_SYNTAX = _RecordSyntax(b"\n", b"\n", 0)


def _scan_chunk(
    text: bytes, syntax: _RecordSyntax, in_string: bool
) -> tuple[int, int, int, np.ndarray]:
    """Return a chunk's quote count, net depth change, and the relative depth and offsets of its outermost delimiters."""
    for escape in syntax.escapes:
        text = text.replace(escape, b"  ")
    special_chars = b'"' + syntax.delimiter + syntax.openers + syntax.closers
    offsets = np.flatnonzero(
        np.frombuffer(
            text.translate(bytes(code in special_chars for code in range(256))), bool
        )
    )
    codes = np.frombuffer(text, np.uint8)[offsets]

    is_quote = codes == ord('"')
    is_unquoted = np.cumsum(is_quote) % 2 == in_string
    depth_deltas = is_unquoted * (
        np.isin(codes, list(syntax.openers)).astype(int)
        - np.isin(codes, list(syntax.closers))
    )
    is_delimiter = is_unquoted & (codes == ord(syntax.delimiter))
    depths = np.cumsum(depth_deltas)[is_delimiter]
    min_depth = int(depths.min()) if len(depths) else 0
    return (
        int(is_quote.sum()),
        int(depth_deltas.sum()),
        min_depth,
        offsets[is_delimiter][depths == min_depth],
    )


def _chunks(
    spark: SparkSession, path: str, syntax: _RecordSyntax, chunk_bytes: int
) -> DataFrame:
    """Read the files at `path` as binary `text` chunks with a `place` sort key of (path, split, number)."""

    def merge_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
            path_ids = batch["path"].dictionary_encode().indices.to_numpy()
            is_start = np.diff(
                [end_offsets // chunk_bytes, path_ids, batch["split"].to_numpy()],
                prepend=-1,
            ).any(axis=0)
            start_indices = np.flatnonzero(is_start)
            groups = pa.ListArray.from_arrays(
                np.append(start_indices, len(batch)), batch["text"]
            )
            texts = pc.binary_join_element_wise(
                pc.binary_join(groups, syntax.split_mark), b"", syntax.split_mark
            )
            yield batch.drop_columns("text").take(start_indices).append_column(
                "text", texts
            )

    fragments = spark.read.text(
        path, lineSep=syntax.split_mark.decode(), recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("value").cast("binary").alias("text"),
    )
    sort_key = F.struct(
        "path", "split", F.monotonically_increasing_id().alias("number")
    )
    chunks = (
        fragments.mapInArrow(merge_fragments, fragments.schema)
        .withColumn("place", sort_key)
        .checkpoint()
    )

    # The text source strips separators and a leading BOM, so only the file size shows if a file ended with a separator.
    size_diff = F.sum(F.octet_length("text")) - F.max("file_size")
    last_chunks = (
        chunks.groupBy("path")
        .agg(
            F.max("place").alias("place"),
            (~size_diff.isin(0, -len(codecs.BOM_UTF8))).cast("int").alias("excess"),
        )
        .select("place", "excess")
        .checkpoint()
    )
    trimmed_text = F.substring(
        "text", 1, F.octet_length("text") - F.coalesce("excess", F.lit(0))
    )
    joined = chunks.join(
        F.broadcast(last_chunks) if groups_fit_in_task(last_chunks) else last_chunks,
        "place",
        "left",
    )
    return joined.select("place", "modified", trimmed_text.alias("text"))


def _with_prefix_sum(chunks: DataFrame, name: str, count: Column) -> DataFrame:
    """Add the exclusive prefix sum of `count` over each file's chunks as `name`, and the per-file sum as `total`."""
    summed = with_running_total(chunks.drop("total"), count, ["place"], ["file"])
    return summed.withColumn(name, F.col("so_far") - count).drop("so_far")


def _split_records(chunks: DataFrame, syntax: _RecordSyntax) -> DataFrame:
    """Split each `file` at its top-level delimiters into records with `text`, `position` and an `is_last` flag."""
    scan_type = (
        "struct<quotes: bigint, gain: bigint, outermost: bigint, delimiters: bigint>"
    )
    scan_arrow_type = pa.struct(
        dict.fromkeys(["quotes", "gain", "outermost", "delimiters"], pa.int64())
    )

    @F.arrow_udf(f"array<{scan_type}>")
    def scan_both_quote_states(texts: pa.Array) -> pa.Array:
        scans = (
            [
                _scan_chunk(text.as_py(), syntax, in_string)
                for in_string in (False, True)
            ]
            for text in texts
        )
        return pa.array(
            [[(*stats, len(offsets)) for *stats, offsets in pair] for pair in scans],
            pa.list_(scan_arrow_type),
        )

    # A chunk entirely inside one record has only nested delimiters, which are not record boundaries.
    boundary_count = F.when(
        F.col("depth") + F.col("reading.outermost") == syntax.depth,
        F.col("reading.delimiters"),
    ).otherwise(0)
    chunk_states = (
        chunks.select("file", "place", scan_both_quote_states("text").alias("readings"))
        .transform(_with_prefix_sum, "quotes", F.col("readings")[0]["quotes"])
        .withColumn("in_string", F.col("quotes") % 2 == 1)
        .withColumn("reading", F.get("readings", F.col("in_string").cast("int")))
        .transform(_with_prefix_sum, "depth", F.col("reading.gain"))
        .transform(_with_prefix_sum, "first", boundary_count)
        .select("place", "in_string", "first", boundary_count.alias("cuts"), "total")
        .checkpoint()
    )

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in batch.to_struct_array()):
            text, in_string, first_pos, count = (
                chunk[name].as_py() for name in ("text", "in_string", "first", "cuts")
            )
            bounds = [
                -1,
                *_scan_chunk(text, syntax, in_string)[-1][:count].tolist(),
                len(text),
            ]
            indices = np.arange(count + 1)
            columns = {
                name: pa.repeat(chunk[name], count + 1)
                for name in ("file", "modified", "place", "total")
            }
            columns |= {
                "position": first_pos + indices,
                "is_whole": (indices > 0) & (indices < count),
            }
            yield pa.record_batch(
                columns
                | {"text": [text[start + 1 : end] for start, end in pairwise(bounds)]}
            )

    schema = f"{chunks.select('file', 'modified', 'place').schema.toDDL()}, total long, position long, is_whole boolean"
    joined = chunks.join(
        F.broadcast(chunk_states) if groups_fit_in_task(chunk_states) else chunk_states,
        "place",
    )
    segments = joined.mapInArrow(split_chunks, f"{schema}, text binary").select(
        "file",
        "position",
        (F.col("position") == F.col("total")).alias("is_last"),
        "modified",
        "text",
        F.when(~F.col("is_whole"), F.col("place")).alias("place"),
    )
    segments = segments.checkpoint()
    sorted_texts = F.sort_array(
        F.collect_list(F.struct("place", F.col("text").cast("string").alias("text")))
    )["text"]
    reassembled = (
        segments.filter(F.col("place").isNotNull())
        .groupBy("file", "position", "is_last")
        .agg(
            F.max("modified").alias("modified"),
            F.array_join(sorted_texts, "").alias("text"),
        )
    )
    complete = (
        segments.filter(F.col("place").isNull())
        .withColumn("text", F.col("text").cast("string"))
        .drop("place")
    )
    return complete.unionByName(reassembled)


def _detect_array_syntax(spark: SparkSession, path: str) -> _RecordSyntax:
    """Choose `}` as the split mark to minimize fragments, or `,` if the leading items contain no objects."""
    sample = spark.read.text(path, lineSep=",", recursiveFileLookup=True).limit(1000)
    has_objects = not sample.filter(F.col("value").contains("}")).isEmpty()
    return (
        _JSON_ARRAY_SYNTAX
        if has_objects
        else _JSON_ARRAY_SYNTAX._replace(split_mark=b",")
    )


def read_json_array(
    spark: SparkSession, path: str, ending: str = "", chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the items of the JSON array in a file, or in each file under a directory whose name ends with `ending`.

    Each row has the item's JSON string as `value`, its zero-based `position`, its `file` and the file's `modified`
    time. The array may be single-line or pretty-printed. A directory of Spark part files is treated as one file,
    concatenated in order; no part may end inside an escape sequence. A malformed array raises a ValueError with the
    position of the first invalid item, since the positions of all later items would be unreliable.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    ensure_checkpoint_dir(spark)
    file = F.regexp_replace("place.path", r"/part-\d+[^/]*\z", "")
    syntax = _detect_array_syntax(spark, path)
    chunks = (
        _chunks(spark, path, syntax, chunk_bytes)
        .withColumn("file", file)
        .filter(file.endswith(ending))
    )

    # A file is well-formed if and only if it has both enclosing brackets and each item is a single JSON value.
    is_first = F.col("position") == 0
    is_last = F.col("is_last")
    text = F.try_validate_utf8("text")
    without_open_bracket = F.when(
        is_first, extract_full_match(text, r"\s*+\[(.*)")
    ).otherwise(text)
    items = _split_records(chunks, syntax).withColumn("value", without_open_bracket)
    items = items.withColumn(
        "value",
        F.when(is_last, extract_full_match(F.col("value"), r"(.*)\]\s*+")).otherwise(
            F.col("value")
        ),
    )
    is_empty_array = (
        is_first & is_last & F.col("value").rlike(r"\A\s*+\z").eqNullSafe(True)
    )

    is_malformed = parse_json_strict("value").isNull() & ~is_empty_array
    count, first_error = items.agg(
        F.count("*"), F.min(F.when(is_malformed, F.struct("file", "position")))
    ).first()
    if first_error:
        raise ValueError(
            f"{first_error.file} is no well-formed JSON array: it breaks at item {first_error.position}"
        )
    if not count:
        raise ValueError(f"{path} is no well-formed JSON array: it is empty")
    return items.filter(~is_empty_array).select("file", "position", "modified", "value")


def read_csv(
    spark: SparkSession, path: str, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read RFC 4180 CSV files with an explicit schema, adding each row's `file` and zero-based `position`.

    Quoted fields may contain commas, line breaks and doubled quotes. An empty field is null, while `""` is an empty
    string. Blank lines produce no row but still count toward positions. Every file must have a header that lists the
    schema's columns in order, and any row that does not match the schema fails the job.
    """
    ensure_checkpoint_dir(spark)
    lines = _split_records(
        _chunks(spark, path, _CSV_SYNTAX, chunk_bytes).withColumn(
            "file", F.col("place.path")
        ),
        _CSV_SYNTAX,
    )
    lines = lines.withColumn("text", F.regexp_replace("text", r"\r\z", ""))

    fields = StructType.fromDDL(schema)
    names = fields.names
    header = F.split(F.replace("text", F.lit('"')), ",")
    if (
        bad_header := lines.filter((F.col("position") == 0) & (header != F.lit(names)))
        .select("file")
        .head()
    ):
        raise ValueError(
            f"the header of {bad_header.file} does not name the columns {', '.join(names)}"
        )
    # Parse twice: Spark only keeps empty strings with a custom nullValue, but then rejects `""` as a missing number.
    typed_row = F.from_csv("text", schema, {"escape": '"', "mode": "FAILFAST"})
    string_schema = ", ".join(f"`{name}` string" for name in names)
    string_row = F.from_csv(
        "text", string_schema, {"escape": '"', "nullValue": _NULL_SENTINEL}
    )
    source_cols = (
        "as_texts" if field.dataType == StringType() else "typed" for field in fields
    )
    return (
        lines.filter((F.col("position") > 0) & (F.col("text") != ""))
        .withColumns(
            {
                "position": F.col("position") - 1,
                "typed": typed_row,
                "as_texts": string_row,
            }
        )
        .filter(F.col("typed").isNotNull())
        .select(
            "file",
            "position",
            *(
                F.col(source)[name].alias(name)
                for source, name in zip(source_cols, names)
            ),
        )
    )
