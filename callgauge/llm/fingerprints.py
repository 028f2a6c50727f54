"""Fingerprint documents with content-defined chunking, and measure how much of one document another contains.

A rolling gear hash is computed over a text's bytes, and a chunk ends where its top bits are zero. The hash depends only
on the last 16 bytes, so an insertion shifts only nearby boundaries. Chunking is *normalized* (Xia et al., 2016): more
bits must be zero before a chunk reaches its target size and fewer afterwards, which narrows the size distribution.

A fingerprint is the sorted set of a text's chunks, each packed into a long: a 52-bit digest above a 12-bit length.
Fingerprints can therefore be compared, exploded and joined with built-in Spark functions.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from callgauge.llm.words import mix64, iter_text_slices

_LENGTH_MASK = (1 << 12) - 1
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


def _compute_chunk_sets(texts: list[bytes], target_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct chunks of each text."""
    # Prefix each text with 16 zero bytes so that its initial hash does not depend on the preceding text.
    data = bytes(16).join([b"", *texts])
    # Vectorized form of the recurrence hash = 2 * hash + gear: each step doubles the number of bytes covered.
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    strict_mask, loose_mask = (
        (hashes < int(65536 / target_size * factor)).tobytes() for factor in (1 / 4, 4)
    )

    chunk_sets, text_end = [], 0
    for text in texts:
        start = text_end + 16
        text_end = text_end + 16 + len(text)
        chunks = set()
        while start < text_end:
            end = (
                strict_mask.find(1, start + target_size // 4 - 1, start + target_size)
                + 1
                or loose_mask.find(1, start + target_size, start + 4 * target_size) + 1
                or start + 4 * target_size
            )
            end = end if end < text_end else text_end
            chunks.add(xxh3_64_intdigest(data[start:end]) & ~_LENGTH_MASK | end - start)
            start = end
        chunk_sets.append(
            np.sort(np.fromiter(chunks, np.uint64, len(chunks)).view(np.int64))
        )
    return chunk_sets


def fingerprint(text: Column, chunk_bytes: int = 32) -> Column:
    """Return a text's fingerprint as an array of longs. Identical texts have identical fingerprints.

    Chunks hold about `chunk_bytes` bytes of UTF-8: at most four times that and, except for the last, at least a
    quarter. Smaller chunks detect smaller overlaps but produce longer fingerprints. A null or empty text has no
    chunks, and texts are never truncated. The result depends only on the text, not on any other row or column.
    """
    if not 8 <= chunk_bytes <= _LENGTH_MASK // 4:
        raise ValueError(f"chunk_bytes must lie between 8 and {_LENGTH_MASK // 4}")

    @F.arrow_udf("array<long>")
    def chunk_texts(column: pa.Array) -> pa.Array:
        chunk_sets = [
            chunks
            for texts in iter_text_slices(column)
            for chunks in _compute_chunk_sets(texts, chunk_bytes)
        ]
        return pa.array(chunk_sets, pa.list_(pa.int64()))

    return chunk_texts(text.cast("string"))


def containment(part: Column, whole: Column) -> Column:
    """Return the fraction of bytes in fingerprint `part` whose chunks also occur in `whole`, from 0 to 1.

    Duplicate chunks count once. An empty fingerprint scores 1 against another empty one and 0 against any other.
    The result is null if either input is null.
    """

    def sum_bytes(chunks: Column) -> Column:
        return F.aggregate(
            chunks,
            F.lit(0).cast("long"),
            lambda total, chunk: total + chunk.bitwiseAND(_LENGTH_MASK),
        )

    return F.coalesce(
        F.try_divide(sum_bytes(F.array_intersect(part, whole)), sum_bytes(part)),
        (part == whole).cast("double"),
    )


def fingerprint_documents(
    spark: SparkSession, data_dir: str, earlier_dir: str | None = None
) -> DataFrame:
    """Fingerprint every document and, if `earlier_dir` is given, measure how much it has changed since that crawl.

    `retained` is the fraction of the earlier text with the same id that is still present, and `inherited` is the
    fraction of the current text that was present before. Both are null for a new document. If the earlier crawl has
    duplicate ids, the greatest fingerprint is used. Only fingerprints are shuffled.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")

    current_df = docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))
    if earlier_dir is None:
        return current_df
    earlier_df = (
        spark.read.parquet(f"{earlier_dir}/documents.parquet")
        .select("doc_id", fingerprint(F.col("text")).alias("earlier"))
        .groupBy("doc_id")
        .agg(F.max("earlier").alias("earlier"))
    )
    current = F.col("fingerprint")
    earlier = F.col("earlier")
    return current_df.join(earlier_df, "doc_id", "left").select(
        "doc_id",
        current,
        containment(earlier, current).alias("retained"),
        containment(current, earlier).alias("inherited"),
    )
