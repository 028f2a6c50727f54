"""Test content-defined chunking against a byte-by-byte reference and check that it is shift-resistant."""

import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from callgauge.llm.fingerprints import (
    _GEAR_TABLE,
    containment,
    fingerprint,
    fingerprint_documents,
)


def reference_chunks(text, target_size):
    """Return the distinct chunks, rolling the gear hash one byte at a time. `target_size` must be a power of two."""
    gear_table = _GEAR_TABLE.tolist()
    bits = target_size.bit_length() - 1
    rolling_hash = sum(gear_table[0] << shift for shift in range(16))
    chunk = bytearray()
    chunks = set()
    for byte in (text or "").encode():
        rolling_hash = (2 * rolling_hash + gear_table[byte]) % 65536
        chunk.append(byte)
        mask_bits = bits + 2 if len(chunk) <= target_size else bits - 2
        if (
            len(chunk) >= target_size // 4
            and rolling_hash >> (16 - mask_bits) == 0
            or len(chunk) == 4 * target_size
        ):
            chunks.add(bytes(chunk))
            chunk.clear()
    return (chunks | {bytes(chunk)}) - {b""}


def compute_containment(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "part string, whole string")
    return [
        row[0]
        for row in pairs_df.select(
            containment(fingerprint(F.col("part")), fingerprint(F.col("whole")))
        ).collect()
    ]


@pytest.mark.parametrize("usual", [32, 256])
def test_fingerprints_match_reference_chunking(spark, corpus, odd_docs, usual):
    docs_df = spark.createDataFrame(corpus[:100] + odd_docs, "doc_id long, text string")
    for text, chunks in docs_df.select(
        "text", fingerprint(F.col("text"), usual)
    ).collect():
        expected = {
            (xxh3_64_intdigest(chunk) >> 12, len(chunk))
            for chunk in reference_chunks(text, usual)
        }
        assert chunks == sorted(set(chunks))
        assert {divmod(chunk % 2**64, 4096) for chunk in chunks} == expected


def test_containment_is_length_weighted_and_shift_resistant(spark):
    text, other = (" ".join(f"{letter}{i * i}" for i in range(600)) for letter in "ab")
    pairs = [
        (text, text),
        (text, "X" + text),
        (text[1000:3000], other + text),
        (text, text[: len(text) // 2]),
        (text, other),
    ]
    scores = compute_containment(spark, pairs)
    assert scores == pytest.approx([1, 1, 0.95, 0.5, 0], abs=0.05)
    for (part, whole), score in zip(pairs, scores):
        part_chunks = reference_chunks(part, 32)
        assert score == sum(map(len, part_chunks & reference_chunks(whole, 32))) / sum(
            map(len, part_chunks)
        )


def test_empty_texts_and_empty_input(spark):
    assert compute_containment(
        spark, [(None, ""), ("", "a"), ("a", None), ("a", "a")]
    ) == [1, 0, 0, 1]
    assert compute_containment(spark, []) == []


def test_compares_crawls_by_doc_id(spark, tmp_path):
    text = " ".join(map(str, range(1000, 3000)))
    crawls = {
        "earlier": [(1, text), (1, text), (2, None)],
        "later": [(1, text[:5000]), (2, ""), (None, text)],
    }
    for name, docs in crawls.items():
        docs_df = spark.createDataFrame(docs, "doc_id long, text string").withColumn(
            "fingerprint", F.lit("old")
        )
        docs_df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
    rows = fingerprint_documents(
        spark, f"{tmp_path}/later", f"{tmp_path}/earlier"
    ).collect()
    scores = {row.doc_id: (row.retained, row.inherited) for row in rows}
    assert scores == {
        1: pytest.approx((0.5, 1), abs=0.02),
        2: (1, 1),
        None: (None, None),
    }
