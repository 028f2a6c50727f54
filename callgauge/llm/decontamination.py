"""Detect documents that quote benchmark items, to keep test data out of the training set.

Items are split into sliding windows of a fixed number of words, and each window is treated as a set of word shingles.
A prefix-filtered set join finds the positions where a document contains a window.

1. The items' shingles are counted across all documents, and each window's shingles are ordered by ascending frequency.
2. A set of n shingles that must share k with another shares one of its first n - k + 1. Containment requires all n,
   so the prefix is the window's rarest shingle, and document shingles are joined only with these prefixes.
3. A candidate is pruned if the document is shorter than the window, or if the shingle's position would put the
   window outside the document's bounds.
4. The remaining candidates are verified word by word against a window-length span of the document.
5. Windows shared by the same items form one item group (the `circle` column), and item ids are collected once per
   distinct set of groups. This avoids a join explosion on a preamble common to many items and documents.

Documents are never shuffled. A fixed-size Bloom filter drops shingles that cannot match before the shuffle. A very
large benchmark saturates the filter and lets more false positives reach the join, which is slower but still correct.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.llm.words import NOT_ALPHANUMERIC, Words, iter_text_slices
from callgauge.sources.folders import ensure_checkpoint_dir

_FILTER_BYTES = 1 << 23


def _item_windows(items: DataFrame, window_words: int, shingle_words: int) -> DataFrame:
    """Return one row per item and window: `item_id`, the `window`'s words, and its ordered `width`-word `shingles`."""
    fields = {
        "item_id": pa.string(),
        "window": pa.list_(pa.string()),
        "width": pa.int32(),
        "shingles": pa.list_(pa.int64()),
    }

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_ids = iter(batch["item_id"].to_pylist())
            for texts in iter_text_slices(batch["text"]):
                words, rows = (
                    Words([text.lower() for text in texts], NOT_ALPHANUMERIC),
                    [],
                )
                tokens = [word.decode(errors="replace") for word in words.data.split()]
                for first, count, item_id in zip(words.firsts, words.counts, item_ids):
                    length = min(window_words, count)
                    width = min(shingle_words, length)
                    if count == 0:
                        continue
                    hashes = (
                        words.hash_windows(first + np.arange(count - width + 1), width)
                        .view(np.int64)
                        .tolist()
                    )
                    for start in range(count - length + 1):
                        window = tokens[first + start : first + start + length]
                        rows.append(
                            (
                                item_id,
                                window,
                                width,
                                hashes[start : start + length - width + 1],
                            )
                        )
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(fields))
                )

    return items.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).mapInArrow(
        extract_windows,
        "item_id string, window array<string>, width int, shingles array<long>",
    )


def _broadcast_bloom_filter(shingles: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter that sets one bit per `shingle`, indexed by the hash's low bits."""
    bit = F.col("shingle").bitwiseAND(8 * _FILTER_BYTES - 1) + 1
    bitmaps = shingles.groupBy(F.bitmap_bucket_number(bit)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit))
    )
    bits = np.zeros(_FILTER_BYTES, np.uint8)
    for bucket, bitmap in bitmaps.collect():
        bits[(bucket - 1) * len(bitmap) : bucket * len(bitmap)] = np.frombuffer(
            bitmap, np.uint8
        )
    return shingles.sparkSession.sparkContext.broadcast(bits)


def _probe_bloom_filter(
    words: Words, width: int, bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first word index and hash of every shingle that passes the filter."""
    text_indices, first_words = words.windows(width)
    hashes = words.hash_windows(first_words, width).view(np.int64)
    hits = np.flatnonzero(
        bits[(hashes >> 3) & (len(bits) - 1)] >> (hashes & 7).astype(np.uint8) & 1
    )
    return text_indices[hits], first_words[hits], hashes[hits]


def _quoted_items(found: DataFrame, circles: DataFrame) -> DataFrame:
    """Explode each distinct set of matched item groups (`circles`) into one row per group with its `item_ids`."""
    matched_groups = (
        found.select("circles").distinct().withColumn("circle", F.explode("circles"))
    )
    return matched_groups.join(
        circles.drop("window").dropDuplicates(["circle"]).checkpoint(), "circle"
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 13,
    min_percent: float = 5,
    shingle_words: int = 4,
) -> DataFrame:
    """Find the spans of each document that match `window_words` consecutive words of a benchmark item.

    A shorter item forms a single window. Words are split on non-alphanumeric ASCII characters, and A-Z are
    lowercased. `shingle_words` is the length of the shingles used as join keys; it does not affect the result.

    Returns, for every row of `docs`, `doc_id`, `text_hash` (Spark's `xxhash64`), `n_words`, `n_hit` (matched words),
    `matches` (word offsets, with 0-based `start` and exclusive `end`), `item_ids` (sorted strings) and `contaminated`
    (true if any words match and they make up at least `min_percent` of the document). Other columns are ignored.

    Null and empty texts have no words, in either table. Each row is evaluated on its own text, so duplicate and null
    ids are safe. Item ids are deduplicated, and an item with a null id produces matches but is not listed. Texts are
    never truncated. If `items` is empty nothing matches, and if `docs` is empty so is the result.
    """
    if not 1 <= shingle_words <= window_words:
        raise ValueError("shingle_words must lie between 1 and window_words")
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", F.col("text").cast("string"))

    windows = _item_windows(items, window_words, shingle_words).checkpoint()
    widths = [row["width"] for row in windows.select("width").distinct().collect()]
    window_shingles = windows.select(
        "window", F.posexplode("shingles").alias("offset", "shingle")
    )
    item_bloom = _broadcast_bloom_filter(window_shingles)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            texts for batch in batches for texts in iter_text_slices(batch["text"])
        ):
            words = Words([text.lower() for text in texts], NOT_ALPHANUMERIC)
            for width in widths:
                shingles, counts = np.unique(
                    _probe_bloom_filter(words, width, item_bloom.value)[2],
                    return_counts=True,
                )
                yield pa.record_batch({"shingle": shingles, "occurrences": counts})

    frequencies = (
        docs.select("text")
        .mapInArrow(count_shingles, "shingle long, occurrences long")
        .groupBy("shingle")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    # A window cannot match if one of its shingles appears in no document.
    prefixes = (
        window_shingles.join(frequencies, "shingle", "left")
        .fillna({"occurrences": 0})
        .groupBy("window")
        .agg(F.min(F.struct("occurrences", "shingle", "offset")).alias("rarest"))
        .filter(F.col("rarest.occurrences") > 0)
        .select("window", "rarest.shingle", "rarest.offset")
        .checkpoint()
    )
    prefix_bloom = _broadcast_bloom_filter(prefixes)

    # A probe's `context` holds every word that a window containing its shingle could cover; `lead` of them precede it.
    @F.arrow_udf(
        "n_words long, probes array<struct<shingle: long, position: int, lead: int, context: string>>"
    )
    def build_probes(column: pa.Array) -> pa.Array:
        rows = []
        for texts in iter_text_slices(column):
            words = Words([text.lower() for text in texts], NOT_ALPHANUMERIC)
            probes = [[] for _ in texts]
            for width in widths:
                text_indices, first_words, hashes = _probe_bloom_filter(
                    words, width, prefix_bloom.value
                )
                margin = window_words - width if width == shingle_words else 0
                positions = first_words - words.firsts[text_indices]
                leads = np.minimum(positions, margin)
                last_words = (
                    first_words
                    + np.minimum(words.counts[text_indices] - positions, width + margin)
                    - 1
                )
                spans = np.column_stack(
                    [
                        text_indices,
                        words.starts[first_words - leads],
                        words.ends[last_words],
                    ]
                ).tolist()
                for (text_idx, start, end), *fields in zip(
                    spans, hashes.tolist(), positions.tolist(), leads.tolist()
                ):
                    probes[text_idx].append(
                        (*fields, words.data[start:end].decode(errors="replace"))
                    )
            rows += zip(words.counts.tolist(), probes)
        fields = {
            "shingle": pa.int64(),
            "position": pa.int32(),
            "lead": pa.int32(),
            "context": pa.string(),
        }
        return pa.array(
            rows,
            pa.struct({"n_words": pa.int64(), "probes": pa.list_(pa.struct(fields))}),
        )

    doc_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    scanned = docs.select(
        doc_key.alias("document"), build_probes("text").alias("scan")
    ).select("document", "scan.*")
    scanned = scanned.checkpoint()

    item_groups = (
        windows.join(prefixes, "window", "left_semi")
        .groupBy("window")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("circle", F.sha2(F.to_json("item_ids"), 256))
        .checkpoint()
    )
    length = F.size("window")
    start = F.col("position") - F.col("offset")
    within_bounds = (
        (length <= F.col("n_words"))
        & (start >= 0)
        & (start + length <= F.col("n_words"))
    )
    candidate_span = F.slice(
        "context", F.greatest(F.col("lead") - F.col("offset"), F.lit(0)) + 1, length
    )
    doc_matches = (
        scanned.select("document", "n_words", F.inline("probes"))
        .join(prefixes, "shingle")
        .filter(within_bounds)
        .withColumn("context", F.split("context", " +"))
        .filter(candidate_span == F.col("window"))
        .select(
            "document",
            "window",
            F.struct(start.alias("start"), (start + length).alias("end")).alias(
                "match"
            ),
        )
        .join(item_groups.select("window", "circle"), "window")
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_set("match")).alias("matches"),
            F.sort_array(F.collect_set("circle")).alias("circles"),
        )
        .checkpoint()
    )
    item_id_lookup = (
        _quoted_items(doc_matches, item_groups)
        .groupBy("circles")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
                "item_ids"
            )
        )
    )

    # Matches are sorted by start, so each adds only the words past the end of all earlier matches.
    def add_match(acc: Column, match: Column) -> Column:
        end = F.greatest(match["end"], acc["end"])
        covered_words = acc["words"] + end - F.greatest(match["start"], acc["end"])
        return F.struct(covered_words.alias("words"), end.alias("end"))

    n_hit = F.aggregate(
        "matches", F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), add_match
    )["words"]
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    return (
        scanned.join(
            doc_matches.join(item_id_lookup.checkpoint(), "circles"), "document", "left"
        )
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("matches", "item_ids")}
        )
        .select(
            "document.*",
            "n_words",
            n_hit.cast("long").alias("n_hit"),
            "matches",
            "item_ids",
        )
        .withColumn("contaminated", is_contaminated)
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window_words: int = 13
) -> DataFrame:
    """Report each document's matched word count, a count and hash of its matched items, and a contamination flag."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")

    return find_contamination(docs, items, window_words).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
