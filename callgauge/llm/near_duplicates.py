"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

The join uses prefix filtering: if two sets reach the threshold t, then under *any* global shingle ordering their
prefixes, the first n - ceil(t n) + 1 of their n shingles, overlap. The filter is applied under several orderings, and
only the pairs that pass all of them are verified.

1. Identical texts are deduplicated, and shingle frequencies are counted over the distinct texts (see `packs`).
2. The first ordering puts rare shingles first. Most prefixes then contain only shingles unique to their text, and
   those texts are pruned. Every other prefix shingle picks one of its texts as a *pivot*, and each text is assigned to
   the groups of its shingles' pivots. This co-locates any two texts that share a prefix shingle with little replication.
3. Within a pivot group, the filters of all orderings are intersected and the remaining pairs are verified. Pairs
   that are already connected are skipped, and a task emits only the edges that merge two components.
4. Large groups are hash-partitioned into blocks that all contain the pivot, which connects a large cluster of near
   duplicates in linear time. Texts outside the largest component must still be compared with every block, so that no
   edge is missed.
5. Those comparisons are prefiltered with compact bitmap *sketches*, many blocks at a time. A full set is then shuffled
   only to where it still has a candidate, which is almost nowhere for pages generated from a single template.

`group_similar` finds the connected components this way. `similar_pairs` skips no pairs and lists every edge between
distinct texts. Shingles are compared by 64-bit hashes, with a new salt per run to guard against crafted collisions.
"""

import secrets
from collections.abc import Iterator
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.llm.packs import (
    MESSAGE_SCHEMA,
    PACK_BYTES,
    pack_texts,
    process_bucket_messages,
    build_bucket_messages,
)
from callgauge.llm.words import WHITESPACE, Words, mix64
from callgauge.operators.components import connected_components
from callgauge.sources.folders import ensure_checkpoint_dir

# Shingles per extra slot that a text occupies in a block. Weighting texts by size bounds the memory per block.
_SHINGLES_PER_PLACE = 4000
# Blocks per `sheet`, a batch of sketches compared together. A sketch uses 2 to 4 bits per shingle; a full set uses 64.
_SHEET_BLOCKS = 64


def _compute_shingle_sets(
    texts: list[bytes], width: int, salt: int
) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A non-blank text under `width` words is a single shingle."""
    words = Words([text.lower() for text in texts], WHITESPACE, salt)
    text_indices, window_starts = words.windows(width)
    hashes_by_text = np.split(
        words.hash_windows(window_starts, width),
        np.searchsorted(text_indices, np.arange(1, len(texts))),
    )
    sets = []
    for hashes, first_word, word_count in zip(
        hashes_by_text, words.firsts, words.counts
    ):
        if word_count >= width:
            hashes.sort()
            hashes = hashes[np.append(True, hashes[1:] != hashes[:-1])]
        elif word_count:
            hashes = words.hash_windows(np.array([first_word]), word_count)
        sets.append(hashes)
    return sets


def _build_ranked_sets(
    docs: DataFrame, width: int, threshold: Fraction, pack_bytes: int
) -> DataFrame:
    """Return one row per distinct text with `text_id`, `text_sha256`, `n_shingles` and the columns the join needs.

    Every ordering starts with the shingles unique to one text. `shared` holds the rest, rarest first, and `reach` is
    how many of them are in the prefix. If `reach` is 0, the text cannot match any other and `shared` is left empty.
    """
    packs, buckets = pack_texts(
        docs.select(F.coalesce("text", F.lit("")).alias("text")), pack_bytes
    )
    salt = secrets.randbits(64)

    def emit_shingle_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pack in (pack for batch in batches for pack in batch.to_struct_array()):
            texts = pack["rows"].values.field("text").cast(pa.binary()).to_pylist()
            hashes, counts = np.unique(
                np.concatenate(_compute_shingle_sets(texts, width, salt)),
                return_counts=True,
            )
            # Truncated keys and capped counts only make the frequency ordering approximate. It is still consistent
            # across texts, and a shared shingle is never mistaken for a unique one.
            counts = np.minimum(counts, 127).astype(np.int8)
            yield build_bucket_messages(pack["pack"].as_py(), buckets, hashes, counts)

    def compute_frequency_levels(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.ceil(3 * np.log2(np.bincount(keys, counts)))[keys]

    pack_levels = process_bucket_messages(
        packs.mapInArrow(emit_shingle_counts, MESSAGE_SCHEMA),
        compute_frequency_levels,
        "levels",
    )

    def rank_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pack in (pack for batch in batches for pack in batch.to_struct_array()):
            texts = sorted(
                pack["rows"].values.field("text").cast(pa.binary()).to_pylist()
            )
            sets = _compute_shingle_sets(texts, width, salt)
            sizes = np.array([len(shingle_set) for shingle_set in sets])
            text_indices = np.repeat(np.arange(len(sets)), sizes)
            shingles = np.concatenate(sets)
            levels = np.frombuffer(b"".join(pack["levels"].as_py() or []), np.uint8)
            levels = levels[np.unique(shingles, return_inverse=True)[1]]

            n_shared = np.bincount(text_indices[levels > 0], minlength=len(sets))
            min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
            prefix_lengths = np.clip(n_shared - min_overlap + 1, 0, n_shared)
            shared_indices = np.flatnonzero(
                (levels > 0) & (prefix_lengths > 0)[text_indices]
            )
            # The sort is stable, so shingles with the same frequency level stay in hash order.
            ranked = shingles[
                shared_indices[
                    np.lexsort((levels[shared_indices], text_indices[shared_indices]))
                ]
            ].view(np.int64)
            yield pa.record_batch(
                {
                    "text_id": (pack["pack"].as_py() << 32) + np.arange(len(sets)),
                    "text_sha256": [sha256(text).digest() for text in texts],
                    "n_shingles": sizes,
                    "commonness": np.bincount(text_indices, levels, len(sets))
                    / np.maximum(sizes, 1),
                    "reach": prefix_lengths.astype(np.int32),
                    "shared": pa.ListArray.from_arrays(
                        np.append(0, np.cumsum(n_shared * (prefix_lengths > 0))), ranked
                    ),
                }
            )

    return packs.join(pack_levels, "pack", "left").mapInArrow(
        rank_shingles,
        "text_id long, text_sha256 binary, n_shingles long, commonness double, reach int, shared array<long>",
    )


def _explode_by_pivot(
    sets: DataFrame, threshold: Fraction, block_texts: int
) -> DataFrame:
    """Return one row per text and `pivot` of its prefix shingles. `weight` is the fraction of a block the text fills."""
    # Set sizes are bucketed into power-of-two bands, and a pair is compared in the band of its smaller set.
    min_match_size = F.greatest(
        F.floor(F.col("n_shingles") * float(threshold)), F.lit(1)
    )
    bands = F.sequence(F.floor(F.log2(min_match_size)), F.floor(F.log2("n_shingles")))
    weight = (1 + F.col("n_shingles") / _SHINGLES_PER_PLACE) / block_texts
    # A larger match requires a larger overlap, so the number of shared shingles bounds the size of a match.
    max_match_size = F.size("shared") * float(1 + 1 / threshold) - F.col("n_shingles")
    postings = sets.withColumn("band", F.explode(bands)).select(
        F.explode(F.slice("shared", 1, F.col("reach"))).alias("shingle"),
        "band",
        "text_id",
        "commonness",
        "n_shingles",
        F.ceil(max_match_size).alias("largest_partner"),
    )
    # Among near duplicates, the text whose shingles are most frequent is the closest to the original.
    pivots = (
        postings.groupBy("shingle", "band")
        .agg(
            F.max(F.struct("commonness", "text_id"))["text_id"].alias("pivot"),
            F.min("n_shingles").alias("smallest"),
            F.count("*").alias("texts"),
        )
        .filter(F.col("texts") > 1)
        .drop("texts")
        .checkpoint()
    )
    return (
        postings.join(pivots, ["shingle", "band"])
        .filter(F.col("largest_partner") >= F.col("smallest"))
        .select("pivot", "text_id", weight.alias("weight"))
        .distinct()
    )


class _Tile:
    """A group of texts compared within one task, with their prefixes under each shingle ordering."""

    def __init__(self, texts: pa.Table, threshold: Fraction, orders: int):
        self.threshold = threshold
        self.sizes = texts["n_shingles"].to_numpy()
        shared = texts["shared"].combine_chunks()
        prefix_lengths = texts["reach"].to_numpy()
        lengths = shared.value_lengths().to_numpy()
        # One row of dictionary-encoded shingle ids per text, padded with 0.
        shingles, shingle_ids = np.unique(
            shared.flatten().to_numpy().view(np.uint64), return_inverse=True
        )
        self.rows = np.zeros((len(texts), lengths.max()), np.int32)
        self.rows[np.arange(lengths.max()) < lengths[:, None]] = shingle_ids + 1
        self.marks = np.zeros(len(shingles) + 1, bool)

        # Each row is already sorted rarest first. The other orderings are pseudorandom but consistent across tiles.
        in_prefix = np.arange(prefix_lengths.max()) < prefix_lengths[:, None]
        self.prefixes = [self.rows[:, : prefix_lengths.max()] * in_prefix]
        for order in range(1, orders):
            ranks = np.append(~np.uint64(0), mix64(shingles + np.uint64(order)))
            prefix_indices = np.argsort(ranks[self.rows])[:, : prefix_lengths.max()]
            self.prefixes.append(
                np.take_along_axis(self.rows, prefix_indices, axis=1) * in_prefix
            )

    def _in_common(
        self, table: np.ndarray, text: int, candidates: np.ndarray
    ) -> np.ndarray:
        self.marks[table[text]] = table[text] > 0
        counts = self.marks[table[candidates]].sum(axis=1)
        self.marks[table[text]] = False
        return counts

    def links(self, text: int, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the `candidates` whose Jaccard similarity to `text` reaches the threshold, and those similarities."""
        (numerator, denominator), sizes, size = (
            self.threshold.as_integer_ratio(),
            self.sizes,
            self.sizes[text],
        )
        candidates = candidates[
            denominator * np.minimum(sizes[candidates], size)
            >= numerator * np.maximum(sizes[candidates], size)
        ]
        for prefixes in self.prefixes:
            candidates = candidates[self._in_common(prefixes, text, candidates) > 0]
        overlap = self._in_common(self.rows, text, candidates)
        union = size + sizes[candidates] - overlap
        is_match = denominator * overlap >= numerator * union
        return candidates[is_match], (overlap / union)[is_match]


def _link_tiles(
    places: DataFrame, sets: DataFrame, threshold: Fraction, orders: int
) -> DataFrame:
    """Self-join the texts within each `tile` and return edges (`high`, `low`) between connected `label`s."""

    def link_tile(texts: pa.Table) -> pa.Table:
        tile = _Tile(texts, threshold, orders)
        initial_labels = texts["label"].to_numpy()
        labels = initial_labels.copy()
        for text in range(len(texts) - 1):
            unconnected = text + 1 + np.flatnonzero(labels[text + 1 :] != labels[text])
            if len(unconnected):
                labels_to_merge = labels[
                    np.append(tile.links(text, unconnected)[0], text)
                ]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        high, first_indices = np.unique(
            initial_labels[labels != initial_labels], return_index=True
        )
        return pa.table(
            {"high": high, "low": labels[labels != initial_labels][first_indices]}
        )

    members = places.join(sets, "text_id").select(
        "tile", "label", "n_shingles", "reach", "shared"
    )
    return members.groupBy("tile").applyInArrow(link_tile, "high long, low long")


def _build_bitmap_sketches(sets: pa.Array) -> pa.Array:
    """Build a power-of-two bitmap per set. Each bit is the parity of the shingles hashed to it (Sandes et al., 2017)."""
    sketches = []
    for shingles in (shingle_set.values.to_numpy() for shingle_set in sets):
        n_bits = max(2 << len(shingles).bit_length(), 64)
        sketches.append(
            np.packbits(
                np.bincount(shingles & (n_bits - 1), minlength=n_bits) & 1
            ).tobytes()
        )
    return pa.array(sketches, pa.binary())


def _find_candidate_tiles(sheet_assignments: DataFrame) -> DataFrame:
    """Find the tiles (pairs of blocks) in which each text has a candidate match with a different `label`.

    The Hamming distance of two sketches is a lower bound on the symmetric difference of their sets, which for a match
    cannot exceed the sum of their `slack`s. Pairs are not emitted: a text appears once per tile, however many
    candidates it has there.
    """

    def filter_by_sketch(key: tuple, texts: pa.Table) -> pa.Table:
        sheets, blocks, labels, slack = (
            texts[name].to_numpy() for name in ("sheet", "block", "label", "slack")
        )
        sketches = [
            np.frombuffer(sketch, np.uint64) for sketch in texts["sketch"].to_pylist()
        ]
        # XOR-folding a sketch in half gives the same set's sketch with half as many bits.
        width = min(map(len, sketches))
        columns = np.stack(
            [np.bitwise_xor.reduce(sketch.reshape(-1, width)) for sketch in sketches],
            axis=1,
        )
        block_ids, block_indices = np.unique(blocks, return_inverse=True)
        left_rows, right_rows = (
            np.flatnonzero(sheets == sheet.as_py()) for sheet in key[1:]
        )
        has_candidate = np.zeros((len(texts), len(block_ids)), bool)
        for left_chunk in np.array_split(left_rows, 1 + len(left_rows) // 64):
            distances = np.zeros((len(left_chunk), len(right_rows)), np.int32)
            for column in columns:
                distances += np.bitwise_count(
                    column[left_chunk, None] ^ column[right_rows]
                )
            is_close = distances <= slack[left_chunk, None] + slack[right_rows] + 1e-6
            i, j = np.nonzero(
                is_close & (labels[left_chunk, None] != labels[right_rows])
            )
            has_candidate[left_chunk[i], block_indices[right_rows[j]]] = has_candidate[
                right_rows[j], block_indices[left_chunk[i]]
            ] = True
        rows, target_indices = np.nonzero(has_candidate)
        return (
            texts.select(["pivot", "text_id", "label", "block"])
            .take(rows)
            .append_column("other", [block_ids[target_indices]])
        )

    tile = F.struct(
        "pivot",
        F.least("block", "other").alias("block"),
        F.greatest("block", "other").alias("other"),
    )
    return (
        sheet_assignments.groupBy(
            "pivot", F.least("sheet", "met"), F.greatest("sheet", "met")
        )
        .applyInArrow(
            filter_by_sketch,
            "pivot long, text_id long, label long, block long, other long",
        )
        .select(tile.alias("tile"), "text_id", "label")
    )


def _similarity_join(
    sets: DataFrame, threshold: Fraction, orders: int, block_texts: int
) -> DataFrame:
    """Map each text id (`high`) to the smallest text id in its component (`low`), omitting the smallest id itself."""
    members = _explode_by_pivot(sets, threshold, block_texts).checkpoint()
    block_counts = (
        members.groupBy("pivot")
        .agg(F.ceil(2 * F.sum("weight")).alias("blocks"))
        .checkpoint()
    )

    # Assign each text to two blocks, which connects the blocks even if the pivot matches nothing.
    hashed_blocks = F.array(
        *(F.pmod(F.xxhash64("text_id", F.lit(seed)), "blocks") for seed in range(2))
    )
    assignments = (
        members.join(block_counts, "pivot")
        .withColumn("block", F.explode(hashed_blocks))
        .select(
            F.struct("pivot", "block").alias("tile"),
            F.explode(F.array("text_id", "pivot")).alias("text_id"),
        )
        .distinct()
        .withColumn("label", F.col("text_id"))
    )
    components = connected_components(_link_tiles(assignments, sets, threshold, orders))

    multi_block_pivots = (
        block_counts.filter(F.col("blocks") > 1).select("pivot").checkpoint()
    )
    if multi_block_pivots.isEmpty():
        return components
    labelled = (
        members.join(multi_block_pivots, "pivot")
        .join(components, F.col("text_id") == F.col("high"), "left")
        .select(
            "pivot", "text_id", "weight", F.coalesce("low", "text_id").alias("label")
        )
        .checkpoint()
    )
    largest_components = (
        labelled.groupBy("pivot", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pivot")
        .agg(
            F.max_by("label", "weight").alias("crowd"),
            F.ceil(F.max("weight")).alias("inner"),
            F.ceil(F.sum("weight") - F.max("weight")).alias("outer"),
        )
        .filter(F.col("outer") > 0)
        .checkpoint()
    )
    # Texts outside the largest component (`crowd`) fill the first, outer sheets and are compared with all sheets.
    # The largest component fills the remaining, inner sheets and is compared only with the outer ones.
    in_largest = F.col("label") == F.col("crowd")
    text_hash = F.xxhash64("text_id")
    outer_sheets, inner_sheets = (
        F.ceil(F.col(name) / _SHEET_BLOCKS) for name in ("outer", "inner")
    )
    block = F.when(
        in_largest, outer_sheets * _SHEET_BLOCKS + F.pmod(text_hash, "inner")
    ).otherwise(F.pmod(text_hash, "outer"))
    n_target_sheets = F.when(in_largest, outer_sheets).otherwise(
        outer_sheets + inner_sheets
    )
    # Shingles unique to a text count toward its symmetric difference with every candidate.
    slack = F.col("n_shingles") * float((1 - threshold) / (1 + threshold)) - (
        F.col("n_shingles") - F.size("shared")
    )
    sketches = sets.select(
        "text_id",
        slack.alias("slack"),
        F.arrow_udf(_build_bitmap_sketches, "binary")("shared").alias("sketch"),
    )
    assignments = _find_candidate_tiles(
        labelled.join(largest_components, "pivot")
        .join(sketches, "text_id")
        .withColumns({"block": block, "sheet": F.floor(block / _SHEET_BLOCKS)})
        .withColumn("met", F.explode(F.sequence(F.lit(0), n_target_sheets - 1)))
        .select("pivot", "sheet", "met", "block", "text_id", "label", "slack", "sketch")
    ).checkpoint()
    missed_edges = _link_tiles(assignments, sets, threshold, orders).checkpoint()
    return (
        components
        if missed_edges.isEmpty()
        else connected_components(components.unionByName(missed_edges))
    )


def group_similar(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    block_texts: int = 128,
    pack_bytes: int = PACK_BYTES,
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with a Jaccard similarity >= `threshold`.

    A document's set holds its distinct shingles of `shingle_words` words, or all its words as one shingle if it has
    fewer. Words are split on ASCII whitespace, and A-Z are lowercased. `orders` is the number of shingle orderings used
    for prefix filtering, and `block_texts` the target number of texts per block; neither affects the result.

    Returns, for every input row, `doc_id`, `n_shingles`, `component_id` (the smallest id in its component),
    `text_sha256` (binary) and `is_first`, which flags the id and text that represent the component. Other columns
    are ignored.

    A null, empty or blank text has no shingles and forms its own component. Duplicate rows get identical results. Null
    ids sort last, and the digest breaks ties between different texts with the same id. Texts are never truncated, and
    an empty input gives an empty result.
    """
    if not 0 < threshold <= 1 or min(shingle_words, orders, block_texts) < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and shingle_words, orders and block_texts be at least 1"
        )
    ensure_checkpoint_dir(docs.sparkSession)
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)

    sets = _build_ranked_sets(
        docs, shingle_words, exact_threshold, pack_bytes
    ).checkpoint()
    components = _similarity_join(
        sets.filter(F.col("reach") > 0), exact_threshold, orders, block_texts
    )
    labelled_texts = sets.join(
        components, F.col("text_id") == F.col("high"), "left"
    ).select("text_sha256", "n_shingles", F.coalesce("low", "text_id").alias("label"))

    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    labelled_docs = (
        docs.select("doc_id", digest.alias("text_sha256"))
        .join(labelled_texts, "text_sha256")
        .checkpoint()
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_sha256"
    )
    # Checkpoint so that the join below is a plain shuffle join, in which Spark can split skewed components.
    representatives = (
        labelled_docs.filter(F.col("n_shingles") > 0)
        .groupBy("label")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
        .checkpoint()
    )
    first_key = F.coalesce("first", sort_key)
    return labelled_docs.join(representatives, "label", "left").select(
        "doc_id",
        "n_shingles",
        first_key["doc_id"].alias("component_id"),
        "text_sha256",
        (first_key == sort_key).alias("is_first"),
    )


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    orders: int = 3,
    block_texts: int = 128,
    pack_bytes: int = PACK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts and a mapping of exact duplicates. For clusters, use `group_similar`.

    The first DataFrame has one row per pair: `doc_id`, `other_id` and their `jaccard` similarity. Identical texts
    appear under their smallest id, which the second DataFrame gives as the `representative` of each `doc_id`. A cluster
    of n near duplicates yields up to n (n - 1) / 2 pairs, all listed. Edge cases are handled as in `group_similar`.
    """
    if not 0 < threshold <= 1 or min(shingle_words, orders, block_texts) < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and shingle_words, orders and block_texts be at least 1"
        )
    ensure_checkpoint_dir(docs.sparkSession)
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)

    sets = (
        _build_ranked_sets(docs, shingle_words, exact_threshold, pack_bytes)
        .filter(F.col("reach") > 0)
        .checkpoint()
    )
    members = _explode_by_pivot(sets, exact_threshold, block_texts).checkpoint()
    block_counts = (
        members.groupBy("pivot")
        .agg(F.ceil(F.sum("weight")).alias("blocks"))
        .checkpoint()
    )

    def find_tile_pairs(key: tuple, texts: pa.Table) -> pa.Table:
        tile = _Tile(texts, exact_threshold, orders)
        blocks = texts["block"].to_numpy()
        results = []
        for text in range(len(texts)):
            # Texts from the same block are compared only in the tile that pairs that block with itself.
            candidates = (
                text
                + 1
                + np.flatnonzero(
                    (blocks[text + 1 :] != blocks[text]) | (key[1] == key[2])
                )
            )
            matches, similarities = tile.links(text, candidates)
            results.append((np.full(len(matches), text), matches, similarities))
        left_rows, right_rows, similarities = map(np.concatenate, zip(*results))
        digests = texts["text_sha256"]
        return pa.table(
            {
                "one": digests.take(left_rows),
                "other": digests.take(right_rows),
                "jaccard": similarities,
            }
        )

    digest_pairs = (
        members.join(block_counts, "pivot")
        .withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks"))
        .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .join(sets, "text_id")
        .groupBy("pivot", F.least("block", "met"), F.greatest("block", "met"))
        .applyInArrow(find_tile_pairs, "one binary, other binary, jaccard double")
        .select(
            F.least("one", "other").alias("one"),
            F.greatest("one", "other").alias("other"),
            "jaccard",
        )
        .distinct()
    )
    doc_digests = docs.select(
        "doc_id",
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text_sha256"),
    )
    representatives = (
        doc_digests.groupBy("text_sha256")
        .agg(F.min("doc_id").alias("representative"))
        .checkpoint()
    )
    sorted_ids = F.array_sort(F.array("one_id", "other_id"))
    pairs = (
        digest_pairs.join(representatives.toDF("one", "one_id"), "one")
        .join(representatives.toDF("other", "other_id"), "other")
        .select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
        )
    )
    return pairs, doc_digests.join(representatives, "text_sha256").select(
        "doc_id", "representative"
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Label each document with the smallest id in its connected component of exact and near duplicates."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return group_similar(docs, shingle_words, threshold).select(
        "doc_id", "n_shingles", "component_id"
    )
