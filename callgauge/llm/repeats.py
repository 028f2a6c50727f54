"""Deduplicate passages that already occur in an earlier document or earlier in the same document.

The search uses fixed-block anchors. Each text is split into non-overlapping blocks of half the minimum repeat length,
so the first occurrence of any repeat contains a complete block.

1. **Probe.** Index the blocks and probe the index with every block-length sliding window. Only the candidate
   *passages* around the hits are processed further, which is a small fraction of most corpora.
2. **Choose references.** A block may occur a million times, so a hit cannot be extended against every occurrence.
   Instead, *contexts* (the `min_words`-word n-grams around a hit) are grouped by hash, and the earliest in each group
   is the reference for the others. Consecutive hits with consecutive references (one diagonal) form an *alignment*.
3. **Extend.** Shuffle each distinct alignment to its reference and compare the words along the diagonal to get the
   maximal exact repeats. A context whose match was only a hash collision is matched again on its words.
4. **Remove.** Delete the repeats from the texts.

Hashes are used only to find candidates. The texts are shuffled once, into packs that all steps reuse (see `packs`).
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from callgauge.llm.packs import (
    MESSAGE_SCHEMA,
    pack_texts,
    process_bucket_messages,
    build_bucket_messages,
)
from callgauge.llm.words import WHITESPACE, Words, concat_ranges

_MAX_DOC_ID = np.iinfo(np.int64).max

# Bit flags for a word window: it is one of the pack's blocks; it occurs more than once in the pack.
_IS_BLOCK, _RECURS = 1, 2

# A word's global position (`place`) is its pack ID followed by this many bits for its offset within the pack. The
# offset skips one after each text so that no diagonal crosses a text boundary.
_POSITION_BITS = 32
_OCCURRENCE_DTYPE = np.dtype([("doc_id", np.int64), ("place", np.int64)])

# Approximate shard size for comparing the alignments that reference the same pack.
_SHARD_BYTES = 16 << 20


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _find_run_boundaries(
    count: int, has_gap: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return run-start and run-end masks for `count` items. `has_gap[i]` marks a break between items i and i + 1."""
    boundaries = np.ones(count + 1, bool)
    boundaries[1:-1] = has_gap
    return boundaries[:-1], boundaries[1:]


class _Pack:
    """The documents of one pack, sorted by ID. Text t starts at global position `places[t]`."""

    def __init__(self, pack: pa.StructScalar, min_words: int):
        self.number = pack["pack"].as_py()
        self.min_words = min_words
        self.block_words = (min_words + 1) // 2
        rows = pack["rows"].values.sort()
        self.doc_ids = rows.field("doc_id")
        self.order = self.doc_ids.fill_null(_MAX_DOC_ID).to_numpy()
        self.texts = rows.field("text").cast(pa.binary()).to_pylist()
        self.words = Words(self.texts, WHITESPACE)
        self.places = (
            (self.number << _POSITION_BITS) + self.words.firsts + np.arange(len(rows))
        )

    def probes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index and hash of every block-length sliding window, and whether it is a block."""
        text_idx, window_starts = self.words.windows(self.block_words)
        is_block = (window_starts - self.words.firsts[text_idx]) % self.block_words == 0
        return (
            window_starts,
            self.words.hash_windows(window_starts, self.block_words),
            is_block,
        )

    def stretches(
        self, window_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge the `min_words`-word windows at the sorted `window_starts` into (text index, start, end) spans."""
        text_idx = np.searchsorted(self.words.firsts, window_starts, side="right") - 1
        is_start, is_end = _find_run_boundaries(
            len(window_starts),
            (np.diff(window_starts) > self.min_words) | (np.diff(text_idx) > 0),
        )
        return (
            text_idx[is_start],
            window_starts[is_start],
            window_starts[is_end] + self.min_words,
        )

    def without(self, window_starts: np.ndarray) -> pa.RecordBatch:
        """Return the documents with the `min_words`-word windows at the sorted `window_starts` removed."""
        words = self.words
        repeats = [[] for _ in self.texts]
        segments = [[] for _ in self.texts]
        cursors = [0] * len(self.texts)
        for text_idx, start, end in zip(*self.stretches(window_starts)):
            first_word = words.firsts[text_idx]
            offset = words.offsets[text_idx]
            repeats[text_idx].append((start - first_word, end - first_word))
            segments[text_idx].append(
                self.texts[text_idx][cursors[text_idx] : words.starts[start] - offset]
            )
            is_text_end = end == first_word + words.counts[text_idx]
            cursors[text_idx] = (
                len(self.texts[text_idx]) if is_text_end else words.starts[end] - offset
            )
        deduped_texts = [
            b"".join(parts) + text[start:]
            for parts, text, start in zip(segments, self.texts, cursors)
        ]
        return pa.record_batch(
            {
                "doc_id": self.doc_ids,
                "text": pa.array(deduped_texts, pa.binary()).view(pa.string()),
                "n_words": words.counts,
                "repeats": pa.array(
                    repeats,
                    pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
                ),
            }
        )


class _Passages:
    """The candidate passages of one pack, sorted by global position, with words separated by single spaces."""

    def __init__(self, pack: pa.StructScalar):
        self.doc_ids, self.places = (
            pack[name].values.to_numpy() for name in ("doc_ids", "places")
        )
        self.words = Words(
            zstandard.decompress(pack["passages"].as_py()).split(b"\n"), b" "
        )

    def contexts(self, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage index, global position and hash of every `min_words`-word window."""
        passage_idx, window_starts = self.words.windows(min_words)
        positions = window_starts + (self.places - self.words.firsts)[passage_idx]
        return passage_idx, positions, self.words.hash_windows(window_starts, min_words)

    def read(self, place: int, count: int) -> bytes:
        """Return `count` words starting at global position `place`."""
        passage_idx = np.searchsorted(self.places, place, side="right") - 1
        start = self.words.firsts[passage_idx] + place - self.places[passage_idx]
        return self.words.between(start, start + count)


def _find_candidate_passages(
    packs: DataFrame, num_buckets: int, min_words: int
) -> DataFrame:
    """For each `pack` with hits, return the `passages` around them as compressed lines, with `doc_ids` and `places`."""

    def build_probe_messages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            _, probe_hashes, is_block = _Pack(row, min_words).probes()
            hashes, counts = np.unique(probe_hashes, return_counts=True)
            flags = np.where(counts > 1, _RECURS, 0).astype(np.int8)
            flags[np.searchsorted(hashes, np.sort(probe_hashes[is_block]))] |= _IS_BLOCK
            yield build_bucket_messages(row["pack"].as_py(), num_buckets, hashes, flags)

    def is_hit(keys: np.ndarray, flags: np.ndarray) -> np.ndarray:
        is_indexed = np.zeros(len(keys), bool)
        is_indexed[keys[flags & _IS_BLOCK > 0]] = True
        return is_indexed[keys] & (
            (np.bincount(keys)[keys] > 1) | (flags & _RECURS > 0)
        )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            pack = _Pack(row, min_words)
            words, (probe_starts, probe_hashes, _) = pack.words, pack.probes()
            replies = np.frombuffer(b"".join(row["hits"].as_py() or []), bool)
            cum_hits = np.zeros(len(words.starts) + 1, np.int32)
            cum_hits[probe_starts + 1] = replies[
                np.unique(probe_hashes, return_inverse=True)[1]
            ]
            np.cumsum(cum_hits, out=cum_hits)
            # The first complete block of a repeat starts within its first `block_words` words.
            _, window_starts = words.windows(min_words)
            text_idx, starts, ends = pack.stretches(
                window_starts[
                    cum_hits[window_starts + pack.block_words] > cum_hits[window_starts]
                ]
            )
            if len(text_idx):
                lines = b"\n".join(
                    b" ".join(words.between(*span).split())
                    for span in zip(starts, ends)
                )
                yield pa.record_batch(
                    {
                        "pack": pa.array([pack.number], pa.int32()),
                        "doc_ids": [pack.order[text_idx]],
                        "places": [starts + (pack.places - words.firsts)[text_idx]],
                        "passages": [zstandard.compress(lines, 3)],
                    }
                )

    hits = process_bucket_messages(
        packs.mapInArrow(build_probe_messages, MESSAGE_SCHEMA), is_hit, "hits"
    )
    schema = "pack int, doc_ids array<long>, places array<long>, passages binary"
    return packs.join(hits.hint("merge"), "pack", "left").mapInArrow(
        extract_passages, schema
    )


def _align_passages(passages: DataFrame, num_buckets: int, min_words: int) -> DataFrame:
    """Return alignments: the `words` at `place` in `doc_id` whose context hashes match those from `reference` on."""

    def build_context_messages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            candidates = _Passages(row)
            passage_idx, positions, hashes = candidates.contexts(min_words)
            hashes, first_idx = np.unique(hashes, return_index=True)
            occurrences = np.empty(len(hashes), _OCCURRENCE_DTYPE)
            occurrences["doc_id"], occurrences["place"] = (
                candidates.doc_ids[passage_idx[first_idx]],
                positions[first_idx],
            )
            yield build_bucket_messages(
                row["pack"].as_py(), num_buckets, hashes, occurrences
            )

    def compute_offsets_to_earliest(
        keys: np.ndarray, occurrences: np.ndarray
    ) -> np.ndarray:
        sort_order = np.lexsort((occurrences["place"], occurrences["doc_id"]))
        earliest_idx = sort_order[np.unique(keys[sort_order], return_index=True)[1]]
        return occurrences["place"][earliest_idx[keys]] - occurrences["place"]

    def build_alignments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            candidates = _Passages(row)
            passage_idx, positions, hashes = candidates.contexts(min_words)
            _, first_idx, inverse_idx = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            references = (
                positions[first_idx]
                + np.frombuffer(b"".join(row["ways"].as_py()), np.int64)
            )[inverse_idx]
            passage_idx, positions, references = (
                column[references != positions]
                for column in (passage_idx, positions, references)
            )
            is_start, is_end = _find_run_boundaries(
                len(positions), (np.diff(positions) != 1) | (np.diff(references) != 1)
            )
            words = map(
                candidates.read,
                positions[is_start],
                positions[is_end] - positions[is_start] + min_words,
            )
            columns = [
                candidates.doc_ids[passage_idx[is_start]],
                positions[is_start],
                references[is_start],
                pa.array(words, pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "place", "reference", "words"])

    offsets = process_bucket_messages(
        passages.mapInArrow(build_context_messages, MESSAGE_SCHEMA),
        compute_offsets_to_earliest,
        "ways",
        _OCCURRENCE_DTYPE,
        np.int64,
    )
    schema = "doc_id long, place long, reference long, words binary"
    return passages.join(offsets.hint("merge"), "pack", "left").mapInArrow(
        build_alignments, schema
    )


def _find_maximal_repeats(
    words: bytes, reference: bytes, min_words: int
) -> Iterator[tuple[int, int, bytes | None]]:
    """Compare two equal-length word sequences and yield (offset, context count, None) for each maximal repeat.

    Each context that does not match the reference is yielded separately as (offset, 1, its words).
    """
    if words == reference:
        yield 0, words.count(b" ") + 2 - min_words, None
        return
    tokens = words.split()
    ref_tokens = reference.split()
    context_starts = range(len(tokens) - min_words + 1)
    for is_repeat, run in groupby(
        context_starts,
        lambda i: tokens[i : i + min_words] == ref_tokens[i : i + min_words],
    ):
        offsets = list(run)
        if is_repeat:
            yield offsets[0], len(offsets), None
        else:
            yield from (
                (offset, 1, b" ".join(tokens[offset : offset + min_words]))
                for offset in offsets
            )


def _extend(alignments: DataFrame, passages: DataFrame, min_words: int) -> DataFrame:
    """Verify the alignments against their references and return the exact repeats.

    Each row is a run of `contexts` contexts starting at `place` that first occurs at `reference` in `first_id`.
    """
    result_type = pa.struct(
        dict.fromkeys(["digest", "unmatched"], pa.binary())
        | dict.fromkeys(
            ["reference", "offset", "contexts", "first_id", "first_place"], pa.int64()
        )
    )

    def compare_with_references(shard_alignments: pa.Table, pack: pa.Table) -> pa.Table:
        results = []
        columns = (
            shard_alignments.select(["reference", "words", "doc_id", "place"])
            .to_pydict()
            .values()
        )
        for candidates in map(_Passages, _rows(pack.to_batches())):
            for reference, words, doc_id, position in zip(*columns):
                ref_doc_id = candidates.doc_ids[
                    np.searchsorted(candidates.places, reference, side="right") - 1
                ]
                ref_words = candidates.read(reference, words.count(b" ") + 1)
                digest = sha256(words).digest()
                for offset, num_contexts, unmatched in _find_maximal_repeats(
                    words, ref_words, min_words
                ):
                    first_id, first_position = (
                        (doc_id, position) if unmatched else (ref_doc_id, reference)
                    )
                    results.append(
                        (
                            digest,
                            unmatched,
                            reference,
                            offset,
                            num_contexts,
                            first_id,
                            first_position + offset,
                        )
                    )
        return pa.Table.from_struct_array(pa.array(results, result_type))

    # Identical contexts share a reference, so a hash collision leaves all of them unmatched. Partition those by their
    # words to find the first occurrence; each matched row gets its own window partition.
    match_key = F.when(
        F.col("unmatched").isNull(), F.struct("reference", "digest", "offset")
    )
    first_occurrence = F.min(F.struct("first_id", "first_place")).over(
        Window.partitionBy("unmatched", match_key)
    )
    ref_pack = F.shiftright("reference", _POSITION_BITS).cast("int").alias("pack")
    # Small enough to broadcast: at most two numbers per pack, with about a million packs at 100 TB.
    skewed_packs = F.broadcast(
        alignments.groupBy(ref_pack)
        .agg(F.ceil(F.sum(F.octet_length("words")) / _SHARD_BYTES).alias("shards"))
        .where(F.col("shards") > 1)
    )
    num_shards = F.coalesce("shards", F.lit(1))
    replicated_passages = passages.join(skewed_packs, "pack", "left").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    # Shuffle the words to their reference's pack, then join back on their digest to keep the second shuffle small.
    comparisons = (
        alignments.groupBy("reference", "words")
        .agg(F.min(F.struct("doc_id", "place")).alias("earliest"))
        .select("*", "earliest.*", ref_pack)
        .join(skewed_packs, "pack", "left")
        .withColumn("shard", F.pmod(F.xxhash64("words"), num_shards))
        .drop("earliest", "shards")
        .groupBy("pack", "shard")
        .cogroup(replicated_passages.drop("shards").groupBy("pack", "shard"))
        .applyInArrow(compare_with_references, from_arrow_type(result_type))
        .withColumn("first", first_occurrence)
        .select("reference", "digest", "offset", "contexts", "first.*")
    )
    return (
        alignments.withColumn("digest", F.unhex(F.sha2("words", 256)))
        .join(comparisons.hint("merge"), ["reference", "digest"])
        .withColumns(
            {
                "place": F.col("place") + F.col("offset"),
                "reference": F.col("first_place"),
            }
        )
        .where(F.col("place") != F.col("reference"))
        .select("place", "contexts", "first_id", "reference")
    )


def _find_repeated_contexts(pack: _Pack, repeats: pa.ListScalar) -> np.ndarray:
    """Return the sorted start indices of the contexts in a pack's repeats that have an earlier occurrence."""
    if not repeats.is_valid:
        return np.empty(0, np.int64)
    positions, counts, first_ids, references = (
        column.to_numpy() for column in repeats.values.sort(by="place").flatten()
    )
    text_idx = np.searchsorted(pack.places, positions, side="right") - 1
    is_later = (first_ids < pack.order[text_idx]) | (
        (pack.places[text_idx] <= references) & (references < positions)
    )
    is_later = np.repeat(is_later, counts)
    # Another text with the same ID is not earlier, so keep the first occurrence of a shared context in each text.
    tied_idx = np.flatnonzero(~is_later)
    dedup_keys = np.stack(
        [
            np.repeat(text_idx, counts)[tied_idx],
            concat_ranges(references, counts)[tied_idx],
        ],
        axis=1,
    )
    first_idx = tied_idx[np.unique(dedup_keys, axis=0, return_index=True)[1]]
    return np.delete(
        concat_ranges(positions - (pack.places - pack.words.firsts)[text_idx], counts),
        first_idx,
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, pack_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every word covered by a `min_words`-word window that also occurs at an earlier position.

    Words are split on ASCII whitespace and compared without normalization. Earlier means in a document with a smaller
    `doc_id`, or at a smaller offset in the same document. Windows are matched against the original input, so a first
    occurrence counts even if some of its words are removed.

    Returns `doc_id`, the remaining `text` with its original whitespace, the input word count `n_words`, and `repeats`:
    the maximal removed spans as word offsets (`start` zero-based, `end` exclusive). Other columns are ignored.

    Null text is treated as empty. Rows with the same ID and text are deduplicated. Different texts with the same ID
    do not count as earlier than one another, and null IDs sort last. Long texts are not truncated, and empty input
    returns an empty result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    packs, num_buckets = pack_texts(texts, pack_bytes)

    # All joins on `pack` are outer joins. These add no filters to the plan, so every step reuses the same two shuffles.
    passages = _find_candidate_passages(packs, num_buckets, min_words).repartition(
        "pack"
    )
    repeats = _extend(
        _align_passages(passages, num_buckets, min_words), passages, min_words
    )
    by_pack = repeats.groupBy(
        F.shiftright("place", _POSITION_BITS).cast("int").alias("pack")
    )

    def remove_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            pack = _Pack(row, min_words)
            yield pack.without(_find_repeated_contexts(pack, row["found"]))

    pack_repeats = by_pack.agg(
        F.collect_list(F.struct("place", "contexts", "first_id", "reference")).alias(
            "found"
        )
    )
    return packs.join(pack_repeats.hint("merge"), "pack", "left").mapInArrow(
        remove_repeats,
        "doc_id long, text string, n_words long, repeats array<struct<start: long, end: long>>",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 20
) -> DataFrame:
    """Report how many words of each document repeat an earlier passage, with a digest of the remaining words."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")

    num_removed = F.aggregate(
        "repeats",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    normalized_text = F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_passages(docs, min_words).select(
        "doc_id",
        "n_words",
        num_removed.alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
