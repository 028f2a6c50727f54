"""Align the tokens that two tokenizers produce for the same text, for distillation and vocabulary transfer.

Tokenizer A is a byte-level BPE in the `tokenizers` JSON format, and B is a SentencePiece model. Both encode the same
bytes (a space followed by the text), so the alignment reduces to products of sparse incidence matrices:

    (A tokens x bytes) (B tokens x bytes)^T      the *overlap links*, weighted by the number of shared bytes
    (A tokens x groups) (B tokens x groups)^T    the *links*: all token pairs within a group
    (texts x words) (words x id pairs)           the linked id pairs in each text

A *group* is a run of tokens connected by overlap links; it ends wherever an A token and a B token share an end offset.
When neither tokenizer crosses word boundaries, the words in a block of texts are deduplicated and aligned only once.
Otherwise, each text is treated as a single word.
"""

import json
import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from callgauge.llm.blocks import store_blocks
from callgauge.llm.matrices import (
    IncidenceMatrix,
    lengths_to_offsets,
    pack_integers,
    unpack_integers,
)

# Default vocabulary files, relative to the directory in the TOKENIZER_DIR environment variable.
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

# Mask of the bytes that can end a UTF-8 whitespace character. A space after any other byte starts a new word.
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)

# Batch sizes: distinct words per tokenizer call, and word occurrences per matrix product.
_WORD_BATCH_SIZE = 10_000
_ENTRY_BATCH_SIZE = 50_000

_COUNT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
_DOCUMENT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
)


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _to_struct_array(**fields: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values, pa.int32()) for values in fields.values()], list(fields)
    )


class _TokenizerPair:
    """Tokenizers A and B, with an id-to-bytes lookup table for each in `spellings`."""

    def __init__(self, byte_level: bytes, piece_model: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_buffer(byte_level)
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()

        # Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to code points from U+0100 up.
        remapped_bytes = [
            byte
            for byte in range(256)
            if not chr(byte).isprintable() or byte == ord(" ")
        ]
        char_to_byte = {256 + index: byte for index, byte in enumerate(remapped_bytes)}
        a_tokens = (
            self.a.id_to_token(token_id) or ""
            for token_id in range(self.a.get_vocab_size())
        )
        a_bytes = [
            token.translate(char_to_byte).encode("latin-1", "replace")
            for token in a_tokens
        ]
        b_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if self.b.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in enumerate(
                self.b.id_to_piece(list(range(len(self.b))))
            )
        ]
        self.spellings = pa.array(a_bytes, pa.binary()), pa.array(b_bytes, pa.binary())

        config = json.loads(byte_level)
        splits_words = (config["pre_tokenizer"] or {}).get("use_regex") and not config[
            "normalizer"
        ]
        self.keep_words_apart = bool(splits_words) and not any(
            b" " in piece.lstrip(b" ") for piece in b_bytes
        )

    def encode(self, words: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the A and B ids of space-prefixed words. Both are empty if either fails to round-trip the word."""
        texts = [word.decode(errors="replace") for word in words.to_pylist()]
        a_ids = [
            encoding.ids
            for encoding in self.a.encode_batch_fast(texts, add_special_tokens=False)
        ]
        b_ids = self.b.encode([text[1:] for text in texts], num_threads=1)
        id_arrays = [pa.array(ids, pa.list_(pa.int32())) for ids in (a_ids, b_ids)]
        a_decoded, b_decoded = (
            pc.binary_join(
                _to_list_array(ids.offsets, token_bytes.take(ids.values)), b""
            )
            for ids, token_bytes in zip(id_arrays, self.spellings)
        )
        is_lossless = pc.and_(pc.equal(a_decoded, words), pc.equal(b_decoded, words))
        return tuple(
            pc.if_else(is_lossless, ids, pa.scalar([], ids.type)) for ids in id_arrays
        )


class _Alignment:
    """Overlaps, groups and links between two tokenizations of a batch of strings. Token indices are batch-wide."""

    def __init__(
        self, tokenizers: _TokenizerPair, a_ids: pa.ListArray, b_ids: pa.ListArray
    ):
        self.a_starts, self.b_starts = (
            lengths_to_offsets(ids.value_lengths().to_numpy()) for ids in (a_ids, b_ids)
        )
        self.a_ids = a_ids.flatten().to_numpy()
        self.b_ids = b_ids.flatten().to_numpy()
        self.a_offsets, self.b_offsets = (
            lengths_to_offsets(pc.binary_length(token_bytes).to_numpy()[ids])
            for ids, token_bytes in zip((self.a_ids, self.b_ids), tokenizers.spellings)
        )
        a_bytes = IncidenceMatrix.of_runs(self.a_offsets)
        b_bytes = IncidenceMatrix.of_runs(self.b_offsets)
        self.overlaps, self.shared_bytes = a_bytes.times(b_bytes.transposed())

        # Overlaps are monotonic in both indices, so a group starts at each that shares no token with the previous one.
        a_indices = self.overlaps.rows
        b_indices = self.overlaps.columns
        is_group_start = (np.diff(a_indices, prepend=-1) > 0) & (
            np.diff(b_indices, prepend=-1) > 0
        )
        self.a_members, self.b_members = (
            IncidenceMatrix.of_runs(np.append(indices[is_group_start], len(ids)))
            for indices, ids in ((a_indices, self.a_ids), (b_indices, self.b_ids))
        )
        self.group_starts = np.searchsorted(self.a_members.starts, self.a_starts)

    def linked_ids(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the id pairs of all groups, the link count of each pair, and each string's offset into the pairs.

        Ids are deduplicated within each group before the product. In a long run of one syllable, the tokenizers may
        never share a boundary, which yields a single group with billions of links but only a few distinct pairs.
        """
        (a_distinct, a_counts), (b_distinct, b_counts) = (
            members.times(
                IncidenceMatrix(np.arange(len(ids) + 1), ids, ids.max(initial=0) + 1)
            )
            for members, ids in (
                (self.a_members, self.a_ids),
                (self.b_members, self.b_ids),
            )
        )
        links, _ = (
            IncidenceMatrix.of_runs(a_distinct.starts)
            .transposed()
            .times(IncidenceMatrix.of_runs(b_distinct.starts))
        )
        a = links.rows
        b = links.columns
        starts = links.starts[a_distinct.starts[self.group_starts]]
        return (
            a_distinct.columns[a] << 32 | b_distinct.columns[b],
            a_counts[a] * b_counts[b],
            starts,
        )

    def summaries(self) -> pa.RecordBatch:
        """Return each string's counts, id `pairs` with their `repeats`, and `groups` as `a1,a2|b1;a3|b2,b3;`."""
        a_joined, b_joined = (
            pc.binary_join(
                _to_list_array(members.starts, pa.array(ids).cast(pa.string())), ","
            )
            for members, ids in (
                (self.a_members, self.a_ids),
                (self.b_members, self.b_ids),
            )
        )
        groups = _to_list_array(
            self.group_starts,
            pc.binary_join_element_wise(a_joined, "|", b_joined, ";", ""),
        )
        pairs, link_counts, pair_starts = self.linked_ids()
        counts = map(
            np.diff,
            (
                self.a_starts,
                self.b_starts,
                self.group_starts,
                lengths_to_offsets(link_counts)[pair_starts],
            ),
        )
        serialized_groups = pc.binary_join(groups, "").cast(pa.large_binary())
        columns = [
            *counts,
            _to_list_array(pair_starts, pairs),
            _to_list_array(pair_starts, link_counts),
            serialized_groups,
        ]
        return pa.record_batch(columns, [*_COUNT_COLUMNS, "pairs", "repeats", "groups"])

    def details(self, list_links: bool) -> dict[str, pa.ListArray]:
        """Return each string's tokens, overlaps and optionally links, with all positions relative to that string."""

        def repeat_base_offsets(
            base_offsets: np.ndarray, starts: np.ndarray
        ) -> np.ndarray:
            return np.repeat(base_offsets[:-1], np.diff(starts))

        def build_tokens(
            starts: np.ndarray,
            ids: np.ndarray,
            offsets: np.ndarray,
            members: IncidenceMatrix,
        ) -> pa.ListArray:
            byte_base = repeat_base_offsets(offsets[starts], starts)
            group_base = repeat_base_offsets(self.group_starts, starts)
            spans = {"start": offsets[:-1] - byte_base, "end": offsets[1:] - byte_base}
            return _to_list_array(
                starts,
                _to_struct_array(id=ids, **spans, group=members.rows - group_base),
            )

        def build_index_pairs(
            matrix: IncidenceMatrix, **extra_fields: np.ndarray
        ) -> pa.ListArray:
            starts = matrix.starts[self.a_starts]
            a_base = repeat_base_offsets(self.a_starts, starts)
            b_base = repeat_base_offsets(self.b_starts, starts)
            return _to_list_array(
                starts,
                _to_struct_array(
                    a=matrix.rows - a_base, b=matrix.columns - b_base, **extra_fields
                ),
            )

        return {
            "a_tokens": build_tokens(
                self.a_starts, self.a_ids, self.a_offsets, self.a_members
            ),
            "b_tokens": build_tokens(
                self.b_starts, self.b_ids, self.b_offsets, self.b_members
            ),
            "overlaps": build_index_pairs(self.overlaps, bytes=self.shared_bytes),
        } | (
            {
                "links": build_index_pairs(
                    self.a_members.transposed().times(self.b_members)[0]
                )
            }
            if list_links
            else {}
        )


def _dictionary_encode_words(
    texts: list[bytes], at_spaces: bool
) -> tuple[IncidenceMatrix, pa.Array]:
    """Split texts into space-prefixed words. Return each text's word indices in order, and the word dictionary."""
    data = b"".join(chain.from_iterable((b" ", text) for text in texts if text))
    text_offsets = lengths_to_offsets([len(text) + bool(text) for text in texts])
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        at_spaces
        & (byte_values[1:] == ord(" "))
        & ~_IS_WHITESPACE_END_BYTE[byte_values[:-1]]
    )
    # Keep a trailing space with the preceding word, since B emits no token for the empty string after it.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    words = words.dictionary_encode()
    return (
        IncidenceMatrix(
            np.searchsorted(word_offsets, text_offsets),
            words.indices.to_numpy(),
            len(words.dictionary),
        ),
        words.dictionary,
    )


def _tokenize(
    tokenizers: _TokenizerPair, texts: list[bytes]
) -> tuple[IncidenceMatrix, pa.Table]:
    """Return each text's words and each word's ids (`a`, `b`). A text has no words if any fails to round-trip."""
    text_words, words = _dictionary_encode_words(texts, tokenizers.keep_words_apart)
    word_batches = (
        words[start : start + _WORD_BATCH_SIZE]
        for start in range(0, len(words) + 1, _WORD_BATCH_SIZE)
    )
    ids = pa.concat_tables(
        pa.table(tokenizers.encode(batch.cast(pa.binary())), ["a", "b"])
        for batch in word_batches
    )
    is_lossless = text_words.add_up(pc.list_value_length(ids["a"]).to_numpy() == 0) == 0
    lengths = np.diff(text_words.starts)
    return (
        IncidenceMatrix(
            lengths_to_offsets(lengths * is_lossless),
            text_words.columns[np.repeat(is_lossless, lengths)],
            len(words),
        ),
        ids,
    )


def _iter_text_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Yield document ids and texts in blocks of about `block_bytes`, without splitting any text."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids.append(doc_id)
            texts.append(text.as_py() or b"")
            size += len(texts[-1]) + 256
            if size >= block_bytes:
                yield pa.array(ids, pa.int64()), texts
                ids, texts, size = [], [], 0
    if texts:
        yield pa.array(ids, pa.int64()), texts


def _prepare_alignment_inputs(
    docs: DataFrame, byte_level: str | None, pieces: str | None
) -> tuple[DataFrame, Broadcast]:
    """Select `doc_id` and `text`, and broadcast both vocabulary files so that executors need no local copy."""
    paths = [
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], name)
        for path, name in ((byte_level, BYTE_LEVEL_FILE), (pieces, PIECE_FILE))
    ]
    texts_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("binary").alias("text"),
    )
    return texts_df, docs.sparkSession.sparkContext.broadcast(
        [path.read_bytes() for path in paths]
    )


def align_tokens(
    docs: DataFrame,
    byte_level: str | None = None,
    pieces: str | None = None,
    list_links: bool = False,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Align each text's tokens using the vocabulary files `byte_level` (A) and `pieces` (B), without a shuffle.

    Returns `doc_id`, `a_tokens`, `b_tokens` and `overlaps`. Each token has an `id`, a `group`, and `start` and `end`
    byte offsets into the space-prefixed text. `overlaps` reference tokens by zero-based indices `a` and `b`. Groups
    imply the links; `list_links` also materializes them as `links`, which is quadratic in the group size.

    Special tokens are treated as plain text. All lists are empty if the text is null or empty, or if either tokenizer
    fails to round-trip it. Rows are aligned independently and in full, regardless of id or length, and other columns
    are ignored. Empty input produces no rows. `block_bytes` does not affect the result.
    """
    texts_df, vocab_broadcast = _prepare_alignment_inputs(docs, byte_level, pieces)
    tokens_type = "array<struct<id: int, start: int, end: int, group: int>>"
    schema = f"doc_id long, a_tokens {tokens_type}, b_tokens {tokens_type}, overlaps array<struct<a: int, b: int, bytes: int>>"

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _TokenizerPair(*vocab_broadcast.value)
        for doc_ids, block in _iter_text_blocks(batches, block_bytes):
            text_words, word_ids = _tokenize(tokenizers, block)
            word_ids = [ids.combine_chunks() for ids in word_ids.columns]
            for row_slice in text_words.bands(_ENTRY_BATCH_SIZE):
                ids_per_occurrence = (ids.take(row_slice.columns) for ids in word_ids)
                ids_per_text = (
                    _to_list_array(ids.offsets.take(row_slice.starts), ids.values)
                    for ids in ids_per_occurrence
                )
                details = _Alignment(tokenizers, *ids_per_text).details(list_links)
                yield pa.record_batch({"doc_id": doc_ids[: row_slice.height]} | details)
                doc_ids = doc_ids[row_slice.height :]

    return texts_df.mapInArrow(
        align_partition,
        f"{schema}, links array<struct<a: int, b: int>>" if list_links else schema,
    )


def _summarise_block(
    tokenizers: _TokenizerPair, doc_ids: pa.Array, texts: list[bytes]
) -> pa.RecordBatch:
    """Summarise a block as one row: `documents`, id `pairs`, their document counts (`holders`) and `matrices`."""
    text_words, word_ids = _tokenize(tokenizers, texts)
    id_chunks = zip(word_ids["a"].chunks, word_ids["b"].chunks)
    word_summaries = pa.concat_batches(
        [_Alignment(tokenizers, *id_arrays).summaries() for id_arrays in id_chunks]
    )
    pairs = word_summaries["pairs"].flatten().dictionary_encode()
    pair_starts = lengths_to_offsets(word_summaries["pairs"].value_lengths().to_numpy())
    link_counts = word_summaries["repeats"].flatten().to_numpy()
    word_pairs = IncidenceMatrix(
        pair_starts, pairs.indices.to_numpy(), len(pairs.dictionary)
    )

    doc_counts = np.zeros(word_pairs.width, np.int64)
    digests = []
    serialized_lengths = pc.binary_length(word_summaries["groups"]).to_numpy()
    for row_slice in text_words.bands(_ENTRY_BATCH_SIZE):
        doc_counts += np.bincount(
            row_slice.times(word_pairs)[0].columns, minlength=word_pairs.width
        )
        serialized_groups = (
            word_summaries["groups"].take(row_slice.columns).buffers()[2]
        )
        spans = pairwise(
            lengths_to_offsets(row_slice.add_up(serialized_lengths)).tolist()
        )
        digests += [
            (
                sha256(serialized_groups[start : end - 1]).hexdigest()
                if end > start
                else ""
            )
            for start, end in spans
        ]

    counts = (
        text_words.add_up(word_summaries[name].to_numpy()) for name in _COUNT_COLUMNS
    )
    documents = pa.StructArray.from_arrays(
        [doc_ids, *counts, digests], ["doc_id", *_COUNT_COLUMNS, "groups_sha256"]
    )
    matrices = pa.array(
        map(pack_integers, (*text_words[:2], *word_pairs[:2], link_counts)), pa.binary()
    )
    columns = {
        "documents": documents,
        "pairs": pairs.dictionary,
        "holders": doc_counts,
        "matrices": matrices,
    }
    return pa.record_batch(
        {
            name: _to_list_array([0, len(values)], values)
            for name, values in columns.items()
        }
    )


def count_links(
    docs: DataFrame,
    byte_level: str | None = None,
    pieces: str | None = None,
    block_bytes: int = 16 << 20,
) -> tuple[DataFrame, DataFrame]:
    """Align all texts and compute the document frequency of each linked id pair. Return (pairs, documents).

    Pairs have `a_id`, `b_id`, `count` and `is_best`, which marks the highest count for each A id, including ties.
    Documents have `doc_id`, token counts (`n_a`, `n_b`), `n_groups`, `n_links`, `n_best` (links whose pair is best),
    `count_sum` (pair counts summed over links), and `groups_sha256`, a digest of the ids as `a1,a2|b1;a3|b2,b3`.

    Texts are aligned as in `align_tokens`; a text without tokens gets zeros and an empty digest. Every row counts as a
    document and gets a result, even with a null or duplicate id. Texts are tokenized once and never shuffled. Pairs
    are pre-aggregated per block, so a pair that occurs in every document does not become a hot key.
    """
    texts_df, vocab_broadcast = _prepare_alignment_inputs(docs, byte_level, pieces)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizers = _TokenizerPair(*vocab_broadcast.value)
        return (
            _summarise_block(tokenizers, *block)
            for block in _iter_text_blocks(batches, block_bytes)
        )

    schema = f"documents array<struct<{_DOCUMENT_SCHEMA}>>, pairs array<long>, holders array<long>, matrices array<binary>"
    blocks_df = store_blocks(texts_df.mapInArrow(summarise_partition, schema))
    block_pairs_df = blocks_df.select(
        "block", F.posexplode(F.arrays_zip("pairs", "holders"))
    ).select("block", "pos", F.col("col.pairs").alias("pair"), "col.holders")
    pairs_df = (
        block_pairs_df.groupBy("pair")
        .agg(F.sum("holders").alias("count"))
        .withColumns(
            {
                "a_id": F.shiftright("pair", 32).cast("int"),
                "b_id": F.pmod("pair", 1 << 32).cast("int"),
            }
        )
        # Each window partition is bounded by the size of B's vocabulary.
        .withColumn(
            "is_best", F.col("count") == F.max("count").over(Window.partitionBy("a_id"))
        )
        .checkpoint()
    )
    block_pair_stats_df = (
        block_pairs_df.join(pairs_df, "pair")
        .groupBy("block")
        .agg(F.collect_list(F.struct("pos", "count", "is_best")).alias("answers"))
    )

    def add_pair_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            pair_stats = block["answers"].values.sort(by="pos")
            *csr_arrays, link_counts = map(unpack_integers, block["matrices"].as_py())
            word_pairs = IncidenceMatrix(*csr_arrays[2:], len(pair_stats))
            text_words = IncidenceMatrix(*csr_arrays[:2], word_pairs.height)
            documents = pa.RecordBatch.from_struct_array(block["documents"].values)
            for name, field in (("n_best", "is_best"), ("count_sum", "count")):
                word_totals = word_pairs.add_up(
                    pair_stats.field(field).to_numpy(zero_copy_only=False), link_counts
                )
                documents = documents.append_column(
                    name, pa.array(text_words.add_up(word_totals))
                )
            yield documents

    documents_df = (
        blocks_df.join(block_pair_stats_df.hint("merge"), "block", "left")
        .select(
            "documents", "matrices", F.coalesce("answers", F.array()).alias("answers")
        )
        .mapInArrow(add_pair_stats, f"{_DOCUMENT_SCHEMA}, n_best long, count_sum long")
        .select("doc_id", *_COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256")
    )
    return pairs_df.select("a_id", "b_id", "count", "is_best"), documents_df


def tokenizer_agreement(
    spark: SparkSession,
    data_dir: str,
    byte_level: str | None = None,
    pieces: str | None = None,
) -> DataFrame:
    """Report each document's token alignment statistics and how frequent its token pairs are in the corpus."""
    return count_links(
        spark.read.parquet(f"{data_dir}/documents.parquet"), byte_level, pieces
    )[1]
