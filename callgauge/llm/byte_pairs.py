"""Encode texts to token ids with a byte-level BPE vocabulary, and decode them back.

Byte-pair encoding is defined by repeatedly merging the adjacent pair whose merged token has the lowest rank. Two
tokens are *compatible* if their concatenated bytes encode to exactly those two tokens. Of all possible tokenizations
of a text, the BPE result is the only one in which every adjacent pair is compatible. The encoder therefore never
merges: it greedily takes the longest token compatible with the previous one, and backtracks at dead ends. No position
is entered twice, so it runs in linear time, even on a word of a million characters.

Longest-prefix matching uses the trie of a pyahocorasick automaton. It matches characters, so bytes are decoded as
Latin-1, which has one character per byte. Rows are processed without a shuffle; only the vocabulary is broadcast.
"""

import base64
import math
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import sha256
from itertools import count

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.llm.words import iter_text_slices
from callgauge.operators.batches import release_freed_memory

# Pre-tokenization pattern for the 50k vocabularies: contractions, words, numbers, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Number of token pairs cached per task, and size of the text slices within which pieces are deduplicated.
_PAIR_CACHE_SIZE = 1 << 17
_SLICE_BYTES = 4 << 20
# Below this many pieces, the overhead of a vectorized step outweighs its benefit.
_MIN_VECTORIZED_PIECES = 32
_MAX_VOCABULARY_BYTES = 64 << 20


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a vocabulary with one Base64 token and its rank per line. Defaults to the 50k file in `TOKENIZER_DIR`."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    if os.path.getsize(path) > _MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is too large for a vocabulary that every executor has to hold"
        )
    with open(path, "rb") as lines:
        entries = (line.rstrip().rpartition(b" ") for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, _, rank in entries}


def _find_last_merges(ranks: dict[str, int]) -> dict[str, tuple[str, str]]:
    """Map each token reachable by merging to the pair that is merged last when encoding its bytes."""
    last_merges = {}
    for token, rank in ranks.items():
        parts = list(token)
        while len(parts) > 2:
            pair_ranks = [
                ranks.get(left + right, math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            merge_index = pair_ranks.index(min(pair_ranks))
            if pair_ranks[merge_index] == math.inf:
                break
            if pair_ranks[merge_index] > rank:
                raise ValueError(
                    f"token {rank} is built from a later one, so the ranks are not an order of merges"
                )
            parts[merge_index : merge_index + 2] = [
                parts[merge_index] + parts[merge_index + 1]
            ]
        if len(parts) == 2:
            last_merges[token] = tuple(parts)
    return last_merges


def _build_tables(ranks: dict[bytes, int]) -> dict:
    """Build the lookup tables for `_Encoder`. A token's id is its rank, and -1 means no token."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
    last_merges = _find_last_merges(ids)

    # Insert shorter tokens first, so that `longest` maps each trie path to the longest token that is a prefix of it.
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    longest = {"": -1}
    lengths, shorter = np.zeros((2, max(ids.values()) + 1), np.int64)
    for token in sorted([*map(chr, range(256)), *last_merges], key=len):
        automaton.add_word(token, ids[token])
        for end in range(1, len(token)):
            longest.setdefault(token[:end], longest[token[: end - 1]])
        longest[token], lengths[ids[token]], shorter[ids[token]] = (
            ids[token],
            len(token),
            longest[token[:-1]],
        )
    return {
        "ids": ids,
        "halves": {
            ids[token]: (ids[left], ids[right])
            for token, (left, right) in last_merges.items()
        },
        "automaton": automaton,
        "longest": longest,
        "lengths": lengths,
        "shorter": shorter,
    }


def _is_compatible_pair(
    ids: dict[str, int], spellings: dict[int, str], halves: dict[int, tuple], pair: int
) -> bool:
    """Return whether the token in the low 32 bits of `pair` can follow the token in the high bits."""
    left, right = divmod(pair, 1 << 32)
    # Undo the merges at the token boundary, latest first. The pair is incompatible if a merge across the boundary
    # ever ranks before the merges that consumed the two adjacent tokens. On ties, the leftmost merge wins.
    left_merge_rank = right_merge_rank = math.inf
    while left >= 0:
        boundary_rank = ids.get(spellings[left] + spellings[right], math.inf)
        if boundary_rank < left_merge_rank and boundary_rank <= right_merge_rank:
            return False
        if left in halves and (left > right or right not in halves):
            left, left_merge_rank = halves[left][1], left
        elif right in halves:
            right, right_merge_rank = halves[right][0], right
        else:
            break
    return True


class _Encoder:
    """Encodes pieces (matches of the split pattern). One instance serves a task and caches pair compatibility."""

    def __init__(self, ids, halves, automaton, longest, lengths, shorter):
        self.ids = ids
        self.automaton = automaton
        self.longest = longest
        self.lengths = lengths
        self.shorter = shorter
        self.reach = int(lengths.max())
        id_to_token = {rank: token for token, rank in ids.items()}
        self.compatible = lru_cache(_PAIR_CACHE_SIZE)(
            partial(_is_compatible_pair, ids, id_to_token, halves)
        )

    def _longest_matches(
        self, text: str, positions: list[int], ends: list[int]
    ) -> list[int]:
        max_length = self.reach
        longest = self.longest
        prefix_length = self.automaton.longest_prefix
        lookaheads = [
            text[start : end if end < start + max_length else start + max_length]
            for start, end in zip(positions, ends)
        ]
        return [
            longest[lookahead[: prefix_length(lookahead)]] for lookahead in lookaheads
        ]

    def encode(self, pieces: list[str]) -> pa.ListArray:
        """Return the ids of each piece. As in other encoders, a piece in the vocabulary becomes a single token."""
        pieces = [piece.encode().decode("latin-1") for piece in pieces]
        text = " ".join(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(sizes + 1) - sizes - 1
        # For each position in the text, the token that starts there and the token that ends there.
        token_at, prev_token = np.full((2, len(text) + 1), -1, np.int32)
        token_at[starts[sizes > 0]] = [
            self.ids.get(piece, -1) for piece in pieces if piece
        ]
        is_pending = (token_at[starts] < 0) & (sizes > 0)
        positions, ends = starts[is_pending], (starts + sizes)[is_pending]
        tokens = np.array(
            self._longest_matches(text, positions.tolist(), ends.tolist()), np.int64
        )

        # Vectorized step over all pending pieces: accept the token, try the next shorter one, or backtrack if none.
        while len(positions) > _MIN_VECTORIZED_PIECES:
            pairs = pc.dictionary_encode(
                prev_token[positions].astype(np.int64) << 32 | tokens
            )
            is_compatible = np.array(
                list(map(self.compatible, pairs.dictionary.to_numpy().tolist()))
            )[pairs.indices]
            token_at[positions[is_compatible]] = tokens[is_compatible]
            positions[is_compatible] += self.lengths[tokens[is_compatible]]
            prev_token[positions[is_compatible]] = tokens[is_compatible]
            tokens, is_pending = self.shorter[tokens], positions < ends
            positions, ends, tokens, is_compatible = (
                values[is_pending]
                for values in (positions, ends, tokens, is_compatible)
            )
            tokens[is_compatible] = self._longest_matches(
                text, positions[is_compatible].tolist(), ends[is_compatible].tolist()
            )
            while (needs_backtrack := tokens < 0).any():
                rejected = prev_token[positions[needs_backtrack]]
                positions[needs_backtrack] -= self.lengths[rejected]
                token_at[positions[needs_backtrack]], tokens[needs_backtrack] = (
                    -1,
                    self.shorter[rejected],
                )

        # Finish the few remaining long pieces with a scalar version of the same loop.
        for position, end, token in zip(
            positions.tolist(), ends.tolist(), tokens.tolist()
        ):
            while position < end:
                if token < 0:
                    rejected = prev_token[position]
                    position -= self.lengths[rejected]
                    token_at[position], token = -1, self.shorter[rejected]
                elif self.compatible(int(prev_token[position]) << 32 | int(token)):
                    token_at[position] = prev_token[position + self.lengths[token]] = (
                        token
                    )
                    position += self.lengths[token]
                    (token,) = self._longest_matches(text, [position], [end])
                else:
                    token = self.shorter[token]

        token_starts = np.flatnonzero(token_at >= 0)
        offsets = np.searchsorted(token_starts, np.append(starts, len(token_at)))
        return pa.ListArray.from_arrays(
            offsets, token_at[token_starts].astype(np.int32)
        )


def _encode_slices(
    column: pa.Array, encoder: _Encoder, pattern: str
) -> Iterator[pa.ListArray]:
    """Yield the token ids for a text column, one slice of texts at a time."""
    split = regex.compile(pattern).findall
    for texts in iter_text_slices(column, _SLICE_BYTES):
        # Deduplicate pieces so that each distinct piece is encoded once.
        piece_to_index = defaultdict(count().__next__)
        pieces_per_text = (
            split(text.decode(errors="replace"), concurrent=False) for text in texts
        )
        piece_indices = [
            np.fromiter(map(piece_to_index.__getitem__, pieces), np.int32, len(pieces))
            for pieces in pieces_per_text
        ]
        ids = encoder.encode(list(piece_to_index)).take(np.concatenate(piece_indices))
        yield pa.ListArray.from_arrays(
            ids.offsets.to_numpy()[np.cumsum([0, *map(len, piece_indices)])], ids.values
        )


def _build_decode_table(ranks: dict[bytes, int]) -> pa.Array:
    """Build the id-to-bytes lookup table, with a trailing null entry as the sentinel for unknown ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
    )


def _decode_lists(id_lists: pa.Array, decode_table: pa.Array) -> pa.Array:
    """Decode each list of token ids to bytes."""
    decoded, unknown_id = [], len(decode_table) - 1
    for start in range(0, len(id_lists), 256):
        batch = id_lists.slice(start, 256)
        ids = np.minimum(
            batch.flatten().fill_null(unknown_id).to_numpy().view(np.uint32), unknown_id
        )
        offsets = np.append(0, np.cumsum(batch.value_lengths().fill_null(0)))
        decoded.append(
            pc.binary_join(
                pa.ListArray.from_arrays(
                    offsets, decode_table.take(ids), mask=batch.is_null()
                ),
                b"",
            )
        )
    return pa.chunked_array(decoded, pa.binary()).combine_chunks()


def encode_texts(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add a `token_ids` column with the BPE encoding of `text`. Each match of `pattern` is encoded separately.

    Special tokens are treated as plain text. A null or empty text yields no ids, and long texts are never truncated.
    Rows are encoded independently, so duplicate rows and empty input need no special handling. Other columns pass
    through, and an existing `token_ids` column is replaced.
    """
    tables_broadcast = docs.sparkSession.sparkContext.broadcast(_build_tables(ranks))

    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_freed_memory()
        encoder = _Encoder(**tables_broadcast.value)
        for column in columns:
            yield pa.concat_arrays(_encode_slices(column, encoder, pattern))
            release_freed_memory()

    # Mark the UDF nondeterministic, or Spark would re-evaluate it for each Python UDF that reads the ids.
    return docs.withColumn(
        "token_ids", encode.asNondeterministic()(F.col("text").cast("string"))
    )


def decode_tokens(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add a `decoded` column with the bytes of `token_ids`, or null if the list is null or has a null or unknown id.

    Other columns pass through, and an existing `decoded` column is replaced.
    """
    decode_table_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        _build_decode_table(ranks)
    )

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode_lists(id_lists, decode_table_broadcast.value)

    return encoded_df.withColumn(
        "decoded", decode(F.col("token_ids").cast("array<int>"))
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of the ids and decoded bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ranks = read_ranks(ranks_path)
    vocab_broadcast = spark.sparkContext.broadcast(
        (_build_tables(ranks), _build_decode_table(ranks))
    )

    # Encode and decode in a single UDF to avoid serializing the ids to the JVM and back.
    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def round_trip(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables, decode_table = vocab_broadcast.value
        encoder = _Encoder(**tables)
        report_type = pa.struct(
            {
                "n_tokens": pa.int64(),
                "ids_sha256": pa.string(),
                "decoded_sha256": pa.string(),
            }
        )
        for column in columns:
            rows = [
                (
                    len(ids),
                    sha256(ids.values.to_numpy().astype("<u4")).hexdigest(),
                    sha256(decoded).hexdigest(),
                )
                for id_lists in _encode_slices(column, encoder, SPLIT_PATTERN)
                for ids, decoded in zip(
                    id_lists, _decode_lists(id_lists, decode_table).to_pylist()
                )
            ]
            yield pa.array(rows, report_type)

    return docs.select(
        "doc_id", round_trip(F.col("text").cast("string")).alias("report")
    ).select("doc_id", "report.*")
