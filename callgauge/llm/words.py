"""Vectorised word tokenisation into NumPy arrays of offsets and 64-bit hashes. For use on executors.

Texts are processed as UTF-8 bytes. Separators are ASCII only, so multi-byte code points are never split.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Odd multipliers with well-distributed bits: 2^64 divided by the golden ratio, and both SplitMix64 finalizer constants.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = 1 << 19
) -> Iterator[list[bytes]]:
    """Yield whole texts in slices of about `slice_bytes` to keep intermediate arrays small. Nulls become empty."""
    buffer, buffered_bytes = [], 0
    for text in texts.cast(pa.large_binary()):
        buffer.append(text.as_py() or b"")
        # Add a fixed per-text overhead, which also bounds the number of texts in a slice.
        buffered_bytes += len(buffer[-1]) + 64
        if buffered_bytes >= slice_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * HASH_MULTIPLIERS[1]
    values ^= values >> 27
    values *= HASH_MULTIPLIERS[2]
    values ^= values >> 31
    return values


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


class Words:
    """A batch of tokenised texts, with words indexed consecutively across the batch.

    `data` holds the texts with separators replaced by spaces; text t starts at `data[offsets[t]]`. Word i is
    `data[starts[i]:ends[i]]` and has hash `hashes[i]`. Text t has `counts[t]` words, starting at index `firsts[t]`.
    Hashes depend on `salt`, so collisions cannot be precomputed for a run that uses a random salt.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes, salt: int = 0):
        self.salt = np.uint64(salt)
        translation_table = bytes.maketrans(separators, b" " * len(separators))
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        in_word = np.frombuffer(self.data, np.uint8) != ord(" ")
        word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = word_bounds[0::2] + 1
        self.ends = word_bounds[1::2] + 1
        text_bounds = np.searchsorted(self.starts, self.offsets)
        self.firsts = text_bounds[:-1]
        self.counts = np.diff(text_bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_beginnings(self.ends - self.starts)

    def between(self, start: int, end: int) -> bytes:
        """Return the words from index `start` to `end` (exclusive), including the spaces between them."""
        return self.data[self.starts[start] : self.ends[end - 1]]

    def hash_beginnings(self, lengths: np.ndarray) -> np.ndarray:
        """Hash the `lengths[i]`-byte prefix of each word i, reading 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        head_blocks = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(head_blocks ^ self.salt) + lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = (
            blocks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(mix64(tail_blocks ^ self.salt) + offsets.view(np.uint64)),
        )
        return mix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each n-gram of `width` words within a single text, in order."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
            self.firsts, window_counts
        )

    def hash_windows(self, window_starts: np.ndarray, width: int) -> np.ndarray:
        """Hash the n-grams of `width` words that start at the given word indices."""
        hashes = self.hashes[window_starts]
        for offset in range(1, width):
            hashes *= HASH_MULTIPLIERS[0]
            hashes += self.hashes[offset:][window_starts]
        return mix64(hashes)
