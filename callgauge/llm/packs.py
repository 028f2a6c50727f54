"""Compute a corpus-wide lookup for every word window without shuffling one row per window.

A corpus has as many windows as words, so one Spark row per window would be many times the size of the text. Instead,
texts are hash-partitioned into *packs* of a few megabytes, and the hash space is range-partitioned into the same
number of *buckets*.

1. Each pack sorts its distinct hashes and sends each bucket the hashes in its range as a single message.
2. Each bucket receives the entries for its hashes from all packs and replies with one number per hash.
3. Each pack sorts the replies by bucket, which realigns them with its sorted hashes.

This limits skew: even a window that makes up a third of the corpus is sent only once per pack. A pack's content
depends only on its rows, so a retried task sends the same messages.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A task needs about 20 times this much memory. Larger packs produce fewer, larger messages.
PACK_BYTES = 6 << 20
MESSAGE_SCHEMA = "pack int, bucket int, entries int, keys binary, facts binary"


def pack_texts(df: DataFrame, pack_bytes: int) -> tuple[DataFrame, int]:
    """Group distinct rows into packs of about `pack_bytes` of `text`. Return a (pack, rows) table and the pack count.

    Rows are deduplicated before the shuffle, so duplicates do not inflate a pack. Above 0.5 TB of text, pack size
    grows with the square root of the corpus size, to 80 MB at 100 TB; otherwise most messages would hold one hash.
    """
    total_bytes = (
        df.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    )
    pack_bytes = max(pack_bytes, 8 * math.isqrt(total_bytes))
    num_packs = max(
        math.ceil(total_bytes / pack_bytes),
        2 * df.sparkSession.sparkContext.defaultParallelism,
    )
    pack_id = F.pmod(F.xxhash64(*df.columns), F.lit(num_packs)).cast("int")
    return (
        df.groupBy(pack_id.alias("pack")).agg(
            F.collect_set(F.struct(*df.columns)).alias("rows")
        ),
        num_packs,
    )


def build_bucket_messages(
    pack_id: int, num_buckets: int, hashes: np.ndarray, payloads: np.ndarray
) -> pa.RecordBatch:
    """Split a pack's sorted `hashes` and their `payloads` into one message per non-empty bucket.

    The upper 32 bits of a hash select the bucket, and only the lower 32 bits are sent as its key. Distinct hashes
    can therefore collide within a bucket, which the caller must tolerate.
    """
    keys = hashes.astype(np.uint32)
    # Group bytes by significance (byte-stream split) so that multi-byte payloads compress well in the shuffle.
    byte_planes = payloads.view(np.uint8).reshape(-1, payloads.itemsize).T
    bucket_ids, entry_counts = np.unique(
        (hashes >> 32) * np.uint64(num_buckets) >> 32, return_counts=True
    )
    slices = [
        slice(end - count, end)
        for end, count in zip(np.cumsum(entry_counts), entry_counts)
    ]
    return pa.record_batch(
        {
            "pack": np.full(len(bucket_ids), pack_id, np.int32),
            "bucket": bucket_ids.astype(np.int32),
            "entries": entry_counts.astype(np.int32),
            "keys": pa.array(
                [keys[bucket_slice].tobytes() for bucket_slice in slices], pa.binary()
            ),
            "facts": pa.array(
                [byte_planes[:, bucket_slice].tobytes() for bucket_slice in slices],
                pa.binary(),
            ),
        }
    )


def process_bucket_messages(
    messages: DataFrame,
    reply_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    output_col: str,
    payload_dtype: DTypeLike = np.int8,
    reply_dtype: DTypeLike = np.uint8,
) -> DataFrame:
    """Apply `reply_fn` to each bucket. Return `pack` and its replies, sorted by bucket, in `output_col`.

    `reply_fn` receives the zero-based key index and the payload of each entry, and returns one reply per entry.
    """
    payload_bytes = np.dtype(payload_dtype).itemsize

    def process_bucket(bucket: pa.Table) -> pa.Table:
        message_ends = np.cumsum(bucket["entries"].to_numpy())
        keys = np.frombuffer(b"".join(bucket["keys"].to_pylist()), np.uint32)
        planes = (
            np.frombuffer(data, np.uint8).reshape(payload_bytes, -1)
            for data in bucket["facts"].to_pylist()
        )
        payloads = np.frombuffer(np.hstack(list(planes)).T.tobytes(), payload_dtype)
        results = reply_fn(np.unique(keys, return_inverse=True)[1], payloads).astype(
            reply_dtype
        )
        replies = pa.array(
            [chunk.tobytes() for chunk in np.split(results, message_ends[:-1])],
            pa.binary(),
        )
        return bucket.select(["pack", "bucket"]).append_column("reply", replies)

    return (
        messages.groupBy("bucket")
        .applyInArrow(process_bucket, "pack int, bucket int, reply binary")
        .groupBy("pack")
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket", "reply")))["reply"].alias(
                output_col
            )
        )
    )
