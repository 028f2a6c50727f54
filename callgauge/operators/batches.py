"""Limit Python worker memory by capping the Arrow batch size and releasing freed memory to the OS."""

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches at about `BATCH_BYTES`, unless the session already sets a limit. Rows are never split.

    Both the JVM and the Python worker hold several off-heap copies of a batch, and retain that memory afterwards.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def release_freed_memory() -> None:
    """Release the memory of freed Arrow and NumPy arrays to the OS. For use on executors.

    Workers are reused across tasks and retain that memory for future arrays. Python objects cannot reuse it, so a
    task that allocates many of them would otherwise add its peak usage to that of earlier tasks.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
