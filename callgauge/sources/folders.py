"""Checkpoint and versioned output directories, on any file system that Spark supports.

Jobs never overwrite or delete data. Each run writes its tables to a new version directory alongside the older ones,
such as `board/v0000000002-1a2b3c4d/`. Readers only use versions whose last table has Spark's `_SUCCESS` marker,
so a run replaces an output atomically and an interrupted run has no visible effect. Concurrent writes under the
same root directory are not supported.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Ensure that `checkpoint()` has a directory shared by all executors, and return that directory.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if context.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="callgauge-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory, for intermediate tables and outputs with no destination."""
    return f"{ensure_checkpoint_dir(spark)}/callgauge/{uuid.uuid4().hex}"


def _list_version_dirs(
    spark: SparkSession, root: str, suffix: str = ""
) -> dict[int, str]:
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/v{'[0-9]' * 10}-*{suffix}")
    statuses = (
        pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
        or []
    )
    version_dirs = sorted(
        status.getPath().toString().removesuffix(suffix) for status in statuses
    )
    return {
        int(path.rpartition("/v")[2].partition("-")[0]): path for path in version_dirs
    }


def new_version_path(
    spark: SparkSession, root: str | None, version: int | None = None
) -> str:
    """Return a new version path under `root` for this run's output, or a scratch path if `root` is None.

    `version` defaults to the next version number. A retry of the same version gets its own directory.
    """
    if root is None:
        return new_scratch_path(spark)
    if version is None:
        version = max(_list_version_dirs(spark, root), default=0) + 1
    return f"{root}/v{version:010d}-{uuid.uuid4().hex[:8]}"


def list_completed_versions(
    spark: SparkSession, root: str, table: str
) -> dict[int, str]:
    """Return the directories under `root` where `table` was fully written, keyed by version, oldest first."""
    return _list_version_dirs(spark, root, f"/{table}/_SUCCESS")
