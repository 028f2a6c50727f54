"""Streaming jobs that incrementally update accuracies, ratings, memory stores and failure rates as log files arrive.

By default a stream processes the available files and stops; with a trigger interval in `every`, it keeps running.
Restarting it with the same `state_dir` resumes from its checkpoint. Late arrivals and duplicate rows do not change the
result. While a stream runs, the matching `live_*` job reads its published output.

The state needed for on-time rows is bounded per key and mostly kept in Spark's state store. To handle rows that arrive
too late for that state, a stream also appends its input to a plain Parquet archive, partitioned by time or by key.
A batch reads only the archive partitions affected by its late rows.

Each micro-batch writes to a version directory under `state_dir` named after its batch id, and reads only earlier
versions. This makes publishing idempotent: a batch that Spark retries after a restart writes the same rows again. The
retry also archives its input a second time, but those rows are handled like any other duplicates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgauge.functions.json_values import ALLOW_DUPLICATE_KEYS
from callgauge.operators.ranking import groups_fit_in_task
from callgauge.plans.arena import UNKNOWN_AGENT
from callgauge.plans.checks import judge_results
from callgauge.plans.memory import (
    WRITE_OPS,
    STORE_KEY,
    to_replay_steps,
    replay_operations,
)
from callgauge.plans.ratings import build_category_games, sequential_elo
from callgauge.plans.testset import list_entries
from callgauge.sources.folders import (
    ensure_checkpoint_dir,
    list_completed_versions,
    new_version_path,
    new_scratch_path,
)
from callgauge.sources.schemas import (
    AGENT_RUNS,
    BATTLES,
    EVAL_CASES,
    MEMORY_OPS,
    MODEL_REGISTRY,
    MODEL_RESULTS,
)
from callgauge.streaming.state import (
    REPAIRS_SCHEMA,
    STORE_CONTENTS_SCHEMA,
    compute_score_deltas,
    apply_store_changes,
)

HOUR_MICROS = 3600 * 10**6
DAY_MICROS = 24 * HOUR_MICROS

# Number of partitions in the memory operations archive, which is hash-partitioned by store key.
STORE_BUCKETS = 64

# Approximate number of test entries per state key in the state that holds their latest verdicts.
ENTRIES_PER_BUCKET = 32

VERDICTS_SCHEMA = "model string, category string, entry_id string, time bigint, write_id bigint, valid boolean"
SCORES_SCHEMA = "model string, category string, correct_count bigint, total_count bigint, accuracy double"
RATINGS_SCHEMA = "category string, stage string, agent string, rating double, battles bigint, horizon bigint"
WINDOWS_SCHEMA = (
    "window_start timestamp, failed_agent string, runs bigint, failures bigint"
)
FEED_SCHEMA = "run_id bigint, feed_no int, ts timestamp, agent string, output string"

# A streaming DataFrame and its `foreachBatch` handler, which receives each micro-batch and its batch id.
Step = tuple[DataFrame, Callable[[DataFrame, int], None]]


def _run_queries(state_dir: str, every: str | None, **steps: Step) -> None:
    """Run streaming queries, each checkpointed under its name: sequentially, or concurrently if `every` is set."""
    queries = []
    try:
        for name, (stream_df, process_batch) in steps.items():
            queries.append(
                stream_df.writeStream.outputMode("update")
                .foreachBatch(process_batch)
                .option("checkpointLocation", f"{state_dir}/{name}")
                .trigger(processingTime=every, availableNow=None if every else True)
                .start()
            )
            if not every:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(1) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()


def _list_version_paths(
    spark: SparkSession, state_dir: str, table: str, before: int | None = None
) -> list[str]:
    """Return the paths of a table's completed versions, oldest first, optionally only those `before` a batch id."""
    versions = list_completed_versions(spark, state_dir, table)
    return [
        f"{version_dir}/{table}"
        for version, version_dir in versions.items()
        if before is None or version < before
    ]


def _get_latest_version_paths(
    spark: SparkSession, state_dir: str, table: str, before: int | None = None
) -> list[str]:
    """Return a list with the path of a table's latest version, optionally `before` a batch id; empty if none exists."""
    return _list_version_paths(spark, state_dir, table, before)[-1:]


def _append_to_archive(
    spark: SparkSession, rows: DataFrame, path: str, **partition: Column
) -> DataFrame:
    """Append rows to the archive at `path` and return the full archive. Filtering on `partition` prunes partitions."""
    rows = rows.withColumns(partition)
    # Range partitioning avoids many small files per partition, while still splitting one that is too large for a task.
    repartitioned = rows.repartitionByRange(*partition, F.xxhash64(*rows.columns))
    repartitioned.write.partitionBy(*partition).mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_or_init_bucket_count(
    spark: SparkSession, state_dir: str, entries: DataFrame
) -> int:
    """Return the number of state buckets for `entries`. It is saved on the first run, since the state depends on it."""
    layout_dir = f"{state_dir}/layout"
    if not _list_version_paths(spark, layout_dir, "buckets"):
        bucket_count_df = entries.agg(
            (F.floor(F.count("*") / ENTRIES_PER_BUCKET) + 1).alias("buckets")
        )
        bucket_count_df.write.parquet(f"{new_version_path(spark, layout_dir)}/buckets")
    return (
        spark.read.schema("buckets bigint")
        .parquet(*_get_latest_version_paths(spark, layout_dir, "buckets"))
        .first()[0]
    )


def stream_category_accuracy(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int = 1000,
    every: str | None = None,
) -> DataFrame:
    """Evaluate model responses as their files arrive, and update the `scores` per model and category after each batch.

    The first query evaluates each micro-batch with the regular batch logic and appends to the `verdicts` log. A second,
    stateful query consumes that log and upserts the verdict for each model and entry only if the write is newer. Scores
    are updated by the delta between old and new verdicts, so earlier files are never reread.
    """
    ensure_checkpoint_dir(spark)
    state_dir = state_dir or new_scratch_path(spark)
    entries = list_entries(
        spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    )
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )
    stream_reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # Set this up front: a streaming query copies the session config at startup, before the first response is parsed.
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)

    def write_verdicts(batch_df: DataFrame, _: int) -> None:
        answered_entries = entries.join(
            batch_df.select("entry_id").distinct(), "entry_id", "left_semi"
        )
        batch_verdicts = judge_results(batch_df, answered_entries, registry).select(
            "model",
            "category",
            "entry_id",
            F.unix_micros("written_at").alias("time"),
            "write_id",
            "valid",
        )
        batch_verdicts.hint("rebalance").write.mode("append").parquet(
            f"{state_dir}/verdicts"
        )

    def update_scores(batch_df: DataFrame, batch_id: int) -> None:
        previous_scores = spark.read.schema(SCORES_SCHEMA).parquet(
            *_get_latest_version_paths(spark, state_dir, "scores", batch_id)
        )
        updated_scores = (
            batch_df.unionByName(previous_scores.drop("accuracy"))
            .groupBy("model", "category")
            .agg(
                F.sum("correct_count").alias("correct_count"),
                F.sum("total_count").alias("total_count"),
            )
            .withColumn("accuracy", F.col("correct_count") / F.col("total_count"))
        )
        updated_scores.write.parquet(
            f"{new_version_path(spark, state_dir, batch_id)}/scores"
        )

    responses = stream_reader.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet*"
    )
    verdicts = stream_reader.schema(VERDICTS_SCHEMA).parquet(f"{state_dir}/verdicts*")
    score_deltas = compute_score_deltas(
        verdicts, _get_or_init_bucket_count(spark, state_dir, entries)
    )
    _run_queries(
        state_dir,
        every,
        judging=(responses, write_verdicts),
        scoring=(score_deltas, update_scores),
    )
    return live_category_accuracy(spark, state_dir)


def live_category_accuracy(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read the latest scores published by `stream_category_accuracy`."""
    return spark.read.schema(SCORES_SCHEMA).parquet(
        *_get_latest_version_paths(spark, state_dir, "scores")
    )


def stream_elo(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int = 1000,
    every: str | None = None,
    usual_lateness_hours: float = 6.0,
) -> DataFrame:
    """Compute agent Elo ratings per category as votes arrive, publishing `ratings` after each batch.

    Late votes are applied in event-time order. To support this, ratings are also snapshotted (stage `settled`) at a
    `horizon` that trails the latest vote by `usual_lateness_hours`, and the last snapshot of each day is retained. Each
    batch replays a category from the last snapshot before its earliest new vote. Ratings are stored in a table rather
    than in keyed state, because a category can have more games than a single task should process.
    """
    ensure_checkpoint_dir(spark)
    state_dir = state_dir or new_scratch_path(spark)
    stream_reader = spark.readStream.schema(BATTLES).option(
        "maxFilesPerTrigger", files_per_batch
    )
    lateness_micros = round(usual_lateness_hours * HOUR_MICROS)
    horizon = F.col("horizon")
    stage = F.explode(F.lit(["live", "settled"]))
    pool_key = F.concat_ws(":", "stage", "category")

    def to_epoch_day(micros_col: str) -> Column:
        return F.floor(F.col(micros_col) / DAY_MICROS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ratings = spark.read.schema(RATINGS_SCHEMA).parquet(
            *_get_latest_version_paths(spark, state_dir, "ratings", batch_id)
        )
        snapshots = ratings.filter(F.col("stage") == "settled")
        new_games = build_category_games(batch_df).checkpoint()
        archive = _append_to_archive(
            spark, new_games, f"{state_dir}/games", day=to_epoch_day("time")
        )

        # For each category with new games, find the horizon to `resume` from (null for a full replay) and the `next` one.
        replay_ranges = (
            new_games.groupBy(F.col("pool").alias("category"))
            .agg(F.min("time").alias("earliest"), F.max("time").alias("newest"))
            .join(
                snapshots.select("category", "horizon").distinct(), "category", "left"
            )
            .groupBy("category")
            .agg(
                F.max(F.when(horizon <= F.col("earliest"), horizon)).alias("resume"),
                F.max(F.greatest(horizon, F.col("newest") - lateness_micros)).alias(
                    "next"
                ),
            )
            .checkpoint()
        )
        start_day = replay_ranges.agg(
            F.when(F.count("resume") == F.count("*"), F.min(to_epoch_day("resume")))
        ).first()[0]
        games = (
            (
                archive
                if start_day is None
                else archive.filter(F.col("day") >= start_day)
            )
            .withColumnRenamed("pool", "category")
            .join(
                (
                    F.broadcast(replay_ranges)
                    if groups_fit_in_task(replay_ranges)
                    else replay_ranges
                ),
                "category",
            )
            .filter(F.col("resume").isNull() | (F.col("time") >= F.col("resume")))
            .distinct()
            .withColumn("stage", stage)
            .filter((F.col("stage") == "live") | (F.col("time") < F.col("next")))
            .withColumn("pool", pool_key)
        )
        valid_snapshots = snapshots.join(replay_ranges, "category").filter(
            horizon <= F.col("resume")
        )
        initial_ratings = (
            valid_snapshots.filter(horizon == F.col("resume"))
            .withColumn("stage", stage)
            .withColumns({"pool": pool_key, "player": F.col("agent")})
        )
        stage_and_category = F.split("pool", ":", 2)
        updated_ratings = (
            sequential_elo(games, initial_ratings)
            .withColumns(
                {
                    "stage": stage_and_category[0],
                    "category": stage_and_category[1],
                    "agent": F.col("player"),
                }
            )
            .join(replay_ranges.withColumnRenamed("next", "horizon"), "category")
            .select(*ratings.columns)
        )
        prior_day_snapshots = valid_snapshots.filter(
            to_epoch_day("horizon") < to_epoch_day("next")
        ).select(*ratings.columns)
        retained_ratings = prior_day_snapshots.unionByName(
            ratings.join(replay_ranges, "category", "left_anti")
        )
        updated_ratings.unionByName(retained_ratings).write.parquet(
            f"{new_version_path(spark, state_dir, batch_id)}/ratings"
        )

    votes = stream_reader.parquet(f"{data_dir}/battles.parquet*").select(
        "battle_id", "ts", "agent_a", "agent_b", "rating"
    )
    _run_queries(state_dir, every, progress=(votes, process_batch))
    return live_elo(spark, state_dir)


def live_elo(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read the latest ratings published by `stream_elo`."""
    ratings = spark.read.schema(RATINGS_SCHEMA).parquet(
        *_get_latest_version_paths(spark, state_dir, "ratings")
    )
    return ratings.filter(F.col("stage") == "live").select(
        "category", "agent", "rating", "battles"
    )


def stream_memory_state(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int = 1000,
    every: str | None = None,
    reorder_steps: int = 256,
) -> DataFrame:
    """Apply memory operations as they arrive, publishing the changed `stores` after each batch.

    Each store is keyed state that buffers its last `reorder_steps` operations so that late ones can be reordered. An
    operation older than that buffer may change which of the already compacted operations succeeded. In that case only
    the affected store is replayed from the archive, and the result is fed back into the stream as a repair record,
    which the next batch publishes. Returns the current entries of all stores.
    """
    ensure_checkpoint_dir(spark)
    state_dir = state_dir or new_scratch_path(spark)
    stream_reader = spark.readStream.schema(MEMORY_OPS).option(
        "maxFilesPerTrigger", files_per_batch
    )
    bucket = F.pmod(F.xxhash64(*STORE_KEY), STORE_BUCKETS)

    ops = stream_reader.parquet(f"{data_dir}/memory_ops.parquet*").filter(
        F.col("op").isin(WRITE_OPS)
    )
    ops = ops.withColumn("embedding", F.lit(None).cast("array<float>"))
    repairs = spark.readStream.schema(REPAIRS_SCHEMA).parquet(f"{state_dir}/repairs*")
    updates = apply_store_changes(to_replay_steps(ops), repairs, reorder_steps)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal has_pending_input
        batch_df = batch_df.checkpoint()
        new_ops, updated_stores = batch_df.dropna(subset="op").select(
            *ops.columns
        ), batch_df.filter(F.col("op").isNull())
        archive = _append_to_archive(
            spark, new_ops, f"{state_dir}/operations", bucket=bucket
        )

        repair_requests = updated_stores.dropna(subset="ticket").select(
            *STORE_KEY, "ticket", F.struct("time", "op_id").alias("horizon")
        )
        if affected_buckets := [
            row[0] for row in repair_requests.select(bucket).distinct().collect()
        ]:
            ops_to_replay = (
                archive.filter(F.col("bucket").isin(affected_buckets))
                .join(
                    (
                        F.broadcast(repair_requests)
                        if groups_fit_in_task(repair_requests)
                        else repair_requests
                    ),
                    STORE_KEY,
                )
                .filter(
                    F.struct(F.unix_micros("ts").alias("time"), "op_id")
                    <= F.col("horizon")
                )
            )
            snapshots = (
                replay_operations(ops_to_replay)
                .filter(F.col("op") == "snapshot")
                .join(repair_requests, STORE_KEY)
            )
            snapshots.select(*repairs.columns).write.mode("append").parquet(
                f"{state_dir}/repairs"
            )
            has_pending_input = True
        store_contents = updated_stores.select(
            *STORE_KEY, "entries", F.lit(batch_id).cast("bigint").alias("batch")
        )
        store_contents.write.parquet(
            f"{new_version_path(spark, state_dir, batch_id)}/stores"
        )

    has_pending_input = True
    while has_pending_input:
        has_pending_input = False
        _run_queries(
            state_dir,
            every,
            progress=(
                updates.unionByName(ops, allowMissingColumns=True),
                process_batch,
            ),
        )
        # Once a long-running stream has been stopped, rerun it only to drain the pending repairs.
        every = None
    return live_memory_state(spark, state_dir)


def live_memory_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read the entries from the latest version of each store published by `stream_memory_state`."""
    versions = spark.read.schema(f"{STORE_CONTENTS_SCHEMA}, batch bigint").parquet(
        *_list_version_paths(spark, state_dir, "stores")
    )
    recency_rank = F.row_number().over(
        Window.partitionBy(*STORE_KEY).orderBy(F.desc("batch"))
    )
    return (
        versions.withColumn("age", recency_rank)
        .filter(F.col("age") == 1)
        .select(*STORE_KEY, F.inline("entries"))
    )


def stream_success_rate(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int = 1000,
    every: str | None = None,
    window: str = "30 minutes",
    slide: str = "5 minutes",
    usual_lateness_hours: float = 6.0,
) -> DataFrame:
    """Compute success and failure rates per sliding window, publishing the changed `windows` after each batch.

    Spark deduplicates and aggregates runs with a watermark delay of `usual_lateness_hours`, which bounds the state but
    drops later data. To compensate, a window that started before the watermark is recomputed from the archive whenever
    it receives a run, so every run is counted exactly once no matter how late it arrives.
    """
    ensure_checkpoint_dir(spark)
    state_dir = state_dir or new_scratch_path(spark)
    stream_reader = spark.readStream.schema(AGENT_RUNS).option(
        "maxFilesPerTrigger", files_per_batch
    )
    is_failure = ~F.col("is_success").eqNullSafe(True)
    sliding_window = F.window("ts", window, slide)
    lateness_seconds = round(usual_lateness_hours * 3600)

    def to_epoch_hour(timestamp_col: str) -> Column:
        return F.floor(F.unix_micros(timestamp_col) / HOUR_MICROS)

    def count_by_window(runs: DataFrame) -> DataFrame:
        # Streaming does not support distinct counts, so each window has one row per failing agent and one for the rest.
        return (
            runs.dropDuplicates(["run_id", "ts"])
            .groupBy(sliding_window, "failed_agent")
            .agg(F.count("*").alias("runs"), F.count_if("failed").alias("failures"))
            .select(
                F.col("window.start").alias("window_start"),
                "failed_agent",
                "runs",
                "failures",
            )
        )

    runs = stream_reader.parquet(f"{data_dir}/agent_runs.parquet*").select(
        "run_id",
        "ts",
        is_failure.alias("failed"),
        F.when(is_failure, F.col("agent")).alias("failed_agent"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.checkpoint()
        new_runs = batch_df.dropna(subset="ts").select(*runs.columns)
        window_counts = batch_df.dropna(subset="window_start")
        max_event_time = new_runs.agg(F.unix_micros(F.max("ts"))).first()[0]
        if max_event_time is None:
            return
        archive = _append_to_archive(
            spark, new_runs, f"{state_dir}/runs", hour=to_epoch_hour("ts")
        )

        watermark = max_event_time - lateness_seconds * 10**6
        for path in _get_latest_version_paths(spark, state_dir, "watermark", batch_id):
            previous_watermark = spark.read.schema("id bigint").parquet(path).first()[0]
            late_windows = (
                new_runs.select(sliding_window)
                .filter(F.unix_micros("window.start") <= previous_watermark)
                .distinct()
                .checkpoint()
            )
            hours = late_windows.select(
                F.explode(
                    F.sequence(
                        to_epoch_hour("window.start"), to_epoch_hour("window.end")
                    )
                )
            ).distinct()
            recomputed = count_by_window(
                archive.filter(F.col("hour").isin([row[0] for row in hours.collect()]))
            )
            recomputed = recomputed.join(
                late_windows,
                F.col("window_start") == F.col("window.start"),
                "left_semi",
            )
            window_counts = window_counts.unionByName(
                recomputed, allowMissingColumns=True
            )
            watermark = max(watermark, previous_watermark)

        batch_dir = new_version_path(spark, state_dir, batch_id)
        spark.range(watermark, watermark + 1, numPartitions=1).write.parquet(
            f"{batch_dir}/watermark"
        )
        window_counts.drop("run_id", "ts", "failed").write.parquet(
            f"{batch_dir}/windows"
        )

    on_time_counts = count_by_window(
        runs.withWatermark("ts", f"{lateness_seconds} seconds")
    )
    _run_queries(
        state_dir,
        every,
        progress=(
            on_time_counts.unionByName(runs, allowMissingColumns=True),
            process_batch,
        ),
    )
    return live_success_rate(spark, state_dir)


def live_success_rate(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read the windows published so far by `stream_success_rate`, with their rates as percentages."""
    total_runs = F.sum("runs")
    total_failures = F.sum("failures")
    return (
        spark.read.schema(WINDOWS_SCHEMA)
        .parquet(*_list_version_paths(spark, state_dir, "windows"))
        # Counts never decrease, so the maximum is the latest value.
        .groupBy("window_start", "failed_agent")
        .agg(F.max("runs").alias("runs"), F.max("failures").alias("failures"))
        .groupBy("window_start")
        .agg(
            total_runs.alias("runs"),
            total_failures.alias("failures"),
            (100.0 * (total_runs - total_failures) / total_runs).alias("success_rate"),
            (100.0 * total_failures / total_runs).alias("fail_rate"),
            F.count("failed_agent").alias("failing_agents"),
        )
    )


def stream_error_feed(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    files_per_batch: int = 1000,
    every: str | None = None,
    length: int = 50,
) -> DataFrame:
    """Track the latest `length` failed runs by `run_id`, replacing the published `feed` after each batch."""
    state_dir = state_dir or new_scratch_path(spark)
    stream_reader = spark.readStream.schema(AGENT_RUNS).option(
        "maxFilesPerTrigger", files_per_batch
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_feed = spark.read.schema(FEED_SCHEMA).parquet(
            *_get_latest_version_paths(spark, state_dir, "feed", batch_id)
        )
        # Select the top ids first, so that large outputs are shuffled only for runs that can end up in the feed.
        latest_ids = (
            batch_df.select("run_id").distinct().orderBy(F.desc("run_id")).limit(length)
        )
        feed = (
            batch_df.join(F.broadcast(latest_ids), "run_id")
            .unionByName(previous_feed.drop("feed_no"))
            .distinct()
            .orderBy(F.desc("run_id"))
            .limit(length)
            .withColumn(
                "feed_no", F.row_number().over(Window.orderBy(F.desc("run_id")))
            )
        )
        feed.write.parquet(f"{new_version_path(spark, state_dir, batch_id)}/feed")

    failures = (
        stream_reader.parquet(f"{data_dir}/agent_runs.parquet*")
        .filter(~F.col("is_success").eqNullSafe(True))
        .select(
            "run_id",
            "ts",
            F.coalesce("agent", F.lit(UNKNOWN_AGENT)).alias("agent"),
            "output",
        )
    )
    _run_queries(state_dir, every, progress=(failures, process_batch))
    return live_error_feed(spark, state_dir)


def live_error_feed(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read the latest feed published by `stream_error_feed`."""
    return spark.read.schema(FEED_SCHEMA).parquet(
        *_get_latest_version_paths(spark, state_dir, "feed")
    )
