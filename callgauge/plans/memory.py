"""Jobs that replay models' memory store operations and compute the results of their logged searches.

Whether an operation succeeds depends on all earlier ones in its store, so Spark sorts each store's log and a
task streams through it, holding only the store's few entries. A store that exceeds the per-task row limit is
split into epochs at every `clear`, which resets its state. Epochs that still exceed the limit are replayed in
sequential segments, each resuming from the previous segment's snapshot.
"""

from collections import namedtuple
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callgauge.operators.ranking import (
    DEFAULT_TASK_ROWS,
    TASK_ROWS_SETTING,
    groups_fit_in_task,
    with_ranks,
    with_running_total,
)
from callgauge.plans.testset import cross_join_models, list_entries
from callgauge.sources.folders import (
    ensure_checkpoint_dir,
    list_completed_versions,
    new_version_path,
    new_scratch_path,
)
from callgauge.sources.schemas import EVAL_CASES, MEMORY_OPS, MODEL_REGISTRY

STORE_KEY = ["model", "scenario", "backend", "tier"]
WRITE_OPS = ["add", "replace", "remove", "clear"]

# Per-tier limits as (max entries, max text length), and the required key format.
CORE_LIMITS = (7, 300)
ARCHIVE_LIMITS = (50, 2000)
KEY_PATTERN = r"\A[a-z]++(?:_[a-z0-9]++)*+\z"

# BM25+ parameters for key search.
BM25_K1 = 1.5
B = 0.75
BM25_DELTA = 1.0

# System prompt template that describes a model's memory before it answers a question.
MEMORY_PROMPT = (
    "You have a small core memory, shown below, and a larger archival memory that you can search with your tools. "
    "Use them to answer questions about earlier conversations.\n\nCore memory:\n%s"
)
EMPTY_MEMORY = "(empty)"

# A store's state, with the timestamp (in microseconds) and id of the last processed operation.
_STATE_SCHEMA = """time bigint, op_id bigint, next_slot int,
    entries array<struct<entry: string, text: string, op_id: bigint, embedding: array<float>>>"""
SNAPSHOT_SCHEMA = (
    f"model string, scenario string, backend string, tier string, {_STATE_SCHEMA}"
)
_SNAPSHOT_FILE_SCHEMA = f"model string, scenario string, backend string, tiers array<struct<tier string, {_STATE_SCHEMA}>>"
_REPLAY_SCHEMA = f"""{SNAPSHOT_SCHEMA}, epoch bigint, op string, text string, embedding array<float>,
    outcome string, new_slot int, size_after int"""

_BATCH_ROWS = 2000


def _get_rejection_reason(
    backend: str, tier: str, step, entry: str | None, entries: dict
) -> str | None:
    """Return the first reason to reject a write, or None. The order of the checks depends on the backend."""
    capacity, max_length = CORE_LIMITS if tier == "core" else ARCHIVE_LIMITS
    is_full = len(entries) >= capacity
    is_too_long = len(step.text) > max_length
    if step.op == "add" and backend == "kv":
        checks = {
            "full": is_full,
            "too_long": is_too_long,
            "bad_key": not step.key_fits,
            "duplicate_key": entry in entries,
        }
    elif step.op == "add":
        checks = {"too_long": is_too_long, "full": is_full}
    elif step.op == "replace":
        checks = {"not_found": entry not in entries, "too_long": is_too_long}
    else:
        checks = {"not_found": step.op == "remove" and entry not in entries}
    return next(filter(checks.get, checks), None)


def apply_change(
    backend: str, tier: str, step, entries: dict, next_slot: int, *extras
) -> tuple[str | None, int]:
    """Apply a write to a store's `entries` in place. Return the rejection reason (or None) and the next free slot.

    Each entry is a tuple of its key, its text, the id of the operation that wrote it, and any `extras`.
    """
    allocates_slot = step.op == "add" and backend == "vector"
    entry = str(next_slot) if allocates_slot else step.entry
    if rejection_reason := _get_rejection_reason(backend, tier, step, entry, entries):
        return rejection_reason, next_slot
    if step.op == "clear":
        entries.clear()
        return None, 0
    if step.op == "remove":
        del entries[entry]
    else:
        entries[entry] = (entry, step.text, step.op_id, *extras)
    return None, next_slot + allocates_slot


def _replay_store(steps: Iterator) -> Iterator[dict]:
    """Replay one store's sorted steps, yielding write outcomes, the entries at each search, and a final snapshot."""
    entries, next_slot = {}, 0
    for (time, op_id), duplicates in groupby(
        steps, lambda step: (step.time, step.op_id)
    ):
        step = next(duplicates)
        row = {"op": step.op, "time": time, "op_id": op_id}
        if step.op == "snapshot":
            entries = {
                record["entry"]: tuple(record.values()) for record in step.entries
            }
            next_slot = step.next_slot
        elif step.op == "search":
            yield row | {
                "entries": list(entries.values()),
                "text": step.text,
                "embedding": step.embedding,
            }
        else:
            free_slot = next_slot
            rejection_reason, next_slot = apply_change(
                step.backend, step.tier, step, entries, free_slot, step.embedding
            )
            new_slot = free_slot if next_slot > free_slot else None
            yield row | {
                "outcome": rejection_reason or "ok",
                "new_slot": new_slot,
                "size_after": len(entries),
            }
    yield {
        "op": "snapshot",
        "time": time,
        "op_id": op_id,
        "next_slot": next_slot,
        "entries": list(entries.values()),
    }


def _replay_in_order(steps: DataFrame) -> DataFrame:
    """Replay each store and `epoch`. Unlike `applyInPandas`, this never loads a store's whole log into memory."""
    key_cols = [*STORE_KEY, "epoch"]
    columns = steps.columns
    schema = StructType.fromDDL(_REPLAY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        Step = namedtuple("Step", columns)
        rows = (
            step for batch in batches for step in map(Step, *batch.to_pydict().values())
        )
        stores = groupby(
            rows, lambda step: {name: getattr(step, name) for name in key_cols}
        )
        results = (
            store_key | result
            for store_key, store_steps in stores
            for result in _replay_store(store_steps)
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        steps.repartition(*key_cols)
        .sortWithinPartitions(*key_cols, "time", "op_id")
        .mapInArrow(replay_partition, schema)
    )


def _replay_in_segments(steps: DataFrame, segment_size: int) -> DataFrame:
    """Run `_replay_in_order` in sequential segments, for stores that exceed the per-task row limit."""
    spark = steps.sparkSession
    order_cols = ["time", "op_id"]
    is_snapshot = F.col("op") == "snapshot"
    scratch_dir = new_scratch_path(spark)

    clear_flag = (F.col("op") == "clear").cast("int")
    with_epochs = with_running_total(
        steps.dropDuplicates([*STORE_KEY, *order_cols]),
        clear_flag,
        order_cols,
        STORE_KEY,
    )
    numbered = with_ranks(
        with_epochs.withColumn("epoch", F.col("so_far")),
        [*STORE_KEY, "epoch"],
        step_no=order_cols,
    )
    segmented = numbered.select(
        *steps.columns, F.floor((F.col("step_no") - 1) / segment_size).alias("leg")
    )
    segmented.write.partitionBy("leg").parquet(f"{scratch_dir}/steps")
    segmented = spark.read.schema(segmented.schema).parquet(f"{scratch_dir}/steps")

    carried_state = steps.limit(0)
    for segment in range((segmented.agg(F.max("leg")).first()[0] or 0) + 1):
        segment_steps = segmented.where(F.col("leg") == segment).unionByName(
            carried_state, allowMissingColumns=True
        )
        _replay_in_order(segment_steps).write.parquet(
            f"{scratch_dir}/replayed/{segment}"
        )
        next_segment_keys = (
            segmented.where(F.col("leg") == segment + 1)
            .select(*STORE_KEY, "epoch")
            .distinct()
        )
        segment_snapshots = (
            spark.read.schema(_REPLAY_SCHEMA)
            .parquet(f"{scratch_dir}/replayed/{segment}")
            .where(is_snapshot)
        )
        carried_state = segment_snapshots.join(
            next_segment_keys, next_segment_keys.columns, "left_semi"
        )

    replayed = spark.read.schema(_REPLAY_SCHEMA).parquet(f"{scratch_dir}/replayed/*")
    recency_rank = F.row_number().over(
        Window.partitionBy(*STORE_KEY).orderBy(F.desc("time"), F.desc("op_id"))
    )
    latest_snapshots = (
        replayed.where(is_snapshot)
        .withColumn("age", recency_rank)
        .where(F.col("age") == 1)
        .drop("age")
    )
    return replayed.where(~is_snapshot).unionByName(latest_snapshots)


def _resume_from_snapshot(
    steps: DataFrame, snapshot: DataFrame, use_broadcast: bool = False
) -> DataFrame:
    """Return each store's snapshot as its first step, plus the steps that come after the snapshot.

    With `use_broadcast`, each store's offset (`time`, `op_id`) is broadcast. Store contents never are.
    """
    offset = F.struct("time", "op_id")
    snapshot_offsets = snapshot.select(*STORE_KEY, offset.alias("reached"))
    return (
        steps.join(
            F.broadcast(snapshot_offsets) if use_broadcast else snapshot_offsets,
            STORE_KEY,
            "left",
        )
        .where(F.col("reached").isNull() | (offset > F.col("reached")))
        .drop("reached")
        .unionByName(
            snapshot.withColumn("op", F.lit("snapshot")), allowMissingColumns=True
        )
        .withColumn("epoch", F.lit(0).cast("bigint"))
    )


def to_replay_steps(ops: DataFrame) -> DataFrame:
    """Select the writes and searches of supported backends, adding `time` in microseconds and the target `entry`."""
    entry = F.when(F.col("backend") == "kv", F.col("mem_key")).otherwise(
        F.col("slot").cast("string")
    )
    return (
        ops.where(
            F.col("backend").isin("kv", "vector")
            & F.col("op").isin(*WRITE_OPS, "search")
        )
        .fillna("", ["mem_key", "text"])
        .withColumns(
            {
                "time": F.unix_micros("ts"),
                "entry": entry,
                "key_fits": F.col("mem_key").rlike(KEY_PATTERN),
            }
        )
        .select(
            *STORE_KEY, "time", "op_id", "op", "entry", "key_fits", "text", "embedding"
        )
    )


def replay_operations(ops: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """Apply operations in time and id order, starting from empty stores or from an earlier `snapshot`.

    A write produces a row with its `outcome`, `new_slot` and `size_after`. A search produces a row with the
    `entries` stored at that time, oldest first. Each store ends with a row whose `op` is snapshot.
    Operations at or before the given snapshot's offset are skipped.
    """
    spark = ops.sparkSession
    ensure_checkpoint_dir(spark)
    steps = to_replay_steps(ops)
    if snapshot is None:
        snapshot = spark.createDataFrame([], SNAPSHOT_SCHEMA).limit(0)

    segment_size = int(spark.conf.get(TASK_ROWS_SETTING, DEFAULT_TASK_ROWS))
    hot_keys = (
        steps.groupBy(*STORE_KEY)
        .count()
        .where(F.col("count") > segment_size)
        .checkpoint()
    )
    if hot_keys.isEmpty():
        return _replay_in_order(_resume_from_snapshot(steps, snapshot))

    if use_broadcast := groups_fit_in_task(hot_keys):
        hot_keys = F.broadcast(hot_keys)
    cold_steps = _resume_from_snapshot(
        steps.join(hot_keys, STORE_KEY, "left_anti"),
        snapshot.join(hot_keys, STORE_KEY, "left_anti"),
    )
    hot_steps = _resume_from_snapshot(
        steps.join(hot_keys, STORE_KEY, "left_semi"),
        snapshot.join(hot_keys, STORE_KEY, "left_semi"),
        use_broadcast,
    )
    return _replay_in_order(cold_steps).unionByName(
        _replay_in_segments(hot_steps, segment_size)
    )


def _replay_backend(
    spark: SparkSession, ops: DataFrame, backend: str, snapshot_dir: str | None
) -> DataFrame:
    """Replay a backend's writes from its latest snapshot, if any, and save a new one with both tiers in one record."""
    backend_dir = f"{snapshot_dir or new_scratch_path(spark)}/{backend}"
    snapshot = None
    if versions := list_completed_versions(spark, backend_dir, "snapshot.jsonl"):
        saved = spark.read.schema(_SNAPSHOT_FILE_SCHEMA).json(
            f"{versions[max(versions)]}/snapshot.jsonl", mode="FAILFAST"
        )
        snapshot = saved.select("model", "scenario", "backend", F.inline("tiers"))

    write_ops = ops.where((F.col("backend") == backend) & F.col("op").isin(WRITE_OPS))
    replayed = replay_operations(write_ops, snapshot).checkpoint()

    tier = F.struct("tier", "time", "op_id", "next_slot", "entries")
    stores = (
        replayed.where(F.col("op") == "snapshot")
        .groupBy("model", "scenario", "backend")
        .agg(F.sort_array(F.collect_list(tier)).alias("tiers"))
    )
    stores.write.json(f"{new_version_path(spark, backend_dir)}/snapshot.jsonl")
    return replayed.where(F.col("op") != "snapshot")


def replay_kv_memory(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Replay key-value memory operations, enforcing store limits, and return the outcome of each.

    The stores' final state is saved in `snapshot_dir`. If it already contains a snapshot, only the
    operations after that snapshot are replayed.
    """
    ops = spark.read.schema(MEMORY_OPS).parquet(f"{data_dir}/memory_ops.parquet")
    return _replay_backend(spark, ops, "kv", snapshot_dir).select(
        "op_id", "outcome", "size_after"
    )


def replay_vector_memory(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Replay vector memory operations, enforcing store limits, and return each outcome and any allocated slot.

    Snapshots are saved and restored as in `replay_kv_memory`, and include the next free slot.
    """
    ops = spark.read.schema(MEMORY_OPS).parquet(f"{data_dir}/memory_ops.parquet")
    return _replay_backend(spark, ops, "vector", snapshot_dir).select(
        "op_id", "outcome", "new_slot", "size_after"
    )


def _select_top_k_entries(searches: DataFrame, scores: Column, count: int) -> DataFrame:
    """Return the top `count` entries by score for each search, breaking ties in favor of the older entry.

    `scores` has one element per entry; entries with a null score are skipped. A store holds at most 50 entries,
    so they are sorted as an array within each search's row.
    """

    def build_candidate(score: Column, index: Column) -> Column:
        return F.struct(
            (0.0 - F.round(score, 9)).alias("order"),
            index.alias("age"),
            score.alias("score"),
        )

    candidates = F.filter(
        F.transform(scores, build_candidate),
        lambda candidate: candidate["score"].isNotNull(),
    )
    return (
        searches.select(
            "*",
            F.posexplode(F.slice(F.sort_array(candidates), 1, count)).alias(
                "place", "found"
            ),
        )
        .withColumns(
            {"rank": F.col("place") + 1, "held": F.get("entries", "found.age")}
        )
        .select("op_id", "rank", "held.entry", "held.text", "found.score")
    )


def memory_key_search(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the top keys by BM25+ score for each logged key search, using the store's state at search time."""
    ops = spark.read.schema(MEMORY_OPS).parquet(f"{data_dir}/memory_ops.parquet")
    keys = F.col("keys")
    key_count = F.array_size("keys")

    def tokenize(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(r"[^\s_]+"), 0)

    def compute_term_stats(token: Column) -> Column:
        doc_freq = F.array_size(
            F.filter(keys, lambda key: F.array_contains(key, token))
        )
        return F.struct(
            token.alias("token"),
            F.coalesce(F.ln(F.try_divide(key_count + 1, doc_freq)), F.lit(0.0)).alias(
                "idf"
            ),
            F.try_divide(F.array_size(F.flatten(keys)), key_count).alias("mean_length"),
        )

    def add_term_scores(scores: Column, term: Column) -> Column:
        def update_key_score(score: Column, key: Column) -> Column:
            term_freq = F.array_size(
                F.filter(key, lambda token: token == term["token"])
            )
            length_norm = BM25_K1 * (
                1 - B + B * F.array_size(key) / term["mean_length"]
            )
            return score + term["idf"] * (
                BM25_DELTA + (BM25_K1 + 1) * term_freq / (term_freq + length_norm)
            )

        return F.zip_with(scores, keys, update_key_score)

    searches = (
        replay_operations(ops.where(F.col("backend") == "kv"))
        .where(F.col("op") == "search")
        .withColumn("keys", F.transform("entries.entry", tokenize))
    )
    terms = F.transform(tokenize(F.col("text")), compute_term_stats)
    scores = F.aggregate(terms, F.array_repeat(F.lit(0.0), key_count), add_term_scores)
    return _select_top_k_entries(searches, scores, count).select(
        "op_id", "rank", F.col("entry").alias("mem_key"), "score"
    )


def memory_vector_search(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top entries by inner product for each logged similarity search, using the store's state at search time.

    Embeddings that are empty, non-finite or of mismatched dimensions cannot be compared and are skipped.
    """
    ops = spark.read.schema(MEMORY_OPS).parquet(f"{data_dir}/memory_ops.parquet")

    def inner_product(stored_embedding: Column) -> Column:
        # A missing or non-finite element makes the result null. NaN is covered because it sorts above infinity.
        products = F.zip_with(
            stored_embedding, "embedding", lambda x, y: x.cast("double") * y
        )
        return F.aggregate(
            products,
            F.lit(0.0),
            lambda acc, product: acc + product,
            lambda acc: F.when(F.abs(acc) < float("inf"), acc),
        )

    searches = replay_operations(ops.where(F.col("backend") == "vector")).where(
        (F.col("op") == "search") & (F.array_size("embedding") > 0)
    )
    return _select_top_k_entries(
        searches, F.transform("entries.embedding", inner_product), count
    ).select("op_id", "rank", F.col("entry").cast("int").alias("slot"), "text", "score")


def build_core_memories(ops: DataFrame) -> DataFrame:
    """Return each non-empty `core_memory` by model, scenario and backend, as a JSON object with the oldest entry first."""
    entries = F.to_json(F.map_from_arrays("entries.entry", "entries.text"))
    return (
        replay_operations(
            ops.where(F.col("op").isin(WRITE_OPS) & (F.col("tier") == "core"))
        )
        .where((F.col("op") == "snapshot") & (F.array_size("entries") > 0))
        .select("model", "scenario", "backend", entries.alias("core_memory"))
    )


def memory_prompts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the system `prompts` for memory questions, each containing the model's core memory.

    There is one prompt per registered model and memory test entry. If the model's core memory for the entry's
    backend and scenario is empty after replay, `core_memory` is null and the prompt says that the memory is empty.
    """
    ops = spark.read.schema(MEMORY_OPS).parquet(f"{data_dir}/memory_ops.parquet")
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    questions = list_entries(cases.where(F.col("dataset") == "memory"), formats=False)
    prompt = F.format_string(
        MEMORY_PROMPT, F.coalesce("core_memory", F.lit(EMPTY_MEMORY))
    )
    prompts = (
        cross_join_models(questions, registry.select("model"))
        .withColumn("backend", F.regexp_replace("category", "^memory_", ""))
        .join(build_core_memories(ops), ["model", "scenario", "backend"], "left")
        .select("model", "entry_id", "core_memory", prompt.alias("system_prompt"))
    )

    path = f"{new_version_path(spark, out_dir)}/prompts.jsonl"
    prompts.write.json(path)
    return spark.read.schema(prompts.schema).json(path)
