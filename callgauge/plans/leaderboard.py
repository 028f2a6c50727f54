"""Jobs that aggregate verdicts into scores, persist them across runs, and publish ranked leaderboards.

Model responses are read from the result store in `result_dir` if given, otherwise from the results log in
`data_dir`. Evaluation is partial: entries without a result are excluded. A model is *scored* if at least one of
its results is evaluated.

The score store has one version per run. Each version holds a full snapshot of `scores`, which is small, but only
the `failures` and `usage` for the scores written by that run; a score's `run` column identifies that version.
`publish_stored_boards` builds all boards from this store, so adding a model only requires evaluating its responses.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgauge.functions.json_values import (
    ALLOW_DUPLICATE_KEYS,
    LIST_TYPE,
    NUMBER_PATTERN,
    parse_json_strict,
)
from callgauge.operators.concurrency import side_by_side
from callgauge.operators.ranking import exact_quantiles, with_ranks
from callgauge.plans.checks import judge_results
from callgauge.plans.decoding import join_results_to_entries
from callgauge.plans.inference import select_models, read_result_writes
from callgauge.plans.testset import (
    FORMAT_CATEGORY,
    FORMAT_CONFIGS,
    category_catalog,
    parse_category_from_id,
    list_entries,
    resolve_categories,
)
from callgauge.sources.folders import (
    ensure_checkpoint_dir,
    list_completed_versions,
    new_version_path,
    new_scratch_path,
)
from callgauge.sources.schemas import EVAL_CASES, MODEL_REGISTRY, MODEL_RESULTS

SCORE_KEY = ["model", "category"]
SCORES_SCHEMA = """
    model string, category string, run int, correct_count bigint, total_count bigint, accuracy double,
    variance double, std double, max_delta double,
    configs array<struct<config: string, correct_count: bigint, total_count: bigint, accuracy: double>>"""
FAILURES_SCHEMA = """
    model string, category string, run int, entry_id string, error_type string, result string, accepted string"""
USAGE_SCHEMA = """
    model string, category string, run int, latencies array<double>, input_tokens double, output_tokens double"""

# Categories that still appear in results from older runs but are no longer scored.
RETIRED_CATEGORIES = r"^(exec_.*|rest|sql|chatable)$"

# Self-hosted models are costed by GPU node time, split across the node's concurrent requests.
NODE_DOLLARS_PER_HOUR = 23.92
CONCURRENT_REQUESTS = 100

# Maps each internal node to its children and their weights. Children of `live` are also weighted by entry count.
SCORE_TREE = {
    "simple": dict.fromkeys(["simple_python", "simple_java", "simple_javascript"], 1),
    "non_live": dict.fromkeys(
        ["simple", "multiple", "parallel", "parallel_multiple"], 1
    ),
    "live": dict.fromkeys(
        ["live_simple", "live_multiple", "live_parallel", "live_parallel_multiple"], 1
    ),
    "multi_turn": dict.fromkeys(
        [
            "multi_turn_base",
            "multi_turn_miss_func",
            "multi_turn_miss_param",
            "multi_turn_long_context",
        ],
        1,
    ),
    "web_search": dict.fromkeys(["web_search_base", "web_search_no_snippet"], 1),
    "memory": dict.fromkeys(["memory_kv", "memory_vector", "memory_rec_sum"], 1),
    "agentic": dict.fromkeys(["web_search", "memory"], 1),
    "all_irrelevance": dict.fromkeys(["irrelevance", "live_irrelevance"], 1),
    "overall": {
        "non_live": 10,
        "live": 10,
        "all_irrelevance": 10,
        "multi_turn": 30,
        "agentic": 40,
    },
}

# Nodes that are shown even if some of their categories were not run.
ALWAYS_SHOWN_NODES = ["overall", "non_live", "live", "multi_turn", "agentic"]

# The metrics on each published board, in column order, mapped to their CSV headers.
SECTION_BOARDS = {
    "non_live": {
        "non_live": "Non-Live Overall Acc",
        "summary": "AST Summary",
        "simple": "Simple AST",
        "simple_python": "Python Simple AST",
        "simple_java": "Java Simple AST",
        "simple_javascript": "JavaScript Simple AST",
        "multiple": "Multiple AST",
        "parallel": "Parallel AST",
        "parallel_multiple": "Parallel Multiple AST",
        "irrelevance": "Irrelevance Detection",
    },
    "live": {
        "live": "Live Overall Acc",
        "summary": "AST Summary",
        "live_simple": "Python Simple AST",
        "live_multiple": "Python Multiple AST",
        "live_parallel": "Python Parallel AST",
        "live_parallel_multiple": "Python Parallel Multiple AST",
        "live_irrelevance": "Irrelevance Detection",
        "live_relevance": "Relevance Detection",
    },
    "multi_turn": {
        "multi_turn": "Multi Turn Overall Acc",
        "multi_turn_base": "Base",
        "multi_turn_miss_func": "Miss Func",
        "multi_turn_miss_param": "Miss Param",
        "multi_turn_long_context": "Long Context",
    },
    "agentic": {
        "agentic": "Agentic Overall Acc",
        "web_search": "Web Search Summary",
        "web_search_base": "Web Search Base",
        "web_search_no_snippet": "Web Search No Snippet",
        "memory": "Memory Summary",
        "memory_kv": "Memory KV",
        "memory_vector": "Memory Vector",
        "memory_rec_sum": "Memory Recursive Summarization",
    },
}
OVERALL_BOARD = {
    "non_live": "Non-Live Acc",
    "non_live_summary": "Non-Live AST Acc",
    "simple": "Non-Live Simple AST",
    "multiple": "Non-Live Multiple AST",
    "parallel": "Non-Live Parallel AST",
    "parallel_multiple": "Non-Live Parallel Multiple AST",
    "live": "Live Acc",
    "live_simple": "Live Simple AST",
    "live_multiple": "Live Multiple AST",
    "live_parallel": "Live Parallel AST",
    "live_parallel_multiple": "Live Parallel Multiple AST",
    "multi_turn": "Multi Turn Acc",
    "multi_turn_base": "Multi Turn Base",
    "multi_turn_miss_func": "Multi Turn Miss Func",
    "multi_turn_miss_param": "Multi Turn Miss Param",
    "multi_turn_long_context": "Multi Turn Long Context",
    "agentic": "Agentic Acc",
    "web_search": "Web Search Acc",
    "web_search_base": "Web Search Base",
    "web_search_no_snippet": "Web Search No Snippet",
    "memory": "Memory Acc",
    "memory_kv": "Memory KV",
    "memory_vector": "Memory Vector",
    "memory_rec_sum": "Memory Recursive Summarization",
    "live_relevance": "Relevance Detection",
    "all_irrelevance": "Irrelevance Detection",
}
MAIN_HEADINGS = {
    "rank": "Rank",
    "display_name": "Model",
    "overall": "Overall Acc",
    "non_live_ast": "Non-Live AST Acc",
    "live": "Live Acc",
    "multi_turn": "Multi Turn Acc",
    "relevance": "Relevance Detection",
    "irrelevance": "Irrelevance Detection",
}
USAGE_HEADINGS = {
    "cost": "Total Cost ($)",
    "latency_mean": "Latency Mean (s)",
    "latency_std": "Latency Standard Deviation (s)",
    "latency_p95": "Latency 95th Percentile (s)",
}
FORMAT_HEADINGS = {
    "max_delta": "Format Sensitivity Max Delta",
    "std": "Format Sensitivity Standard Deviation",
}

# Standard CSV: a header row, quotes escaped by doubling, and no whitespace trimming.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _aggregate_accuracy(verdicts: DataFrame, *by: str) -> DataFrame:
    return (
        verdicts.groupBy(*by)
        .agg(
            F.count_if("valid").alias("correct_count"),
            F.count("*").alias("total_count"),
        )
        .withColumn("accuracy", F.col("correct_count") / F.col("total_count"))
    )


def _format_sensitivity(verdicts: DataFrame) -> DataFrame:
    """Compute each format-tested model's scores by format (`configs`) and their spread in percentage points."""
    accuracy_pct = F.col("accuracy") * 100
    config_score = F.struct("config", "correct_count", "total_count", "accuracy")
    return (
        _aggregate_accuracy(
            verdicts.filter(F.col("config").isNotNull()), "model", "config"
        )
        .groupBy("model")
        .agg(
            F.sort_array(F.collect_list(config_score)).alias("configs"),
            F.coalesce(F.var_samp(accuracy_pct), F.lit(0.0)).alias("variance"),
            (F.max(accuracy_pct) - F.min(accuracy_pct)).alias("max_delta"),
        )
        .withColumn("std", F.sqrt("variance"))
    )


def materialize_verdicts(judged_results: DataFrame, *extra_cols: Column) -> DataFrame:
    """Checkpoint the columns `store_scores` needs, plus any `extra_cols`, so each result is evaluated only once."""
    failure_details = F.when(
        ~F.col("valid"), F.struct("entry_id", "error_type", "result", "accepted")
    )
    verdicts = judged_results.select(
        *SCORE_KEY,
        "config",
        "valid",
        failure_details.alias("evidence"),
        *_usage_columns(),
        *extra_cols,
    )
    return verdicts.checkpoint()


def store_scores(
    verdicts: DataFrame,
    writes: DataFrame,
    entries: DataFrame,
    registry: DataFrame,
    score_dir: str,
    strict: bool = False,
    score_folders: bool = False,
) -> DataFrame:
    """Upsert scores from `verdicts` into the store as a new run and return all its scores (see `evaluate_results`)."""
    spark = verdicts.sparkSession
    sensitivity = _format_sensitivity(verdicts).withColumn(
        "category", F.lit(FORMAT_CATEGORY)
    )
    scores = _aggregate_accuracy(verdicts, *SCORE_KEY).join(
        sensitivity, SCORE_KEY, "left"
    )
    if strict:
        entry_counts = entries.groupBy("category").agg(F.count("*").alias("entries"))
        incomplete_scores = scores.join(entry_counts, "category").filter(
            F.col("total_count") < F.col("entries")
        )
        if examples := incomplete_scores.orderBy(*SCORE_KEY).take(5):
            messages = (
                f"{row.model} has {row.total_count} of {row.entries} in {row.category}"
                for row in examples
            )
            raise ValueError(
                f"strict evaluation needs finished categories: {'; '.join(messages)}"
            )

    exclusion_reason = (
        F.when(F.col("display_name").isNull(), "unknown_model")
        .when(F.col("case_id").isNotNull(), None)
        .when(
            parse_category_from_id("entry_id").rlike(RETIRED_CATEGORIES),
            "retired_category",
        )
        .otherwise("unknown_entry")
    )
    excluded_results = (
        writes.select("model", "entry_id")
        .distinct()
        .join(registry, "model", "left")
        .join(entries, "entry_id", "left")
        .select("model", "entry_id", exclusion_reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )

    previous_runs = list_completed_versions(spark, score_dir, "scores.jsonl")
    run_id = max(previous_runs, default=0) + 1
    merged_scores = scores.withColumn("run", F.lit(run_id))
    if previous_runs:
        previous_scores = spark.read.schema(SCORES_SCHEMA).json(
            f"{previous_runs[run_id - 1]}/scores.jsonl"
        )
        merged_scores = merged_scores.unionByName(
            previous_scores.join(scores, SCORE_KEY, "left_anti")
        )
    run_dir = new_version_path(spark, score_dir, run_id)
    failures = verdicts.filter(~F.col("valid")).select(
        *SCORE_KEY, F.lit(run_id).alias("run"), "evidence.*"
    )
    usage = verdicts.select(
        *SCORE_KEY,
        F.lit(run_id).alias("run"),
        "latencies",
        "input_tokens",
        "output_tokens",
    )
    side_by_side(
        spark,
        lambda: excluded_results.write.json(f"{run_dir}/set_aside.jsonl"),
        lambda: failures.write.json(
            f"{run_dir}/failures.jsonl", ignoreNullFields=False
        ),
        lambda: usage.write.parquet(f"{run_dir}/usage.parquet"),
    )
    # Write the scores last, because this write commits the run.
    merged_scores.write.partitionBy(SCORE_KEY if score_folders else []).json(
        f"{run_dir}/scores.jsonl"
    )

    committed_scores = spark.read.schema(SCORES_SCHEMA).json(f"{run_dir}/scores.jsonl")
    return committed_scores.select(
        *SCORE_KEY, "correct_count", "total_count", "accuracy"
    )


def evaluate_results(
    spark: SparkSession,
    data_dir: str,
    score_dir: str | None = None,
    result_dir: str | None = None,
    models: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    strict: bool = False,
    written_before: str | None = None,
    score_folders: bool = False,
) -> DataFrame:
    """Score model responses against the accepted answers and return the scores per model and category.

    Scores and failing entries are upserted into the score store in `score_dir`, replacing only those of the
    selected `models` and `categories` (or collections). Results for unknown models, retired categories and
    unknown entries are excluded and listed in `set_aside.jsonl`. `strict` raises an error if a model has only
    partial results for a category. `written_before` is an ISO timestamp (UTC if it has no offset) that limits
    scoring to responses written before that time. `score_folders` partitions the scores by model and category.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    ensure_checkpoint_dir(spark)
    score_dir = score_dir or new_scratch_path(spark)
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )
    if result_dir is None:
        writes = spark.read.schema(MODEL_RESULTS).parquet(
            f"{data_dir}/model_results.parquet"
        )
    else:
        writes = read_result_writes(spark, result_dir)

    entries = selected_entries = list_entries(cases)
    if models is not None:
        registry = select_models(registry, models)
        writes = writes.filter(F.col("model").isin(*models))
        if result_dir is not None:
            writes = writes.filter(
                F.col("model_dir").isin([model.replace("/", "_") for model in models])
            )
    if categories is not None:
        category_filter = F.col("category").isin(
            resolve_categories(category_catalog(spark, data_dir), categories)
        )
        selected_entries = entries.filter(category_filter)
        if result_dir is not None:
            writes = writes.filter(category_filter)
    if written_before is not None:
        cutoff = datetime.fromisoformat(written_before)
        writes = writes.filter(
            F.col("written_at") < cutoff.replace(tzinfo=cutoff.tzinfo or UTC)
        )

    verdicts = materialize_verdicts(judge_results(writes, selected_entries, registry))
    return store_scores(
        verdicts, writes, entries, registry, score_dir, strict, score_folders
    )


def merge_stored_scores(
    spark: SparkSession,
    data_dir: str,
    score_dir: str | None = None,
    frozen_at: str = "2025-03-08T00:00:00",
    refreshed: Sequence[str] = ("live",),
    score_folders: bool = False,
) -> DataFrame:
    """Score all results as of `frozen_at` (UTC), then rescore only the `refreshed` categories on the latest results.

    Both runs share the score store in `score_dir`. Returns the merged scores, each with the `run` that wrote it.
    """
    score_dir = score_dir or new_scratch_path(spark)
    evaluate_results(spark, data_dir, score_dir, written_before=frozen_at)
    evaluate_results(
        spark, data_dir, score_dir, categories=refreshed, score_folders=score_folders
    )

    runs = list_completed_versions(spark, score_dir, "scores.jsonl")
    scores = spark.read.schema(SCORES_SCHEMA).json(f"{runs[max(runs)]}/scores.jsonl")
    return scores.select(*SCORE_KEY, "run", "correct_count", "total_count", "accuracy")


def show_failures(spark: SparkSession, score_dir: str) -> DataFrame:
    """Read the failing entries for the store's current scores, including the raw response and accepted answers."""
    runs = list_completed_versions(spark, score_dir, "scores.jsonl")
    if not runs:
        raise FileNotFoundError(f"no evaluation has finished in {score_dir}")
    scores = spark.read.schema(SCORES_SCHEMA).json(f"{runs[max(runs)]}/scores.jsonl")
    failures = spark.read.schema(FAILURES_SCHEMA).json(
        [f"{run_dir}/failures.jsonl" for run_dir in runs.values()]
    )
    return failures.join(scores, [*SCORE_KEY, "run"], "left_semi")


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count, share of results and first failing entry per model, category and error type."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    writes = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    return (
        judge_results(writes, list_entries(cases), registry)
        .groupBy(*SCORE_KEY, "error_type")
        .agg(F.count("*").alias("failures"), F.min("entry_id").alias("first_entry"))
        .withColumn(
            "share",
            F.col("failures") / F.sum("failures").over(Window.partitionBy(*SCORE_KEY)),
        )
        .filter(F.col("error_type").isNotNull())
        .select(*SCORE_KEY, "error_type", "failures", "share", "first_entry")
    )


def _parse_measurements(name: str) -> Column:
    """Parse a column holding a JSON number or per-turn arrays of numbers into a flat array of non-zero values."""
    steps = F.flatten(
        F.transform(
            parse_json_strict(name, LIST_TYPE),
            lambda turn: F.try_variant_get(turn, "$", LIST_TYPE),
        )
    )
    # Casting from JSON text keeps only numbers: strings are still quoted, so they become null.
    step_values = F.transform(steps, lambda step: F.to_json(step).try_cast("double"))
    is_number = F.col(name).rlike(rf"\A\s*{NUMBER_PATTERN}\s*\z")
    numbers = F.when(is_number, F.array(F.col(name).cast("double"))).otherwise(
        step_values
    )
    return F.filter(numbers, lambda number: number != 0)


def _usage_columns() -> list[Column]:
    """Build the `latencies`, `input_tokens` and `output_tokens` columns; token totals are null if unreported."""

    def sum_measurements(name: str) -> Column:
        null_double = F.lit(None).cast("double")
        return F.aggregate(
            _parse_measurements(name),
            null_double,
            lambda acc, x: F.coalesce(acc + x, x),
        )

    return [
        _parse_measurements("latency").alias("latencies"),
        sum_measurements("input_token_count").alias("input_tokens"),
        sum_measurements("output_token_count").alias("output_tokens"),
    ]


def _aggregate_cost_and_latency(usage: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute token totals, cost in dollars, and latency mean, standard deviation and exact p95 per model."""
    steps = usage.select("*", F.posexplode_outer("latencies").alias("step", "value"))
    is_first_step = F.coalesce("step", F.lit(0)) == 0
    totals = steps.groupBy("model").agg(
        F.sum(F.when(is_first_step, F.col("input_tokens"))).alias("input_tokens"),
        F.sum(F.when(is_first_step, F.col("output_tokens"))).alias("output_tokens"),
        F.sum("value").alias("seconds"),
        F.avg("value").alias("latency_mean"),
        F.stddev_samp("value").alias("latency_std"),
    )
    latency_counts = (
        steps.filter(F.col("value").isNotNull()).groupBy("model", "value").count()
    )
    latency_p95 = exact_quantiles(latency_counts, ["model"], {"latency_p95": 0.95})

    has_token_prices = (
        F.col("input_price").isNotNull() & F.col("output_price").isNotNull()
    )
    token_cost = (
        F.col("input_tokens") * F.col("input_price")
        + F.col("output_tokens") * F.col("output_price")
    ) / 1e6
    gpu_cost = F.col("seconds") / 3600 * NODE_DOLLARS_PER_HOUR / CONCURRENT_REQUESTS
    return (
        totals.join(registry, "model")
        .join(latency_p95, "model", "left")
        .withColumn("cost", F.when(has_token_prices, token_cost).otherwise(gpu_cost))
        .select("model", "input_tokens", "output_tokens", *USAGE_HEADINGS)
    )


def model_cost_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's token totals, cost, and latency mean, standard deviation and 95th percentile.

    Models with both input and output prices are costed per token; all others are costed by GPU node time.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    ensure_checkpoint_dir(spark)
    writes = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    usage = (
        join_results_to_entries(writes, list_entries(cases), registry)
        .select("model", *_usage_columns())
        .checkpoint()
    )
    return _aggregate_cost_and_latency(usage, registry)


def latency_quantiles_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate median and p95 latency per model and category, using quantile sketches to avoid a full sort."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    writes = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    return (
        join_results_to_entries(writes, list_entries(cases), registry)
        .select(*SCORE_KEY, F.explode(_parse_measurements("latency")).alias("seconds"))
        .groupBy(*SCORE_KEY)
        .agg(
            F.count("*").alias("steps"),
            F.avg("seconds").alias("mean"),
            F.percentile_approx("seconds", [0.5, 0.95], round(1 / rank_error)).alias(
                "quantiles"
            ),
        )
        .select(
            *SCORE_KEY,
            "steps",
            "mean",
            F.get("quantiles", 0).alias("p50"),
            F.get("quantiles", 1).alias("p95"),
        )
    )


def _compute_leaf_weights(node: str) -> dict[str, float]:
    """Return the normalized weight of each leaf category under a score tree node, assuming equal category sizes."""
    if node not in SCORE_TREE:
        return {node: 1.0}
    total_weight = sum(SCORE_TREE[node].values())
    return {
        leaf: leaf_weight * child_weight / total_weight
        for child, child_weight in SCORE_TREE[node].items()
        for leaf, leaf_weight in _compute_leaf_weights(child).items()
    }


def _roll_up_scores(scores: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per scored model and score tree node, with its `accuracy` and `total_count`.

    Every node is a weighted sum of categories, so the roll-up is a single aggregation regardless of tree depth.
    A category that was not run scores 0 on all of its entries and sets `complete` to false on its nodes. `display`
    is the accuracy to show, which is null where a missing category would make it misleading.
    """
    leaves = [*_compute_leaf_weights("overall"), "live_relevance"]
    leaf_weights = [
        {"node": node, "category": leaf, "share": weight}
        for node in (*leaves, *SCORE_TREE)
        for leaf, weight in _compute_leaf_weights(node).items()
    ]
    leaf_weights = scores.sparkSession.createDataFrame(
        pa.Table.from_pylist(leaf_weights)
    )

    map_entry = F.when(
        F.col("category").isin(leaves),
        F.struct("category", F.struct("accuracy", "total_count")),
    )
    score = F.try_element_at("scores", "category")
    leaf_scores = (
        scores.groupBy("model")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("scores"))
        .withColumn("category", F.explode(F.lit(leaves)))
        .join(
            entries.groupBy("category").agg(F.count("*").alias("entries")),
            "category",
            "left",
        )
        .select(
            *SCORE_KEY,
            score.isNotNull().alias("was_run"),
            F.coalesce(score["accuracy"], F.lit(0.0)).alias("accuracy"),
            F.coalesce(score["total_count"], "entries", F.lit(0)).alias("total_count"),
        )
    )

    is_live = F.col("category").isin(*SCORE_TREE["live"])
    mean_live_size = F.avg(F.when(is_live, F.col("total_count"))).over(
        Window.partitionBy("model")
    )
    size_factor = F.when(
        is_live & (F.col("node") != F.col("category")), F.col("relative_size")
    ).otherwise(1)
    return (
        leaf_scores.withColumn(
            "relative_size",
            F.coalesce(F.try_divide("total_count", mean_live_size), F.lit(0)),
        )
        .join(F.broadcast(leaf_weights), "category")
        .groupBy("model", "node")
        .agg(
            F.sum(F.col("accuracy") * F.col("share") * size_factor).alias("accuracy"),
            F.sum("total_count").alias("total_count"),
            F.bool_and("was_run").alias("complete"),
        )
        .withColumn(
            "display",
            F.when(
                F.col("complete") | F.col("node").isin(ALWAYS_SHOWN_NODES),
                F.col("accuracy"),
            ),
        )
    )


def score_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll category accuracies up to the overall score; categories that were not run score 0 but display as null."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    writes = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    entries = list_entries(cases)
    return _roll_up_scores(
        _aggregate_accuracy(judge_results(writes, entries, registry), *SCORE_KEY),
        entries,
    ).drop("complete")


def _format_cell(value: Column, header: str, percent: bool = False) -> Column:
    """Format a number with two decimals, optionally as a percentage, and render null as N/A."""
    # Round to seven decimals first so that floating-point error does not affect half-even rounding of ties.
    rounded_pct = F.bround((value * 100).cast("decimal(12, 7)"), 2)
    formatted = (
        F.concat(rounded_pct.cast("string"), F.lit("%"))
        if percent
        else F.format_string("%.2f", value)
    )
    return F.when(value.isNull(), "N/A").otherwise(formatted).alias(header)


def _write_overall_board(
    tree: DataFrame,
    usage: DataFrame,
    sensitivity: DataFrame,
    registry: DataFrame,
    run_dir: str,
) -> DataFrame:
    """Rank the models in a score tree by overall accuracy, write `overall.csv`, and return the main metrics."""
    # The summary equals the non-live accuracy, but is null unless the model ran every non-live category.
    summary = F.max(
        F.when((F.col("node") == "non_live") & F.col("complete"), F.col("accuracy"))
    )
    node_scores = F.map_from_entries(F.collect_list(F.struct("node", "display")))
    model_metrics = (
        tree.groupBy("model")
        .agg(
            F.map_concat(
                node_scores, F.create_map(F.lit("non_live_summary"), summary)
            ).alias("shown")
        )
        .join(registry, "model")
        .join(_aggregate_cost_and_latency(usage, registry), "model", "left")
        .join(sensitivity.drop("configs"), "model", "left")
    )
    display_scores = F.col("shown")
    rankings = with_ranks(
        model_metrics,
        dtype="int",
        rank=[F.round(display_scores["overall"], 9).desc(), "model"],
    )

    board = rankings.orderBy("rank").select(
        F.col("rank").alias("Rank"),
        _format_cell(display_scores["overall"], "Overall Acc", percent=True),
        F.col("display_name").alias("Model"),
        F.col("url").alias("Model Link"),
        *(_format_cell(F.col(name), header) for name, header in USAGE_HEADINGS.items()),
        *(
            _format_cell(display_scores[node], header, percent=True)
            for node, header in OVERALL_BOARD.items()
        ),
        *(
            _format_cell(F.col(name), header)
            for name, header in FORMAT_HEADINGS.items()
        ),
        F.col("org").alias("Organization"),
        F.col("license").alias("License"),
    )
    board.write.csv(f"{run_dir}/overall.csv", **CSV_OPTIONS)
    return rankings.select(
        "model",
        "rank",
        "display_name",
        *(display_scores[node].alias(node) for node in ALWAYS_SHOWN_NODES),
        display_scores["all_irrelevance"].alias("irrelevance"),
        *USAGE_HEADINGS,
        F.col("max_delta").alias("format_max_delta"),
        "org",
        "license",
    )


def publish_leaderboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    result_dir: str | None = None,
) -> DataFrame:
    """Rank the models by overall accuracy and publish the board, including cost and latency, as `overall.csv`."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    ensure_checkpoint_dir(spark)
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )
    if result_dir is None:
        writes = spark.read.schema(MODEL_RESULTS).parquet(
            f"{data_dir}/model_results.parquet"
        )
    else:
        writes = read_result_writes(spark, result_dir)

    entries = list_entries(cases)
    verdicts = (
        judge_results(writes, entries, registry)
        .select(*SCORE_KEY, "config", "valid", *_usage_columns())
        .checkpoint()
    )
    tree = _roll_up_scores(_aggregate_accuracy(verdicts, *SCORE_KEY), entries)
    return _write_overall_board(
        tree,
        verdicts,
        _format_sensitivity(verdicts),
        registry,
        new_version_path(spark, out_dir),
    )


def _write_section_boards(
    tree: DataFrame, registry: DataFrame, run_dir: str
) -> DataFrame:
    """Rank the models within each section, write one CSV per section, and return all metrics in long format."""
    node_scores = F.map_from_entries(
        F.collect_list(F.struct("node", "display")).over(Window.partitionBy("model"))
    )
    summary = F.create_map(
        F.lit("summary"), F.when(F.col("complete"), F.col("accuracy"))
    )
    section_scores = (
        tree.withColumn("shown", F.map_concat(node_scores, summary))
        .filter(F.col("node").isin(*SECTION_BOARDS))
        .join(registry, "model")
        .select(
            F.col("node").alias("board"), "model", "display_name", "accuracy", "shown"
        )
    )
    rankings = with_ranks(
        section_scores, ["board"], "int", rank=[F.round("accuracy", 9).desc(), "model"]
    )

    for board, headers in SECTION_BOARDS.items():
        rankings.filter(F.col("board") == board).orderBy("rank").select(
            F.col("rank").alias("Rank"),
            F.col("display_name").alias("Model"),
            *(
                _format_cell(F.col("shown")[item], header, percent=True)
                for item, header in headers.items()
            ),
        ).write.csv(f"{run_dir}/{board}.csv", **CSV_OPTIONS)

    items = F.coalesce(
        *(
            F.when(F.col("board") == board, F.lit(list(headers)))
            for board, headers in SECTION_BOARDS.items()
        )
    )
    return rankings.withColumn("item", F.explode(items)).select(
        "board",
        "model",
        "item",
        "rank",
        "display_name",
        F.try_element_at("shown", "item").alias("value"),
    )


def section_boards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    result_dir: str | None = None,
) -> DataFrame:
    """Publish the non-live, live, multi-turn and agentic boards, one CSV each, and return their metrics.

    A board's `summary` equals the section accuracy, but is null unless the model ran all of the section's categories.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )
    if result_dir is None:
        writes = spark.read.schema(MODEL_RESULTS).parquet(
            f"{data_dir}/model_results.parquet"
        )
    else:
        writes = read_result_writes(spark, result_dir)

    entries = list_entries(cases)
    tree = _roll_up_scores(
        _aggregate_accuracy(judge_results(writes, entries, registry), *SCORE_KEY),
        entries,
    )
    return _write_section_boards(tree, registry, new_version_path(spark, out_dir))


def _write_format_board(
    scored_models: DataFrame, sensitivity: DataFrame, run_dir: str
) -> DataFrame:
    """Rank the models by how much formats matter to them, write `format_sensitivity.csv`, and return the ranking."""
    rankings = with_ranks(
        scored_models.join(sensitivity, "model", "left"),
        dtype="int",
        rank=[F.round("max_delta", 9).desc(), "model"],
    )

    accuracy_by_config = F.map_from_arrays("configs.config", "configs.accuracy")
    board = rankings.orderBy("rank").select(
        F.col("rank").alias("Rank"),
        F.col("display_name").alias("Model"),
        *(
            _format_cell(F.col(name), header)
            for name, header in FORMAT_HEADINGS.items()
        ),
        *(
            _format_cell(accuracy_by_config[config], config, percent=True)
            for config in FORMAT_CONFIGS
        ),
    )
    board.write.csv(f"{run_dir}/format_sensitivity.csv", **CSV_OPTIONS)
    return rankings


def format_sensitivity_board(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    result_dir: str | None = None,
) -> DataFrame:
    """Measure how much each model's accuracy depends on the prompt format; publish `format_sensitivity.csv`.

    The least steady model comes first, and scored models without format results come last.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )
    if result_dir is None:
        writes = spark.read.schema(MODEL_RESULTS).parquet(
            f"{data_dir}/model_results.parquet"
        )
    else:
        writes = read_result_writes(spark, result_dir)

    format_entries = list_entries(cases.filter(F.col("format_pos").isNotNull())).filter(
        F.col("config").isNotNull()
    )
    sensitivity = _format_sensitivity(judge_results(writes, format_entries, registry))
    scored_models = (
        writes.select("model", "entry_id")
        .distinct()
        .join(
            list_entries(cases).filter(~F.col("category").contains("prereq")),
            "entry_id",
            "left_semi",
        )
        .select("model")
        .distinct()
        .join(registry.select("model", "display_name"), "model")
    )
    rankings = _write_format_board(
        scored_models, sensitivity, new_version_path(spark, out_dir)
    )
    return rankings.select(
        "model", F.inline("configs"), "variance", "std", "max_delta", "rank"
    )


def publish_stored_boards(
    spark: SparkSession, data_dir: str, score_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all six boards from the score store in `score_dir`, without reading or re-evaluating any responses.

    A category without a stored score is treated as not run. Cost and latency come from the results that produced
    the stored scores. Returns one row per board, model and item, with its `value` and the model's `rank` on that board.
    """
    ensure_checkpoint_dir(spark)
    runs = list_completed_versions(spark, score_dir, "scores.jsonl")
    if not runs:
        raise FileNotFoundError(f"no evaluation has finished in {score_dir}")
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )
    scores = (
        spark.read.schema(SCORES_SCHEMA)
        .json(f"{runs[max(runs)]}/scores.jsonl", mode="FAILFAST")
        .checkpoint()
    )
    usage_run_dirs = sorted(
        {*runs.values()}
        & {*list_completed_versions(spark, score_dir, "usage.parquet").values()}
    )
    usage = spark.read.schema(USAGE_SCHEMA).parquet(
        *(f"{path}/usage.parquet" for path in usage_run_dirs)
    )

    tree = _roll_up_scores(scores, list_entries(cases)).checkpoint()
    sensitivity = scores.filter(F.col("configs").isNotNull()).select(
        "model", "configs", "variance", "std", "max_delta"
    )
    scored_models = registry.select("model", "display_name").join(
        scores, "model", "left_semi"
    )
    current_usage = usage.join(scores, [*SCORE_KEY, "run"], "left_semi")

    run_dir = new_version_path(spark, out_dir)
    section_items = _write_section_boards(tree, registry, run_dir)
    format_rankings = _write_format_board(scored_models, sensitivity, run_dir).filter(
        F.col("configs").isNotNull()
    )
    overall_rankings = _write_overall_board(
        tree, current_usage, sensitivity, registry, run_dir
    )

    id_cols = ["model", "rank", "display_name"]
    spread_metrics = F.create_map(F.lit("max_delta"), "max_delta", F.lit("std"), "std")
    format_metrics = F.map_concat(
        spread_metrics, F.map_from_arrays("configs.config", "configs.accuracy")
    )
    format_items = format_rankings.select(
        *id_cols, F.explode(format_metrics).alias("item", "value")
    )
    overall_items = overall_rankings.unpivot(
        id_cols,
        [*ALWAYS_SHOWN_NODES, "irrelevance", "format_max_delta"],
        "item",
        "value",
    )
    return section_items.unionByName(
        overall_items.withColumn("board", F.lit("overall"))
    ).unionByName(format_items.withColumn("board", F.lit(FORMAT_CATEGORY)))


def show_board(
    spark: SparkSession,
    out_dir: str,
    board: str = "overall",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read the latest version of a published board in rank order, optionally selecting `columns` by CSV header."""
    versions = list_completed_versions(spark, out_dir, f"{board}.csv")
    if not versions:
        raise FileNotFoundError(f"no {board} board has been published in {out_dir}")
    board_df = spark.read.csv(
        f"{versions[max(versions)]}/{board}.csv", multiLine=True, **CSV_OPTIONS
    )
    if missing_cols := [
        header
        for header in dict.fromkeys(["Rank", *(columns or ())])
        if header not in board_df.columns
    ]:
        raise ValueError(f"the board has no column {', '.join(missing_cols)}")
    # Missing values are written as N/A, so any cell that Spark reads as null is an empty string.
    output_cols = (
        F.coalesce(f"`{name}`", F.lit("")).alias(name)
        for name in columns or board_df.columns
    )
    return board_df.orderBy(F.col("Rank").cast("int")).select(*output_cols)


def show_leaderboard(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the main columns of the published overall board in rank order, reading only its CSV."""
    board_df = show_board(spark, out_dir, columns=list(MAIN_HEADINGS.values())).toDF(
        *MAIN_HEADINGS
    )
    return board_df.withColumn("rank", F.col("rank").cast("int"))
