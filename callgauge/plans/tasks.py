"""Jobs that profile the task table, compute features from it, and build it from raw test cases.

A task is a request together with its available tools. Its label, `can_answer`, is 1 if one of the tools fits and
0 if the agent should refuse.
"""

from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callgauge.functions.json_values import (
    ALLOW_DUPLICATE_KEYS,
    DICT_TYPE,
    LIST_TYPE,
    parse_json_strict,
    get_json_string,
)
from callgauge.operators.ranking import exact_quantiles, with_ranks, with_running_total
from callgauge.plans.function_docs import JSON_SCHEMA_TYPES
from callgauge.sources.folders import ensure_checkpoint_dir, new_version_path
from callgauge.sources.schemas import AGENT_TASKS, EVAL_CASES, TASK_LEXICON

LABEL = "can_answer"

# Maps each situation score used for clustering to the name of its z-score column.
SITUATION_AXES = {
    "semantic_match": "z_match",
    "tool_load": "z_tool_load",
    "risk": "z_risk",
}

# Maps each per-tool output column to the task column averaged over the tasks that offer the tool.
TOOL_MEANS = {
    "answer_rate": LABEL,
    "avg_co_available_tools": "num_available_tools",
    "avg_query_word_count": "query_word_count",
    "avg_total_params": "total_params",
    "avg_required_params": "total_required_params",
    "live_rate": "is_live_benchmark",
}

# Type tags of collection-valued parameters.
STRUCTURED_TAGS = ["array", "tuple", "dict", "Array", "ArrayList", "HashMap"]

# Maps each flag column to the lexicon kind whose keywords set it when they appear in the query.
SIGNALS = {
    "query_code_signal": "code",
    "query_temporal_signal": "temporal",
    "query_sensitive_data_signal": "sensitive",
}


def _safe_divide(part: Column | str, whole: Column | str) -> Column:
    """Divide `part` by `whole`, returning 0 for a zero divisor, as all task ratio features do."""
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


# Exploratory analysis


def profile_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column, overall and per label: counts, moments, exact quartiles and the most frequent value.

    All statistics are derived from a single table of value counts per column.
    """
    ensure_checkpoint_dir(spark)
    tasks = spark.read.schema(AGENT_TASKS).parquet(f"{data_dir}/agent_tasks.parquet")

    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            (F.lit(None) if dtype == "string" else F.col(name))
            .cast("double")
            .alias("value"),
            (F.col(name) if dtype == "string" else F.lit(None))
            .cast("string")
            .alias("text"),
        )
        for name, dtype in tasks.dtypes
    ]
    group_keys = ["subset", "column_name"]
    value = F.col("value")
    text = F.col("text")
    count = F.col("count")
    value_counts = (
        tasks.select(LABEL, F.inline(F.array(*column_structs)))
        .withColumn(
            "subset", F.explode(F.array(F.lit("all"), F.col(LABEL).cast("string")))
        )
        .groupBy(*group_keys, "value", "text")
        .count()
        .checkpoint()
    )

    is_not_null = value.isNotNull() | text.isNotNull()
    summary = value_counts.groupBy(*group_keys).agg(
        F.sum(F.when(is_not_null, count).otherwise(0)).alias("filled"),
        F.sum(F.when(is_not_null, 0).otherwise(count)).alias("nulls"),
        F.count_if(is_not_null).alias("distinct_values"),
        (F.sum(value * count) / F.sum(F.when(value.isNotNull(), count))).alias("mean"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
        F.min(F.when(text.isNotNull(), F.struct(-count, text)))["text"].alias(
            "top_value"
        ),
        F.max(F.when(text.isNotNull(), count)).alias("top_count"),
    )
    numeric_counts = value_counts.where(value.isNotNull())
    variance = F.try_divide(
        F.sum(count * F.pow(value - F.col("mean"), 2)), F.sum(count) - 1
    )
    stddevs = (
        numeric_counts.join(summary, group_keys)
        .groupBy(*group_keys)
        .agg(F.sqrt(variance).alias("std"))
    )
    quartiles = exact_quantiles(
        numeric_counts, group_keys, {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    stat_cols = ["mean", "std", "minimum", "q1", "median", "q3", "maximum"]
    return (
        summary.join(stddevs, group_keys, "left")
        .join(quartiles, group_keys, "left")
        .select(
            *group_keys,
            "filled",
            "nulls",
            "distinct_values",
            *stat_cols,
            "top_value",
            "top_count",
        )
    )


def task_crosstabs(
    spark: SparkSession, data_dir: str, top_aspects: int = 12
) -> DataFrame:
    """Cross-tabulate the label by live flag, domain, complexity, aspect coverage and the most common aspects."""
    tasks = spark.read.schema(AGENT_TASKS).parquet(f"{data_dir}/agent_tasks.parquet")

    coverage = F.col("aspect_coverage_ratio")
    coverage_bin = (
        F.when(coverage <= -0.01, None)
        .when(coverage <= 0, "0")
        .when(coverage <= 0.5, "(0, 0.5]")
        .when(coverage <= 1, "(0.5, 1]")
    )
    aspect_cols = ["query_aspects", "tool_aspects"]
    dimensions = [
        "is_live_benchmark",
        "task_domain",
        "task_complexity",
        *aspect_cols,
        "coverage_bin",
    ]
    counts = (
        tasks.withColumn("is_live_benchmark", F.col("is_live_benchmark").cast("string"))
        .withColumn("coverage_bin", coverage_bin)
        .unpivot(LABEL, dimensions, "dimension", "value")
        .where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(
            F.count("*").alias("tasks"),
            F.count_if(F.col(LABEL) == 0).alias("refused"),
            F.count_if(F.col(LABEL) == 1).alias("answerable"),
        )
        .withColumn("answer_rate", F.col("answerable") / F.col("tasks"))
    )
    ranked = with_ranks(counts, ["dimension"], "int", rank=[F.desc("tasks"), "value"])
    return ranked.where(
        ~F.col("dimension").isin(aspect_cols) | (F.col("rank") <= top_aspects)
    )


def task_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of numeric columns, excluding nulls pairwise."""
    tasks = spark.read.schema(AGENT_TASKS).parquet(f"{data_dir}/agent_tasks.parquet")

    numeric_cols = [name for name, dtype in tasks.dtypes if dtype != "string"]
    means = tasks.agg(*map(F.avg, numeric_cols)).first()
    centred = tasks.select(
        *(
            (F.col(name) - (mean or 0.0)).alias(name)
            for name, mean in zip(numeric_cols, means)
        )
    )

    def compute_pairwise_stats(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        """Yield partial aggregates per batch via matrix products. Entry (a, b) aggregates a where b is non-null."""
        for batch in batches:
            non_null_mask = batch.notna().to_numpy(float)
            values = batch.fillna(0).to_numpy()
            subsets = [
                batch[batch[name].notna()] if batch[name].hasnans else None
                for name in numeric_cols
            ]
            batch_min, batch_max = batch.min(), batch.max()
            matrices = {
                "sum": values.T @ non_null_mask,
                "squares": (values**2).T @ non_null_mask,
                "low": np.array(
                    [batch_min if rows is None else rows.min() for rows in subsets]
                ).T,
                "high": np.array(
                    [batch_max if rows is None else rows.max() for rows in subsets]
                ).T,
            }
            yield pd.DataFrame(
                {
                    "column_a": np.repeat(numeric_cols, len(numeric_cols)),
                    "column_b": np.tile(numeric_cols, len(numeric_cols)),
                    "tasks": (non_null_mask.T @ non_null_mask).ravel().astype("int64"),
                    "products": (values.T @ values).ravel(),
                    **{
                        f"{name}_a": matrix.ravel() for name, matrix in matrices.items()
                    },
                    **{
                        f"{name}_b": matrix.T.ravel()
                        for name, matrix in matrices.items()
                    },
                }
            )

    def sum_squared_deviations(side: str) -> Column:
        has_variance = F.min(f"low_{side}") < F.max(f"high_{side}")
        return F.when(
            has_variance,
            F.sum(f"squares_{side}") - F.pow(F.sum(f"sum_{side}"), 2) / F.sum("tasks"),
        )

    schema = """column_a string, column_b string, tasks bigint, products double,
        sum_a double, squares_a double, low_a double, high_a double,
        sum_b double, squares_b double, low_b double, high_b double"""
    co_moment = F.sum("products") - F.try_divide(
        F.sum("sum_a") * F.sum("sum_b"), F.sum("tasks")
    )
    correlation = F.try_divide(
        co_moment, F.sqrt(sum_squared_deviations("a") * sum_squared_deviations("b"))
    )
    clipped_correlation = F.when(
        F.abs(correlation) > 1, F.signum(correlation)
    ).otherwise(correlation)
    return (
        centred.mapInPandas(compute_pairwise_stats, schema)
        .groupBy("column_a", "column_b")
        .agg(F.sum("tasks").alias("tasks"), clipped_correlation.alias("correlation"))
    )


# Task and tool features


def _parse_tool_names() -> Column:
    """Split `tool_names` into an array of distinct, trimmed, non-empty names."""
    names = F.coalesce("tool_names", F.lit(""))
    return F.array_distinct(
        F.regexp_extract_all(names, F.lit(r"(?U)[^|\s](?:[^|]*[^|\s])?"), 0)
    )


def long_query_threshold(tasks: DataFrame) -> float:
    """Return the exact upper quartile of query word counts, above which a query is considered long."""
    counts = tasks.groupBy(F.col("query_word_count").alias("value")).count()
    return exact_quantiles(counts, [], {"q3": 0.75}).first().q3 or 0.0


def engineered_features(long_query_words: float) -> dict[str, Column]:
    """Return the expressions for the 14 engineered task features, keyed by column name."""

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("query", F.lit(pattern))

    tool_prefixes = F.array_distinct(
        F.transform(_parse_tool_names(), lambda name: F.substring_index(name, ".", 1))
    )
    token_start_pattern = F.lit("(?<![A-Za-z0-9])[A-Za-z0-9]|(?<=[a-z])[A-Z]")
    return {
        "required_params_ratio": _safe_divide("total_required_params", "total_params"),
        "avg_params_per_tool": _safe_divide("total_params", "num_available_tools"),
        "query_avg_word_length": _safe_divide(
            count_matches("[A-Za-z0-9']"), count_matches("[A-Za-z0-9']+")
        ),
        "query_mentions_number": F.col("query").rlike("[0-9]").cast("int"),
        "tool_name_diversity": F.array_size(tool_prefixes),
        "query_has_question": F.col("query").contains("?").cast("int"),
        "query_uppercase_ratio": _safe_divide(
            count_matches("(?<![A-Za-z])[A-Z]{2,}+(?![a-z])"),
            count_matches("[A-Za-z]+"),
        ),
        "log_total_params": F.log1p("total_params"),
        "no_available_tools_flag": (F.col("num_available_tools") == 0).cast("int"),
        "required_params_per_tool": _safe_divide(
            "total_required_params", "num_available_tools"
        ),
        "quoted_string_count": (
            F.floor(count_matches("'") / 2) + F.floor(count_matches('"') / 2)
        ).cast("int"),
        "long_query_flag": (F.col("query_word_count") > long_query_words).cast("int"),
        "tool_desc_per_tool": _safe_divide(
            "tool_description_total_length", "num_available_tools"
        ),
        "tool_name_token_count": F.regexp_count(
            F.coalesce("tool_names", F.lit("")), token_start_pattern
        ),
    }


def engineer_task_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14 engineered features of every task."""
    tasks = spark.read.schema(AGENT_TASKS).parquet(f"{data_dir}/agent_tasks.parquet")
    features = engineered_features(long_query_threshold(tasks))
    return tasks.withColumns(features).select("task_uid", *features)


def with_split(tasks: DataFrame, seed: int = 42) -> DataFrame:
    """Add `split`: 80% train, 10% validation and 10% test within each label, ordered by a seeded hash of the id."""
    hashed = tasks.withColumn("digest", F.md5(F.concat(F.lit(f"{seed}:"), "task_uid")))
    scaled_rank = F.col("so_far") * 10
    total = F.col("total")
    split = (
        F.when(scaled_rank <= total * 8, "train")
        .when(scaled_rank <= total * 9, "validation")
        .otherwise("test")
    )
    ranked = with_running_total(hashed, F.lit(1), ["digest", "task_uid"], [LABEL])
    return ranked.select(*tasks.columns, split.alias("split"))


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Deterministically split the tasks 80/10/10 into train, validation and test, stratified by label."""
    tasks = spark.read.schema(AGENT_TASKS).parquet(f"{data_dir}/agent_tasks.parquet")
    return with_split(tasks.select("task_uid", LABEL), seed)


def with_z_scores(rows: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Add the z-score of each column in `names` under its mapped name. Constant columns score 0."""
    moments = rows.agg(
        *(
            F.array(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
            for name in names
        )
    ).first()
    return rows.withColumns(
        {
            new_name: (F.col(name) - mean) / std if std else F.lit(0.0)
            for (name, new_name), (mean, std) in zip(names.items(), moments)
        }
    )


def with_situation_scores(tasks: DataFrame) -> DataFrame:
    """Add four interpretable scores to each task, plus the z-scores used for clustering."""

    def clip(name: str, upper_bound: float) -> Column:
        return F.least(F.greatest(name, F.lit(0.0)), F.lit(upper_bound))

    def log_scale(count: Column | str) -> Column:
        return F.log1p(F.greatest(count, F.lit(0)))

    score_terms = {
        "semantic_match": [
            F.col("aspect_coverage_ratio"),
            clip("query_tool_token_jaccard", 0.4) / 0.4,
            clip("query_tool_action_overlap", 2) / 2,
        ],
        "tool_load": [
            log_scale("num_available_tools"),
            log_scale("total_params"),
            log_scale("total_required_params"),
        ],
        "risk": [
            log_scale("risky_tool_action_count"),
            F.col("query_sensitive_data_signal"),
            F.col("query_code_signal"),
            F.col("query_temporal_signal"),
        ],
        "query_load": [
            log_scale(clip("query_word_count", 200)),
            log_scale("query_multi_intent_score"),
            log_scale(clip("query_specificity_score", 20)),
        ],
    }
    scored = tasks.withColumns(
        {name: sum(terms) / len(terms) for name, terms in score_terms.items()}
    )
    return with_z_scores(scored, SITUATION_AXES)


def situation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four interpretable scores per task, three of which are also standardised for clustering."""
    tasks = spark.read.schema(AGENT_TASKS).parquet(f"{data_dir}/agent_tasks.parquet")
    return with_situation_scores(tasks).select(
        "task_uid", *SITUATION_AXES, "query_load", *SITUATION_AXES.values()
    )


def tool_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-tool features: the number of tasks that offer the tool and averages over those tasks."""
    tasks = spark.read.schema(AGENT_TASKS).parquet(f"{data_dir}/agent_tasks.parquet")

    avg_params = F.col("avg_total_params")
    return (
        tasks.withColumn("tool_name", F.explode(_parse_tool_names()))
        .groupBy("tool_name")
        .agg(
            F.count("*").alias("n_tasks"),
            *(F.avg(column).alias(name) for name, column in TOOL_MEANS.items()),
        )
        .select(
            "tool_name",
            F.substring_index("tool_name", ".", 1).alias("tool_prefix"),
            "n_tasks",
            *TOOL_MEANS,
            F.log1p("n_tasks").alias("log_n_tasks"),
            F.log1p(avg_params).alias("log_avg_total_params"),
            F.when(avg_params > 0, F.col("avg_required_params") / avg_params)
            .otherwise(0.0)
            .alias("required_param_share"),
        )
    )


# Building tasks from raw test cases


def _tokenize(text: Column | str, pattern: str = "[A-Za-z0-9]+") -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(pattern), 0), lambda token: F.lower(token)
    )


def _tokenize_words(text: Column | str) -> Column:
    """Tokenize text for keyword matching. Unlike the tokens for structural features, these are not ASCII-only."""
    return _tokenize(text, r"[\p{L}\p{N}]+")


def _extract_strings(array_col: str, path: str) -> Column:
    return F.array_compact(
        F.transform(array_col, lambda value: get_json_string(value, path))
    )


def _parse_cases(cases: DataFrame) -> DataFrame:
    """Extract the query, tool names, parameters and tokens of cases that have a valid array of function documents."""
    user_messages = F.filter(
        F.coalesce(F.get("question", 0), F.array()),
        lambda message: message["role"] == "user",
    )
    properties = F.transform(
        "docs",
        lambda doc: F.map_values(
            F.try_variant_get(doc, "$.parameters.properties", DICT_TYPE)
        ),
    )
    required = F.transform(
        "docs", lambda doc: F.try_variant_get(doc, "$.parameters.required", LIST_TYPE)
    )
    # Parsing is expensive, so repartition first to balance the load. Use explode to drop unparseable cases,
    # because a filter would make Spark parse every case twice.
    return (
        cases.where(F.col("function_docs").isNotNull())
        .repartition("case_id")
        .withColumn(
            "docs",
            F.explode(
                F.array_compact(F.array(parse_json_strict("function_docs", LIST_TYPE)))
            ),
        )
        .withColumns(
            {
                "query": F.array_join(user_messages["content"], " "),
                "tool_names": F.array_join(_extract_strings("docs", "$.name"), "|"),
                "params": F.flatten(F.array_compact(properties)),
                "required": F.flatten(F.array_compact(required)),
            }
        )
        .withColumns(
            {
                "query_tokens": _tokenize("query"),
                "tool_tokens": _tokenize("tool_names"),
                "query_words": _tokenize_words("query"),
                "name_words": _tokenize_words(
                    F.regexp_replace("tool_names", r"(\p{Ll})(?=\p{Lu})", "$1 ")
                ),
                "tags": _extract_strings("params", "$.type"),
                "described": _extract_strings("params", "$.description"),
            }
        )
    )


def _structural_features() -> dict[str, Column]:
    """Return the expressions for the label, counts and token overlaps of a parsed case."""
    size = F.array_size
    structured_tags = F.filter("tags", lambda tag: tag.isin(STRUCTURED_TAGS))
    intersection = F.array_intersect("query_tokens", "tool_tokens")
    union = F.array_union("query_tokens", "tool_tokens")
    return {
        LABEL: (~F.col("dataset").contains("irrelevance")).cast("int"),
        "is_live_benchmark": F.col("dataset").contains("live").cast("int"),
        "query": F.col("query"),
        "tool_names": F.col("tool_names"),
        "num_available_tools": size("docs"),
        "query_word_count": F.regexp_count("query", F.lit(r"\S+")),
        "total_params": size("params"),
        "total_required_params": size("required"),
        "structured_param_ratio": _safe_divide(size(structured_tags), size("params")),
        "tool_description_total_length": F.length(
            F.array_join(_extract_strings("docs", "$.description"), "")
        ),
        "avg_param_description_length": F.try_divide(
            F.length(F.array_join("described", "")), size("described")
        ),
        "query_unique_token_ratio": _safe_divide(
            size(F.array_distinct("query_tokens")), size("query_tokens")
        ),
        "query_tool_token_jaccard": _safe_divide(size(intersection), size(union)),
    }


def _with_keywords(parsed_cases: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add the lexicon entries that match each parsed case's query (`in_query`) and tool names (`in_names`).

    Entries are tokenized like the text, so matching is case-insensitive and supports multi-word phrases. They are
    joined on their first token and listed once per occurrence. `asked` and `offered` hold the aspects of the query
    matches and the tool name matches respectively.
    """
    ensure_checkpoint_dir(parsed_cases.sparkSession)
    parsed_cases = parsed_cases.checkpoint()
    aspect = F.when(F.col("kind") == "aspect", F.col("aspect")).alias("aspect")
    lexicon_entries = lexicon.select(
        "kind", aspect, _tokenize_words("word").alias("words")
    ).distinct()

    def find_matches(tokens_col: str) -> Column:
        def match_at_position(_: Column, position: Column) -> Column:
            return F.filter(
                F.coalesce("candidates", F.array()),
                lambda entry: F.slice(
                    tokens_col, position + 1, F.array_size(entry["words"])
                )
                == entry["words"],
            )

        return F.flatten(F.transform(tokens_col, match_at_position))

    def extract_aspects(matches_col: str) -> Column:
        return F.sort_array(
            F.array_distinct(F.array_compact(F.col(matches_col)["aspect"]))
        )

    candidates = (
        parsed_cases.select(
            "case_id",
            F.explode(F.array_union("query_words", "name_words")).alias("token"),
        )
        .join(lexicon_entries.withColumn("token", F.get("words", 0)), "token")
        .groupBy("case_id")
        .agg(F.collect_list(F.struct("kind", "aspect", "words")).alias("candidates"))
    )
    return (
        parsed_cases.join(candidates, "case_id", "left")
        .withColumns(
            {
                "in_query": find_matches("query_words"),
                "in_names": find_matches("name_words"),
            }
        )
        .withColumns(
            {
                "asked": extract_aspects("in_query"),
                "offered": extract_aspects("in_names"),
            }
        )
    )


def _lexicon_features() -> dict[str, Column]:
    """Return the expressions for the aspect, action, risk and schema rigidity features of a keyword-matched case."""

    def get_keywords(matches_col: str, kind: str) -> Column:
        return F.filter(matches_col, lambda entry: entry["kind"] == kind)["words"]

    size = F.array_size
    covered_aspects = F.array_intersect("asked", "offered")
    tool_actions = get_keywords("in_names", "action")
    intent_count = size(get_keywords("in_query", "intent"))
    complexity = (
        size("docs")
        + size("params") / 4
        + F.regexp_count("query", F.lit(r"\S+")) / 25
        + intent_count
    )
    quoted_string_count = F.regexp_count(
        "query", F.lit(r""""[^"]+"|(?<!\w)'[^']+'(?!\w)""")
    )
    specific_token_count = size(
        F.filter(
            "query_tokens", lambda token: token.rlike(r"\d") | (F.length(token) >= 10)
        )
    )
    schema_types = F.create_map(*map(F.lit, chain(*JSON_SCHEMA_TYPES.items())))
    distinct_types = F.array_distinct(
        F.transform("tags", lambda tag: F.coalesce(schema_types[tag], F.lit("string")))
    )
    enum_count = size(
        F.filter(
            "params",
            lambda param: F.try_variant_get(param, "$.enum", "variant").isNotNull(),
        )
    )
    return {
        "task_complexity": F.when(complexity < 3, "low")
        .when(complexity < 7, "medium")
        .otherwise("high"),
        "task_domain": F.coalesce(
            F.get(F.concat(covered_aspects, "asked", "offered"), 0), F.lit("other")
        ),
        "query_aspects": F.when(size("asked") == 0, "none").otherwise(
            F.array_join("asked", "|")
        ),
        "tool_aspects": F.when(size("offered") == 0, "none").otherwise(
            F.array_join("offered", "|")
        ),
        "query_aspect_count": size("asked"),
        "tool_aspect_count": size("offered"),
        "aspect_overlap_count": size(covered_aspects),
        "aspect_coverage_ratio": _safe_divide(size(covered_aspects), size("asked")),
        "aspect_mismatch_count": size(F.array_except("asked", "offered")),
        "query_tool_action_overlap": size(
            F.array_intersect(tool_actions, get_keywords("in_query", "action"))
        ),
        "tool_action_verb_count": size(tool_actions),
        "risky_tool_action_count": size(get_keywords("in_names", "risky")),
        "query_multi_intent_score": intent_count,
        "query_specificity_score": quoted_string_count + specific_token_count,
        **{
            name: (size(get_keywords("in_query", kind)) > 0).cast("int")
            for name, kind in SIGNALS.items()
        },
        "param_type_diversity": size(distinct_types),
        "schema_rigidity_score": _safe_divide(
            size("required") + 2 * enum_count, size("params")
        ),
    }


def tasks_from_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one labelled task with structural features from every test case that has function documents."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    features = _structural_features()
    return _parse_cases(cases).withColumns(features).select("case_id", *features)


def task_lexicon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive aspect, action, risk, intent, specificity and rigidity features of test cases from `task_lexicon`."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    lexicon = spark.read.schema(TASK_LEXICON).parquet(
        f"{data_dir}/task_lexicon.parquet"
    )
    features = _lexicon_features()
    enriched_cases = _with_keywords(_parse_cases(cases), lexicon).withColumns(features)
    return enriched_cases.select("case_id", *features).drop(
        "task_complexity", "task_domain"
    )


def task_table_from_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a complete `agent_tasks` table from raw test cases, so the refusal study can run on any test set."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    lexicon = spark.read.schema(TASK_LEXICON).parquet(
        f"{data_dir}/task_lexicon.parquet"
    )

    tasks = (
        _with_keywords(_parse_cases(cases), lexicon)
        .withColumns(
            {
                "task_uid": F.col("case_id"),
                **_structural_features(),
                **_lexicon_features(),
            }
        )
        .select(*StructType.fromDDL(AGENT_TASKS).names)
    )
    path = f"{new_version_path(spark, out_dir)}/agent_tasks.parquet"
    tasks.write.parquet(path)
    return spark.read.schema(AGENT_TASKS).parquet(path)
