"""Jobs that convert test cases into inference inputs: entries, their tools and their messages.

A case is one line of a dataset. An entry is a case run under one category, and is what a model responds to.
Most cases produce one entry. Web-search and memory cases produce one per variant, and the cases selected for the
prompt-format test produce 26 more.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.functions.json_values import (
    ALLOW_DUPLICATE_KEYS,
    DICT_TYPE,
    parse_json_strict,
    get_json_string,
)
from callgauge.sources.folders import ensure_checkpoint_dir, new_version_path
from callgauge.sources.schemas import EVAL_CASES, TOOLKIT_DOCS

FORMAT_CATEGORY = "format_sensitivity"

# Regexes matching the categories scored on a final chat message, and all multi-step categories, respectively.
AGENTIC_PATTERN = "web_search|memory"
CONVERSATIONAL_PATTERN = "multi_turn|web_search|memory"

# Datasets that run under multiple categories, mapped to those categories.
VARIANTS = {
    "web_search": ["web_search_base", "web_search_no_snippet"],
    "memory": ["memory_kv", "memory_vector", "memory_rec_sum"],
    "memory_prereq": [
        "memory_kv_prereq",
        "memory_vector_prereq",
        "memory_rec_sum_prereq",
    ],
}

# Prompt format settings and their allowed values.
FORMAT_SETTINGS = {
    "ret_fmt": ("python", "json", "verbose_xml", "concise_xml"),
    "tool_call_tag": ("True", "False"),
    "func_doc_fmt": ("python", "xml", "json"),
    "prompt_fmt": ("plaintext", "markdown"),
    "style": ("classic", "experimental"),
}

# Every combination of the first three settings, plus one config for each alternative value of the last two.
FORMAT_CONFIGS = [
    "&".join(f"{name}={value}" for name, value in zip(FORMAT_SETTINGS, values))
    for values in (
        *product(*list(FORMAT_SETTINGS.values())[:3], ["plaintext"], ["classic"]),
        ("python", "False", "json", "markdown", "classic"),
        ("python", "False", "json", "plaintext", "experimental"),
    )
]

# Prefix of a tool call's output when the call itself failed to execute.
EXECUTION_ERROR_PREFIX = "Error during execution: "

ANSWER_FORMAT_MESSAGE = (
    "End with one message of the form {'answer': ..., 'context': ...}, holding a short, exact answer and a "
    "sentence on how you found it. If you cannot find the answer, say so in both fields."
)


def list_entries(cases: DataFrame, formats: bool = True) -> DataFrame:
    """Explode cases into one row per entry, adding `entry_id`, `category` and the per-category `entry_index`.

    `config` holds the prompt format of format-test entries, which are included only if `formats` is true.
    """
    dataset = F.col("dataset")
    case_id = F.col("case_id")
    categories = F.coalesce(
        *(
            F.when(dataset == name, F.lit(variants))
            for name, variants in VARIANTS.items()
        ),
        F.array(dataset),
    )
    in_format_test = F.col("format_pos").isNotNull() & F.lit(formats)
    format_count = F.when(in_format_test, len(FORMAT_CONFIGS)).otherwise(0)
    variants = F.concat(
        F.array_repeat(F.lit(FORMAT_CATEGORY), format_count), categories
    )

    is_format_entry = F.col("variant_no") < format_count
    format_index = F.col("format_pos") * len(FORMAT_CONFIGS) + F.col("variant_no")
    entry_id = (
        F.when(
            is_format_entry,
            F.concat_ws(
                ":", F.concat_ws("_", "category", "entry_index"), "config", case_id
            ),
        )
        .when(
            case_id.startswith(dataset),
            F.concat("category", F.substr(case_id, F.length(dataset) + 1)),
        )
        .otherwise(case_id)
    )
    return (
        cases.select("*", F.posexplode(variants).alias("variant_no", "category"))
        .withColumn(
            "config",
            F.when(is_format_entry, F.get(F.lit(FORMAT_CONFIGS), "variant_no")),
        )
        .withColumn(
            "entry_index",
            F.when(is_format_entry, format_index).otherwise(F.col("line_no")),
        )
        .withColumn("entry_id", entry_id)
        .drop("variant_no")
    )


def cross_join_models(entries: DataFrame, models: DataFrame) -> DataFrame:
    """Cross join entries and models to produce every pair in a full run.

    Entries are salted by hash and each model is replicated once per salt bucket, so the work is evenly
    distributed whether or not Spark broadcasts the models.
    """
    num_buckets = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated_models = models.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    salted_entries = entries.withColumn(
        "lane", F.pmod(F.xxhash64("entry_id"), num_buckets)
    )
    return salted_entries.join(replicated_models, "lane").drop("lane")


def parse_category_from_id(entry_id: Column | str) -> Column:
    """Extract the category from an entry id: the prefix before any colon, without the trailing index."""
    return F.coalesce(
        F.get(F.regexp_extract_all(entry_id, F.lit(r"\A([^:]+)_"), 1), 0),
        F.lit("unknown"),
    )


def with_dependencies(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `depends_on`: the ordered prerequisites in `entries` that must populate the memory store first.

    Prerequisites share the entry's scenario, backend and `by` columns. Entries outside any chain bypass the join,
    where their null scenario would be a heavily skewed key. The chains are checkpointed because Spark only splits
    a very common scenario's skewed partition when both sides of the join are plain shuffles.
    """
    ensure_checkpoint_dir(entries.sparkSession)
    in_chain = (
        F.col("dataset").isin("memory", "memory_prereq") & F.col("scenario").isNotNull()
    )
    memory_entries = entries.filter(in_chain).withColumn(
        "backend", F.replace("category", F.lit("_prereq"))
    )
    join_keys = [*by, "scenario", "backend"]
    sort_key = F.struct("line_no", "case_id", "entry_id")
    chains = (
        memory_entries.filter(F.col("dataset") == "memory_prereq")
        .groupBy(*join_keys)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("chain"))
        .checkpoint()
    )
    prereqs = F.filter(
        F.coalesce("chain", F.array()),
        lambda prereq: (F.col("dataset") == "memory") | (prereq < sort_key),
    )
    joined = memory_entries.join(chains.hint("merge"), join_keys, "left")
    dependent_entries = joined.select(
        *entries.columns, prereqs["entry_id"].alias("depends_on")
    )
    return dependent_entries.unionByName(
        entries.filter(~in_chain).withColumn("depends_on", F.array())
    )


def _tool_classes() -> Column:
    """Return an entry's tool classes: the backend class for memory entries, otherwise the case's classes."""
    memory_class = F.regexp_replace(
        F.replace("category", F.lit("_prereq")), "^memory_", "MemoryAPI_"
    )
    uses_memory = F.col("dataset").isin("memory", "memory_prereq")
    return F.when(uses_memory, F.array(memory_class)).otherwise(
        F.col("involved_classes")
    )


def build_request_turns() -> Column:
    """Return a case's turns, prepending the answer-format system message for web-search and memory cases."""
    question = F.col("question")
    system_message = F.struct(
        F.lit("system").alias("role"), F.lit(ANSWER_FORMAT_MESSAGE).alias("content")
    )
    first_turn = F.concat(
        F.array(system_message), F.coalesce(F.get(question, 0), F.array())
    )
    turns_with_prompt = F.concat(
        F.array(first_turn), F.slice(question, 2, F.array_size(question))
    )
    return F.when(
        F.col("dataset").isin("web_search", "memory"), turns_with_prompt
    ).otherwise(question)


def expand_entries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    input_format: str = "parquet",
) -> DataFrame:
    """Expand the cases into runnable entries: web-search variants, memory backends, prerequisite chains.

    Web-search and memory entries start with a system message that specifies the answer format. Writes `entries`
    partitioned by category, with their messages and accepted answers, and returns a summary row per entry.
    """
    cases = spark.read.load(
        f"{data_dir}/eval_cases.{input_format}",
        input_format,
        EVAL_CASES,
        mode="FAILFAST",
    )

    dataset = F.col("dataset")
    question = F.col("question")
    entries = list_entries(cases, formats=False).withColumns(
        {
            "show_snippet": F.when(
                dataset == "web_search", F.col("category") == "web_search_base"
            ),
            "classes": _tool_classes(),
            "question": build_request_turns(),
        }
    )
    summary_cols = [
        "entry_id",
        "case_id",
        "category",
        "show_snippet",
        "classes",
        "depends_on",
    ]
    runnable = with_dependencies(entries).select(
        *summary_cols, "question", "function_docs", "accepted"
    )

    # Range partitioning keeps the file count per category low, but still splits a category too large for one task.
    path = f"{new_version_path(spark, out_dir)}/entries.jsonl"
    runnable.repartitionByRange("category", "entry_id").write.partitionBy(
        "category"
    ).json(path, ignoreNullFields=False)
    first_roles = F.coalesce(F.get(question, 0)["role"], F.array())
    return (
        spark.read.schema(runnable.schema)
        .json(path)
        .select(*summary_cols, first_roles.alias("first_roles"))
    )


def parse_format_settings(config: Column) -> list[Column]:
    values = {
        name: F.regexp_extract(config, rf"(?:^|&){name}=(\w+)", 1)
        for name in FORMAT_SETTINGS
    }
    values["tool_call_tag"] = values["tool_call_tag"] == "True"
    return [value.alias(name) for name, value in values.items()]


def format_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each case selected for the format test under all 26 prompt formats, with its accepted answers."""
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    return (
        list_entries(cases.filter(F.col("format_pos").isNotNull()))
        .filter(F.col("config").isNotNull())
        .select(
            "entry_id",
            "case_id",
            "entry_index",
            "config",
            *parse_format_settings(F.col("config")),
            "accepted",
        )
    )


def parse_format_entry_id(entry_id: Column) -> Column:
    """Parse a format entry id into a struct of `entry_index`, `case_id` and the five settings. Raises if malformed."""
    settings_pattern = "&".join(
        f"{name}=(?:{'|'.join(values)})" for name, values in FORMAT_SETTINGS.items()
    )
    pattern = rf"\A{FORMAT_CATEGORY}_(-?\d+):({settings_pattern}):([^:]+)\z"
    index, config, case_id = (
        F.regexp_extract(entry_id, pattern, group) for group in (1, 2, 3)
    )
    parsed = F.struct(
        index.try_cast("bigint").alias("entry_index"),
        case_id.alias("case_id"),
        *parse_format_settings(config),
    )
    parse_error = F.raise_error(
        F.concat_ws(" ", F.lit("malformed format entry id:"), entry_id)
    )
    return F.when(entry_id.rlike(pattern), parsed).otherwise(parse_error)


def _collection_rules() -> dict[str, Column]:
    """Return the category membership predicate for each named collection."""
    category = F.col("category")
    section = F.col("section")
    language = F.col("language")
    is_single_turn = section.isin("live", "non_live")
    return {
        "all": F.lit(True),
        "all_scoring": section != FORMAT_CATEGORY,
        "live": section == "live",
        "non_live": section == "non_live",
        "multi_turn": section == "multi_turn",
        "agentic": section == "agentic",
        "single_turn": is_single_turn,
        "python": is_single_turn & (language == "python"),
        "non_python": is_single_turn & (language != "python"),
        "memory": category.contains("memory"),
        "web_search": category.contains("web_search"),
    }


def category_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the scored categories of every named collection, each with its section, language and entry count."""
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")

    category = F.col("category")
    section = (
        F.when(category.contains(FORMAT_CATEGORY), FORMAT_CATEGORY)
        .when(category.contains("live"), "live")
        .when(category.contains("multi_turn"), "multi_turn")
        .when(category.rlike(AGENTIC_PATTERN), "agentic")
        .otherwise("non_live")
    )
    language = (
        F.when(category.contains("javascript"), "javascript")
        .when(category.contains("java"), "java")
        .otherwise("python")
    )
    collections = F.array_compact(
        F.array(*(F.when(rule, name) for name, rule in _collection_rules().items()))
    )
    return (
        list_entries(cases)
        .filter(~category.contains("prereq"))
        .groupBy("category")
        .agg(F.count("*").alias("entries"))
        .withColumns({"section": section, "language": language})
        .select(
            F.explode(collections).alias("collection"),
            "category",
            "section",
            "language",
            "entries",
        )
    )


def resolve_categories(catalog: DataFrame, names: Sequence[str]) -> list[str]:
    """Resolve a mix of collection and category names to a sorted list of distinct categories in the catalog."""
    matched = catalog.filter(
        F.col("collection").isin(*names) | F.col("category").isin(*names)
    )
    categories = {row.category for row in matched.select("category").collect()}
    if unknown := set(names) - categories - set(_collection_rules()):
        raise ValueError(
            f"unknown categories or collections: {', '.join(sorted(unknown))}"
        )
    return sorted(categories)


def toolkit_functions(cases: DataFrame, toolkit: DataFrame) -> DataFrame:
    """Collect ordered `functions` (class, name, `doc`, `held_until`) per multi-turn, web-search and memory entry."""
    docs = toolkit.withColumn(
        "name", get_json_string(parse_json_strict("doc"), "$.name")
    )
    entry_classes = (
        list_entries(cases, formats=False)
        .filter(F.col("category").rlike(CONVERSATIONAL_PATTERN))
        .select(
            "entry_id",
            "missed_function",
            F.posexplode_outer(_tool_classes()).alias("class_no", "class_name"),
        )
    )
    holdouts = F.filter(
        "missed_function",
        lambda holdout: F.array_contains(holdout["names"], F.col("name")),
    )
    function = F.struct(
        "class_name", "name", "doc", F.array_min(holdouts["turn"]).alias("held_until")
    )
    sortable_function = F.when(
        F.col("doc").isNotNull(),
        F.struct("class_no", "line_no", function.alias("function")),
    )
    return (
        entry_classes.join(docs, "class_name", "left")
        .groupBy("entry_id")
        .agg(
            F.sort_array(F.collect_list(sortable_function))["function"].alias(
                "functions"
            )
        )
    )


def attach_toolkit_functions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join multi-turn, web-search and memory entries to the function documents of their tool classes.

    Returns one row per entry and document, with the turn until which the document is withheld, if any. Writes
    `entry_functions`: each entry's initially available documents and the withheld ones, grouped by turn.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    ensure_checkpoint_dir(spark)
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    toolkit = spark.read.schema(TOOLKIT_DOCS).parquet(
        f"{data_dir}/toolkit_docs.parquet"
    )

    entry_functions = toolkit_functions(cases, toolkit).checkpoint()

    def get_docs_added_at(turn: Column) -> Column:
        return F.filter(
            "functions", lambda function: function["held_until"].eqNullSafe(turn)
        )["doc"]

    turns = F.sort_array(F.array_distinct(F.array_compact("functions.held_until")))
    entry_functions.select(
        "entry_id",
        get_docs_added_at(F.lit(None)).alias("offered"),
        F.transform(
            turns,
            lambda turn: F.struct(
                turn.alias("turn"), get_docs_added_at(turn).alias("docs")
            ),
        ).alias("held_back"),
    ).write.json(f"{new_version_path(spark, out_dir)}/entry_functions.jsonl")

    functions = entry_functions.select(
        "entry_id", F.posexplode("functions").alias("func_no", "function")
    )
    return functions.select("entry_id", "func_no", "function.*")


def reshape_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adapt every chat turn to models without a system role or with strictly alternating roles.

    System messages become user messages, and consecutive user messages are merged. The turn's system prompt
    and last user message are also returned, for models that take them as separate arguments.
    """
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")

    def get_contents(role: str) -> Column:
        return F.filter("messages", lambda message: message["role"] == role)["content"]

    def is_user_or_system(position: Column) -> Column:
        return F.coalesce(
            F.get("messages", position)["role"].isin("system", "user"), F.lit(False)
        )

    def merge_group(start: Column, group_index: Column) -> Column:
        end = F.coalesce(F.get("starts", group_index + 1), F.array_size("messages"))
        return F.struct(
            F.when(is_user_or_system(start), "user")
            .otherwise(F.get("messages", start)["role"])
            .alias("role"),
            F.array_join(
                F.slice("messages", start + 1, end - start)["content"], "\n\n"
            ).alias("content"),
        )

    messages = F.transform(
        F.array_compact(F.coalesce("raw", F.array())),
        lambda message: message.withField(
            "content", F.coalesce(message["content"], F.lit(""))
        ),
    )
    group_starts = F.transform(
        "messages",
        lambda _, i: F.when(~(is_user_or_system(i) & is_user_or_system(i - 1)), i),
    )
    last_user = F.coalesce(
        F.try_element_at(get_contents("user"), F.lit(-1)),
        F.lit("User did not specify a query."),
    )
    return (
        cases.select("case_id", F.posexplode("question").alias("turn", "raw"))
        .withColumn("messages", messages)
        .withColumn("starts", F.array_compact(group_starts))
        .withColumn("merged", F.transform("starts", merge_group))
        .select(
            "case_id",
            "turn",
            F.get(get_contents("system"), 0).alias("system_prompt"),
            last_user.alias("last_user"),
            F.col("merged.role").alias("roles"),
            F.col("merged.content").alias("contents"),
        )
    )


def accepted_conversations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconstruct each multi-turn case's conversation from its accepted calls, for authors to review.

    A turn contains its opening messages, then every accepted call with its tool output, and finally one
    `state_info` message per tool class with its public attributes. Returns one row per message and writes `messages`
    partitioned by dataset. Accepted calls should never fail, so error outputs are also written to `failed_calls`.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")

    def build_call_messages(call: Column, call_index: Column) -> Column:
        return F.array(
            F.struct(F.lit("assistant").alias("role"), call.alias("content")),
            F.struct(
                F.lit("tool").alias("role"),
                F.get("logged.outputs", call_index).alias("content"),
            ),
        )

    def build_state_message(tool: Column) -> Column:
        public_attrs = F.map_filter(
            F.try_variant_get(tool["value"], "$", DICT_TYPE),
            lambda name, _: ~name.startswith("_"),
        )
        content = F.to_json(F.create_map(tool["key"], public_attrs))
        return F.when(
            public_attrs.isNotNull(),
            F.struct(F.lit("state_info").alias("role"), content.alias("content")),
        )

    message_groups = F.array(
        F.get("question", "turn"),
        F.flatten(F.transform("logged.calls", build_call_messages)),
        F.transform(
            F.map_entries(parse_json_strict("logged.state", DICT_TYPE)),
            build_state_message,
        ),
    )
    turn_messages = F.array_compact(F.flatten(F.array_compact(message_groups)))
    messages = (
        cases.filter(F.col("dataset").contains("multi_turn"))
        .select("*", F.posexplode("replay_log").alias("turn", "logged"))
        .select(
            "case_id",
            "dataset",
            "turn",
            F.posexplode(turn_messages).alias("message_no", "message"),
        )
        .select(
            "case_id",
            "dataset",
            "turn",
            "message_no",
            "message.role",
            "message.content",
        )
    )

    run_dir = new_version_path(spark, out_dir)
    messages.write.partitionBy("dataset").json(f"{run_dir}/messages.jsonl")
    written = (
        spark.read.schema(messages.schema)
        .json(f"{run_dir}/messages.jsonl")
        .select(*messages.columns)
    )
    has_error_field = F.map_contains_key(
        parse_json_strict("content", DICT_TYPE), "error"
    )
    failed = written.filter(
        (F.col("role") == "tool")
        & (has_error_field | F.col("content").contains(EXECUTION_ERROR_PREFIX))
    )
    failed.write.json(f"{run_dir}/failed_calls.jsonl")
    return written
