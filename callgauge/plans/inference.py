"""Inference run jobs: store model results, find pending entries, and build their requests.

Model responses arrive as a write log. The *current result* for a model and entry is the write with the latest
timestamp, with ties broken by arrival order. The result store keeps the writes as JSON Lines:

    STORE/v0000000001-.../changes/model_dir=M/folder=F/category=C/part-....json

Each upsert appends one version containing the writes that are not in the store yet. Files are immutable,
so results outside the batch are unaffected, and an interrupted write loses no data. Jobs that take a
`result_dir` read from that store if it is given, and from the log in the data directory otherwise.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.functions.json_values import (
    ALLOW_DUPLICATE_KEYS,
    DICT_TYPE,
    parse_json_strict,
    get_json_string,
)
from callgauge.operators.ranking import with_ranks
from callgauge.plans.function_docs import entry_tools, tool_document, tool_name
from callgauge.plans.memory import EMPTY_MEMORY, MEMORY_PROMPT, build_core_memories
from callgauge.plans.provider_tools import WITH_DOTS, check_styles, styled_documents
from callgauge.plans.testset import (
    FORMAT_CATEGORY,
    FORMAT_CONFIGS,
    category_catalog,
    parse_category_from_id,
    cross_join_models,
    parse_format_settings,
    list_entries,
    resolve_categories,
    build_request_turns,
    with_dependencies,
)
from callgauge.sources.folders import (
    ensure_checkpoint_dir,
    list_completed_versions,
    new_version_path,
    new_scratch_path,
)
from callgauge.sources.schemas import (
    EVAL_CASES,
    JSON_TIMESTAMP_FORMAT,
    MEMORY_OPS,
    MODEL_REGISTRY,
    MODEL_RESULTS,
    TOOLKIT_DOCS,
)

RESULT_KEY = ["model", "entry_id"]
STORE_PARTITION_COLUMNS = ["model_dir", "folder", "category"]
STORE_SCHEMA = f"{MODEL_RESULTS}, model_dir string, folder string, category string"
SELECTION_SCHEMA = "model string, category string, entry_ids array<string>"

# Prefix that marks a result as a failed inference.
FAILURE_PREFIX = "Error during inference: "

# Outside the format test, prompt-mode models receive JSON function docs and return untagged Python calls.
DEFAULT_CONFIG = FORMAT_CONFIGS[5]

# System prompt components for prompt-mode models: task description by style, and call format by syntax.
TASK_PROMPTS = {
    "classic": "Answer the request by calling one or more of the functions below. If none of them fits, or if an "
    "argument that one needs is not given, say so and call nothing.",
    "experimental": "You help by operating tools. Work out which of the tools below serve the request, and use just "
    "those. Where no tool serves it, or something is missing, explain that instead.",
}
CALL_FORMATS = {
    "python": "[name(parameter=value, other=value), name(parameter=value)]",
    "json": '[{"function": "name", "parameters": {"parameter": value}}]',
    "verbose_xml": '<functions><function name="name"><params><param name="parameter" value="value" type="string"/>'
    "</params></function></functions>",
    "concise_xml": '<functions><function name="name"><param name="parameter" type="string">value</param></function>'
    "</functions>",
}
PROMPT_TEMPLATES = {
    "plaintext": "%s\n\nWrite your calls in this form, with no other text:\n%s\n\nFunctions:\n%s",
    "markdown": "## Task\n%s\n\n## Calls\nWrite them in this form, with no other text:\n`%s`\n\n## Functions\n%s",
}

_EXECUTION_ORDER = ["priority", "category", "entry_index", "entry_id"]
_FEW_MODELS = 1000
_IDS_PER_LINE = 10_000
# Approximate total request size above which output is compressed by default, and target bytes to sort per task.
_PLAIN_REQUEST_BYTES = 256 << 20
_TASK_REQUEST_BYTES = 64 << 20


def read_result_writes(spark: SparkSession, result_dir: str) -> DataFrame:
    """Read each write in the result store once, from the latest compacted version and all later changes.

    Filters on `model_dir`, `folder` and `category` benefit from partition pruning.
    """
    compacted_versions = list_completed_versions(spark, result_dir, "whole")
    last_compacted = max(compacted_versions, default=0)
    paths = (
        [f"{compacted_versions[last_compacted]}/whole"] if compacted_versions else []
    )
    for version, version_dir in list_completed_versions(
        spark, result_dir, "changes"
    ).items():
        if version > last_compacted:
            paths.append(f"{version_dir}/changes")
    if not paths:
        return spark.read.schema(STORE_SCHEMA).json([])
    # A partition path cannot encode an empty string, so Spark reads it back as null.
    version_dfs = [
        spark.read.schema(STORE_SCHEMA).json(path, mode="FAILFAST") for path in paths
    ]
    return reduce(DataFrame.unionByName, version_dfs).fillna("", "model_dir")


def store_results(
    spark: SparkSession,
    data_dir: str,
    result_dir: str | None = None,
    input_format: str = "parquet",
    compact: bool = False,
) -> DataFrame:
    """Upsert the model result log into the result store in `result_dir`, and read the store back.

    Returns the current result and the write count for each model and entry. The job is idempotent, and the
    outcome does not depend on how the log is batched or ordered. With `compact`, the new version is a full
    snapshot of the store, and older versions are no longer read.
    """
    result_dir = result_dir or new_scratch_path(spark)
    log = spark.read.load(
        f"{data_dir}/model_results.{input_format}",
        input_format,
        MODEL_RESULTS,
        mode="FAILFAST",
    )
    stored_writes = read_result_writes(spark, result_dir)

    category = F.col("category")
    memory_folder = F.regexp_replace(category, "^memory_", "agentic/memory/")
    folder = (
        F.when(category.contains(FORMAT_CATEGORY), FORMAT_CATEGORY)
        .when(category.contains("live"), "live")
        .when(category.contains("multi_turn"), "multi_turn")
        .when(
            category.startswith("memory_"), F.replace(memory_folder, F.lit("_prereq"))
        )
        .when(category.contains("web_search"), "agentic")
        .otherwise("non_live")
    )
    incoming_writes = (
        log.withColumn("model_dir", F.translate("model", "/", "_"))
        .withColumn("category", parse_category_from_id("entry_id"))
        .withColumn("folder", folder)
    )

    # A batch usually covers only a few models, and only their partitions can contain duplicates of its writes.
    model_dirs = [
        row.model_dir
        for row in incoming_writes.select("model_dir").distinct().take(_FEW_MODELS + 1)
    ]
    pruned_writes = (
        stored_writes.filter(F.col("model_dir").isin(model_dirs))
        if len(model_dirs) <= _FEW_MODELS
        else stored_writes
    )
    new_writes = incoming_writes.dropDuplicates(["write_id"]).join(
        pruned_writes, "write_id", "left_anti"
    )
    output_df, table = (
        (new_writes.unionByName(stored_writes), "whole")
        if compact
        else (new_writes, "changes")
    )
    # Range partitioning keeps the file count per output partition low, but splits any that is too large for one task.
    (
        output_df.repartitionByRange(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            *STORE_PARTITION_COLUMNS,
            "write_id",
        )
        .sortWithinPartitions(*STORE_PARTITION_COLUMNS, "write_id")
        .write.partitionBy(*STORE_PARTITION_COLUMNS)
        .json(
            f"{new_version_path(spark, result_dir)}/{table}",
            timestampFormat=JSON_TIMESTAMP_FORMAT,
            ignoreNullFields=False,
        )
    )

    return (
        read_result_writes(spark, result_dir)
        .groupBy(*RESULT_KEY, *STORE_PARTITION_COLUMNS)
        .agg(
            F.max(F.struct("written_at", "write_id", "result")).alias("current"),
            F.count("*").alias("writes"),
        )
        .select(
            *RESULT_KEY,
            *STORE_PARTITION_COLUMNS,
            "current.write_id",
            "current.written_at",
            "writes",
            "current.result",
        )
    )


def list_results(
    spark: SparkSession, data_dir: str, result_dir: str | None = None
) -> DataFrame:
    """Summarize results per model: result count, category count, and first and last write times."""
    if result_dir is None:
        writes = spark.read.schema(MODEL_RESULTS).parquet(
            f"{data_dir}/model_results.parquet"
        )
    else:
        writes = read_result_writes(spark, result_dir)

    return (
        writes.groupBy(*RESULT_KEY)
        .agg(F.min("written_at").alias("first"), F.max("written_at").alias("last"))
        .groupBy("model")
        .agg(
            F.count("*").alias("results"),
            F.count_distinct(parse_category_from_id("entry_id")).alias("categories"),
            F.min("first").alias("first_written"),
            F.max("last").alias("last_written"),
        )
    )


def select_models(registry: DataFrame, names: Sequence[str]) -> DataFrame:
    """Filter the registry to the named models. Raises `ValueError` if a name is not registered."""
    selected_models = registry.filter(F.col("model").isin(*names))
    if unknown_names := set(names) - {
        row.model for row in selected_models.select("model").collect()
    }:
        raise ValueError(f"unknown models: {', '.join(sorted(unknown_names))}")
    return selected_models


def _find_pending_entries(
    entries: DataFrame, registry: DataFrame, writes: DataFrame
) -> DataFrame:
    """Return every (entry, model) pair that has no write.

    Entries are joined to their writes before the cross join with models, so the pairs are never shuffled. A large
    registry is split into hash buckets to keep the list of models per entry short.
    """
    num_buckets = registry.count() // _FEW_MODELS + 1
    model_bucket = F.pmod(F.hash("model"), F.lit(num_buckets))
    answered = writes.groupBy("entry_id", model_bucket.alias("group")).agg(
        F.collect_set("model").alias("answered_by")
    )
    bucketed_entries = entries.withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    pairs = cross_join_models(
        bucketed_entries.join(answered, ["entry_id", "group"], "left"), registry
    )
    has_write = F.array_contains("answered_by", F.col("model")).eqNullSafe(True)
    return pairs.filter((F.col("group") == model_bucket) & ~has_write)


def plan_generation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    result_dir: str | None = None,
    models: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    selection: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Plan or resume an inference run by listing the entries without a result, per model and in execution order.

    `categories` may mix categories and collections; `selection` is the path to an id list like the one
    `rerun_failed_inference` writes. With `overwrite`, entries are planned even if they have a result.
    Native function-calling models skip the prompt-format test, and a prerequisite is dropped when its
    target category has no pending entries. The `plan` is also written, partitioned by model.
    """
    ensure_checkpoint_dir(spark)
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )
    if models is not None:
        registry = select_models(registry, models)

    category = F.col("category")
    target_category = F.replace("category", F.lit("_prereq"))
    entries = list_entries(cases)
    if categories is not None:
        selected_categories = resolve_categories(
            category_catalog(spark, data_dir), categories
        )
        entries = entries.filter(target_category.isin(selected_categories))
    if overwrite:
        writes = None
    elif result_dir is None:
        writes = spark.read.schema(MODEL_RESULTS).parquet(
            f"{data_dir}/model_results.parquet"
        )
    else:
        writes = read_result_writes(spark, result_dir)
    if selection is None:
        candidates = (
            cross_join_models(entries, registry)
            if overwrite
            else _find_pending_entries(entries, registry, writes)
        )
    else:
        id_lists = spark.read.schema(SELECTION_SCHEMA).json(selection, mode="FAILFAST")
        selected_ids = id_lists.select(
            "model", "category", F.explode("entry_ids").alias("entry_id")
        ).distinct()
        candidates = entries.join(selected_ids, ["category", "entry_id"]).join(
            registry, "model"
        )
        if not overwrite:
            candidates = candidates.join(
                writes.select(*RESULT_KEY).distinct(), RESULT_KEY, "left_anti"
            )
    pending = (
        candidates.filter(~(F.col("is_fc_model") & (category == FORMAT_CATEGORY)))
        .select(
            *RESULT_KEY,
            "category",
            "entry_index",
            "case_id",
            "dataset",
            "line_no",
            "scenario",
        )
        .checkpoint()
    )

    pending_categories = pending.select("model", category.alias("prepares")).distinct()
    required_prerequisites = (
        pending.filter(category.contains("prereq"))
        .withColumn("prepares", target_category)
        .join(pending_categories, ["model", "prepares"], "left_semi")
        .drop("prepares")
    )
    planned_entries = pending.filter(~category.contains("prereq")).unionByName(
        required_prerequisites
    )
    priority = (
        F.when(category.contains("prereq"), 0)
        .when(category.contains("web_search"), 1)
        .when(category.contains("multi_turn"), 3)
        .when(category.contains("memory"), 4)
        .otherwise(2)
    )
    entries_with_deps = with_dependencies(planned_entries, by=["model"]).select(
        *RESULT_KEY, "category", priority.alias("priority"), "entry_index", "depends_on"
    )
    ranked_entries = with_ranks(entries_with_deps, ["model"], work_no=_EXECUTION_ORDER)
    plan = ranked_entries.select(
        *RESULT_KEY, "category", "priority", "work_no", "depends_on"
    )

    # Ranking leaves each model's rows in one partition or range-partitioned, so no further shuffle is needed.
    sorted_plan = plan.sortWithinPartitions("model", "work_no")
    sorted_plan.write.partitionBy("model").json(
        f"{new_version_path(spark, out_dir)}/plan.jsonl"
    )
    return plan


def _render_tool_doc(tool: Column) -> Column:
    """Render a compiled tool's `hinted` document for a prompt, in the row's `func_doc_fmt`: python, xml or json."""

    def escape_xml(text: Column) -> Column:
        for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
            text = F.replace(text, F.lit(character), F.lit(entity))
        return text

    doc = F.try_parse_json(tool["hinted"])
    parameters = F.coalesce(
        F.map_entries(F.try_variant_get(doc, "$.parameters.properties", DICT_TYPE)),
        F.array(),
    )
    required = F.concat_ws(
        ", ", F.try_variant_get(doc, "$.parameters.required", "array<string>")
    )

    def get_parameter_fields(parameter: Column) -> list[Column]:
        schema = F.map_filter(
            F.try_variant_get(parameter["value"], "$", DICT_TYPE),
            lambda key, _: key != "description",
        )
        description = F.coalesce(
            get_json_string(parameter["value"], "$.description"), F.lit("")
        )
        return [
            parameter["key"],
            F.coalesce(F.to_json(schema), F.to_json(parameter["value"])),
            description,
        ]

    def render_docstring_line(parameter: Column) -> Column:
        return F.format_string("        %s %s: %s\n", *get_parameter_fields(parameter))

    def render_xml_element(parameter: Column) -> Column:
        template = "<param><name>%s</name><schema>%s</schema><description>%s</description></param>"
        return F.format_string(
            template, *map(escape_xml, get_parameter_fields(parameter))
        )

    python_doc = F.format_string(
        'def %s(%s):\n    """%s\n\n    Args:\n%s    Required: %s\n    """',
        tool["name"],
        F.array_join(parameters["key"], ", "),
        tool["description"],
        F.array_join(F.transform(parameters, render_docstring_line), ""),
        required,
    )
    xml_doc = F.format_string(
        "<function><name>%s</name><description>%s</description>%s<required>%s</required></function>",
        escape_xml(tool["name"]),
        escape_xml(tool["description"]),
        F.array_join(F.transform(parameters, render_xml_element), ""),
        escape_xml(required),
    )
    doc_format = F.col("func_doc_fmt")
    return (
        F.when(doc_format == "python", python_doc)
        .when(doc_format == "xml", xml_doc)
        .otherwise(tool["hinted"])
    )


def _build_call_instructions() -> Column:
    """Build a prompt-mode model's instructions (task, call format and `tools`) from the row's format settings."""
    task_prompt, call_format, template = (
        F.create_map(*map(F.lit, chain(*choices.items())))[F.col(setting)]
        for setting, choices in (
            ("style", TASK_PROMPTS),
            ("ret_fmt", CALL_FORMATS),
            ("prompt_fmt", PROMPT_TEMPLATES),
        )
    )
    call_format = F.when(
        F.col("tool_call_tag"), F.format_string("<TOOLCALL>%s</TOOLCALL>", call_format)
    ).otherwise(call_format)
    return F.printf(
        template,
        task_prompt,
        call_format,
        F.array_join(F.transform("tools", _render_tool_doc), "\n"),
    )


def build_inference_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    result_dir: str | None = None,
    models: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    tool_style: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write the first-turn `requests` for all pending entries, per model and in execution order. No model is called.

    Entries are selected as in `plan_generation`. Native function-calling models get the available functions as
    `tools`, in a provider's format if `tool_style` is set (see `export_provider_tools`); the style then determines
    whether function names keep their dots. Prompt-mode models get them in a system message, along with the required
    call format. For a memory entry, the system message also includes the model's core memory. Entries whose
    prerequisites are still pending are written to `waiting`. Returns a summary of each request.

    Tool definitions are repeated in every model's requests, so output larger than about 256 MB is written with gzip,
    unless `compression` specifies another Spark JSON codec or "none".
    """
    check_styles([] if tool_style is None else [tool_style])
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    toolkit = spark.read.schema(TOOLKIT_DOCS).parquet(
        f"{data_dir}/toolkit_docs.parquet"
    )
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )
    memory_ops = spark.read.schema(MEMORY_OPS).parquet(f"{data_dir}/memory_ops.parquet")

    run_dir = new_version_path(spark, out_dir)
    plan = plan_generation(
        spark, data_dir, f"{run_dir}/plan", result_dir, models, categories
    )
    has_dependencies = F.array_size("depends_on") > 0
    plan.filter(has_dependencies).select(*RESULT_KEY, "depends_on").write.json(
        f"{run_dir}/waiting.jsonl"
    )

    # A format-test entry uses the tools of its source case.
    is_format_entry = F.col("config").isNotNull()
    tool_join_keys = ["case_id", "equipped_as"]
    available_tools = F.filter(
        "tools", lambda tool: tool["held_until"].isNull() & tool["name"].isNotNull()
    )
    if tool_style is None:
        available_tools = F.transform(
            available_tools, lambda tool: tool.dropFields("document")
        )
    tools = entry_tools(cases, toolkit).select(
        "case_id",
        F.col("category").alias("equipped_as"),
        available_tools.alias("tools"),
    )
    first_turn = F.get(
        F.when(is_format_entry, F.col("question")).otherwise(build_request_turns()), 0
    )
    uses_memory = F.col("dataset").isin("memory", "memory_prereq") & ~is_format_entry
    entries = list_entries(cases).select(
        "entry_id",
        "case_id",
        "category",
        "entry_index",
        "scenario",
        F.when(is_format_entry, F.col("dataset"))
        .otherwise(F.col("category"))
        .alias("equipped_as"),
        F.when(
            uses_memory, F.regexp_replace("category", "^memory_|_prereq$", "")
        ).alias("backend"),
        F.coalesce("config", F.lit(DEFAULT_CONFIG)).alias("config"),
        F.coalesce(F.array_compact(first_turn), F.array()).alias("turn"),
    )

    # Join core memories while the rows are still narrow, and only for memory entries.
    ready_entries = plan.filter(~has_dependencies).select(
        *RESULT_KEY, "work_no", "priority"
    )
    core_memories = (
        ready_entries.join(
            entries.join(tools, tool_join_keys, "left").select(
                "entry_id", "scenario", "backend"
            ),
            "entry_id",
        )
        .join(build_core_memories(memory_ops), ["model", "scenario", "backend"])
        .select(*RESULT_KEY, "core_memory")
    )
    # One shuffle on entry_id serves both the aggregation of models and the join. Tools are by far the widest column,
    # so they are joined last. Everything that is model-independent is then computed once per entry.
    num_buckets = registry.count() // _FEW_MODELS + 1
    model_struct = F.struct(
        "model", "work_no", "core_memory", "is_fc_model", "underscore_to_dot"
    )
    request_inputs = (
        ready_entries.join(core_memories, RESULT_KEY, "left")
        .join(registry, "model")
        .repartition("entry_id")
        .groupBy(
            "entry_id",
            "priority",
            F.pmod(F.xxhash64("model"), F.lit(num_buckets)).alias("lane"),
        )
        .agg(F.collect_list(model_struct).alias("takers"))
        .join(entries.hint("merge"), "entry_id")
        .join(tools.hint("merge"), tool_join_keys, "left")
        .withColumn("tools", F.coalesce("tools", F.array()))
        .select("*", *parse_format_settings(F.col("config")))
        .withColumn("call_instructions", _build_call_instructions())
    )
    tool_docs, replace_dots = F.transform("tools", tool_document), F.col(
        "underscore_to_dot"
    )
    if tool_style is not None:
        request_inputs = request_inputs.withColumn(
            "styled", styled_documents(F.col("tools"), F.lit(tool_style))
        )
        tool_docs, replace_dots = F.col("styled"), F.lit(tool_style not in WITH_DOTS)
    # Checkpoint so that the size estimate, range sampling, write and summary do not each recompute the joins.
    pruned_tools = F.transform(
        "tools",
        lambda tool: tool.dropFields("hinted", "document", "func_no", "held_until"),
    )
    request_inputs = request_inputs.withColumn("tools", pruned_tools).checkpoint()

    is_native = F.col("is_fc_model")
    turn = F.col("turn")
    memory_prompt = F.format_string(
        MEMORY_PROMPT, F.coalesce("core_memory", F.lit(EMPTY_MEMORY))
    )
    instructions = [
        F.when(~is_native, F.col("call_instructions")),
        F.when(F.col("backend").isNotNull(), memory_prompt),
    ]
    has_system_message = F.get(turn, 0)["role"].eqNullSafe("system")
    system_prompt = F.concat_ws(
        "\n\n",
        *instructions,
        F.when(has_system_message, F.nvl(turn[0]["content"], F.lit(""))),
    )
    turn_with_instructions = F.concat(
        F.array(
            F.struct(F.lit("system").alias("role"), system_prompt.alias("content"))
        ),
        F.slice(turn, has_system_message.cast("int") + 1, F.array_size(turn)),
    )

    def explode_requests(df: DataFrame) -> DataFrame:
        """Explode each entry into one request per model. Only this final step duplicates the entry's text columns."""
        return (
            df.select("*", F.inline("takers"))
            .withColumn("underscore_to_dot", is_native & replace_dots)
            .select(
                *RESULT_KEY,
                "work_no",
                F.when(~is_native, F.col("config")).alias("config"),
                F.when(F.coalesce(*instructions).isNull(), turn)
                .otherwise(turn_with_instructions)
                .alias("messages"),
                F.when(is_native, tool_docs).alias("tools"),
                F.transform("tools", tool_name).alias("offered"),
            )
        )

    bytes_per_request = F.octet_length("call_instructions").cast(
        "bigint"
    ) + F.octet_length(F.to_json("turn"))
    total_bytes = (
        request_inputs.agg(F.sum(bytes_per_request * F.array_size("takers"))).first()[0]
        or 0
    )
    num_partitions = max(
        total_bytes // _TASK_REQUEST_BYTES, spark.sparkContext.defaultParallelism
    )
    compression = compression or (
        "gzip" if total_bytes > _PLAIN_REQUEST_BYTES else "none"
    )
    # All models share one execution order, so range-partitioning the entries does the same for each model's requests.
    partitioned_inputs = request_inputs.repartitionByRange(
        num_partitions, *_EXECUTION_ORDER, "lane"
    )
    sorted_requests = (
        explode_requests(partitioned_inputs)
        .drop("offered")
        .sortWithinPartitions("model", "work_no")
    )
    sorted_requests.write.partitionBy("model").json(
        f"{run_dir}/requests.jsonl", compression=compression
    )

    first_message = F.get("messages", 0)
    return explode_requests(request_inputs).select(
        *RESULT_KEY,
        "work_no",
        "config",
        F.col("messages.role").alias("roles"),
        F.filter("messages", lambda message: message["role"] == "user")[
            "content"
        ].alias("user_contents"),
        "offered",
        F.when(first_message["role"] == "system", first_message["content"]).alias(
            "system_prompt"
        ),
    )


def audit_result_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    result_dir: str | None = None,
) -> DataFrame:
    """Report result coverage per model and category, including orphaned results that match no entry.

    Writes the ids of entries without a result to `missing`, and those of orphaned results to `stray`.
    """
    ensure_checkpoint_dir(spark)
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = (
        spark.read.schema(MODEL_REGISTRY)
        .parquet(f"{data_dir}/model_registry.parquet")
        .select("model")
    )
    if result_dir is None:
        writes = spark.read.schema(MODEL_RESULTS).parquet(
            f"{data_dir}/model_results.parquet"
        )
    else:
        writes = read_result_writes(spark, result_dir)

    entries = list_entries(cases).select("entry_id", "category")
    results = (
        writes.groupBy(*RESULT_KEY)
        .agg(F.max("written_at").alias("written_at"))
        .join(entries, "entry_id", "left")
        .withColumn(
            "state", F.when(F.col("category").isNull(), "stray").otherwise("answered")
        )
        .withColumn(
            "category", F.coalesce("category", parse_category_from_id("entry_id"))
        )
    )
    missing = cross_join_models(entries, registry).join(
        writes.select(*RESULT_KEY).distinct(), RESULT_KEY, "left_anti"
    )
    states = results.unionByName(
        missing.withColumn("state", F.lit("missing")), allowMissingColumns=True
    ).checkpoint()

    run_dir = new_version_path(spark, out_dir)
    for state in ("missing", "stray"):
        states.filter(F.col("state") == state).select(
            *RESULT_KEY, "category"
        ).write.json(f"{run_dir}/{state}.jsonl")

    return (
        states.groupBy("model", "category")
        .agg(
            F.count_if(F.col("state") == "answered").alias("answered"),
            F.count_if(F.col("state") == "stray").alias("stray"),
            F.max("written_at").alias("last_written"),
        )
        .join(
            entries.groupBy("category").agg(F.count("*").alias("entries")),
            "category",
            "left",
        )
        .join(registry.withColumn("registered", F.lit(True)), "model", "left")
        .fillna({"entries": 0, "registered": False})
        .select(
            "model",
            "category",
            "registered",
            "entries",
            "answered",
            (F.col("entries") - F.col("answered")).alias("missing"),
            "stray",
            ((F.col("entries") == F.col("answered")) & (F.col("stray") == 0)).alias(
                "complete"
            ),
            "last_written",
        )
    )


def rerun_failed_inference(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    result_dir: str | None = None,
) -> DataFrame:
    """Find the entries whose latest inference failed, with the failure reason and the total number of failed writes.

    Writes them as a `selection` partitioned by model, which can be passed to `plan_generation` with `overwrite`
    to rerun them.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    ensure_checkpoint_dir(spark)
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    if result_dir is None:
        writes = spark.read.schema(MODEL_RESULTS).parquet(
            f"{data_dir}/model_results.parquet"
        )
    else:
        writes = read_result_writes(spark, result_dir)

    # Only parse results that contain the failure prefix, or a Unicode escape that could encode part of it.
    may_be_failure = F.col("result").contains(FAILURE_PREFIX) | F.col(
        "result"
    ).contains("\\u00")
    reason = F.when(
        F.col("text").startswith(FAILURE_PREFIX),
        F.substr("text", F.lit(len(FAILURE_PREFIX) + 1)),
    )
    failed_entries = (
        writes.withColumn(
            "text", F.when(may_be_failure, get_json_string(parse_json_strict("result")))
        )
        .select(*RESULT_KEY, "written_at", "write_id", reason.alias("reason"))
        .distinct()
        .groupBy(*RESULT_KEY)
        .agg(
            F.max_by("reason", F.struct("written_at", "write_id")).alias("reason"),
            F.count("reason").alias("failed_writes"),
        )
        .filter(F.col("reason").isNotNull())
        .join(list_entries(cases), "entry_id")
        .select(*RESULT_KEY, "category", "case_id", "reason", "failed_writes")
        .checkpoint()
    )

    # Split long id lists across several output lines to avoid oversized rows.
    line_counts = failed_entries.groupBy("model", "category").agg(
        F.ceil(F.count("*") / _IDS_PER_LINE).alias("lines")
    )
    selection = (
        failed_entries.join(line_counts, ["model", "category"])
        .groupBy("model", "category", F.pmod(F.hash("entry_id"), "lines"))
        .agg(F.sort_array(F.collect_list("entry_id")).alias("entry_ids"))
        .select("model", "category", "entry_ids")
    )
    selection.write.partitionBy("model").json(
        f"{new_version_path(spark, out_dir)}/selection.jsonl"
    )
    return failed_entries
