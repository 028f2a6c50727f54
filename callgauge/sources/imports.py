"""Ingestion jobs that convert raw files into the Parquet tables of a data directory. Tables are never overwritten.

JSON files from evaluation harnesses and contributors have mixed-type fields, encode metadata in their
paths, and depend on line order. These jobs store mixed-type fields as JSON strings, and paths and line
positions as columns. Columns missing from the source files are read as null.

Malformed lines keep their position, so later lines are not shifted, and are written to a `quarantine` file
next to the tables. Any JSON Lines file may also be a directory of ordered part files, as written by Spark.
"""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgauge.functions.json_values import (
    ALLOW_DUPLICATE_KEYS,
    DICT_TYPE,
    compact_json,
    parse_json_strict,
    get_json_string,
)
from callgauge.operators.ranking import with_ranks
from callgauge.plans.api_scoring import match_calls
from callgauge.plans.checks import check_multi_turn
from callgauge.sources.folders import new_version_path
from callgauge.sources.records import read_csv, read_json_array
from callgauge.sources.schemas import (
    API_DOCS,
    EVAL_CASES,
    MODEL_REGISTRY,
    MODEL_RESULTS,
    SOURCE_DOCS,
    TABLES,
)

# Test set subdirectories for the answer files, memory prerequisites and toolkit docs.
ANSWER_FOLDER = "possible_answer"
PREREQUISITE_FOLDER = "memory_prereq_conversation"
TOOLKIT_FOLDER = "multi_turn_func_doc"

# Extracts the dataset name from file names like SUITE_v4_DATASET.json.
DATASET_FILE_PATTERN = r"(?s)\A.*?_v\d+_(.*)\.jsonl?\z"

# The message fields needed from a raw conversation log.
LOGGED_MESSAGES_TYPE = "array<struct<role: string, content: string, model_response_decoded: array<string>>>"

# Maps file name suffixes to document types. Order matters: the first match wins.
DOCTYPES = {".api.json": "api", ".json": "json", ".txt": "txt"}


def import_table(
    spark: SparkSession,
    source: str,
    data_dir: str,
    table: str,
    multi_line: bool = False,
) -> DataFrame:
    """Import `table` from a CSV or JSON file with matching columns, validating every row against the table schema.

    CSV requires a header and may contain quoted commas and line breaks. JSON is one record per line or, with
    `multi_line`, a single array of records. Large files are read in parallel in all three formats.
    """
    schema = TABLES[table]
    if source.endswith(".csv"):
        df = read_csv(spark, source, schema).drop("file", "position")
    elif multi_line:
        parsed = F.from_json("value", schema, {"mode": "FAILFAST"})
        df = read_json_array(spark, source).select(parsed.alias("row")).select("row.*")
    else:
        df = spark.read.json(source, schema, mode="FAILFAST")
    df.write.parquet(f"{data_dir}/{table}.parquet")
    return spark.read.schema(TABLES[table]).parquet(f"{data_dir}/{table}.parquet")


def _with_file_metadata(df: DataFrame) -> DataFrame:
    """Drop blank rows and add the file's `path` and `modified` time, plus a `place` sort key for the input order."""
    return df.filter(F.trim("value") != "").select(
        "value",
        F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias(
            "path"
        ),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
        ).alias("place"),
    )


def _extract_member_json(name: str, text: Column | str = "value") -> Column:
    """Extract one member of a JSON object as a JSON string, preserving key order and numeric types."""
    quoted_string = F.to_json(
        get_json_string(parse_json_strict(text), f"$.{name}").cast("variant")
    )
    return F.coalesce(quoted_string, F.from_json(text, f"`{name}` string")[name])


def _read_numbered_lines(
    spark: SparkSession, source_dir: str, file_pattern: str
) -> DataFrame:
    """Recursively read and number the lines of all files in `source_dir` whose names match `file_pattern`.

    Each row has the line's `value`, its relative `file` path, that path's segments as `steps`, and a zero-based
    `position` that is independent of the input splits. `is_broken` flags lines that are not JSON objects.
    """
    raw_lines = spark.read.text(source_dir, lineSep="\n", recursiveFileLookup=True)
    root = spark._jvm.org.apache.hadoop.fs.Path(source_dir)
    root_depth = (
        root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).depth()
    )

    def percent_decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    def parse_partition_dir(segment: Column) -> Column:
        # Spark names partition directories COLUMN=VALUE, escapes the value, and uses a placeholder if it is empty.
        value = F.regexp_replace(segment, r"\A\w+=(__HIVE_DEFAULT_PARTITION__\z)?", "")
        return F.when(value == segment, segment).otherwise(percent_decode(value))

    parts = F.split(
        F.regexp_replace(
            "_metadata.file_path", r"\A[^/]*(//[^/]*)?/|/part-\d+[^/]*\z", ""
        ),
        "/",
    )
    rel_parts = F.transform(
        F.transform(F.slice(parts, root_depth + 1, F.size(parts)), percent_decode),
        parse_partition_dir,
    )
    lines = (
        raw_lines.select(
            "value",
            rel_parts.alias("steps"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.struct(
                "_metadata.file_path",
                "_metadata.file_block_start",
                F.monotonically_increasing_id(),
            ).alias("place"),
        )
        .filter(F.try_element_at("steps", F.lit(-1)).rlike(file_pattern))
        .withColumns(
            {
                "file": F.array_join("steps", "/"),
                "is_broken": parse_json_strict("value", DICT_TYPE).isNull(),
            }
        )
    )
    numbered = with_ranks(lines, ["file"], position=["place"])
    return (
        numbered.withColumn("position", F.col("position") - 1)
        .drop("place")
        .checkpoint()
    )


def import_test_set(spark: SparkSession, source_dir: str, data_dir: str) -> DataFrame:
    """Import `eval_cases` and `toolkit_docs` from per-dataset case and answer files and one file per tool class.

    Cases are joined to answers by line position, since their ids may differ. Answer files are optional, and
    line count mismatches are reported in `uneven_answers`. The format_sensitivity dataset file lists the ids
    of the cases selected for the prompt-format test.

    Returns every case and toolkit line with its `status`. Rows with status ok also have a `name` and, for cases,
    the `accepted` answers as compact JSON and the function names of the involved tool classes.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    lines = _read_numbered_lines(spark, source_dir, r"\.json\z")
    format_files = spark.read.text(
        source_dir,
        wholetext=True,
        pathGlobFilter="*_format_sensitivity.json",
        recursiveFileLookup=True,
    )

    folder = F.try_element_at("steps", F.lit(-2))
    file_name = F.element_at("steps", -1)
    dataset = F.get(F.regexp_extract_all(file_name, F.lit(DATASET_FILE_PATTERN), 1), 0)
    source = (
        F.when(folder == TOOLKIT_FOLDER, F.regexp_replace(file_name, r"\.json\z", ""))
        .when(folder == PREREQUISITE_FOLDER, "memory_prereq")
        .when(
            (folder.isNull() | (folder == ANSWER_FOLDER))
            & (dataset != "format_sensitivity"),
            dataset,
        )
    )
    kind = (
        F.when(folder == TOOLKIT_FOLDER, "tool")
        .when(folder == ANSWER_FOLDER, "answer")
        .otherwise("case")
    )
    lines = lines.withColumns({"kind": kind, "source": source}).filter(
        F.col("source").isNotNull()
    )
    malformed_lines = lines.filter(F.col("is_broken")).select(
        "file", "position", "value"
    )
    malformed_lines.write.json(f"{data_dir}/test_set_quarantine.jsonl")
    line_counts = lines.groupBy("source").pivot("kind", ["case", "answer"]).count()
    count_mismatches = line_counts.filter(
        F.col("answer") != F.coalesce("case", F.lit(0))
    )
    count_mismatches.write.json(f"{data_dir}/uneven_answers.jsonl")

    tools = lines.filter(F.col("kind") == "tool").withColumns(
        {
            "status": F.when(F.col("is_broken"), "broken").otherwise("ok"),
            "name": get_json_string(parse_json_strict("value"), "$.name"),
        }
    )
    tools.filter(~F.col("is_broken")).select(
        F.col("source").alias("class_name"),
        F.col("position").cast("int").alias("line_no"),
        F.col("value").alias("doc"),
    ).write.parquet(f"{data_dir}/toolkit_docs.parquet")

    answers = lines.filter(F.col("kind") == "answer").select(
        "source",
        "position",
        F.col("is_broken").alias("lacks_answer"),
        _extract_member_json("ground_truth").alias("accepted"),
    )
    format_case_ids = F.array_distinct(
        F.flatten(F.map_values(F.from_json("value", "map<string, array<string>>")))
    )
    format_cases = format_files.select(
        F.posexplode(format_case_ids).alias("format_pos", "case_id")
    )
    case_schema = """question array<array<struct<role: string, content: string>>>, involved_classes array<string>,
        missed_function string, scenario string"""
    # Held-out functions arrive either as an object keyed by turn or as an array that matches the table schema.
    held_out_functions = F.when(
        F.col("missed_function").startswith("{"),
        F.transform(
            F.map_entries(F.from_json("missed_function", "map<string, array<string>>")),
            lambda entry: F.struct(
                entry["key"].try_cast("int").alias("turn"),
                entry["value"].alias("names"),
            ),
        ),
    ).otherwise(
        F.from_json("missed_function", "array<struct<turn: int, names: array<string>>>")
    )
    status = (
        F.when(F.col("is_broken"), "broken")
        .when(F.col("lacks_answer"), "broken_answer")
        .otherwise("ok")
    )
    cases = (
        lines.filter(F.col("kind") == "case")
        .join(answers, ["source", "position"], "left")
        .withColumns(
            {
                "status": status,
                "case_id": get_json_string(parse_json_strict("value"), "$.id"),
            }
        )
        .checkpoint()
    )
    is_ok = F.col("status") == "ok"
    (
        cases.filter(is_ok & F.col("case_id").isNotNull())
        .withColumn("case", F.from_json("value", case_schema))
        .select(
            "case_id",
            "source",
            "position",
            _extract_member_json("function").alias("function_docs"),
            "accepted",
            "case.*",
        )
        .join(format_cases, "case_id", "left")
        .withColumns(
            {
                "missed_function": held_out_functions,
                "format_pos": F.col("format_pos").cast("bigint"),
            }
        )
        .withColumnsRenamed({"source": "dataset", "position": "line_no"})
        .write.parquet(f"{data_dir}/eval_cases.parquet")
    )

    @F.arrow_udf("string")
    def compact_json_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and compact_json(json.loads(text)) for text in texts.to_pylist()],
            pa.string(),
        )

    tool_names = F.collect_list(
        F.when(F.col("name").isNotNull(), F.struct("position", "name"))
    )
    classes = tools.groupBy(F.col("source").alias("class_name")).agg(
        F.sort_array(tool_names)["name"].alias("names")
    )
    involved_classes = F.from_json("value", "involved_classes array<string>")[
        "involved_classes"
    ]
    case_functions = (
        cases.select(
            "file",
            "position",
            F.posexplode(involved_classes).alias("class_no", "class_name"),
        )
        .join(classes, "class_name")
        .groupBy("file", "position")
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("class_no", "names")))["names"]
            ).alias("functions")
        )
    )
    common_cols = ["kind", "source", "position", "status"]
    case_summaries = cases.join(case_functions, ["file", "position"], "left").select(
        *common_cols,
        F.when(is_ok, F.col("case_id")).alias("name"),
        compact_json_udf(F.when(is_ok, F.col("accepted"))).alias("accepted"),
        F.when(is_ok, F.coalesce("functions", F.array())).alias("toolkit_functions"),
    )
    return case_summaries.unionByName(
        tools.select(*common_cols, "name"), allowMissingColumns=True
    )


def _parse_turn_log(raw_log: Column) -> Column:
    """Parse a raw conversation log into each turn's `calls`, their `outputs`, and the resulting tool `state`.

    The log is a JSON array of turns, each optionally followed by a list of `state_info` messages. A model turn
    is an object of numbered steps, whose `handler_log` messages contain the decoded calls. A ground-truth turn is a
    list that starts with the query and has one `assistant` message per call. Outputs have the role `tool`.
    """

    def is_turn(item: Column) -> Column:
        query = F.try_variant_get(
            F.try_parse_json(item), "$[0].begin_of_turn_query", "variant"
        )
        return item.startswith("{") | query.isNotNull()

    def parse_step(step: Column) -> Column:
        step_no = F.regexp_extract(step["key"], r"\Astep_(\d+)\z", 1).try_cast("bigint")
        return F.when(
            step_no.isNotNull(), F.struct(step_no, step["value"].alias("messages"))
        )

    def extract_messages(item: Column) -> Column:
        steps = F.transform(
            F.map_entries(F.from_json(item, "map<string, string>")), parse_step
        )
        message_lists = F.when(
            item.startswith("{"), F.sort_array(F.array_compact(steps))["messages"]
        ).otherwise(F.array(item))
        return F.flatten(
            F.array_compact(
                F.transform(
                    message_lists, lambda x: F.from_json(x, LOGGED_MESSAGES_TYPE)
                )
            )
        )

    def extract_tool_state(message: Column) -> Column:
        member = F.concat(
            _extract_member_json("class_name", message),
            F.lit(":"),
            F.nvl(_extract_member_json("content", message), F.lit("null")),
        )
        return F.when(F.get_json_object(message, "$.role") == "state_info", member)

    def parse_item(item: Column) -> Column:
        states = F.array_join(
            F.transform(F.from_json(item, "array<string>"), extract_tool_state), ","
        )
        return F.struct(
            item.startswith("{").alias("by_model"),
            F.when(is_turn(item), extract_messages(item)).alias("messages"),
            F.when(~is_turn(item), F.concat(F.lit("{"), states, F.lit("}"))).alias(
                "state"
            ),
        )

    def build_turns(items: Column) -> Column:
        def build_turn(item: Column, index: Column) -> Column:
            def filter_by_role(role: str) -> Column:
                return F.filter(
                    item["messages"], lambda message: message["role"] == role
                )

            decoded = F.flatten(
                F.array_compact(filter_by_role("handler_log")["model_response_decoded"])
            )
            turn = F.struct(
                F.when(item["by_model"], decoded)
                .otherwise(filter_by_role("assistant")["content"])
                .alias("calls"),
                filter_by_role("tool")["content"].alias("outputs"),
                F.get(items, index + 1)["state"].alias("state"),
            )
            return F.when(item["messages"].isNotNull(), turn)

        return F.array_compact(F.transform(items, build_turn))

    return F.transform(
        F.array(F.transform(F.from_json(raw_log, "array<string>"), parse_item)),
        build_turns,
    )[0]


def import_results(spark: SparkSession, source_dir: str, data_dir: str) -> DataFrame:
    """Import `model_results` from `*_result.json` files in one directory per model, treating later lines as newer.

    Directories are named after their model, with `/` replaced by `_`. Unregistered models use the directory name.
    Raw conversation logs are parsed into the per-turn calls, outputs and states used for scoring.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    lines = _read_numbered_lines(spark, source_dir, r"_result\.json\z")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    lines = with_ranks(lines, write_id=["file", "position"]).withColumns(
        {
            "folder": F.get("steps", 0),
            "entry_id": get_json_string(parse_json_strict("value"), "$.id"),
        }
    )
    malformed_lines = lines.filter(F.col("entry_id").isNull()).select(
        "file", "position", "value"
    )
    malformed_lines.write.json(f"{data_dir}/results_quarantine.jsonl")

    # If several models map to the same directory, prefer the exact name match.
    model_dirs = registry.select(
        "model",
        F.explode(F.array("model", F.translate("model", "/", "_"))).alias("folder"),
    )
    best_match = F.min(F.struct(F.col("model") != F.col("folder"), "model"))["model"]
    mixed_type_fields = ("result", "latency", "input_token_count", "output_token_count")
    results = (
        lines.filter(F.col("entry_id").isNotNull())
        .join(
            model_dirs.groupBy("folder").agg(best_match.alias("registered")),
            "folder",
            "left",
        )
        .select(
            "write_id",
            F.col("modified").alias("written_at"),
            F.coalesce("registered", "folder").alias("model"),
            "entry_id",
            *(_extract_member_json(name).alias(name) for name in mixed_type_fields),
            _parse_turn_log(
                F.from_json("value", "inference_log string")["inference_log"]
            ).alias("inference_log"),
            F.from_json("value", "traceback string")["traceback"].alias("traceback"),
        )
    )
    results.write.parquet(f"{data_dir}/model_results.parquet")
    return spark.read.schema(MODEL_RESULTS).parquet(f"{data_dir}/model_results.parquet")


def import_inference_logs(
    spark: SparkSession,
    results_dir: str,
    expected_dir: str,
    data_dir: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Import raw multi-turn conversation logs and evaluate them without executing any calls.

    `results_dir` uses the `import_results` layout, and each line in `expected_dir` has an `id` and a
    `ground_truth_log`. Cases and models are read from `data_dir`. The results, and the cases with their ground-truth
    logs, are written to a new data directory under `out_dir`. Cases without such a log cannot be evaluated and are
    written to `refused_cases`. Returns the model's calls, outputs, states and verdict for each evaluated conversation.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )
    lines = _read_numbered_lines(spark, expected_dir, r"\.jsonl?\z")

    run_dir = new_version_path(spark, out_dir)
    registry.write.parquet(f"{run_dir}/model_registry.parquet")
    results = import_results(spark, results_dir, run_dir)

    lines = lines.withColumn(
        "case_id", get_json_string(parse_json_strict("value"), "$.id")
    )
    malformed_lines = lines.filter(F.col("case_id").isNull()).select(
        "file", "position", "value"
    )
    malformed_lines.write.json(f"{run_dir}/expected_quarantine.jsonl")
    latest_lines = lines.groupBy("case_id").agg(
        F.max_by("value", F.struct("file", "position")).alias("value")
    )
    conversations = (
        cases.filter(F.col("dataset").contains("multi_turn"))
        .join(latest_lines, "case_id", "left")
        .withColumn(
            "replay_log",
            _parse_turn_log(
                F.from_json("value", "ground_truth_log string")["ground_truth_log"]
            ),
        )
        .drop("value")
        .checkpoint()
    )
    conversations.filter(F.col("replay_log").isNull()).select("case_id").write.json(
        f"{run_dir}/refused_cases.jsonl"
    )
    conversations.filter(F.col("replay_log").isNotNull()).write.parquet(
        f"{run_dir}/eval_cases.parquet"
    )

    recency_rank = F.row_number().over(
        Window.partitionBy("model", "entry_id").orderBy(
            F.desc("written_at"), F.desc("write_id")
        )
    )
    log = F.coalesce("inference_log", F.array())
    return (
        results.withColumn("age", recency_rank)
        .filter(F.col("age") == 1)
        .select("model", "entry_id", log["calls"], log["outputs"], log["state"])
        .toDF("model", "entry_id", "calls", "outputs", "states")
        .join(check_multi_turn(spark, run_dir).drop("category"), ["model", "entry_id"])
    )


def import_api_benchmark(
    spark: SparkSession, source_dir: str, data_dir: str
) -> DataFrame:
    """Import `api_docs`, `api_questions` and `api_responses` from files linked by line number, and score responses.

    Each hub has `apis/HUB.jsonl`, `questions/HUB.jsonl`, `pairs/HUB.jsonl` and `responses/HUB/MODEL.jsonl`.
    A source `question_id` is the one-based line number of the pair that specifies the expected call and domain.
    Responses with no matching pair are written to `unpaired_responses`, and metrics per model and hub to `scores`.
    Returns each response with its outcome and the line numbers of the expected and matched APIs.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    lines = _read_numbered_lines(spark, source_dir, r"\.jsonl?\z")

    kind = F.get("steps", 0)
    stem = F.regexp_replace(F.element_at("steps", -1), r"\.jsonl?\z", "")
    hub = F.when(kind == "responses", F.get("steps", 1)).otherwise(stem)
    lines = lines.filter(kind.isin("apis", "questions", "pairs", "responses"))
    lines.filter(F.col("is_broken")).select("file", "position", "value").write.json(
        f"{data_dir}/api_quarantine.jsonl"
    )
    records = with_ranks(
        lines.filter(~F.col("is_broken")), number=["file", "position"]
    ).withColumns(
        {
            "hub": hub,
            "line": F.col("position") + 1,
            "fields": parse_json_strict("value"),
        }
    )
    question_no = F.try_variant_get("fields", "$.question_id", "bigint").alias(
        "question_no"
    )

    apis = records.filter(kind == "apis").select(
        F.col("number").alias("api_id"),
        "hub",
        "line",
        F.col("value").alias("record"),
        get_json_string("fields", "$.api_call").alias("call"),
    )
    target_apis = apis.groupBy("hub", "call").agg(
        F.min("api_id").alias("api_id"), F.min("line").alias("target_line")
    )
    question_texts = (
        records.filter(kind == "questions")
        .groupBy("hub", question_no)
        .agg(F.min_by(get_json_string("fields", "$.text"), "line").alias("text"))
    )
    questions = (
        records.filter(kind == "pairs")
        .select(
            F.col("number").alias("question_id"),
            "hub",
            F.col("line").alias("question_no"),
            get_json_string("fields", "$.api_data.api_call").alias("call"),
            get_json_string("fields", "$.api_data.domain").alias("domain"),
        )
        .join(question_texts, ["hub", "question_no"], "left")
        .join(target_apis, ["hub", "call"], "left")
        .checkpoint()
    )
    responses = records.filter(kind == "responses").select(
        F.col("number").alias("response_id"),
        F.try_variant_get("fields", "$.answer_id", "bigint").alias("answer_id"),
        stem.alias("model"),
        "hub",
        question_no,
        get_json_string("fields", "$.text").alias("text"),
    )
    responses = responses.join(
        questions.select("hub", "question_no", "question_id"),
        ["hub", "question_no"],
        "left",
    )
    responses = responses.checkpoint()
    paired_responses = responses.filter(F.col("question_id").isNotNull())

    responses.filter(F.col("question_id").isNull()).write.json(
        f"{data_dir}/unpaired_responses.jsonl"
    )
    apis.drop("call").write.parquet(f"{data_dir}/api_docs.parquet")
    questions.drop("call").write.parquet(f"{data_dir}/api_questions.parquet")
    paired_responses.write.parquet(f"{data_dir}/api_responses.parquet")

    apis = spark.read.schema(f"{API_DOCS}, line bigint").parquet(
        f"{data_dir}/api_docs.parquet"
    )
    matched = match_calls(paired_responses, questions, apis).checkpoint()
    metrics = {"accuracy": "correct", "hallucination_rate": "hallucinated"}
    matched.groupBy("model", "hub").agg(
        *(
            F.avg((F.col("outcome") == outcome).cast("double")).alias(name)
            for name, outcome in metrics.items()
        )
    ).write.json(f"{data_dir}/scores.jsonl")
    return (
        matched.join(paired_responses.select("response_id", "answer_id"), "response_id")
        .join(questions.drop("hub", "api_id"), "question_id")
        .join(
            apis.select("api_id", F.col("line").alias("match_line")), "api_id", "left"
        )
        .withColumns(
            {
                "response_id": F.coalesce("answer_id", "response_id"),
                "question": F.col("text"),
            }
        )
        .select(
            "response_id",
            "model",
            "hub",
            "question_no",
            "question",
            "domain",
            "target_line",
            "match_line",
            "outcome",
        )
    )


def _read_numbered_records(files: DataFrame) -> DataFrame:
    """Explode each file's JSON array into rows with a sequential `number`. Any other file becomes a single row."""
    items = F.coalesce(F.from_json("value", "array<string>"), F.array("value"))
    exploded = _with_file_metadata(files).select(
        "modified", "place", F.posexplode(items).alias("item", "value")
    )
    return with_ranks(
        exploded.filter(F.col("value").isNotNull()), number=["place", "item"]
    )


def import_api_records(
    spark: SparkSession, source_dir: str, data_dir: str, hub: str = "community"
) -> DataFrame:
    """Import `api_docs` from contributed JSON files. A malformed file becomes one record, to be quarantined later."""
    files = spark.read.text(
        source_dir, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )

    apis = _read_numbered_records(files).select(
        F.col("number").alias("api_id"),
        F.lit(hub).alias("hub"),
        F.col("value").alias("record"),
    )
    apis.write.parquet(f"{data_dir}/api_docs.parquet")
    return spark.read.schema(API_DOCS).parquet(f"{data_dir}/api_docs.parquet")


def import_documents(spark: SparkSession, source_dir: str, data_dir: str) -> DataFrame:
    """Import `source_docs` from all files in a directory tree, assigning ids in path order.

    Files other than .txt, .json and .api.json use their extension as `doctype`. `content` is null for those
    files and for files that are not valid UTF-8.
    """
    files = spark.read.load(source_dir, "binaryFile", recursiveFileLookup=True)

    known_type = F.coalesce(
        *(
            F.when(F.lower("path").endswith(suffix), doctype)
            for suffix, doctype in DOCTYPES.items()
        )
    )
    documents = files.select(
        "path",
        F.coalesce(known_type, F.regexp_extract("path", r"\.([^./]*)$", 1)).alias(
            "doctype"
        ),
        F.when(
            known_type.isNotNull(), F.try_validate_utf8(F.col("content").cast("string"))
        ).alias("content"),
    )
    doc_ids = with_ranks(files.select("path"), doc_id=["path"])
    documents.join(doc_ids, "path").write.parquet(f"{data_dir}/source_docs.parquet")
    return spark.read.schema(SOURCE_DOCS).parquet(f"{data_dir}/source_docs.parquet")
