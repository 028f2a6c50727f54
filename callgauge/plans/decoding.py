"""Jobs that decode raw model replies into typed calls, the first stage of scoring.

Each reply is first joined to its test entry, since the entry and the model's registry row determine the
reply's syntax. Java and JavaScript arguments need a second step: models pass them as source literals inside
strings (`"new int[]{1, 2}"`), which are parsed according to the parameter's declared type.
"""

import json
import math
from collections.abc import Callable, Collection, Mapping
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from callgauge.functions.call_syntax import try_load_json, parse_calls
from callgauge.functions.expressions import extract_full_match, let
from callgauge.functions.json_values import (
    ALLOW_DUPLICATE_KEYS,
    DICT_TYPE,
    LIST_TYPE,
    parse_json_strict,
    get_json_string,
)
from callgauge.functions.reply_formats import (
    Decoder,
    column_decoder,
    json_calls,
    native_calls,
    typed_calls,
    parse_xml_calls,
)
from callgauge.operators.ranking import groups_fit_in_task
from callgauge.plans.testset import (
    AGENTIC_PATTERN,
    CONVERSATIONAL_PATTERN,
    parse_category_from_id,
    list_entries,
)
from callgauge.sources.schemas import EVAL_CASES, MODEL_REGISTRY, MODEL_RESULTS

DECODED_TYPE = """array<struct<
    status: string,
    calls: array<struct<name: string, args: array<struct<param: string, kind: string, value: string>>>>>>"""

# Built-in reply syntaxes. The format test adds JSON and the two XML variants. Only "python" needs a Python worker.
DEFAULT_SYNTAXES = ("python", "native")
XML_SYNTAXES = ("verbose_xml", "concise_xml")
SYNTAXES = (*DEFAULT_SYNTAXES, "json", *XML_SYNTAXES)

CALL_MARKER = "<<function>>"
WHITESPACE = " \t\n\r\f\v"

_TYPE_NAMES = {
    str: "string",
    int: "integer",
    float: "float",
    bool: "boolean",
    list: "list",
    dict: "dict",
}
_COMPACT_JSON = json.JSONEncoder(
    ensure_ascii=False, separators=(",", ":"), sort_keys=True
)
_MAX_FILTER_VALUES = 1000

_INTEGER = r"-?\d+"
_DECIMAL = rf"{_INTEGER}(?:\.\d+)?"
_DOUBLE = rf"{_DECIMAL}(?:[eE][+-]?\d+)?"

# Regex patterns for scalar literals, keyed by type tag; `untyped` is for values inside maps and nested lists.
JAVA_SCALARS = {
    "byte": _INTEGER,
    "short": _INTEGER,
    "integer": _INTEGER,
    "long": f"{_INTEGER}[lL]",
    "double": _DOUBLE,
    "float": f"{_DOUBLE}[fF]",
    "boolean": "true|false",
    "untyped": f"true|false|{_INTEGER}[lL]|{_DOUBLE}[fF]?",
}
JS_SCALARS = {
    "integer": _INTEGER,
    "float": _DECIMAL,
    "Bigint": f"{_INTEGER}n",
    "Boolean": "true|false",
    "untyped": f"true|false|{_DECIMAL}",
}


def join_results_to_entries(
    writes: DataFrame, entries: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the latest result per registered model and entry, joined to all columns of that entry.

    Prerequisite entries are excluded, since they only populate a memory store and are never scored. `syntax` and
    `tagged` describe the call format requested from the model. An optional `decoder` column in the registry
    overrides a model's syntax.
    """
    entries = entries.where(~F.col("category").contains("prereq"))

    # Filter before any shuffle: keep only writes whose ID-derived category matches that of a requested entry.
    id_category = parse_category_from_id("entry_id")
    requested_categories = [
        row[0]
        for row in entries.select(id_category).distinct().take(_MAX_FILTER_VALUES + 1)
    ]
    if len(requested_categories) <= _MAX_FILTER_VALUES:
        writes = writes.where(id_category.isin(requested_categories))

    # Writes from the result store have their own category column, but the entry's category takes precedence.
    decoder = (
        F.col("decoder")
        if "decoder" in registry.columns
        else F.lit(None).cast("string")
    )
    models = registry.select(
        "model", "is_fc_model", "underscore_to_dot", decoder.alias("decoder")
    )
    writes = writes.drop("category").join(models, "model")
    recency_rank = F.row_number().over(
        Window.partitionBy("entry_id", "model").orderBy(
            F.desc("written_at"), F.desc("write_id")
        )
    )

    # Repartition by entry so that deduplication and the join below share one shuffle. If an entry has too many
    # writes for one task, Spark first keeps the latest per model within each task, at the cost of a second shuffle.
    if groups_fit_in_task(writes, ["entry_id"]):
        writes = writes.repartition("entry_id")
    latest_writes = (
        writes.withColumn("age", recency_rank).where(F.col("age") == 1).drop("age")
    )
    requested_syntax = F.coalesce(
        F.regexp_extract("config", r"ret_fmt=(\w+)", 1), F.lit("python")
    )
    # Each entry now has at most one row per registered model, so the join key is not skewed. Never broadcast
    # the entries: with their answer keys they are far larger than their file sizes suggest.
    return latest_writes.join(entries.hint("merge"), "entry_id").withColumns(
        {
            "syntax": F.coalesce(
                "decoder", F.when(F.col("is_fc_model"), "native"), requested_syntax
            ),
            "tagged": F.coalesce(
                F.col("config").contains("tool_call_tag=True"), F.lit(False)
            ),
        }
    )


def _normalize_call_list(reply: Column) -> Column:
    """Strip code fences from a text reply and ensure it is enclosed in square brackets."""
    return F.concat(
        F.lit("["),
        F.regexp_replace(F.btrim(reply, F.lit("`\n ")), r"\A\[|\]\z", ""),
        F.lit("]"),
    )


def _with_call_text(matched: DataFrame) -> DataFrame:
    """Add `call_text`, the part of a single-turn reply expected to contain its calls, or null if there is none.

    Native replies and replies for custom decoders are used in full. For other replies, extract the content of
    the tool call tags, if tags were requested, and then the JSON object list or the XML element.
    """

    def extract_first_span(
        text: Column, start_pattern: str, end_pattern: str
    ) -> Column:
        return extract_full_match(
            text, f"(?>.*?(?={start_pattern}))({start_pattern}.*?{end_pattern}).*"
        )

    syntax = F.col("syntax")
    normalized_reply = F.col("listed")
    text = F.col("text")
    is_single_turn = ~F.col("category").rlike(CONVERSATIONAL_PATTERN)
    tagged_span = extract_first_span(normalized_reply, "<TOOLCALL>", "</TOOLCALL>")
    tag_content = extract_full_match(
        tagged_span, r"(?U)<TOOLCALL>\s*+((?:.*\S)?)\s*</TOOLCALL>"
    )
    json_list = F.coalesce(
        extract_first_span(text, r"\[\s*\{", r"\}\s*\]"),
        extract_full_match(text, r"[^\[]*+(\[.*\]).*"),
        text,
    )
    call_text = (
        F.when(syntax == "native", F.col("result"))
        .when(syntax == "python", text)
        .when(syntax == "json", json_list)
        .when(
            syntax.isin(*XML_SYNTAXES),
            extract_first_span(text, "<functions>", "</functions>"),
        )
        .otherwise(get_json_string("reply"))
    )
    return (
        matched.withColumn(
            "reply",
            F.when(is_single_turn & (syntax != "native"), parse_json_strict("result")),
        )
        .withColumn("listed", _normalize_call_list(get_json_string("reply")))
        .withColumn(
            "text", F.when(F.col("tagged"), tag_content).otherwise(normalized_reply)
        )
        .withColumn("call_text", F.when(is_single_turn, call_text))
        .drop("reply", "listed", "text")
    )


def _escape_surrogates(text: str) -> str:
    """Escape lone surrogates, which a JSON or Python escape can produce but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode("utf-8", "backslashreplace").decode()


def _serialize_typed_value(value: Any) -> tuple[str, str]:
    if type(value) is int or (type(value) is float and math.isfinite(value)):
        return _TYPE_NAMES[type(value)], repr(value)
    if isinstance(value, (list, dict)):
        # Round-trip through JSON to convert non-string keys to strings, so that they can be sorted.
        value = json.loads(json.dumps(value))
    return _TYPE_NAMES.get(type(value), "null"), _escape_surrogates(
        _COMPACT_JSON.encode(value)
    )


def _parse_python_calls(text: str | None) -> tuple[str, list | None]:
    calls = parse_calls(text)
    if calls is None:
        return "failed", None
    try:
        return "ok", [
            (
                _escape_surrogates(name),
                [
                    (_escape_surrogates(param), *_serialize_typed_value(value))
                    for param, value in arguments.items()
                ],
            )
            for name, arguments in calls
        ]
    except (ValueError, RecursionError):
        return "failed", None


def _decode_with_python_udf(texts: Column) -> Column:
    """Decode Python-syntax texts into a status and typed calls, leaving those before the last non-call text null."""
    arrow_type = to_arrow_type(DataType.fromDDL(DECODED_TYPE))

    @F.arrow_udf(DECODED_TYPE)
    def decode(text_lists: pa.Array) -> pa.Array:
        # Cache parse results: a batch contains all models' replies to an entry, and many are duplicates.
        cached_parse = cache(_parse_python_calls)

        def decode_in_reverse(row_texts: list[str | None]) -> list[tuple | None]:
            decoded = [None] * len(row_texts)
            for index in reversed(range(len(row_texts))):
                _, calls = decoded[index] = cached_parse(row_texts[index])
                if not calls:
                    break
            return decoded

        return pa.array(
            [
                row_texts and decode_in_reverse(row_texts)
                for row_texts in text_lists.to_pylist()
            ],
            arrow_type,
        )

    return decode(texts)


def _decode_for_syntaxes(syntaxes: Collection[str], decoder: Decoder) -> Column:
    """Apply `decoder` to the `texts` of rows in the given syntaxes. Its input is masked to null for all other rows."""
    matches_syntax = F.col("syntax").isin(*syntaxes)
    return F.when(matches_syntax, decoder(F.when(matches_syntax, F.col("texts"))))


@cache
def _decode_builtin_syntax(syntax: str) -> Column:
    if syntax == "xml":
        return _decode_for_syntaxes(
            XML_SYNTAXES,
            column_decoder(
                lambda text: parse_xml_calls(text, F.col("syntax") == "verbose_xml")
            ),
        )
    return _decode_for_syntaxes(
        [syntax], column_decoder({"native": native_calls, "json": json_calls}[syntax])
    )


@cache
def _to_typed_calls() -> Column:
    return F.transform("written", typed_calls)


def _with_texts_to_decode(matched: DataFrame) -> DataFrame:
    """Add the `texts` to decode: one for a single-turn reply, or one per element of `steps` for an agentic reply."""
    syntax = F.col("syntax")

    def extract_step_text(step: Column, raw_step: Column) -> Column:
        return (
            F.when(
                syntax == "native",
                F.when(F.try_variant_get(step, "$", LIST_TYPE).isNotNull(), raw_step),
            )
            .when(syntax.isin(*SYNTAXES), _normalize_call_list(get_json_string(step)))
            .otherwise(get_json_string(step))
        )

    def mask_if_last_step_is_chat(texts: Column) -> Column:
        """Null out all texts if the last is null: that step is not a call, so earlier steps need no decoding."""
        ends_with_chat = (
            syntax.isin(*SYNTAXES) & F.try_element_at(texts, F.lit(-1)).isNull()
        )
        return F.transform(texts, lambda text: F.when(~ends_with_chat, text))

    single_turn_steps = F.when(
        F.array_size("turns") == 1, F.try_variant_get(F.get("turns", 0), "$", LIST_TYPE)
    )
    # VARIANT sorts keys, so also read a native model's steps as raw strings to preserve key order.
    step_texts = F.zip_with(
        "steps",
        F.get(F.from_json("result", "array<array<string>>"), 0),
        extract_step_text,
    )
    step_texts = let(step_texts, mask_if_last_step_is_chat)
    texts = F.when(F.col("steps").isNull(), F.array("call_text")).otherwise(
        F.coalesce(step_texts, F.array())
    )
    return (
        _with_call_text(matched)
        .withColumn(
            "turns",
            F.when(
                F.col("category").rlike(AGENTIC_PATTERN),
                parse_json_strict("result", LIST_TYPE),
            ),
        )
        .withColumn("steps", single_turn_steps)
        # The explode stops the optimizer from inlining the expressions above into every decoder.
        .withColumn("texts", F.explode(F.array(texts)))
        .drop("call_text", "turns")
    )


def decode_replies(
    matched: DataFrame,
    syntaxes: Collection[str] = SYNTAXES,
    decoders: Mapping[str, Decoder] | None = None,
) -> DataFrame:
    """Decode each matched result. The plan includes only the given built-in `syntaxes` and custom `decoders`.

    A single-turn result gets a `status` (ok, wrong_format or failed) and, if ok, its `calls`; each argument
    has a kind and a compact JSON value. A web-search or memory result with exactly one turn gets that turn's
    `steps` and `chat_step`, the index of the last non-call step; earlier steps may be left undecoded. `texts` holds
    the decoder input, and `written` holds the calls before type conversion, except for Python syntax.
    """
    builtin_syntaxes = dict.fromkeys(
        syntax.rpartition("_")[2] for syntax in syntaxes if syntax != "python"
    )
    raw_call_cols = [
        *map(_decode_builtin_syntax, builtin_syntaxes),
        *(
            _decode_for_syntaxes([name], decoder)
            for name, decoder in (decoders or {}).items()
        ),
    ]
    replies = _with_texts_to_decode(matched)
    decoded_cols = []
    if raw_call_cols:
        replies = replies.withColumn("written", F.coalesce(*raw_call_cols))
        decoded_cols.append(_to_typed_calls())
    if "python" in syntaxes:
        decoded_cols.append(_decode_for_syntaxes(["python"], _decode_with_python_udf))

    chat_step_indices = F.transform(
        "decoded", lambda step, index: F.when(F.get(step["calls"], 0).isNull(), index)
    )
    reply_cols = {name: F.get("decoded", 0)[name] for name in ("status", "calls")}
    decoded = replies.withColumn("decoded", F.coalesce(*decoded_cols))
    return decoded.withColumns(
        reply_cols | {"chat_step": F.array_max(chat_step_indices)}
    ).drop("decoded")


def decode_native_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the single-turn replies of native function-calling models into typed calls."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    writes = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    entries = list_entries(cases).where(
        ~F.col("category").rlike(CONVERSATIONAL_PATTERN)
    )
    matched = join_results_to_entries(
        writes, entries, registry.where(F.col("is_fc_model"))
    )
    return decode_replies(matched, ["native"]).select(
        "model", "entry_id", "status", "calls"
    )


def decode_python_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the Python-style call text of prompt-mode models into typed calls, without executing it."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    writes = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    is_python_format = F.col("config").isNull() | F.col("config").contains(
        "ret_fmt=python"
    )
    entries = list_entries(cases).where(
        ~F.col("category").rlike(CONVERSATIONAL_PATTERN) & is_python_format
    )
    matched = join_results_to_entries(
        writes, entries, registry.where(~F.col("is_fc_model"))
    )
    return decode_replies(matched, ["python"]).select(
        "model", "entry_id", "status", "calls"
    )


def decode_json_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode replies to format test entries that request calls as JSON."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    writes = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    format_cases = cases.where(F.col("format_pos").isNotNull())
    entries = list_entries(format_cases).where(F.col("config").contains("ret_fmt=json"))
    matched = join_results_to_entries(
        writes, entries, registry.where(~F.col("is_fc_model"))
    )
    return decode_replies(matched, ["json"]).select(
        "model", "entry_id", "status", "calls"
    )


def decode_xml_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode replies to format test entries that request verbose or concise XML."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    writes = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    format_cases = cases.where(F.col("format_pos").isNotNull())
    entries = list_entries(format_cases).where(
        F.col("config").rlike("ret_fmt=(verbose|concise)_xml")
    )
    matched = join_results_to_entries(
        writes, entries, registry.where(~F.col("is_fc_model"))
    )
    return decode_replies(matched, XML_SYNTAXES).select(
        "model", "entry_id", "status", "calls"
    )


def _render_value(value: Any) -> str:
    if not isinstance(value, dict):
        return repr(value)
    if len(value) == 1 and isinstance(*value.values(), dict):
        return _render_call(*value, *value.values())
    return (
        "{"
        + ", ".join(f"{key!r}: {_render_value(item)}" for key, item in value.items())
        + "}"
    )


def _render_call(name: str, arguments: dict) -> str:
    return f"{name}({', '.join(f'{param}={_render_value(value)}' for param, value in arguments.items())})"


def render_call_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every decoded call as Python source, regardless of the syntax the model used."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    writes = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    @F.arrow_udf("array<string>")
    def render(python_texts: pa.Array, raw_calls: pa.Array) -> pa.Array:
        def render_reply(text: str | None, calls: list[dict] | None) -> list[str]:
            try:
                parsed_calls = [
                    (call["name"], json.loads(call["arguments"]))
                    for call in calls or ()
                ] or parse_calls(text)
                return [
                    _escape_surrogates(_render_call(*call))
                    for call in parsed_calls or ()
                ]
            except (ValueError, RecursionError):
                return []

        return pa.array(
            list(map(render_reply, python_texts.to_pylist(), raw_calls.to_pylist())),
            pa.list_(pa.string()),
        )

    entries = list_entries(cases).where(
        ~F.col("category").rlike(CONVERSATIONAL_PATTERN)
    )
    decoded = decode_replies(
        join_results_to_entries(writes, entries, registry),
        ["native", "json", *XML_SYNTAXES],
    )
    python_text = F.when(F.col("syntax") == "python", F.get("texts", 0))
    rendered = render(python_text, F.when(F.col("status") == "ok", F.get("written", 0)))
    return decoded.select(
        "model", "entry_id", F.posexplode(rendered).alias("call_no", "call_text")
    )


def split_delimited_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split replies delimited by `CALL_MARKER` into one row per call.

    The first two segments repeat the request and the available functions, and are dropped.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    writes = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )

    # Only parse and shuffle result text that contains the marker, or a Unicode escape that might encode it.
    may_contain_marker = F.col("result").contains(CALL_MARKER) | F.col(
        "result"
    ).contains("\\u00")
    recency_window = Window.partitionBy("model", "entry_id").orderBy(
        F.desc("written_at"), F.desc("write_id")
    )
    segments = F.transform(
        F.split("text", CALL_MARKER),
        lambda segment: F.btrim(segment, F.lit(WHITESPACE)),
    )
    calls = F.filter(segments, lambda segment, index: (index >= 2) & (segment != ""))
    return (
        writes.withColumn(
            "text",
            F.when(may_contain_marker, get_json_string(parse_json_strict("result"))),
        )
        .withColumn("age", F.row_number().over(recency_window))
        .where(F.col("age") == 1)
        .select("model", "entry_id", F.posexplode(calls).alias("call_no", "call_text"))
    )


def _scalar_to_json(text: Column, tag: Column, patterns: dict[str, str]) -> Column:
    """Convert a number or boolean literal to JSON, or return null if it does not match the pattern for its tag."""
    tagged_patterns = "|".join(
        f"{name}:(?:{pattern})" for name, pattern in patterns.items()
    )
    matches_pattern = F.concat_ws(":", tag, text).rlike(rf"\A(?:{tagged_patterns})\z")
    # Normalize for JSON: strip type suffixes, leading zeros and the sign of an integer negative zero.
    normalized = F.regexp_replace(
        text, r"[lLfFn]$|^-(?=0+[lLn]?$)|(?<![\d.eE+])0+(?=\d)", ""
    )
    is_float = tag.isin("float", "double") | text.rlike(r"\d[.eEfF]")
    number = F.when(is_float, text.try_cast("double").cast("string")).otherwise(
        normalized
    )
    return F.when(matches_pattern, F.replace(number, F.lit("Infinity"), F.lit("1e999")))


def _list_to_json(body: Column, convert_item: Callable[[Column], Column]) -> Column:
    """Convert the comma-separated items of `body` to a JSON array, which is empty if `body` is blank."""
    items = F.regexp_extract_all(body, F.lit(r"(?:\A(?!\s*\z)|(?<=,))[^,]*"), 0)
    trimmed = F.transform(items, lambda item: F.btrim(item, F.lit(WHITESPACE)))
    return F.concat(
        F.lit("["), F.array_join(F.transform(trimmed, convert_item), ","), F.lit("]")
    )


def java_literal_json(text: Column, tag: Column, item_tag: Column) -> Column:
    """Convert a Java number, boolean, array, ArrayList or HashMap literal to JSON. Other text becomes a JSON string."""
    initializer_pattern = r"\s*\(\s*\)(?:\s*\{\s*\{(.*)\}\s*\})?"

    def convert_item(raw: Column) -> Column:
        is_quoted = (tag == "ArrayList") & item_tag.isin("String", "char")
        unquoted = F.when(
            is_quoted, F.substr(raw, F.lit(2), F.length(raw) - 2)
        ).otherwise(raw)
        return F.coalesce(
            _scalar_to_json(raw, item_tag, JAVA_SCALARS),
            F.to_json(unquoted.cast("variant")),
        )

    def convert_entry(key: Column, raw: Column) -> Column:
        unquoted = F.coalesce(extract_full_match(raw, '"(.*)"'), raw)
        value = F.coalesce(
            _scalar_to_json(raw, F.lit("untyped"), JAVA_SCALARS),
            F.to_json(unquoted.cast("variant")),
        )
        return F.concat(F.to_json(key.cast("variant")), F.lit(":"), value)

    array_body = extract_full_match(text, r"new\s+[\w.]+\s*\[\]\s*\{(.*)\}")
    as_list_args = extract_full_match(
        text, r"new\s+ArrayList<[^()]*>\s*\(\s*Arrays\.asList\((.*)\)\s*\)"
    )
    add_statements = extract_full_match(
        text, rf"new\s+ArrayList<[^()]*>{initializer_pattern}"
    )
    add_args = F.array_join(
        F.regexp_extract_all(add_statements, F.lit(r"(?s)add\((.*?)\)\s*(?:;|\z)"), 1),
        ",",
    )
    list_body = F.when(tag == "Array", array_body).otherwise(
        F.coalesce(as_list_args, add_args)
    )

    put_statements = extract_full_match(
        text, rf"new\s+HashMap<[^()]*>{initializer_pattern}"
    )
    put_pattern = F.lit(r'(?s)put\(\s*"(.*?)"\s*,\s*(.*?)\s*\)\s*(?:;|\z)')
    entries = F.zip_with(
        F.regexp_extract_all(put_statements, put_pattern, 1),
        F.regexp_extract_all(put_statements, put_pattern, 2),
        convert_entry,
    )

    typed_json = (
        F.when(tag.isin("Array", "ArrayList"), _list_to_json(list_body, convert_item))
        .when(
            tag == "HashMap",
            F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}")),
        )
        .otherwise(_scalar_to_json(text, tag, JAVA_SCALARS))
    )
    return F.coalesce(typed_json, F.to_json(text.cast("variant")))


def js_literal_json(text: Column, tag: Column, item_tag: Column) -> Column:
    """Convert a JavaScript string, number, boolean, array or flat object to JSON. Other text becomes a JSON string."""
    flat_list_pattern = r"\[[^\[\]]*\]"

    def strip_quotes(raw: Column) -> Column:
        return F.regexp_replace(raw, r"""(?s)\A(?=".*"\z|'.*'\z).(.*).\z""", "$1")

    def convert_scalar(raw: Column, scalar_tag: Column) -> Column:
        string_value = F.when(
            scalar_tag.isin("String", "untyped"), strip_quotes(raw)
        ).otherwise(raw)
        return F.coalesce(
            _scalar_to_json(raw, scalar_tag, JS_SCALARS),
            F.to_json(string_value.cast("variant")),
        )

    def convert_untyped_list(raw: Column) -> Column:
        return _list_to_json(
            extract_full_match(raw, r"\[(.*)\]"),
            lambda item: convert_scalar(item, F.lit("untyped")),
        )

    def split_key_value(pair: Column) -> Column:
        return F.transform(
            F.split(pair, ":", 2),
            lambda part: strip_quotes(F.btrim(part, F.lit(WHITESPACE))),
        )

    def convert_entry(key_value: Column) -> Column:
        raw = F.btrim(key_value[1], F.lit(WHITESPACE))
        value = F.coalesce(
            convert_untyped_list(raw), convert_scalar(raw, F.lit("untyped"))
        )
        return F.concat(F.to_json(key_value[0].cast("variant")), F.lit(":"), value)

    array_body = F.coalesce(
        extract_full_match(text, r"\s*\[(.*)\]\s*"),
        extract_full_match(text, r"\s*new\s+Array\((.*)\)\s*"),
    )
    is_list_of_lists = array_body.rlike(
        rf"\A\s*+{flat_list_pattern}(?:\s*,\s*{flat_list_pattern})*+\s*\z"
    )
    inner_lists = F.transform(
        F.regexp_extract_all(array_body, F.lit(flat_list_pattern), 0),
        convert_untyped_list,
    )

    pairs = F.split(
        extract_full_match(text, r"\s*\{(\s*|[^,:]+:.*)\}\s*"), r",(?=[^,:]+:)"
    )
    entries = F.transform(
        F.transform(F.filter(pairs, lambda pair: pair.contains(":")), split_key_value),
        convert_entry,
    )

    typed_json = (
        F.when(
            (tag == "array") & is_list_of_lists,
            F.concat(F.lit("["), F.array_join(inner_lists, ","), F.lit("]")),
        )
        .when(
            tag == "array",
            _list_to_json(array_body, lambda item: convert_scalar(item, item_tag)),
        )
        .when(
            tag == "dict", F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}"))
        )
        .otherwise(convert_scalar(text, tag))
    )
    return F.coalesce(typed_json, F.to_json(text.cast("variant")))


def _convert_typed_literals(
    decoded: DataFrame, convert_literal: Callable[[Column, Column, Column], Column]
) -> DataFrame:
    """Return one row per string argument declared in the case's first function doc, converted by `convert_literal`."""

    @F.arrow_udf("struct<kind: string, value: string>")
    def to_typed_values(texts: pa.Array) -> pa.Array:
        typed_values = [
            _serialize_typed_value(try_load_json(text)) for text in texts.to_pylist()
        ]
        return pa.array(
            typed_values, pa.struct({"kind": pa.string(), "value": pa.string()})
        )

    def is_declared_string(argument: Column) -> Column:
        return (argument["kind"] == "string") & F.map_contains_key(
            "declared", argument["param"]
        )

    declared_params = F.try_variant_get(
        parse_json_strict("function_docs"), "$[0].parameters.properties", DICT_TYPE
    )
    param_schema = F.try_element_at("declared", "param")
    return (
        decoded.withColumn("declared", declared_params)
        .select("*", F.posexplode_outer("calls").alias("call_no", "call"))
        .select("*", F.inline(F.filter("call.args", is_declared_string)))
        .withColumns(
            {
                "tag": get_json_string(param_schema, "$.type"),
                "item_tag": get_json_string(param_schema, "$.items.type"),
            }
        )
        .withColumn("source", F.try_parse_json("value").cast("string"))
        .withColumn(
            "typed",
            to_typed_values(
                convert_literal(F.col("source"), F.col("tag"), F.col("item_tag"))
            ),
        )
        .select(
            "model", "entry_id", "call_no", "param", "tag", "typed.kind", "typed.value"
        )
    )


def type_java_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Java source literals in call arguments according to their declared parameter types."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    writes = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    entries = list_entries(
        cases.where(F.col("dataset") == "simple_java"), formats=False
    )
    decoded = decode_replies(
        join_results_to_entries(writes, entries, registry), DEFAULT_SYNTAXES
    )
    return _convert_typed_literals(decoded, java_literal_json)


def type_js_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JavaScript source literals in call arguments according to their declared parameter types."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    writes = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    entries = list_entries(
        cases.where(F.col("dataset") == "simple_javascript"), formats=False
    )
    decoded = decode_replies(
        join_results_to_entries(writes, entries, registry), DEFAULT_SYNTAXES
    )
    return _convert_typed_literals(decoded, js_literal_json)
