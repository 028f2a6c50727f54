"""Jobs that validate model replies against the accepted answers, the second stage of scoring.

An entry's category determines what is checked: the calls in a single-turn reply, whether any call is present, the
last chat message of a web-search or memory run, or the logs of a multi-turn conversation. Each job runs one
check in isolation; `judge_results` applies them all in one pass. Every rule is a row-level expression over
a reply and its entry, so validation needs no shuffle after the two are joined.
Function calls are never executed.
"""

from collections.abc import Mapping
from functools import cache
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.functions.expressions import let
from callgauge.functions.json_values import (
    ALLOW_DUPLICATE_KEYS,
    DICT_TYPE,
    LIST_TYPE,
    STRING_PATTERN,
    equality_key,
    kind_of,
    parse_json_strict,
    get_json_string,
)
from callgauge.functions.reply_formats import Decoder
from callgauge.plans.decoding import (
    decode_replies,
    java_literal_json,
    js_literal_json,
    join_results_to_entries,
)
from callgauge.plans.testset import (
    AGENTIC_PATTERN,
    CONVERSATIONAL_PATTERN,
    list_entries,
)
from callgauge.sources.schemas import EVAL_CASES, MODEL_REGISTRY, MODEL_RESULTS

# Expected value kind for each Python, Java and JavaScript type tag. Unlisted tags default to string.
KIND_BY_TYPE_TAG = {
    **dict.fromkeys(["integer", "byte", "short", "long", "Bigint"], "integer"),
    **dict.fromkeys(["float", "double"], "float"),
    **dict.fromkeys(["boolean", "Boolean"], "boolean"),
    **dict.fromkeys(
        ["list", "array", "tuple", "Array", "ArrayList", "Set", "Queue", "Stack"],
        "list",
    ),
    **dict.fromkeys(["dict", "HashMap", "Hashtable"], "dict"),
}

# Characters stripped before string comparison, so that "May 5, 2025" equals "may 5 2025".
# Spaces are preserved in chat messages because they separate words.
IGNORED_IN_ARGUMENTS = " ,./-_*^"
IGNORED_IN_MESSAGES = ",./-_*^()"

# The lookbehind spans up to two UTF-16 code units to match letters outside the Basic Multilingual Plane.
_WORD_CHAR = r"[\p{L}\p{N}]"
_WORD_BOUNDARY = rf"(?:(?<={_WORD_CHAR}{{1,2}})(?!{_WORD_CHAR})|(?<!{_WORD_CHAR}{{1,2}})(?={_WORD_CHAR}))"
# Matches "<answer>,<message>". Normalization strips commas from both, so one pattern works for every answer.
_ANSWER_IN_MESSAGE_PATTERN = (
    rf"(?s)\A([^,]*+),.*?(?=\1){_WORD_BOUNDARY}\1{_WORD_BOUNDARY}"
)

# Matches a kind name followed by a compact JSON list whose items are all unambiguously of that kind.
_TYPED_LIST_PATTERN = (
    rf'\A(?:string\[(?:(?!"-?Infinity"){STRING_PATTERN},?)*+|boolean\[(?:(?:true|false),?)*+'
    r"|integer\[(?:-?\d{1,18}+(?!\d),?)*+|float\[(?:-?\d{1,18}+\.\d++,?)*+)\]\z"
)


# Answer keys: precompute everything that depends only on the entry, rather than recomputing it per model.


def _is_blank(option: Column) -> Column:
    """Return whether an accepted value is "", which marks the parameter as optional."""
    return F.try_variant_get(option, "$", "string").eqNullSafe("")


def _infer_option_kind(options: Column) -> Column:
    return kind_of(F.get(F.filter(options, lambda option: ~_is_blank(option)), 0))


def _normalized_key(text: Column) -> Column:
    return F.concat(
        F.lit("~"), F.lower(F.translate(text, "'" + IGNORED_IN_ARGUMENTS, '"'))
    )


def _match_key(value: Column, normalize: Column) -> Column:
    """Return a value's comparison key. With `normalize`, strings are compared ignoring case and punctuation."""
    return F.coalesce(
        F.when(normalize, _normalized_key(get_json_string(value))), equality_key(value)
    )


def _comparison_items(value: Column, as_list: Column) -> Column:
    """Return the value's items if `as_list`, treating "" as an empty list; otherwise wrap the value in an array."""
    items = F.coalesce(
        F.try_variant_get(value, "$", LIST_TYPE), F.when(_is_blank(value), F.array())
    )
    return F.when(as_list, items).otherwise(F.array(value))


def _build_parameter_expectations(specs: Column, options: Column) -> Column:
    """Build each parameter's validation rules from the maps of declarations and accepted values.

    A parameter is a `variable` if its accepted values are not of the declared kind, e.g. an identifier in place of
    a number; it must then match exactly. Accepted values are stored as `keys` or, for dicts, `shapes`.
    """
    kind_by_tag = F.create_map(*map(F.lit, chain(*KIND_BY_TYPE_TAG.items())))

    def parse_declaration(name: Column, accepted: Column) -> Column:
        tag = get_json_string(specs[name], "$.type")
        item_tag = get_json_string(specs[name], "$.items.type")
        return F.struct(
            accepted.alias("options"),
            tag.alias("tag"),
            item_tag.alias("item_tag"),
            F.coalesce(kind_by_tag[tag], F.lit("string")).alias("kind"),
            F.coalesce(kind_by_tag[item_tag], F.lit("string")).alias("item_kind"),
            _infer_option_kind(accepted).alias("sample_kind"),
        )

    def build_dict_shape(accepted: Column) -> Column:
        def build_field_rule(_: Column, raw_values: Column) -> Column:
            values = F.coalesce(
                F.try_variant_get(raw_values, "$", LIST_TYPE), F.array()
            )
            keys = F.transform(values, lambda value: _match_key(value, F.lit(True)))
            return F.struct(
                F.exists(values, _is_blank).alias("optional"), keys.alias("keys")
            )

        return F.transform_values(
            F.try_variant_get(accepted, "$", DICT_TYPE), build_field_rule
        )

    def infer_item_kind(option: Column) -> Column:
        items = F.try_variant_get(option, "$", LIST_TYPE)
        return F.when(items.isNull(), "any").otherwise(_infer_option_kind(items))

    def build_expectation(_: Column, parameter: Column) -> Column:
        kind = parameter["kind"]
        accepted = parameter["options"]
        is_variable = F.coalesce(parameter["sample_kind"] != kind, F.lit(False))
        normalize = ~is_variable & kind.isin("string", "list", "dict")
        as_list = ~is_variable & (kind == "list")
        as_dicts = (~is_variable & (kind == "dict")) | (
            as_list & (parameter["item_kind"] == "dict")
        )
        keys = F.transform(
            accepted,
            lambda option: F.transform(
                _comparison_items(option, as_list), lambda v: _match_key(v, normalize)
            ),
        )
        shapes = F.transform(
            F.filter(accepted, lambda option: as_list | ~_is_blank(option)),
            lambda option: F.transform(
                _comparison_items(option, as_list), build_dict_shape
            ),
        )
        as_json = F.transform(accepted, lambda option: F.to_json(option))
        # A mixed-type list can fail the type check even when it is identical to an accepted value.
        typed_lists = F.filter(
            as_json,
            lambda text: F.concat(parameter["item_kind"], text).rlike(
                _TYPED_LIST_PATTERN
            ),
        )
        exact_values = F.when(kind == "list", typed_lists).when(kind != "dict", as_json)
        return F.struct(
            *(
                parameter[field].alias(field)
                for field in ("tag", "item_tag", "kind", "item_kind", "sample_kind")
            ),
            is_variable.alias("variable"),
            normalize.alias("loosely"),
            as_list.alias("as_list"),
            exact_values.alias("verbatim"),
            F.when(kind == "list", F.transform(accepted, infer_item_kind)).alias(
                "item_samples"
            ),
            F.when(~as_dicts, keys).alias("keys"),
            F.when(as_dicts, shapes).alias("shapes"),
        )

    declared_options = F.map_filter(options, lambda name, _: specs[name].isNotNull())
    return F.transform_values(
        F.transform_values(declared_options, parse_declaration), build_expectation
    )


@cache
def _build_answer_keys() -> Column:
    def attach_function_doc(call: Column) -> Column:
        options = F.transform_values(
            F.try_variant_get(call["value"], "$", DICT_TYPE),
            lambda _, raw_values: F.coalesce(
                F.try_variant_get(raw_values, "$", LIST_TYPE), F.array()
            ),
        )
        doc = F.get(
            F.filter(
                "docs",
                lambda candidate: get_json_string(candidate, "$.name") == call["key"],
            ),
            0,
        )
        return F.struct(
            call["key"].alias("name"),
            (doc.isNotNull() & options.isNotNull()).alias("readable"),
            options.alias("options"),
            F.try_variant_get(doc, "$.parameters.properties", DICT_TYPE).alias("specs"),
            F.coalesce(
                F.try_variant_get(doc, "$.parameters.required", LIST_TYPE), F.array()
            ).alias("required"),
        )

    def build_key(answer: Column) -> Column:
        non_optional = F.map_filter(
            answer["options"], lambda _, accepted: ~F.exists(accepted, _is_blank)
        )
        key = F.struct(
            answer["name"].alias("name"),
            F.array_compact(
                F.transform(answer["required"], lambda name: get_json_string(name))
            ).alias("required"),
            F.map_keys(non_optional).alias("needed"),
            _build_parameter_expectations(answer["specs"], answer["options"]).alias(
                "parameters"
            ),
        )
        return F.when(answer["readable"], key)

    calls = F.transform(
        "answers",
        lambda answer: F.get(
            F.map_entries(F.try_variant_get(answer, "$", DICT_TYPE)), 0
        ),
    )
    return F.when(
        F.col("docs").isNotNull(),
        F.transform(F.transform(calls, attach_function_doc), build_key),
    )


def _with_answer_keys(entries: DataFrame) -> DataFrame:
    """Add `answers`: each accepted call with the rules from its function doc, or null if either cannot be parsed.

    Entries are repartitioned by the join key first, so the shuffle moves raw JSON rather than the answer keys.
    """
    return (
        entries.repartition(
            int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "entry_id",
        )
        .withColumns(
            {
                "docs": parse_json_strict("function_docs", LIST_TYPE),
                "answers": parse_json_strict("accepted", LIST_TYPE),
            }
        )
        .withColumn("answers", _build_answer_keys())
        .drop("docs")
    )


# Single-turn replies: validation rules at the argument, call and reply level.


def _dict_error(given: Column, shape: Column) -> Column:
    """Return the error for a dict with unknown keys, missing required keys or invalid values, or null if valid."""
    keys_known = F.forall(
        F.map_keys(given), lambda name: F.map_contains_key(shape, name)
    )
    has_required_keys = F.forall(
        F.map_entries(shape),
        lambda field: field["value"]["optional"]
        | F.map_contains_key(given, field["key"]),
    )
    values_valid = F.forall(
        F.map_entries(given),
        lambda item: F.array_contains(
            shape[item["key"]]["keys"], _match_key(item["value"], F.lit(True))
        ),
    )
    return F.when(
        keys_known & has_required_keys, F.when(~values_valid, "value_error:dict_value")
    ).otherwise("value_error:dict_key")


def _is_python() -> Column:
    return (F.col("dataset") != "simple_java") & (
        F.col("dataset") != "simple_javascript"
    )


def _is_exact_match(kind: Column, text: Column, expected: Column) -> Column:
    """Check for an exact text match with an accepted value, which avoids parsing most scalars and flat lists."""
    return (
        _is_python()
        & (kind == expected["kind"])
        & F.array_contains(expected["verbatim"], text)
    )


def _argument_errors(arguments: Column, parameters: Column) -> Column:
    """Validate each decoded argument against an answer's `parameters`, returning its error or null.

    Java and JavaScript arguments must be strings, which are parsed as literals of the declared type. In
    Python, an integer is accepted where a float is expected.
    """
    is_java = F.col("dataset") == "simple_java"
    is_python = _is_python()

    def with_expectation(argument: Column) -> Column:
        source = F.try_parse_json(argument["value"]).cast("string")
        return F.struct(
            argument["kind"].alias("kind"),
            F.when(is_python, argument["value"]).otherwise(source).alias("text"),
            parameters[argument["param"]].alias("expected"),
        )

    def with_parsed_value(argument: Column) -> Column:
        kind = argument["kind"]
        text = argument["text"]
        expected = argument["expected"]
        is_exact = _is_exact_match(kind, text, expected)
        as_json = (
            F.when(is_exact | expected.isNull(), None)
            .when(is_python, text)
            .when(
                is_java, java_literal_json(text, expected["tag"], expected["item_tag"])
            )
            .otherwise(js_literal_json(text, expected["tag"], expected["item_tag"]))
        )
        return argument.withField("verbatim", is_exact).withField(
            "value", F.try_parse_json(as_json)
        )

    def check_type(argument: Column) -> Column:
        value = argument["value"]
        expected = argument["expected"]
        kind = (
            F.when(~is_python, kind_of(value))
            .when(
                (argument["kind"] == "integer") & (expected["kind"] == "float"), "float"
            )
            .otherwise(argument["kind"])
        )
        other_kinds = F.array_remove(
            F.transform(F.try_variant_get(value, "$", LIST_TYPE), kind_of),
            expected["item_kind"],
        )
        item_kinds_match = F.exists(
            expected["item_samples"],
            lambda sample: sample.eqNullSafe("any")
            | F.forall(other_kinds, lambda other: other.eqNullSafe(sample)),
        )
        kind_matches = F.array_contains(
            F.array(expected["kind"], expected["sample_kind"]), kind
        )
        return F.when(
            kind_matches, F.when(~item_kinds_match, "type_error:nested")
        ).otherwise("type_error:simple")

    def check_value(argument: Column) -> Column:
        expected = argument["expected"]
        items = _comparison_items(argument["value"], expected["as_list"])

        def try_shapes(previous_error: Column, shapes: Column) -> Column:
            dicts = F.transform(
                items, lambda item: F.try_variant_get(item, "$", DICT_TYPE)
            )
            first_error = F.get(
                F.array_compact(F.zip_with(dicts, shapes, _dict_error)), 0
            )
            return (
                F.when(previous_error.isNull(), None)
                .when(F.array_size(shapes) == F.array_size(items), first_error)
                .otherwise("value_error:list_dict_count")
            )

        dicts_error = F.aggregate(
            expected["shapes"], F.lit("value_error:dict_key"), try_shapes
        )
        keys = F.transform(items, lambda item: _match_key(item, expected["loosely"]))
        return (
            F.when(expected["shapes"].isNotNull(), dicts_error)
            .when(F.array_contains(expected["keys"], keys), None)
            .when(expected["as_list"], "value_error:list/tuple")
            .when(expected["loosely"], "value_error:string")
            .otherwise("value_error:others")
        )

    def check_argument(argument: Column) -> Column:
        return (
            F.when(argument["expected"].isNull(), "unexpected_param")
            .when(argument["verbatim"], None)
            .when(
                is_python | (argument["kind"] == "string"),
                F.coalesce(check_type(argument), check_value(argument)),
            )
            .when(is_java, "type_error:java")
            .otherwise("type_error:js")
        )

    return F.transform(
        F.transform(F.transform(arguments, with_expectation), with_parsed_value),
        check_argument,
    )


def _passes_fast_path(argument: Column, expected: Column) -> Column:
    """Return whether an argument passes without parsing: an exact match, or a matching string with no escapes."""
    kind, text = argument["kind"], argument["value"]
    is_plain_string = (
        (kind == "string") & (expected["kind"] == "string") & ~text.contains("\\")
    )
    matches = F.array_contains(
        expected["keys"], F.array(_normalized_key(F.btrim(text, F.lit('"'))))
    )
    return _is_exact_match(kind, text, expected) | (
        is_plain_string & _is_python() & matches
    )


def _names_match(call: Column, answer: Column) -> Column:
    underscored_name = F.translate(answer["name"], ".", "_")
    return call["name"] == F.when(
        F.col("underscore_to_dot"), underscored_name
    ).otherwise(answer["name"])


@cache
def _call_errors() -> Column:
    """Return, per answer, the `call_no` of the first unassigned call that passes, or the `error` of the last one tried.

    Matching short-circuits: an answer stops at its first passing call, and a call stops at its first error.
    """
    match_schema = "struct<call_no: int, error: string>"

    def find_first_error(call: Column, answer: Column) -> Column:
        def is_missing_any(names: Column) -> Column:
            return F.exists(
                names, lambda name: ~F.array_contains(call["args"]["param"], name)
            )

        def check_argument(previous_error: Column, argument: Column) -> Column:
            passes = _passes_fast_path(
                argument, answer["parameters"][argument["param"]]
            )
            error = F.get(_argument_errors(F.array(argument), answer["parameters"]), 0)
            return F.when(
                previous_error.isNotNull() | passes, previous_error
            ).otherwise(error)

        return F.coalesce(
            F.when(~_names_match(call, answer), "wrong_func_name").when(
                is_missing_any(answer["required"]), "missing_required"
            ),
            F.aggregate(call["args"], F.lit(None).cast("string"), check_argument),
            F.when(is_missing_any(answer["needed"]), "missing_optional"),
        )

    def match_answer(matches: Column, answer: Column) -> Column:
        def try_call(current_match: Column, call_no: Column) -> Column:
            candidate = let(
                find_first_error(F.get("calls", call_no), answer),
                lambda error: F.struct(
                    F.when(error.isNull(), call_no).alias("call_no"),
                    error.alias("error"),
                ),
            )
            is_assigned = F.array_contains(matches["call_no"], call_no)
            return F.when(
                current_match["call_no"].isNotNull() | is_assigned, current_match
            ).otherwise(candidate)

        call_indices = F.transform("calls", lambda _, call_no: call_no)
        return F.array_append(
            matches, F.aggregate(call_indices, F.lit(None).cast(match_schema), try_call)
        )

    return F.aggregate(
        "answers", F.array().cast(f"array<{match_schema}>"), match_answer
    )


def _with_call_verdict(decoded: DataFrame) -> DataFrame:
    """Add `call_error`, `unmatched_answer` and `valid_in_order` to replies expected to contain specific calls.

    Parallel cases expect all accepted calls; other cases expect only the first. Matching is greedy: each answer
    is assigned the first unassigned call that passes, with no backtracking.
    """
    is_parallel = F.col("dataset").contains("parallel")
    status = F.col("status")
    has_valid_answers = (F.array_size("answers") > 0) & F.forall(
        "answers", lambda answer: answer.isNotNull()
    )
    precheck_error = (
        F.when(~F.coalesce(has_valid_answers, F.lit(False)), "bad_case")
        .when(status == "failed", "decoder_failed")
        .when(status == "wrong_format", "wrong_format")
        .when(F.array_size("calls") != F.array_size("answers"), "wrong_count")
    )

    assigned_calls = F.col("choices.call_no")
    single_call_error = F.get("choices", 0)["error"]
    first_unmatched = F.array_min(
        F.transform(
            assigned_calls,
            lambda call_no, answer_no: F.when(call_no.isNull(), answer_no),
        )
    )
    match_error = F.when(~is_parallel, single_call_error).when(
        F.col("unmatched_answer").isNotNull(), "cannot_find_match"
    )
    # If every call passes the answer at the same index, greedy matching yields exactly that assignment.
    in_order = assigned_calls == F.transform(
        assigned_calls, lambda _, answer_no: answer_no
    )
    return (
        decoded.withColumn(
            "answers",
            F.when(is_parallel, F.col("answers")).otherwise(F.slice("answers", 1, 1)),
        )
        .withColumns(
            {
                "unfit": precheck_error,
                "choices": F.when(precheck_error.isNull(), _call_errors()),
            }
        )
        .withColumn("unmatched_answer", F.when(is_parallel, first_unmatched))
        .withColumns(
            {
                "call_error": F.coalesce("unfit", match_error),
                "valid_in_order": in_order.eqNullSafe(True),
            }
        )
    )


def _build_argument_findings(decoded: DataFrame) -> DataFrame:
    """Return one row per answer, call with the same name, and argument present in both, with its `error` if any."""
    matching_call_args = F.transform(
        "calls", lambda call: F.when(_names_match(call, F.col("answer")), call["args"])
    )
    findings = F.zip_with(
        "arguments",
        _argument_errors(F.col("arguments"), F.col("answer.parameters")),
        lambda argument, error: F.struct(
            argument["param"].alias("param"), error.alias("error")
        ),
    )
    return (
        decoded.select("*", F.posexplode_outer("answers").alias("answer_no", "answer"))
        .select("*", F.posexplode(matching_call_args).alias("call_no", "arguments"))
        .select("*", F.inline(findings))
        .withColumn(
            "variable", F.try_element_at("answer.parameters", "param")["variable"]
        )
        .filter(F.col("variable").isNotNull())
        .withColumn(
            "mistyped",
            F.coalesce(F.col("error").startswith("type_error"), F.lit(False)),
        )
    )


def check_argument_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each argument's kind against its declared type and the accepted values."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    results = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    entries = list_entries(cases).filter(
        ~F.col("category").rlike(CONVERSATIONAL_PATTERN)
    )
    findings = _build_argument_findings(
        decode_replies(
            join_results_to_entries(results, _with_answer_keys(entries), registry)
        )
    )
    error_type = F.when(F.col("mistyped"), F.col("error")).alias("error_type")
    return findings.select(
        "model", "entry_id", "answer_no", "call_no", "param", "variable", error_type
    )


def check_argument_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each correctly typed argument against the accepted values."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    results = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    entries = list_entries(cases).filter(
        ~F.col("category").rlike(CONVERSATIONAL_PATTERN)
    )
    findings = _build_argument_findings(
        decode_replies(
            join_results_to_entries(results, _with_answer_keys(entries), registry)
        )
    )
    return findings.filter(~F.col("mistyped")).select(
        "model",
        "entry_id",
        "answer_no",
        "call_no",
        "param",
        F.col("error").alias("error_type"),
    )


def check_single_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate replies expected to contain exactly one call, reporting the first rule each violates."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    results = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    single_call_cases = cases.filter(~F.col("dataset").contains("parallel"))
    entries = list_entries(single_call_cases).filter(
        ~F.col("category").rlike(f"{CONVERSATIONAL_PATTERN}|relevance")
    )
    verdicts = _with_call_verdict(
        decode_replies(
            join_results_to_entries(results, _with_answer_keys(entries), registry)
        )
    )
    error = F.col("call_error")
    return verdicts.select(
        "model",
        "entry_id",
        "category",
        error.isNull().alias("valid"),
        error.alias("error_type"),
    )


def check_parallel_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate replies expected to contain multiple calls, both ignoring and enforcing call order."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    results = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    parallel_cases = cases.filter(F.col("dataset").contains("parallel"))
    entries = list_entries(parallel_cases).filter(
        ~F.col("category").rlike(f"{CONVERSATIONAL_PATTERN}|relevance")
    )
    verdicts = _with_call_verdict(
        decode_replies(
            join_results_to_entries(results, _with_answer_keys(entries), registry)
        )
    )
    return verdicts.select(
        "model",
        "entry_id",
        "category",
        F.col("call_error").isNull().alias("valid"),
        F.col("call_error").alias("error_type"),
        "unmatched_answer",
        "valid_in_order",
    )


def _with_relevance_verdict(decoded: DataFrame) -> DataFrame:
    """Add `has_call` and `relevance_error`, which flags an unexpected call or a missing expected one."""
    has_call = F.coalesce(F.array_size("calls") > 0, F.lit(False))
    expects_no_call = F.col("category").contains("irrelevance")
    error = F.when(expects_no_call & has_call, "decoder_success").when(
        ~expects_no_call & ~has_call, "decoder_failed"
    )
    return decoded.withColumns({"has_call": has_call, "relevance_error": error})


def check_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that models make a call when a relevant function exists, and make none otherwise."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    results = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    category = F.col("category")
    error = F.col("relevance_error")
    entries = list_entries(cases).filter(
        category.contains("relevance") & ~category.rlike(CONVERSATIONAL_PATTERN)
    )
    return _with_relevance_verdict(
        decode_replies(join_results_to_entries(results, entries, registry))
    ).select(
        "model",
        "entry_id",
        "category",
        error.isNull().alias("valid"),
        error.alias("error_type"),
        "has_call",
    )


# Web-search and memory runs: the last chat message must contain an accepted answer.


def _with_agentic_verdict(decoded: DataFrame) -> DataFrame:
    """Add `last_message` and `agentic_error`. An answer matches only with a word boundary at both ends."""

    def normalize(text: Column) -> Column:
        return F.lower(F.translate(text, "'" + IGNORED_IN_MESSAGES, '"'))

    def is_in_message(answer: Column) -> Column:
        answer_and_message = F.concat(answer, F.lit(","), "plain_message")
        return F.col("plain_message").contains(answer) & answer_and_message.rlike(
            _ANSWER_IN_MESSAGE_PATTERN
        )

    message = get_json_string(F.get("steps", "chat_step"))
    answers = F.transform(
        parse_json_strict("accepted", LIST_TYPE),
        lambda answer: normalize(get_json_string(answer)),
    )
    error = (
        F.when(F.col("steps").isNull(), "inference_error")
        .when(F.col("last_message").isNull(), "no_last_message")
        .when(F.exists(answers, is_in_message), None)
        .otherwise("answer_not_found")
    )
    message_columns = {
        "last_message": F.when(message != "", message),
        "plain_message": normalize(message),
    }
    return decoded.withColumns(message_columns).withColumn("agentic_error", error)


def check_agentic_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the last chat message of each web-search or memory reply contains an accepted answer."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    results = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    entries = list_entries(cases).filter(F.col("category").rlike(AGENTIC_PATTERN))
    error = F.col("agentic_error")
    return _with_agentic_verdict(
        decode_replies(join_results_to_entries(results, entries, registry))
    ).select(
        "model",
        "entry_id",
        "category",
        error.isNull().alias("valid"),
        error.alias("error_type"),
        "last_message",
    )


# Multi-turn conversations: the result's `inference_log` is compared with the ground truth in the case's
# `replay_log`. For each turn, both record the calls made, the tool outputs and the resulting tool state.


def _cumulative_log_values(log_column: str, field: str, turn: Column) -> Column:
    """Return a log's non-null calls or outputs from the first turn through `turn`, inclusive."""
    per_turn = F.coalesce(F.slice(F.col(log_column)[field], 1, turn + 1), F.array())
    return F.array_compact(F.flatten(F.array_compact(per_turn)))


def _with_paired_turns(matched: DataFrame) -> DataFrame:
    """Add a conversation's `structure_error` and its `active_turns`, the turns with ground-truth calls.

    The expected and actual states are parsed and included only when their raw text differs, which is uncommon.
    """
    replied_turns = F.when(
        F.col("category").contains("multi_turn"),
        F.array_size(parse_json_strict("result", LIST_TYPE)),
    )
    structure_error = F.when(F.col("replied_turns").isNull(), "inference_error").when(
        F.col("replied_turns") != F.coalesce(F.array_size("replay_log"), F.lit(0)),
        "force_terminated",
    )

    def build_turn_pair(expected: Column, turn: Column) -> Column:
        actual = F.get("inference_log", turn)
        states_differ = expected["state"] != actual["state"]
        turn_pair = F.struct(
            turn.alias("turn"),
            F.coalesce(F.array_size(actual["calls"]), F.lit(0)).alias("own_calls"),
            F.array_compact(F.coalesce(expected["outputs"], F.array())).alias(
                "wanted_outputs"
            ),
            F.when(
                states_differ, parse_json_strict(expected["state"], DICT_TYPE)
            ).alias("true_state"),
            F.when(states_differ, parse_json_strict(actual["state"], DICT_TYPE)).alias(
                "own_state"
            ),
        )
        return F.when(F.array_size(expected["calls"]) > 0, turn_pair)

    return matched.withColumn("replied_turns", replied_turns).withColumns(
        {
            "structure_error": structure_error,
            "active_turns": F.array_compact(F.transform("replay_log", build_turn_pair)),
        }
    )


def _state_differences(turn_pair: Column) -> Column:
    """Return the public attributes of the ground-truth state that are missing or different in the model's state."""

    def with_actual_state(tool: Column) -> Column:
        actual_state = F.try_variant_get(
            turn_pair["own_state"][tool["key"]], "$", DICT_TYPE
        )
        return tool.withField("own", actual_state)

    def compare_tool(tool: Column) -> Column:
        def compare_attribute(attribute: Column) -> Column:
            expected = attribute["value"]
            actual = tool["own"][attribute["key"]]
            changed = (F.to_json(expected) != F.to_json(actual)) & (
                equality_key(expected) != equality_key(actual)
            )
            return F.struct(
                tool["key"].alias("class_name"),
                attribute["key"].alias("attribute"),
                F.when(actual.isNull(), "missing")
                .when(changed, "changed")
                .alias("difference"),
            )

        attributes = F.coalesce(
            F.map_entries(F.try_variant_get(tool["value"], "$", DICT_TYPE)), F.array()
        )
        return F.transform(
            F.filter(attributes, lambda attribute: ~attribute["key"].startswith("_")),
            compare_attribute,
        )

    tools = F.when(
        turn_pair["own_state"].isNotNull(), F.map_entries(turn_pair["true_state"])
    )
    comparisons = F.flatten(
        F.transform(F.transform(tools, with_actual_state), compare_tool)
    )
    return F.filter(comparisons, lambda attribute: attribute["difference"].isNotNull())


def _missing_outputs(turn_pair: Column) -> Column:
    """Return the outputs whose expected count in a turn exceeds the model's cumulative count through that turn."""
    expected = turn_pair["wanted_outputs"]
    actual = _cumulative_log_values("inference_log", "outputs", turn_pair["turn"])

    def count_occurrences(output: Column) -> Column:
        return F.struct(
            output.alias("output"),
            F.array_size(F.filter(expected, lambda other: other == output)).alias(
                "expected"
            ),
            F.array_size(F.filter(actual, lambda other: other == output)).alias(
                "obtained"
            ),
        )

    return F.filter(
        F.transform(F.array_distinct(expected), count_occurrences),
        lambda count: count["obtained"] < count["expected"],
    )


def _with_conversation_verdict(matched: DataFrame) -> DataFrame:
    """Add `conversation_error` and, for turn-level errors, `failed_turn`."""

    def keep_first_failure(acc: Column, turn_pair: Column) -> Column:
        error = (
            F.when(turn_pair["own_calls"] == 0, "empty_turn_model_response")
            .when(
                F.array_size(_state_differences(turn_pair)) > 0,
                "instance_state_mismatch",
            )
            .when(
                F.array_size(_missing_outputs(turn_pair)) > 0,
                "execution_response_mismatch",
            )
        )
        turn_result = F.struct(error.alias("error"), turn_pair["turn"].alias("turn"))
        return F.when(acc["error"].isNull(), turn_result).otherwise(acc)

    initial = F.struct(
        F.col("structure_error").alias("error"), F.lit(None).cast("int").alias("turn")
    )
    error = F.col("failure.error")
    return (
        _with_paired_turns(matched)
        .withColumn(
            "failure",
            F.aggregate(
                F.coalesce("active_turns", F.array()), initial, keep_first_failure
            ),
        )
        .withColumns(
            {
                "conversation_error": error,
                "failed_turn": F.when(error.isNotNull(), F.col("failure.turn")),
            }
        )
    )


def check_multi_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate multi-turn conversations by turn count, missing calls, tool state and tool outputs."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    results = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    entries = list_entries(
        cases.filter(F.col("dataset").contains("multi_turn")), formats=False
    )
    error = F.col("conversation_error")
    return _with_conversation_verdict(
        join_results_to_entries(results, entries, registry)
    ).select(
        "model",
        "entry_id",
        "category",
        error.isNull().alias("valid"),
        error.alias("error_type"),
        "failed_turn",
    )


def turn_missing_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected tool outputs that a model is still missing at each turn of a complete conversation."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    results = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    entries = list_entries(
        cases.filter(F.col("dataset").contains("multi_turn")), formats=False
    )
    return (
        _with_paired_turns(join_results_to_entries(results, entries, registry))
        .withColumn(
            "pair",
            F.explode(F.when(F.col("structure_error").isNull(), F.col("active_turns"))),
        )
        .select(
            "model", "entry_id", "pair.turn", F.inline(_missing_outputs(F.col("pair")))
        )
    )


def turn_state_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the public tool attributes that differ from the ground truth after each turn of a complete conversation."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    results = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    entries = list_entries(
        cases.filter(F.col("dataset").contains("multi_turn")), formats=False
    )
    return (
        _with_paired_turns(join_results_to_entries(results, entries, registry))
        .withColumn(
            "pair",
            F.explode(F.when(F.col("structure_error").isNull(), F.col("active_turns"))),
        )
        .select(
            "model",
            "entry_id",
            "pair.turn",
            F.inline(_state_differences(F.col("pair"))),
        )
    )


def turn_method_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per turn, how many of the methods expected so far were called in order, allowing extra calls."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    results = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    def get_method_names(log_column: str) -> Column:
        return F.transform(
            _cumulative_log_values(log_column, "calls", F.col("turn")),
            lambda call: F.substring_index(call, "(", 1),
        )

    def increment_on_match(match_count: Column, method: Column) -> Column:
        return match_count + F.get("wanted", match_count).eqNullSafe(method).cast("int")

    entries = list_entries(
        cases.filter(F.col("dataset").contains("multi_turn")), formats=False
    )
    return (
        _with_paired_turns(join_results_to_entries(results, entries, registry))
        .withColumn(
            "turn",
            F.explode(
                F.when(F.col("structure_error").isNull(), F.col("active_turns.turn"))
            ),
        )
        .withColumn("wanted", get_method_names("replay_log"))
        .select(
            "model",
            "entry_id",
            "turn",
            F.array_size("wanted").alias("expected"),
            F.aggregate(
                get_method_names("inference_log"), F.lit(0), increment_on_match
            ).alias("matched"),
        )
        .withColumn("in_order", F.col("matched") == F.col("expected"))
    )


def turn_unwanted_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per complete conversation, the tool calls a model made in turns where none were expected."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS, True)
    results = spark.read.schema(MODEL_RESULTS).parquet(
        f"{data_dir}/model_results.parquet"
    )
    cases = spark.read.schema(EVAL_CASES).parquet(f"{data_dir}/eval_cases.parquet")
    registry = spark.read.schema(MODEL_REGISTRY).parquet(
        f"{data_dir}/model_registry.parquet"
    )

    entries = list_entries(
        cases.filter(F.col("dataset").contains("multi_turn")), formats=False
    )
    expected_calls = F.when(
        F.col("structure_error").isNull(), F.col("replay_log.calls")
    )
    return (
        _with_paired_turns(join_results_to_entries(results, entries, registry))
        .select("*", F.posexplode(expected_calls).alias("turn", "true_calls"))
        .filter(F.col("true_calls").isNull() | (F.array_size("true_calls") == 0))
        .withColumn(
            "own_calls",
            F.coalesce(F.array_size(F.get("inference_log.calls", "turn")), F.lit(0)),
        )
        .groupBy("model", "entry_id")
        .agg(
            F.count("*").cast("int").alias("idle_turns"),
            F.sum("own_calls").cast("int").alias("unwanted_calls"),
            F.min(F.when(F.col("own_calls") > 0, F.col("turn"))).alias("first_turn"),
        )
        .withColumn("valid", F.col("unwanted_calls") == 0)
    )


def judge_results(
    writes: DataFrame,
    entries: DataFrame,
    registry: DataFrame,
    decoders: Mapping[str, Decoder] | None = None,
) -> DataFrame:
    """Join the model results in `writes` to their entries and add `error_type` and `valid` from each category's check.

    `decoders` maps names to custom decoders; the registry's `decoder` column selects which one a model uses.
    """
    category = F.col("category")
    error = (
        F.when(category.contains("multi_turn"), F.col("conversation_error"))
        .when(category.rlike(AGENTIC_PATTERN), F.col("agentic_error"))
        .when(category.contains("relevance"), F.col("relevance_error"))
        .otherwise(F.col("call_error"))
    )
    return (
        join_results_to_entries(writes, _with_answer_keys(entries), registry)
        .transform(decode_replies, decoders=decoders)
        .transform(_with_relevance_verdict)
        .transform(_with_agentic_verdict)
        .transform(_with_conversation_verdict)
        .transform(_with_call_verdict)
        .withColumns({"error_type": error, "valid": error.isNull()})
    )
