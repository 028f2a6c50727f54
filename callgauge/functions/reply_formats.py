"""Decoders for the tool call formats that models emit, and helpers for defining custom decoders.

A decoder extracts *raw calls* from a reply: each has a `name` and its `arguments` as a JSON string. It returns null
for an unparseable reply, and a call missing either field also fails the reply. `typed_calls` then validates and types
the calls for all formats. The built-in decoders are Column expressions, so they run in the JVM and never fail a job.
"""

import json
from collections.abc import Callable, Iterable
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from callgauge.functions.exact_json import (
    parse_json_members,
    escape_json,
    unescape_json,
)
from callgauge.functions.expressions import (
    to_json_string,
    let,
    strip_whitespace,
    null_if_any_null,
)
from callgauge.functions.json_values import (
    DICT_TYPE,
    LIST_TYPE,
    parse_json_strict,
    get_json_string,
)
from callgauge.functions.python_literals import (
    float_to_json,
    integer_to_json,
    literal_to_json,
)

# Takes an array of replies, one per conversation step, and returns the raw calls of each.
Decoder = Callable[[Column], Column]

# XML parameters with one of these `type` attributes are parsed as Python literals.
LITERAL_TYPES = ("array", "tuple", "object", "dict")

_XML_PARAMS = "param: array<struct<`@name`: string, `@type`: string, `@value`: string, `#text`: array<string>>>"
_XML_SCHEMA = f"""
    function array<struct<`@name`: string, {_XML_PARAMS}, params: array<struct<{_XML_PARAMS}>>>>, `#broken` string"""
_XML_OPTIONS = {
    "attributePrefix": "@",
    "valueTag": "#text",
    "columnNameOfCorruptRecord": "#broken",
    "ignoreSurroundingSpaces": "false",
}


def column_decoder(parse: Callable[[Column], Column]) -> Decoder:
    """Build a decoder from a Column function that returns one reply's raw calls, or null. It must not raise."""
    return lambda texts: F.transform(texts, lambda text: parse(text))


def python_decoder(parse: Callable[[str], Iterable[tuple[str, Any]]]) -> Decoder:
    """Build a decoder from a Python function that returns the (name, arguments) of each call in a reply.

    If the function raises an exception, that reply is marked as failed and the job continues.
    """
    call_type = pa.struct({"name": pa.string(), "arguments": pa.string()})

    def try_parse(text: str | None) -> list[tuple[bytes, str]] | None:
        try:
            return (
                None
                if text is None
                else [(name.encode(), json.dumps(args)) for name, args in parse(text)]
            )
        except Exception:
            return None

    def decode(text_lists: pa.Array) -> pa.Array:
        cached_parse = cache(try_parse)
        decoded = [
            list(map(cached_parse, texts or ())) for texts in text_lists.to_pylist()
        ]
        return pa.array(decoded, pa.list_(pa.list_(call_type)))

    return lambda texts: F.arrow_udf(
        decode, "array<array<struct<name: string, arguments: string>>>"
    )(texts)


def _make_raw_call(name: Column, arguments: Column) -> Column:
    return F.struct(name.alias("name"), arguments.alias("arguments"))


def typed_calls(written: Column) -> Column:
    """Validate raw calls, returning a `status` (ok, wrong_format or failed) and, if ok, the `calls` with typed `args`.

    The status is failed if any call lacks a name or valid JSON arguments, and wrong_format if any call's arguments
    are not a JSON object.
    """

    def validate_calls(calls: Column) -> Column:
        all_parsed = F.forall(
            calls, lambda call: call["name"].isNotNull() & call["read"]["is_json"]
        )
        all_objects = F.forall(calls, lambda call: call["read"]["members"].isNotNull())
        status = (
            F.when(all_parsed & all_objects, "ok")
            .when(all_parsed, "wrong_format")
            .otherwise("failed")
        )
        typed = F.transform(
            calls,
            lambda call: call.withField("args", call["read"]["members"]).dropFields(
                "read"
            ),
        )
        return F.struct(
            status.alias("status"),
            F.when(all_parsed & all_objects, typed).alias("calls"),
        )

    def parse_arguments(call: Column) -> Column:
        return F.struct(
            call["name"].alias("name"),
            parse_json_members(call["arguments"]).alias("read"),
        )

    return let(F.transform(written, parse_arguments), validate_calls)


def native_calls(text: Column) -> Column:
    """Parse `[{"NAME": "ARGUMENTS"}]`, as returned by function-calling APIs. Only each object's first key is used."""

    def parse_call(members: Column, source: Column) -> Column:
        name = F.get(F.coalesce(F.json_object_keys(source), F.map_keys(members)), 0)
        return let(
            name,
            lambda first_key: _make_raw_call(
                first_key, get_json_string(members[first_key])
            ),
        )

    def extract_calls(items: Column) -> Column:
        # VARIANT sorts keys, so also read the source text of multi-key objects to recover the original order.
        sources = F.when(
            F.exists(items, lambda members: F.size(members) > 1),
            F.from_json(text, "array<string>"),
        )
        return F.zip_with(items, F.coalesce(sources, F.array()), parse_call)

    return let(parse_json_strict(text, f"array<{DICT_TYPE}>"), extract_calls)


def _extract_json_objects(text: Column) -> Column:
    """Return the JSON text of each array element, with null for non-objects. Return null if `text` is not an array."""

    def extract_elements(escaped: Column) -> Column:
        return F.zip_with(
            parse_json_strict(escaped, f"array<{DICT_TYPE}>"),
            F.from_json(escaped, "array<string>"),
            lambda members, source: F.when(members.isNotNull(), unescape_json(source)),
        )

    return let(escape_json(text), extract_elements)


def _parse_call_object(text: Column, name_key: str, arguments_key: str) -> Column:
    """Parse a raw call from a JSON object with a string under `name_key` and any value under `arguments_key`."""

    def build_call(members: Column) -> Column:
        parsed_args = members[arguments_key]
        raw_args = unescape_json(
            F.from_json(escape_json(text), f"`{arguments_key}` string")[arguments_key]
        )
        arguments = F.when(
            F.try_variant_get(parsed_args, "$", DICT_TYPE).isNotNull(), raw_args
        ).otherwise(F.to_json(parsed_args))
        return _make_raw_call(get_json_string(members[name_key]), arguments)

    return let(parse_json_strict(text, DICT_TYPE), build_call)


def json_calls(text: Column) -> Column:
    """Parse `[{"function": NAME, "parameters": ARGUMENTS}]`. Non-objects are skipped; other text yields no calls."""
    objects = F.when(
        text.isNotNull(),
        F.coalesce(F.array_compact(_extract_json_objects(text)), F.array()),
    )
    return F.transform(
        objects, lambda source: _parse_call_object(source, "function", "parameters")
    )


def parse_xml_calls(text: Column, verbose: Column) -> Column:
    """Parse `<function name=...>` elements with `<param name=... type=...>` children. Malformed XML yields null.

    The `verbose` format may wrap parameters in `<params>`, and stores values in an attribute instead of element text.
    """

    def param_to_json(param: Column) -> Column:
        def value_to_json(raw: Column) -> Column:
            declared_type = param["@type"]
            return (
                F.when(declared_type == "integer", integer_to_json(raw))
                .when(declared_type == "float", float_to_json(raw))
                .when(
                    declared_type == "boolean", (F.lower(raw) == "true").cast("string")
                )
                .when(declared_type == "null", "null")
                .when(declared_type.isin(*LITERAL_TYPES), literal_to_json(raw))
                .otherwise(to_json_string(raw))
            )

        raw = F.when(verbose, param["@value"]).otherwise(
            strip_whitespace(F.get(param["#text"], 0))
        )
        return F.concat(
            to_json_string(param["@name"]),
            F.lit(":"),
            let(F.coalesce(raw, F.lit("")), value_to_json),
        )

    def parse_call(function: Column) -> Column:
        is_wrapped = verbose & (F.array_size(function["params"]) > 0)
        params = F.when(is_wrapped, F.get(function["params"], 0)["param"]).otherwise(
            function["param"]
        )
        members = F.array_join(
            null_if_any_null(F.transform(F.coalesce(params, F.array()), param_to_json)),
            ",",
        )
        return _make_raw_call(
            function["@name"], F.concat(F.lit("{"), members, F.lit("}"))
        )

    def extract_calls(root: Column) -> Column:
        is_well_formed = root.isNotNull() & root["#broken"].isNull()
        return F.when(
            is_well_formed,
            F.transform(F.coalesce(root["function"], F.array()), parse_call),
        )

    return let(F.from_xml(text, _XML_SCHEMA, _XML_OPTIONS), extract_calls)


def tagged_calls(text: Column) -> Column:
    """`{"name": ..., "arguments": {...}}` between the lines `<tool_call>` and `</tool_call>`, any number of times.

    Blocks of broken JSON are skipped. A call whose arguments are no object fails the reply.
    """

    def require_object_arguments(call: Column) -> Column:
        return F.when(call["arguments"].startswith("{"), call)

    blocks = F.regexp_extract_all(
        text, F.lit(r"(?s)\G(?>.*?<tool_call>\n)(.*?)\n</tool_call>"), 1
    )
    valid_blocks = F.filter(blocks, lambda block: parse_json_strict(block).isNotNull())
    return F.transform(
        F.transform(
            valid_blocks, lambda block: _parse_call_object(block, "name", "arguments")
        ),
        require_object_arguments,
    )


def joined_calls(text: Column) -> Column:
    """Parse one `{"name": ..., "arguments": ...}` object, a JSON array of them, or several separated by `;`."""

    def split_calls(parsed: Column) -> Column:
        return (
            F.when(parsed.isNull(), F.split(text, ";"))
            .when(F.try_variant_get(parsed, "$", LIST_TYPE).isNull(), F.array(text))
            .otherwise(_extract_json_objects(text))
        )

    return F.transform(
        let(parse_json_strict(text), split_calls),
        lambda source: _parse_call_object(source, "name", "arguments"),
    )


# Ready-made decoders for two formats commonly used by self-hosted models.
TAGGED_DECODER = column_decoder(tagged_calls)
JOINED_DECODER = column_decoder(joined_calls)
