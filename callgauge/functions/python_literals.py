"""Column expressions that convert Python numbers and literals to JSON. Each returns null for any other input.

A literal is translated token by token, and the result is validated with Spark's JSON parser.
"""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from callgauge.functions.expressions import (
    extract_full_match,
    to_json_string,
    let,
    null_if_any_null,
)
from callgauge.functions.json_values import parse_json_strict

# Patterns for Python tokens. Adjacent string literals are matched as a single token.
_DIGITS_PATTERN = r"[0-9](?:_?[0-9])*+"
_FLOAT_PATTERN = rf"(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(?:[eE][+-]?{_DIGITS_PATTERN})?"
_QUOTED_PATTERN = "|".join(
    rf"{quote * 3}(?:[^{quote}\\]++|\\.|{quote}(?!{quote * 2}))*+{quote * 3}"
    rf"|{quote}(?!{quote * 2})(?:[^{quote}\\\n]++|\\.)*+{quote}"
    for quote in "'\""
)
_STRING_LITERAL_PATTERN = rf"[rRuU]?(?:{_QUOTED_PATTERN})"
_TOKEN_PATTERN = rf"(?s)(?:{_STRING_LITERAL_PATTERN}\s*+)++|#[^\n]*+|(?:[-+]\s*+)?(?:[\w.]|(?<=[\d.][eE])[-+])++|\S"
_STRING_PART_PATTERN = r"(?s)[^\\]++|\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|U00(?:0\p{XDigit}|10)\p{XDigit}{4}|[0-7]{1,3}|.)"

# Lookup tables for single-character escape sequences and for the JSON equivalents of Python constants.
_ESCAPES = dict(zip("abfnrtv\\'\"", "\a\b\f\n\r\t\v\\'\"")) | {"\n": ""}
_CONSTANTS = {"True": "true", "False": "false", "None": "null"}


def _map_lookup(mapping: dict, key: Column) -> Column:
    return F.create_map(*map(F.lit, chain(*mapping.items())))[key]


def integer_to_json(text: Column) -> Column:
    """Convert a string accepted by Python's `int` to JSON. Supports any length, but only ASCII digits."""
    digits = F.translate(
        extract_full_match(text, rf"(?U)\s*+([+-]?{_DIGITS_PATTERN})\s*"), "+_", ""
    )
    return F.regexp_replace(digits, r"\A(-?)0+(?=\d)", "$1")


def float_to_json(text: Column) -> Column:
    """Convert a string accepted by Python's `float` to JSON. NaN is not valid JSON; infinity overflows as 1e999."""
    number = F.translate(
        extract_full_match(
            text, rf"(?U)\s*+([+-]?(?:{_FLOAT_PATTERN}|(?i:inf|infinity)))\s*"
        ),
        "_",
        "",
    )
    return F.replace(
        number.try_cast("double").cast("string"), F.lit("Infinity"), F.lit("1e999")
    )


def _string_to_json(token: Column) -> Column:
    def unescape_part(part: Column) -> Column:
        octal = F.conv(extract_full_match(part, r"\\([0-7]+)"), 8, 16)
        code_point = F.coalesce(
            extract_full_match(part, r"\\[xuU](\p{XDigit}+)"), octal
        )
        utf32_hex = F.regexp_replace(
            F.lpad(code_point, 8, "0"), r"(?i)\A0000d[89a-f]..", "0000fffd"
        )
        return F.when(~part.startswith("\\"), part).when(
            ~part.rlike(r"\A\\[xuUN]\z"),
            F.coalesce(
                _map_lookup(_ESCAPES, F.substr(part, F.lit(2))),
                F.decode(F.unhex(utf32_hex), "UTF-32"),
                part,
            ),
        )

    def decode_literal(literal: Column) -> Column:
        body = F.regexp_extract(literal, "(?s)\\A\\w?('''|\"\"\"|'|\")(.*)\\1\\z", 2)
        parts = null_if_any_null(
            F.transform(
                F.regexp_extract_all(body, F.lit(_STRING_PART_PATTERN), 0),
                unescape_part,
            )
        )
        return F.when(literal.rlike(r"\A[rR]"), body).otherwise(F.array_join(parts, ""))

    literals = F.regexp_extract_all(token, F.lit(f"(?s){_STRING_LITERAL_PATTERN}"), 0)
    return to_json_string(
        F.array_join(null_if_any_null(F.transform(literals, decode_literal)), "")
    )


def _scalar_to_json(token: Column) -> Column:
    def number_to_json(number: Column) -> Column:
        def parse_base(prefix: str, base: int, digits: str) -> Column:
            return F.conv(
                extract_full_match(
                    F.translate(number, "_", ""), f"(?i)[+-]?0{prefix}({digits})"
                ),
                base,
                10,
            )

        magnitude = F.coalesce(
            parse_base("x", 16, r"\p{XDigit}{1,16}"),
            parse_base("o", 8, "[0-7]{1,21}"),
            parse_base("b", 2, "[01]{1,64}"),
        )
        return F.coalesce(
            F.concat(F.regexp_extract(number, r"\A-?", 0), magnitude),
            F.when(number.rlike(r"[.eE]"), float_to_json(number)),
            F.when(~number.rlike(r"\A[+-]?0.*[1-9]"), integer_to_json(number)),
        )

    return F.when(
        token.rlike(rf"(?s)\A{_STRING_LITERAL_PATTERN}"), _string_to_json(token)
    ).otherwise(
        F.coalesce(
            _map_lookup(_CONSTANTS, token),
            let(F.regexp_replace(token, r"\s", ""), number_to_json),
        )
    )


def _find_grouping_parentheses(tokens: Column) -> Column:
    """Return the token indices of non-tuple parentheses, as in `(1)`, or null if the brackets are mismatched."""

    def update_state(state: Column, index: Column) -> Column:
        # The stack holds the index of each open bracket, bitwise inverted once the bracket contains a comma.
        token = tokens[index]
        stack = state["unclosed"]
        grouping = state["grouping"]
        top = F.get(stack, 0)
        rest = F.slice(stack, 2, F.size(stack))
        open_index = F.greatest(top, F.bitwise_not(top))
        pair = F.concat(F.get(tokens, open_index), token)
        is_grouping = (pair == "()") & top.between(0, index - 2)
        new_indices = F.when(is_grouping, F.array(top, index)).when(
            pair.isin("()", "[]", "{}"), F.array()
        )
        return (
            F.when(
                token.isin(*"([{"),
                state.withField("unclosed", F.concat(F.array(index), stack)),
            )
            .when(
                token == ",",
                state.withField(
                    "unclosed", F.concat(F.array(F.bitwise_not(open_index)), rest)
                ),
            )
            .when(
                token.isin(*")]}"),
                F.struct(
                    rest.alias("unclosed"),
                    F.concat(grouping, new_indices).alias("grouping"),
                ),
            )
            .otherwise(state)
        )

    empty_array = F.array().cast("array<int>")
    initial_state = F.struct(
        empty_array.alias("unclosed"), empty_array.alias("grouping")
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.array_size(tokens) - 1), initial_state, update_state
    )["grouping"]


def literal_to_json(text: Column) -> Column:
    """Convert a Python literal of strings, numbers, constants, lists, tuples and dicts to JSON.

    Tuples become arrays and dict keys become strings. Named escapes such as `\\N{...}`, and hexadecimal, octal or
    binary numbers beyond 64 bits, are not supported.
    """

    def convert_tokens(tokens: Column, grouping_indices: Column) -> Column:
        def convert_token(token: Column, index: Column) -> Column:
            prev_token = F.get(tokens, index - 1)
            next_token = F.get(tokens, index + 1)
            scalar = let(
                _scalar_to_json(token),
                lambda value: F.when(
                    (next_token == ":") & ~value.startswith('"'), to_json_string(value)
                ).otherwise(value),
            )
            return (
                F.when(
                    token.isin(*"()") & F.array_contains(grouping_indices, index), ""
                )
                .when(
                    (token == ",") & next_token.isin(*")]}") & ~prev_token.isin(*"([{"),
                    "",
                )
                .when(token.isin(*"()[]{},:"), F.translate(token, "()", "[]"))
                .otherwise(scalar)
            )

        json_text = F.array_join(
            null_if_any_null(F.transform(tokens, convert_token)), " "
        )
        return F.when(grouping_indices.isNotNull() & (F.size(tokens) > 2), json_text)

    # Wrap the input in parentheses so that a bare `1, 2` parses as a tuple.
    tokens = F.regexp_extract_all(
        F.concat(F.lit("("), text, F.lit("\n)")), F.lit(_TOKEN_PATTERN), 0
    )
    code_tokens = F.filter(tokens, lambda token: ~token.startswith("#"))
    json_text = let(
        code_tokens,
        lambda arr: let(
            _find_grouping_parentheses(arr),
            lambda indices: convert_tokens(arr, indices),
        ),
    )
    return let(
        json_text,
        lambda candidate: F.when(parse_json_strict(candidate).isNotNull(), candidate),
    )
