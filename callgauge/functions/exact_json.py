"""Canonical JSON that preserves what VARIANT loses: object member order, and the type and precision of numbers.

VARIANT parses, sorts keys and resolves escapes, but it prints 2.0 as 2 and rounds long integers. Each number is
therefore escaped as a string between two markers before parsing, and formatted separately afterwards. Lone surrogate
escapes, which UTF-8 cannot encode, are protected in the same way and remain escape sequences.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from callgauge.functions.expressions import let
from callgauge.functions.json_values import (
    DICT_TYPE,
    NUMBER_PATTERN,
    STRING_PATTERN,
    parse_json_strict,
)

# The markers are generated randomly in each process, so they do not collide with the input.
_NUMBER_MARK, _BACKSLASH_MARK = (f"mark{secrets.token_hex(8)}" for _ in range(2))
_NUMBER_MARKER_PATTERN = f'"{_NUMBER_MARK}|{_NUMBER_MARK}"'

# Each pattern scans from the previous match to the next token to escape, so matching never starts mid-string.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:{STRING_PATTERN}|[^"\d-]++)*+)(?>({NUMBER_PATTERN}))(?!\s*:)'
)
_SURROGATE_PAIR_PATTERN = r"\\u[dD][89abAB]..\\u[dD][c-fC-F].."
_NEXT_LONE_SURROGATE_PATTERN = rf"(?s)\G((?:[^\\]++|{_SURROGATE_PAIR_PATTERN}|\\(?!u[dD][89a-fA-F]\p{{XDigit}}{{2}}).)*+)\\(?=u)"

# A number that needs no reformatting: an integer, or a decimal of at most 15 digits with no redundant zeros.
_CANONICAL_NUMBER_PATTERN = (
    r"\A(?:0|-?[1-9]\d*|-?(?!0\.0000)(?=.{3,16}\z)\d+\.(?:0|\d*[1-9]))\z"
)


def escape_json(text: Column) -> Column:
    """Escape numbers and lone surrogates so Spark parses them losslessly. The result is valid JSON iff `text` is."""
    with_markers = F.regexp_replace(
        text, _NEXT_LONE_SURROGATE_PATTERN, f"$1{_BACKSLASH_MARK}"
    )
    surrogates_escaped = F.when(text.contains("\\u"), with_markers).otherwise(text)
    return F.regexp_replace(
        surrogates_escaped, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARK}$2{_NUMBER_MARK}"'
    )


def unescape_json(text: Column) -> Column:
    """Restore the original numbers and escape sequences in any complete value taken from `escape_json` output."""
    return F.replace(
        F.regexp_replace(text, _NUMBER_MARKER_PATTERN, ""),
        F.lit(_BACKSLASH_MARK),
        F.lit("\\"),
    )


def format_python_float(number: Column) -> Column:
    """Format a double like Python: the shortest round-trip digits, in scientific notation outside 1e-4 to 1e16.

    Java uses different thresholds for scientific notation and, before version 19, sometimes prints more digits.
    """

    def choose_notation(scientific: Column) -> Column:
        exponent = F.substring_index(scientific, "e", -1).try_cast("int")
        positional = F.format_string("%.20f", scientific.try_cast("double"))
        trimmed = F.regexp_replace(positional, r"(?<=\d)0+\z", "")
        return F.when(exponent.between(-4, 15), trimmed).otherwise(scientific)

    def format_shortest(value: Column) -> Column:
        formats = F.split(
            F.lit(" ".join(f"%.{precision}e" for precision in range(17))), " "
        )
        candidates = F.transform(formats, lambda fmt: F.printf(fmt, value))
        exact_candidates = F.filter(
            candidates, lambda candidate: candidate.try_cast("double") == value
        )
        return F.coalesce(F.get(exact_candidates, 0), value.cast("string"))

    return let(let(number, format_shortest), choose_notation)


def _to_canonical_json(value: Column) -> Column:
    """Serialize a value parsed from `escape_json` output as compact JSON with sorted keys."""

    def format_segment(text: Column, index: Column) -> Column:
        return (
            F.when((index % 2 == 0) | text.rlike(_CANONICAL_NUMBER_PATTERN), text)
            .when(text == "-0", "0")
            .otherwise(format_python_float(text.try_cast("double")))
        )

    def lowercase_unicode_escapes(text: Column) -> Column:
        parts = F.regexp_extract_all(text, F.lit(r"\\u....|\\.|[^\\]++"), 0)
        lowercased = F.transform(
            parts,
            lambda part: F.when(part.startswith("\\u"), F.lower(part)).otherwise(part),
        )
        return F.when(text.contains("\\u"), F.array_join(lowercased, "")).otherwise(
            text
        )

    def canonicalize(raw: Column) -> Column:
        segments = F.split(raw, _NUMBER_MARKER_PATTERN)
        text = F.replace(
            F.array_join(F.transform(segments, format_segment), ""),
            F.lit(_BACKSLASH_MARK),
            F.lit("\\"),
        )
        needs_rewrite = (
            raw.contains(_NUMBER_MARK)
            | raw.contains(_BACKSLASH_MARK)
            | raw.contains("\\u")
        )
        number = F.substring_index(
            F.substring_index(raw, _NUMBER_MARK, 2), _NUMBER_MARK, -1
        )
        return (
            F.when(raw.startswith(f'"{_NUMBER_MARK}'), format_segment(number, F.lit(1)))
            .when(needs_rewrite, let(text, lowercase_unicode_escapes))
            .otherwise(raw)
        )

    return let(F.to_json(value), canonicalize)


def _infer_json_kind(text: Column) -> Column:
    return (
        F.when(text.startswith('"'), "string")
        .when(text.startswith("["), "list")
        .when(text.startswith("{"), "dict")
        .when(text.isin("true", "false"), "boolean")
        .when(text == "null", "null")
        .when(text.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("float")
    )


def parse_json_members(text: Column) -> Column:
    """Parse a string into a struct with an `is_json` flag and, for a JSON object, its `members` in source order.

    Each member has a `param` (its key), a `kind`, and a `value` as compact JSON with sorted keys, exact integers, and
    Python-formatted floats. A duplicate key keeps its first position and its last value.
    """

    def parse(escaped: Column) -> Column:
        def extract_members(values: Column) -> Column:
            def build_member(key: Column) -> Column:
                return let(
                    _to_canonical_json(values[key]),
                    lambda x: F.struct(
                        key.alias("param"),
                        _infer_json_kind(x).alias("kind"),
                        x.alias("value"),
                    ),
                )

            keys = F.when(F.size(values) > 1, F.json_object_keys(escaped)).otherwise(
                F.map_keys(values)
            )
            return F.transform(F.array_distinct(keys), build_member)

        def build_result(value: Column) -> Column:
            members = let(F.try_variant_get(value, "$", DICT_TYPE), extract_members)
            return F.struct(
                value.isNotNull().alias("is_json"), members.alias("members")
            )

        return let(parse_json_strict(escaped), build_result)

    return let(escape_json(text), parse)
