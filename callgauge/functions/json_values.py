"""Strict, typed JSON on top of Spark's VARIANT.

Scoring depends on the type of each value a model wrote, which Spark's casts lose: they turn 5 into "5" and
back. A value's kind is one of string, integer, float, boolean, null, list and dict; a number with a decimal point
or an exponent is a float. Nothing in this module raises on malformed input.
"""

import json
import secrets
from itertools import chain
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Session config that allows duplicate keys and keeps the last value, as other JSON parsers do.
ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"

# Target types for extracting a JSON array or object with `try_variant_get`. Any other value yields null.
LIST_TYPE = "array<variant>"
DICT_TYPE = "map<string, variant>"

# Patterns for a JSON number and a JSON string. Possessive quantifiers avoid a regex stack overflow on long input.
NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# The sentinel key is generated randomly in each process, so it does not collide with the input.
_END_SENTINEL = f"end{secrets.token_hex(8)}"

# Maps the first three letters of a value's inferred Spark SQL type to its kind.
_KIND_BY_TYPE_PREFIX = {
    "STR": "string",
    "BIG": "integer",
    "DEC": "float",
    "DOU": "float",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "list",
    "OBJ": "dict",
}


def parse_json_strict(text: Column | str, as_type: str = "variant") -> Column:
    """Parse JSON, returning null if it is malformed. With `LIST_TYPE` or `DICT_TYPE`, other types also yield null.

    Spark's parser ignores trailing content after the first value; parsing the text as the first element of a
    two-element array rejects it. Duplicate keys are accepted only if the job has enabled `ALLOW_DUPLICATE_KEYS`.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":1}}]'))
    )
    valid = F.filter(
        F.array(wrapped),
        lambda pair: F.try_variant_get(
            pair, f"$[1].{_END_SENTINEL}", "int"
        ).isNotNull(),
    )
    return F.try_variant_get(F.get(valid, 0), "$[0]", as_type)


def get_json_string(value: Column | str, path: str = "$") -> Column:
    """Return the JSON string at `path`. Unlike a cast, this returns null for numbers and containers."""
    is_string = F.schema_of_variant(
        F.try_variant_get(value, path, "variant")
    ).startswith("STRING")
    return F.when(is_string, F.try_variant_get(value, path, "string"))


def kind_of(value: Column) -> Column:
    """Return the kind of a value. Whole numbers beyond 64 bits, which Spark stores as decimals, count as integers."""
    sql_type = F.regexp_replace(
        F.schema_of_variant(value), r"^DECIMAL\((19|[23]\d),0\)", "BIGINT"
    )
    kinds = F.create_map(*map(F.lit, chain(*_KIND_BY_TYPE_PREFIX.items())))
    return kinds[F.substring(sql_type, 1, 3)]


def equality_key(value: Column) -> Column:
    """Return a string key that two values share iff they are deeply equal, treating 1, 1.0 and true as equal."""

    def normalize_token(token: Column) -> Column:
        number = token.cast("double")
        integer_text = F.when(
            F.rint(number) == number, number.try_cast("decimal(38, 0)").cast("string")
        )
        return (
            F.when(token == "true", "1")
            .when(token == "false", "0")
            .when(
                token.rlike(r"^-?\d+[.E]"),
                F.coalesce(integer_text, number.cast("string")),
            )
            .otherwise(token)
        )

    tokens = F.regexp_extract_all(
        F.to_json(value), F.lit(rf"{STRING_PATTERN}|[-+.\w]+|[\[\]{{}},:]+"), 0
    )
    return F.array_join(F.transform(tokens, normalize_token), "")


def compact_json(value: Any) -> str:
    """Serialize to compact JSON with sorted keys, for use in tasks. Unlike VARIANT, this distinguishes 2.0 from 2."""
    text = json.dumps(value, ensure_ascii=False, separators=(",", ":"), sort_keys=True)
    # UTF-8 cannot encode a lone surrogate, so write it as an escape sequence.
    return text.encode("utf-8", "backslashreplace").decode()
