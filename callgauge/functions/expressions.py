"""Small helpers for building Column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it at every reference."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def extract_full_match(text: Column, pattern: str) -> Column:
    """Return the first capture group if `pattern` matches the entire string, otherwise null."""
    return F.get(F.regexp_extract_all(text, F.lit(rf"(?s)\A(?:{pattern})\z"), 1), 0)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return extract_full_match(text, r"(?U)\s*+((?:.*\S)?)\s*")


def to_json_string(text: Column) -> Column:
    """Encode a string as a JSON string literal."""
    return F.to_json(text.cast("variant"))


def null_if_any_null(items: Column) -> Column:
    """Return the array unchanged, or null if any element is null."""
    return let(
        items, lambda arr: F.when(F.forall(arr, lambda item: item.isNotNull()), arr)
    )
